"""Alert rendering, monitoring summaries, and removal of flagged traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsentry.functions import shortest_double_text
from adsentry.operators.detector import (
    LOW_REACTION_TIME,
    MANY_CLICKS,
    MANY_EVENTS_FOR_IP,
    with_window_start,
)
from adsentry.rules import DETECTOR, DetectorRules
from adsentry.sinks.tables import commit_batch

# The alert log's sentence, as the alert sink writes it (spacing included).
MESSAGE_PREFIX = "Potential fraudulent action detected for user with"


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One log line per alert; alerts of any other pattern are skipped."""
    pattern = F.col("pattern")
    message = (
        F.when(
            pattern == LOW_REACTION_TIME,
            F.concat(
                F.lit(f"{MESSAGE_PREFIX} uid : "), F.coalesce(F.col("uid"), F.lit("null")),
                F.lit(" average time reaction :"), shortest_double_text(F.col("reaction_time")),
                F.lit(f"secs with a {LOW_REACTION_TIME} pattern"),
            ),
        )
        .when(
            pattern == MANY_CLICKS,
            F.concat(
                F.lit(f"{MESSAGE_PREFIX} uid : "), F.coalesce(F.col("uid"), F.lit("null")),
                F.lit(" num clicks : "), F.col("num_clicks").cast("string"),
                F.lit(f" with a {MANY_CLICKS} pattern"),
            ),
        )
        .when(
            pattern == MANY_EVENTS_FOR_IP,
            F.concat(
                F.lit(f"{MESSAGE_PREFIX} ip : "), F.coalesce(F.col("ip"), F.lit("null")),
                F.lit(f" with a {MANY_EVENTS_FOR_IP} pattern"),
            ),
        )
    )
    return alerts.select("window_start", "pattern", "uid", "ip", message.alias("message")).where(
        F.col("message").isNotNull()
    )


def append_to_alert_log(alerts: DataFrame, log_dir: str, run: str) -> None:
    """Add one detector run's messages to the alert log at ``log_dir``.

    The log is a table, so a line break inside an id does not divide a
    message. Each run has a folder of its own: no run touches another's
    messages, and a repeated ``run`` adds nothing.
    """
    commit_batch(alert_messages(alerts).select("message"), f"{log_dir}/run={run}")


def recurring_messages(alert_log: DataFrame) -> DataFrame:
    """How often each message stands in the log, and in how many runs."""
    return alert_log.groupBy("message").agg(
        F.count(F.lit(1)).alias("num_alerts"), F.count_distinct("run").cast("int").alias("num_runs")
    )


def alert_counts_by_window(alerts: DataFrame) -> DataFrame:
    """Alerts per (window, pattern)."""
    return alerts.groupBy("window_start", "pattern").agg(F.count(F.lit(1)).alias("num_alerts"))


def user_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per user with a user alert: alerted windows per pattern, first and last
    alerted window, lowest alerted reaction and highest alerted click count."""
    user_alerts = alerts.where(F.col("pattern").isin(LOW_REACTION_TIME, MANY_CLICKS))
    low = F.col("pattern") == LOW_REACTION_TIME
    many = F.col("pattern") == MANY_CLICKS
    return user_alerts.groupBy("uid").agg(
        F.count_if(low).alias("low_reaction_windows"),
        F.count_if(many).alias("many_clicks_windows"),
        F.min("window_start").alias("first_alert_window"),
        F.max("window_start").alias("last_alert_window"),
        F.min(F.when(low, F.col("reaction_time"))).alias("min_reaction_time"),
        F.max(F.when(many, F.col("num_clicks"))).alias("max_num_clicks"),
    )


def ip_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per alerted address: windows, total and peak events, first and last alert."""
    return alerts.where(F.col("pattern") == MANY_EVENTS_FOR_IP).groupBy("ip").agg(
        F.count(F.lit(1)).alias("alert_windows"),
        F.sum("ip_event_count").cast("bigint").alias("total_events"),
        F.max("ip_event_count").alias("max_events"),
        F.min("window_start").alias("first_alert_window"),
        F.max("window_start").alias("last_alert_window"),
    )


def alert_pattern_overlap(alerts: DataFrame) -> DataFrame:
    """How often user patterns fire together: per combination of user alert
    patterns raised in the same (window, user), the number of such user
    windows and of distinct users."""
    per_user_window = (
        alerts.where(F.col("pattern").isin(LOW_REACTION_TIME, MANY_CLICKS))
        .groupBy("window_start", "uid")
        .agg(F.array_join(F.sort_array(F.collect_set("pattern")), "+").alias("patterns"))
    )
    return per_user_window.groupBy("patterns").agg(
        F.count(F.lit(1)).alias("user_windows"), F.count_distinct("uid").alias("users")
    )


def ip_alert_persistence(alerts: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Per alerted address: alerted windows and its longest run of consecutive
    alerted windows (first and last window of that run; the earliest run wins
    a tie), to tell a permanently busy shared gateway from a burst.

    Runs are islands of consecutive window numbers: the window number minus
    the address's alert rank is constant within a run. The ranking is a
    window over one address's alerts, at most one row per window of the
    capture's time span, so it stays small however hot the address is.
    """
    ip_alerts = alerts.where(F.col("pattern") == MANY_EVENTS_FOR_IP).select("ip", "window_start").distinct()
    number = F.floor(F.unix_seconds("window_start") / F.lit(window_seconds)).cast("bigint")
    ranked = ip_alerts.select(
        "ip", "window_start",
        (number - F.row_number().over(Window.partitionBy("ip").orderBy("window_start"))).alias("_island"),
    )
    runs = ranked.groupBy("ip", "_island").agg(
        F.count(F.lit(1)).alias("run_windows"),
        F.min("window_start").alias("run_start"),
        F.max("window_start").alias("run_end"),
    )
    longest = F.max_by(F.struct("run_windows", "run_start", "run_end"), F.struct("run_windows", -F.unix_seconds("run_start")))
    return runs.groupBy("ip").agg(
        F.sum("run_windows").cast("bigint").alias("alert_windows"),
        longest.alias("_longest"),
    ).select(
        "ip", "alert_windows",
        F.col("_longest.run_windows").alias("longest_run_windows"),
        F.col("_longest.run_start").alias("longest_run_start"),
        F.col("_longest.run_end").alias("longest_run_end"),
    )


def remove_alerted_traffic(
    activities: DataFrame, alerts: DataFrame, rules: DetectorRules = DETECTOR, time_col: str = "record_time"
) -> DataFrame:
    """Drop every event in an alerted (window, address) or alerted (window, user).

    Two anti-joins against the distinct alerted keys; rows with a null key
    are judged only by the key they have.
    """
    alerted_ips = alerts.where(F.col("pattern") == MANY_EVENTS_FOR_IP).select("window_start", "ip").distinct()
    alerted_users = (
        alerts.where(F.col("pattern").isin(LOW_REACTION_TIME, MANY_CLICKS)).select("window_start", "uid").distinct()
    )
    windowed = with_window_start(activities, rules, time_col)
    return (
        windowed.join(alerted_ips, ["window_start", "ip"], "left_anti")
        .join(alerted_users, ["window_start", "uid"], "left_anti")
        .select(*activities.columns)
    )


# Reference SQL (DuckDB, over a view ``alerts`` in the alert schema) for the tests.
ALERT_COUNTS_BY_WINDOW_SQL = """
SELECT window_start, pattern, count(*) AS num_alerts FROM alerts GROUP BY ALL
"""

USER_ALERT_SUMMARY_SQL = """
SELECT uid,
       count(*) FILTER (WHERE pattern = 'LOW_REACTION_TIME') AS low_reaction_windows,
       count(*) FILTER (WHERE pattern = 'MANY_CLICKS') AS many_clicks_windows,
       min(window_start) AS first_alert_window, max(window_start) AS last_alert_window,
       min(reaction_time) FILTER (WHERE pattern = 'LOW_REACTION_TIME') AS min_reaction_time,
       max(num_clicks) FILTER (WHERE pattern = 'MANY_CLICKS') AS max_num_clicks
FROM alerts WHERE pattern IN ('LOW_REACTION_TIME', 'MANY_CLICKS') GROUP BY uid
"""

ALERT_PATTERN_OVERLAP_SQL = """
SELECT patterns, count(*) AS user_windows, count(DISTINCT uid) AS users FROM (
  SELECT window_start, uid, array_to_string(list_sort(list_distinct(list(pattern))), '+') AS patterns
  FROM alerts WHERE pattern IN ('LOW_REACTION_TIME', 'MANY_CLICKS') GROUP BY window_start, uid
) GROUP BY patterns
"""

IP_ALERT_PERSISTENCE_SQL = """
WITH a AS (SELECT DISTINCT ip, window_start FROM alerts WHERE pattern = 'MANY_EVENTS_FOR_IP'),
r AS (
  SELECT ip, window_start,
         CAST(epoch(window_start) // 600 AS BIGINT) - row_number() OVER (PARTITION BY ip ORDER BY window_start) AS isl
  FROM a
),
runs AS (SELECT ip, isl, count(*) AS n, min(window_start) AS s, max(window_start) AS e FROM r GROUP BY ip, isl)
SELECT ip, sum(n)::BIGINT AS alert_windows, arg_max(n, (n, -epoch(s))) AS longest_run_windows,
       arg_max(s, (n, -epoch(s))) AS longest_run_start, arg_max(e, (n, -epoch(s))) AS longest_run_end
FROM runs GROUP BY ip
"""

IP_ALERT_SUMMARY_SQL = """
SELECT ip, count(*) AS alert_windows, sum(ip_event_count)::BIGINT AS total_events,
       max(ip_event_count) AS max_events, min(window_start) AS first_alert_window,
       max(window_start) AS last_alert_window
FROM alerts WHERE pattern = 'MANY_EVENTS_FOR_IP' GROUP BY ip
"""
