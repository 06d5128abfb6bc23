"""The windowed fraud detector.

Per tumbling, epoch-aligned window of broker time (``record_time``) it
computes three metrics:

- events per address (``ip_event_count``),
- clicks per user (``num_clicks``, 0 for display-only users),
- a user's mean display-to-click delay (``reaction_time``), where each click
  is matched to the *first* display that arrived before it with the same
  user, address and impression; the sentinel when no click matched,

and raises three alerts: ``MANY_EVENTS_FOR_IP``, ``MANY_CLICKS`` and
``LOW_REACTION_TIME``.

Plan shape. Nothing here uses a window function partitioned by a business
key, because fraud is a hot key by nature (one shared address can carry a
third of all rows) and an analytic window puts a whole key in one task.
Instead every metric is an aggregate (partial aggregation before the
shuffle) and per-event results come from joins, which adaptive execution can
split when a key is skewed. The first display of a (window, user, address,
impression) is an aggregate too: a click matches it exactly when the first
display arrived before the click, because any earlier-arriving display would
itself be the first.

Arrival order is a column expression: ``seq`` for decoded captures, or a
struct of broker coordinates for streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsentry.functions import is_click, is_display, seconds_between
from adsentry.rules import DETECTOR, DetectorRules

MANY_EVENTS_FOR_IP = "MANY_EVENTS_FOR_IP"
LOW_REACTION_TIME = "LOW_REACTION_TIME"
MANY_CLICKS = "MANY_CLICKS"

ALERT_COLUMNS = [
    "window_start", "window_end", "pattern", "uid", "ip",
    "reaction_time", "num_clicks", "ip_event_count",
]

_MATCH_KEYS = ["window_start", "uid", "ip", "impression_id"]


def with_window_start(df: DataFrame, rules: DetectorRules = DETECTOR, time_col: str = "record_time") -> DataFrame:
    """Add ``window_start``: the start of the row's epoch-aligned window."""
    return df.withColumn("window_start", F.window(time_col, rules.window_duration).start)


def _window_end(rules: DetectorRules) -> Column:
    return F.col("window_start") + F.expr(f"INTERVAL {rules.window_seconds} SECONDS")


def ip_event_counts(
    activities: DataFrame, rules: DetectorRules = DETECTOR, time_col: str = "record_time"
) -> DataFrame:
    """Events per (window, address), all event types; null addresses form no group."""
    return (
        with_window_start(activities.where(F.col("ip").isNotNull()), rules, time_col)
        .groupBy("window_start", "ip")
        .agg(F.count(F.lit(1)).alias("ip_event_count"))
        .select("window_start", _window_end(rules).alias("window_end"), "ip", "ip_event_count")
    )


def user_click_counts(
    activities: DataFrame, rules: DetectorRules = DETECTOR, time_col: str = "record_time"
) -> DataFrame:
    """Clicks per (window, user), 0 for users who only had other events."""
    return (
        with_window_start(activities.where(F.col("uid").isNotNull()), rules, time_col)
        .groupBy("window_start", "uid")
        .agg(F.count_if(is_click()).alias("num_clicks"))
        .select("window_start", _window_end(rules).alias("window_end"), "uid", "num_clicks")
    )


def _matched_clicks(
    activities: DataFrame, rules: DetectorRules, time_col: str, arrival: Column
) -> DataFrame:
    """Clicks with the first earlier-arriving matching display of their window.

    Columns: the match keys, ``click_arrival``, ``display_arrival``,
    ``click_time``, ``display_time`` and ``delay_seconds``.

    Both sides are shuffled, whatever their size: they are planned by the size
    of the compressed capture, by which rows many times as large would be
    broadcast through the driver.
    """
    keyed = with_window_start(
        activities.where(
            F.col("uid").isNotNull() & F.col("ip").isNotNull() & F.col("impression_id").isNotNull()
        ),
        rules,
        time_col,
    ).withColumn("_arrival", arrival)
    # min and min_by keep fixed-width buffers, so the aggregate stays a hash
    # aggregate when arrival is a number.
    first_display = (
        keyed.where(is_display())
        .groupBy(*_MATCH_KEYS)
        .agg(
            F.min("_arrival").alias("display_arrival"),
            F.min_by("event_time", "_arrival").alias("display_time"),
        )
    )
    clicks = keyed.where(is_click()).select(
        *_MATCH_KEYS, F.col("_arrival").alias("click_arrival"), F.col("event_time").alias("click_time")
    )
    return (
        clicks.join(first_display.hint("merge"), _MATCH_KEYS, "inner")
        .where(F.col("display_arrival") < F.col("click_arrival"))
        .select(
            *_MATCH_KEYS,
            "click_arrival",
            "display_arrival",
            "click_time",
            "display_time",
            F.abs(seconds_between("click_time", "display_time")).alias("delay_seconds"),
        )
    )


def click_delays_by_arrival(
    activities: DataFrame,
    rules: DetectorRules = DETECTOR,
    time_col: str = "record_time",
    arrival: Column | None = None,
) -> DataFrame:
    """Every matched click with its display and the absolute delay in seconds."""
    matched = _matched_clicks(activities, rules, time_col, F.col("seq") if arrival is None else arrival)
    return matched.select(
        "window_start",
        "uid",
        F.col("click_arrival").alias("click_seq"),
        F.col("display_arrival").alias("display_seq"),
        "delay_seconds",
    )


def user_window_stats(
    activities: DataFrame,
    rules: DetectorRules = DETECTOR,
    time_col: str = "record_time",
    arrival: Column | None = None,
) -> DataFrame:
    """Per (window, user): ``num_clicks``, ``num_matched`` and ``reaction_time``.

    One aggregation over the union of the user's rows and its matched-click
    delays computes all three, so the user windows are shuffled once.
    """
    arrival = F.col("seq") if arrival is None else arrival
    rows = with_window_start(activities.where(F.col("uid").isNotNull()), rules, time_col).select(
        "window_start",
        "uid",
        F.when(is_click(), 1).otherwise(0).alias("_click"),
        F.lit(None).cast("double").alias("_delay"),
    )
    delays = _matched_clicks(activities, rules, time_col, arrival).select(
        "window_start", "uid", F.lit(0).alias("_click"), F.col("delay_seconds").alias("_delay")
    )
    return (
        rows.unionByName(delays)
        .groupBy("window_start", "uid")
        .agg(
            F.sum("_click").cast("bigint").alias("num_clicks"),
            F.count("_delay").alias("num_matched"),
            F.avg("_delay").alias("_mean_delay"),
        )
        .select(
            "window_start",
            _window_end(rules).alias("window_end"),
            "uid",
            F.coalesce(F.col("_mean_delay"), F.lit(rules.no_match_sentinel)).alias("reaction_time"),
            "num_matched",
            "num_clicks",
        )
    )


def user_reaction_times(
    activities: DataFrame,
    rules: DetectorRules = DETECTOR,
    time_col: str = "record_time",
    arrival: Column | None = None,
) -> DataFrame:
    """Mean matched delay per (window, user); the sentinel when nothing matched."""
    return user_window_stats(activities, rules, time_col, arrival).select(
        "window_start", "window_end", "uid", "reaction_time", "num_matched"
    )


def ip_alerts_from_counts(counts: DataFrame, rules: DetectorRules = DETECTOR) -> DataFrame:
    return counts.where(F.col("ip_event_count") >= rules.ip_event_limit).select(
        "window_start", "window_end", "ip", "ip_event_count", F.lit(MANY_EVENTS_FOR_IP).alias("pattern")
    )


def reaction_alerts_from_stats(stats: DataFrame, rules: DetectorRules = DETECTOR) -> DataFrame:
    return stats.where(F.col("reaction_time") < rules.reaction_limit).select(
        "window_start", "window_end", "uid", "reaction_time", F.lit(LOW_REACTION_TIME).alias("pattern")
    )


def click_alerts_from_stats(stats: DataFrame, rules: DetectorRules = DETECTOR) -> DataFrame:
    return stats.where(F.col("num_clicks") > rules.click_limit).select(
        "window_start", "window_end", "uid", "num_clicks", F.lit(MANY_CLICKS).alias("pattern")
    )


def ip_alerts(activities: DataFrame, rules: DetectorRules = DETECTOR, time_col: str = "record_time") -> DataFrame:
    """Addresses with at least ``ip_event_limit`` events in a window."""
    return ip_alerts_from_counts(ip_event_counts(activities, rules, time_col), rules)


def reaction_alerts(
    activities: DataFrame, rules: DetectorRules = DETECTOR, time_col: str = "record_time", arrival: Column | None = None
) -> DataFrame:
    """Users whose mean reaction in a window is strictly below ``reaction_limit``."""
    return reaction_alerts_from_stats(user_window_stats(activities, rules, time_col, arrival), rules)


def click_alerts(activities: DataFrame, rules: DetectorRules = DETECTOR, time_col: str = "record_time") -> DataFrame:
    """Users with strictly more than ``click_limit`` clicks in a window."""
    return click_alerts_from_stats(user_click_counts(activities, rules, time_col), rules)


@dataclass(frozen=True)
class Detection:
    """The detector's window metrics; alerts and enrichment derive from them."""

    ip_counts: DataFrame
    user_stats: DataFrame
    rules: DetectorRules

    def alerts(self) -> DataFrame:
        """All alerts of the three patterns, one row each, in the alert schema.

        Both user patterns come from one pass over the user statistics (an
        array of candidate alerts per user window, exploded), so the user
        branch of the plan is computed once.
        """
        rules = self.rules
        ip = ip_alerts_from_counts(self.ip_counts, rules).select(
            "window_start", "window_end", "pattern", F.lit(None).cast("string").alias("uid"), "ip",
            F.lit(None).cast("double").alias("reaction_time"), F.lit(None).cast("bigint").alias("num_clicks"),
            "ip_event_count",
        )
        candidates = F.array(
            F.when(
                F.col("reaction_time") < rules.reaction_limit,
                F.struct(
                    F.lit(LOW_REACTION_TIME).alias("pattern"),
                    F.col("reaction_time").alias("reaction_time"),
                    F.lit(None).cast("bigint").alias("num_clicks"),
                ),
            ),
            F.when(
                F.col("num_clicks") > rules.click_limit,
                F.struct(
                    F.lit(MANY_CLICKS).alias("pattern"),
                    F.lit(None).cast("double").alias("reaction_time"),
                    F.col("num_clicks").alias("num_clicks"),
                ),
            ),
        )
        users = (
            self.user_stats.where(
                (F.col("reaction_time") < rules.reaction_limit) | (F.col("num_clicks") > rules.click_limit)
            )
            .select("window_start", "window_end", "uid", F.explode(F.filter(candidates, lambda a: a.isNotNull())).alias("_a"))
            .select(
                "window_start", "window_end", F.col("_a.pattern").alias("pattern"), "uid",
                F.lit(None).cast("string").alias("ip"), F.col("_a.reaction_time").alias("reaction_time"),
                F.col("_a.num_clicks").alias("num_clicks"), F.lit(None).cast("bigint").alias("ip_event_count"),
            )
        )
        return ip.unionByName(users)


def detect(
    activities: DataFrame,
    rules: DetectorRules = DETECTOR,
    time_col: str = "record_time",
    arrival: Column | None = None,
) -> Detection:
    """Run the detector's aggregations over a bounded set of activities."""
    return Detection(
        ip_counts=ip_event_counts(activities, rules, time_col),
        user_stats=user_window_stats(activities, rules, time_col, arrival),
        rules=rules,
    )


def fraud_alerts(
    activities: DataFrame,
    rules: DetectorRules = DETECTOR,
    time_col: str = "record_time",
    arrival: Column | None = None,
) -> DataFrame:
    """Every alert of the three patterns per window."""
    return detect(activities, rules, time_col, arrival).alerts()


def enrich_activity_stats(
    activities: DataFrame,
    rules: DetectorRules = DETECTOR,
    time_col: str = "record_time",
    arrival: Column | None = None,
    detection: Detection | None = None,
) -> DataFrame:
    """Every event with a user and an address, plus its window's three metrics.

    Keeps all input columns and adds ``window_start``, ``ip_event_count``,
    ``reaction_time`` and ``num_clicks``; the row count equals the number of
    input rows with non-null ``uid`` and ``ip``.
    """
    detection = detection or detect(activities, rules, time_col, arrival)
    events = with_window_start(
        activities.where(F.col("uid").isNotNull() & F.col("ip").isNotNull()), rules, time_col
    )
    ip_counts = detection.ip_counts.select("window_start", "ip", "ip_event_count")
    user_stats = detection.user_stats.select("window_start", "uid", "reaction_time", "num_clicks")
    return events.join(ip_counts, ["window_start", "ip"], "inner").join(
        user_stats, ["window_start", "uid"], "inner"
    ).select(*activities.columns, "window_start", "ip_event_count", "reaction_time", "num_clicks")


# Reference SQL (DuckDB) for the tests. ``detector_sql`` states each result
# over a relation ``src`` with columns seq, event_type, uid, event_time, ip,
# impression_id and the window time column ``time_col``; matching is written
# as a self-join with NOT EXISTS, independently of the aggregates above.
def detector_sql(src: str = "activities", time_col: str = "record_time", keep: str = "seq") -> dict[str, str]:
    windowed = f"""
        SELECT *, to_timestamp(floor(epoch_us({time_col}) / 600000000) * 600) AS window_start FROM {src}
    """
    ip_counts = f"""
        WITH a AS ({windowed})
        SELECT window_start, window_start + INTERVAL 600 SECOND AS window_end, ip, count(*) AS ip_event_count
        FROM a WHERE ip IS NOT NULL GROUP BY window_start, ip
    """
    click_counts = f"""
        WITH a AS ({windowed})
        SELECT window_start, window_start + INTERVAL 600 SECOND AS window_end, uid,
               count(*) FILTER (WHERE event_type = 'click') AS num_clicks
        FROM a WHERE uid IS NOT NULL GROUP BY window_start, uid
    """
    delays = f"""
        WITH a AS ({windowed}),
        c AS (SELECT * FROM a WHERE event_type = 'click' AND uid IS NOT NULL AND ip IS NOT NULL
                                AND impression_id IS NOT NULL),
        d AS (SELECT * FROM a WHERE event_type = 'display' AND uid IS NOT NULL AND ip IS NOT NULL
                                AND impression_id IS NOT NULL)
        SELECT c.window_start, c.uid, c.seq AS click_seq, d.seq AS display_seq,
               abs(epoch_us(c.event_time) - epoch_us(d.event_time)) / 1e6 AS delay_seconds
        FROM c JOIN (SELECT DISTINCT window_start, uid, ip, impression_id, seq, event_time FROM d) d
          ON c.window_start = d.window_start AND c.uid = d.uid AND c.ip = d.ip
         AND c.impression_id = d.impression_id AND d.seq < c.seq
        WHERE NOT EXISTS (
          SELECT 1 FROM d d2 WHERE d2.window_start = c.window_start AND d2.uid = c.uid AND d2.ip = c.ip
           AND d2.impression_id = c.impression_id AND d2.seq < d.seq)
    """
    reaction = f"""
        WITH m AS ({delays}),
        a AS ({windowed}),
        u AS (SELECT DISTINCT window_start, uid FROM a WHERE uid IS NOT NULL),
        s AS (SELECT window_start, uid, avg(delay_seconds) AS mean_delay, count(*) AS n FROM m GROUP BY ALL)
        SELECT u.window_start, u.window_start + INTERVAL 600 SECOND AS window_end, u.uid,
               coalesce(s.mean_delay, 10000.0) AS reaction_time, coalesce(s.n, 0) AS num_matched
        FROM u LEFT JOIN s USING (window_start, uid)
    """
    ip_alerts = f"""
        SELECT window_start, window_end, ip, ip_event_count, 'MANY_EVENTS_FOR_IP' AS pattern
        FROM ({ip_counts}) WHERE ip_event_count >= 10
    """
    reaction_alerts = f"""
        SELECT window_start, window_end, uid, reaction_time, 'LOW_REACTION_TIME' AS pattern
        FROM ({reaction}) WHERE reaction_time < 3
    """
    click_alerts = f"""
        SELECT window_start, window_end, uid, num_clicks, 'MANY_CLICKS' AS pattern
        FROM ({click_counts}) WHERE num_clicks > 15
    """
    alerts = f"""
        SELECT window_start, window_end, pattern, NULL::VARCHAR AS uid, ip, NULL::DOUBLE AS reaction_time,
               NULL::BIGINT AS num_clicks, ip_event_count FROM ({ip_alerts})
        UNION ALL
        SELECT window_start, window_end, pattern, uid, NULL, reaction_time, NULL, NULL FROM ({reaction_alerts})
        UNION ALL
        SELECT window_start, window_end, pattern, uid, NULL, NULL, num_clicks, NULL FROM ({click_alerts})
    """
    stats = f"""
        WITH a AS ({windowed}),
        ipc AS (SELECT window_start, ip, count(*) AS ip_event_count FROM a WHERE ip IS NOT NULL GROUP BY ALL),
        rt AS ({reaction}),
        cc AS ({click_counts})
        SELECT a.{keep}, a.event_type, a.uid, a.event_time, a.ip, a.impression_id, a.window_start,
               ipc.ip_event_count, rt.reaction_time, cc.num_clicks
        FROM a JOIN ipc USING (window_start, ip) JOIN rt USING (window_start, uid) JOIN cc USING (window_start, uid)
        WHERE a.uid IS NOT NULL AND a.ip IS NOT NULL
    """
    return {
        "ip_event_counts": ip_counts,
        "user_click_counts": click_counts,
        "click_delays_by_arrival": delays,
        "user_reaction_times": reaction,
        "ip_alerts": ip_alerts,
        "reaction_alerts": reaction_alerts,
        "click_alerts": click_alerts,
        "fraud_alerts": alerts,
        "activity_stats": stats,
    }


_CAPTURE_SQL = detector_sql()
IP_EVENT_COUNTS_SQL = _CAPTURE_SQL["ip_event_counts"]
USER_CLICK_COUNTS_SQL = _CAPTURE_SQL["user_click_counts"]
CLICK_DELAYS_BY_ARRIVAL_SQL = _CAPTURE_SQL["click_delays_by_arrival"]
USER_REACTION_TIMES_SQL = _CAPTURE_SQL["user_reaction_times"]
IP_ALERTS_SQL = _CAPTURE_SQL["ip_alerts"]
REACTION_ALERTS_SQL = _CAPTURE_SQL["reaction_alerts"]
CLICK_ALERTS_SQL = _CAPTURE_SQL["click_alerts"]
FRAUD_ALERTS_SQL = _CAPTURE_SQL["fraud_alerts"]
ACTIVITY_STATS_SQL = _CAPTURE_SQL["activity_stats"]
