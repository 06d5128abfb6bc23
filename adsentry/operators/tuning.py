"""Try other limits of the traffic cleaner, and measure what carries over.

:func:`limit_trials` cleans a capture under every combination of limits at
once, without repeating the work for each. Two facts about the stages allow it:

- stage one removes whole (address, bucket) groups, and a click only matches
  displays of its own address and bucket, so reaction delays do not depend on
  the address limit;
- stage two removes whole users, so a remaining user's address count per
  bucket does not depend on the reaction limit.

One aggregate per (user, bucket, address) therefore serves all combinations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsentry.functions import count_clicks, count_displays, ctr_percent, ratio
from adsentry.operators.buckets import complete_buckets
from adsentry.operators.cleaning import cleaning_stages
from adsentry.operators.profiles import click_delays_by_time, ip_profiles
from adsentry.rules import CLEANING, CleaningRules

LIMITS = ["ip_limit", "reaction_limit", "multi_ip_limit"]
# Click-through of normal traffic, in clicks per hundred displays.
NORMAL_CTR = 10.0


def _around(limit: float) -> list[float]:
    return [limit / 2, limit, limit * 2]


def _limits(name: str, values: Sequence[float], kind: str):
    return F.array(*[F.lit(v).cast(kind) for v in values]).alias(name)


def limit_trials(activities: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """``num_rows``, ``clicks`` and ``displays`` that survive cleaning, for each
    limit at half, once and twice its value in ``rules``; combinations that
    leave no row are absent."""
    bucketed = complete_buckets(activities, rules)
    cells = ["time_bucket", "uid", "ip"]
    known = bucketed.where(F.col("uid").isNotNull() & F.col("ip").isNotNull())
    counts = known.groupBy(*cells).agg(
        F.count(F.lit(1)).alias("_rows"), count_clicks().alias("_clicks"), count_displays().alias("_displays")
    )
    delays = click_delays_by_time(bucketed).groupBy(*cells).agg(
        F.sum("delay_seconds").alias("_delay"), F.count(F.lit(1)).alias("_matched")
    )
    busy = ip_profiles(bucketed).select("ip", "time_bucket", "num_events")
    ip_limits = F.filter(_limits("l", _around(rules.busy_ip_limit), "int"), lambda limit: F.col("num_events") < limit)
    user_buckets = (
        counts.join(delays, cells, "left")
        .join(busy, ["ip", "time_bucket"])
        .select("*", F.explode(ip_limits).alias("ip_limit"))
        .groupBy("ip_limit", "time_bucket", "uid")
        .agg(
            *[F.sum(c).alias(c) for c in ("_rows", "_clicks", "_displays")],
            F.count(F.lit(1)).alias("_num_ip"),
            ratio(F.sum("_delay"), F.sum("_matched")).alias("_reaction"),
        )
    )
    # A user has at most one row per bucket and limit, however active it is.
    fastest = F.min("_reaction").over(Window.partitionBy("ip_limit", "uid"))
    return (
        user_buckets.withColumn("_fastest", fastest)
        .withColumn("reaction_limit", F.explode(_limits("l", _around(rules.fast_reaction_limit), "double")))
        .withColumn("multi_ip_limit", F.explode(_limits("l", _around(rules.multi_ip_limit), "int")))
        .where((F.col("_fastest").isNull() | (F.col("_fastest") > F.col("reaction_limit")))
               & (F.col("_num_ip") < F.col("multi_ip_limit")))
        .groupBy(*LIMITS)
        .agg(F.sum("_rows").alias("num_rows"), F.sum("_clicks").alias("clicks"), F.sum("_displays").alias("displays"))
    )


def cleaning_limit_tuning(development: DataFrame, holdout: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Every combination of limits, ranked by how near it brings the development
    capture's click-through to normal; the held-out capture only checks."""

    def trials(activities: DataFrame, prefix: str) -> DataFrame:
        return limit_trials(activities, rules).select(
            *LIMITS, F.col("num_rows").alias(f"{prefix}_rows"), ctr_percent("clicks", "displays").alias(f"{prefix}_ctr")
        )

    grid = development.sparkSession.range(1).select(
        F.explode(_limits("l", _around(rules.busy_ip_limit), "int")).alias("ip_limit"),
    )
    grid = grid.withColumn("reaction_limit", F.explode(_limits("l", _around(rules.fast_reaction_limit), "double")))
    grid = grid.withColumn("multi_ip_limit", F.explode(_limits("l", _around(rules.multi_ip_limit), "int")))
    tried = (
        grid.join(trials(development, "dev"), LIMITS, "left")
        .join(trials(holdout, "holdout"), LIMITS, "left")
        .fillna(0, ["dev_rows", "holdout_rows"])
        .withColumn("distance", F.round(F.abs(F.col("dev_ctr") - F.lit(NORMAL_CTR)), 4))
    )
    best_first = Window.orderBy(F.col("distance").asc_nulls_last(), F.col("dev_rows").desc(), *LIMITS)
    return tried.select(
        F.row_number().over(best_first).alias("rank"), *LIMITS,
        "dev_rows", "dev_ctr", "distance", "holdout_rows", "holdout_ctr",
    )


def alert_precision(flagged: DataFrame, holdout: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """How many ``flagged`` users (distinct ``uid``) appear in the held-out
    capture, and how many of them the cleaner removes there entirely."""
    kept = F.max(F.col("removed_at").isNull())
    present = cleaning_stages(holdout, rules).groupBy("uid").agg(kept.alias("_kept"))
    counts = flagged.join(present, "uid", "left").agg(
        F.count(F.lit(1)).alias("flagged_users"),
        F.count("_kept").alias("present_users"),
        F.count_if(~F.col("_kept")).alias("removed_users"),
    )
    return counts.select("*", ratio("removed_users", "flagged_users").alias("share_removed"))


# Reference SQL (DuckDB, over a view ``b`` of bucketed rows after the last
# bucket is dropped): the stages one after another, each row once per trial.
LIMIT_TRIALS_SQL = """
WITH s2 AS (
  SELECT l.ip_limit, b.* FROM b
  JOIN (SELECT ip, time_bucket, count(*) AS n FROM b WHERE ip IS NOT NULL GROUP BY ALL) c USING (ip, time_bucket)
  JOIN (VALUES (5), (10), (20)) l(ip_limit) ON c.n < l.ip_limit
),
m AS (
  SELECT c.ip_limit, c.uid, c.time_bucket, (epoch_us(c.event_time) - min(epoch_us(d.event_time))) / 1e6 AS delay
  FROM (SELECT *, row_number() OVER () AS rid FROM s2 WHERE event_type = 'click') c
  JOIN s2 d ON d.ip_limit = c.ip_limit AND d.event_type = 'display' AND d.uid = c.uid AND d.time_bucket = c.time_bucket
           AND d.ip = c.ip AND d.impression_id = c.impression_id AND d.event_time < c.event_time
  GROUP BY c.rid, c.ip_limit, c.uid, c.time_bucket, c.event_time
),
means AS (SELECT ip_limit, uid, time_bucket, avg(delay) AS mean_delay FROM m GROUP BY ALL),
s3 AS (
  SELECT r.reaction_limit, s2.* FROM s2, (VALUES (1.5), (3.0), (6.0)) r(reaction_limit)
  WHERE NOT EXISTS (SELECT 1 FROM means WHERE means.ip_limit = s2.ip_limit AND means.uid = s2.uid
                                          AND means.mean_delay <= r.reaction_limit)
),
s4 AS (
  SELECT l.multi_ip_limit, s3.* FROM s3
  JOIN (SELECT ip_limit, reaction_limit, time_bucket, uid, count(DISTINCT ip) AS num_ip
        FROM s3 WHERE uid IS NOT NULL GROUP BY ALL) p USING (ip_limit, reaction_limit, time_bucket, uid)
  JOIN (VALUES (20), (40), (80)) l(multi_ip_limit) ON p.num_ip < l.multi_ip_limit
)
SELECT ip_limit, reaction_limit, multi_ip_limit, count(*) AS num_rows,
       round_even(100.0 * count(*) FILTER (WHERE event_type = 'click')
                  / nullif(count(*) FILTER (WHERE event_type = 'display'), 0), 4) AS ctr
FROM s4 GROUP BY ALL
"""
