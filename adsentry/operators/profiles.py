"""Analysis profiles per time bucket: addresses, users' reaction delays and
users' activity. Inputs are bucketed rows (see :mod:`adsentry.operators.buckets`).

The offline analysis matches clicks differently from the detector: a click takes the
earliest display of its (user, bucket, address, impression) that is strictly
earlier in *event time*; arrival order plays no part and a display in the same
second never matches. As in the detector, the earliest display is an
aggregate, and a click matches exactly when it is later than that display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsentry.functions import count_clicks, count_displays, is_click, is_display, ratio, seconds_between
from adsentry.rules import CLEANING, CleaningRules

_MATCH_KEYS = ["uid", "time_bucket", "ip", "impression_id"]


def ip_profiles(bucketed: DataFrame) -> DataFrame:
    """Per (address, bucket): events, distinct users and clicks."""
    return (
        bucketed.where(F.col("ip").isNotNull())
        .groupBy("ip", "time_bucket")
        .agg(
            F.count(F.lit(1)).alias("num_events"),
            F.count_distinct("uid").alias("num_uids"),
            count_clicks().alias("num_clicks"),
        )
    )


def top_ip_buckets(profiles: DataFrame, k: int = 14) -> DataFrame:
    """The ``k`` busiest (address, bucket) profiles, ranked from 1.

    Ties go to the later bucket, then to the smaller address. The top-k is a
    distributed TakeOrderedAndProject; ranking the k survivors is trivial.
    """
    order = [F.col("num_events").desc(), F.col("time_bucket").desc(), F.col("ip").asc()]
    top = profiles.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "ip", "time_bucket", "num_events", "num_uids", "num_clicks",
    )


def click_delays_by_time(bucketed: DataFrame) -> DataFrame:
    """Each click matched to the earliest strictly earlier display of its group.

    Columns: ``seq``, ``uid``, ``time_bucket``, ``ip``, ``impression_id``,
    ``event_time`` (the click's) and ``delay_seconds`` (always positive).
    """
    keyed = bucketed.where(
        F.col("uid").isNotNull() & F.col("ip").isNotNull() & F.col("impression_id").isNotNull()
    )
    earliest = keyed.where(is_display()).groupBy(*_MATCH_KEYS).agg(F.min("event_time").alias("_display_time"))
    clicks = keyed.where(is_click()).select(*_MATCH_KEYS, "seq", "event_time")
    return (
        clicks.join(earliest, _MATCH_KEYS, "inner")
        .where(F.col("_display_time") < F.col("event_time"))
        .select(
            "seq", "uid", "time_bucket", "ip", "impression_id", "event_time",
            seconds_between("event_time", "_display_time").alias("delay_seconds"),
        )
    )


def user_reaction_means(bucketed: DataFrame) -> DataFrame:
    """Per (user, bucket): ``num_events``, ``num_matched``, ``min_reaction_time``
    and ``avg_reaction_time`` (null without a matched click)."""
    rows = bucketed.where(F.col("uid").isNotNull()).select(
        "uid", "time_bucket", F.lit(1).alias("_row"), F.lit(None).cast("double").alias("_delay")
    )
    delays = click_delays_by_time(bucketed).select(
        "uid", "time_bucket", F.lit(0).alias("_row"), F.col("delay_seconds").alias("_delay")
    )
    return (
        rows.unionByName(delays)
        .groupBy("uid", "time_bucket")
        .agg(
            F.sum("_row").cast("bigint").alias("num_events"),
            F.count("_delay").alias("num_matched"),
            F.min("_delay").alias("min_reaction_time"),
            F.avg("_delay").alias("avg_reaction_time"),
        )
    )


def user_reaction_profiles(bucketed: DataFrame) -> DataFrame:
    """:func:`user_reaction_means` plus ``reaction_times``: the delays in click
    order (click time, then address, impression and seq); empty without a match.

    The list is the profile's own output, so one row holds as many delays as
    the user had matched clicks in the bucket; the statistics that do not
    need it (:func:`user_reaction_means`) are plain partial aggregates.
    """
    rows = bucketed.where(F.col("uid").isNotNull()).select(
        "uid", "time_bucket", F.lit(1).alias("_row"), F.lit(None).alias("_click")
    )
    delays = click_delays_by_time(bucketed).select(
        "uid",
        "time_bucket",
        F.lit(0).alias("_row"),
        F.struct("event_time", "ip", "impression_id", "seq", "delay_seconds").alias("_click"),
    )
    grouped = (
        rows.unionByName(delays)
        .groupBy("uid", "time_bucket")
        .agg(
            F.sum("_row").cast("bigint").alias("num_events"),
            F.count("_click").alias("num_matched"),
            F.array_sort(F.collect_list("_click")).alias("_clicks"),
            F.min("_click.delay_seconds").alias("min_reaction_time"),
            F.avg("_click.delay_seconds").alias("avg_reaction_time"),
        )
    )
    return grouped.select(
        "uid", "time_bucket", "num_events", "num_matched",
        F.transform("_clicks", lambda c: c["delay_seconds"]).alias("reaction_times"),
        "min_reaction_time", "avg_reaction_time",
    )


def user_reaction_drift(development: DataFrame, holdout: DataFrame) -> DataFrame:
    """Per user matched in both bucketed captures: the mean event-time
    reaction delay in each, the number of matched clicks in each, and the
    change (held-out minus development), to check that fast users stay fast.
    """

    def means(bucketed: DataFrame, prefix: str) -> DataFrame:
        return click_delays_by_time(bucketed).groupBy("uid").agg(
            F.avg("delay_seconds").alias(f"{prefix}_mean_reaction"),
            F.count(F.lit(1)).alias(f"{prefix}_matched"),
        )

    joined = means(development, "development").join(means(holdout, "holdout"), "uid")
    return joined.select(
        "uid", "development_mean_reaction", "holdout_mean_reaction", "development_matched", "holdout_matched",
        (F.col("holdout_mean_reaction") - F.col("development_mean_reaction")).alias("drift_seconds"),
    )


def fast_user_set(bucketed: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Distinct users whose mean reaction is at most the limit in some bucket."""
    means = user_reaction_means(bucketed)
    return means.where(F.col("avg_reaction_time") <= rules.fast_reaction_limit).select("uid").distinct()


def user_activity_profiles(bucketed: DataFrame) -> DataFrame:
    """Per (bucket, user): events, clicks, displays, personal click ratio and
    distinct addresses. The ratio divides by at least 1 and may exceed 1."""
    return (
        bucketed.where(F.col("uid").isNotNull())
        .groupBy("time_bucket", "uid")
        .agg(
            F.count(F.lit(1)).alias("num_events"),
            count_clicks().alias("num_clicks"),
            count_displays().alias("num_displays"),
            F.count_distinct("ip").alias("num_ip"),
        )
        .select(
            "time_bucket", "uid", "num_events", "num_clicks", "num_displays",
            ratio("num_clicks", F.greatest(F.lit(1), F.col("num_displays"))).alias("ctr_uid"),
            "num_ip",
        )
    )


# Reference SQL (DuckDB) for the tests, over a view ``b`` of bucketed rows
# after the last bucket is dropped.
IP_PROFILES_SQL = """
SELECT ip, time_bucket, count(*) AS num_events, count(DISTINCT uid) AS num_uids,
       count(*) FILTER (WHERE event_type = 'click') AS num_clicks
FROM b WHERE ip IS NOT NULL GROUP BY ip, time_bucket
"""

TOP_IP_BUCKETS_SQL = f"""
SELECT row_number() OVER (ORDER BY num_events DESC, time_bucket DESC, ip) AS rank,
       ip, time_bucket, num_events, num_uids, num_clicks
FROM ({IP_PROFILES_SQL}) ORDER BY rank LIMIT 14
"""

CLICK_DELAYS_BY_TIME_SQL = """
SELECT c.seq, c.uid, c.time_bucket,
       (epoch_us(c.event_time) - min(epoch_us(d.event_time))) / 1e6 AS delay_seconds
FROM (SELECT *, row_number() OVER () AS rid FROM b WHERE event_type = 'click') c
JOIN b d ON d.event_type = 'display' AND d.uid = c.uid AND d.time_bucket = c.time_bucket
        AND d.ip = c.ip AND d.impression_id = c.impression_id AND d.event_time < c.event_time
GROUP BY c.rid, c.seq, c.uid, c.time_bucket, c.event_time
"""

USER_REACTION_PROFILES_SQL = f"""
WITH m AS (
  SELECT c.rid, c.seq, c.uid, c.time_bucket, c.event_time, c.ip, c.impression_id,
         (epoch_us(c.event_time) - min(epoch_us(d.event_time))) / 1e6 AS delay_seconds
  FROM (SELECT *, row_number() OVER () AS rid FROM b WHERE event_type = 'click') c
  JOIN b d ON d.event_type = 'display' AND d.uid = c.uid AND d.time_bucket = c.time_bucket
          AND d.ip = c.ip AND d.impression_id = c.impression_id AND d.event_time < c.event_time
  GROUP BY c.rid, c.seq, c.uid, c.time_bucket, c.event_time, c.ip, c.impression_id
),
e AS (SELECT uid, time_bucket, count(*) AS num_events FROM b WHERE uid IS NOT NULL GROUP BY uid, time_bucket),
s AS (
  SELECT uid, time_bucket, count(*) AS num_matched,
         list(delay_seconds ORDER BY event_time, ip, impression_id, seq) AS reaction_times,
         min(delay_seconds) AS min_reaction_time, avg(delay_seconds) AS avg_reaction_time
  FROM m GROUP BY uid, time_bucket
)
SELECT e.uid, e.time_bucket, e.num_events, coalesce(s.num_matched, 0) AS num_matched,
       coalesce(s.reaction_times, []::DOUBLE[]) AS reaction_times, s.min_reaction_time, s.avg_reaction_time
FROM e LEFT JOIN s USING (uid, time_bucket)
"""

USER_REACTION_DRIFT_SQL = """
WITH d AS (SELECT uid, avg(delay_seconds) AS m, count(*) AS n FROM ({dev}) GROUP BY uid),
h AS (SELECT uid, avg(delay_seconds) AS m, count(*) AS n FROM ({holdout}) GROUP BY uid)
SELECT d.uid, d.m AS development_mean_reaction, h.m AS holdout_mean_reaction, d.n AS development_matched,
       h.n AS holdout_matched, h.m - d.m AS drift_seconds
FROM d JOIN h USING (uid)
"""

FAST_USER_SET_SQL = f"""
SELECT DISTINCT uid FROM ({USER_REACTION_PROFILES_SQL}) WHERE avg_reaction_time <= 3
"""

USER_ACTIVITY_PROFILES_SQL = """
SELECT time_bucket, uid, count(*) AS num_events,
       count(*) FILTER (WHERE event_type = 'click') AS num_clicks,
       count(*) FILTER (WHERE event_type = 'display') AS num_displays,
       (count(*) FILTER (WHERE event_type = 'click'))::DOUBLE
         / greatest(1, count(*) FILTER (WHERE event_type = 'display')) AS ctr_uid,
       count(DISTINCT ip) AS num_ip
FROM b WHERE uid IS NOT NULL GROUP BY time_bucket, uid
"""
