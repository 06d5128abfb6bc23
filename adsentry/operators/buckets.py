"""Analysis time buckets: fixed-width buckets numbered from 1, anchored at the
capture's first event time (not at the epoch).

The anchor is a one-row aggregate that enters the row projection as a scalar
subquery; no unpartitioned window function is used, so bucketing stays a
map-side projection after a single global aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsentry.functions import int_div
from adsentry.rules import CLEANING, CleaningRules

BUCKETED_COLUMNS = [
    "seq", "event_type", "uid", "event_time", "ip", "impression_id", "record_time", "time_bucket",
]


def _bucket_of(time: Column, anchor: Column, width_seconds: int) -> Column:
    offset = F.unix_micros(time) - F.unix_micros(anchor)
    return int_div(offset, width_seconds * 1_000_000) + F.lit(1)


def time_buckets(
    activities: DataFrame, rules: CleaningRules = CLEANING, time_col: str = "event_time"
) -> DataFrame:
    """Add ``time_bucket`` = floor((t - first t) / width) + 1 to every row."""
    anchor = activities.select(F.min(time_col)).scalar()
    return activities.withColumn("time_bucket", _bucket_of(F.col(time_col), anchor, rules.bucket_seconds))


def drop_last_bucket(bucketed: DataFrame) -> DataFrame:
    """Remove the rows of the highest bucket present; one bucket becomes empty."""
    return bucketed.where(F.col("time_bucket") < bucketed.select(F.max("time_bucket")).scalar())


def bucket_bounds(
    activities: DataFrame, rules: CleaningRules = CLEANING, time_col: str = "event_time"
) -> DataFrame:
    """One row: the bucket anchor (first event time) and the last bucket.

    The last bucket is the bucket of the latest event, so one scan gives both.
    """
    bounds = activities.agg(F.min(time_col).alias("_anchor"), F.max(time_col).alias("_latest"))
    return bounds.select(
        "_anchor", _bucket_of(F.col("_latest"), F.col("_anchor"), rules.bucket_seconds).alias("_last_bucket")
    )


def apply_bucket_bounds(
    activities: DataFrame, bounds: DataFrame, rules: CleaningRules = CLEANING, time_col: str = "event_time"
) -> DataFrame:
    """Bucket the rows with precomputed :func:`bucket_bounds`, dropping the last bucket.

    The bounds enter as scalar subqueries (one value each, evaluated once),
    so bucketing is a projection and a filter over the rows.
    """
    anchor = bounds.select("_anchor").scalar()
    last_bucket = bounds.select("_last_bucket").scalar()
    return (
        activities.withColumn("time_bucket", _bucket_of(F.col(time_col), anchor, rules.bucket_seconds))
        .where(F.col("time_bucket") < last_bucket)
    )


def complete_buckets(
    activities: DataFrame, rules: CleaningRules = CLEANING, time_col: str = "event_time"
) -> DataFrame:
    """:func:`time_buckets` then :func:`drop_last_bucket`, from one aggregate."""
    return apply_bucket_bounds(activities, bucket_bounds(activities, rules, time_col), rules, time_col)


_BUCKETED_SQL = """
    SELECT a.*, CAST(floor((epoch_us(a.event_time) - epoch_us(m.t0)) / 600000000) AS BIGINT) + 1 AS time_bucket
    FROM activities a, (SELECT min(event_time) AS t0 FROM activities) m
"""

# Reference SQL (DuckDB, over a view named ``activities``) for the tests.
TIME_BUCKETS_SQL = f"""
SELECT seq, event_type, uid, event_time, ip, impression_id, record_time, time_bucket FROM ({_BUCKETED_SQL})
"""

COMPLETE_BUCKETS_SQL = f"""
WITH b AS ({_BUCKETED_SQL})
SELECT seq, event_type, uid, event_time, ip, impression_id, record_time, time_bucket
FROM b WHERE time_bucket < (SELECT max(time_bucket) FROM b)
"""
