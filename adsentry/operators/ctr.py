"""Capture summaries and click-through rates of the offline analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.functions import count_clicks, count_displays, ctr_percent, int_div


def dataset_summary(activities: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One row: size, column count, first and last event time, span in seconds."""
    return activities.agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    ).select(
        "num_rows",
        F.lit(len(activities.columns)).cast("int").alias("num_columns"),
        "first_time",
        "last_time",
        int_div(F.unix_micros("last_time") - F.unix_micros("first_time"), 1_000_000).alias("span_seconds"),
    )


def ctr(activities: DataFrame) -> DataFrame:
    """One row: clicks, displays and clicks per hundred displays."""
    return activities.agg(count_clicks().alias("clicks"), count_displays().alias("displays")).select(
        "clicks", "displays", ctr_percent("clicks", "displays").alias("ctr")
    )


def ctr_by_window(activities: DataFrame, width_seconds: int = 600, time_col: str = "event_time") -> DataFrame:
    """CTR per window counted from the capture's first event time.

    Window k holds rows with ``m + W*k < t < m + W*(k+1)``: both bounds are
    exclusive, so rows on a boundary (the first row included) count nowhere.
    Windows exist while ``m + W*(k+1) < M``; empty ones are included. The
    first event time enters the row projection as a scalar subquery; the
    window list comes from the one-row bounds aggregate (its length depends
    on the time span only) and is left-joined to the per-window counts.
    """
    width_us = width_seconds * 1_000_000
    bounds = activities.agg(F.min(time_col).alias("_m"), F.max(time_col).alias("_last"))
    span_us = F.unix_micros("_last") - F.unix_micros("_m")
    # Number of windows: the k with (k + 1) * W < span, i.e. ceil(span / W) - 1.
    num_windows = F.greatest(F.ceil(span_us / F.lit(float(width_us))).cast("bigint") - 1, F.lit(0))
    windows = bounds.select(
        "_m",
        F.explode(
            F.when(num_windows > 0, F.sequence(F.lit(0).cast("bigint"), num_windows - 1)).otherwise(
                F.array().cast("array<bigint>")
            )
        ).alias("k"),
    ).select("k", "_m", (F.col("k") * F.lit(width_us)).alias("_offset"))

    offset = F.unix_micros(F.col(time_col)) - F.unix_micros(bounds.select("_m").scalar())
    counted = (
        activities.select(offset.alias("_o"), "event_type")
        .where((F.col("_o") % F.lit(width_us)) != 0)
        .groupBy(int_div(F.col("_o"), width_us).alias("k"))
        .agg(count_clicks().alias("clicks"), count_displays().alias("displays"))
    )
    return (
        windows.join(counted, "k", "left")
        .select(
            "k",
            F.timestamp_micros(F.unix_micros("_m") + F.col("_offset")).alias("window_start"),
            F.coalesce("clicks", F.lit(0)).alias("clicks"),
            F.coalesce("displays", F.lit(0)).alias("displays"),
        )
        .withColumn("ctr", ctr_percent("clicks", "displays"))
    )


def event_type_counts(bucketed: DataFrame) -> DataFrame:
    """Per (bucket, stored event type): rows that have a user."""
    return (
        bucketed.where(F.col("event_type").isNotNull())
        .groupBy("time_bucket", "event_type")
        .agg(F.count("uid").alias("num_events"))
    )


# Reference SQL (DuckDB, over a view named ``activities``) for the tests.
DATASET_SUMMARY_SQL = """
SELECT count(*) AS num_rows, 7 AS num_columns, min(event_time) AS first_time, max(event_time) AS last_time,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 AS span_seconds
FROM activities
"""

CTR_SQL = """
SELECT count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'display') AS displays,
       round_even(100.0 * count(*) FILTER (WHERE event_type = 'click')
                  / nullif(count(*) FILTER (WHERE event_type = 'display'), 0), 4) AS ctr
FROM activities
"""

CTR_BY_WINDOW_SQL = """
WITH m AS (SELECT epoch_us(min(event_time)) AS m0, epoch_us(max(event_time)) AS m1 FROM {src}),
w AS (SELECT k FROM m, range(0, 100000) r(k) WHERE m.m0 + 600000000 * (k + 1) < m.m1),
c AS (
  SELECT w.k, count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'display') AS displays
  FROM {src} a, m, w
  WHERE epoch_us(a.event_time) > m.m0 + 600000000 * w.k AND epoch_us(a.event_time) < m.m0 + 600000000 * (w.k + 1)
  GROUP BY w.k
)
SELECT w.k, make_timestamp(m.m0 + 600000000 * w.k) AS window_start,
       coalesce(c.clicks, 0) AS clicks, coalesce(c.displays, 0) AS displays,
       round_even(100.0 * c.clicks / nullif(c.displays, 0), 4) AS ctr
FROM w CROSS JOIN m LEFT JOIN c USING (k)
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT time_bucket, event_type, count(uid) AS num_events FROM b WHERE event_type IS NOT NULL GROUP BY ALL
"""
