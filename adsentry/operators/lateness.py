"""Lateness of events relative to an event-time watermark, and backfills that
drop what a watermark would drop.

Replaying a capture in arrival order (``seq``) with a watermark of "largest
event time seen so far minus the tolerated disorder" marks a row late when its
window has already ended at that watermark. The watermark before a row is a
running maximum over arrival order, which a plain window function would
compute in a single task. Here it is a two-level prefix scan instead:

1. rows are grouped into blocks of consecutive ``seq`` values, and each
   block's largest event time is an ordinary (partially aggregated) max;
2. the running max over the *blocks* is a window over one row per block,
   which is small (rows / block size);
3. within a block the running max is a window partitioned by block, so every
   block is its own task.

A row's watermark is the larger of its prior-blocks max and its in-block max.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from adsentry.functions import int_div, seconds_between
from adsentry.operators.detector import fraud_alerts
from adsentry.rules import DETECTOR, DetectorRules

# Consecutive seq values per block of the prefix scan.
DEFAULT_BLOCK_SIZE = 1 << 20


def _delay_micros(delay: str) -> int:
    amount, unit = delay.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit.lower()]
    return int(float(amount) * scale * 1_000_000)


def mark_late_events(
    activities: DataFrame,
    rules: DetectorRules = DETECTOR,
    time_col: str = "event_time",
    order_col: str = "seq",
    block_size: int = DEFAULT_BLOCK_SIZE,
    seen_before_micros: int | None = None,
) -> DataFrame:
    """Add ``window_start`` (of ``time_col``) and ``is_late``.

    See :func:`with_lateness`.
    """
    timed = with_lateness(activities, rules, time_col, order_col, block_size, seen_before_micros)
    late = F.col("late_by") >= F.lit(_delay_micros(rules.watermark_delay))
    return timed.select(*activities.columns, "window_start", F.coalesce(late, F.lit(False)).alias("is_late"))


def with_lateness(
    activities: DataFrame,
    rules: DetectorRules = DETECTOR,
    time_col: str = "event_time",
    order_col: str = "seq",
    block_size: int = DEFAULT_BLOCK_SIZE,
    seen_before_micros: int | None = None,
) -> DataFrame:
    """Add ``window_start`` (of ``time_col``) and ``late_by``: the microseconds
    by which the largest time seen before the row lies past its window's end
    (null for the first rows). A watermark drops the row if its delay is not
    longer than that.

    Rows with equal ``order_col`` arrive together: none sees the others.
    ``seen_before_micros`` is the largest event time (epoch microseconds) of
    rows that arrived before this input, when it continues an earlier part of
    the same replay.
    """
    blocked = activities.withColumn("_block", int_div(F.col(order_col), block_size))
    block_max = blocked.groupBy("_block").agg(F.max(time_col).alias("_block_max"))
    prior_blocks = block_max.select(
        "_block",
        F.max("_block_max")
        .over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior_max"),
    )
    in_block = Window.partitionBy("_block").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    earlier = (
        F.timestamp_micros(F.lit(seen_before_micros)) if seen_before_micros is not None
        else F.lit(None).cast("timestamp")
    )
    seen = (
        blocked.join(prior_blocks, "_block", "left")
        .withColumn("_seen_max", F.greatest(earlier, F.col("_prior_max"), F.max(time_col).over(in_block)))
    )
    window = F.window(time_col, rules.window_duration)
    late_by = F.unix_micros("_seen_max") - F.unix_micros(window.end)
    return seen.select(*activities.columns, window.start.alias("window_start"), late_by.alias("late_by"))


def late_event_audit(activities: DataFrame, rules: DetectorRules = DETECTOR, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per event-time window: rows, rows a watermark would drop, rows it keeps."""
    return (
        mark_late_events(activities, rules, block_size=block_size)
        .groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_if("is_late").alias("num_late"),
            F.count_if(~F.col("is_late")).alias("num_on_time"),
        )
    )


def arrival_lag_profile(activities: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Broker lag (record time minus event time) per event-time window."""
    lag = seconds_between("record_time", "event_time")
    return (
        activities.groupBy(F.window("event_time", f"{window_seconds} seconds").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_if(lag > 1).alias("num_over_1s"),
            F.count_if(lag > 600).alias("num_over_10min"),
            F.count_if(lag < 0).alias("num_negative"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def partition_lag_profile(decoded: DataFrame) -> DataFrame:
    """Broker lag per topic partition of decoded messages: how many arrive
    more than a second or ten minutes after their payload time, or before it,
    and the largest lag. Sizes the watermark per producer path."""
    lag = seconds_between("record_time", "event_time")
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("num_messages"),
        F.count_if(lag > 1).alias("num_over_1s"),
        F.count_if(lag > 600).alias("num_over_10min"),
        F.count_if(lag < 0).alias("num_negative"),
        F.max(lag).alias("max_lag_seconds"),
    )


def replay_detection_backfill(
    activities: DataFrame,
    rules: DetectorRules = DETECTOR,
    observation: Observation | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
    materialize: bool = True,
) -> DataFrame:
    """The detector over a replayed capture: windows on event time, rows a
    watermark would drop removed first. ``observation`` receives
    ``late_rows_dropped`` once the on-time rows are computed.

    The detector reads its input in several branches; with ``materialize``
    the on-time rows are written once with a reliable checkpoint so the
    lateness scan is not repeated per branch.
    """
    marked = mark_late_events(activities, rules, block_size=block_size)
    if observation is not None:
        marked = marked.observe(observation, F.count_if("is_late").alias("late_rows_dropped"))
    on_time = marked.where(~F.col("is_late")).select(*activities.columns)
    if materialize:
        on_time = on_time.checkpoint(eager=True)
    return fraud_alerts(on_time, rules, time_col="event_time")


# Watermark delays in seconds to choose from.
TRIED_DELAYS = (1, 10, 60, 300, 600, 1800, 3600, 10800)


def watermark_delay_tuning(
    activities: DataFrame, delays: tuple[int, ...] = TRIED_DELAYS, rules: DetectorRules = DETECTOR, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Per watermark delay: rows a replay drops as late, its alerts, and those it misses or invents.

    Alerts are compared with those of a replay that drops nothing. The detector
    runs once for all replays: a row takes part in each replay that keeps it,
    under names of users and addresses that belong to that replay alone.
    """
    timed = with_lateness(activities, rules, block_size=block_size).checkpoint(eager=True)
    # Delay 0 stands for the replay that drops nothing.
    replays = F.array(F.lit(0), *[F.when(F.coalesce(F.col("late_by") < d * 1_000_000, F.lit(True)), F.lit(d)) for d in delays])
    own = lambda name: F.concat(F.col("replay").cast("string"), F.lit(":"), F.col(name)).alias(name)
    kept = timed.withColumn("replay", F.explode(F.array_compact(replays)))
    kept = kept.select(*[own(c) if c in ("uid", "ip") else F.col(c) for c in activities.columns])
    alerts = fraud_alerts(kept, rules, time_col="event_time")
    actor = F.coalesce("uid", "ip")
    name = lambda column: F.substring_index(column, ":", 1).cast("int")
    rest = lambda column: F.expr(f"substring({column}, instr({column}, ':') + 1)")
    raised = alerts.groupBy("window_start", "pattern", rest("uid").alias("uid"), rest("ip").alias("ip")).agg(
        F.collect_set(name(actor)).alias("replays")  # as many as there are delays, at most
    )
    has = lambda replay: F.array_contains("replays", replay)
    counts = raised.agg(*[
        F.struct(
            F.count_if(has(d)).alias("num_alerts"), F.count_if(has(0) & ~has(d)).alias("missed_alerts"),
            F.count_if(has(d) & ~has(0)).alias("false_alerts"),
        ).alias(f"d{d}") for d in delays
    ])
    late = timed.agg(*[F.count_if(F.col("late_by") >= d * 1_000_000).alias(f"late{d}") for d in delays])
    by_delay = lambda df, prefix, name: df.select(
        F.inline(F.array(*[F.struct(F.lit(d).alias("delay_seconds"), F.col(f"{prefix}{d}").alias(name)) for d in delays]))
    )
    return by_delay(late, "late", "late_rows").join(by_delay(counts, "d", "a"), "delay_seconds").select("delay_seconds", "late_rows", "a.*")


# Reference SQL (DuckDB, over a view named ``activities``) for the tests.
LATE_EVENT_AUDIT_SQL = """
WITH s AS (SELECT seq, max(event_time) AS mx FROM activities GROUP BY seq),
w AS (SELECT seq, max(mx) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM s),
a AS (
  SELECT to_timestamp(floor(epoch_us(a.event_time) / 600000000) * 600) AS window_start,
         coalesce(epoch_us(a.event_time) // 600000000 * 600000000 + 600000000 <= epoch_us(w.seen) - 1000000, false) AS late
  FROM activities a JOIN w USING (seq)
)
SELECT window_start, count(*) AS num_rows, count(*) FILTER (WHERE late) AS num_late,
       count(*) FILTER (WHERE NOT late) AS num_on_time
FROM a GROUP BY window_start
"""

ARRIVAL_LAG_PROFILE_SQL = """
WITH a AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 600000000) * 600) AS window_start,
         (epoch_us(record_time) - epoch_us(event_time)) / 1e6 AS lag
  FROM activities
)
SELECT window_start, count(*) AS num_rows, count(*) FILTER (WHERE lag > 1) AS num_over_1s,
       count(*) FILTER (WHERE lag > 600) AS num_over_10min, count(*) FILTER (WHERE lag < 0) AS num_negative,
       max(lag) AS max_lag_seconds
FROM a GROUP BY window_start
"""
