"""Backfill of the detector from an archived capture, read as a stream in
arrival order.

Each micro-batch marks its rows late exactly as a per-row watermark would
(largest event time seen before the row, minus the tolerated disorder), using
the largest event time of all earlier micro-batches, which every batch
commits alongside its on-time rows. On-time rows and per-batch counts are
committed under the batch id, so a restarted replay continues where it
stopped. When the archive is consumed, the detector runs over the on-time
rows with windows on event time.

Within a micro-batch, rows are ordered by ``seq``; across micro-batches the
replay order is the source's (for files, their modification order), so an
archive written in arrival order replays exactly like a per-row watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.operators.detector import fraud_alerts
from adsentry.operators.lateness import DEFAULT_BLOCK_SIZE, mark_late_events
from adsentry.rules import DETECTOR, DetectorRules
from adsentry.sinks.tables import commit_batch, read_commits
from adsentry.storage import path_exists

MARKS_SCHEMA = "batch_id BIGINT, num_rows BIGINT, num_late BIGINT, max_event_time TIMESTAMP"


def _seen_before_micros(spark: SparkSession, marks_dir: str, batch_id: int) -> int | None:
    """Largest event time (epoch microseconds) committed by earlier batches."""
    if not path_exists(spark, marks_dir):
        return None
    earlier = spark.read.schema(MARKS_SCHEMA).parquet(marks_dir).where(F.col("batch_id") < batch_id)
    return earlier.agg(F.unix_micros(F.max("max_event_time"))).first()[0]


def run_replay_backfill(
    spark: SparkSession,
    activity_stream: DataFrame,
    root: str,
    rules: DetectorRules = DETECTOR,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> str:
    """Replay the archive once (``availableNow``); returns the folder root."""
    columns = activity_stream.columns
    marks_dir = f"{root}/marks"

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = _seen_before_micros(spark, marks_dir, batch_id)
        marked = mark_late_events(batch, rules, block_size=block_size, seen_before_micros=seen).persist()
        try:
            commit_batch(marked.where(~F.col("is_late")).select(*columns), f"{root}/on_time/batch_id={batch_id}")
            counts = marked.agg(
                F.count(F.lit(1)).alias("num_rows"),
                F.count_if("is_late").alias("num_late"),
                F.max("event_time").alias("max_event_time"),
            ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "num_rows", "num_late", "max_event_time")
            commit_batch(counts, f"{marks_dir}/batch_id={batch_id}")
        finally:
            marked.unpersist()

    (
        activity_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return root


def late_rows_dropped(spark: SparkSession, root: str) -> int:
    return int(read_commits(spark, f"{root}/marks", MARKS_SCHEMA).agg(F.sum("num_late")).first()[0] or 0)


def backfill_alerts(spark: SparkSession, root: str, schema: str, rules: DetectorRules = DETECTOR) -> DataFrame:
    """The detector's alerts over the replay's on-time rows (event-time
    windows); ``schema`` is the archive's row schema."""
    on_time = read_commits(spark, f"{root}/on_time", schema)
    return fraud_alerts(on_time, rules, time_col="event_time")
