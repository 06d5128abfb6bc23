"""A complete record of what each micro-batch of a stream read and dropped.

A query object only remembers its latest micro-batches. :class:`ProgressLog`
listens to the session instead and stores the progress of every one as it
ends, in bounded and continuous runs alike, so late rows can be counted over
the whole life of a stream.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryListener

from adsentry.storage import path_exists, write_text_file

PROGRESS_SCHEMA = (
    "batch_id BIGINT, num_input_rows BIGINT, rows_dropped_by_watermark BIGINT, watermark STRING, state_rows BIGINT"
)
# Seconds to wait for the last reports of a query that has ended.
LAST_REPORT_TIMEOUT = 60


class ProgressLog(StreamingQueryListener):
    """Stores one small file per micro-batch of the query called ``name``.

    A micro-batch that is repeated after a restart replaces its report.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark, self.folder, self.name = spark, folder, name
        self.run_id: str | None = None
        self.ended = threading.Event()
        self.rows_dropped = 0

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = str(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if str(progress.runId) != self.run_id:
            return
        dropped = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        self.rows_dropped += dropped
        report = {
            "batch_id": progress.batchId, "num_input_rows": progress.numInputRows, "rows_dropped_by_watermark": dropped,
            "watermark": (progress.eventTime or {}).get("watermark"),
            "state_rows": sum(operator.numRowsTotal for operator in progress.stateOperators),
        }
        write_text_file(self.spark, f"{self.folder}/batch-{progress.batchId:012d}.json", json.dumps(report))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.run_id:
            self.ended.set()


def start_logged(spark: SparkSession, writer, folder: str, name: str):
    """Start a stream with its :class:`ProgressLog`; returns the query and the log."""
    log = ProgressLog(spark, folder, name)
    spark.streams.addListener(log)
    try:
        return writer.queryName(name).start(), log
    except Exception:
        spark.streams.removeListener(log)
        raise


def run_logged(spark: SparkSession, writer, folder: str, name: str) -> int:
    """Run a bounded stream to its end; returns the rows its watermark dropped."""
    query, log = start_logged(spark, writer, folder, name)
    try:
        query.awaitTermination()
        log.ended.wait(LAST_REPORT_TIMEOUT)
    finally:
        spark.streams.removeListener(log)
    return log.rows_dropped


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """One row per micro-batch stored under ``folder``."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).json(folder)
