"""Stateless jobs over the raw topic stream: the raw-document index, an echo
of its values, and the text archive of a bounded capture.

Index and archive commit each micro-batch under its batch id, so a restart resumes after
the last committed offsets and a replayed batch is skipped, not duplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adsentry.operators.documents import raw_documents
from adsentry.sinks.tables import commit_batch, read_commits

RAW_DOCUMENT_COLUMNS = ["topic", "partition", "offset", "data", "timestamp"]
RAW_DOCUMENT_SCHEMA = "topic STRING, partition INT, offset BIGINT, data ARRAY<STRING>, timestamp ARRAY<STRING>"
ARCHIVE_COLUMNS = ["topic", "partition", "offset", "value"]
ARCHIVE_SCHEMA = "topic STRING, partition INT, offset BIGINT, value STRING"


def print_value(row: Row) -> None:
    print(row["value"])


def run_console_echo(raw_stream: DataFrame, root: str, bounded: bool = True, show: Callable[[Row], None] = print_value):
    """Print every raw value once, on the console of the task that reads it.

    Values do not pass through the driver, so look for them in the executors'
    output. ``show`` may send them elsewhere.
    """
    writer = raw_stream.select("value").writeStream.foreach(show).option("checkpointLocation", f"{root}/echo_checkpoint")
    if not bounded:
        return writer.start()
    return writer.trigger(availableNow=True).start().awaitTermination()


def run_raw_event_indexing(raw_stream: DataFrame, root: str, bounded: bool = True):
    """Index every raw value as a document of comma fragments.

    Per batch: documents go to ``index``, and the number of records that make
    no document goes to ``rejects``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        docs = raw_documents(batch).persist()
        try:
            suffix = f"batch_id={batch_id}"
            commit_batch(docs.where("is_document").select(*RAW_DOCUMENT_COLUMNS), f"{root}/index/{suffix}")
            rejected = docs.agg(F.count_if(~F.col("is_document")).alias("rejected")).withColumn(
                "batch_id", F.lit(batch_id)
            )
            commit_batch(rejected, f"{root}/rejects/{suffix}")
        finally:
            docs.unpersist()

    writer = raw_stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    if not bounded:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return f"{root}/index"


def read_raw_index(spark: SparkSession, root: str) -> DataFrame:
    return read_commits(spark, f"{root}/index", RAW_DOCUMENT_SCHEMA)


def rejected_record_count(spark: SparkSession, root: str) -> int:
    row = read_commits(spark, f"{root}/rejects", "rejected BIGINT").agg(F.sum("rejected")).first()
    return int(row[0] or 0)


def run_activity_log_archive(raw_stream: DataFrame, root: str):
    """Archive the non-null raw values of a bounded capture as text lines.

    The capture is what is available when the job starts (``availableNow``).
    Per batch, values go to ``archive`` as one line each, in folders by topic
    and partition, and the record coordinates go to ``ledger`` so the archive
    can be audited for loss or duplicates.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        records = batch.where(F.col("value").isNotNull()).select(*ARCHIVE_COLUMNS).persist()
        try:
            suffix = f"batch_id={batch_id}"
            lines = records.sortWithinPartitions("topic", "partition", "offset")
            commit_batch(lines.select("value", "topic", "partition"), f"{root}/archive/{suffix}",
                         fmt="text", partition_by=["topic", "partition"])
            commit_batch(records, f"{root}/ledger/{suffix}")
        finally:
            records.unpersist()

    (
        raw_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return f"{root}/ledger"


def read_archive_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_commits(spark, f"{root}/ledger", ARCHIVE_SCHEMA)
