"""Readers for the stored tables, with explicit schemas.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reading with a declared schema keeps column pruning and predicate
pushdown intact and fails early when a table drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsentry.storage import is_dir

# Decoded ad traffic: one row per display or click, in arrival order by seq.
ACTIVITY_SCHEMA = (
    "seq BIGINT, event_type STRING, uid STRING, event_time TIMESTAMP, "
    "ip STRING, impression_id STRING, record_time TIMESTAMP"
)
ACTIVITY_COLUMNS = [
    "seq", "event_type", "uid", "event_time", "ip", "impression_id", "record_time",
]

# Broker records of the two topics, value as JSON text.
RAW_MESSAGE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, record_time TIMESTAMP, value STRING"
)

# Enriched events as stored in the search index.
STAT_DOCUMENT_SCHEMA = (
    "event_time TIMESTAMP, event_type STRING, uid STRING, ip STRING, "
    "impression_id STRING, ip_event_count BIGINT, reaction_time DOUBLE, num_clicks BIGINT"
)
STAT_DOCUMENT_COLUMNS = [
    "event_time", "event_type", "uid", "ip", "impression_id",
    "ip_event_count", "reaction_time", "num_clicks",
]

# Lines of a plain text file.
TEXT_LINE_SCHEMA = "line_id BIGINT, value STRING"

SCHEMAS = {
    "activities": ACTIVITY_SCHEMA,
    "holdout_activities": ACTIVITY_SCHEMA,
    "raw_messages": RAW_MESSAGE_SCHEMA,
    "stat_documents": STAT_DOCUMENT_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_activities(spark: SparkSession, data_dir: str, name: str = "activities") -> DataFrame:
    return read_table(spark, data_dir, name)


def read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_messages")


def read_stat_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_documents")


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Read a stored table as a file stream (a replay of its files).

    All files come in the first micro-batch unless one of the limits is given.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is streamed from the data folder, filtered to
    its name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(data_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as ``value``."""
    return spark.read.text(path)


def stream_text_file(spark: SparkSession, path: str) -> DataFrame:
    """New lines of files arriving in a folder, as a stream of ``value``."""
    return spark.readStream.text(path)
