"""End-of-input for bounded replays.

A stream never learns that its input ended, so the last windows of a replayed
capture would stay open. A bounded replay therefore runs in two steps: first
it consumes everything available, then it drops one end-of-input marker into a
control folder that the query also reads. The marker's event time lies far in
the future, which moves the watermark past every real window, so the next
(no-data) micro-batch closes them all. The marker's own window never closes,
so it never reaches an output. Live broker streams need no marker.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adsentry.storage import make_dirs, path_exists, touch

# Event time of the end-of-input marker.
END_OF_INPUT_TIME = datetime(9000, 1, 1, tzinfo=timezone.utc)
MARKER_TOPIC = "__end_of_input__"


def control_stream(spark: SparkSession, control_dir: str, schema: StructType) -> DataFrame:
    """The control folder as a file stream with ``schema``."""
    make_dirs(spark, control_dir)
    return spark.readStream.schema(schema).parquet(control_dir)


def marker_row(spark: SparkSession, schema: StructType, time_columns: list[str]) -> DataFrame:
    """One marker row: far-future times, non-null placeholders elsewhere, so
    that it survives null filters ahead of the watermark."""
    micros = int(END_OF_INPUT_TIME.timestamp()) * 1_000_000
    columns = []
    for field in schema.fields:
        if field.name in time_columns:
            value = F.timestamp_micros(F.lit(micros))
        elif field.name == "topic":
            value = F.lit(MARKER_TOPIC)
        elif field.dataType.typeName() in ("string",):
            value = F.lit("")
        elif field.dataType.typeName() in ("integer", "long", "short", "byte"):
            value = F.lit(-1)
        elif field.dataType.typeName() == "boolean":
            value = F.lit(False)
        else:
            value = F.lit(None)
        columns.append(value.cast(field.dataType).alias(field.name))
    return spark.range(1).select(*columns)


def signal_end_of_input(spark: SparkSession, control_dir: str, schema: StructType, time_columns: list[str]) -> bool:
    """Write the marker once; returns whether it was written now."""
    done = f"{control_dir}/_END_OF_INPUT"
    if path_exists(spark, done):
        return False
    marker_row(spark, schema, time_columns).coalesce(1).write.mode("append").parquet(control_dir)
    touch(spark, done)
    return True
