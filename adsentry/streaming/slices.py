"""Replays of large captures in slices of consecutive times.

A stored capture is ordered by topic and partition, so a stream that read it
file by file would jump back and forth in time and drop most of it as late.
Read at once, it would keep every window of the capture in state. Instead, it
is written again in files that each hold one stretch of time, and the stream
takes one file per micro-batch: nothing is late, and only the windows around
the present slice are open.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from adsentry.sources.tables import SCHEMAS, read_table, stream_table, table_path
from adsentry.storage import input_digest, order_files, path_exists, state_dir, touch

# Rows of one slice; a capture up to this size is read at once.
SLICE_ROWS = 5_000_000
_DONE = "_SLICED"


def write_slices(rows: DataFrame, folder: str, order_col: str, slices: int) -> bool:
    """Write ``rows`` in files that a file stream reads in ascending ``order_col``.

    File streams go by modification time, which is set here file by file.
    Returns whether the file system keeps such times; if not, the files are no
    replay.
    """
    spark = rows.sparkSession
    if path_exists(spark, f"{folder}/{_DONE}"):
        return True
    rows.repartitionByRange(slices, order_col).write.mode("overwrite").parquet(folder)
    kept = order_files(spark, folder)
    if kept:
        touch(spark, f"{folder}/{_DONE}")
    return kept


def replay_table(
    spark: SparkSession, data_dir: str, name: str, order_col: str, slice_rows: int | None = None
) -> tuple[DataFrame, bool]:
    """A stored table as a stream in ascending ``order_col``, and whether it comes in one micro-batch.

    The slices are written once per capture and shared by all jobs that replay
    it.
    """
    rows = read_table(spark, data_dir, name)
    slice_rows = slice_rows or SLICE_ROWS
    slices = math.ceil(rows.count() / slice_rows)
    if slices > 1:
        digest = input_digest(spark, table_path(data_dir, name))
        folder = f"{state_dir(spark, 'slices', data_dir, name, digest, order_col, slice_rows)}/{name}"
        if write_slices(rows, folder, order_col, slices):
            return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder), False
    return stream_table(spark, data_dir, name), True
