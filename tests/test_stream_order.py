"""Streams whose input comes out of order: captures replayed in slices of
time, topic partitions that lag behind, and complete records of late rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from adsentry.operators.detector import fraud_alerts, user_click_counts
from adsentry.sources.tables import RAW_MESSAGE_SCHEMA, TEXT_LINE_SCHEMA
from adsentry.streaming import detector as sd
from adsentry.streaming import slices
from adsentry.streaming.progress import read_progress, run_logged
from tests.conftest import data_dir
from tests.test_streaming import _message, _write_file


def test_slices_hold_consecutive_times(spark, scratch):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("seq"))
    assert slices.write_slices(rows, scratch + "/slices", "seq", 7)
    files = sorted((os.path.getmtime(f.path), f.path) for f in os.scandir(scratch + "/slices") if f.name.endswith(".parquet"))
    values = [pq.read_table(path)["seq"].to_pylist() for _, path in files]
    assert len(values) == 7 and sum(map(len, values)) == 1000
    assert all(max(a) < min(b) for a, b in zip(values, values[1:]))


def _lagging_partitions(folder):
    """Two partitions with a click every minute; the second arrives 15 minutes after the first."""
    for step in range(60):
        at = 60 * step
        _write_file(f"{folder}/0", step, [("clicks", 0, step, at, _message("click", "early", at, "192.0.2.1", "a"))])
        behind = [("clicks", 1, step, at - 900, _message("click", "late", at - 900, "192.0.2.2", "b"))]
        _write_file(f"{folder}/1", step, behind if at >= 900 else [("clicks", 1, step, 0, _message("click", "late", 0, "192.0.2.2", "b"))])


def test_a_partition_that_lags_behind_loses_nothing(spark, scratch):
    _lagging_partitions(f"{scratch}/source")
    read = lambda i: spark.readStream.schema(RAW_MESSAGE_SCHEMA).option("maxFilesPerTrigger", 3).parquet(f"{scratch}/source/{i}")
    results = {}
    for job, raw in {"each": lambda: [read(0), read(1)], "merged": lambda: read(0).unionByName(read(1))}.items():
        root = f"{scratch}/{job}"
        query = sd.run_user_click_counts_stream(spark, raw(), root, bounded=False)
        query.processAllAvailable()
        query.stop()
        out = sd.run_user_click_counts_stream(spark, raw(), root)
        dropped = read_progress(spark, f"{root}/progress").agg(F.sum("rows_dropped_by_watermark")).first()[0]
        clicks = spark.read.parquet(out).groupBy("uid").agg(F.sum("num_clicks")).collect()
        results[job] = dict(map(tuple, clicks)), dropped > 0
    assert results["each"] == ({"early": 60, "late": 60}, False)
    # One watermark for both follows the faster partition.
    assert results["merged"][1] and results["merged"][0]["late"] < 60


def test_every_micro_batch_is_on_record(spark, scratch):
    os.makedirs(f"{scratch}/lines")
    for i in range(120):
        path = f"{scratch}/lines/part-{i:04d}.parquet"
        pq.write_table(pa.table({"line_id": [i], "value": [f"line {i}"]}), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    lines = spark.readStream.schema(TEXT_LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/lines")
    writer = lines.writeStream.format("noop").option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True)
    assert run_logged(spark, writer, f"{scratch}/progress", "lines") == 0
    progress = read_progress(spark, f"{scratch}/progress")
    assert progress.agg(F.countDistinct("batch_id"), F.sum("num_input_rows")).first() == (120, 120)
