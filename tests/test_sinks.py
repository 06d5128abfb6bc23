"""Sinks that grow or change over several runs, on small invented rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adsentry.operators.dashboard import time_filter
from adsentry.sinks.tables import append_text_log, upsert_by_key
from adsentry.sources.tables import RAW_MESSAGE_SCHEMA
from adsentry.streaming.raw import run_console_echo

DOCUMENT = "doc_id long, v string, event_date date"


def _documents(spark, *rows):
    return spark.createDataFrame(rows, "doc_id long, v string, day string").select("doc_id", "v", F.to_date("day").alias("event_date"))


def test_a_document_that_changes_its_date_is_stored_once(spark, scratch):
    target = os.path.join(scratch, "table")
    stored = lambda: sorted((r["doc_id"], r["v"], str(r["event_date"])) for r in spark.read.parquet(target).collect())
    upsert_by_key(_documents(spark, (1, "a", "2026-04-09"), (2, "b", "2026-04-09"), (3, "c", "2026-04-10"), (4, "d", None)), target, "doc_id", "event_date")
    moved = _documents(spark, (1, "A", "2026-04-11"), (3, "C", "2026-04-11"), (5, "e", None))
    expected = [(1, "A", "2026-04-11"), (2, "b", "2026-04-09"), (3, "C", "2026-04-11"), (4, "d", "None"), (5, "e", "None")]
    for _ in range(2):
        upsert_by_key(moved, target, "doc_id", "event_date")
        assert stored() == expected


def test_a_time_range_reads_only_its_days(spark, scratch):
    target = os.path.join(scratch, "index")
    days = [f"2026-04-{day:02d}" for day in range(1, 10)]
    index = _documents(spark, *((i, "x", day) for i, day in enumerate(days))).withColumn("timestamp", F.to_timestamp("event_date"))
    index.write.partitionBy("event_date").parquet(target)
    chosen = time_filter(spark.read.parquet(target), "2026-04-03 00:00:00", "2026-04-04T23:30:00-02:00", "timestamp")
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-04-03" in plan
    assert sorted(r["doc_id"] for r in chosen.collect()) == [2, 3, 4]


def test_text_log_grows_by_run(spark, scratch):
    log = os.path.join(scratch, "log")
    lines = lambda *values: spark.createDataFrame([(v,) for v in values], "message string")
    assert append_text_log(lines("first", "with\nbreak"), "message", log, "a")
    assert append_text_log(lines("second"), "message", log, "b")
    assert not append_text_log(lines("second"), "message", log, "b")
    assert sorted(r["value"] for r in spark.read.text(log).collect()) == ["first", "second", "with\\nbreak"]


def test_the_echo_shows_every_value(spark, scratch):
    rows = spark.range(500).select(
        F.lit("clicks").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.col("id")).alias("record_time"), F.format_string("value %d", "id").alias("value"),
    )
    rows.write.parquet(f"{scratch}/source")
    shown = f"{scratch}/shown"

    def show(row):
        with open(shown, "a") as out:
            out.write(row["value"] + "\n")

    for _ in range(2):
        run_console_echo(spark.readStream.schema(RAW_MESSAGE_SCHEMA).parquet(f"{scratch}/source"), scratch, show=show)
    with open(shown) as lines:
        assert sorted(lines.read().split("\n")[:-1]) == sorted(f"value {i}" for i in range(500))
