"""Streaming jobs: stream equals batch across several micro-batches, late
data is dropped as the watermark says, and restarts neither lose nor repeat
output."""

from __future__ import annotations

import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from adsentry.operators.detector import Detection, detect, enrich_activity_stats, fraud_alerts
from adsentry.rules import DetectorRules
from adsentry.sinks.tables import commit_batch, upsert_by_key
from adsentry.sources.tables import RAW_MESSAGE_SCHEMA, TEXT_LINE_SCHEMA
from adsentry.streaming import detector as sd
from adsentry.streaming.text import current_counts, run_word_count_stream
from adsentry.operators.wordcount import word_count
from tests.builders import BASE, reaction_case

_RAW_ARROW = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("record_time", pa.timestamp("us", tz="UTC")), ("value", pa.string()),
])


def _message(kind, uid, seconds, ip, imp):
    return json.dumps({"eventType": kind, "uid": uid, "timestamp": BASE + seconds, "ip": ip, "impressionId": imp})


def _write_file(folder, index, rows):
    """One parquet file of raw messages; files are read in index order."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "topic": [r[0] for r in rows], "partition": [r[1] for r in rows], "offset": [r[2] for r in rows],
            "record_time": [(BASE + r[3]) * 1_000_000 for r in rows], "value": [r[4] for r in rows],
        },
        schema=_RAW_ARROW,
    )
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _stream(spark, folder):
    return spark.readStream.schema(RAW_MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _late_data_files(folder):
    """A visitor's three clicks, then two files that move the watermark to 1505 s,
    then a click at 250 s (window closed) and one at 1310 s (window still open)."""
    def row(kind, offset, seconds, item):
        topic = "displays" if kind == "display" else "clicks"
        return topic, 0, offset, seconds, _message(kind, "visitor", seconds, "192.0.2.7", item)

    _write_file(folder, 0, [row("display", 0, 200, "banner"), row("click", 0, 204, "banner"),
                            row("click", 1, 211, "banner"), row("display", 1, 300, "video"), row("click", 2, 302, "video")])
    _write_file(folder, 1, [row("display", 10, 1505, "coupon")])
    _write_file(folder, 2, [row("display", 11, 1506, "poster")])
    _write_file(folder, 3, [row("click", 12, 250, "banner"), row("click", 13, 1310, "coupon")])
    _write_file(folder, 4, [row("display", 14, 7300, "banner")])


def test_click_counts_stream_drops_only_rows_of_closed_windows(spark, scratch):
    src = os.path.join(scratch, "src")
    _late_data_files(src)
    out = sd.run_user_click_counts_stream(spark, _stream(spark, src), os.path.join(scratch, "job"))
    got = sorted((r["window_start"].timestamp() - BASE, r["num_clicks"]) for r in spark.read.parquet(out).collect())
    # The click at 250 s arrives after its window closed; the click at 1310 s is behind the
    # watermark but its window is still open, so it counts.
    assert got == [(0, 3), (1200, 1), (7200, 0)]


def _capture_files(spark, folder, data_dir, pieces):
    """Split the stored raw messages into ``pieces`` files in broker-time order."""
    raw = spark.read.schema(RAW_MESSAGE_SCHEMA).parquet(f"{data_dir}/raw_messages.parquet").toPandas()
    raw = raw.sort_values(["record_time", "topic", "partition", "offset"]).reset_index(drop=True)
    size = len(raw) // pieces + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(pieces):
        part = raw.iloc[i * size:(i + 1) * size]
        table = pa.Table.from_pandas(part, preserve_index=False).cast(_RAW_ARROW)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return raw


def test_commit_batch_skips_a_replayed_batch(spark, scratch):
    rows = reaction_case(spark)
    path = os.path.join(scratch, "batch_id=0")
    assert commit_batch(rows, path)
    assert not commit_batch(rows, path)
    assert spark.read.parquet(path).count() == 7


def test_commit_batch_replaces_rows_of_an_attempt_without_marker(spark, scratch):
    rows = reaction_case(spark)
    for fmt in ("parquet", "text"):
        path = os.path.join(scratch, fmt)
        out = rows if fmt == "parquet" else rows.select("impression_id")
        out.write.format(fmt).save(path)  # stopped before the marker
        assert commit_batch(out, path, fmt)
        assert spark.read.format(fmt).load(path).count() == 7


def test_stream_replays_do_not_depend_on_files_and_follow_changes(spark, scratch):
    """Alerts equal those of one file when the rows lie in 60 files in storage order; added files count."""
    from adsentry.plans import messages
    from tests.conftest import data_dir

    raw = spark.read.schema(RAW_MESSAGE_SCHEMA).parquet(f"{data_dir('sf0.001')}/raw_messages.parquet").toPandas()
    raw = raw.sort_values(["topic", "partition", "offset"])
    folder = os.path.join(scratch, "tables", "raw_messages.parquet")
    os.makedirs(folder)

    def write(pieces):
        for i in pieces:
            table = pa.Table.from_pandas(raw.iloc[i::60] if i % 2 else raw.iloc[i::60][::-1], preserve_index=False)
            pq.write_table(table.cast(_RAW_ARROW), os.path.join(folder, f"part-{i:04d}.parquet"))
            os.utime(os.path.join(folder, f"part-{i:04d}.parquet"), (1_700_000_000 + i * 37 % 60,) * 2)

    write(range(30))
    half = messages.user_click_counts_stream(spark, os.path.dirname(folder)).collect()
    write(range(30, 60))
    whole = messages.user_click_counts_stream(spark, os.path.dirname(folder)).collect()
    single = messages.user_click_counts_stream(spark, data_dir("sf0.001")).collect()
    assert len(half) < len(whole)
    assert sorted(map(tuple, whole)) == sorted(map(tuple, single))


def test_upsert_by_key_is_idempotent_and_updates(spark, scratch):
    target = os.path.join(scratch, "table")
    rows = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1"), (3, "c", "d2")], "doc_id long, v string, day string")
    upsert_by_key(rows, target, "doc_id", "day")
    upsert_by_key(rows, target, "doc_id", "day")
    assert sorted(map(tuple, spark.read.parquet(target).select("doc_id", "v", "day").collect())) == [
        (1, "a", "d1"), (2, "b", "d1"), (3, "c", "d2")
    ]
    update = spark.createDataFrame([(2, "B", "d1"), (4, "e", "d1")], "doc_id long, v string, day string")
    upsert_by_key(update, target, "doc_id", "day")
    assert sorted(map(tuple, spark.read.parquet(target).select("doc_id", "v", "day").collect())) == [
        (1, "a", "d1"), (2, "B", "d1"), (3, "c", "d2"), (4, "e", "d1")
    ]


def test_word_count_stream_keeps_counts_across_restarts(spark, scratch):
    src = os.path.join(scratch, "lines")
    lines = [[(0, "a b a"), (1, "")], [(2, "b  c"), (3, "   ")], [(4, "A a")]]
    root = os.path.join(scratch, "job")
    for i, chunk in enumerate(lines):
        spark.createDataFrame(chunk, TEXT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        updates = run_word_count_stream(spark.readStream.schema(TEXT_LINE_SCHEMA).parquet(src), root)
    streamed = sorted(map(tuple, current_counts(spark, updates).collect()))
    batch = sorted(map(tuple, word_count(spark.read.parquet(src)).collect()))
    assert streamed == batch == [("", 1), ("A", 1), ("a", 3), ("b", 2), ("c", 1)]


def test_watermark_drops_are_recorded(spark, scratch):
    src = os.path.join(scratch, "src")
    _late_data_files(src)
    paths = sd.run_detector_stream(spark, _stream(spark, src), os.path.join(scratch, "job"))
    drops = sd.watermark_drops(spark, paths).agg(F.sum("rows_dropped_by_watermark")).first()[0]
    assert drops == 1


def _two_phase_capture(spark, scratch):
    """Raw messages of the smallest table set in four files; the first two
    are present at the first run, the rest arrive before the second."""
    from tests.conftest import data_dir

    staging = os.path.join(scratch, "staging")
    raw = _capture_files(spark, staging, data_dir("sf0.001"), 4)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    files = sorted(os.listdir(staging))
    return raw, staging, src, files


def _move(staging, src, name):
    """Make one staged file visible to the stream (copied, keeping its time)."""
    shutil.copy2(os.path.join(staging, name), os.path.join(src, name))


def test_archive_resumes_without_loss_or_duplicates(spark, scratch):
    from adsentry.streaming.raw import read_archive_ledger, run_activity_log_archive

    raw, staging, src, files = _two_phase_capture(spark, scratch)
    root = os.path.join(scratch, "job")
    for name in files[:2]:
        _move(staging, src, name)
    run_activity_log_archive(_stream(spark, src), root)
    for name in files[2:]:
        _move(staging, src, name)
    run_activity_log_archive(_stream(spark, src), root)
    run_activity_log_archive(_stream(spark, src), root)
    ledger = read_archive_ledger(spark, root)
    assert ledger.count() == int(raw["value"].notna().sum())
    assert ledger.select("topic", "partition", "offset").distinct().count() == ledger.count()
    lines = spark.read.text(os.path.join(root, "archive"))
    assert lines.count() == ledger.count()


def test_raw_index_resumes_and_counts_rejects(spark, scratch):
    from adsentry.streaming.raw import read_raw_index, rejected_record_count, run_raw_event_indexing

    raw, staging, src, files = _two_phase_capture(spark, scratch)
    root = os.path.join(scratch, "job")
    for name in files[:2]:
        _move(staging, src, name)
    run_raw_event_indexing(_stream(spark, src), root)
    for name in files[2:]:
        _move(staging, src, name)
    run_raw_event_indexing(_stream(spark, src), root)
    index = read_raw_index(spark, root)
    assert index.select("topic", "partition", "offset").distinct().count() == index.count()
    assert index.count() + rejected_record_count(spark, root) == len(raw)


def test_replay_backfill_stream_equals_batch_marking(spark, scratch):
    from adsentry.operators.lateness import replay_detection_backfill
    from adsentry.sources.tables import ACTIVITY_SCHEMA
    from adsentry.streaming import replay
    from tests.conftest import data_dir

    acts = spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{data_dir('sf0.01')}/activities.parquet")
    src = os.path.join(scratch, "archive")
    # The archive in arrival order, split into files of consecutive seq ranges.
    os.makedirs(src)
    for i, (lo, hi) in enumerate([(0, 4000), (4000, 9000), (9000, 10**12)]):
        written = os.path.join(scratch, f"part{i}")
        acts.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.parquet(written)
        (name,) = [n for n in os.listdir(written) if n.endswith(".parquet")]
        path = os.path.join(src, f"part-{i:04d}.parquet")
        shutil.copy2(os.path.join(written, name), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = spark.readStream.schema(ACTIVITY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    root = replay.run_replay_backfill(spark, stream, os.path.join(scratch, "job"), block_size=1000)
    streamed = sorted(map(tuple, replay.backfill_alerts(spark, root, ACTIVITY_SCHEMA).collect()))
    batch = sorted(map(tuple, replay_detection_backfill(acts, materialize=False).collect()))
    assert streamed == batch
    assert replay.late_rows_dropped(spark, root) > 0


def test_detector_stream_progress_counts_every_message(spark):
    from adsentry.plans import messages
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    progress = messages.detector_stream_watermark_drops(spark, folder)
    total_input = progress.agg(F.sum("num_input_rows")).first()[0]
    raw = spark.read.schema(RAW_MESSAGE_SCHEMA).parquet(f"{folder}/raw_messages.parquet").count()
    # Every record plus the end-of-input marker went through the query once.
    assert total_input == raw + 1
    assert progress.agg(F.sum("rows_dropped_by_watermark")).first()[0] == 0


def test_counts_accumulate_across_micro_batches(spark, scratch):
    # Two events of an address and three clicks of a user, then one more of each
    # in a later micro-batch of the same window: the counts reach 3 and 4.
    src = os.path.join(scratch, "src")
    first = [("displays", 0, i, 10 + i, _message("display", f"u{i}", 10 + i, "10.0.0.5", f"i{i}")) for i in range(2)]
    first += [("clicks", 0, 10 + i, 20 + i, _message("click", "clicker", 20 + i, f"10.1.0.{i}", f"c{i}")) for i in range(3)]
    _write_file(src, 0, first)
    _write_file(src, 1, [("displays", 0, 2, 30, _message("display", "u9", 30, "10.0.0.5", "i9")),
                         ("clicks", 0, 13, 31, _message("click", "clicker", 31, "10.1.0.9", "c9"))])
    ips = sd.run_ip_alerts_stream(spark, _stream(spark, src), os.path.join(scratch, "ips"),
                                  rules=DetectorRules(ip_event_limit=3))
    assert [(r["ip"], r["ip_event_count"]) for r in spark.read.parquet(ips).collect()] == [("10.0.0.5", 3)]
    clicks = sd.run_user_click_counts_stream(spark, _stream(spark, src), os.path.join(scratch, "clicks"))
    got = {r["uid"]: r["num_clicks"] for r in spark.read.parquet(clicks).collect()}
    assert got["clicker"] == 4 and got["u0"] == 0


def test_reaction_delay_is_absolute(spark):
    from adsentry.functions import seconds_between

    base = 1_700_000_041
    row = spark.range(1).select(
        *[F.abs(seconds_between(F.timestamp_seconds(F.lit(base + d)), F.timestamp_seconds(F.lit(base)))).alias(f"d{i}")
          for i, d in enumerate((0, 7, -12))]
    ).first()
    assert (row["d0"], row["d1"], row["d2"]) == (0.0, 7.0, 12.0)


def test_document_upsert_job_rerun_changes_nothing(spark):
    from adsentry.plans import detection
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    first = sorted(map(tuple, detection.stat_documents_upsert(spark, folder).collect()))
    again = sorted(map(tuple, detection.stat_documents_upsert(spark, folder).collect()))
    assert first == again
    assert len({row[0] for row in first}) == len(first)


def test_detector_stream_hands_stats_to_a_document_writer(spark, scratch):
    src = os.path.join(scratch, "src")
    _late_data_files(src)
    seen = []

    def index_documents(stats, batch_id):
        seen.append((batch_id, stats.count()))

    paths = sd.run_detector_stream(spark, _stream(spark, src), os.path.join(scratch, "job"),
                                   document_writer=index_documents)
    assert sum(n for _, n in seen) == sd.read_stream_stats(spark, paths).count() > 0


def test_late_rejected_records_are_quarantined(spark, scratch):
    src = os.path.join(scratch, "src")
    _late_data_files(src)
    _write_file(src, 5, [("clicks", 0, 20, 10, "not json")])  # its window closed long ago
    paths = sd.run_detector_stream(spark, _stream(spark, src), os.path.join(scratch, "job"))
    sd.run_detector_stream(spark, _stream(spark, src), os.path.join(scratch, "job"))
    rejected = sd.read_stream_quarantine(spark, paths).collect()
    assert [(r.topic, r.offset, r.value, r.reason) for r in rejected] == [("clicks", 20, "not json", "malformed")]


def test_dashboard_panels_run_on_streamed_documents(spark):
    from adsentry.operators.dashboard import ctr_headline, metric_filter, top_ips
    from adsentry.operators.documents import panel_documents
    from adsentry.plans import messages
    from tests.conftest import data_dir

    documents = messages.dashboard_documents_stream(spark, data_dir("sf0.001"))
    rows = sorted(map(str, documents.collect()))
    assert rows == sorted(map(str, messages.dashboard_documents_stream(spark, data_dir("sf0.001")).collect()))
    panels = metric_filter(panel_documents(documents))
    assert ctr_headline(panels).count() == 1
    assert top_ips(panels).count() > 0


def test_stream_table_reads_a_table_folder(spark, scratch):
    from adsentry.sources.tables import read_table, stream_table
    from tests.conftest import data_dir

    folder = os.path.join(scratch, "tables")
    lines = read_table(spark, data_dir("sf0.001"), "text_lines")
    lines.repartition(3).write.parquet(os.path.join(folder, "text_lines.parquet"))
    updates = run_word_count_stream(stream_table(spark, folder, "text_lines", max_files_per_trigger=1),
                                    os.path.join(scratch, "job"))
    assert sorted(map(tuple, current_counts(spark, updates).collect())) == sorted(
        map(tuple, word_count(lines).collect())
    )


def test_cached_metrics_of_a_batch_are_never_broadcast(spark):
    arrived = [F.lit("displays").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset")]
    batch = reaction_case(spark).select("*", *arrived).drop("seq").persist()
    found = detect(batch, DetectorRules(), "record_time", sd.arrival_order())
    cached = Detection(found.ip_counts.persist(), found.user_stats.persist(), found.rules)
    assert cached.ip_counts.count() == 3 and cached.user_stats.count() == 1  # their sizes are known now
    enriched = sd.enrich_closed_batch(batch, cached)
    nodes = json.loads(enriched._jdf.queryExecution().sparkPlan().toJSON())
    joins = [node["class"].rsplit(".", 1)[-1] for node in nodes if "Join" in node["class"].rsplit(".", 1)[-1]]
    assert joins == ["SortMergeJoinExec", "SortMergeJoinExec"]
    assert {(r.offset, r.ip_event_count, r.reaction_time, r.num_clicks) for r in enriched.collect()} == {
        (1, 3, 1.75, 4), (2, 3, 1.75, 4), (3, 3, 1.75, 4), (4, 2, 1.75, 4), (5, 2, 1.75, 4), (6, 2, 1.75, 4), (7, 2, 1.75, 4),
    }
    for table in (batch, cached.ip_counts, cached.user_stats):
        table.unpersist()
