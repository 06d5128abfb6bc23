"""The detector as a Structured Streaming job.

Spark rejects analytic windows and exact distinct counts on streams, and the
detector's outputs are per window anyway, so the job first *closes* windows
and then runs the batch detector on each closed window:

1. decode the broker records and keep the accepted ones (a query of its own
   quarantines the others, see :func:`run_quarantine_stream`),
2. apply a watermark on broker time and group by (window, topic, partition,
   offset) in append mode. Every group holds exactly one message, so state is
   spread evenly whatever the key skew, and a group is emitted once, when the
   watermark passes its window's end. All groups of a window close in the
   same micro-batch because the query has a single watermark;
3. in ``foreachBatch``, run :func:`adsentry.operators.detector.detect` on
   the closed windows with arrival order ``(record_time, clicks after
   displays, topic, partition, offset)``, and commit stats, alerts and alert
   log lines under the batch id, so a replayed batch is skipped rather than
   written twice.

Topic partitions may lag behind one another. Given one stream per partition
(:func:`adsentry.sources.kafka.read_partition_streams`), each gets a watermark
of its own, and Spark closes windows by the slowest, so a partition that is
far behind loses nothing.

Plain per-key counters (address alerts, click alerts, click counts) need no
closing step: they are windowed streaming aggregates written by the file
sink, which is exactly-once with its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.functions import is_click
from adsentry.operators.alerts import alert_messages
from adsentry.operators.detector import (
    Detection,
    click_alerts_from_stats,
    detect,
    enrich_activity_stats,
    ip_alerts_from_counts,
)
from adsentry.rules import DETECTOR, DetectorRules
from adsentry.sinks.tables import commit_batch, read_commits
from adsentry.sources.wire import parse_messages
from adsentry.streaming.control import control_stream, signal_end_of_input
from adsentry.streaming.progress import read_progress, run_logged, start_logged

STREAM_STATS_COLUMNS = [
    "topic", "partition", "offset", "event_type", "uid", "event_time", "ip", "impression_id",
    "window_start", "ip_event_count", "reaction_time", "num_clicks",
]
_MESSAGE_FIELDS = [
    "topic", "partition", "offset", "record_time", "event_type", "uid", "event_time",
    "ip", "impression_id",
]


def arrival_order() -> Column:
    """Arrival order of decoded broker records: broker time, then clicks after
    other events, then topic, partition and offset."""
    return F.struct(
        F.col("record_time"),
        F.coalesce(is_click(), F.lit(False)),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
    )


def _decoded(raw_stream: DataFrame) -> DataFrame:
    return parse_messages(raw_stream).where(F.col("reject_reason").isNull()).select(*_MESSAGE_FIELDS)


def _raw_streams(raw: DataFrame | Sequence[DataFrame]) -> list[DataFrame]:
    return [raw] if isinstance(raw, DataFrame) else list(raw)


def watermarked_messages(
    spark: SparkSession, raw: DataFrame | Sequence[DataFrame], control_dir: str, rules: DetectorRules = DETECTOR
) -> DataFrame:
    """Accepted messages of one or more raw streams, each with its own watermark.

    Windows close when the slowest stream has passed them (Spark's default
    policy for several watermarks), so every stream must go on delivering.

    Each stream also reads the control folder. Continuous runs do so too (it
    stays empty), so a stopped continuous query can be resumed and finished as
    a bounded replay from the same checkpoint.
    """
    decoded = [_decoded(stream) for stream in _raw_streams(raw)]
    marked = [
        messages.unionByName(control_stream(spark, control_dir, messages.schema)).withWatermark("record_time", rules.watermark_delay)
        for messages in decoded
    ]
    return reduce(DataFrame.unionByName, marked)


@dataclass(frozen=True)
class DetectorStreamPaths:
    """Folders of one detector stream (each holds ``batch_id=N`` commits)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.root}/quarantine_checkpoint"

    @property
    def control(self) -> str:
        return f"{self.root}/control"

    @property
    def stats(self) -> str:
        return f"{self.root}/stats"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def alert_log(self) -> str:
        return f"{self.root}/alert_log"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"


def closed_windows(messages: DataFrame, rules: DetectorRules = DETECTOR) -> DataFrame:
    """Messages with a watermark, re-emitted once their broker-time window has closed."""
    fields = [c for c in messages.columns if c not in ("topic", "partition", "offset")]
    return (
        messages.groupBy(F.window("record_time", rules.window_duration).alias("_window"), "topic", "partition", "offset")
        .agg(F.first(F.struct(*fields)).alias("_m"))
        .select("topic", "partition", "offset", *[F.col(f"_m.{c}").alias(c) for c in fields])
    )


def enrich_closed_batch(batch: DataFrame, detection: Detection) -> DataFrame:
    """The events of a batch with their window's metrics, where those are cached.

    Cached tables are planned by their compressed size, by which metrics many
    times as large would be broadcast through the driver. They are shuffled
    instead, whatever their size.
    """
    shuffled = Detection(detection.ip_counts.hint("merge"), detection.user_stats.hint("merge"), detection.rules)
    return enrich_activity_stats(batch, detection.rules, "record_time", arrival_order(), shuffled).select(*STREAM_STATS_COLUMNS)


def _process_closed_batch(paths: DetectorStreamPaths, rules: DetectorRules, document_writer=None):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                # No window closed in this micro-batch: nothing to detect or commit.
                return
            suffix = f"batch_id={batch_id}"
            # The window metrics feed alerts, alert lines and stats; keep them
            # (aggregates, far smaller than the events) for this batch only.
            computed = detect(batch, rules, "record_time", arrival_order())
            detection = Detection(computed.ip_counts.persist(), computed.user_stats.persist(), rules)
            try:
                alerts = detection.alerts()
                commit_batch(alerts, f"{paths.alerts}/{suffix}")
                commit_batch(alert_messages(alerts).select("message"), f"{paths.alert_log}/{suffix}", fmt="text")
                commit_batch(enrich_closed_batch(batch, detection), f"{paths.stats}/{suffix}")
                if document_writer is not None:
                    committed = batch.sparkSession.read.schema(STREAM_STATS_SCHEMA).parquet(f"{paths.stats}/{suffix}")
                    document_writer(committed, batch_id)
            finally:
                detection.ip_counts.unpersist()
                detection.user_stats.unpersist()
        finally:
            batch.unpersist()

    return process


def query_name(root: str) -> str:
    return f"stream under {root}"


def replay_to_end(spark: SparkSession, writer, root: str, schema, input_in_one_batch: bool) -> int:
    """Consume the available input, then close every window; returns the rows
    dropped by the watermark.

    In general the end-of-input marker may only follow the input, so the query
    runs twice. When the source hands over all available input in its first
    micro-batch (a file source without a per-trigger limit), the marker can
    ride along in that batch and one run suffices.
    """
    writer = writer.trigger(availableNow=True)
    run = lambda: run_logged(spark, writer, f"{root}/progress", query_name(root))
    dropped = 0 if input_in_one_batch else run()
    signal_end_of_input(spark, f"{root}/control", schema, ["record_time", "event_time"])
    return dropped + run()


def run_quarantine_stream(raw_stream: DataFrame | Sequence[DataFrame], paths: DetectorStreamPaths, bounded: bool = True):
    """Write every record that breaks the wire format to the quarantine.

    The query has no watermark, so a record is kept however late it arrives.
    With ``bounded=False`` it runs on, beside the continuous detector, and the
    :class:`~pyspark.sql.streaming.StreamingQuery` is returned.
    """
    raw = reduce(DataFrame.unionByName, _raw_streams(raw_stream))
    rejected = parse_messages(raw).where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "record_time", "value", F.col("reject_reason").alias("reason")
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, f"{paths.quarantine}/batch_id={batch_id}")

    writer = rejected.writeStream.foreachBatch(commit).option("checkpointLocation", paths.quarantine_checkpoint)
    if not bounded:
        return writer.start()
    return writer.trigger(availableNow=True).start().awaitTermination()


def run_detector_stream(
    spark: SparkSession,
    raw_stream: DataFrame | Sequence[DataFrame],
    root: str,
    rules: DetectorRules = DETECTOR,
    bounded: bool = True,
    input_in_one_batch: bool = False,
    document_writer=None,
):
    """Run the detector over a stream of raw broker records, or over one
    stream per topic partition (see :func:`watermarked_messages`).

    ``document_writer(stats, batch_id)``, when given, also receives each
    micro-batch's enriched events, for example to index them in a search
    engine through its Spark connector under a stable document id (topic,
    partition, offset), so that a replayed batch overwrites its documents.

    With ``bounded=True`` (replays of a capture) the query consumes all
    available input and then closes every window (see ``replay_to_end``;
    ``input_in_one_batch`` declares that the source delivers everything in
    its first micro-batch); it returns the folders, rejected records
    quarantined among them. Otherwise it starts a continuous query and returns
    the :class:`~pyspark.sql.streaming.StreamingQuery`; start
    :func:`run_quarantine_stream` beside it. A restart with the same ``root``
    resumes from the checkpoint.
    """
    paths = DetectorStreamPaths(root)
    messages = watermarked_messages(spark, raw_stream, paths.control, rules)
    writer = (
        closed_windows(messages, rules)
        .writeStream.foreachBatch(_process_closed_batch(paths, rules, document_writer))
        .option("checkpointLocation", paths.checkpoint)
    )
    if not bounded:
        return start_logged(spark, writer, paths.progress, query_name(root))[0]
    run_quarantine_stream(raw_stream, paths)
    replay_to_end(spark, writer, root, messages.schema, input_in_one_batch)
    return paths


STREAM_STATS_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, event_type STRING, uid STRING, event_time TIMESTAMP, "
    "ip STRING, impression_id STRING, window_start TIMESTAMP, ip_event_count BIGINT, reaction_time DOUBLE, "
    "num_clicks BIGINT"
)
ALERT_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, pattern STRING, uid STRING, ip STRING, "
    "reaction_time DOUBLE, num_clicks BIGINT, ip_event_count BIGINT"
)
QUARANTINE_SCHEMA = "topic STRING, partition INT, offset BIGINT, record_time TIMESTAMP, value STRING, reason STRING"


def read_stream_stats(spark: SparkSession, paths: DetectorStreamPaths) -> DataFrame:
    return read_commits(spark, paths.stats, STREAM_STATS_SCHEMA)


def read_stream_alerts(spark: SparkSession, paths: DetectorStreamPaths) -> DataFrame:
    return read_commits(spark, paths.alerts, ALERT_SCHEMA)


def watermark_drops(spark: SparkSession, paths: DetectorStreamPaths) -> DataFrame:
    """Per micro-batch, over all runs: input rows, rows dropped as late, watermark and rows kept in state."""
    return read_progress(spark, paths.progress)


def read_stream_quarantine(spark: SparkSession, paths: DetectorStreamPaths) -> DataFrame:
    return read_commits(spark, paths.quarantine, QUARANTINE_SCHEMA)


# Windowed counters written by the exactly-once file sink.

def _run_windowed_sink(
    spark: SparkSession,
    raw_stream: DataFrame | Sequence[DataFrame],
    root: str,
    build,
    rules: DetectorRules,
    bounded: bool,
    input_in_one_batch: bool,
):
    decoded = watermarked_messages(spark, raw_stream, f"{root}/control", rules)
    result = build(decoded)
    writer = (
        result.writeStream.format("parquet")
        .option("path", f"{root}/output")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    if not bounded:
        return start_logged(spark, writer, f"{root}/progress", query_name(root))[0]
    replay_to_end(spark, writer, root, decoded.schema, input_in_one_batch)
    return f"{root}/output"


def _window_columns() -> list[Column]:
    return [F.col("_window.start").alias("window_start"), F.col("_window.end").alias("window_end")]


def _ip_counts_stream(rules: DetectorRules):
    def build(decoded: DataFrame) -> DataFrame:
        counts = (
            decoded.where(F.col("ip").isNotNull())
            .groupBy(F.window("record_time", rules.window_duration).alias("_window"), "ip")
            .agg(F.count(F.lit(1)).alias("ip_event_count"))
            .select(*_window_columns(), "ip", "ip_event_count")
        )
        return ip_alerts_from_counts(counts, rules)

    return build


def _click_counts_stream(rules: DetectorRules, alerts_only: bool):
    def build(decoded: DataFrame) -> DataFrame:
        counts = (
            decoded.where(F.col("uid").isNotNull())
            .groupBy(F.window("record_time", rules.window_duration).alias("_window"), "uid")
            .agg(F.count_if(is_click()).alias("num_clicks"))
            .select(*_window_columns(), "uid", "num_clicks")
        )
        return click_alerts_from_stats(counts, rules) if alerts_only else counts

    return build


def run_ip_alerts_stream(
    spark, raw_stream, root, rules: DetectorRules = DETECTOR, bounded: bool = True, input_in_one_batch: bool = False
):
    """Address alerts, appended as their windows close."""
    return _run_windowed_sink(spark, raw_stream, root, _ip_counts_stream(rules), rules, bounded, input_in_one_batch)


def run_click_alerts_stream(
    spark, raw_stream, root, rules: DetectorRules = DETECTOR, bounded: bool = True, input_in_one_batch: bool = False
):
    """Click alerts, appended as their windows close."""
    return _run_windowed_sink(spark, raw_stream, root, _click_counts_stream(rules, True), rules, bounded, input_in_one_batch)


def run_user_click_counts_stream(
    spark, raw_stream, root, rules: DetectorRules = DETECTOR, bounded: bool = True, input_in_one_batch: bool = False
):
    """Final click count per (window, user), one row per closed window."""
    return _run_windowed_sink(spark, raw_stream, root, _click_counts_stream(rules, False), rules, bounded, input_in_one_batch)


__all__ = [
    "DetectorStreamPaths",
    "arrival_order",
    "closed_windows",
    "read_stream_alerts",
    "read_stream_quarantine",
    "read_stream_stats",
    "run_click_alerts_stream",
    "run_detector_stream",
    "run_ip_alerts_stream",
    "run_quarantine_stream",
    "run_user_click_counts_stream",
    "watermark_drops",
    "watermarked_messages",
]
