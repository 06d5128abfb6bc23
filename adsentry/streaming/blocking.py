"""Turning away traffic of alerted users and addresses while it flows.

Windows close as in the detector's stream. Each closed micro-batch is searched
for alerts first; then its messages are checked against the alerts of all
windows so far. An alert blocks its user or address from the end of its window
on, so the messages of a window are judged only by windows before it, and the
result does not depend on how the input is split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.operators.detector import fraud_alerts
from adsentry.rules import DETECTOR, DetectorRules
from adsentry.sinks.tables import commit_batch, read_commits
from adsentry.streaming.detector import (
    ALERT_SCHEMA, arrival_order, closed_windows, query_name, replay_to_end, watermarked_messages,
)
from adsentry.streaming.progress import start_logged

JUDGED_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, record_time TIMESTAMP, event_type STRING, uid STRING, event_time TIMESTAMP, "
    "ip STRING, impression_id STRING, blocked BOOLEAN, blocked_since TIMESTAMP"
)


def judge_messages(messages: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``blocked_since`` (the end of the first alerted window) to ``messages``."""
    since = lambda name: alerts.where(F.col(name).isNotNull()).groupBy(F.col(name).alias(f"alerted_{name}")).agg(
        F.min("window_end").alias(f"{name}_since")
    )
    users, addresses = since("uid"), since("ip")
    first = F.least("uid_since", "ip_since")
    blocked = F.coalesce(first <= F.col("record_time"), F.lit(False))
    return (
        messages.join(users, F.col("uid") == F.col("alerted_uid"), "left")
        .join(addresses, F.col("ip") == F.col("alerted_ip"), "left")
        .select(*messages.columns, blocked.alias("blocked"), F.when(blocked, first).alias("blocked_since"))
    )


def run_blocking_stream(
    spark: SparkSession, raw_stream: DataFrame | Sequence[DataFrame], root: str, rules: DetectorRules = DETECTOR,
    bounded: bool = True, input_in_one_batch: bool = False,
):
    """Write messages that pass to ``passed`` and the others to ``blocked``, both under ``root``.

    Blocked messages still count in detection. Arguments are those of
    :func:`adsentry.streaming.detector.run_detector_stream`.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            suffix = f"batch_id={batch_id}"
            commit_batch(fraud_alerts(batch, rules, arrival=arrival_order()), f"{root}/alerts/{suffix}")
            judged = judge_messages(batch, read_commits(batch.sparkSession, f"{root}/alerts", ALERT_SCHEMA)).persist()
            commit_batch(judged.where("not blocked"), f"{root}/passed/{suffix}")
            commit_batch(judged.where("blocked"), f"{root}/blocked/{suffix}")
            judged.unpersist()
        finally:
            batch.unpersist()

    messages = watermarked_messages(spark, raw_stream, f"{root}/control", rules)
    writer = closed_windows(messages, rules).writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    if not bounded:
        return start_logged(spark, writer, f"{root}/progress", query_name(root))[0]
    replay_to_end(spark, writer, root, messages.schema, input_in_one_batch)
    return root


def read_judged_messages(spark: SparkSession, root: str) -> DataFrame:
    """All messages, those that passed and those that were blocked."""
    return read_commits(spark, f"{root}/passed", JUDGED_SCHEMA).unionByName(read_commits(spark, f"{root}/blocked", JUDGED_SCHEMA))
