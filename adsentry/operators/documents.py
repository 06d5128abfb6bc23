"""Index documents: enriched-event documents under their wire names, and raw
documents of the topic values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsentry.functions import split_dropping_trailing_empty, utc_date
from adsentry.operators.detector import with_window_start
from adsentry.rules import DETECTOR, DetectorRules
from adsentry.sources.tables import STAT_DOCUMENT_COLUMNS

STAT_DOCUMENT_WIRE_COLUMNS = [
    "doc_id", "timestamp", "eventType", "uid", "ip", "impressionId",
    "numIpByUid", "reactionTime", "numClicks", "event_date",
]


def message_document_id() -> Column:
    """The id of a streamed event's document: its message's place in the broker."""
    return F.concat_ws("-", "topic", "partition", "offset")


def stat_documents(stats: DataFrame, id_col: str = "seq", keep: Sequence[str] = ()) -> DataFrame:
    """Enriched events as index documents with a stable id.

    ``numIpByUid`` holds the events of the row's address in its window, as
    the index has always named it. Copies of one event (equal id) make one
    document. The columns named in ``keep`` stay as they are.
    """
    return stats.select(
        *keep,
        F.col(id_col).alias("doc_id"),
        F.col("event_time").alias("timestamp"),
        F.col("event_type").alias("eventType"),
        "uid",
        "ip",
        F.col("impression_id").alias("impressionId"),
        F.col("ip_event_count").cast("int").alias("numIpByUid"),
        F.col("reaction_time").alias("reactionTime"),
        F.col("num_clicks").cast("int").alias("numClicks"),
        utc_date("event_time").alias("event_date"),
    ).dropDuplicates(["doc_id"])


def panel_documents(documents: DataFrame) -> DataFrame:
    """Index documents under the names that the dashboard's panels use."""
    return documents.select(
        F.col("timestamp").alias("event_time"),
        F.col("eventType").alias("event_type"),
        "uid",
        "ip",
        F.col("impressionId").alias("impression_id"),
        F.col("numIpByUid").cast("bigint").alias("ip_event_count"),
        F.col("reactionTime").alias("reaction_time"),
        F.col("numClicks").cast("bigint").alias("num_clicks"),
    )


def index_gaps(documents: DataFrame, rules: DetectorRules = DETECTOR) -> DataFrame:
    """Per window of event time, documents the index holds twice or lost.

    Every document stores how many events its address had in the window, so
    the highest stored count tells how many documents the address should have.
    A surplus at one address never offsets a gap at another. An address that
    lost all its documents leaves no trace and counts nowhere.
    """
    columns = ["window_start", *STAT_DOCUMENT_COLUMNS]
    distinct = with_window_start(documents, rules, "event_time").groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    addresses = distinct.groupBy("window_start", "ip").agg(
        F.sum("_copies").alias("_documents"),
        F.count(F.lit(1)).alias("_found"),
        F.max("ip_event_count").alias("_expected"),
    )
    missing = F.greatest(F.col("_expected") - F.col("_found"), F.lit(0))
    return addresses.groupBy("window_start").agg(
        F.sum("_documents").alias("num_documents"),
        F.sum(F.col("_documents") - F.col("_found")).alias("num_copies"),
        F.sum("_expected").alias("num_expected"),
        F.sum(missing).alias("num_missing"),
        F.count_if(missing > 0).alias("incomplete_ips"),
    )


def raw_documents(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Split each value into comma fragments after dropping its first and last
    character; ``timestamp`` is a one-element list of the third fragment (key
    text included). Adds ``is_document``: false for null values and values
    with fewer than three fragments."""
    value = F.col(value_col)
    inner = F.substring(value, 2, F.greatest(F.length(value) - 2, F.lit(0)))
    fragments = split_dropping_trailing_empty(inner, ",")
    return raw.select(
        "*",
        fragments.alias("data"),
        F.array(F.get(fragments, 2)).alias("timestamp"),
        F.coalesce(F.size(fragments) >= 3, F.lit(False)).alias("is_document"),
    )


# Reference SQL (DuckDB, over a view ``stat_documents``) for the tests.
INDEX_GAPS_SQL = """
WITH d AS (SELECT to_timestamp(floor(epoch_us(event_time) / 600000000) * 600) AS window_start, * FROM stat_documents),
a AS (
  SELECT window_start, ip, max(ip_event_count) AS expected, count(*) AS found FROM (SELECT DISTINCT * FROM d) GROUP BY ALL
),
n AS (SELECT window_start, count(*) AS num_documents FROM d GROUP BY ALL)
SELECT window_start, any_value(num_documents) AS num_documents,
       any_value(num_documents) - sum(found)::BIGINT AS num_copies, sum(expected)::BIGINT AS num_expected,
       sum(greatest(expected - found, 0))::BIGINT AS num_missing,
       count(*) FILTER (WHERE expected > found) AS incomplete_ips
FROM a JOIN n USING (window_start) GROUP BY window_start
"""
