"""Collapsing replays: broker records sent again, and documents indexed twice.

Both are single aggregations whose partial (map-side) stage already folds
copies together, so a heavily replayed value does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.sources.tables import STAT_DOCUMENT_COLUMNS


def dedupe_raw_messages(raw: DataFrame) -> DataFrame:
    """Keep the first arrival of each distinct value within its topic.

    First means the smallest record time, then partition, then offset; null
    values are dropped. ``copies`` counts the records of the value.
    """
    first = F.min(F.struct("record_time", "partition", "offset"))
    return (
        raw.where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            "topic",
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            F.col("_first.record_time").alias("record_time"),
            "value",
            "copies",
        )
    )


def dedupe_stat_documents(documents: DataFrame) -> DataFrame:
    """One row per distinct document (null equals null), with its copy count."""
    return documents.groupBy(*STAT_DOCUMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# Reference SQL (DuckDB) for the tests.
DEDUPE_RAW_MESSAGES_SQL = """
SELECT topic, arg_min(partition, (record_time, partition, "offset")) AS partition,
       arg_min("offset", (record_time, partition, "offset")) AS "offset",
       min(record_time) AS record_time, value, count(*) AS copies
FROM raw_messages WHERE value IS NOT NULL GROUP BY topic, value
"""

DEDUPE_STAT_DOCUMENTS_SQL = """
SELECT event_time, event_type, uid, ip, impression_id, ip_event_count, reaction_time, num_clicks,
       count(*) AS copies
FROM stat_documents GROUP BY ALL
"""
