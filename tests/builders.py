"""Small invented inputs for the tests (made up, not real traffic)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adsentry.sources.tables import ACTIVITY_SCHEMA, RAW_MESSAGE_SCHEMA

# A window boundary of the 10-minute epoch-aligned windows.
BASE = 1624959600
UTC = dt.timezone.utc


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(BASE + seconds, tz=UTC)


def activities(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (seq, event_type, uid, seconds, ip, impression_id[, record_seconds]).

    Record time equals event time unless given.
    """
    full = []
    for row in rows:
        seq, event_type, uid, seconds, ip, impression = row[:6]
        record = row[6] if len(row) > 6 else seconds
        full.append((seq, event_type, uid, at(seconds), ip, impression, at(record)))
    return spark.createDataFrame(full, ACTIVITY_SCHEMA)


def raw_messages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (topic, partition, offset, record_seconds, value)."""
    return spark.createDataFrame(
        [(t, p, o, at(s), v) for t, p, o, s, v in rows], RAW_MESSAGE_SCHEMA
    )


def reaction_case(spark: SparkSession) -> DataFrame:
    """One visitor behind three addresses. The banner is clicked twice (1 s and 3 s
    after its display), the video after 2 s and the coupon after 1 s: a mean of 1.75 s."""
    return activities(spark, [
        (1, "display", "visitor", 40, "192.0.2.1", "banner"),
        (2, "click", "visitor", 41, "192.0.2.1", "banner"),
        (3, "click", "visitor", 43, "192.0.2.1", "banner"),
        (4, "display", "visitor", 200, "192.0.2.2", "video"),
        (5, "click", "visitor", 202, "192.0.2.2", "video"),
        (6, "display", "visitor", 310, "192.0.2.3", "coupon"),
        (7, "click", "visitor", 311, "192.0.2.3", "coupon"),
    ])
