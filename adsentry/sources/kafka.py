"""Broker sources. They need Spark's Kafka connector on the classpath
(``spark-sql-kafka``); everything downstream also runs on file replays of the
same row shape, which is how the package is tested."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The two topics of the ad server, and how many partitions they have.
TOPICS = ["clicks", "displays"]
TOPIC_PARTITIONS = {"clicks": 5, "displays": 10}


def broker_rows(df: DataFrame) -> DataFrame:
    """Kafka rows to the raw-message shape used throughout the package."""
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        F.col("value").cast("string").alias("value"),
    )


def subscription(servers: str, topics: list[str] | None = None, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of a reader over the given topics, by default both of the ad server."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics or TOPICS),
        "startingOffsets": starting_offsets,
    }


def read_topics_stream(
    spark: SparkSession, servers: str, topics: list[str] | None = None, starting_offsets: str = "earliest"
) -> DataFrame:
    """One stream over the click and display topics, in raw-message shape."""
    options = subscription(servers, topics, starting_offsets)
    return broker_rows(spark.readStream.format("kafka").options(**options).load())


def read_partition_streams(
    spark: SparkSession, servers: str, partitions: dict[str, int] | None = None, starting_offsets: str = "earliest"
) -> list[DataFrame]:
    """One stream for each topic partition, in raw-message shape.

    Given to the streaming jobs as a list, every partition gets a watermark of
    its own, and the slowest one decides what is late. ``partitions`` is the
    number of partitions of each topic; each must go on receiving messages.
    """
    options = {"kafka.bootstrap.servers": servers, "startingOffsets": starting_offsets}
    return [
        broker_rows(spark.readStream.format("kafka").options(**options, assign=json.dumps({topic: [partition]})).load())
        for topic, count in (partitions or TOPIC_PARTITIONS).items()
        for partition in range(count)
    ]


def read_topics_bounded(spark: SparkSession, servers: str, topics: list[str] | None = None) -> DataFrame:
    """A bounded batch read of the topics, up to the offsets present now."""
    options = subscription(servers, topics) | {"endingOffsets": "latest"}
    return broker_rows(spark.read.format("kafka").options(**options).load())
