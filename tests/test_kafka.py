"""The broker readers without a broker: what they ask for and how rows are mapped."""

from __future__ import annotations

import datetime as dt

from adsentry.sources import kafka


class Reader:
    """Stands in for Spark's reader: records the calls and gives made-up broker rows."""

    def __init__(self, rows):
        self.rows, self.asked = rows, {}

    def format(self, name):
        self.asked["format"] = name
        return self

    def options(self, **options):
        self.asked |= options
        return self

    def load(self):
        return self.rows


class Session:
    def __init__(self, rows):
        self.read, self.readStream = Reader(rows), Reader(rows)


def broker_frame(spark):
    value = b'{"eventType":"click", "uid":"u1", "timestamp":5, "ip":"192.0.2.7", "impressionId":"i"}'
    time = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame([(None, value, "clicks", 2, 9, time, 0), (None, None, "displays", 0, 1, time, 0)], schema)


def test_one_stream_per_partition(spark):
    session = Session(broker_frame(spark))
    asked = []
    session.readStream.load = lambda: asked.append(session.readStream.asked["assign"]) or session.readStream.rows
    streams = kafka.read_partition_streams(session, "broker:9092", {"clicks": 2, "displays": 1})
    assert len(streams) == 3 and asked == ['{"clicks": [0]}', '{"clicks": [1]}', '{"displays": [0]}']


def test_bounded_reader_stops_at_the_present_end(spark):
    session = Session(broker_frame(spark))
    assert kafka.read_topics_bounded(session, "broker:9092", ["clicks"]).count() == 2
    asked = session.read.asked
    assert (asked["subscribe"], asked["startingOffsets"], asked["endingOffsets"]) == ("clicks", "earliest", "latest")
