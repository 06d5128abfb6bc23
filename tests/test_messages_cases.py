"""Decoding, log loading, raw documents, text tokens and formatting on small
invented inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from adsentry.functions import shortest_double_text, space_tokens, word_tokens
from adsentry.operators.documents import raw_documents
from adsentry.plans import messages
from adsentry.sources.activity_log import load_activity_log
from tests.builders import raw_messages

GOOD = '{"eventType":"click", "uid":"u1", "timestamp":1624959722, "ip":"10.0.0.1", "impressionId": "i1"}'
# Made-up malformed and borderline messages for the decoder.
CASES = [
    (GOOD, None),
    ('{"eventType":"click", "uid":"u1", "timestamp":"1624959722", "ip":"10.0.0.1", "impressionId": "i1"}', None),
    ('{"eventType":" CLICK", "uid":"u1", "timestamp":1624959722, "ip":null, "impressionId": null}', None),
    ('{"uid":"u1", "timestamp":1624959722, "ip":"10.0.0.1"}', "missing_event_type"),
    ('{"eventType":"click", "uid":"u1", "timestamp":16249', "malformed"),
    ('{"eventType":"click", "uid":"u1", "timestamp":"2021-06-29T10:00:00"}', "bad_timestamp"),
    ('{"eventType":"click", "uid":"u1", "timestamp":"NaN"}', "bad_timestamp"),
    ('{"eventType":"click", "uid":"u1", "timestamp":""}', "bad_timestamp"),
    ('{"eventType":"click", "uid":"u1", "timestamp":1624959722.5}', "bad_timestamp"),
    ('{"eventType":"click", "uid":"u1", "timestamp":1624959722, "extra":1}', "unknown_key"),
    ('{"eventType":null, "uid":"u1", "timestamp":1624959722}', "missing_event_type"),
    ('[1, 2]', "malformed"),
    (None, "malformed"),
    (GOOD + " trailing", "malformed"),
    ('{"eventType":"click", "timestamp":-12}', None),
    ('{"eventType":"click", "timestamp":"-12"}', "bad_timestamp"),
    ('{"eventType":"click", "timestamp" :  "0012"}', None),
    ('{"eventType":"click", "uid":"a,\\"timestamp\\":\\"x", "timestamp":5}', None),
    ('{"eventType":"click", "timestamp":1e3}', "bad_timestamp"),
    ('{"eventType":"click", "timestamp":99999999999999999999}', "bad_timestamp"),
    (f"{GOOD} {GOOD}", "malformed"),
    (f"{GOOD},{GOOD}", "malformed"),
    (f"{GOOD}],[{GOOD}", "malformed"),
    (f"{GOOD}}},{{{GOOD}", "malformed"),
    (GOOD + "}", "malformed"),
    (GOOD.replace('"', "'"), "malformed"),
    ('{"eventType":"click", "timestamp":NaN}', "malformed"),
    ("", "malformed"),
    (f" {GOOD}\n", None),
    ('{"eventType":"click", "timestamp":5, "timestamp":6}', None),
]


def test_activity_log_load_counts_failures(spark):
    lines = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    observation = Observation("log")
    loaded = load_activity_log(lines, observation=observation)
    assert loaded.count() == 4
    assert observation.get["lines_not_loaded"] == len(CASES) - 4


def test_activity_log_strict_mode_fails(spark):
    lines = spark.createDataFrame([(GOOD,), ("{broken",)], "value string")
    with pytest.raises(Exception):
        load_activity_log(lines, strict=True).collect()


def test_strict_log_job_stops_at_a_bad_line(spark, scratch):
    for name, value in (("good", GOOD), ("bad", "{broken")):
        raw_messages(spark, [("clicks", 0, 0, 0, value)]).write.parquet(f"{scratch}/{name}/raw_messages.parquet")
    assert messages.activity_log_load_strict(spark, f"{scratch}/good").count() == 1
    with pytest.raises(Exception, match="not loaded"):
        messages.activity_log_load_strict(spark, f"{scratch}/bad")


def test_raw_document_fragments(spark):
    raw = raw_messages(spark, [("clicks", 0, 0, 0, GOOD), ("clicks", 0, 1, 0, "{a,b}"), ("clicks", 0, 2, 0, None)])
    rows = {r["offset"]: r for r in raw_documents(raw).collect()}
    assert rows[0]["timestamp"] == [' "timestamp":1624959722'] and rows[0]["is_document"]
    assert len(rows[0]["data"]) == 5
    assert not rows[1]["is_document"] and not rows[2]["is_document"]


@pytest.mark.parametrize(
    "line,tokens",
    [("A b.", ["a", "b"]), (" a", ["", "a"]), ("", [""]), ("...", []), ("café", ["caf"]), ("a__b-c9", ["a__b", "c9"])],
)
def test_word_tokens(spark, line, tokens):
    assert spark.range(1).select(word_tokens(F.lit(line)).alias("t")).first()["t"] == tokens


@pytest.mark.parametrize(
    "line,tokens",
    [("Lo lo", ["Lo", "lo"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("   ", []), ("a\tb ", ["a\tb"])],
)
def test_space_tokens(spark, line, tokens):
    assert spark.range(1).select(space_tokens(F.lit(line)).alias("t")).first()["t"] == tokens


@pytest.mark.parametrize(
    "value,text",
    [(2.0, "2.0"), (4 / 3, "1.3333333333333333"), (0.0005, "0.0005"), (0.000999, "0.000999"), (2.5, "2.5"),
     (0.1, "0.1"), (10000.0, "10000.0")],
)
def test_shortest_double_text(spark, value, text):
    got = spark.range(1).select(shortest_double_text(F.lit(value)).alias("t")).first()["t"]
    assert got == text
