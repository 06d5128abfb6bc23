"""Self-repeating stretches of made-up texts, against a direct search."""

from __future__ import annotations

import random
import time

from adsentry.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All maximal stretches for each period, smallest period first."""
    found = {}
    for period in range(1, len(words) // periodic_runs.MIN_REPEATS + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(periodic_runs.MIN_LENGTH, periodic_runs.MIN_REPEATS * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts() -> list[list[str]]:
    draw = random.Random(12)
    out = []
    for letters in (1, 2, 3, 8):
        for _ in range(60):
            words: list[str] = []
            while len(words) < draw.randint(0, 90):
                part = [f"w{draw.randrange(letters)}" for _ in range(draw.randint(1, 7))]
                words += part * draw.randint(1, 6)
            out.append(words)
    return out


def test_runs_equal_a_direct_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, "\n ".join(t), i) for i, t in enumerate(texts)], "doc_id long, text string, runs long").repartition(4)
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs == periodic_runs.find_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \t"), (4, "A a A a A a A a"), (4, "no " * 6), (None, "x\u00a0y " * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.periodic_runs(docs).collect()]
    key = lambda r: (r[0] or 0, r[2])
    assert sorted(got, key=key) == sorted(
        [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 8, 2)], "A a"), (4, [(0, 6, 1)], "no"), (None, [(0, 7, 1)], "x\u00a0y")], key=key
    )
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_long_runs_take_near_linear_time():
    for period in (1, 2, 997):
        words = [i % period for i in range(100_000)]
        begun = time.process_time()
        assert periodic_runs.find_runs(words) == [(0, 100_000, period)]
        assert time.process_time() - begun < 30
