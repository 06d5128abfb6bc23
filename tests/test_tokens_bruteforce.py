"""Tokenizers against a plain-Python version of the same splitting rules, on
random lines that mix letters, digits, spaces, tabs, punctuation and accents."""

from __future__ import annotations

import random
import re
import time

from adsentry.functions import space_tokens, word_tokens

ALPHABET = list("abcAB019_ ,.;'-\t") + ["é", "ü", "  ", "..."]


def java_split(text: str, pattern: str) -> list[str]:
    """Split like Java's String.split: trailing empty tokens removed; an empty
    input gives one empty token."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizers_match_plain_python(spark):
    rng = random.Random(11)
    lines = ["", " ", "...", " a", "a ", "A b."]
    lines += ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 25))) for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    rows = df.select("i", word_tokens("v").alias("w"), space_tokens("v").alias("s")).collect()
    for row in rows:
        line = lines[row["i"]]
        assert row["w"] == java_split(line.lower(), r"[^a-zA-Z0-9_]+"), repr(line)
        assert row["s"] == java_split(line, " "), repr(line)


def test_long_runs_of_separators_take_linear_time(spark):
    lines = ["a" + run * 200_000 + "b" for run in (" ", "ж", ",")]
    df = spark.createDataFrame([(v,) for v in lines], "v string").coalesce(1)
    df.select(word_tokens("v")).collect()
    start = time.monotonic()
    words = [r[0] for r in df.select(word_tokens("v")).collect()]
    spaces = [len(r[0]) for r in df.select(space_tokens("v")).collect()]
    assert time.monotonic() - start < 10  # minutes, if time grew with the square of a run
    assert words == [["a", "b"]] * 3 and spaces == [200_001, 1, 1]
