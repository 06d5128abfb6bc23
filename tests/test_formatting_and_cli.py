"""Shortest decimal text of doubles against Python's own shortest repr, and
the command line's job list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from adsentry.__main__ import jobs
from adsentry.functions import shortest_double_text


def test_shortest_double_text_matches_repr(spark):
    rng = np.random.default_rng(7)
    # Means of whole-second delays and arbitrary doubles across 1e-4 .. 1e6.
    values = [float(a) / float(b) for a, b in zip(rng.integers(0, 400, 500), rng.integers(1, 300, 500))]
    values += [float(v) for v in 10 ** rng.uniform(-4, 6, 1500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [(r["v"], r["t"]) for r in df.select("v", shortest_double_text(F.col("v")).alias("t")).collect()]
    assert all(text == repr(value) for value, text in got), [(v, t) for v, t in got if t != repr(v)][:5]


def test_cli_lists_every_plan_job():
    names = set(jobs())
    assert {"fraud_detection_batch", "cleaning_report", "word_count_sql", "dashboard_top_ips"} <= names
    assert len(names) >= 74
