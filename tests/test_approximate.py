"""Jobs without exact reference SQL, checked against exact computations or
their laws on the stored tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adsentry.plans import analysis, detection
from adsentry.operators.buckets import complete_buckets
from adsentry.operators.profiles import ip_profiles, user_reaction_means
from adsentry.sources.tables import read_activities
from tests.conftest import data_dir


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_approx_distinct_users_within_five_percent(spark, table_set):
    folder = data_dir(table_set)
    approx = detection.approx_distinct_users_per_ip(spark, folder)
    acts = read_activities(spark, folder).where(F.col("ip").isNotNull())
    exact = acts.groupBy(F.window("record_time", "10 minutes").start.alias("window_start"), "ip").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("uid").alias("u")
    )
    joined = approx.join(exact, ["window_start", "ip"], "full_outer").collect()
    assert joined and all(r["n"] == r["num_events"] for r in joined)
    assert all(abs(r["approx_uids"] - r["u"]) <= 0.05 * r["u"] for r in joined)


def _ranks_ok(values, estimate, p):
    n = len(values)
    allowed = math.ceil(0.01 * n)
    target = math.ceil(p * n)
    ordered = sorted(values)
    positions = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return any(abs(pos - target) <= allowed for pos in positions)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_approx_quantiles_rank_error(spark, table_set):
    folder = data_dir(table_set)
    bucketed = complete_buckets(read_activities(spark, folder))
    events = {}
    for r in ip_profiles(bucketed).collect():
        events.setdefault(r["time_bucket"], []).append(r["num_events"])
    for r in analysis.approx_ip_event_quantiles(spark, folder).collect():
        values = events[r["time_bucket"]]
        assert r["n"] == len(values)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _ranks_ok(values, r[name], p), (r["time_bucket"], name)
    means = {}
    for r in user_reaction_means(bucketed).where("avg_reaction_time IS NOT NULL").collect():
        means.setdefault(r["time_bucket"], []).append(r["avg_reaction_time"])
    rows = analysis.approx_reaction_quantiles(spark, folder).collect()
    assert {r["time_bucket"] for r in rows} == set(means)
    for r in rows:
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _ranks_ok(means[r["time_bucket"]], r[name], p), (r["time_bucket"], name)


def test_disagreement_covers_both_sides(spark):
    folder = data_dir("sf0.001")
    rows = analysis.detector_cleaner_disagreement(spark, folder).collect()
    assert rows
    for r in rows:
        assert r["verdict"] in {"both", "detector_only", "cleaner_only"}
        assert (r["detector_windows"] > 0) == (r["verdict"] != "cleaner_only")
        assert (r["cleaner_rows_removed"] > 0) == (r["verdict"] != "detector_only")
    alerted_ips = {r["ip"] for r in detection.ip_alert_summary(spark, folder).collect()}
    assert alerted_ips == {r["entity"] for r in rows if r["entity_type"] == "ip" and r["detector_windows"] > 0}

