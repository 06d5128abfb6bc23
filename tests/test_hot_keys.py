"""A third of all rows on one address and one user (made-up traffic): results
equal a brute-force count, and the plans aggregate before they shuffle."""

from __future__ import annotations

from collections import Counter

import pytest

from adsentry.operators import detector as det
from adsentry.operators.buckets import complete_buckets
from adsentry.operators.profiles import ip_profiles
from tests.builders import activities


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for k in range(3000):
        if k % 3 == 0:
            ip, uid = "10.9.9.9", "bot"
        else:
            ip, uid = f"10.0.{k % 50}.{k % 7}", f"user{k % 200}"
        kind = "click" if k % 4 == 0 else "display"
        rows.append((k, kind, uid, k * 2, ip, f"imp{k % 40}"))
    return rows, activities(spark, rows)


def test_hot_address_counts_match_brute_force(skewed):
    rows, acts = skewed
    expected = Counter((seconds // 600, ip) for _, _, _, seconds, ip, _ in rows)
    got = {(int(r["window_start"].timestamp() - 1624959600) // 600, r["ip"]): r["ip_event_count"]
           for r in det.ip_event_counts(acts).collect()}
    assert got == dict(expected)


def test_hot_user_clicks_match_brute_force(skewed):
    rows, acts = skewed
    expected = Counter()
    for _, kind, uid, seconds, _, _ in rows:
        expected[(seconds // 600, uid)] += kind == "click"
    got = {(int(r["window_start"].timestamp() - 1624959600) // 600, r["uid"]): r["num_clicks"]
           for r in det.user_click_counts(acts).collect()}
    assert got == dict(expected)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_aggregate_before_shuffle(skewed):
    _, acts = skewed
    for df in (det.ip_event_counts(acts), det.user_window_stats(acts), ip_profiles(complete_buckets(acts))):
        plan = _plan(df)
        assert "partial_" in plan, plan
        assert "Window " not in plan
