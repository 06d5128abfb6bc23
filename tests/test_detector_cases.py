"""Detector rules on small invented inputs: one visitor with several addresses,
matching edge cases and threshold edges."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from adsentry.operators import detector as det
from adsentry.operators.alerts import alert_messages
from adsentry.operators.buckets import time_buckets
from adsentry.operators.profiles import user_reaction_means
from tests.builders import activities, reaction_case


def test_visitor_reaction_mean(spark):
    acts = reaction_case(spark)
    stats = det.user_window_stats(acts).collect()
    assert len(stats) == 1
    assert stats[0]["reaction_time"] == pytest.approx(1.75)
    assert stats[0]["num_matched"] == 4
    assert stats[0]["num_clicks"] == 4


def test_visitor_alerts_and_enrichment(spark):
    acts = reaction_case(spark)
    alerts = det.fraud_alerts(acts).collect()
    assert [a["pattern"] for a in alerts] == ["LOW_REACTION_TIME"]
    enriched = det.enrich_activity_stats(acts)
    assert enriched.count() == 7
    counts = sorted(r["ip_event_count"] for r in enriched.select("ip", "ip_event_count").distinct().collect())
    assert counts == [2, 2, 3]
    line = alert_messages(det.fraud_alerts(acts)).first()["message"]
    assert line == (
        "Potential fraudulent action detected for user with uid : visitor average time reaction "
        ":1.75secs with a LOW_REACTION_TIME pattern"
    )


# Each case: events in arrival order as (kind, seconds, address, impression),
# then the arrival-order mean and the event-time mean (None when unmatched).
MATCH_CASES = {
    "first_display_wins": ([("display", 0, "a", "i"), ("display", 5, "a", "i"), ("click", 6, "a", "i")], 6.0, 6.0),
    "display_reused": ([("display", 0, "a", "i"), ("click", 2, "a", "i"), ("click", 4, "a", "i")], 3.0, 3.0),
    "same_second": ([("display", 10, "a", "i"), ("click", 10, "a", "i")], 0.0, None),
    "click_arrives_first": ([("click", 20, "a", "i"), ("display", 18, "a", "i")], None, 2.0),
    "clock_skew": ([("display", 30, "a", "i"), ("click", 28, "a", "i")], 2.0, None),
    "different_ip": ([("display", 0, "a", "i"), ("click", 1, "b", "i")], None, None),
    "different_impression": ([("display", 0, "a", "i"), ("click", 1, "a", "j")], None, None),
    "across_boundary": ([("display", 599, "a", "i"), ("click", 600, "a", "i")], None, None),
    "no_click": ([("display", 0, "a", "i")], None, None),
}


@pytest.mark.parametrize("case", sorted(MATCH_CASES))
def test_click_matching_rules(spark, case):
    events, by_arrival, by_time = MATCH_CASES[case]
    rows = [(seq, kind, "u", sec, ip, imp) for seq, (kind, sec, ip, imp) in enumerate(events, start=1)]
    # Another user's event at second 0 anchors the analysis buckets on the window grid.
    acts = activities(spark, rows + [(0, "display", "anchor", 0, "z", "z")])
    reaction = {r["window_start"]: r["reaction_time"] for r in det.user_reaction_times(acts).where("uid = 'u'").collect()}
    matched = [v for v in reaction.values() if v != 10000.0]
    assert matched == ([] if by_arrival is None else [pytest.approx(by_arrival)])
    means = [r["avg_reaction_time"] for r in user_reaction_means(time_buckets(acts)).where("uid = 'u'").collect()]
    matched_time = [m for m in means if m is not None]
    assert matched_time == ([] if by_time is None else [pytest.approx(by_time)])


def test_no_click_user_gets_zero_clicks_and_sentinel(spark):
    acts = activities(spark, [(1, "display", "u", 0, "a", "i")])
    row = det.user_window_stats(acts).first()
    assert row["num_clicks"] == 0 and row["reaction_time"] == 10000.0


def _ip_burst(n: int, ip: str, start_seq: int):
    return [(start_seq + k, "display", f"user{k}", k, ip, f"i{ip}{k}") for k in range(n)]


def test_ip_threshold_is_inclusive(spark):
    rows = _ip_burst(9, "ip9", 0) + _ip_burst(10, "ip10", 100) + _ip_burst(11, "ip11", 200)
    alerts = det.ip_alerts(activities(spark, rows)).collect()
    assert sorted(a["ip"] for a in alerts) == ["ip10", "ip11"]


def test_click_threshold_is_exclusive(spark):
    rows = [(k, "click", "u15", k, "a", "i") for k in range(15)]
    rows += [(100 + k, "click", "u16", k, "b", "j") for k in range(16)]
    alerts = det.click_alerts(activities(spark, rows)).collect()
    assert [a["uid"] for a in alerts] == ["u16"] and alerts[0]["num_clicks"] == 16


def test_reaction_threshold_is_exclusive(spark):
    # Users whose means are 2.5, 3.0 and 3.5 seconds (two clicks each).
    rows = []
    seq = 0
    for uid, delays in {"fast": (2, 3), "edge": (3, 3), "slow": (3, 4)}.items():
        for k, delay in enumerate(delays):
            seq += 1
            rows.append((seq, "display", uid, 10 * k, "a", f"{uid}{k}"))
            seq += 1
            rows.append((seq, "click", uid, 10 * k + delay, "a", f"{uid}{k}"))
    alerts = det.reaction_alerts(activities(spark, rows)).collect()
    assert [(a["uid"], a["reaction_time"]) for a in alerts] == [("fast", 2.5)]


def test_null_keys_form_no_group(spark):
    rows = [(1, "click", None, 0, "a", "i"), (2, "display", "u", 1, None, "i"), (3, None, "u", 2, "a", None)]
    acts = activities(spark, rows)
    assert sorted(r["ip"] for r in det.ip_event_counts(acts).collect()) == ["a"]
    users = det.user_click_counts(acts).collect()
    assert [(r["uid"], r["num_clicks"]) for r in users] == [("u", 0)]


def test_enrichment_keeps_one_row_per_event_with_keys(spark):
    rows = [(1, "display", "u", 0, "a", "i"), (1, "display", "u", 0, "a", "i"), (2, "click", "u", 1, "a", "i"),
            (3, "click", None, 2, "a", "i"), (4, "display", "v", 3, None, "i")]
    enriched = det.enrich_activity_stats(activities(spark, rows))
    assert enriched.count() == 3
    assert {r["ip_event_count"] for r in enriched.collect()} == {4}


def test_plan_has_no_python_and_no_single_partition_exchange(spark):
    plan = det.enrich_activity_stats(reaction_case(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_repartitioning_changes_nothing(spark):
    acts = reaction_case(spark)
    a = sorted(map(tuple, det.fraud_alerts(acts).collect()))
    b = sorted(map(tuple, det.fraud_alerts(acts.repartition(7, F.col("seq"))).collect()))
    assert a == b


def test_matching_clicks_broadcasts_neither_side(spark):
    acts = reaction_case(spark).persist()
    assert acts.count() == 7  # its size is known now
    execution = det.click_delays_by_arrival(acts)._jdf.queryExecution()
    classes = [node["class"].rsplit(".", 1)[-1] for node in json.loads(execution.sparkPlan().toJSON())]
    acts.unpersist()
    assert [c for c in classes if "Join" in c] == ["SortMergeJoinExec"]
