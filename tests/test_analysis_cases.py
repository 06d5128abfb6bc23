"""Analysis buckets, CTR and cleaning rules on small invented inputs."""

from __future__ import annotations

from adsentry.operators.buckets import complete_buckets, drop_last_bucket, time_buckets
from adsentry.operators.cleaning import (
    cleaning_report,
    cleaning_stages,
    remove_busy_ips,
    remove_fast_users,
    remove_multi_ip_users,
    traffic_cleaning,
)
from adsentry.operators.ctr import ctr, ctr_by_window
from tests.builders import activities

# D@0, D@1, C@2, D@599, C@600, D@601, D@1800, C@1900
BUCKET_CASE = [
    (1, "display", "u1", 0, "a", "i1"), (2, "display", "u2", 1, "b", "i2"), (3, "click", "u2", 2, "b", "i2"),
    (4, "display", "u3", 599, "c", "i3"), (5, "click", "u3", 600, "c", "i3"), (6, "display", "u4", 601, "d", "i4"),
    (7, "display", "u5", 1800, "e", "i5"), (8, "click", "u5", 1900, "e", "i5"),
]


def test_time_buckets_start_at_first_event(spark):
    rows = time_buckets(activities(spark, BUCKET_CASE)).orderBy("seq").collect()
    assert [r["time_bucket"] for r in rows] == [1, 1, 1, 1, 2, 2, 4, 4]


def test_drop_last_bucket_and_fused_form_agree(spark):
    acts = activities(spark, BUCKET_CASE)
    generic = sorted(r["seq"] for r in drop_last_bucket(time_buckets(acts)).collect())
    fused = sorted(r["seq"] for r in complete_buckets(acts).collect())
    assert generic == fused == [1, 2, 3, 4, 5, 6]


def test_single_bucket_becomes_empty(spark):
    acts = activities(spark, [(1, "display", "u", 0, "a", "i"), (2, "click", "u", 5, "a", "i")])
    assert complete_buckets(acts).count() == 0


def test_ctr_and_ctr_by_window(spark):
    acts = activities(spark, BUCKET_CASE)
    row = ctr(acts).first()
    assert (row["clicks"], row["displays"], row["ctr"]) == (3, 5, 60.0)
    windows = [(r["k"], r["clicks"], r["displays"], r["ctr"]) for r in ctr_by_window(acts).orderBy("k").collect()]
    assert windows == [(0, 1, 2, 50.0), (1, 0, 1, 0.0), (2, 0, 0, None)]
    after = ctr_by_window(complete_buckets(acts)).collect()
    assert [(r["k"], r["clicks"], r["displays"], r["ctr"]) for r in after] == [(0, 1, 2, 50.0)]


def _with_tail(rows):
    # A late row of another user opens a bucket that drop_last_bucket removes.
    return rows + [(10_000, "display", "tail", 5000, "tail", "tail")]


def test_busy_ip_removed_only_in_its_bucket(spark):
    rows = [(k, "display", f"u{k}", k, "busy", f"i{k}") for k in range(10)]
    rows += [(100, "display", "x", 700, "busy", "j")]
    kept = remove_busy_ips(complete_buckets(activities(spark, _with_tail(rows)))).collect()
    assert [(r["seq"], r["num_events"]) for r in kept] == [(100, 1)]


def test_fast_user_removed_from_every_bucket(spark):
    rows = [
        (1, "display", "fast", 0, "a", "i"), (2, "click", "fast", 3, "a", "i"),      # mean 3.0 -> removed
        (3, "display", "fast", 700, "a", "j"), (4, "click", "fast", 760, "a", "j"),  # bucket 2, slow
        (5, "display", "slow", 0, "b", "k"), (6, "click", "slow", 4, "b", "k"),      # mean 4.0 -> kept
        (7, "display", None, 1, "c", "l"),
    ]
    kept = sorted(r["seq"] for r in remove_fast_users(complete_buckets(activities(spark, _with_tail(rows)))).collect())
    assert kept == [5, 6, 7]


def test_multi_ip_threshold(spark):
    rows = [(k, "display", "u39", k, f"ip{k}", "i") for k in range(39)]
    rows += [(100 + k, "display", "u40", k, f"ip{k}", "i") for k in range(40)]
    kept = remove_multi_ip_users(complete_buckets(activities(spark, _with_tail(rows)))).collect()
    assert {r["uid"] for r in kept} == {"u39"} and {r["num_ip"] for r in kept} == {39}


def test_stages_report_and_cleaned_rows_agree(spark):
    rows = [(k, "display", f"u{k}", k, "busy", f"i{k}") for k in range(12)]
    rows += [(50, "display", "fast", 0, "a", "f"), (51, "click", "fast", 1, "a", "f")]
    rows += [(60, "display", "ok", 0, "b", "o"), (61, "click", "ok", 30, "b", "o"), (62, "display", None, 2, "b", "x")]
    acts = activities(spark, _with_tail(rows))
    stages = {r["seq"]: r["removed_at"] for r in cleaning_stages(acts).collect()}
    assert {s for s, stage in stages.items() if stage == 2} == set(range(12))
    assert {s for s, stage in stages.items() if stage == 3} == {50, 51}
    assert {s for s, stage in stages.items() if stage == 4} == {62}
    assert sorted(r["seq"] for r in traffic_cleaning(acts).collect()) == [60, 61]
    report = {r["stage_no"]: (r["num_rows"], r["clicks"], r["displays"]) for r in cleaning_report({"c": acts}).collect()}
    assert report == {1: (17, 2, 15), 2: (5, 2, 3), 3: (3, 1, 2), 4: (2, 1, 1)}
