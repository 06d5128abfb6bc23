"""Click matching against nested-loop versions of the two rules, on random
made-up events with few users, addresses and impressions (so that keys
collide), repeated rows and nulls."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from adsentry.operators.buckets import time_buckets
from adsentry.operators.detector import user_reaction_times
from adsentry.operators.profiles import user_reaction_means
from tests.builders import activities


def _random_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for seq in range(300):
        kind = rng.choice(["display", "display", "click", "Click", None])
        uid = rng.choice(["u1", "u2", "u3", None])
        ip = rng.choice(["a", "b", None])
        imp = rng.choice(["i1", "i2", "i3", None])
        seconds = rng.randint(0, 1500)
        record = seconds + rng.choice([0, 0, 1, 5, -3, 700])
        row = (seq, kind, uid, seconds, ip, imp, record)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)  # a replayed copy with the same seq
    return rows


def _arrival_means(rows):
    """Nested loops: each click takes the smallest-seq earlier display of its
    broker-time window, user, address and impression."""
    delays = defaultdict(list)
    groups = set()
    for seq, kind, uid, sec, ip, imp, rec in rows:
        if uid is None:
            continue
        window = rec // 600
        groups.add((window, uid))
        if kind != "click" or ip is None or imp is None:
            continue
        best = None
        for s2, k2, u2, sec2, ip2, imp2, rec2 in rows:
            if (k2 == "display" and u2 == uid and ip2 == ip and imp2 == imp and rec2 // 600 == window
                    and s2 < seq and (best is None or s2 < best[0])):
                best = (s2, sec2)
        if best is not None:
            delays[(window, uid)].append(abs(sec - best[1]))
    return {g: (sum(delays[g]) / len(delays[g]) if delays[g] else 10000.0) for g in groups}


def _event_time_means(rows):
    """Nested loops: each click takes the earliest strictly earlier display of
    its bucket (anchored at the first event), user, address and impression."""
    anchor = min(r[3] for r in rows)
    delays = defaultdict(list)
    groups = set()
    for seq, kind, uid, sec, ip, imp, rec in rows:
        if uid is None:
            continue
        bucket = (sec - anchor) // 600 + 1
        groups.add((bucket, uid))
        if kind != "click" or ip is None or imp is None:
            continue
        earlier = [sec2 for s2, k2, u2, sec2, ip2, imp2, rec2 in rows
                   if k2 == "display" and u2 == uid and ip2 == ip and imp2 == imp
                   and (sec2 - anchor) // 600 + 1 == bucket and sec2 < sec]
        if earlier:
            delays[(bucket, uid)].append(sec - min(earlier))
    return {g: (sum(delays[g]) / len(delays[g]) if delays[g] else None) for g in groups}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_arrival_order_matching(spark, seed):
    rows = _random_rows(seed)
    got = {
        ((int(r["window_start"].timestamp()) - 1624959600) // 600, r["uid"]): r["reaction_time"]
        for r in user_reaction_times(activities(spark, rows)).collect()
    }
    expected = _arrival_means(rows)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value), key


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_event_time_matching(spark, seed):
    rows = _random_rows(seed)
    got = {(r["time_bucket"], r["uid"]): r["avg_reaction_time"]
           for r in user_reaction_means(time_buckets(activities(spark, rows))).collect()}
    expected = _event_time_means(rows)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == (None if value is None else pytest.approx(value)), key


def _clean(rows):
    """The three cleaning stages with plain loops; returns surviving row indexes."""
    anchor = min(r[3] for r in rows)
    bucket = [(r[3] - anchor) // 600 + 1 for r in rows]
    last = max(bucket)
    alive = [i for i in range(len(rows)) if bucket[i] < last]

    counts = defaultdict(int)
    for i in alive:
        if rows[i][4] is not None:
            counts[(rows[i][4], bucket[i])] += 1
    alive = [i for i in alive if rows[i][4] is not None and counts[(rows[i][4], bucket[i])] < 10]

    subset = [rows[i] for i in alive]
    fast = set()
    for (b, uid), mean in _event_time_means_over(subset, [bucket[i] for i in alive]).items():
        if mean is not None and mean <= 3:
            fast.add(uid)
    alive = [i for i in alive if rows[i][2] is None or rows[i][2] not in fast]

    spread = defaultdict(set)
    for i in alive:
        if rows[i][2] is not None and rows[i][4] is not None:
            spread[(bucket[i], rows[i][2])].add(rows[i][4])
    return [i for i in alive if rows[i][2] is not None and len(spread[(bucket[i], rows[i][2])]) < 40]


def _event_time_means_over(rows, buckets):
    delays = defaultdict(list)
    groups = set()
    for (seq, kind, uid, sec, ip, imp, rec), b in zip(rows, buckets):
        if uid is None:
            continue
        groups.add((b, uid))
        if kind != "click" or ip is None or imp is None:
            continue
        earlier = [r[3] for r, b2 in zip(rows, buckets)
                   if r[1] == "display" and r[2] == uid and r[4] == ip and r[5] == imp and b2 == b and r[3] < sec]
        if earlier:
            delays[(b, uid)].append(sec - min(earlier))
    return {g: (sum(delays[g]) / len(delays[g]) if delays[g] else None) for g in groups}


@pytest.mark.parametrize("seed", [7, 8])
def test_cleaning_matches_plain_loops(spark, seed):
    from adsentry.operators.cleaning import traffic_cleaning

    rows = _random_rows(seed)
    # Pile traffic onto one address so that the first stage has work to do.
    rows = [(s, k, u, sec, "a" if s % 2 else ip, imp, rec) for s, k, u, sec, ip, imp, rec in rows]
    expected = sorted(rows[i][0] for i in _clean(rows))
    got = sorted(r["seq"] for r in traffic_cleaning(activities(spark, rows), materialize=False).collect())
    assert got == expected
