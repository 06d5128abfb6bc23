"""Dashboard filters and panels on small invented documents."""

from __future__ import annotations

import datetime as dt

from adsentry.operators import dashboard as panels
from adsentry.sources.tables import STAT_DOCUMENT_SCHEMA

UTC = dt.timezone.utc


def _docs(spark, rows):
    """Rows of (second, event_type, uid, ip, ip_event_count, reaction_time, num_clicks)."""
    base = dt.datetime(2026, 4, 9, 9, 0, tzinfo=UTC)
    return spark.createDataFrame(
        [(base + dt.timedelta(seconds=s), t, u, ip, "imp", n, r, c) for s, t, u, ip, n, r, c in rows],
        STAT_DOCUMENT_SCHEMA,
    )


def test_metric_filter_bounds_are_inclusive(spark):
    rows = [
        (0, "display", "a", "x", 10, 0.0, 15),      # kept: every bound reached
        (1, "display", "b", "x", 11, 5.0, 0),       # too many events for the address
        (2, "display", "c", "x", 1, -1.0, 0),       # negative reaction
        (3, "display", "d", "x", 1, 10000.0, 16),   # too many clicks
        (4, "display", "e", "x", 1, 10000.0, 0),    # kept: sentinel is inside the range
        (5, "display", "f", "x", 0, 1.0, 0),        # no events for the address
    ]
    kept = sorted(r["uid"] for r in panels.metric_filter(_docs(spark, rows)).collect())
    assert kept == ["a", "e"]


def test_timeseries_drops_latest_minute_and_headline(spark):
    rows = [(0, "display", "a", "x", 1, 1.0, 0), (10, "click", "a", "x", 1, 1.0, 1),
            (70, "display", "b", "x", 1, 1.0, 0), (130, "click", "c", "x", 1, 1.0, 1)]
    docs = _docs(spark, rows)
    series = [(r["clicks"], r["displays"], r["ratio"]) for r in panels.ctr_timeseries(docs).orderBy("minute_start").collect()]
    assert series == [(1, 1, 1.0), (0, 1, 0.0)]
    head = panels.ctr_headline(docs).first()
    assert (head["clicks"], head["displays"], head["ratio"]) == (2, 2, 1.0)
    latest = panels.ctr_headline(docs, mode="latest", interval_seconds=60).first()
    assert (latest["clicks"], latest["displays"], latest["ratio"]) == (1, 0, None)


def test_top_panels_break_ties_by_key(spark):
    rows = [(i, "display", u, ip, 1, float(rt), n) for i, (u, ip, rt, n) in enumerate([
        ("b", "y", 2, 3), ("a", "x", 2, 3), ("c", "x", 10000, 1), ("d", "z", 1, 0), ("e", "w", 5, 0),
        ("f", "v", 6, 0), ("g", "u", 7, 0),
    ])]
    docs = _docs(spark, rows)
    top_users = [(r["rank"], r["uid"]) for r in panels.top_users_by_clicks(docs).collect()]
    assert top_users[:3] == [(1, "a"), (2, "b"), (3, "c")] and len(top_users) == 5
    fastest = [r["uid"] for r in panels.fastest_users(docs).orderBy("rank").collect()]
    assert fastest == ["d", "a", "b", "e", "f"]
    ips = [(r["ip"], r["num_documents"]) for r in panels.top_ips(docs).orderBy("rank").collect()]
    assert ips[0] == ("x", 2) and [ip for ip, _ in ips[1:]] == ["u", "v", "w", "y"]
    shares = panels.event_type_shares(docs).collect()
    assert [(r["event_type"], r["share"]) for r in shares] == [("display", 1.0)]
