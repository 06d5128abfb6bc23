"""Rings of suspicious users, impression outcomes and the growing alert log on
small invented captures."""

from __future__ import annotations

import os

from adsentry.operators.alerts import append_to_alert_log, recurring_messages
from adsentry.operators.impressions import impression_outcomes
from adsentry.operators.rings import linked_users
from adsentry.sinks.tables import read_commits
from adsentry.streaming.detector import ALERT_SCHEMA
from tests.builders import activities, at


def test_rings_follow_long_chains_and_ignore_other_users(spark):
    """u00-u01-...-u19 share one address with the next; bridge links them to z but is no suspect."""
    rows = []
    for i in range(20):
        rows += [(2 * i, "display", f"u{i:02d}", i, f"a{i}", "x"), (2 * i + 1, "display", f"u{i:02d}", i, f"a{i + 1}", "x")]
    rows += [(100, "click", "bridge", 1, "a0", "x"), (101, "click", "bridge", 1, "b", "x"), (102, "click", "z", 1, "b", "x"),
             (103, "click", "nowhere", 1, None, "x"), (103, "click", "z", 1, "b", "x")]
    suspects = spark.createDataFrame([(f"u{i:02d}",) for i in range(20)] + [("z",), ("nowhere",)], "uid STRING")
    found = {r.uid: tuple(r)[1:] for r in linked_users(activities(spark, rows), suspects).collect()}
    assert len(found) == 22
    assert all(found[f"u{i:02d}"] == ("u00", 20, 21, 2) for i in range(20))
    assert found["z"] == ("z", 1, 1, 1)
    assert found["nowhere"] == ("nowhere", 1, 0, 0)


def test_impression_outcomes_explain_clicks_by_user_and_address(spark):
    rows = [
        (1, "display", "ann", 10, "a", "banner"), (1, "display", "ann", 10, "a", "banner"),
        (2, "click", "ann", 4, "a", "banner"), (3, "click", "ann", 12, "b", "banner"),
        (4, "click", None, 13, "a", "banner"), (5, "view", "ann", 1, "a", "banner"), (6, "click", "ann", 1, "a", None),
    ]
    (row,) = impression_outcomes(activities(spark, rows)).collect()
    assert (row.num_displays, row.num_clicks, row.delay_seconds, row.unexplained_clicks) == (1, 3, -6.0, 2)


def test_alert_log_grows_by_run_and_keeps_line_breaks(spark, scratch):
    log = os.path.join(scratch, "log")
    alert = (at(0), at(600), "MANY_EVENTS_FOR_IP", None, "10.0.0.1\n10.0.0.2", None, None, 12)
    alerts = spark.createDataFrame([alert, alert], ALERT_SCHEMA)
    for run in ("first", "second", "second"):
        append_to_alert_log(alerts, log, run)
    (row,) = recurring_messages(read_commits(spark, log, "run STRING, message STRING")).collect()
    assert "10.0.0.1\n10.0.0.2" in row.message and (row.num_alerts, row.num_runs) == (4, 2)
