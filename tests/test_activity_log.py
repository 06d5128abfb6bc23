"""Loading an activity log file that looks like the bundled sample: 47 whole
lines over four seconds and a last line cut off mid-string (invented data)."""

from __future__ import annotations

import json
import os

from pyspark.sql import Observation

from adsentry.operators.buckets import complete_buckets
from adsentry.operators.ctr import ctr
from adsentry.operators.detector import fraud_alerts
from adsentry.sources.activity_log import read_activity_log

START = 1624026857


def _sample_lines() -> list[str]:
    lines = []
    for k in range(47):
        kind = "click" if k % 6 == 5 else "display"
        lines.append(json.dumps({
            "eventType": kind, "uid": f"user-{k % 43}", "timestamp": START + k % 4,
            "ip": f"10.1.{k}.7", "impressionId": f"imp-{k}",
        }))
    lines.append('{"eventType": "display", "uid": "user-9", "timestamp": 16240268')
    return lines


def test_sample_like_log(spark, scratch):
    path = os.path.join(scratch, "logs.txt")
    with open(path, "w") as handle:
        handle.write("\n".join(_sample_lines()) + "\n")
    observation = Observation("sample")
    acts = read_activity_log(spark, path, observation=observation).cache()
    assert acts.count() == 47
    assert observation.get["lines_not_loaded"] == 1
    row = ctr(acts).first()
    assert (row["clicks"], row["displays"]) == (7, 40)
    with_order = acts.selectExpr("*", "unix_seconds(event_time) AS seq", "event_time AS record_time")
    assert fraud_alerts(with_order).count() == 0
    assert complete_buckets(with_order).count() == 0
