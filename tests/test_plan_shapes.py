"""Plan guards for every batch job: no Python evaluation, no Cartesian or
nested-loop join, and no window function without a partition except over a
bounded number of rows (a top-k result or one row per seq block)."""

from __future__ import annotations

import json

import pytest

from adsentry.__main__ import jobs
from tests.conftest import data_dir

# Jobs that run a stream or write a table before returning what they wrote. The
# strict log loader is among them: it refuses the stored tables' bad lines.
_RUNS_BEFORE_RETURNING = ("stream", "raw_event_indexing", "activity_log_archive", "replay_detection_backfill",
                          "watermark_drops", "activity_log_load_strict")
# Windows without a partition that see a bounded number of rows: ranks over a
# top-k result or over the 27 trials of cleaning limits, and the running maximum
# over one row per block of seq values.
_BOUNDED_GLOBAL_WINDOWS = {"top_ip_buckets", "dashboard_top_users_by_clicks", "dashboard_fastest_users",
                           "dashboard_event_type_shares", "dashboard_top_ips", "late_event_audit",
                           "cleaning_limit_tuning"}


def _batch_jobs():
    return sorted(name for name in jobs() if not any(part in name for part in _RUNS_BEFORE_RETURNING))


@pytest.mark.parametrize("name", _batch_jobs())
def test_plan_shape(spark, name):
    execution = jobs()[name](spark, data_dir("sf0.001"))._jdf.queryExecution()
    nodes = json.loads(execution.sparkPlan().toJSON())
    classes = [node["class"].rsplit(".", 1)[-1] for node in nodes]
    assert not any("EvalPython" in c for c in classes), classes
    assert "CartesianProductExec" not in classes and "BroadcastNestedLoopJoinExec" not in classes, classes
    global_windows = [n for n in nodes if n["class"].endswith("WindowExec") and not n.get("partitionSpec")]
    if name in _BOUNDED_GLOBAL_WINDOWS:
        assert len(global_windows) <= 2
    else:
        assert not global_windows, name
