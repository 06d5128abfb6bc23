"""The running watermark of the lateness audit gives the same marks whatever
the block size of its two-level prefix scan."""

from __future__ import annotations

import pytest

from adsentry.operators.lateness import LATE_EVENT_AUDIT_SQL, late_event_audit
from adsentry.sources.tables import read_activities
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_lateness_prefix_scan_is_independent_of_block_size(spark, block_size):
    folder = data_dir("odd")
    got = spark_rows(late_event_audit(read_activities(spark, folder), block_size=block_size))
    assert_same_rows(got, duck_rows(duck(folder), LATE_EVENT_AUDIT_SQL), f"block size {block_size}")
