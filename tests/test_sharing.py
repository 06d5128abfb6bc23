"""Pseudonyms of shared captures, on the smallest table set."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from adsentry.operators import pseudonyms
from adsentry.operators.detector import fraud_alerts
from adsentry.plans import analysis
from adsentry.sources.tables import read_activities
from tests.conftest import data_dir

SECRET = "made up for this test"


def _name(value, purpose):
    key = hashlib.sha256(f"{purpose}\0{SECRET}".encode()).digest()
    return value and hmac.new(key, value.encode(), hashlib.sha256).hexdigest()


def test_shared_captures_raise_the_same_alerts_under_other_names(spark, monkeypatch):
    monkeypatch.setenv(analysis.SECRET_VARIABLE, SECRET)
    folder = data_dir("sf0.001")
    shared = analysis.shareable_captures(spark, folder)
    original = read_activities(spark, folder)
    development = shared.where("capture = 'development'").drop("capture")
    assert shared.count() == original.count() + read_activities(spark, folder, "holdout_activities").count()
    alerts = {(r["window_start"], r["pattern"], _name(r["uid"], "uid"), _name(r["ip"], "ip")) for r in fraud_alerts(original).collect()}
    assert alerts == {(r["window_start"], r["pattern"], r["uid"], r["ip"]) for r in fraud_alerts(development).collect()}
    rows = shared.select(*pseudonyms.NAMES).limit(2000).collect()
    assert all(v is None or len(v) == 64 for r in rows for v in r)


def test_pseudonyms_depend_on_the_secret(spark):
    rows = spark.createDataFrame([("a", "a", None), ("A", "b ", "")], "uid string, ip string, impression_id string")
    mine, other = (pseudonyms.with_pseudonyms(rows, s).collect() for s in (SECRET, "another"))
    assert mine[0]["uid"] == _name("a", "uid") != mine[0]["ip"] and mine[0]["impression_id"] is None
    assert mine[1]["impression_id"] == hmac.new(hashlib.sha256(f"impression_id\0{SECRET}".encode()).digest(), b"", "sha256").hexdigest()
    assert not {v for r in mine for v in r if v} & {v for r in other for v in r if v}
    with pytest.raises(ValueError):
        pseudonyms.with_pseudonyms(rows, "")
