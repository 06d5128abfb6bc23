"""Every job with reference SQL returns exactly what the SQL states, on the
smallest table set and on the table set with nulls, repeats and odd values."""

from __future__ import annotations

import pytest

from adsentry.plans import analysis, dashboard, detection, messages
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

MODULES = [detection, analysis, dashboard, messages]


def _jobs_with_sql():
    cases = []
    for module in MODULES:
        for name in dir(module):
            sql_name = f"{name.upper()}_SQL"
            job = getattr(module, name)
            if callable(job) and not name.startswith("_") and hasattr(module, sql_name):
                if getattr(job, "__module__", None) == module.__name__:
                    cases.append(pytest.param(job, getattr(module, sql_name), id=name))
    return cases


JOBS = _jobs_with_sql()


def test_every_plan_job_is_covered():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_reference_sql(spark, job, sql, table_set):
    folder = data_dir(table_set)
    con = duck(folder)
    expected = duck_rows(con, sql)
    actual = spark_rows(job(spark, folder))
    assert_same_rows(actual, expected, job.__name__)
