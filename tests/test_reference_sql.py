"""Every job with a reference SQL file returns what the SQL returns (DuckDB)."""

import pytest

from clickguard.plans import analysis, detection, ingest
from clickguard.plans.sql import reference_sql
from tests.frames import assert_same, duck, spark_rows

JOBS = {}
for module in (detection, analysis, ingest):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            JOBS[name] = fn

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert name in JOBS, f"no job named {name}"
    actual = spark_rows(JOBS[name](spark, sf001))
    expected = duck(sf001, SQL[name])
    assert_same(actual, expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same check on a copy of the tables with nulls, repeated rows and repeated keys."""
    assert_same(spark_rows(JOBS[name](spark, odd)), duck(odd, SQL[name]))
