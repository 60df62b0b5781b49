"""Every job with cross-check SQL returns the same multiset of rows as DuckDB on the same tables."""

import pytest

from stratocast import jobs
from stratocast.oracle import QUERIES
from tests.compare import assert_same

JOBS = {name: getattr(jobs, name) for name in QUERIES if hasattr(jobs, name)}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_cross_check_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, QUERIES[name])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_cross_check_sql_on_odd_tables(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, QUERIES[name])
