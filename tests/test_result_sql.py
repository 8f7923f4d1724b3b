"""Every job that has result SQL returns the same rows as the SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from roadlens import jobs
from roadlens.plans import result_sql, result_sql_names
from tests.compare import assert_same_rows

NAMES = result_sql_names()


def test_every_result_sql_has_a_job():
    assert NAMES and all(name in jobs.JOBS for name in NAMES)


@pytest.mark.parametrize("name", NAMES)
def test_small(spark, small_dir, name):
    assert_same_rows(jobs.JOBS[name](spark, small_dir), small_dir, result_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd(spark, odd_dir, name):
    assert_same_rows(jobs.JOBS[name](spark, odd_dir), odd_dir, result_sql(name))
