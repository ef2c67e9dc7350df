"""Every job with reference SQL gives the same rows as DuckDB running it."""

import pytest

from ledgerline.jobs import JOBS, REFERENCE_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_small(spark, small_dir, name):
    assert_same_rows(JOBS[name](spark, small_dir), REFERENCE_SQL[name], small_dir)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_odd(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), REFERENCE_SQL[name], odd_dir)
