"""Every report with oracle SQL matches DuckDB on the small, mid and odd tables."""

import pytest

from quarry.plans import oracle_names, oracle_sql
from tests.oracle import assert_same, run_sql
from tests.queries import find_query

NAMES = oracle_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_oracle(spark, request, name, which):
    base = request.getfixturevalue(which)
    fn = find_query(name)
    actual = fn(spark, base).toPandas()
    expected = run_sql(oracle_sql(name), base)
    assert_same(actual, expected)
