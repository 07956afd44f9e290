"""Physical-plan checks: no Python in the query path, filters and column
pruning reach the scans."""

import re

import pytest

from quarry.plans import oracle_names
from tests.queries import find_query

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Queries whose plans run jobs while being built (iterative search, jobs, streams, exports).
EAGER = {"books_genre_knn", "csv_round_trip", "upsert_purchases", "stream_purchases_ingest", "stream_city_monthly_revenue"}
NAMES = [n for n in oracle_names() if n not in EAGER and not n.endswith("_job")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_plan(spark, small_dir, name):
    plan = _plan(find_query(name)(spark, small_dir))
    assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(find_query("check_foreign_keys")(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s.count(":") == 1 for s in schemas), schemas


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(find_query("emp_bonus_eligible")(spark, small_dir))
    assert "PushedFilters: [IsNotNull(performance_score), IsNotNull(project_count), GreaterThan(performance_score,85)" in plan


def test_shares_by_sex_read_the_patients_once(spark):
    """Made-up rows; those without a sex are left out of the shares."""
    from quarry.plans import heart

    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([(s,) for s in [0, 1, 1, None, 1]], 2).map(seen)
    shares = heart.sex_share(spark.createDataFrame(rows, "sex int"))
    assert {tuple(r) for r in shares.collect()} == {(0, 1, 25.0), (1, 3, 75.0)}
    assert read.value == 5
