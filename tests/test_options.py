"""The alternative readings offered as options, checked against DuckDB."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import books, employees, heart, retail, survey, vehicles
from quarry.sources.tables import read_table
from tests.oracle import assert_same, run_sql

CURRENT = """WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY
  loaded_at DESC NULLS LAST, total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
  product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn FROM purchases) WHERE rn = 1)"""


@pytest.fixture(params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_city_average_per_customer(spark, base):
    t = [read_table(spark, base, n) for n in ("purchases", "shoppers", "cities")]
    got = retail.city_average(*t, per="customer").toPandas()
    want = run_sql(CURRENT + """
      SELECT ci.city_name, CAST(sum(s.total) AS BIGINT) AS total_revenue, count(DISTINCT s.customer_id) AS n_customers,
             round(CAST(sum(s.total) AS DECIMAL(38, 10)) / count(DISTINCT s.customer_id), 2)::DOUBLE AS avg_per_sale
      FROM cur s JOIN shoppers c ON s.customer_id = c.customer_id JOIN cities ci ON c.city_id = ci.city_id GROUP BY 1""", base)
    assert_same(got, want)


def test_market_potential_limit(spark, base):
    t = [read_table(spark, base, n) for n in ("purchases", "shoppers", "cities")]
    full = retail.market_potential(*t).toPandas()
    top = retail.market_potential(*t, limit=3).toPandas()
    ordered = full.sort_values(["total_revenue", "city_name", "city_id"], ascending=[False, True, True], na_position="last")
    assert top["city_id"].tolist() == ordered["city_id"].head(3).tolist()


def test_weak_locations_satisfied_only(spark, base):
    got = survey.weak_locations(read_table(spark, base, "survey_responses"), satisfied_only=True).toPandas()
    want = run_sql("""SELECT * FROM (SELECT work_location,
        100.0 * count(*) FILTER (WHERE satisfaction_with_remote_work = 'Satisfied') / count(*) AS satisfaction_rate
        FROM survey_responses GROUP BY 1) WHERE satisfaction_rate < 40""", base)
    assert_same(got, want)


def test_churn_risk_per_employee(spark, base):
    got = survey.churn_risk(read_table(spark, base, "survey_responses"), per="employee").toPandas()
    want = run_sql("""WITH e AS (SELECT employee_id, 100.0 * count(*) FILTER (WHERE satisfaction_with_remote_work = 'Unsatisfied') / count(*) AS p
        FROM survey_responses GROUP BY 1), k AS (SELECT * FROM e WHERE p > 50)
        SELECT employee_id, p AS unsatisfied_pct, 100.0 * (SELECT count(*) FROM k) / (SELECT count(DISTINCT employee_id) FROM survey_responses) AS churn_risk_pct FROM k""", base)
    assert_same(got, want)


def test_balance_by_stress_level(spark, base):
    got = survey.balance_by(read_table(spark, base, "survey_responses"), "stress_level").toPandas()
    want = run_sql("SELECT stress_level, avg(work_life_balance_rating) AS avg_work_life_balance FROM survey_responses GROUP BY 1", base)
    assert_same(got, want)


def test_genre_top_by_reviews_equals_most_reviewed(spark, base):
    b = read_table(spark, base, "books")
    a = books.genre_top(b, ["reviews"]).select("genre", "rank_in_genre", "row_id").toPandas()
    c = books.books_genre_most_reviewed(spark, base).select("genre", "rank_in_genre", "row_id").toPandas()
    assert_same(a, c)


def test_knn_scaler_fit_on_train(spark, base):
    b = read_table(spark, base, "books")
    out = books.genre_knn(b, fit_on="train").toPandas()
    n = len(out)
    assert (out["split"] == "test").sum() == math.ceil(0.3 * n)
    assert out["predicted"].notna().all()


def test_scaled_classifier_predicts_every_row(spark, base):
    d = heart.dedup(read_table(spark, base, "patients"))
    out = heart.classifier(d, scale=True).toPandas()
    assert len(out) == heart.model_rows(d).count()
    assert (out["split"] == "test").sum() == math.ceil(0.2 * len(out))


def test_geography_default_county(spark, base):
    v = read_table(spark, base, "ev_registrations")
    got = vehicles.geography(v, default_county="Unknown").where(F.col("column_name") == "county").toPandas()
    want = run_sql("""SELECT 'county' AS column_name, coalesce(county, 'Unknown') AS value, count(*) AS n_rows
        FROM ev_registrations GROUP BY 2""", base)
    assert_same(got, want)


def test_team_compensation_is_subset_of_manager_compensation(spark, base):
    e = read_table(spark, base, "employees")
    tops = employees.team_compensation(e).toPandas().set_index("employee_id")["total_compensation"]
    mgrs = employees.manager_compensation(e).toPandas().set_index("employee_id")["total_compensation"]
    for emp_id in set(tops.index) & set(mgrs.index):
        a, b = tops[emp_id], mgrs[emp_id]
        assert (a is None and b is None) or a == b


def test_outlier_sides_add_up(spark, base):
    b = read_table(spark, base, "books")
    comp = books.outlier_comparison(b).toPandas()
    pdf = b.toPandas()
    for m in books.MEASURES:
        assert comp.loc[comp["measure"] == m, "n"].sum() == pdf[m].notna().sum()


def test_split_is_disjoint_and_complete(spark, base):
    from quarry.operators.ml import seeded_split

    d = read_table(spark, base, "patients")
    s = seeded_split(d, "row_id", 0.2, 7).toPandas()
    assert len(s) == d.count() and s["row_id"].is_unique and set(s["split"]) <= {"train", "test"}


def test_decimal_limit_counts_digits_beyond_the_scale(spark):
    from quarry.operators.constraints import column_limit_violations

    df = spark.createDataFrame([(12.345,), (12.34,), (123456789.0,), (None,)], "salary double")
    row = column_limit_violations(df, "staff", [("salary", "decimal(10,2)")]).first()
    assert row["n_violations"] == 2


def test_passing_and_quarantined_sales_are_all_current_sales(spark, odd_dir):
    from quarry.operators.merge import current_sales
    from quarry.plans.outputs import table_location
    from quarry.plans.retail import purchases_quarantine
    from quarry.sources.tables import read_table

    bad = purchases_quarantine(spark, odd_dir).select("sale_id")
    good = spark.read.parquet(table_location(spark, odd_dir, "sales_checked")).where("passed = 'true'").select("sale_id")
    current = current_sales(read_table(spark, odd_dir, "purchases")).select("sale_id")
    assert not bad.isEmpty() and not good.isEmpty()
    assert good.union(bad).exceptAll(current).isEmpty() and current.exceptAll(good.union(bad)).isEmpty()


def test_quarantined_sales_are_read_without_the_passing_ones(spark, odd_dir):
    from quarry.plans.retail import purchases_quarantine

    plan = purchases_quarantine(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(passed" in plan
