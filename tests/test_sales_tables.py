"""Tables that job queries write: sales by month, restated months, tidy names."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.cleaning import name_spellings, respell
from quarry.operators.distributions import pair_density
from quarry.plans import employees, heart, names, retail, sales_tables, vehicles
from quarry.plans.outputs import write_divided
from quarry.sources.tables import SCHEMAS, read_table, read_tables


def feed(spark, rows):
    """Sales made up for the tests: id, date, total, time of arrival."""
    made = [(i, date and dt.date.fromisoformat(date), 1, 1, total, 5.0, dt.datetime.fromisoformat(at)) for i, date, total, at in rows]
    return spark.createDataFrame(made, SCHEMAS["purchases"])


def test_a_corrected_sale_leaves_its_old_month(spark, tmp_path, small_dir):
    _, products, shoppers, cities = read_tables(spark, small_dir, "purchases", "products", "shoppers", "cities")
    first = [(1, "2024-01-05", 10, "2024-01-06"), (2, "2024-02-05", 20, "2024-02-06"), (3, None, 30, "2024-02-07")]
    moved = [*first, (1, "2024-03-05", 11, "2024-03-06"), (3, "2024-02-01", 30, "2024-03-07")]
    path, fact = str(tmp_path / "mart"), lambda r: (r["sale_id"], r["sale_month"], r["total"])
    for rows in (first, first, moved, moved):
        mart = sales_tables.sales_mart(feed(spark, rows), products, shoppers, cities)
        stored = write_divided(spark, mart, path, "sale_month")
        assert stored.columns == sales_tables.MART_COLUMNS and stored.schema["sale_month"].dataType.simpleString() == "date"
        assert sorted(map(fact, stored.collect()), key=str) == sorted(map(fact, mart.collect()), key=str)
    assert {r["sale_month"] for r in stored.collect()} == {dt.date(2024, 2, 1), dt.date(2024, 3, 1)}
    assert stored.where("sale_month = date'2024-03-01'").count() == 1


def test_late_corrections_show_as_changes_of_a_closed_month(spark):
    rows = [
        (1, "2024-01-05", 10, "2024-01-06"), (1, "2024-01-05", 15, "2024-02-10"),  # corrected after the close
        (2, "2024-01-07", 20, "2024-02-01"),  # arrives with the first moment of the next month
        (3, "2024-01-08", 40, "2024-01-09"), (3, "2024-02-08", 40, "2024-01-20"),  # moved before the close
        (4, "2024-01-09", 80, "2024-01-10"), (4, None, 80, "2024-03-10"),  # loses its date later
        (5, "2024-01-10", None, "2024-01-11"), (5, "2024-01-10", None, "2024-01-11"),  # sent twice, without a total
    ]
    shoppers = spark.createDataFrame([(1, "A", 1)], SCHEMAS["shoppers"])
    cities = spark.createDataFrame([(1, None, 1, 1.0, 1)], SCHEMAS["cities"])
    found = {r["month_start"].month: tuple(r)[2:] for r in sales_tables.restatement(feed(spark, rows), shoppers, cities).collect()}
    assert found == {1: (90, 35, -55, 3, 3), 2: (40, 40, 0, 1, 1)}


def test_buyers_at_month_zero_add_up_to_all_buyers(spark, odd_dir):
    purchases, shoppers = read_tables(spark, odd_dir, "purchases", "shoppers")
    rows = retail.buyer_retention(purchases, shoppers).collect()
    current = retail.current_sales(purchases).where("sale_date is not null")
    buyers = current.join(shoppers, "customer_id", "left_semi").select("customer_id").distinct().count()
    assert sum(r["n_buyers"] for r in rows if r["months_since"] == 0) == buyers
    assert all(r["n_buyers"] <= r["n_cohort"] for r in rows)


def test_cleaning_names_twice_changes_nothing(spark, odd_dir):
    # Made-up spellings: no-break and ideographic spaces, tabs, case, accents, blanks, ties.
    values = ["Ann Lee", "ann lee", "Ann  Lee ", "\tAnn Lee", "ANN LEE", "　Zoë", "zoë", "zoe", "", " \n", None, "b", "B"]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "id int, name string, clean_value string")
    clean = respell(df, "name", name_spellings(df, "name"))
    assert clean.columns == df.columns
    got = [r["name"] for r in clean.orderBy("id").collect()]
    assert got == ["Ann Lee"] * 5 + ["Zoë", "Zoë", "zoe", None, None, None, "B", "B"]
    for rows, column in [(clean, "name"), *((read_table(spark, odd_dir, t), c) for t, c in names.NAME_COLUMNS)]:
        once = respell(rows, column, name_spellings(rows, column))
        assert once.count() == rows.count()
        assert name_spellings(once, column).where("not stored_value <=> clean_value").isEmpty()


def test_growth_does_not_bridge_a_missing_year(spark):
    v = spark.createDataFrame([(2020,)] * 4 + [(2021,)] * 5 + [(2023,)] * 2 + [(None,)], "model_year int")
    rows = {r["model_year"]: (r["prev_rows"], r["growth_pct"]) for r in vehicles.model_year_growth(v).collect()}
    assert rows == {2020: (None, None), 2021: (4, 25.0), 2023: (None, None)}


def test_pair_density_matches_a_direct_sum(spark, odd_dir):
    patients = heart.dedup(read_table(spark, odd_dir, "patients"))
    measures, rows = ["age", "chol", "oldpeak"], patients.toPandas()
    found = pair_density(patients, measures, "target", points=12).toPandas()
    groups = found.groupby(["x_measure", "y_measure", "target"], dropna=False)
    assert len(groups) == 3 * rows["target"].nunique(dropna=False)
    for (a, b, target), own in groups:
        of = rows[rows["target"].isna() if np.isnan(target) else rows["target"] == target].dropna(subset=[a, b])
        x, y = of[a].to_numpy(float), of[b].to_numpy(float)
        hx, hy = (v.std(ddof=1) * len(v) ** (-1 / 6) for v in (x, y))
        gx, gy = (np.linspace(v.min() - 3 * h, v.max() + 3 * h, 12) for v, h in ((x, hx), (y, hy)))
        kx, ky = (np.exp(-(((g[:, None] - v) / h) ** 2) / 2) for g, v, h in ((gx, x, hx), (gy, y, hy)))
        own = own.sort_values(["x_point", "y_point"])
        assert np.allclose(own["density"], (kx @ ky.T / (2 * np.pi * len(x) * hx * hy)).ravel(), rtol=1e-9)
        assert np.allclose(own["x"], np.repeat(gx, 12)) and np.allclose(own["y"], np.tile(gy, 12))
    constant = patients.withColumn("chol", F.lit(1))
    assert set(pair_density(constant, measures, "target", points=3).select("y_measure").distinct().toPandas()["y_measure"]) == {"oldpeak"}


def test_organisations_follow_long_chains_and_loops(spark):
    """Made-up staff: a chain of 40, a loop of three with someone below it, a manager of their own."""
    chain = [(i, i - 1 if i else None) for i in range(40)]
    rows = [(i, "A", "B", None, None if i == 5 else 10, None, m, 1, 1) for i, m in [*chain, (100, 102), (101, 100), (102, 101), (103, 101), (200, 200), (300, 999)]]
    staff = spark.createDataFrame([(*r[:4], r[4] and Decimal(r[4]), *r[5:]) for r in rows], SCHEMAS["employees"])
    found = {r["employee_id"]: (r["n_staff"], r["n_levels"], r["staff_salary"]) for r in employees.organisation_payroll(staff).collect()}
    assert found == {i: (39 - i, 39 - i, 10 * (39 - i - (i < 5))) for i in range(39)} | {100: (3, 2, 30), 101: (3, 2, 30), 102: (3, 3, 30)}


def test_tasks_of_recommendations_follow_the_number_of_scores(spark, mid_dir, monkeypatch):
    tables = read_tables(spark, mid_dir, "purchases", "products", "shoppers")
    whole = {tuple(r) for r in sales_tables.recommendations(*tables).collect()}
    for rows in (4500, 1000):  # likeness is sent to all tasks with the first, and divided by product with the second
        monkeypatch.setattr(sales_tables, "TASK_ROWS", rows)
        found = sales_tables.recommendations(*tables).withColumn("task", F.spark_partition_id()).collect()
        assert {tuple(r)[:-1] for r in found} == whole and len(found) == len(whole)
        assert len({r["task"] for r in found}) > 8  # the session's number of shuffle partitions
