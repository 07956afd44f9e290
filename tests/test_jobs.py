"""Report jobs overwrite on rerun and resume after a stop."""

import tempfile

from quarry.plans import jobs
from quarry.sources.files import committed


def test_run_reports_overwrites_and_resumes(spark):
    out = tempfile.mkdtemp(prefix="quarry-jobs-")
    calls = []

    def report(n):
        def build():
            calls.append(n)
            return spark.range(n)
        return build

    reports = {"a": report(3), "b": report(5)}
    first = {r["report_name"]: r["n_rows"] for r in jobs.run_reports(spark, out, reports, "fp1").collect()}
    assert first == {"a": 3, "b": 5}
    # Same inputs: committed tables are kept, nothing is appended.
    again = {r["report_name"]: r["n_rows"] for r in jobs.run_reports(spark, out, reports, "fp1").collect()}
    assert again == first and calls == [3, 5]
    # A stop part-way: one table lost its commit marker and is rebuilt alone.
    import os

    os.remove(os.path.join(out, "b", "_SUCCESS"))
    assert not committed(spark, f"{out}/b")
    resumed = {r["report_name"]: r["n_rows"] for r in jobs.run_reports(spark, out, reports, "fp1").collect()}
    assert resumed == first and calls == [3, 5, 5]
    # New inputs: everything is rebuilt and replaced.
    jobs.run_reports(spark, out, reports, "fp2").collect()
    assert calls == [3, 5, 5, 3, 5]


def test_store_job_rerun_gives_same_counts(spark, small_dir):
    first = {r["report_name"]: r["n_rows"] for r in jobs.store_report_job(spark, small_dir).collect()}
    again = {r["report_name"]: r["n_rows"] for r in jobs.store_report_job(spark, small_dir).collect()}
    assert first == again and len(first) == 7


def test_heart_job_tables_hold_what_their_queries_return(spark, small_dir):
    """The profile and the outliers build on tables that the job has written before."""
    from quarry.plans import heart

    jobs.heart_study_job(spark, small_dir).collect()
    out = jobs._out(spark, "heart", small_dir)
    for name in ("heart_profile", "heart_fences", "heart_pressure_outliers"):
        got, want = spark.read.parquet(f"{out}/{name}"), getattr(heart, name)(spark, small_dir)
        assert got.columns == want.columns
        rounded = [{tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in t.collect()} for t in (got, want)]
        assert rounded[0] == rounded[1] != set()


def test_patient_profile_takes_stored_first_copies(spark):
    """With the de-duplicated table at hand, the raw rows are only counted, once.
    Made-up rows: a repeat, a repeat with nulls, and a column of nulls."""
    from quarry.plans import heart
    from quarry.sources.tables import SCHEMAS

    names = SCHEMAS["patients"].names
    some, none = {"age": 50, "sex": 1, "trestbps": 120, "oldpeak": 0.5}, {"sex": 0}
    rows = [tuple({"row_id": i, **v}.get(c) for c in names) for i, v in enumerate([some, some, none, none, none, {**some, "age": 61}])]
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    raw = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(seen), SCHEMAS["patients"])
    first = heart.dedup(raw).checkpoint()
    want = {tuple(r) for r in heart.profile(raw).collect()}
    before = read.value
    assert {tuple(r) for r in heart.profile(raw, first).collect()} == want
    assert read.value - before == len(rows)
    assert {r[1:4] for r in want} == {(6, 3, 3)}


def test_retail_reports_from_shared_tables(spark):
    """Reports built on the revenue by month or on the city totals equal those built on
    the sales.  Made-up sales: null totals and dates, an unknown buyer, a repeated
    shopper, two cities of one name, and a city that sold for null only."""
    import datetime as dt

    from quarry.plans import retail
    from quarry.sources.tables import SCHEMAS

    day = dt.date
    sold = [(1, day(2023, 9, 30), 5), (1, day(2023, 10, 1), 7), (2, day(2023, 12, 31), None), (2, day(2024, 1, 1), 9), (3, None, 4),
            (3, day(2023, 11, 5), 6), (4, day(2023, 10, 9), None), (5, day(2023, 10, 9), 8), (None, day(2023, 10, 9), 8), (3, day(2022, 11, 5), 2)]
    sales = spark.createDataFrame([(i, on, 1, who, total, None, None) for i, (who, on, total) in enumerate(sold)], SCHEMAS["purchases"])
    shoppers = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3), (3, "c", 3), (4, "d", 4)], SCHEMAS["shoppers"])
    cities = spark.createDataFrame([(1, "x", 10, 1.0, 1), (2, "x", 20, 2.0, 2), (3, None, 30, 3.0, 3), (4, "z", 40, 4.0, 4)], SCHEMAS["cities"])
    tables = sales, shoppers, cities
    monthly, totals = retail.monthly_revenue(*tables, current=True), retail.city_totals(*tables, current=True)
    for report, shared in (
        (retail.quarter_revenue, {"monthly": monthly}), (retail.monthly_growth, {"monthly": monthly}),
        (retail.city_average, {"totals": totals}), (retail.market_potential, {"totals": totals}),
    ):
        want, got = report(*tables, current=True), report(*tables, current=True, **shared)
        assert got.dtypes == want.dtypes
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
    assert {tuple(r) for r in retail.quarter_revenue(*tables, current=True, monthly=monthly).collect()} == {("x", 7), (None, 12), ("z", None)}


def test_work_folder_is_stable_and_under_the_checkpoint_folder(spark):
    from quarry.plans.outputs import code_tag
    from quarry.session import checkpoint_dir, work_dir

    base = checkpoint_dir(spark)
    a = work_dir(spark, "reports", "x")
    assert a == work_dir(spark, "reports", "x")
    assert a.endswith("quarry-work/reports/x")
    assert base.replace("file:", "") in a
    # The Spark context's own folder sits one level below the shared one.
    assert spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0].replace("file:", "") == base.replace("file:", "")
    assert code_tag() == code_tag() and len(code_tag()) == 12


def test_a_restart_after_changed_inputs_keeps_no_old_table(spark):
    """The job stops after its first report; the restart rebuilds the others."""
    out = tempfile.mkdtemp(prefix="quarry-jobs-")
    jobs.run_reports(spark, out, {"a": lambda: spark.range(1), "b": lambda: spark.range(1)}, "old").collect()

    def stop():
        raise RuntimeError("stopped")

    try:
        jobs.run_reports(spark, out, {"a": lambda: spark.range(2), "b": stop}, "new")
    except RuntimeError:
        pass
    counts = jobs.run_reports(spark, out, {"a": stop, "b": lambda: spark.range(2)}, "new").collect()
    assert {r["report_name"]: r["n_rows"] for r in counts} == {"a": 2, "b": 2}


def test_job_tables_have_the_columns_of_their_queries(spark, small_dir):
    from quarry.plans import books
    from quarry.sources.tables import read_table

    table = books.genre_top(read_table(spark, small_dir, "books"))
    assert table.columns == ["genre", "rank_in_genre", "row_id", "name", "user_rating", "price"]
