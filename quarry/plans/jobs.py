"""End-to-end report jobs.

A job reads its inputs with their declared schemas, computes every report of
its subject and writes each one as its own Parquet table under an output
folder, then returns ``report_name, n_rows`` (counted from the written
tables).  Writes overwrite, so a rerun replaces tables instead of appending.
A job that stopped part-way resumes: a report whose table was committed
(Spark's ``_SUCCESS`` marker) for the same inputs is kept, and the rest are
computed again.  The inputs are identified by a fingerprint of their file
names, sizes and modification times, kept next to the reports.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import union_all
from quarry.operators.merge import merge_sales
from quarry.plans.outputs import code_tag
from quarry.session import work_dir
from quarry.sources.files import committed
from quarry.sources.tables import SCHEMAS, read_table, table_path

from quarry.plans import books, employees, heart, insurance, quality, retail, store, survey, vehicles


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the input files' names, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in sorted(paths):
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()


def _read_marker(spark: SparkSession, path: str) -> str | None:
    if not committed(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return rows[0][0] if rows else None


def run_reports(
    spark: SparkSession,
    out_dir: str,
    reports: dict[str, Callable[[], DataFrame]],
    fingerprint: str,
    resume: bool = True,
) -> DataFrame:
    """Write every report under ``out_dir`` and return their row counts.

    Each report's marker, written after its table, names the inputs it was built
    from.  A restart keeps only the tables whose own marker fits."""
    for name, build in reports.items():
        path, marker = f"{out_dir}/{name}", f"{out_dir}/_inputs/{name}"
        if resume and committed(spark, path) and _read_marker(spark, marker) == fingerprint:
            continue
        build().write.mode("overwrite").parquet(path)
        spark.createDataFrame([(fingerprint,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    counts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("report_name"), "n_rows"
        )
        for name in reports
    ]
    return union_all(counts)


def _out(spark: SparkSession, job: str, base: str) -> str:
    return work_dir(spark, "reports", job, hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12])


def _fp(spark: SparkSession, base: str, tables: list[str]) -> str:
    """Inputs and the code that computes the reports."""
    return f"{input_fingerprint(spark, [table_path(base, t) for t in tables])}-{code_tag()}"


def retail_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge the sales feed, check keys and references, quarantine sales with
    bad references and write every coffee-chain report."""
    # The key and reference checks also cover the staff table's key and its
    # manager reference, so it is read as well.
    names = ["purchases", "shoppers", "cities", "products", "employees"]
    t = {n: read_table(spark, base, n) for n in names}
    out = _out(spark, "retail", base)
    fp = _fp(spark, base, names)
    cur = merge_sales(spark, f"{out}/_sales/{code_tag()}", table_path(base, "purchases"))
    p, s, c, pr = t["purchases"], t["shoppers"], t["cities"], t["products"]
    keyed = {"cities": c, "products": pr, "shoppers": s, "purchases": p, "employees": t["employees"]}
    # Two reports build on each of these small tables: a row per city, or per city and month.
    totals = functools.cache(lambda: retail.city_totals(cur, s, c, current=True).checkpoint())
    monthly = functools.cache(lambda: retail.monthly_revenue(cur, s, c, current=True).checkpoint())
    reports = {
        "upsert_purchases": lambda: cur,
        "purchases_quarantine": lambda: retail.quarantined_sales(cur, pr, s, current=True),
        "check_primary_keys": lambda: union_all(
            [quality.primary_key_violations(keyed[n], n, k) for n, k in quality.PRIMARY_KEYS.items()]
        ),
        "check_foreign_keys": lambda: union_all(
            [quality.orphans(keyed[a], ac, keyed[b], bc, f"{a}.{ac}") for a, ac, b, bc in quality.FOREIGN_KEYS]
        ),
        "sales_consumer_estimate": lambda: retail.consumer_estimate(c),
        "sales_quarter_revenue": lambda: retail.quarter_revenue(cur, s, c, current=True, monthly=monthly()),
        "sales_product_orders": lambda: retail.product_orders(cur, pr, current=True),
        "sales_city_average": lambda: retail.city_average(cur, s, c, current=True, totals=totals()),
        "sales_city_reach": lambda: retail.city_reach(s, c),
        "sales_top_products": lambda: retail.top_products(cur, pr, s, c, current=True),
        "sales_range_buyers": lambda: retail.range_buyers(cur, s, c, current=True),
        "sales_monthly_growth": lambda: retail.monthly_growth(cur, s, c, current=True, monthly=monthly()),
        "sales_market_potential": lambda: retail.market_potential(cur, s, c, current=True, totals=totals()),
    }
    return run_reports(spark, out, reports, fp)


def employee_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Validate staff records (quarantining rows that break key or length
    rules) and write every staff report."""
    emp = read_table(spark, base, "employees")
    out = _out(spark, "employees", base)
    validated = quality.validate_employees(emp)
    reports = {
        "ingest_employees": lambda: quality.valid_rows(validated),
        "ingest_employees_quarantine": lambda: quality.invalid_rows(validated),
        "emp_top_paid": lambda: employees.top_paid(emp),
        "emp_salary_step": lambda: employees.salary_step(emp),
        "emp_manager_score": lambda: employees.manager_score(emp),
        "emp_busiest_department": lambda: employees.busiest_department(emp),
        "emp_above_mean_score": lambda: employees.above_mean_score(emp),
        "emp_hire_report": lambda: employees.hire_report(emp),
        "emp_without_projects": lambda: employees.without_projects(emp),
        "emp_median_salary": lambda: employees.median_salary(emp),
        "emp_bonus_eligible": lambda: employees.bonus_eligible(emp),
        "emp_top_department_staff": lambda: employees.top_department_staff(emp),
        "emp_above_department_pay": lambda: employees.above_department_pay(emp),
        "emp_salary_rank": lambda: employees.salary_rank(emp),
        "emp_top_payroll": lambda: employees.top_payroll(emp),
        "emp_largest_salary_step": lambda: employees.largest_salary_step(emp),
        "emp_team_compensation": lambda: employees.team_compensation(emp),
    }
    counts = run_reports(spark, out, reports, _fp(spark, base, ["employees"]))
    # The quarantine is written beside the reports but is not a report itself.
    return counts.where(F.col("report_name") != "ingest_employees_quarantine")


def survey_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Check the text limits of the answers and write every survey report."""
    s = read_table(spark, base, "survey_responses")
    reports = {
        "check_column_limits": lambda: quality.column_limits({"survey_responses": s}),
        "survey_meeting_roles": lambda: survey.meeting_roles(s),
        "survey_balance": lambda: survey.balance_by(s, "mental_health_condition"),
        "survey_hours": lambda: survey.hours(s),
        "survey_satisfaction": lambda: survey.satisfaction(s),
        "survey_condition_rate": lambda: survey.condition_rate(s),
        "survey_sleep_rates": lambda: survey.sleep_rates(s),
        "survey_industry_satisfaction": lambda: survey.industry_satisfaction(s),
        "survey_churn_risk": lambda: survey.churn_risk(s),
        "survey_tenure": lambda: survey.tenure(s),
        "survey_weak_locations": lambda: survey.weak_locations(s),
    }
    return run_reports(spark, _out(spark, "survey", base), reports, _fp(spark, base, ["survey_responses"]))


def books_report_job(spark: SparkSession, base: str) -> DataFrame:
    b = read_table(spark, base, "books")
    reports = {
        "books_rating_summary": lambda: books.rating_summary(b),
        "books_rating_extremes": lambda: books.rating_extremes(b),
        "books_correlations": lambda: books.relationships(b),
        "books_genre_stats": lambda: books.genre_stats(b),
        "books_priciest_year": lambda: books.priciest_year(b),
        "books_most_expensive": lambda: books.most_expensive(b),
        "books_top_authors": lambda: books.top_authors(b),
        "books_best_author": lambda: books.best_author(b),
        "books_rating_histogram": lambda: books.rating_histogram(b),
        "books_yearly_stats": lambda: books.yearly_stats(b),
        "books_year_genre_stats": lambda: books.year_genre_stats(b),
        "books_genre_share": lambda: books.genre_share(b),
        "books_genre_reviews_summary": lambda: books.genre_reviews_summary(b),
        "books_review_extremes": lambda: books.review_extremes(b),
        "books_top_rated_genres": lambda: books.top_rated_genres(b),
        "books_top_overall": lambda: books.top_overall(b),
        "books_consistent_top": lambda: books.consistent_top(b),
        "books_genre_top": lambda: books.genre_top(b),
        "books_box_stats": lambda: books.box_stats(b, books.MEASURES),
        "books_outliers": lambda: books.outliers(b),
        "books_outlier_comparison": lambda: books.outlier_comparison(b),
    }
    return run_reports(spark, _out(spark, "books", base), reports, _fp(spark, base, ["books"]))


def heart_study_job(spark: SparkSession, base: str) -> DataFrame:
    """Remove repeated records and write the rest as a table first; the other
    reports read that table.  Then profile, fence, summarise and fit; the outliers
    are told by the fences already written."""
    raw = read_table(spark, base, "patients")
    out = _out(spark, "heart", base)
    dedup_path = f"{out}/heart_dedup"

    def d() -> DataFrame:
        return spark.read.schema(SCHEMAS["patients"]).parquet(dedup_path)

    reports = {
        "heart_dedup": lambda: heart.dedup(raw),
        "heart_profile": lambda: heart.profile(raw, d()),
        "heart_fences": lambda: heart.fences(d()),
        "heart_pressure_outliers": lambda: heart.pressure_outliers(d(), spark.read.parquet(f"{out}/heart_fences")),
        "heart_age_bands": lambda: heart.age_bands(d()),
        "heart_correlations": lambda: heart.target_correlations(d()),
        "heart_sex_share": lambda: heart.sex_share(d()),
        "heart_target_means": lambda: heart.target_means(d()),
        "heart_thal_counts": lambda: heart.thal_counts(d()),
        "heart_scaled_features": lambda: heart.scaled_features(d()),
        "heart_logistic_weights": lambda: heart.logistic_weights(d()),
    }
    return run_reports(spark, out, reports, _fp(spark, base, ["patients"]))


def insurance_report_job(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "policies")
    reports = {
        "insurance_counts": lambda: insurance.counts_by_sex(p),
        "insurance_charges_bmi_grid": lambda: insurance.charges_bmi_grid(p),
        "insurance_pairs": lambda: insurance.pairs(p),
        "insurance_age_trend": lambda: insurance.age_trend(p),
    }
    return run_reports(spark, _out(spark, "insurance", base), reports, _fp(spark, base, ["policies"]))


def ev_market_job(spark: SparkSession, base: str) -> DataFrame:
    v = read_table(spark, base, "ev_registrations")
    reports = {
        "ev_clean": lambda: vehicles.clean(v),
        "ev_geography": lambda: vehicles.geography(v),
        "ev_makes_models": lambda: vehicles.makes_models(v),
        "ev_type_share": lambda: vehicles.type_share(v),
        "ev_range_price": lambda: vehicles.range_price(v),
        "ev_forecast": lambda: vehicles.forecast(v, as_of_year=2025),
    }
    return run_reports(spark, _out(spark, "vehicles", base), reports, _fp(spark, base, ["ev_registrations"]))


def store_report_job(spark: SparkSession, base: str) -> DataFrame:
    o = read_table(spark, base, "store_orders")
    reports = {
        "store_head_rows": lambda: store.head_rows(o),
        "store_category_counts": lambda: store.category_counts(o),
        "store_category_profit": lambda: store.category_profit(o),
        "store_customer_share": lambda: store.customer_share(o),
        "store_sales_histogram": lambda: store.sales_histogram(o),
        "store_region_category_totals": lambda: store.region_category_totals(o),
        "store_region_profit": lambda: store.region_profit(o),
    }
    return run_reports(spark, _out(spark, "store", base), reports, _fp(spark, base, ["store_orders"]))
