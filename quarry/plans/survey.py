"""Remote-work survey: rates and means over answers.

Every row counts, repeats included, and groups are formed on values as
stored (a null is its own group).  The string 'None' is a real answer to the
mental-health question, distinct from a null.  Satisfaction is coded
'Satisfied' = 1 and 'Unsatisfied' = 0; other answers leave the denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import int_percent
from quarry.operators.ranking import top_n_per_group
from quarry.operators.stats import associations
from quarry.sources.tables import read_table

SAT = "satisfaction_with_remote_work"


def satisfaction_code() -> Column:
    return F.when(F.col(SAT) == "Satisfied", 1.0).when(F.col(SAT) == "Unsatisfied", 0.0)


def meeting_roles(s: DataFrame, k: int = 5) -> DataFrame:
    g = s.groupBy("job_role").agg(F.avg("number_of_virtual_meetings").alias("avg_meetings"))
    return g.orderBy(F.col("avg_meetings").desc_nulls_last(), F.col("job_role").asc_nulls_last()).limit(k)


def balance_by(s: DataFrame, by: str = "mental_health_condition") -> DataFrame:
    """Mean work-life balance per ``by`` (condition, or ``stress_level``)."""
    return s.groupBy(by).agg(F.avg("work_life_balance_rating").alias("avg_work_life_balance"))


def hours(s: DataFrame) -> DataFrame:
    return s.groupBy("productivity_change").agg(F.avg("hours_worked_per_week").alias("avg_hours"))


def satisfaction(s: DataFrame) -> DataFrame:
    return s.groupBy("work_location").agg(F.avg(satisfaction_code()).alias("satisfaction_rate"))


def condition_rate(s: DataFrame) -> DataFrame:
    has = F.col("mental_health_condition").isNotNull() & (F.col("mental_health_condition") != "None")
    g = s.groupBy("region").agg(F.count_if(has).alias("_k"), F.count("*").alias("_n"))
    return g.select("region", int_percent("_k", "_n").alias("condition_pct"))


def sleep_rates(s: DataFrame) -> DataFrame:
    g = s.groupBy("productivity_change").agg(
        F.count_if(F.col("sleep_quality") == "Good").alias("_g"),
        F.count_if(F.col("sleep_quality") == "Poor").alias("_p"),
        F.count("*").alias("_n"),
    )
    return g.select(
        "productivity_change", int_percent("_g", "_n").alias("good_sleep_pct"), int_percent("_p", "_n").alias("poor_sleep_pct")
    )


def industry_satisfaction(s: DataFrame, k: int = 3) -> DataFrame:
    """Rate per (location, industry); the first k rows in industry, location
    order overall (not per industry)."""
    g = s.groupBy("work_location", "industry").agg(F.avg(satisfaction_code()).alias("satisfaction_rate"))
    return g.orderBy(
        F.col("industry").asc_nulls_last(), F.col("work_location").asc_nulls_last(),
        F.col("satisfaction_rate").desc_nulls_last(),
    ).limit(k)


def industry_top_locations(s: DataFrame, k: int = 3) -> DataFrame:
    """The k locations with the highest satisfaction rate within each industry."""
    g = (
        s.where(F.col("industry").isNotNull() & F.col("work_location").isNotNull())
        .groupBy("industry", "work_location")
        .agg(F.avg(satisfaction_code()).alias("satisfaction_rate"))
        .where(F.col("satisfaction_rate").isNotNull())
    )
    ranked = top_n_per_group(
        g, ["industry"], [F.col("satisfaction_rate").desc(), F.col("work_location").asc()], k, "location_rank"
    )
    return ranked.select("industry", F.col("location_rank").cast("int"), "work_location", "satisfaction_rate")


def churn_risk(s: DataFrame, threshold: float = 50.0, per: str = "row") -> DataFrame:
    """Respondents unsatisfied in over ``threshold`` percent of their rows.

    ``churn_risk_pct`` is their number as a percentage of all rows
    (``per="employee"``: of all respondents).
    """
    per_emp = s.groupBy("employee_id").agg(
        (F.lit(100.0) * F.count_if(F.col(SAT) == "Unsatisfied") / F.count("*")).alias("unsatisfied_pct")
    )
    kept = per_emp.where(F.col("unsatisfied_pct") > threshold)
    denominator = s.agg(F.count("*")).scalar() if per == "row" else s.agg(F.count_distinct("employee_id")).scalar()
    n_kept = kept.agg(F.count("*")).scalar()
    return kept.select("employee_id", "unsatisfied_pct", (F.lit(100.0) * n_kept / denominator).alias("churn_risk_pct"))


def tenure_band() -> Column:
    y = F.col("years_of_experience")
    return (
        F.when(y < 1, "0-1 years")
        .when(y.between(1, 3), "1-3 years")
        .when(y.between(4, 5), "3-5 years")
        .otherwise("5+ years")
    )


def tenure(s: DataFrame) -> DataFrame:
    """Unweighted mean of per-respondent satisfaction rates by tenure band."""
    per_emp = s.groupBy("employee_id", "years_of_experience").agg(F.avg(satisfaction_code()).alias("_rate"))
    return per_emp.groupBy(tenure_band().alias("tenure_group")).agg(F.avg("_rate").alias("avg_satisfaction_rate"))


def weak_locations(s: DataFrame, threshold: float = 40.0, satisfied_only: bool = False) -> DataFrame:
    """Locations where under ``threshold`` percent of rows answered
    'Satisfied' or 'Unsatisfied' (``satisfied_only``: only 'Satisfied')."""
    answered = F.col(SAT) == "Satisfied" if satisfied_only else F.col(SAT).isin("Satisfied", "Unsatisfied")
    g = s.groupBy("work_location").agg(
        (F.lit(100.0) * F.count_if(answered) / F.count("*")).alias("satisfaction_rate")
    )
    return g.where(F.col("satisfaction_rate") < threshold)


def _s(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "survey_responses")


def survey_meeting_roles(spark: SparkSession, base: str) -> DataFrame:
    return meeting_roles(_s(spark, base))


def survey_balance(spark: SparkSession, base: str) -> DataFrame:
    return balance_by(_s(spark, base), "mental_health_condition")


def survey_stress_balance(spark: SparkSession, base: str) -> DataFrame:
    return balance_by(_s(spark, base), "stress_level")


def survey_hours(spark: SparkSession, base: str) -> DataFrame:
    return hours(_s(spark, base))


def survey_satisfaction(spark: SparkSession, base: str) -> DataFrame:
    return satisfaction(_s(spark, base))


def survey_condition_rate(spark: SparkSession, base: str) -> DataFrame:
    return condition_rate(_s(spark, base))


def survey_sleep_rates(spark: SparkSession, base: str) -> DataFrame:
    return sleep_rates(_s(spark, base))


def survey_industry_satisfaction(spark: SparkSession, base: str) -> DataFrame:
    return industry_satisfaction(_s(spark, base))


def survey_industry_top_locations(spark: SparkSession, base: str) -> DataFrame:
    return industry_top_locations(_s(spark, base))


def survey_churn_risk(spark: SparkSession, base: str) -> DataFrame:
    return churn_risk(_s(spark, base))


def survey_tenure(spark: SparkSession, base: str) -> DataFrame:
    return tenure(_s(spark, base))


def survey_weak_locations(spark: SparkSession, base: str) -> DataFrame:
    return weak_locations(_s(spark, base))


def survey_churn_risk_per_employee(spark: SparkSession, base: str) -> DataFrame:
    return churn_risk(_s(spark, base), per="employee")


def survey_satisfied_share_locations(spark: SparkSession, base: str) -> DataFrame:
    return weak_locations(_s(spark, base), satisfied_only=True).withColumnRenamed("satisfaction_rate", "satisfied_pct")


def survey_condition_associations(spark, base):
    """How strongly each answer goes with the mental-health condition."""
    answers = read_table(spark, base, "survey_responses").drop("employee_id")
    return associations(answers, "mental_health_condition").withColumnRenamed("column_name", "question")
