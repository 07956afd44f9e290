"""Staff records: pay ranks, salary steps, manager roll-ups and department
statistics.

Departments are compared as stored (case and spaces matter) and a null
department is its own group, as SQL grouping does.  Salaries stay decimal
throughout, so sums and differences are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import completed_years
from quarry.operators.ranking import global_lag, rank_by_value
from quarry.operators.stats import exact_quantiles
from quarry.plans.outputs import input_tag, table_location
from quarry.session import checkpoint_dir
from quarry.sources.catalog import append_rows, recreate_table
from quarry.sources.tables import SCHEMAS, read_table

NAME_COLS = ["employee_id", "first_name", "last_name"]
AS_OF = dt.date(2025, 1, 1)



def hire_order() -> list:
    """Total order by hire: earliest first, undated last, then by id."""
    return [F.col("hire_date").asc_nulls_last(), F.col("employee_id").asc()]


def hire_key():
    """A struct whose natural ordering is :func:`hire_order`."""
    return F.struct(F.col("hire_date").isNull(), F.col("hire_date"), F.col("employee_id"))


def salary_rank(emp: DataFrame) -> DataFrame:
    """Rank by salary within the department, highest first, null salaries
    first; computed from per-salary counts, so a large department is never
    sorted row by row in one task."""
    ranked = rank_by_value(emp.select(*NAME_COLS, "department", "salary"), ["department"], "salary", out="salary_rank")
    return ranked.select(*NAME_COLS, "department", "salary", "salary_rank")


def top_paid(emp: DataFrame, k: int = 3) -> DataFrame:
    """Employees holding salary ranks 1..k in their department (ties kept)."""
    ranked = rank_by_value(emp, ["department"], "salary", out="salary_rank").where(F.col("salary_rank") <= k)
    return ranked.select("employee_id", "first_name", "department", "salary", F.col("salary_rank").cast("int"))


def with_prev_salary(emp: DataFrame) -> DataFrame:
    """Add ``prev_salary``: the salary of the employee hired just before."""
    return global_lag(emp, hire_order(), hire_key(), "salary", "prev_salary")


def salary_step(emp: DataFrame, as_of: dt.date = AS_OF, min_years: int = 3) -> DataFrame:
    """Salary minus the previous hire's salary, for staff with more than
    ``min_years`` completed years at ``as_of``."""
    e = with_prev_salary(emp).withColumn("years_completed", completed_years(F.col("hire_date"), F.lit(as_of)))
    step = F.when(F.col("years_completed") > min_years, F.col("salary") - F.col("prev_salary"))
    return e.select(
        *NAME_COLS, "department", "salary", "hire_date", "prev_salary", "years_completed",
        step.cast("decimal(11,2)").alias("salary_step"),
    )


def largest_salary_step(emp: DataFrame) -> DataFrame:
    """The employee with the largest rise over the previous hire."""
    e = with_prev_salary(emp).withColumn(
        "salary_increase", (F.col("salary") - F.col("prev_salary")).cast("decimal(11,2)")
    )
    return (
        e.where(F.col("salary_increase").isNotNull())
        .orderBy(F.col("salary_increase").desc(), "employee_id")
        .limit(1)
        .select(*NAME_COLS, "salary_increase")
    )


def manager_score(emp: DataFrame) -> DataFrame:
    return (
        emp.where(F.col("manager_id").isNotNull())
        .groupBy("manager_id")
        .agg(F.avg("performance_score").alias("avg_score"))
    )


def busiest_department(emp: DataFrame, min_staff: int = 2) -> DataFrame:
    """Department with the highest mean project count among those with more
    than ``min_staff`` employees."""
    g = emp.groupBy("department").agg(
        F.avg("project_count").alias("avg_projects"), F.count("*").alias("n_employees")
    )
    return (
        g.where(F.col("n_employees") > min_staff)
        .orderBy(F.col("avg_projects").desc_nulls_last(), F.col("department").asc_nulls_last())
        .limit(1)
    )


def above_mean_score(emp: DataFrame) -> DataFrame:
    """Employees scoring above the company-wide mean score."""
    mean = emp.agg(F.avg("performance_score")).scalar()
    return emp.where(F.col("performance_score") > mean).select(
        *NAME_COLS, "department", "performance_score", mean.alias("mean_score")
    )


def department_above_mean_score(emp: DataFrame) -> DataFrame:
    """Employees scoring above their own department's mean score."""
    dept = emp.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.sum("performance_score").alias("_s"), F.count("performance_score").alias("_c")
    )
    j = emp.join(dept, "department")
    # score > sum / count, compared exactly as score * count > sum.
    keep = F.col("performance_score").cast("bigint") * F.col("_c") > F.col("_s")
    return j.where(keep).select(
        *NAME_COLS, "department", "performance_score",
        (F.col("_s") / F.col("_c")).alias("dept_mean_score"),
    )


def hire_report(emp: DataFrame) -> DataFrame:
    g = emp.groupBy("hire_date", "first_name", "last_name").agg(
        F.avg("performance_score").alias("avg_score"),
        F.sum("salary").cast("decimal(20,2)").alias("total_salary"),
    )
    return g.select(
        "hire_date", "first_name", "last_name", F.year("hire_date").cast("int").alias("hire_year"),
        "avg_score", "total_salary",
    )


def hire_year_report(emp: DataFrame) -> DataFrame:
    return emp.groupBy(F.year("hire_date").cast("int").alias("hire_year")).agg(
        F.count("*").alias("n_employees"),
        F.avg("performance_score").alias("avg_score"),
        F.sum("salary").cast("decimal(20,2)").alias("total_salary"),
    )


def without_projects(emp: DataFrame) -> DataFrame:
    """Employees with no projects, with their manager's name where known."""
    mgr = emp.select(
        F.col("employee_id").alias("_mid"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"),
    )
    e = emp.where(F.col("project_count") == 0)
    return e.join(mgr, e["manager_id"] == mgr["_mid"], "left").select(
        *NAME_COLS, "department", "manager_first_name", "manager_last_name"
    )


def median_salary(emp: DataFrame) -> DataFrame:
    """Interpolated median of non-null salaries per department."""
    med = exact_quantiles(emp, "salary", [0.5], ["department"]).select("department", F.col("quantile").alias("median_salary"))
    depts = emp.select("department").distinct()
    return depts.join(med, depts["department"].eqNullSafe(med["department"]), "left").select(
        depts["department"], "median_salary"
    )


def bonus_eligible(emp: DataFrame, min_score: int = 85, min_projects: int = 5) -> DataFrame:
    return emp.where((F.col("performance_score") > min_score) & (F.col("project_count") >= min_projects)).select(*NAME_COLS)


def top_department_staff(emp: DataFrame) -> DataFrame:
    """Staff of departments having a (department, salary) group whose sum
    equals the highest single salary, once per such group."""
    top = emp.agg(F.max("salary")).scalar()
    groups = emp.groupBy("department", "salary").agg(F.sum("salary").alias("_sum"))
    matching = groups.where((F.col("_sum") == top) & F.col("department").isNotNull()).select(
        F.col("department").alias("_dept")
    )
    return emp.join(matching, emp["department"] == matching["_dept"]).select(*NAME_COLS, "department", "salary")


def costliest_department_staff(emp: DataFrame) -> DataFrame:
    """All employees of the department with the highest total salary."""
    totals = (
        emp.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.sum("salary").alias("_total"))
        .where(F.col("_total").isNotNull())
    )
    top = totals.orderBy(F.col("_total").desc(), "department").limit(1).select(F.col("department").alias("_dept"))
    return emp.join(top, emp["department"] == top["_dept"]).select(*NAME_COLS, "department", "salary")


def above_department_pay(emp: DataFrame) -> DataFrame:
    """Employees paid above their department's mean salary."""
    dept = emp.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.sum("salary").alias("_s"), F.count("salary").alias("_c")
    )
    j = emp.join(dept, "department")
    # salary > sum / count, compared exactly as salary * count > sum.
    keep = F.col("salary") * F.col("_c") > F.col("_s")
    return j.where(keep).select(
        *NAME_COLS, "department", "salary",
        (F.col("_s").cast("double") / F.col("_c")).alias("dept_avg_salary"),
    )


def top_payroll(emp: DataFrame) -> DataFrame:
    totals = emp.groupBy("department").agg(F.sum("salary").cast("decimal(20,2)").alias("total_salary"))
    return (
        totals.where(F.col("total_salary").isNotNull())
        .orderBy(F.col("total_salary").desc(), F.col("department").asc_nulls_last())
        .limit(1)
    )


def _reports(emp: DataFrame) -> DataFrame:
    return (
        emp.where(F.col("manager_id").isNotNull())
        .groupBy("manager_id")
        .agg(F.count("*").alias("n_reports"), F.sum("salary").alias("reports_salary"))
        .withColumnRenamed("manager_id", "_mid")
    )


def team_compensation(emp: DataFrame) -> DataFrame:
    """Own salary plus direct reports' salaries, for employees with no manager."""
    tops = emp.where(F.col("manager_id").isNull()).drop("manager_id")
    r = _reports(emp)
    j = tops.join(r, tops["employee_id"] == r["_mid"], "left")
    total = F.col("salary") + F.coalesce(F.col("reports_salary"), F.lit(0))
    return j.select(*NAME_COLS, total.cast("decimal(21,2)").alias("total_compensation"))


def manager_compensation(emp: DataFrame) -> DataFrame:
    """For every manager: reports, their salaries and the combined pay."""
    r = _reports(emp)
    j = emp.join(r, emp["employee_id"] == r["_mid"])
    total = F.col("salary") + F.coalesce(F.col("reports_salary"), F.lit(0))
    return j.select(
        *NAME_COLS, F.col("n_reports").cast("bigint"),
        F.col("reports_salary").cast("decimal(20,2)").alias("reports_salary"),
        total.cast("decimal(21,2)").alias("total_compensation"),
    )


def _emp(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employees")


def emp_top_paid(spark: SparkSession, base: str) -> DataFrame:
    return top_paid(_emp(spark, base))


def emp_salary_step(spark: SparkSession, base: str) -> DataFrame:
    return salary_step(_emp(spark, base))


def emp_manager_score(spark: SparkSession, base: str) -> DataFrame:
    return manager_score(_emp(spark, base))


def emp_busiest_department(spark: SparkSession, base: str) -> DataFrame:
    return busiest_department(_emp(spark, base))


def emp_above_mean_score(spark: SparkSession, base: str) -> DataFrame:
    return above_mean_score(_emp(spark, base))


def emp_hire_report(spark: SparkSession, base: str) -> DataFrame:
    return hire_report(_emp(spark, base))


def emp_without_projects(spark: SparkSession, base: str) -> DataFrame:
    return without_projects(_emp(spark, base))


def emp_median_salary(spark: SparkSession, base: str) -> DataFrame:
    return median_salary(_emp(spark, base))


def emp_bonus_eligible(spark: SparkSession, base: str) -> DataFrame:
    return bonus_eligible(_emp(spark, base))


def emp_top_department_staff(spark: SparkSession, base: str) -> DataFrame:
    return top_department_staff(_emp(spark, base))


def emp_above_department_pay(spark: SparkSession, base: str) -> DataFrame:
    return above_department_pay(_emp(spark, base))


def emp_salary_rank(spark: SparkSession, base: str) -> DataFrame:
    return salary_rank(_emp(spark, base))


def emp_top_payroll(spark: SparkSession, base: str) -> DataFrame:
    return top_payroll(_emp(spark, base))


def emp_largest_salary_step(spark: SparkSession, base: str) -> DataFrame:
    return largest_salary_step(_emp(spark, base))


def emp_team_compensation(spark: SparkSession, base: str) -> DataFrame:
    return team_compensation(_emp(spark, base))


def emp_department_above_mean_score(spark: SparkSession, base: str) -> DataFrame:
    return department_above_mean_score(_emp(spark, base))


def emp_hire_year_report(spark: SparkSession, base: str) -> DataFrame:
    return hire_year_report(_emp(spark, base))


def emp_costliest_department_staff(spark: SparkSession, base: str) -> DataFrame:
    return costliest_department_staff(_emp(spark, base))


def emp_manager_compensation(spark: SparkSession, base: str) -> DataFrame:
    return manager_compensation(_emp(spark, base))


def managers_above(emp: DataFrame) -> DataFrame:
    """``employee_id, salary, chain``: everyone above each employee, the nearest first.

    Every round appends to a chain the chain of its last member, which doubles it; a
    hierarchy of d levels takes about log2(d) rounds.  Where managers form a loop, a chain
    ends before it meets someone twice, or the employee."""
    checkpoint_dir(emp.sparkSession)
    known = emp.select(F.col("employee_id").alias("manager_id"))
    managed = emp.join(known, "manager_id", "left_semi").where("employee_id <> manager_id")
    chains = managed.select("employee_id", "salary", F.array("manager_id").alias("chain"), F.lit(True).alias("grows")).checkpoint()
    while not chains.where("grows").isEmpty():
        above = chains.select(F.col("employee_id").alias("top"), F.col("chain").alias("more"))
        longer = chains.where("grows").withColumn("top", F.element_at("chain", -1)).join(above, "top", "left")
        whole = F.array_remove(F.array_distinct(F.concat("chain", F.coalesce("more", F.array().cast("array<long>")))), F.col("employee_id"))
        grown = longer.select("employee_id", "salary", whole.alias("chain"), (F.size(whole) == F.size("chain") + F.size("more")).alias("grows"))
        chains = chains.where("not grows").unionByName(grown.fillna({"grows": False})).checkpoint()
    return chains.drop("grows")


def organisation_payroll(emp: DataFrame) -> DataFrame:
    """Staff, levels and payroll below each employee who has reports."""
    below = managers_above(emp).select(F.posexplode("chain").alias("level", "employee_id"), "salary")
    sums = below.groupBy("employee_id").agg(
        F.count("*").alias("n_staff"), (F.max("level") + 1).alias("n_levels"), F.sum("salary").cast("decimal(20,2)").alias("staff_salary")
    )
    return emp.select(*NAME_COLS).join(sums, "employee_id")


def emp_organisation_payroll(spark: SparkSession, base: str) -> DataFrame:
    return organisation_payroll(read_table(spark, base, "employees"))


def employees_table_load(spark: SparkSession, base: str) -> DataFrame:
    """Declare the staff table afresh, append all staff records by column name,
    unchecked, and return the table."""
    name = f"staff_{input_tag(base)}"
    recreate_table(spark, name, SCHEMAS["employees"], table_location(spark, base, "staff"))
    append_rows(read_table(spark, base, "employees"), name)
    return spark.table(name)