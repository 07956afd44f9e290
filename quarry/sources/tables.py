"""Declared schemas of the project tables and a reader that applies them.

Every table is stored as Parquet.  Reading with the declared schema (instead
of inferring it) pins column types, so that a malformed file fails loudly
and downstream arithmetic (decimal salaries, 64-bit keys) is stable.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(p), int(s))
    return _TYPES[name]


def _schema(spec: str) -> T.StructType:
    """``"a int, b decimal(10,2)"`` as a StructType of nullable fields."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "cities": _schema(
        "city_id int, city_name string, population bigint, "
        "estimated_rent double, city_rank int"
    ),
    "products": _schema("product_id int, product_name string, price double"),
    "shoppers": _schema("customer_id bigint, customer_name string, city_id int"),
    "purchases": _schema(
        "sale_id bigint, sale_date date, product_id int, customer_id bigint, "
        "total int, rating double, loaded_at timestamp_ntz"
    ),
    "employees": _schema(
        "employee_id bigint, first_name string, last_name string, "
        "department string, salary decimal(10,2), hire_date date, "
        "manager_id bigint, performance_score int, project_count int"
    ),
    "survey_responses": _schema(
        "employee_id string, age int, gender string, job_role string, "
        "industry string, years_of_experience int, work_location string, "
        "hours_worked_per_week int, number_of_virtual_meetings int, "
        "work_life_balance_rating int, stress_level string, "
        "mental_health_condition string, access_to_mental_health_resources string, "
        "productivity_change string, social_isolation_rating int, "
        "satisfaction_with_remote_work string, company_support_for_remote_work int, "
        "physical_activity string, sleep_quality string, region string"
    ),
    "books": _schema(
        "row_id bigint, name string, author string, user_rating double, "
        "reviews bigint, price bigint, year int, genre string"
    ),
    "patients": _schema(
        "row_id bigint, age int, sex int, cp int, trestbps int, chol int, "
        "fbs int, restecg int, thalach int, exang int, oldpeak double, "
        "slope int, ca int, thal int, target int"
    ),
    "policies": _schema(
        "row_id bigint, age int, sex string, bmi double, children int, "
        "smoker string, region string, charges double"
    ),
    "ev_registrations": _schema(
        "row_id bigint, vin string, county string, city string, state string, "
        "postal_code string, model_year int, make string, model string, "
        "electric_vehicle_type string, cafv_eligibility string, "
        "electric_range int, base_msrp int, legislative_district int, "
        "dol_vehicle_id bigint, vehicle_location string, "
        "electric_utility string, census_tract bigint"
    ),
    "store_orders": _schema(
        "row_id bigint, order_id string, order_date date, ship_date date, "
        "customer_name string, segment string, region string, category string, "
        "sub_category string, product_name string, sales double, "
        "quantity int, discount double, profit double"
    ),
}

# Tables with a declared primary key, and the key column.
PRIMARY_KEYS: dict[str, str] = {
    "cities": "city_id",
    "products": "product_id",
    "shoppers": "customer_id",
    "purchases": "sale_id",
    "employees": "employee_id",
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("purchases", "product_id", "products", "product_id"),
    ("purchases", "customer_id", "shoppers", "customer_id"),
    ("shoppers", "city_id", "cities", "city_id"),
    ("employees", "manager_id", "employees", "employee_id"),
]

# Declared text lengths and decimal precisions, per table and column.
COLUMN_LIMITS: list[tuple[str, str, str]] = [
    ("employees", "first_name", "50"),
    ("employees", "last_name", "50"),
    ("employees", "department", "50"),
    ("employees", "salary", "decimal(10,2)"),
    ("cities", "city_name", "10"),
    ("shoppers", "customer_name", "18"),
    ("products", "product_name", "35"),
    ("survey_responses", "employee_id", "15"),
    ("survey_responses", "gender", "25"),
    ("survey_responses", "job_role", "25"),
    ("survey_responses", "industry", "25"),
    ("survey_responses", "region", "25"),
    ("survey_responses", "work_location", "15"),
    ("survey_responses", "physical_activity", "15"),
    ("survey_responses", "sleep_quality", "15"),
    ("survey_responses", "stress_level", "20"),
    ("survey_responses", "mental_health_condition", "20"),
    ("survey_responses", "productivity_change", "20"),
    ("survey_responses", "satisfaction_with_remote_work", "20"),
    ("survey_responses", "access_to_mental_health_resources", "4"),
]

PROJECT_TABLES = list(SCHEMAS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one project table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]
