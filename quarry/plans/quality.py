"""Data quality: declared keys, references and limits, table profiles, and
validated ingestion that quarantines rows breaking the declared rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import union_all
from quarry.operators.constraints import (
    column_limit_violations,
    decimal_fits,
    orphans,
    primary_key_violations,
    profiles,
)
from quarry.plans.outputs import write_table
from quarry.session import checkpoint_dir
from quarry.sources.tables import COLUMN_LIMITS, FOREIGN_KEYS, PRIMARY_KEYS, PROJECT_TABLES, read_table


def primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([primary_key_violations(tables[t], t, k) for t, k in PRIMARY_KEYS.items()])


def foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        [orphans(tables[c], cc, tables[p], pc, f"{c}.{cc}") for c, cc, p, pc in FOREIGN_KEYS]
    )


def column_limits(tables: dict[str, DataFrame]) -> DataFrame:
    """Values over the declared limits of the given tables."""
    by_table: dict[str, list[tuple[str, str]]] = {}
    for t, c, spec in COLUMN_LIMITS:
        if t in tables:
            by_table.setdefault(t, []).append((c, spec))
    return union_all([column_limit_violations(tables[t], t, specs) for t, specs in by_table.items()])


def _with_key_count(df: DataFrame, key: str) -> DataFrame:
    """Add ``_key_rows``: how many rows hold this row's (non-null) key.

    A grouped count joined back, rather than a window over the key: the
    count combines repeats on the map side, and a heavily repeated key is a
    join the adaptive planner can split.  Null keys are invalid anyway and
    get no count.
    """
    counts = (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_key_rows"))
        .withColumnRenamed(key, "_key")
    )
    return df.join(counts, df[key] == counts["_key"], "left").drop("_key")


def validate_employees(emp: DataFrame, max_len: int = 50) -> DataFrame:
    """Employees with a ``reasons`` array: empty when the row is valid."""
    e = _with_key_count(emp, "employee_id")
    checks = [
        (F.col("employee_id").isNull(), "null_key"),
        (F.col("employee_id").isNotNull() & (F.col("_key_rows") > 1), "duplicate_key"),
        (F.char_length("first_name") > max_len, "first_name_too_long"),
        (F.char_length("last_name") > max_len, "last_name_too_long"),
        (F.char_length("department") > max_len, "department_too_long"),
        (F.col("salary").isNotNull() & ~decimal_fits("salary", 10, 2), "salary_out_of_range"),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in checks]), lambda x: x.isNotNull())
    return e.withColumn("reasons", reasons).drop("_key_rows")


def validate_shoppers(shoppers: DataFrame, cities: DataFrame, max_len: int = 18) -> DataFrame:
    """Shoppers with ``reasons`` (empty when valid) and ``city_known``."""
    s = _with_key_count(shoppers, "customer_id")
    ids = cities.select(F.col("city_id").alias("_cid")).distinct().withColumn("_hit", F.lit(True))
    s = s.join(ids, s["city_id"] == ids["_cid"], "left")
    checks = [
        (F.col("customer_id").isNull(), "null_key"),
        (F.col("customer_id").isNotNull() & (F.col("_key_rows") > 1), "duplicate_key"),
        (F.char_length("customer_name") > max_len, "customer_name_too_long"),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in checks]), lambda x: x.isNotNull())
    known = F.when(F.col("city_id").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("_hit").isNotNull())
    return s.select("customer_id", "customer_name", "city_id", known.alias("city_known"), reasons.alias("reasons"))


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("reasons") == 0).drop("reasons")


def invalid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("reasons") > 0)


def _tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    checkpoint_dir(spark)
    return {n: read_table(spark, base, n) for n in names}


def check_primary_keys(spark, base):
    return primary_keys(_tables(spark, base, PRIMARY_KEYS))


def check_foreign_keys(spark, base):
    return foreign_keys(_tables(spark, base, ["purchases", "products", "shoppers", "cities", "employees"]))


def check_column_limits(spark, base):
    return column_limits(_tables(spark, base, sorted({t for t, _, _ in COLUMN_LIMITS})))


def table_profile(spark, base):
    return profiles(_tables(spark, base, PROJECT_TABLES))


def ingest_employees(spark, base):
    """Write the valid employee rows and, separately, the invalid rows with
    their reasons; return the written employee table."""
    validated = validate_employees(read_table(spark, base, "employees")).checkpoint()
    write_table(spark, invalid_rows(validated), base, "employees_quarantine")
    return write_table(spark, valid_rows(validated), base, "employees")


def ingest_shoppers(spark, base):
    """Write the valid shoppers (with the city flag) and the quarantined
    rows; return the written shopper table."""
    t = _tables(spark, base, ["shoppers", "cities"])
    validated = validate_shoppers(t["shoppers"], t["cities"]).checkpoint()
    write_table(spark, invalid_rows(validated), base, "shoppers_quarantine")
    return write_table(spark, valid_rows(validated), base, "shoppers")
