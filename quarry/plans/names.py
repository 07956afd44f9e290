"""One spelling for the names that reports group by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import name_spellings, respell, union_all
from quarry.plans.outputs import write_table
from quarry.sources.tables import read_table

# Stray spaces and changed case in these columns split groups in reports.
NAME_COLUMNS = [("employees", "department"), ("books", "author"), ("store_orders", "customer_name")]


def names_cleanup_job(spark: SparkSession, base: str) -> DataFrame:
    """Write each table with its names in one spelling, and return what was changed
    to what: a row for every stored value, unchanged ones included."""
    reports = []
    for table, column in NAME_COLUMNS:
        rows = read_table(spark, base, table)
        spellings = write_table(spark, name_spellings(rows, column), base, f"{table}_{column}_spellings")
        write_table(spark, respell(rows, column, spellings), base, f"{table}_clean_names")
        reports.append(spellings.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "stored_value", "clean_value", "n_rows"))
    return union_all(reports)
