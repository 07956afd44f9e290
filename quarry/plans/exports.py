"""File exports and imports: CSV round trips of the tables that are exchanged
as spreadsheets and CSV files (books, policies, registrations, store orders)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import union_all
from quarry.plans.outputs import input_tag, write_table
from quarry.session import work_dir
from quarry.sources.csv import read_csv_table, round_trip_report, write_csv
from quarry.sources.tables import read_table

FILE_TABLES = ["books", "policies", "ev_registrations", "store_orders"]


def csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write each file-exchanged table as header CSV, read it back typed, compare."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    reports = [
        round_trip_report(spark, t, read_table(spark, base, t), work_dir(spark, "csv", tag, t))
        for t in FILE_TABLES
    ]
    return union_all(reports)


def inferred_columns(table: str, df: DataFrame) -> DataFrame:
    """Per column of a loaded table: position, type, rows and nulls."""
    counts = df.agg(F.count("*").alias("n"), *(F.count(df[c]).alias(f"n{i}") for i, c in enumerate(df.columns)))
    rows = [
        F.struct(
            F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("n").alias("n_rows"), (F.col("n") - F.col(f"n{i}")).alias("n_nulls"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def csv_inferred_load(spark: SparkSession, base: str) -> DataFrame:
    """Write each file-exchanged table as header CSV, load it without a schema into a
    typed table, and return the columns that were found."""
    reports = []
    for t in FILE_TABLES:
        path = work_dir(spark, "csv", input_tag(base), f"{t}_untyped")
        write_csv(read_table(spark, base, t), path)
        loaded = read_csv_table(spark, path, order_col=None)
        reports.append(inferred_columns(t, write_table(spark, loaded, base, f"{t}_loaded")))
    return union_all(reports)
