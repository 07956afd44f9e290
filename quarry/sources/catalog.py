"""Catalog tables: declared, appended to by column name, dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str | None = None) -> DataFrame:
    """Declare an empty Parquet table with a fixed schema (if it does not exist)."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    options = {"path": path} if path else {}
    return spark.catalog.createTable(name, source="parquet", schema=schema, **options)


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> DataFrame:
    """Drop table ``name`` if it is there and declare it afresh, without rows.

    The catalog forgets a table with its session, but the rows of an earlier one may
    still lie at ``path``; they are overwritten by none."""
    drop_table(spark, name)
    create_table(spark, name, schema, path)
    spark.createDataFrame([], schema).write.insertInto(name, overwrite=True)
    return spark.table(name)


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name`` matching columns by name.

    Columns the frame lacks are written as nulls and every value is cast to
    the table's type, as an ``INSERT INTO t (columns) VALUES ...`` does;
    a column the table does not have is an error.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    extra = set(df.columns) - {f.name for f in target.fields}
    if extra:
        raise ValueError(f"columns not in {name}: {sorted(extra)}")
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ]
    df.select(*cols).write.mode("append").insertInto(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
