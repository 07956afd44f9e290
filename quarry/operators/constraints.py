"""Constraint checks and table profiles.

Keys, references and declared limits are not enforced by the storage, so
they are checked as jobs that report offending values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.cleaning import is_missing, union_all


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row, and one row for all null keys.

    Returns ``table_name, key_value, n_rows`` (key as a decimal string).
    """
    counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    bad = counts.where(F.col(key).isNull() | (F.col("n_rows") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str, reference: str) -> DataFrame:
    """Non-null child values equal to no parent key, with the rows holding each.

    The child is counted per value first, so the anti-join sees one row per
    distinct value rather than every child row.
    Returns ``reference, key_value, n_rows``.
    """
    counts = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n_rows"))
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    missing = counts.join(keys, column, "left_anti")
    return missing.select(
        F.lit(reference).alias("reference"),
        F.col(column).cast("string").alias("key_value"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def decimal_fits(column, precision: int, scale: int):
    """True when a value fits decimal(precision, scale) without rounding."""
    c = F.col(column) if isinstance(column, str) else column
    bound = 10 ** (precision - scale)
    exact = c.cast(f"decimal(38,{max(scale, 0)})")
    return (F.abs(exact) < F.lit(bound)) & (exact == c)


def _limit_checks(df: DataFrame, table: str, specs: list[tuple[str, str]]):
    aggs = []
    rows = []
    for i, (column, spec) in enumerate(specs):
        if spec.startswith("decimal"):
            p, s = [int(x) for x in spec[spec.index("(") + 1 : -1].split(",")]
            viol = F.count_if(F.col(column).isNotNull() & ~decimal_fits(column, p, s))
            mx = F.lit(None).cast("int")
        else:
            n = int(spec)
            length = F.char_length(F.col(column))
            viol = F.count_if(length > n)
            mx = F.max(length)
        aggs += [viol.alias(f"v{i}"), mx.cast("int").alias(f"m{i}")]
        rows.append(
            F.struct(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(spec).alias("limit_spec"), F.col(f"v{i}").cast("bigint").alias("n_violations"),
                F.col(f"m{i}").alias("max_length"),
            )
        )
    return aggs, rows


def column_limit_violations(df: DataFrame, table: str, specs: list[tuple[str, str]]) -> DataFrame:
    """Per listed column, values over the declared length (characters) or
    outside the declared decimal precision, in one pass over the table.

    Returns ``table_name, column_name, limit_spec, n_violations, max_length``.
    """
    aggs, rows = _limit_checks(df, table, specs)
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _as_text(df: DataFrame, column: str):
    """The value as text, so that equal values and no others have equal texts;
    null where it is missing."""
    value = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0).cast(df.schema[column].dataType)  # -0.0 becomes 0.0
    return F.when(~is_missing(df, column), value.cast("string"))


def profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, type, row count, nulls (NaN counts as
    null) and distinct non-null values.

    Every cell becomes one narrow row (column number, value), and equal cells are
    counted before the only large shuffle.  So neither the width of a table nor a
    frequent value makes a task heavier.  Columns must have simple types.
    """
    described, cells = [], []
    for table, df in tables.items():
        numbered = []
        for ordinal, field in enumerate(df.schema.fields, 1):
            numbered.append(F.struct(F.lit(len(described)).alias("column"), _as_text(df, field.name).alias("value")))
            described.append((len(described), table, field.name, ordinal, field.dataType.simpleString()))
        cells.append(df.select(F.inline(F.array(*numbered))))
    spark = cells[0].sparkSession
    columns = spark.createDataFrame(described, "column int, table_name string, column_name string, ordinal int, data_type string")
    values = union_all(cells).groupBy("column", "value").agg(F.count("*").alias("n"))
    counted = values.groupBy("column").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_nulls"), F.count("value").alias("n_distinct")
    )
    # An empty table has no cells; its columns still get their rows.
    numbers = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_nulls", "n_distinct")]
    return columns.join(counted, "column", "left").select("table_name", "column_name", "ordinal", "data_type", *numbers)
