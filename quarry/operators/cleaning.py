"""Profiling and cleaning: copies, nulls, backfill."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_copies(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Keep one row per group of copies, the one with the smallest ``key``.

    Rows are copies when equal in every column except ``key``; nulls equal
    nulls.  This is a grouped ``min`` over the other columns, so a group of
    many copies is combined on the map side before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(*others).agg(F.min(key).alias(key)).select(*df.columns)


def count_copies(df: DataFrame, key: str = "row_id", firsts: DataFrame | None = None) -> DataFrame:
    """One row: ``n_rows_all`` and ``n_repeats`` (rows that are not the first of their copy group).

    ``firsts`` is what :func:`drop_copies` gives for ``df``, if it is stored already;
    then rows are only counted and not grouped again."""
    if firsts is not None:
        counts = df.agg(F.count("*").alias("n_rows_all")).crossJoin(firsts.agg(F.count("*").alias("n")))
        return counts.select("n_rows_all", (F.col("n_rows_all") - F.col("n")).alias("n_repeats"))
    others = [c for c in df.columns if c != key]
    groups = df.groupBy(*others).agg(F.count("*").alias("n"))
    return groups.agg(
        F.sum("n").cast("bigint").alias("n_rows_all"),
        (F.sum("n") - F.count("*")).cast("bigint").alias("n_repeats"),
    ).select(F.coalesce("n_rows_all", F.lit(0)).alias("n_rows_all"),
             F.coalesce("n_repeats", F.lit(0)).alias("n_repeats"))


def is_missing(df: DataFrame, column: str):
    """Null, or NaN for floating-point columns."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column, the number of missing values (null or NaN), in one pass."""
    columns = columns or df.columns
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "n_nulls")


def backfill(df: DataFrame, columns: list[str], order_col: str, buckets: int | None = None) -> DataFrame:
    """Fill each null in ``columns`` with the nearest later non-null value.

    "Later" follows ``order_col`` ascending (it must be unique); trailing
    nulls stay null.  The table is cut into contiguous ranges of
    ``order_col`` (:func:`quarry.operators.ranking.in_key_ranges`); each
    range is filled with a descending running window (linear, not
    quadratic), and a value still missing at the end of a range is carried
    from the first non-null value of the nearest later range.  The carry
    table holds one row per range, so it is small and bounded by ``buckets``.
    """
    from quarry.operators.ranking import in_key_ranges

    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = in_key_ranges(df, F.struct(F.col(order_col)), n)
    w_in = (
        Window.partitionBy("__b")
        .orderBy(F.col(order_col).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = ranged
    for c in columns:
        filled = filled.withColumn(f"__f_{c}", F.last(c, ignorenulls=True).over(w_in))
    # First non-null value of each bucket, per column.
    firsts = ranged.groupBy("__b").agg(
        *[
            F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(f"__first_{c}")
            for c in columns
        ]
    )
    w_carry = Window.orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.select(
        "__b",
        *[F.last(f"__first_{c}", ignorenulls=True).over(w_carry).alias(f"__carry_{c}") for c in columns],
    )
    out = filled.join(F.broadcast(carry), "__b", "left")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(f"__f_{c}"), F.col(f"__carry_{c}")))
    return out.select(*df.columns)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def flag_copies(df: DataFrame, key: str = "row_id", flag: str = "is_repeat") -> DataFrame:
    """Mark every row that repeats an earlier row (smaller ``key``) in all
    other columns.  The first row of each copy group is found with a grouped
    ``min`` and joined back null-safely, so a huge copy group is combined on
    the map side instead of being sorted in one task."""
    from quarry.functions.expressions import null_safe_join

    others = [c for c in df.columns if c != key]
    firsts = df.groupBy(*others).agg(F.min(key).alias("__first"))
    return null_safe_join(df, firsts, others).withColumn(flag, F.col(key) != F.col("__first")).drop("__first")


def cut_bins(column, edges: list[float], labels: list[str]):
    """Label right-closed bins ``(edges[i], edges[i+1]]``; values outside
    ``(edges[0], edges[-1]]`` and nulls get a null label."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    c = F.col(column) if isinstance(column, str) else column
    expr = F.when(c.isNull() | (c <= edges[0]) | (c > edges[-1]), F.lit(None).cast("string"))
    for upper, label in zip(edges[1:], labels):
        expr = expr.when(c <= upper, F.lit(label))
    return expr


def tidy_text(value: Column | str) -> Column:
    """Text without white space at its ends and with single spaces inside.
    White space is what Unicode counts as such; null if nothing is left."""
    v = F.col(value) if isinstance(value, str) else value
    single = F.regexp_replace(v, r"\p{IsWhite_Space}+", " ")
    return F.nullif(F.trim(single), F.lit(""))


def name_spellings(df: DataFrame, column: str) -> DataFrame:
    """One spelling for every name in ``column``.

    Values are one name if their tidy forms are equal but for case; the name is
    spelt in the tidy form that most rows hold, ties going to the first in byte
    order.  Returns ``stored_value, clean_value, n_rows`` for each distinct value;
    blank values have a null ``clean_value``.  Rows are counted per value before
    anything else, so a frequent name costs no more than a rare one."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value")).agg(F.count("*").alias("n_rows"))
    tidy = counts.withColumn("tidy", tidy_text("stored_value")).withColumn("name", F.lower("tidy"))
    forms = tidy.where(F.col("name").isNotNull()).groupBy("name", "tidy").agg(F.sum("n_rows").alias("held"))
    best = forms.groupBy("name").agg(F.min(F.struct(-F.col("held"), "tidy")).alias("best")).select("name", F.col("best.tidy").alias("clean_value"))
    return tidy.join(best, "name", "left").select("stored_value", "clean_value", "n_rows")


def respell(df: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``df`` with ``column`` as :func:`name_spellings` gives it; all rows are kept."""
    names = spellings.select(F.col("stored_value").alias("__stored"), F.col("clean_value").alias("__clean"))
    joined = df.join(names, df[column] == F.col("__stored"), "left")
    return joined.select(*(F.col("__clean").alias(c) if c == column else df[c] for c in df.columns))
