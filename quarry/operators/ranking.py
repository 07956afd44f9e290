"""Ranking, top-k and order-dependent operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def top_n_per_group(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rank",
    method: str = "row_number",
) -> DataFrame:
    """Rows ranked 1..n within each ``by`` group.

    ``method`` is ``row_number`` (exactly n rows; ``order`` must break ties),
    ``rank`` (ties share a rank, gaps follow) or ``dense_rank`` (no gaps).
    Spark trims each partition to the top n before the shuffle
    (``WindowGroupLimit``), so large groups never travel whole.
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= n)


def global_lag(
    df: DataFrame,
    order: list[Column],
    order_key: Column,
    value: str,
    out: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in a total order over the table.

    ``order`` is the list of sort columns (it must be a total order) and
    ``order_key`` a struct whose natural ordering is the same order.  Rows
    are cut into contiguous key ranges (:func:`in_key_ranges`); ``lag`` runs
    inside each range and the first row of a range takes the last value of
    the previous non-empty range from a carry table of one row per range.
    No step moves the whole table into one partition.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = in_key_ranges(df, order_key, n)
    w = Window.partitionBy("__b").orderBy(*order)
    lagged = ranged.withColumn(out, F.lag(value).over(w)).withColumn("__rn", F.row_number().over(w))
    lasts = ranged.groupBy("__b").agg(F.max_by(F.col(value), order_key).alias("__last"))
    carry = lasts.select("__b", F.lag("__last").over(Window.orderBy("__b")).alias("__carry"))
    joined = lagged.join(F.broadcast(carry), "__b", "left")
    return joined.withColumn(
        out, F.when(F.col("__rn") == 1, F.col("__carry")).otherwise(F.col(out))
    ).drop("__b", "__rn", "__carry")


def first_by(df: DataFrame, order: list[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k; Spark keeps only k rows per task)."""
    return df.orderBy(*order).limit(n)


def rank_by_value(df: DataFrame, by: list[str], value: str, descending: bool = True, nulls_first: bool = True, out: str = "rank") -> DataFrame:
    """SQL ``rank()`` of ``value`` within ``by`` groups, without sorting a group's rows.

    Rows are counted per distinct (group, value); a running sum over those
    counts (one row per distinct value, not per row) gives the first rank of
    each value, which is joined back to the rows.  A group holding a large
    share of the rows therefore costs one partial aggregation, not one task
    sorting all its rows.
    """
    from quarry.functions.expressions import null_safe_join

    counts = df.groupBy(*by, value).agg(F.count("*").alias("_n"))
    c = F.col(value)
    if descending:
        order = c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    else:
        order = c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*by, value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(out))
    return null_safe_join(df, starts, by + [value])


def in_key_ranges(df: DataFrame, key: Column, ranges: int) -> DataFrame:
    """``df`` with ``__b``, the number of a contiguous range of ``key``.

    ``key`` is a struct whose natural ordering is the wanted order (include a
    unique column so that ties between rows are broken and a heavy value
    still spreads over several ranges).  The rows are dealt out by range once
    and checkpointed with their number, so that every plan that uses it
    agrees on it, whatever happens to the partitions later.
    """
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(ranges, key).withColumn("__b", F.spark_partition_id()).checkpoint()


def slice_rows(df: DataFrame, order: list[Column], start: int, stop: int) -> DataFrame:
    """Rows at positions ``start`` (inclusive) to ``stop`` (exclusive) of
    ``order``, counted from 0; ``order`` must be a total order.  Spark keeps
    only ``stop`` rows per task before the final sort."""
    return df.orderBy(*order).offset(start).limit(max(0, stop - start))


def row_number_within(
    df: DataFrame, by: list[str], order: list[Column], order_key: Column, out: str = "row_number", buckets: int | None = None
) -> DataFrame:
    """``row_number()`` within ``by`` groups in ``order``, without sorting a
    whole group in one task.

    ``order_key`` is a struct whose natural ordering is ``order`` (a total
    order within each group).  Rows are cut into contiguous ranges of
    ``(by, order_key)``; numbering runs inside each (group, range) and is
    shifted by the number of the group's rows in earlier ranges, taken from
    a table of one count per (group, range).
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_key = F.struct(*[F.col(c) for c in by], order_key)
    ranged = in_key_ranges(df, full_key, n)
    w = Window.partitionBy(*by, "__b").orderBy(*order)
    local = ranged.withColumn("__rn", F.row_number().over(w))
    counts = ranged.groupBy(*by, "__b").agg(F.count("*").alias("__c"))
    before = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "__b", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__off"))
    from quarry.functions.expressions import null_safe_join

    joined = null_safe_join(local, offsets, by + ["__b"])
    return joined.withColumn(out, (F.col("__off") + F.col("__rn")).cast("long")).drop("__b", "__rn", "__off")
