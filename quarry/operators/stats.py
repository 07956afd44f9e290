"""Statistics: exact quantiles, summaries, correlations, fences, intervals.

Quantiles are exact with linear interpolation (position ``p * (n - 1)`` in
the sorted values, counted from 0), computed without gathering a group's
values in one place.  A mergeable sketch (``percentile_approx``) brackets each
wanted rank; one more pass counts the values below each bracket together with
each distinct value inside it, which are few, and the exact order
statistics are read from those.  Brackets of very large groups are narrowed
first with passes of equal-width value slices.  A bracket that misses its
rank (which the sketch's error bound rules out for large groups) is retried
over the group's full range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import null_safe_join
from quarry.session import checkpoint_dir


# Brackets are broadcast up to this number: each is a key and two numbers.
BROADCAST_BRACKETS = 100_000


def _shared(brackets: DataFrame) -> DataFrame:
    """``brackets``, broadcast if they are few, so that the values they are joined
    with stay where they are."""
    few = brackets.limit(BROADCAST_BRACKETS + 1).count() <= BROADCAST_BRACKETS
    return F.broadcast(brackets) if few else brackets


def _values(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    v = F.col(value).cast("double")
    return df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))


def refine_brackets(
    vals: DataFrame, targets: DataFrame, by: list[str], ranks: list[str], limit: int, buckets: int = 4096, rounds: int = 8
) -> DataFrame:
    """Narrow brackets that hold more than ``limit`` values.

    One pass per round counts, for each oversized target, the values below
    its bracket and the values in each of ``buckets`` equal-width slices of
    it (with each slice's smallest and largest value); the new bracket runs
    from the smallest value of the slice holding the lowest wanted rank to
    the largest value of the slice holding the highest.  Each round divides
    the bracket's width by about ``buckets``; slices hold whole runs of equal
    values, so ties never split.
    """
    tkeys = by + ["_t"]
    lo_rank = F.least(*[F.col(r) for r in ranks]) if len(ranks) > 1 else F.col(ranks[0])
    hi_rank = F.greatest(*[F.col(r) for r in ranks]) if len(ranks) > 1 else F.col(ranks[0])
    for _ in range(rounds):
        joined = null_safe_join(vals, _shared(targets.select(*tkeys, "_lo", "_hi")), by)
        inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
        sizes = joined.groupBy(*tkeys).agg(
            F.count_if(F.col("_v") < F.col("_lo")).alias("_below"), F.count_if(inside).alias("_inside")
        )
        big = null_safe_join(targets, sizes, tkeys).where(
            (F.col("_inside") > limit) & (F.col("_hi") > F.col("_lo"))
        ).checkpoint()
        if big.isEmpty():
            break
        width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
        slice_no = F.least(F.floor((F.col("_v") - F.col("_lo")) / width).cast("int"), F.lit(buckets - 1))
        hist = (
            null_safe_join(vals, _shared(big.select(*tkeys, "_lo", "_hi")), by)
            .where(inside)
            .groupBy(*tkeys, slice_no.alias("_s"))
            .agg(F.count("*").alias("_c"), F.min("_v").alias("_smin"), F.max("_v").alias("_smax"))
        )
        w = Window.partitionBy(*tkeys).orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)
        hist = null_safe_join(hist.withColumn("_cum", F.sum("_c").over(w)), big.select(*tkeys, "_below", *ranks), tkeys)
        start = F.col("_below") + F.col("_cum") - F.col("_c")
        end = F.col("_below") + F.col("_cum")
        narrowed = hist.groupBy(*tkeys).agg(
            F.min(F.when((start < lo_rank) & (lo_rank <= end), F.col("_smin"))).alias("_nlo"),
            F.max(F.when((start < hi_rank) & (hi_rank <= end), F.col("_smax"))).alias("_nhi"),
        )
        targets = (
            null_safe_join(targets, narrowed, tkeys, "left")
            .withColumn("_lo", F.coalesce(F.col("_nlo"), F.col("_lo")))
            .withColumn("_hi", F.coalesce(F.col("_nhi"), F.col("_hi")))
            .drop("_nlo", "_nhi")
            .checkpoint()
        )
    return targets


def values_at_ranks(
    vals: DataFrame, targets: DataFrame, by: list[str], ranks: list[str], limit: int = 2_000_000, share: float = 1.0
) -> DataFrame:
    """Exact order statistics of ``_v`` per group.

    ``vals`` has ``by..., _v`` (non-null doubles or integers).  ``targets`` has
    ``by..., _t`` (a target id), ``_lo``, ``_hi`` (a value bracket expected to
    contain the wanted ranks), ``_n`` (the group's number of values) and one
    1-based rank column per name in ``ranks``.  Returns ``by..., _t``, any further
    columns of ``targets`` and, per rank column ``r``, ``r + "_v"``: the value at that
    rank.  One pass counts the values below the bracket together and those inside
    it per distinct value; a running sum ranks them, so no group is gathered whole.
    ``share`` is the part of its group that a bracket is expected to hold;
    brackets that may hold more than ``limit`` values are first narrowed by
    :func:`refine_brackets`.  A target whose bracket misses a rank is answered
    again with its group's full range.

    The targets and the picked values are small and are checkpointed, so
    the data is read once to place the brackets and once to select; the
    retry pass runs only when some bracket missed.
    """
    checkpoint_dir(vals.sparkSession)
    tkeys = by + ["_t"]
    targets = targets.checkpoint()
    if not targets.where(F.col("_n") * share > limit).isEmpty():
        targets = refine_brackets(vals, targets, by, ranks, limit)

    def attempt(tg: DataFrame) -> DataFrame:
        joined = null_safe_join(vals, _shared(tg.select(*tkeys, "_lo", "_hi")), by)
        # Null stands for the values below the bracket and comes first in the running sum.
        inside = F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))
        counted = joined.where(F.col("_v") <= F.col("_hi")).groupBy(*tkeys, inside.alias("_v")).agg(F.count("*").alias("_c"))
        w = Window.partitionBy(*tkeys).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
        cand = counted.withColumn("_cum", F.sum("_c").over(w))
        cand = null_safe_join(cand, tg.select(*tkeys, *ranks), tkeys)
        start, end = F.col("_cum") - F.col("_c"), F.col("_cum")
        picked = cand.groupBy(*tkeys).agg(
            *[F.max(F.when((start < F.col(r)) & (F.col(r) <= end), F.col("_v"))).alias(f"{r}_v") for r in ranks]
        )
        return null_safe_join(tg.drop("_lo", "_hi", "_n", *ranks), picked, tkeys, "left").checkpoint()

    first = attempt(targets)
    ok = reduce(lambda a, b: a & b, [F.col(f"{r}_v").isNotNull() for r in ranks])
    missed = first.where(~ok).select(*tkeys)
    if missed.isEmpty():
        return first
    wide = null_safe_join(targets, missed, tkeys, "left_semi")
    wide = wide.withColumn("_lo", F.lit(float("-inf"))).withColumn("_hi", F.lit(float("inf")))
    return first.where(ok).unionByName(attempt(wide))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    by: list[str] | tuple = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``by`` group.

    Returns ``by..., p, quantile`` with one row per group (with at least one
    non-null value) and probability.
    """
    user_by = list(by)
    vals = _values(df, value, user_by)
    by = user_by
    if not by:
        vals = vals.withColumn("_all", F.lit(1))
        by = ["_all"]
    eps = 3.0 / accuracy
    bracket_probs: list[float] = []
    for p in probs:
        bracket_probs += [max(0.0, p - eps), min(1.0, p + eps)]
    approx = vals.groupBy(*by).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", bracket_probs, accuracy).alias("_apx"),
    )
    targets = approx.select(
        *by,
        "_n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(float(p)).alias("_t"),
                        F.col("_apx")[2 * i].alias("_lo"),
                        F.col("_apx")[2 * i + 1].alias("_hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ),
    )
    pos = F.col("_t") * (F.col("_n") - 1)
    targets = (
        targets.withColumn("_r1", F.floor(pos).cast("bigint") + 1)
        .withColumn("_r2", F.least(F.col("_r1") + 1, F.col("_n")))
        .withColumn("_frac", pos - F.floor(pos))
    )
    picked = values_at_ranks(vals, targets, by, ["_r1", "_r2"], share=2 * eps)
    out = picked.select(
        *by,
        F.col("_t").alias("p"),
        (F.col("_r1_v") + F.col("_frac") * (F.col("_r2_v") - F.col("_r1_v"))).alias("quantile"),
    )
    return out.drop("_all") if not user_by else out


def quantile_table(
    df: DataFrame, value: str, named: dict[str, float], by: list[str] | tuple = ()
) -> DataFrame:
    """Exact quantiles as columns: ``by..., name1, name2, ...``."""
    by = list(by)
    q = exact_quantiles(df, value, list(named.values()), by)
    return q.groupBy(*by).agg(
        *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name) for name, p in named.items()]
    )


def long_measures(df: DataFrame, measures: list[str], by: list[str] | tuple = (), name: str = "measure") -> DataFrame:
    """Unpivot ``measures`` into ``by..., measure, value`` (value as double)."""
    by = list(by)
    cols = [F.col(m).cast("double").alias(m) for m in measures]
    return df.select(*by, *cols).unpivot(by, measures, name, "value")


def summary(df: DataFrame, measures: list[str], by: list[str] | tuple = ()) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure.

    Returns ``by..., measure, n, mean, std, min, q1, median, q3, max`` over
    non-null values; ``std`` is null when ``n`` is 1.
    """
    by = list(by)
    long = long_measures(df, measures, by).where(F.col("value").isNotNull() & ~F.isnan("value"))
    keys = by + ["measure"]
    moments = long.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = quantile_table(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys)
    out = null_safe_join(moments, quarts, keys, "left")
    return out.select(
        *keys, "n", "mean", F.when(F.col("n") > 1, F.col("std")).alias("std"),
        "min", "q1", "median", "q3", "max",
    )


def pearson(x, y) -> list[Column]:
    """Aggregates giving ``n_pairs`` and ``r`` over rows where both are non-null.

    ``r`` is null when fewer than two pairs exist or either side is constant
    (a zero sum of squares), instead of raising a division error.
    """
    xc = F.col(x).cast("double") if isinstance(x, str) else x
    yc = F.col(y).cast("double") if isinstance(y, str) else y
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    sxy = F.regr_sxy(yc, xc)
    n = F.regr_count(yc, xc)
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return [n.cast("bigint"), r]


def correlations(df: DataFrame, pairs: list[tuple[str, str]], wide_limit: int = 8) -> DataFrame:
    """Pearson correlation of each (x, y) pair over rows where both are present.

    Returns ``x_column, y_column, n_pairs, r``.  A few pairs are computed as
    one wide aggregation; many pairs (a correlation matrix) are computed in
    long form instead: each row is exploded into its distinct pairs (a fixed
    factor) and one grouped aggregation with map-side combining produces the
    sums of squares per pair.  Symmetric pairs are computed once.
    """
    unique: list[tuple[str, str]] = []
    for x, y in pairs:
        key = tuple(sorted((x, y)))
        if key not in unique:
            unique.append(key)
    index = {k: i for i, k in enumerate(unique)}
    if len(unique) <= wide_limit:
        aggs = []
        for i, (x, y) in enumerate(unique):
            n, r = pearson(x, y)
            aggs += [n.alias(f"n{i}"), r.alias(f"r{i}")]
        row = df.agg(*aggs)
        stats = row.select(
            F.inline(F.array(*[F.struct(F.lit(i).alias("pair"), F.col(f"n{i}").alias("n_pairs"), F.col(f"r{i}").alias("r"))
                               for i in range(len(unique))]))
        )
    else:
        cols = sorted({c for p in unique for c in p})
        entries = F.array(*[
            F.struct(F.lit(i).alias("pair"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
            for i, (x, y) in enumerate(unique)
        ])
        long = df.select(*cols).select(F.inline(entries)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
        n, r = pearson("x", "y")
        stats = long.groupBy("pair").agg(n.alias("n_pairs"), r.alias("r"))
    spark = df.sparkSession
    wanted = spark.createDataFrame(
        [(x, y, index[tuple(sorted((x, y)))], x == y) for x, y in pairs],
        "x_column string, y_column string, pair int, diagonal boolean",
    )
    out = wanted.join(F.broadcast(stats), "pair", "left")
    r = F.when(F.col("diagonal"), F.when(F.col("r").isNotNull(), F.lit(1.0))).otherwise(F.col("r"))
    return out.select(
        "x_column", "y_column", F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"), r.alias("r")
    )


def iqr_fences(df: DataFrame, measures: list[str], by: list[str] | tuple = ()) -> DataFrame:
    """Interpolated quartiles and the 1.5 IQR fences of each measure.

    Returns ``by..., measure, q1, median, q3, iqr, lower_fence, upper_fence``.
    """
    by = list(by)
    long = long_measures(df, measures, by)
    q = quantile_table(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by + ["measure"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *by, "measure", "q1", "median", "q3", iqr.alias("iqr"),
        (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).alias("upper_fence"),
    )


def box_stats(df: DataFrame, measures: list[str]) -> DataFrame:
    """Quartiles, fences, whiskers (extreme values within the fences) and outlier count."""
    long = long_measures(df, measures).where(F.col("value").isNotNull() & ~F.isnan("value"))
    fences = iqr_fences(df, measures)
    j = long.join(F.broadcast(fences), "measure")
    inside = (F.col("value") >= F.col("lower_fence")) & (F.col("value") <= F.col("upper_fence"))
    ext = j.groupBy("measure").agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).cast("bigint").alias("n_outliers"),
    )
    return fences.join(ext, "measure").select(
        "measure", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
        "whisker_low", "whisker_high", "n_outliers",
    )


def mean_interval(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Mean with a 95% normal-approximation interval per group.

    Returns ``by..., n, mean, ci_low, ci_high``; the bounds are null when
    ``n`` is 1.
    """
    v = F.col(value).cast("double")
    g = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("_sd")
    )
    half = F.lit(1.96) * F.col("_sd") / F.sqrt(F.col("n"))
    return g.select(
        *by, "n", "mean",
        F.when(F.col("n") > 1, F.col("mean") - half).alias("ci_low"),
        F.when(F.col("n") > 1, F.col("mean") + half).alias("ci_high"),
    )


def associations(df: DataFrame, target: str) -> DataFrame:
    """The chi-square statistic and Cramer's V of every other column with ``target``:
    ``column_name, n_rows, chi_square, cramers_v``.

    Every distinct value is a category, and ``n_rows`` counts the rows where both columns
    are present.  V is null where either has fewer than two categories.  Rows are first
    counted by pair of categories, so what follows is as small as the categories are few;
    a pair that never occurs adds its expected count, which is the part of ``n_rows`` that
    the expected counts of the other pairs leave over."""
    names = [c for c in df.columns if c != target]
    long = df.select(F.col(target).alias("t"), *(F.col(c).cast("string").alias(c) for c in names)).unpivot("t", names, "column_name", "v")
    seen = long.where("t is not null and v is not null").groupBy("column_name", "v", "t").agg(F.count("*").alias("n"))
    of_value, of_target = (Window.partitionBy("column_name", c) for c in "vt")
    pairs = seen.withColumns({"n_v": F.sum("n").over(of_value), "n_t": F.sum("n").over(of_target)})
    sizes = seen.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.least(F.count_distinct("v"), F.count_distinct("t")).alias("m")
    )
    expected = F.col("n_v").cast("double") * F.col("n_t") / F.col("n_rows")
    sums = pairs.join(sizes, "column_name").withColumn("e", expected).groupBy("column_name", "n_rows", "m").agg(
        F.sum(F.pow(F.col("n") - F.col("e"), 2) / F.col("e")).alias("of_seen"), F.sum("e").alias("e")
    )
    chi = F.col("of_seen") + F.greatest(F.col("n_rows") - F.col("e"), F.lit(0.0))
    v = F.when(F.col("m") > 1, F.least(F.sqrt(F.col("chi_square") / (F.col("n_rows") * (F.col("m") - 1))), F.lit(1.0)))
    found = sums.withColumn("chi_square", chi).withColumn("cramers_v", v)
    every = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    return every.join(found, "column_name", "left").select(
        "column_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("chi_square", F.lit(0.0)).alias("chi_square"), "cramers_v"
    )
