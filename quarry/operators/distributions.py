"""The numbers behind charts: histograms, binned joint counts, densities.

Bin edges come from one aggregation (a scalar subquery), so every binning
is a single pass plus a grouped count; nothing is collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.expressions import null_safe_join


def _bin_expr(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 1..bins of ``v`` over [lo, hi]; the maximum goes to the
    last bin and a constant column (lo == hi) is all bin 1."""
    raw = F.least(F.floor((v - lo) / ((hi - lo) / F.lit(float(bins)))).cast("int") + 1, F.lit(bins))
    # Rounding may put a value that lies on an edge, or next to it, on the wrong side.
    up = (raw < bins) & (v >= _edge(lo, hi, raw, bins))
    placed = F.when(up, raw + 1).when(v < _edge(lo, hi, raw - 1, bins), raw - 1).otherwise(raw)
    return F.when(v.isNull(), None).when(hi == lo, F.lit(1)).otherwise(placed)


def _edge(lo: Column, hi: Column, number: Column, bins: int) -> Column:
    """The upper edge of bin ``number``, 0 being the lower end: the one that is reported."""
    return lo + number * (hi - lo) / F.lit(float(bins))


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram from min to max, empty bins included.

    Returns ``bin, bin_low, bin_high, n_rows``; a constant column is widened
    by 0.5 on each side.  No rows when the column has no values.
    """
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    rng = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    rng = rng.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    binned = vals.select(_bin_expr(F.col("v"), lo, hi, bins).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias("n_rows"))
    spark = df.sparkSession
    # The bin numbers 1..bins, paired with the one-row range (empty if no values).
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(rng)
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        _edge(F.col("lo"), F.col("hi"), F.col("bin") - 1, bins).alias("bin_low"),
        _edge(F.col("lo"), F.col("hi"), F.col("bin"), bins).alias("bin_high"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def with_bins(df: DataFrame, measures: list[str], bins: int, suffix: str = "_bin") -> DataFrame:
    """Add an equal-width bin column for each measure, edges from its own min and max."""
    rng = df.agg(
        *[F.min(F.col(m).cast("double")).alias(f"__lo_{m}") for m in measures],
        *[F.max(F.col(m).cast("double")).alias(f"__hi_{m}") for m in measures],
    )
    out = df
    for m in measures:
        lo = rng.select(f"__lo_{m}").scalar()
        hi = rng.select(f"__hi_{m}").scalar()
        out = out.withColumn(f"{m}{suffix}", _bin_expr(F.col(m).cast("double"), lo, hi, bins))
    return out


def bin_edges(df: DataFrame, measure: str, bins: int) -> DataFrame:
    """``bin, bin_low, bin_high`` for the equal-width bins of one measure
    (a constant measure gets one bin widened by 0.5 on each side)."""
    rng = df.agg(F.min(F.col(measure).cast("double")).alias("lo"), F.max(F.col(measure).cast("double")).alias("hi"))
    spark = df.sparkSession
    b = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(rng)
    const = F.col("lo") == F.col("hi")
    low, high = (_edge(F.col("lo"), F.col("hi"), F.col("bin") - i, bins) for i in (1, 0))
    return b.select(
        "bin",
        F.when(const, F.col("lo") - 0.5).otherwise(low).alias("bin_low"),
        F.when(const, F.col("hi") + 0.5).otherwise(high).alias("bin_high"),
    ).where(~const | (F.col("bin") == 1))


def pair_grid(df: DataFrame, measures: list[str], bins: int, hue: list[str] | tuple = ()) -> DataFrame:
    """Binned joint counts for every ordered pair of measures, marginals included.

    Each row is binned once and then exploded into one entry per ordered pair
    whose values are both present (a fixed factor of len(measures) squared),
    and the entries are counted per cell with map-side partial aggregation.
    Returns ``x_measure, y_measure, x_bin, y_bin, hue..., n_rows``.
    """
    hue = list(hue)
    binned = with_bins(df.select(*measures, *hue), measures, bins)
    entries = []
    for x in measures:
        for y in measures:
            entries.append(
                F.when(
                    F.col(f"{x}_bin").isNotNull() & F.col(f"{y}_bin").isNotNull(),
                    F.struct(
                        F.lit(x).alias("x_measure"), F.lit(y).alias("y_measure"),
                        F.col(f"{x}_bin").alias("x_bin"), F.col(f"{y}_bin").alias("y_bin"),
                    ),
                )
            )
    exploded = binned.select(*hue, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return exploded.groupBy("e.x_measure", "e.y_measure", "e.x_bin", "e.y_bin", *hue).agg(
        F.count("*").alias("n_rows")
    )


def gaussian_kde(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``column`` on an evenly spaced grid.

    Bandwidth is Scott's rule, ``h = s * n^(-1/5)`` with the sample standard
    deviation ``s``; the grid runs from ``min - 3h`` to ``max + 3h``.  Values
    are first reduced to (value, count) pairs; each distinct value then adds
    its kernel to all grid points through an exploded fixed-size array, and
    the contributions are summed per point with partial aggregation.
    Returns ``point, x, density``; no rows when n < 2 or s is 0.
    """
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    st = vals.agg(
        F.count("*").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("mn"), F.max("v").alias("mx")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    st = st.select(
        "n", "mn", "mx", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")
    )
    n = st.select("n").scalar()
    h = st.select("h").scalar()
    start = st.select((F.col("mn") - 3 * F.col("h")).alias("a")).scalar()
    span = st.select((F.col("mx") - F.col("mn") + 6 * F.col("h")).alias("b")).scalar()
    counted = vals.groupBy("v").agg(F.count("*").alias("c")).select(
        "v", "c", start.alias("_a"), span.alias("_s"), h.alias("_h")
    )
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = counted.select(
        F.posexplode(
            F.transform(
                grid,
                lambda i: F.col("c") * F.exp(
                    -F.pow(((F.col("_a") + i * F.col("_s") / F.lit(float(points - 1))) - F.col("v")) / F.col("_h"), 2) / 2
                ),
            )
        ).alias("point", "k")
    )
    dens = contrib.groupBy("point").agg(F.sum("k").alias("k"))
    return dens.select(
        F.col("point").cast("int").alias("point"),
        (start + F.col("point") * span / F.lit(float(points - 1))).alias("x"),
        (F.col("k") * F.lit(norm) / (n * h)).alias("density"),
    ).where(F.col("x").isNotNull())


def pair_density(df: DataFrame, measures: list[str], hue: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of every pair of ``measures`` for each value of ``hue``,
    on a grid of ``points`` by ``points``.

    Per axis the bandwidth is Scott's rule, ``h = s * n^(-1/6)``, and the grid runs from
    ``min - 3h`` to ``max + 3h``.  The kernel of two axes is a product, so rows are
    counted by value, spread over the points of the first axis and summed; only these
    sums, one per point and value of the second axis, are spread over the second.
    Returns ``x_measure, y_measure, hue, x_point, y_point, x, y, density``; a group with
    fewer than two rows or a constant measure has none.
    """
    pairs = [
        F.struct(F.lit(a).alias("x_measure"), F.lit(b).alias("y_measure"), F.col(a).cast("double").alias("u"), F.col(b).cast("double").alias("v"))
        for i, a in enumerate(measures) for b in measures[i + 1 :]
    ]
    group = ["x_measure", "y_measure", hue]
    rows = df.select(hue, F.inline(F.array(*pairs))).where("u is not null and v is not null and not isnan(u) and not isnan(v)")
    stats = rows.groupBy(group).agg(
        F.count("*").alias("n"), *(f(c).alias(f"{c}_{name}") for c in "uv" for name, f in (("s", F.stddev_samp), ("min", F.min), ("max", F.max)))
    ).where("n > 1 and u_s > 0 and v_s > 0")
    for c in "uv":
        stats = stats.withColumn(f"{c}_h", F.col(f"{c}_s") * F.pow(F.col("n").cast("double"), F.lit(-1 / 6)))
        stats = stats.withColumns({
            f"{c}_low": F.col(f"{c}_min") - 3 * F.col(f"{c}_h"),
            f"{c}_step": (F.col(f"{c}_max") - F.col(f"{c}_min") + 6 * F.col(f"{c}_h")) / (points - 1),
        })

    def at(c: str, point: Column) -> Column:
        return F.col(f"{c}_low") + point * F.col(f"{c}_step")

    def spread(c: str, weight: str) -> Column:
        """The kernel around ``c``, times ``weight``, at every point of its axis."""
        kernel = F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda i: F.col(weight) * F.exp(-F.pow((at(c, i) - F.col(c)) / F.col(f"{c}_h"), 2) / 2))
        return F.posexplode(kernel)

    counts = null_safe_join(rows.groupBy(*group, "u", "v").agg(F.count("*").alias("held")), stats, group)
    first = counts.select(*group, "v", spread("u", "held").alias("x_point", "k")).groupBy(*group, "v", "x_point").agg(F.sum("k").alias("k"))
    both = null_safe_join(first, stats, group).select(*group, "x_point", spread("v", "k").alias("y_point", "k2"))
    sums = null_safe_join(both.groupBy(*group, "x_point", "y_point").agg(F.sum("k2").alias("k")), stats, group)
    density = F.col("k") / (2 * math.pi * F.col("n") * F.col("u_h") * F.col("v_h"))
    return sums.select(*group, "x_point", "y_point", at("u", F.col("x_point")).alias("x"), at("v", F.col("y_point")).alias("y"), density.alias("density"))


def density_histogram(df: DataFrame, column: str, max_bins: int = 50) -> DataFrame:
    """Histogram normalised to a density, with Freedman-Diaconis bin width
    ``2 IQR n^(-1/3)`` (at most ``max_bins`` bins; one bin when the IQR is 0).

    Returns ``bin, bin_low, bin_high, n_rows, density``; densities integrate
    to 1 over the bins.
    """
    from quarry.operators.stats import quantile_table

    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    q = quantile_table(vals, "v", {"q1": 0.25, "q3": 0.75}).first()
    st = vals.agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if not st["n"]:
        return histogram(df, column, 1).withColumn("density", F.lit(None).cast("double")).limit(0)
    width = 2.0 * (q["q3"] - q["q1"]) * st["n"] ** (-1.0 / 3.0)
    span = st["hi"] - st["lo"]
    bins = 1 if width <= 0 or span <= 0 else max(1, min(max_bins, int(-(-span // width))))
    h = histogram(df, column, bins)
    return h.withColumn(
        "density", F.col("n_rows") / (F.lit(float(st["n"])) * (F.col("bin_high") - F.col("bin_low")))
    )
