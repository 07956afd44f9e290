"""Core operators against pandas, NumPy and Python's decimal arithmetic."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.expressions import completed_years, int_percent, round_ratio
from quarry.operators.cleaning import backfill, drop_copies
from quarry.operators.distributions import histogram
from quarry.operators.ranking import global_lag
from quarry.operators.stats import exact_quantiles, values_at_ranks

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e3, 1e3, allow_nan=False)), min_size=1, max_size=60)


@SETTINGS
@given(values, st.lists(st.sampled_from(["a", "b", None]), min_size=60, max_size=60))
def test_exact_quantiles_match_pandas(spark, vals, groups):
    pdf = pd.DataFrame({"g": groups[: len(vals)], "v": vals})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "v", probs, ["g"]).toPandas()
    for _, r in got.iterrows():
        sub = pdf[(pdf.g == r["g"]) if r["g"] is not None else pdf.g.isna()].v.dropna()
        assert abs(sub.quantile(r["p"]) - r["quantile"]) <= 1e-9 * max(1, abs(r["quantile"]))
    expected_groups = {g for g in pdf.dropna(subset=["v"]).g.astype(object).where(pdf.g.notna(), None)}
    assert {g for g in got.g} == expected_groups


def test_exact_quantiles_read_the_values_twice(spark):
    """Once to place the brackets and once to select, however many quantiles are asked."""
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([(i % 3, float(i % 50)) for i in range(600)], 4)
    df = spark.createDataFrame(rows.map(seen), "g int, v double")
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).toPandas()
    assert len(got) == 9 and read.value == 2 * 600


def test_values_at_ranks_keeps_further_columns(spark):
    """Values below, inside and above a bracket; a null group; what else a target holds."""
    vals = spark.createDataFrame([(g, float(x)) for g in (1, None) for x in [-2, 7, 0, 3, 3, 3, 9]], "g int, _v double")
    targets = spark.createDataFrame(
        [(1, 0.5, 0.0, 7.0, 7, 4, "a"), (None, 0.5, 3.0, 3.0, 7, 5, "b")], "g int, _t double, _lo double, _hi double, _n long, r int, note string"
    )
    got = values_at_ranks(vals, targets, ["g"], ["r"])
    assert {tuple(r) for r in got.select("g", "_t", "note", "r_v").collect()} == {(1, 0.5, "a", 3.0), (None, 0.5, "b", 3.0)}


def test_values_at_ranks_recovers_from_wrong_brackets(spark):
    vals = spark.createDataFrame([(1, float(x)) for x in [5, 1, 4, 2, 3, 3, 9]], "g int, _v double")
    # Brackets that miss the wanted ranks entirely force the full-range retry.
    targets = spark.createDataFrame(
        [(1, 0.0, 100.0, 200.0, 7, 1), (1, 1.0, -5.0, -4.0, 7, 7)], "g int, _t double, _lo double, _hi double, _n long, r int"
    )
    got = {r["_t"]: r["r_v"] for r in values_at_ranks(vals, targets, ["g"], ["r"]).collect()}
    assert got == {0.0: 1.0, 1.0: 9.0}


def test_narrowed_brackets_give_exact_ranks(spark):
    rng = np.random.default_rng(11)
    # Heavy ties and a long tail, in two groups.
    v = np.concatenate([np.full(300, 7.0), rng.exponential(10, 900).round(1), rng.normal(size=800)])
    g = np.where(np.arange(len(v)) % 3 == 0, "a", "b")
    vals = spark.createDataFrame([(str(a), float(b)) for a, b in zip(g, v)], "g string, _v double")
    rows = []
    for name in ["a", "b"]:
        x = np.sort(v[g == name])
        n = len(x)
        for t, r in enumerate([1, n // 3, n // 2, n - 1, n]):
            rows.append((name, float(t), float(x.min()), float(x.max()), n, int(r), float(x[r - 1])))
    targets = spark.createDataFrame([r[:6] for r in rows], "g string, _t double, _lo double, _hi double, _n long, r int")
    got = {(r["g"], r["_t"]): r["r_v"] for r in values_at_ranks(vals, targets, ["g"], ["r"], limit=20).collect()}
    assert got == {(r[0], r[1]): r[6] for r in rows}


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["x", "y", "z"])), min_size=1, max_size=80), st.integers(1, 9))
def test_backfill_matches_pandas(spark, cities, buckets):
    pdf = pd.DataFrame({"row_id": np.arange(len(cities)) * 3 + 1, "city": cities})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "row_id long, city string")
    got = backfill(df, ["city"], "row_id", buckets).orderBy("row_id").toPandas()["city"].tolist()
    want = pdf["city"].bfill().astype(object).where(pdf["city"].bfill().notna(), None).tolist()
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.integers(0, 99))), min_size=1, max_size=60),
       st.integers(1, 7))
def test_global_lag_matches_sorted_shift(spark, rows, buckets):
    pdf = pd.DataFrame(rows, columns=["day", "value"])
    pdf["id"] = np.arange(len(pdf))
    pdf["d"] = [None if pd.isna(x) else dt.date(2020, 1, 1) + dt.timedelta(days=int(x)) for x in pdf["day"]]
    df = spark.createDataFrame(
        [(int(i), d, None if pd.isna(v) else int(v)) for i, d, v in zip(pdf["id"], pdf["d"], pdf["value"])],
        "id long, d date, value long",
    )
    order = [F.col("d").asc_nulls_last(), F.col("id").asc()]
    key = F.struct(F.col("d").isNull(), F.col("d"), F.col("id"))
    got = global_lag(df, order, key, "value", "prev", buckets).toPandas().set_index("id")["prev"]
    s = pdf.assign(nulld=pdf["d"].isna()).sort_values(["nulld", "d", "id"], na_position="last")
    want = s["value"].shift(1)
    for i, w in zip(s["id"], want):
        g = got[i]
        assert (pd.isna(g) and pd.isna(w)) or g == w


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda x: x != 0)), min_size=1, max_size=30),
       st.integers(0, 3))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(round_ratio("a", "b", scale)).collect()]
    for (a, b), g in zip(pairs, got):
        q = (Decimal(a) / Decimal(b)).copy_abs().quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
        want = float(q if a * b >= 0 else -q)
        assert g == want, (a, b, g, want)


def test_int_percent_truncates_and_completed_years_handles_leap_days(spark):
    df = spark.createDataFrame(
        [(200, 3, dt.date(2020, 2, 29), dt.date(2023, 2, 28)), (-7, 3, dt.date(2020, 2, 29), dt.date(2023, 3, 1)),
         (1, 0, dt.date(2016, 2, 29), dt.date(2024, 2, 29)), (5, 5, None, dt.date(2024, 1, 1))],
        "a long, b long, s date, e date",
    )
    rows = df.select(int_percent("a", "b").alias("p"), completed_years(F.col("s"), F.col("e")).alias("y")).collect()
    assert [r["p"] for r in rows] == [6666, -233, None, 100]
    assert [r["y"] for r in rows] == [2, 3, 8, None]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-50, 50, allow_nan=False)), min_size=1, max_size=60), st.integers(1, 10))
def test_histogram_bins_cover_all_values(spark, vals, bins):
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = histogram(df, "x", bins).orderBy("bin").toPandas()
    present = [v for v in vals if v is not None]
    if not present:
        assert got.empty
        return
    assert got["bin"].tolist() == list(range(1, bins + 1))
    assert got["n_rows"].sum() == len(present)
    lo, hi = min(present), max(present)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    want = np.bincount([min(int(np.floor((v - lo) / w)) + 1, bins) for v in present], minlength=bins + 1)[1:]
    assert got["n_rows"].tolist() == want.tolist()


def test_drop_copies_survives_repartitioning(spark):
    rows = [(i, i % 3, None if i % 4 == 0 else "k") for i in range(40)]
    df = spark.createDataFrame(rows, "row_id long, a long, b string")
    one = sorted(r["row_id"] for r in drop_copies(df).collect())
    many = sorted(r["row_id"] for r in drop_copies(df.repartition(7)).collect())
    # First rows of the groups (0, null), (1, k), (2, k), (0, k), (1, null), (2, null).
    assert one == many == [0, 1, 2, 3, 4, 8]


def test_slice_rows_by_position(spark):
    from quarry.operators.ranking import slice_rows

    df = spark.range(0, 50).select((F.col("id") * 7 % 50).alias("row_id"))
    got = [r["row_id"] for r in slice_rows(df, [F.col("row_id")], 10, 15).collect()]
    assert got == [10, 11, 12, 13, 14]


def test_row_number_within_groups_matches_pandas(spark):
    from quarry.operators.ranking import row_number_within

    rng = np.random.default_rng(4)
    # One heavy group, one light group and a null group.
    g = rng.choice(["big", "small", None], 400, p=[0.8, 0.15, 0.05])
    h = rng.integers(0, 50, 400)
    pdf = pd.DataFrame({"g": g, "h": h, "id": np.arange(400)})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, h long, id long")
    got = row_number_within(df, ["g"], [F.col("h"), F.col("id")], F.struct("h", "id"), "rn", buckets=6).toPandas()
    got = got.set_index("id")["rn"].sort_index()
    want = pdf.assign(gg=pdf["g"].fillna("<null>")).sort_values(["gg", "h", "id"]).groupby("gg").cumcount() + 1
    assert got.tolist() == want.sort_index().tolist()


def test_range_buckets_with_many_null_keys(spark):
    from quarry.operators.ranking import row_number_within

    # Most group values are null, so several range boundaries contain nulls.
    rows = [(None if i % 5 else "a", i % 7, i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, h long, id long")
    got = row_number_within(df, ["g"], [F.col("h"), F.col("id")], F.struct("h", "id"), "rn", buckets=8).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "h", "id"]).fillna({"g": "<null>"})
    want = pdf.sort_values(["g", "h", "id"]).groupby("g").cumcount() + 1
    assert got.set_index("id")["rn"].sort_index().tolist() == want.sort_index().tolist()
