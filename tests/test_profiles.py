"""Profiles and summaries against pandas."""

import os

import pandas as pd
import pytest

from quarry.operators.constraints import profiles
from quarry.plans import heart, quality
from quarry.sources.tables import PROJECT_TABLES, SCHEMAS


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_table_profile_matches_pandas(spark, request, which):
    base = request.getfixturevalue(which)
    got = quality.table_profile(spark, base).toPandas().set_index(["table_name", "column_name"])
    for t in PROJECT_TABLES:
        pdf = pd.read_parquet(os.path.join(base, f"{t}.parquet"))
        for i, f in enumerate(SCHEMAS[t].fields):
            row = got.loc[(t, f.name)]
            col = pdf[f.name]
            assert row["ordinal"] == i + 1
            assert row["data_type"] == f.dataType.simpleString()
            assert row["n_rows"] == len(pdf)
            assert row["n_nulls"] == col.isna().sum(), (t, f.name)
            assert row["n_distinct"] == col.dropna().nunique(), (t, f.name)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_heart_profile_matches_pandas(spark, request, which):
    base = request.getfixturevalue(which)
    raw = pd.read_parquet(os.path.join(base, "patients.parquet"))
    cols = [c for c in raw.columns if c != "row_id"]
    dedup = raw.sort_values("row_id").drop_duplicates(subset=cols, keep="first")
    got = heart.heart_profile(spark, base).toPandas().set_index("column_name")
    assert list(sorted(got.index)) == sorted(cols)
    for c in cols:
        r = got.loc[c]
        v = dedup[c].dropna().astype(float)
        assert r["n_rows_all"] == len(raw)
        assert r["n_repeats"] == len(raw) - len(dedup)
        assert r["n_rows"] == len(dedup)
        assert r["n_nulls"] == dedup[c].isna().sum()
        assert r["n"] == len(v)
        if len(v):
            for name, want in [("mean", v.mean()), ("min", v.min()), ("max", v.max()),
                               ("q1", v.quantile(0.25)), ("median", v.quantile(0.5)), ("q3", v.quantile(0.75))]:
                assert abs(r[name] - want) <= 1e-9 * max(1.0, abs(want)), (c, name, r[name], want)
            if len(v) > 1:
                assert abs(r["std"] - v.std()) <= 1e-9 * max(1.0, v.std())
            else:
                assert pd.isna(r["std"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_heart_dedup_keeps_first_copy(spark, request, which):
    base = request.getfixturevalue(which)
    raw = pd.read_parquet(os.path.join(base, "patients.parquet"))
    cols = [c for c in raw.columns if c != "row_id"]
    want = sorted(raw.sort_values("row_id").drop_duplicates(subset=cols, keep="first")["row_id"])
    got = sorted(heart.heart_dedup(spark, base).toPandas()["row_id"])
    assert got == want


def test_profile_of_odd_values_and_of_an_empty_table(spark):
    # Made-up values: two zeros that are equal, NaN, and texts that differ in case and spaces.
    rows = spark.createDataFrame([(0.0, "a"), (-0.0, "A"), (float("nan"), " a"), (None, None), (1e-300, "a")], "x double, s string")
    found = [tuple(r) for r in profiles({"t": rows, "empty": rows.where("false")}).orderBy("table_name", "ordinal").collect()]
    assert found == [
        ("empty", "x", 1, "double", 0, 0, 0), ("empty", "s", 2, "string", 0, 0, 0),
        ("t", "x", 1, "double", 5, 2, 2), ("t", "s", 2, "string", 5, 1, 3),
    ]
