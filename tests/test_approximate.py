"""Approximate reports stay within their stated error bounds."""

import math
import os

import pandas as pd
import pytest

from quarry.plans import retail, store


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_approx_city_buyers_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    p = pd.read_parquet(os.path.join(base, "purchases.parquet"))
    s = pd.read_parquet(os.path.join(base, "shoppers.parquet"))
    j = p.dropna(subset=["customer_id"]).merge(s[["customer_id", "city_id"]], on="customer_id").dropna(subset=["city_id"])
    exact = j.groupby("city_id")["customer_id"].nunique()
    got = retail.approx_city_buyers(spark, base).toPandas().set_index("city_id")["n_buyers_est"]
    assert sorted(got.index) == sorted(exact.index)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n, (city, got[city], n)


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_sales_quantiles_rank_within_one_percent(spark, request, which):
    base = request.getfixturevalue(which)
    o = pd.read_parquet(os.path.join(base, "store_orders.parquet")).dropna(subset=["category", "sales"])
    got = store.store_sales_quantiles_approx(spark, base).toPandas()
    assert len(got) == 5 * o["category"].nunique()
    for _, r in got.iterrows():
        v = o.loc[o["category"] == r["category"], "sales"].sort_values().to_numpy()
        n = len(v)
        target = math.ceil(r["p"] * n)
        # Any position among equal values is allowed.
        lo = (v < r["value"]).sum() + 1
        hi = (v <= r["value"]).sum()
        assert hi >= lo, "value must occur in the data"
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["category"], r["p"], lo, hi, target)
