"""Classification operators against brute-force and closed-form references."""

import hashlib
import math
import uuid

import numpy as np
import pandas as pd
import pytest

from quarry.operators.ml import knn_vote, linear_fit, seeded_split
from quarry.operators.nearest import knn_neighbours
from quarry.operators.stats import associations
from quarry.plans import books, heart, insurance
from quarry.sources.tables import read_table

FEATURES = ["a", "b", "c"]


def _points(n, seed, dup_every=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)).round(2)
    # Planted copies and a discrete axis make exact distance ties common.
    x[::dup_every] = x[0]
    x[:, 2] = np.round(x[:, 2])
    return x


def _brute(train_x, train_keys, query_x, query_keys, k, metric, train_groups=None, query_groups=None):
    out = {}
    for i, qk in enumerate(query_keys):
        diff = train_x - query_x[i]
        d = np.abs(diff).sum(1) if metric == "manhattan" else np.sqrt((diff**2).sum(1))
        d = np.round(d, 9)
        ok = np.ones(len(train_keys), bool) if train_groups is None else train_groups != query_groups[i]
        idx = np.lexsort((train_keys[ok], d[ok]))[:k]
        out[qk] = list(train_keys[ok][idx])
    return out


@pytest.mark.parametrize("metric", ["manhattan", "euclidean"])
def test_knn_matches_brute_force(spark, metric):
    x = _points(300, 1)
    keys = np.arange(1000, 1300)
    train_mask = keys % 3 != 0
    pdf = pd.DataFrame(x, columns=FEATURES).assign(key=keys, label=np.where(x[:, 0] > 0, "p", "q"))
    train = spark.createDataFrame(pdf[train_mask][["key", *FEATURES, "label"]])
    queries = spark.createDataFrame(pdf[["key", *FEATURES]])
    nb = knn_neighbours(train, queries, FEATURES, "key", 5, metric).toPandas()
    got = {q: list(g.sort_values("nn_rank")["t_key"]) for q, g in nb.groupby("q_key")}
    want = _brute(x[train_mask], keys[train_mask], x, keys, 5, metric)
    assert got == want


def test_knn_respects_groups(spark):
    x = _points(200, 2)
    keys = np.arange(200)
    groups = keys % 5
    pdf = pd.DataFrame(x, columns=FEATURES).assign(key=keys, fold=groups, label="x")
    df = spark.createDataFrame(pdf)
    nb = knn_neighbours(df.select("key", *FEATURES, "label", "fold"), df.select("key", *FEATURES, "fold"),
                        FEATURES, "key", 7, "manhattan", group="fold").toPandas()
    got = {q: list(g.sort_values("nn_rank")["t_key"]) for q, g in nb.groupby("q_key")}
    want = _brute(x, keys, x, keys, 7, "manhattan", groups, groups)
    assert got == want


def _with_jobs(spark, action):
    """What ``action`` returns, and how many Spark jobs it took."""
    name = f"counted-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(name, "")
    try:
        found = action()
        return found, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_knn_over_many_blocks_takes_few_jobs(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(6000, 3)).round(2), rng.normal(40, 9, size=(30, 3)).round(1)])
    keys = np.arange(len(x))
    groups = np.where(x[:, 0] > 1, 1, keys % 3)  # blocks of a single group hold nothing for its queries
    rows = spark.createDataFrame(pd.DataFrame(x, columns=FEATURES).assign(key=keys, fold=groups))
    some = rows.where("key % 40 = 0 or key >= 6000")
    nb, jobs = _with_jobs(spark, lambda: knn_neighbours(rows, some, FEATURES, "key", 7, "euclidean", group="fold").toPandas())
    got = {q: list(g.sort_values("nn_rank")["t_key"]) for q, g in nb.groupby("q_key")}
    asked = (keys % 40 == 0) | (keys >= 6000)
    assert got == _brute(x, keys, x[asked], keys[asked], 7, "euclidean", groups, groups[asked])
    assert jobs < 30


def test_scaling_by_training_rows_takes_few_jobs(spark, odd_dir):
    found, jobs = _with_jobs(spark, lambda: books.books_genre_knn_train_scaled(spark, odd_dir).toPandas())
    assert found["predicted"].notna().all() and jobs < 45


def test_tuning_takes_few_jobs(spark, odd_dir):
    found, jobs = _with_jobs(spark, lambda: books.books_genre_tuning(spark, odd_dir).toPandas())
    assert len(found) == 14 and found["is_best"].sum() == 1 and jobs < 125


def test_knn_vote_ties_go_to_first_label(spark):
    nb = spark.createDataFrame(
        [(1, 10, "b", 0.1, 1), (1, 11, "a", 0.2, 2), (2, 12, "c", 0.0, 1)],
        "q_key long, t_key long, t_label string, distance double, nn_rank int",
    )
    got = {r["key"]: r["predicted"] for r in knn_vote(nb, "key", "label").collect()}
    assert got == {1: "a", 2: "c"}


def test_seeded_split_has_exact_size_and_is_stable(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "row_id")
    a = seeded_split(df, "row_id", 0.3, 7).toPandas()
    b = seeded_split(df, "row_id", 0.3, 7).toPandas()
    assert (a["split"] == "test").sum() == math.ceil(0.3 * 1001)
    assert a.sort_values("row_id")["split"].tolist() == b.sort_values("row_id")["split"].tolist()
    c = seeded_split(df, "row_id", 0.3, 8).toPandas()
    assert a.sort_values("row_id")["split"].tolist() != c.sort_values("row_id")["split"].tolist()


def test_seeded_split_takes_the_smallest_hashes_in_few_jobs(spark):
    keys = [*range(1500), *range(40)]  # some keys repeat
    df = spark.createDataFrame([(k,) for k in keys], "row_id long")
    found, jobs = _with_jobs(spark, lambda: seeded_split(df, "row_id", 0.3, 7).toPandas())
    order = sorted(keys, key=lambda k: (int(hashlib.md5(f"7:{k}".encode()).hexdigest()[:15], 16), k))
    test = set(order[: math.ceil(0.3 * len(keys))])
    assert set(found.loc[found["split"] == "test", "row_id"]) == test and len(found) == len(keys)
    assert jobs < 10


def _newton(x, y, iters=100):
    """Minimise 0.5|w|^2 + sum log(1 + exp(-t (w.x + b))), t = +-1, intercept free."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(iters):
        z = xa @ beta
        p = 1 / (1 + np.exp(-z))
        grad = xa.T @ (p - y) + reg @ beta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_logistic_weights_match_newton(spark, request, which):
    base = request.getfixturevalue(which)
    d = heart.dedup(read_table(spark, base, "patients"))
    got = heart.logistic_weights(d).toPandas().set_index("term")["weight"]
    rows = heart.model_rows(d).toPandas()
    beta = _newton(rows[heart.FEATURES].to_numpy(float), (rows["target"] == 1).to_numpy(float))
    want = pd.Series(beta, index=heart.FEATURES + ["intercept"])
    for term in want.index:
        assert abs(got[term] - want[term]) <= max(1e-6, 1e-3 * abs(want[term])), (term, got[term], want[term])


def test_classifier_split_sizes(spark, small_dir):
    out = heart.heart_classifier(spark, small_dir).toPandas()
    n = len(out)
    assert (out["split"] == "test").sum() == math.ceil(0.2 * n)
    assert set(out["predicted"].unique()) <= {0, 1}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_charges_model_matches_least_squares(spark, request, which):
    policies = read_table(spark, request.getfixturevalue(which), "policies")
    p = policies.toPandas().dropna(subset=["age", "bmi", "children", "sex", "smoker", "region", "charges"])
    terms = {"intercept": np.ones(len(p)), "age": p.age, "bmi": p.bmi, "children": p.children, "sex_male": p.sex == "male"}
    terms |= {"smoker_yes": p.smoker == "yes", "age_smoker": p.age * (p.smoker == "yes")}
    terms |= {f"region_{r}": p.region == r for r in ("northwest", "southeast", "southwest")}
    x, y = np.column_stack([np.asarray(t, float) for t in terms.values()]), p.charges.to_numpy(float)
    weights = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = np.sqrt(((y - x @ weights) ** 2).sum() / (len(y) - 10) * np.diag(np.linalg.inv(x.T @ x)))
    found = {r["term"]: (r["weight"], r["std_error"]) for r in insurance.charges_model(policies).collect()}
    assert set(found) == set(terms)
    assert np.allclose([found[t] for t in terms], np.column_stack([weights, errors]), rtol=1e-6)


def test_linear_fit_without_a_unique_solution(spark):
    rows = spark.createDataFrame([(float(i), 2.0 * i, 3.0 * i + 1) for i in range(20)] + [(None, 1.0, 1.0)], "a double, b double, y double")
    found = {r["term"]: r for r in linear_fit(rows, ["a", "b"], "y").collect()}
    assert abs(found["a"]["weight"] + 2 * found["b"]["weight"] - 3) < 1e-3 and set(found) == {"a", "b", "intercept"}
    assert linear_fit(rows.where("a is null"), ["a", "b"], "y").isEmpty()


def test_associations_of_equal_unrelated_and_missing_answers(spark):
    rows = [(c, c, c + d, d, None, "one") for c in "xyz" for d in "pq"] * 5 + [(None, "x", "x", "p", "n", "two")]
    found = {r[0]: tuple(r)[1:] for r in associations(spark.createDataFrame(rows, "t string, same string, finer string, other string, none string, one string"), "t").collect()}
    assert found["same"] == pytest.approx((30, 60.0, 1.0)) and found["finer"] == pytest.approx((30, 60.0, 1.0))
    assert found["other"] == pytest.approx((30, 0.0, 0.0), abs=1e-6)
    assert found["none"] == (0, 0.0, None) and found["one"] == (30, 0.0, None)
