"""Feature preparation and classification.

* ``standardize`` -- z-scores from one aggregation (population deviation).
* ``seeded_split`` -- a seeded split with an exact number of test rows.
* ``logistic_fit`` -- L2-penalised logistic regression with MLlib.
* ``knn_vote`` -- majority label of the neighbours that
  :func:`quarry.operators.nearest.knn_neighbours` finds.
"""

from __future__ import annotations

import math

import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def standardize_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """One row: mean and population deviation (0 replaced by 1) of each feature."""
    aggs = []
    for c in features:
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"{c}__mean"))
        sd = F.stddev_pop(F.col(c).cast("double"))
        aggs.append(F.when((sd == 0) | sd.isNull(), F.lit(1.0)).otherwise(sd).alias(f"{c}__sd"))
    return df.agg(*aggs)


def standardize(df: DataFrame, features: list[str], keep: list[str] | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Replace each feature by its z-score; ``stats`` may come from another
    frame (fit on training rows, apply to all).  The statistics are one row
    (two numbers per feature), fetched once and applied as literals."""
    keep = keep or []
    st = (stats if stats is not None else standardize_stats(df, features)).first()
    cols = []
    for c in features:
        mean, sd = st[f"{c}__mean"], st[f"{c}__sd"]
        cols.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(*keep, *cols)


def split_key(key: str, seed: int) -> Column:
    """A seeded pseudo-random 60-bit integer per row: the first 15 hex digits
    of ``md5('<seed>:<key>')``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_split(df: DataFrame, key: str, test_fraction: float, seed: int = 42) -> DataFrame:
    """Add ``split``: the ``ceil(test_fraction * n)`` rows with the smallest
    seeded hash (ties by ``key``) are 'test', the rest 'train'.

    The hashes are counted in 65,536 equal ranges, and only the range that holds
    the last test row is sorted.  The result is checkpointed, so the split is
    computed once and every later use (fit, scoring) sees the same rows.
    """
    checkpoint_dir(df.sparkSession)
    h = df.withColumn("_h", split_key(key, seed)).checkpoint()
    part = F.shiftright("_h", 44)
    counts = h.groupBy(part.alias("part")).agg(F.count("*").alias("n")).toArrow().sort_by("part")
    m = math.ceil(test_fraction * pc.sum(counts["n"], min_count=0).as_py())
    counts = counts.filter(pc.is_valid(counts["part"]))
    if m <= 0 or not len(counts):
        return h.withColumn("split", F.lit("train")).drop("_h")
    upto = counts["n"].to_numpy().cumsum()
    at = min(int(upto.searchsorted(m)), len(upto) - 1)
    rest = m - int(upto[at - 1]) if at else m
    last = h.where(part == counts["part"][at].as_py()).select("_h", F.col(key).alias("key")).orderBy("_h", "key").limit(rest).toArrow()[-1:].to_pylist()[0]
    is_test = (F.col("_h") < F.lit(last["_h"])) | ((F.col("_h") == F.lit(last["_h"])) & (F.col(key) <= F.lit(last["key"])))
    return h.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_h")


def logistic_fit(df: DataFrame, features: list[str], label: str, C: float = 1.0, max_iter: int = 1000):
    """Fit ``min 0.5 |w|^2 / C + sum log(1 + exp(-y (w.x + b)))`` on raw features.

    MLlib minimises the mean loss plus ``regParam / 2 |w|^2``, so
    ``regParam = 1 / (C n)`` gives this objective; the intercept is not
    penalised and features are used as given.  Returns the fitted model.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=features, outputCol="features").transform(df).select(
        "features", F.col(label).cast("double").alias("label")
    )
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    n = data.count()
    lr = LogisticRegression(
        regParam=1.0 / (C * n), elasticNetParam=0.0, standardization=False, fitIntercept=True,
        maxIter=max_iter, tol=1e-12, family="binomial",
    )
    model = lr.fit(data)
    data.unpersist()
    return model


def logistic_weights(model, features: list[str]) -> DataFrame:
    """``term, weight`` rows: one per feature and the intercept."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    rows = [(f, float(w)) for f, w in zip(features, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, weight double")


def logistic_predict(model, df: DataFrame, features: list[str]) -> DataFrame:
    """Add ``probability1`` and ``predicted`` (1 when the probability exceeds 0.5)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    out = model.transform(data)
    p1 = vector_to_array("probability")[1]
    return out.withColumn("probability1", p1).withColumn(
        "predicted", F.when(F.col("probability1") > 0.5, 1).otherwise(0)
    ).drop("features", "rawPrediction", "probability", "prediction")


def linear_fit(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Least squares without a penalty: ``term, weight, std_error``, one row per feature
    and one for the intercept.

    Rows with a null in a feature or the label are left out; without any rows the result
    is empty.  One pass gathers the sums of the normal equations.  Where these have no
    unique solution, or no more rows than terms remain, ``std_error`` is null."""
    from pyspark.errors.exceptions.captured import UnsupportedOperationException
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    numbers = df.select(*(F.col(c).cast("double").alias(c) for c in [*features, label])).dropna()
    data = VectorAssembler(inputCols=features, outputCol="terms").transform(numbers)
    if data.isEmpty():
        return df.sparkSession.createDataFrame([], "term string, weight double, std_error double")
    model = LinearRegression(featuresCol="terms", labelCol=label, solver="normal", regParam=0.0).fit(data)
    terms, weights = [*features, "intercept"], [*model.coefficients.toArray(), model.intercept]
    try:
        errors = [e if math.isfinite(e) else None for e in model.summary.coefficientStandardErrors]
    except UnsupportedOperationException:
        errors = [None] * len(terms)
    rows = [(t, float(w), e) for t, w, e in zip(terms, weights, errors)]
    return df.sparkSession.createDataFrame(rows, "term string, weight double, std_error double")


def knn_vote(neighbours: DataFrame, key: str, label: str, k: int | None = None) -> DataFrame:
    """Majority label among the first k neighbours (all when ``k`` is None);
    equal votes go to the alphabetically first label."""
    nb = neighbours if k is None else neighbours.where(F.col("nn_rank") <= k)
    votes = nb.groupBy(f"q_{key}", f"t_{label}").agg(F.count("*").alias("_votes"))
    best = votes.groupBy(f"q_{key}").agg(
        F.min_by(F.col(f"t_{label}"), F.struct(-F.col("_votes"), F.col(f"t_{label}"))).alias("predicted")
    )
    return best.withColumnRenamed(f"q_{key}", key)


def encode_labels(df: DataFrame, column: str, out: str) -> DataFrame:
    """Number the distinct non-null values of ``column`` from 0 in sorted order."""
    from pyspark.ml.feature import StringIndexer

    model = StringIndexer(inputCol=column, outputCol=out, stringOrderType="alphabetAsc", handleInvalid="keep").fit(df)
    return model.transform(df).withColumn(
        out, F.when(F.col(column).isNotNull(), F.col(out).cast("int"))
    )
