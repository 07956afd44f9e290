"""Heart-disease records: de-duplication, profile, fences, bands,
correlations, distributions, scaling and a logistic classifier.

Records that repeat an earlier record in every column but ``row_id`` are
copies; all analyses but the profile's repeat count run on the
de-duplicated table, which keeps the first copy (smallest ``row_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import count_copies, cut_bins, drop_copies, flag_copies, null_counts
from quarry.operators.distributions import density_histogram, gaussian_kde, pair_density, pair_grid
from quarry.operators.stats import box_stats, correlations, iqr_fences, long_measures, mean_interval, summary
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

FEATURES = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak", "slope", "ca", "thal"]
MATRIX_COLUMNS = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak", "slope", "ca", "thal", "target"]
CONTINUOUS = ["age", "trestbps", "chol", "thalach", "oldpeak"]
TARGET_MEASURES = ["chol", "exang", "thalach", "oldpeak", "slope"]

# Right-closed age bands: (upper edge, label); the first band starts above 0.
AGE_BANDS = [(25, "teen"), (35, "young"), (45, "adult"), (50, "mid-adult"), (60, "old"), (100, "senior-adult")]


def dedup(p: DataFrame) -> DataFrame:
    return drop_copies(p, "row_id")


def profile(p: DataFrame, d: DataFrame | None = None) -> DataFrame:
    """Repeats in the raw table, then per column nulls and a summary of the
    de-duplicated values.  ``d`` is the de-duplicated table, if it is stored already."""
    checkpoint_dir(p.sparkSession)
    if d is None:
        d = dedup(p).checkpoint()
    cols = [c for c in p.columns if c != "row_id"]
    copies = count_copies(p, "row_id", d)
    nulls = null_counts(d, cols)
    stats = summary(d, cols).withColumnRenamed("measure", "column_name")
    out = nulls.join(stats, "column_name", "left").crossJoin(copies)
    return out.select(
        "column_name", "n_rows_all", "n_repeats", (F.col("n_rows_all") - F.col("n_repeats")).alias("n_rows"), F.col("n_nulls").cast("bigint"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean", "std", "min", "q1", "median", "q3", "max",
    )


def fences(d: DataFrame) -> DataFrame:
    return box_stats(d, ["trestbps", "chol"])


def pressure_outliers(d: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Flag each row with a blood pressure as outside its own fences or not.
    ``known`` is what :func:`fences` gives for ``d``, if it is stored already."""
    f = iqr_fences(d, ["trestbps"]) if known is None else known.where(F.col("measure") == "trestbps")
    lo = f.select("lower_fence").scalar()
    hi = f.select("upper_fence").scalar()
    rows = d.where(F.col("trestbps").isNotNull())
    return rows.select("row_id", "trestbps", ((F.col("trestbps") < lo) | (F.col("trestbps") > hi)).alias("is_outlier"))


def age_band():
    return cut_bins("age", [0] + [edge for edge, _ in AGE_BANDS], [label for _, label in AGE_BANDS])


def age_bands(d: DataFrame) -> DataFrame:
    return d.groupBy(age_band().alias("age_band"), "target").agg(F.count("*").alias("n_rows"))


def target_correlations(d: DataFrame) -> DataFrame:
    return correlations(d, [("age", "target"), ("trestbps", "target")])


def correlation_matrix(d: DataFrame) -> DataFrame:
    return correlations(d, [(x, y) for x in MATRIX_COLUMNS for y in MATRIX_COLUMNS])


def sex_share(d: DataFrame) -> DataFrame:
    s = d.where(F.col("sex").isNotNull())
    counts = s.groupBy("sex").agg(F.count("*").alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.select(
        "sex", "n_rows", (F.lit(100.0) * F.col("n_rows") / total).alias("pct")
    )


def pressure_density(d: DataFrame, points: int = 200) -> DataFrame:
    return gaussian_kde(d, "trestbps", points)


def target_means(d: DataFrame) -> DataFrame:
    long = long_measures(d.where(F.col("target").isNotNull()), TARGET_MEASURES, ["target"])
    return mean_interval(long, "value", ["target", "measure"])


def thal_counts(d: DataFrame) -> DataFrame:
    return d.where(F.col("thal").isNotNull()).groupBy("thal", "target").agg(F.count("*").alias("n_rows"))


def pairs(d: DataFrame, bins: int = 10) -> DataFrame:
    g = pair_grid(d, CONTINUOUS, bins, ["target"])
    return g.select("x_measure", "y_measure", "x_bin", "y_bin", "target", "n_rows")


def scaled_features(d: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Z-scores with the population deviation; a zero deviation becomes 1."""
    from quarry.operators.ml import standardize

    return standardize(d, features, keep=["row_id"])


def _d(spark: SparkSession, base: str) -> DataFrame:
    return dedup(read_table(spark, base, "patients"))


def heart_dedup(spark, base):
    """Write the de-duplicated patient table and return it."""
    from quarry.plans.outputs import write_table

    return write_table(spark, _d(spark, base), base, "patients_dedup")


def heart_profile(spark, base):
    return profile(read_table(spark, base, "patients"))


def heart_fences(spark, base):
    return fences(_d(spark, base))


def heart_pressure_outliers(spark, base):
    return pressure_outliers(_d(spark, base))


def heart_age_bands(spark, base):
    return age_bands(_d(spark, base))


def heart_correlations(spark, base):
    return target_correlations(_d(spark, base))


def heart_correlation_matrix(spark, base):
    return correlation_matrix(_d(spark, base))


def heart_sex_share(spark, base):
    return sex_share(_d(spark, base))


def heart_pressure_density(spark, base):
    return pressure_density(_d(spark, base))


def heart_target_means(spark, base):
    return target_means(_d(spark, base))


def heart_thal_counts(spark, base):
    return thal_counts(_d(spark, base))


def heart_pairs(spark, base):
    return pairs(_d(spark, base))


def heart_scaled_features(spark, base):
    return scaled_features(_d(spark, base))


# Logistic classifier of the diagnosis.


def model_rows(d: DataFrame) -> DataFrame:
    """Rows with the target and all thirteen features present."""
    return d.dropna(subset=FEATURES + ["target"]).withColumn("_y", (F.col("target") == 1).cast("int"))


def logistic_weights(d: DataFrame, C: float = 1.0) -> DataFrame:
    from quarry.operators import ml

    model = ml.logistic_fit(model_rows(d), FEATURES, "_y", C)
    return ml.logistic_weights(model, FEATURES)


def classifier(d: DataFrame, test_fraction: float = 0.2, seed: int = 42, scale: bool = False, C: float = 1.0) -> DataFrame:
    """Fit on the training split and predict every row.  With ``scale`` the
    features are first standardised by their mean and deviation over all of ``d``."""
    from quarry.operators import ml

    rows = ml.seeded_split(model_rows(d), "row_id", test_fraction, seed)
    if scale:
        stats = ml.standardize_stats(d, FEATURES)
        rows = ml.standardize(rows, FEATURES, keep=["row_id", "split", "target", "_y"], stats=stats)
    model = ml.logistic_fit(rows.where(F.col("split") == "train"), FEATURES, "_y", C)
    pred = ml.logistic_predict(model, rows, FEATURES)
    return pred.select("row_id", "split", "target", F.col("predicted").cast("int"))


def heart_logistic_weights(spark, base):
    return logistic_weights(_d(spark, base))


def heart_classifier(spark, base):
    return classifier(_d(spark, base))


def pressure_histogram(d: DataFrame) -> DataFrame:
    """Density histogram of resting blood pressure with Freedman-Diaconis bins."""
    return density_histogram(d, "trestbps")


def heart_pressure_histogram(spark, base):
    return pressure_histogram(_d(spark, base))


def heart_repeat_flags(spark, base):
    """Whether each patient record repeats an earlier one."""
    return flag_copies(read_table(spark, base, "patients")).select("row_id", "is_repeat")


def heart_scaled_classifier(spark, base):
    return classifier(_d(spark, base), scale=True)


def heart_pairs_kde(spark, base):
    """The density of each pair of continuous measures by diagnosis, for contour plots."""
    return pair_density(_d(spark, base), CONTINUOUS, "target")
