"""Bestseller list: ratings, prices, reviews, rankings and outliers.

``row_id`` is the list order and breaks every tie that the analyses leave
open.  Genre and author strings are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import round_ratio
from quarry.operators.distributions import histogram
from quarry.operators.ranking import slice_rows, top_n_per_group
from quarry.operators.stats import box_stats, correlations, iqr_fences, long_measures, summary
from quarry.sources.tables import read_table

MEASURES = ["price", "user_rating", "reviews"]
GENRES = ["Fiction", "Non Fiction"]


def rating_summary(b: DataFrame) -> DataFrame:
    return b.agg(
        F.count("user_rating").alias("n_rated"), F.avg("user_rating").alias("avg_rating"),
        F.min("user_rating").alias("min_rating"), F.max("user_rating").alias("max_rating"),
    )


def rating_extremes(b: DataFrame) -> DataFrame:
    """All rows at the highest and at the lowest rating, labelled."""
    hi = b.agg(F.max("user_rating")).scalar()
    lo = b.agg(F.min("user_rating")).scalar()
    cols = ["row_id", "extreme", "name", "author", "user_rating"]
    top = b.where(F.col("user_rating") == hi).withColumn("extreme", F.lit("highest")).select(*cols)
    bottom = b.where(F.col("user_rating") == lo).withColumn("extreme", F.lit("lowest")).select(*cols)
    return top.unionByName(bottom)


def relationships(b: DataFrame) -> DataFrame:
    return correlations(b, [("reviews", "user_rating"), ("price", "user_rating"), ("reviews", "year")])


def rating_grid(b: DataFrame, measure: str, bins: int = 10) -> DataFrame:
    """Counts per (rating, bin of ``measure``) standing in for a scatter plot."""
    bin_name = f"{measure}_bin"
    rows = b.where(F.col("user_rating").isNotNull() & F.col(measure).isNotNull())
    rng = rows.agg(F.min(measure).cast("double").alias("lo"), F.max(measure).cast("double").alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    w = (hi - lo) / F.lit(float(bins))
    const = hi == lo
    binned = rows.withColumn(
        bin_name,
        F.when(const, F.lit(1)).otherwise(F.least(F.floor((F.col(measure) - lo) / w).cast("int") + 1, F.lit(bins))),
    )
    g = binned.groupBy("user_rating", bin_name).agg(F.count("*").alias("n_rows"))
    return g.select(
        "user_rating", F.col(bin_name).cast("int"),
        F.when(const, lo - 0.5).otherwise(lo + (F.col(bin_name) - 1) * w).alias("bin_low"),
        F.when(const, hi + 0.5).otherwise(lo + F.col(bin_name) * w).alias("bin_high"),
        "n_rows",
    )


def genre_stats(b: DataFrame) -> DataFrame:
    return b.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count("*").alias("n_rows"), F.avg("price").alias("avg_price"), F.avg("user_rating").alias("avg_rating"),
        F.max("user_rating").alias("max_rating"), F.avg("reviews").alias("avg_reviews"),
    )


def priciest_year(b: DataFrame) -> DataFrame:
    g = b.where(F.col("year").isNotNull()).groupBy("year").agg(F.avg("price").alias("avg_price"))
    return g.where(F.col("avg_price").isNotNull()).orderBy(F.col("avg_price").desc(), "year").limit(1)


def most_expensive(b: DataFrame, k: int = 10) -> DataFrame:
    keys = ["name", "user_rating", "reviews"]
    g = b.dropna(subset=keys).groupBy(*keys).agg(F.max("price").alias("max_price"))
    return g.where(F.col("max_price").isNotNull()).orderBy(F.col("max_price").desc(), *keys).limit(k)


def top_authors(b: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent (author, title) pairs."""
    g = b.dropna(subset=["author", "name"]).groupBy("author", "name").agg(F.count("*").alias("n_rows"))
    return g.orderBy(F.col("n_rows").desc(), "author", "name").limit(k)


def top_authors_by_titles(b: DataFrame, k: int = 5) -> DataFrame:
    """Authors with the most distinct titles."""
    g = b.dropna(subset=["author", "name"]).groupBy("author").agg(F.count_distinct("name").alias("n_titles"))
    return g.orderBy(F.col("n_titles").desc(), "author").limit(k)


def best_author(b: DataFrame) -> DataFrame:
    g = b.where(F.col("author").isNotNull()).groupBy("author").agg(F.avg("user_rating").alias("avg_rating"))
    return g.where(F.col("avg_rating").isNotNull()).orderBy(F.col("avg_rating").desc(), "author").limit(1)


def rating_histogram(b: DataFrame, bins: int = 5) -> DataFrame:
    return histogram(b, "user_rating", bins)


def yearly_stats(b: DataFrame) -> DataFrame:
    return b.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count("*").alias("n_rows"), F.avg("user_rating").alias("avg_rating")
    )


def year_genre_stats(b: DataFrame) -> DataFrame:
    return b.dropna(subset=["year", "genre"]).groupBy("year", "genre").agg(
        F.count("*").alias("n_rows"), F.avg("user_rating").alias("avg_rating"), F.avg("reviews").alias("avg_reviews")
    )


def genre_share(b: DataFrame) -> DataFrame:
    g = b.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count("*").alias("n_rows"))
    total = b.where(F.col("genre").isNotNull()).agg(F.count("*")).scalar()
    return g.select("genre", "n_rows", round_ratio(F.col("n_rows") * 100, total, 1).alias("pct"))


def genre_reviews_summary(b: DataFrame) -> DataFrame:
    s = summary(b.where(F.col("genre").isNotNull()), ["reviews"], ["genre"])
    return s.select("genre", "n", "mean", "std", "min", "q1", "median", "q3", "max")


def review_extremes(b: DataFrame) -> DataFrame:
    """Least- and most-reviewed rows, the earliest row winning ties."""
    r = b.where(F.col("reviews").isNotNull())
    row = F.struct("row_id", "name", "reviews")
    picked = r.agg(
        F.min_by(row, F.struct(F.col("reviews"), F.col("row_id"))).alias("least"),
        F.max_by(row, F.struct(F.col("reviews"), -F.col("row_id"))).alias("most"),
    )
    out = picked.select(
        F.inline(
            F.array(
                F.struct(F.lit("least").alias("extreme"), F.col("least.*")),
                F.struct(F.lit("most").alias("extreme"), F.col("most.*")),
            )
        )
    )
    return out.where(F.col("row_id").isNotNull())


def top_rated_genres(b: DataFrame, min_rating: float = 4.9) -> DataFrame:
    r = b.where((F.col("user_rating") >= min_rating) & F.col("genre").isNotNull())
    return r.groupBy("genre").agg(
        F.count("*").alias("n_rows"), F.avg("price").alias("avg_price"), F.avg("reviews").alias("avg_reviews")
    )


def top_overall(b: DataFrame, k: int = 10) -> DataFrame:
    """Best rows by rating, then reviews, then price, with their position."""
    order = [
        F.col("user_rating").desc_nulls_last(), F.col("reviews").desc_nulls_last(),
        F.col("price").desc_nulls_last(), F.col("row_id").asc(),
    ]
    top = b.orderBy(*order).limit(k)
    ranked = top_n_per_group(top.withColumn("_all", F.lit(1)), ["_all"], order, k, "position")
    return ranked.select(F.col("position").cast("int"), "row_id", "name", "user_rating", "reviews", "price")


def consistent_top(b: DataFrame, k: int = 10) -> DataFrame:
    """Titles among the k top rows by rating, by reviews and by price alike."""
    sets = []
    for m in ["user_rating", "reviews", "price"]:
        top = b.where(F.col(m).isNotNull()).orderBy(F.col(m).desc(), "row_id").limit(k)
        sets.append(top.where(F.col("name").isNotNull()).select("name").distinct())
    return reduce(lambda a, c: a.intersect(c), sets)


def genre_top(b: DataFrame, by: list[str] | None = None, k: int = 5) -> DataFrame:
    """The k top rows of each genre by ``by`` (default rating, then price)."""
    by = by or ["user_rating", "price"]
    order = [F.col(c).desc_nulls_last() for c in by] + [F.col("row_id").asc()]
    ranked = top_n_per_group(b.where(F.col("genre").isin(GENRES)), ["genre"], order, k, "rank_in_genre")
    return ranked.select("genre", F.col("rank_in_genre").cast("int"), "row_id", "name", *by)


def top_rated_means(b: DataFrame, k: int = 10) -> DataFrame:
    """Mean price and mean reviews of the k best-rated rows."""
    top = b.orderBy(F.col("user_rating").desc_nulls_last(), "row_id").limit(k)
    return top.agg(F.count("*").alias("n_rows"), F.avg("price").alias("avg_price"), F.avg("reviews").alias("avg_reviews"))


def outliers(b: DataFrame) -> DataFrame:
    """(row, measure) pairs whose value lies strictly outside the IQR fences."""
    long = long_measures(b, MEASURES, ["row_id"]).where(F.col("value").isNotNull())
    f = iqr_fences(b, MEASURES).select("measure", "lower_fence", "upper_fence")
    j = long.join(F.broadcast(f), "measure")
    return j.where((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).select(
        "row_id", "measure", "value", "lower_fence", "upper_fence"
    )


def outlier_comparison(b: DataFrame) -> DataFrame:
    """Summary of each measure's outlier values beside its inlier values."""
    long = long_measures(b, MEASURES, ["row_id"]).where(F.col("value").isNotNull())
    f = iqr_fences(b, MEASURES).select("measure", "lower_fence", "upper_fence")
    j = long.join(F.broadcast(f), "measure")
    out = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    j = j.withColumn("side", F.when(out, "outlier").otherwise("inlier"))
    g = j.groupBy("measure", "side").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    return g.withColumn("std", F.when(F.col("n") > 1, F.col("std")))


def review_runners_up(b: DataFrame, start: int = 10, stop: int = 20) -> DataFrame:
    """The rows at positions ``start`` to ``stop`` (exclusive, from 0) by number of
    reviews, equal numbers in list order."""
    order = [F.col("reviews").desc_nulls_last(), F.col("row_id")]
    page = slice_rows(b.select("row_id", "name", "user_rating", "reviews"), order, start, stop)
    # The window runs over the kept rows only.
    return page.select((F.row_number().over(Window.orderBy(*order)) + start).cast("int").alias("position"), "row_id", "name", "user_rating", "reviews")


def genre_codes(b: DataFrame) -> DataFrame:
    """Every row's genre as a class number, from 0 in alphabetical order; a row
    without a genre has none."""
    from quarry.operators.ml import encode_labels

    return encode_labels(b.select("row_id", "genre"), "genre", "genre_code")


def _b(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "books")


def books_rating_summary(spark, base):
    return rating_summary(_b(spark, base))


def books_rating_extremes(spark, base):
    return rating_extremes(_b(spark, base))


def books_correlations(spark, base):
    return relationships(_b(spark, base))


def books_rating_reviews_grid(spark, base):
    return rating_grid(_b(spark, base), "reviews")


def books_genre_stats(spark, base):
    return genre_stats(_b(spark, base))


def books_priciest_year(spark, base):
    return priciest_year(_b(spark, base))


def books_most_expensive(spark, base):
    return most_expensive(_b(spark, base))


def books_top_authors(spark, base):
    return top_authors(_b(spark, base))


def books_top_authors_by_titles(spark, base):
    return top_authors_by_titles(_b(spark, base))


def books_best_author(spark, base):
    return best_author(_b(spark, base))


def books_rating_histogram(spark, base):
    return rating_histogram(_b(spark, base))


def books_yearly_stats(spark, base):
    return yearly_stats(_b(spark, base))


def books_year_genre_stats(spark, base):
    return year_genre_stats(_b(spark, base))


def books_genre_share(spark, base):
    return genre_share(_b(spark, base))


def books_genre_reviews_summary(spark, base):
    return genre_reviews_summary(_b(spark, base))


def books_review_extremes(spark, base):
    return review_extremes(_b(spark, base))


def books_top_rated_genres(spark, base):
    return top_rated_genres(_b(spark, base))


def books_top_overall(spark, base):
    return top_overall(_b(spark, base))


def books_consistent_top(spark, base):
    return consistent_top(_b(spark, base))


def books_genre_top(spark, base):
    return genre_top(_b(spark, base))


def books_genre_most_reviewed(spark, base):
    return genre_top(_b(spark, base), ["reviews"])


def books_box_stats(spark, base):
    return box_stats(_b(spark, base), MEASURES)


def books_outliers(spark, base):
    return outliers(_b(spark, base))


def books_outlier_comparison(spark, base):
    return outlier_comparison(_b(spark, base))


# Genre classification by nearest neighbours.

KNN_FEATURES = ["user_rating", "reviews", "price", "year"]


def _knn_frame(b: DataFrame, test_fraction: float, seed: int, fit_on: str = "all") -> DataFrame:
    """Complete rows, split and z-scored.  ``fit_on="train"`` fits the
    scaling on training rows only."""
    from quarry.operators.ml import seeded_split, standardize, standardize_stats

    rows = b.dropna(subset=["genre", *KNN_FEATURES]).select("row_id", "genre", *KNN_FEATURES)
    split = seeded_split(rows, "row_id", test_fraction, seed)
    fit_rows = split.where(F.col("split") == "train") if fit_on == "train" else split
    stats = standardize_stats(fit_rows, KNN_FEATURES)
    return standardize(split, KNN_FEATURES, keep=["row_id", "genre", "split"], stats=stats)


def genre_knn(
    b: DataFrame, k: int = 5, metric: str = "manhattan", test_fraction: float = 0.3, seed: int = 42, fit_on: str = "all"
) -> DataFrame:
    """Predict genre from the k nearest training rows; one row per used row."""
    return _predicted(_knn_frame(b, test_fraction, seed, fit_on), k, metric)


def _predicted(z: DataFrame, k: int, metric: str) -> DataFrame:
    """Every row of a split and scaled frame with the genre that its neighbours give."""
    from quarry.operators.ml import knn_vote
    from quarry.operators.nearest import knn_neighbours

    train = z.where(F.col("split") == "train").select("row_id", *KNN_FEATURES, "genre")
    nb = knn_neighbours(train, z.select("row_id", *KNN_FEATURES), KNN_FEATURES, "row_id", k, metric)
    pred = knn_vote(nb, "row_id", "genre")
    return z.select("row_id", "split", "genre").join(pred, "row_id", "left")


def genre_tuning(
    b: DataFrame,
    ks=tuple(range(3, 16, 2)),
    metrics=("manhattan", "euclidean"),
    folds: int = 5,
    test_fraction: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Cross-validated accuracy of every (metric, k) on the training rows,
    the best pair (ties: Manhattan first, then smaller k), and its train and
    test accuracy after a refit on all training rows.

    Folds are stratified: within each genre, rows are numbered in the order
    of a second seeded hash and dealt to folds in turn, so every fold holds
    each genre's share.  The max(ks) nearest rows from other folds are found
    once per metric; every smaller k is a prefix.
    """
    from quarry.operators.ml import split_key
    from quarry.operators.nearest import knn_neighbours
    from quarry.operators.ranking import row_number_within

    spark = b.sparkSession
    z = _knn_frame(b, test_fraction, seed)
    train = z.where(F.col("split") == "train").withColumn("_fh", split_key("row_id", seed + 1))
    train = row_number_within(
        train, ["genre"], [F.col("_fh"), F.col("row_id")], F.struct(F.col("_fh"), F.col("row_id")), "_fr"
    )
    train = train.withColumn("fold", F.pmod(F.col("_fr") - 1, F.lit(folds)).cast("int")).drop("_fh", "_fr").checkpoint()
    kmax = max(ks)
    k_table = spark.createDataFrame([(int(k),) for k in ks], "k int")
    truth = train.select(F.col("row_id").alias("q_row_id"), F.col("genre").alias("_truth"), "fold")
    scores = []
    for metric in metrics:
        nb = knn_neighbours(
            train.select("row_id", *KNN_FEATURES, "genre", "fold"), train.select("row_id", *KNN_FEATURES, "fold"),
            KNN_FEATURES, "row_id", kmax, metric, group="fold",
        )
        votes = nb.join(F.broadcast(k_table), F.col("nn_rank") <= F.col("k")).groupBy("q_row_id", "k", "t_genre").agg(
            F.count("*").alias("_votes")
        )
        pred = votes.groupBy("q_row_id", "k").agg(
            F.min_by(F.col("t_genre"), F.struct(-F.col("_votes"), F.col("t_genre"))).alias("_pred")
        )
        acc = pred.join(truth, "q_row_id").groupBy("k", "fold").agg(
            F.avg((F.col("_pred") == F.col("_truth")).cast("double")).alias("_acc")
        )
        scores.append(acc.groupBy("k").agg(F.avg("_acc").alias("cv_accuracy")).withColumn("metric", F.lit(metric)))
    table = scores[0]
    for s in scores[1:]:
        table = table.unionByName(s)
    # Fourteen scores: small and final, so the lineage is cut here.
    table = table.select("metric", F.col("k").cast("int"), "cv_accuracy").checkpoint()
    order = [F.col("cv_accuracy").desc(), F.when(F.col("metric") == "manhattan", 0).otherwise(1), F.col("k")]
    best = table.orderBy(*order).first()
    refit = _predicted(z, best["k"], best["metric"])
    acc = {
        r["split"]: r["a"]
        for r in refit.groupBy("split").agg(F.avg((F.col("predicted") == F.col("genre")).cast("double")).alias("a")).collect()
    }
    is_best = (F.col("metric") == best["metric"]) & (F.col("k") == best["k"])
    return table.select(
        "metric", "k", "cv_accuracy", is_best.alias("is_best"),
        F.when(is_best, F.lit(acc.get("train"))).alias("train_accuracy"),
        F.when(is_best, F.lit(acc.get("test"))).alias("test_accuracy"),
    )


def books_genre_knn(spark, base):
    return genre_knn(_b(spark, base)).select("row_id", "split", "genre", "predicted")


def books_genre_tuning(spark, base):
    return genre_tuning(_b(spark, base))


def books_price_rating_grid(spark, base):
    return rating_grid(_b(spark, base), "price").select("user_rating", "price_bin", "bin_low", "bin_high", "n_rows")


def books_top_rated_means(spark, base):
    return top_rated_means(_b(spark, base))


def books_genre_knn_train_scaled(spark, base):
    """Predicted genres with features scaled by the training rows alone, so that the
    accuracy on test rows owes nothing to them."""
    return genre_knn(_b(spark, base), fit_on="train").select("row_id", "split", "genre", "predicted")


def books_review_runners_up(spark, base):
    """The ten rows that follow the ten most reviewed ones."""
    return review_runners_up(_b(spark, base))


def books_genre_codes(spark, base):
    """Class numbers of the genres, as learners outside Spark expect them."""
    return genre_codes(_b(spark, base))
