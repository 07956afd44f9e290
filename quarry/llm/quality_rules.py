"""Reject documents whose text statistics are outliers among their like.

Each document gets a few statistics.  For every language and source, the mean and
covariance of the transformed statistics are estimated from the most central
documents only (minimum covariance determinant), and documents at a large
Mahalanobis distance from that centre are rejected.  All steps are built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import stored

WINDOW = 8
GROUP = ["lang_group", "source_group"]
# Transformed statistics: the column; the least spread that like documents are taken to
# have, so that no small departure from a constant is an outlier; and the variance that
# counting gives a document of its length, a number divided by a count.
FEATURES = {
    "word_length": (0.10, 0.4, "n_words"),
    "symbols": (0.05, 0.25, "word_chars"),
    "repeats": (0.11, 2.0, "n_words"),  # words are repeated eight at a time
    "copied_lines": (0.11, 0.25, "n_lines"),
}
# Share of documents in the central half-sample, and what their covariance is multiplied
# by to stand for all documents, if these are normally distributed in four dimensions.
CENTRAL = 0.75
CONSISTENCY = 1.49


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of ``text`` (null: no words) to ``docs``.

    n_words; word_chars, the characters in words; n_symbols, characters of
    ``#*$%&|<>``; n_lines, lines with a word; n_dup_lines, those that equal an
    earlier one; n_repeat_words, words in windows of 8 words that occur twice or
    more in the text.
    """
    text = F.coalesce("text", F.lit(""))
    out = (
        docs.withColumn("words_", F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""))
        .withColumn("lines_", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
        .withColumn("windows_", F.transform("words_", lambda w: F.xxhash64(w)))
    )
    for step in (1, 2, 4):  # hashes of 2, 4 and 8 words, each from two of the ones before
        later = F.slice("windows_", F.lit(step + 1), F.greatest(F.size("windows_") - step, F.lit(0)))
        out = out.withColumn("later_", later).withColumn(
            "windows_", F.zip_with(F.slice("windows_", F.lit(1), F.size("later_")), "later_", lambda a, b: F.xxhash64(a, b))
        )
    # Only texts with a repeated window are sorted by hash to find where its copies start.
    repeated = F.size(F.array_distinct("windows_")) < F.size("windows_")
    by_hash = F.array_sort(F.transform("windows_", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    copies = "transform(sorted_, (x, k) -> if(get(sorted_, k - 1).h <=> x.h or get(sorted_, k + 1).h <=> x.h, x.i, -1))"
    covered = f"""aggregate(array_sort(filter({copies}, i -> i >= 0)), named_struct('n', 0, 'upto', 0),
        (s, i) -> named_struct('n', s.n + i + {WINDOW} - greatest(i, s.upto), 'upto', i + {WINDOW}), s -> s.n)"""
    return (
        out.withColumn("sorted_", F.when(repeated, by_hash))
        .withColumn("n_words", F.size("words_").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words_", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_lines", F.size("lines_").cast("long"))
        .withColumn("n_dup_lines", (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long"))
        .withColumn("n_repeat_words", F.when(F.col("sorted_").isNotNull(), F.expr(covered)).otherwise(0).cast("long"))
        .drop("words_", "lines_", "windows_", "later_", "sorted_")
    )


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _with_group(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Join each row to its group's values; null languages and sources are groups too."""
    named = values.withColumnsRenamed({g: f"{g}_" for g in GROUP})
    same = [F.col(g).eqNullSafe(F.col(f"{g}_")) for g in GROUP]
    return rows.join(named, same[0] & same[1], "left").drop(*(f"{g}_" for g in GROUP))


def _whitened(moments: DataFrame) -> DataFrame:
    """From the means ``m_i`` and covariances ``c_i_j`` of each group, its ``estimate``: the
    means, the variances with the least spread added, and the inverse ``w_i_j`` of the
    covariance's Cholesky factor."""
    size, out = len(FEATURES), moments
    for i, (least, *_) in enumerate(FEATURES.values()):
        out = out.withColumn(f"c_{i}_{i}", F.col(f"c_{i}_{i}") + least**2)
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i, j in _pairs():
        rest = F.lit(1.0) if i == j else -sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
        out = out.withColumn(f"w_{i}_{j}", rest / F.col(f"l_{i}_{i}"))
    kept = [name for i in range(size) for name in (f"m_{i}", f"c_{i}_{i}")] + [f"w_{i}_{j}" for i, j in _pairs()]
    return stored(out.select(*GROUP, F.struct(*kept).alias("estimate")), "centres")


def _with_distance(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each row from its group's
    centre, where the spread of each statistic includes the row's own counting variance."""
    away = []
    for i, (name, (_, counting, count)) in enumerate(FEATURES.items()):
        variance = F.col(f"estimate.c_{i}_{i}")
        away.append(((F.col(name) - F.col(f"estimate.m_{i}")) * F.sqrt(variance / (variance + F.try_divide(F.lit(counting), count)))).alias(f"away_{i}"))
    whitened = [sum((F.col(f"estimate.w_{i}_{j}") * F.col(f"away.away_{j}") for j in range(i + 1)), F.lit(0.0)) for i in range(len(away))]
    distance = sum((F.pow(z, 2) for z in whitened), F.lit(0.0))
    return _with_group(rows, fitted).withColumn("away", F.struct(*away)).withColumn("distance", distance).drop("away", "estimate")


def _moments(rows: DataFrame, blend: int) -> DataFrame:
    """The means and covariances of each group, taken with ``blend`` more documents that
    are distributed like all of its language."""
    raw = {f"m_{i}": F.col(name) for i, name in enumerate(FEATURES)}
    raw |= {f"s_{i}_{j}": raw[f"m_{i}"] * raw[f"m_{j}"] for i, j in _pairs()}
    own = rows.groupBy(GROUP).agg(F.count("*").alias("n"), *(F.sum(x).alias(name) for name, x in raw.items()))
    language = own.groupBy(GROUP[0]).agg(*(F.sum(name).alias(f"all_{name}") for name in ["n", *raw])).withColumnRenamed(GROUP[0], "language")
    both = own.join(language, F.col(GROUP[0]).eqNullSafe(F.col("language")))
    means = both.select(*GROUP, *(((F.col(x) + blend * F.col(f"all_{x}") / F.col("all_n")) / (F.col("n") + blend)).alias(x) for x in raw))
    spread = [(CONSISTENCY * (F.col(f"s_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}"))).alias(f"c_{i}_{j}") for i, j in _pairs()]
    return means.select(*GROUP, *(f"m_{i}" for i in range(len(FEATURES))), *spread)


def _fit(rows: DataFrame, steps: int, blend: int) -> DataFrame:
    """The centre and covariance of the most central rows of each group.

    It starts from medians and quartiles.  Each step keeps the central share of
    the rows by distance and estimates again from these, which drives the
    covariance's determinant down."""
    accuracy, start = 1000, []
    for i, name in enumerate(FEATURES):
        low, middle, high = (F.percentile_approx(name, q, accuracy) for q in (0.25, 0.5, 0.75))
        start += [middle.alias(f"m_{i}"), F.pow((high - low) / 1.349, 2).alias(f"c_{i}_{i}")]
    start += [F.lit(0.0).alias(f"c_{i}_{j}") for i, j in _pairs() if i != j]
    fitted = _whitened(rows.groupBy(GROUP).agg(*start))
    for _ in range(steps):
        away = _with_distance(rows, fitted)
        limit = away.groupBy(GROUP).agg(F.percentile_approx("distance", CENTRAL, accuracy).alias("limit"))
        fitted = _whitened(_moments(_with_group(away, limit).filter("distance <= limit"), blend))
    return fitted


def judge_documents(docs: DataFrame, cutoff: float = 13.0, blend: int = 50, steps: int = 3, whole_rows: bool = False) -> DataFrame:
    """The statistics of every document, and whether it is kept.

    ``docs`` has doc_id, text, lang and source.  One row per document: doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer
    than 20 words, or over 30% of them in repeated windows), kept, distance.  A
    document is kept if it passes these base rules and its squared distance from the
    centre of its language and source is at most ``cutoff``.  A source's estimate is
    blended with that of its language, which weighs as much as ``blend`` documents; a
    null language or source is a value like others, and so is an empty one.  The
    distance of a text without words is null.  With ``whole_rows``, the column
    ``document`` holds the row of ``docs`` itself.
    """
    rows = docs.select("doc_id", "text", F.col("lang").alias("lang_group"), F.col("source").alias("source_group"), *[F.struct("*").alias("document")] * whole_rows)
    rows = stored(
        text_statistics(rows)
        .drop("text")
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("word_length", F.log(F.try_divide("word_chars", "n_words")))
        .withColumn("symbols", F.sqrt(F.try_divide("n_symbols", "word_chars")))
        .withColumn("repeats", F.sqrt(F.try_divide("n_repeat_words", "n_words")))
        .withColumn("copied_lines", F.sqrt(F.try_divide("n_dup_lines", "n_lines"))),
        "statistics",
    )
    counts = ["n_words", "word_chars", "n_lines"]
    fitted = _fit(rows.filter("not base_failed").select(*GROUP, *FEATURES, *counts), steps, blend)
    judged = _with_distance(rows, fitted)
    kept = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*shown, F.coalesce(kept, F.lit(False)).alias("kept"), "distance", *["document"] * whole_rows)


def keep_typical(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, unchanged."""
    return judge_documents(docs, whole_rows=True, **options).filter("kept").select("document.*")
