"""The corpus operators applied to the stored tables.

Every function takes the session and the folder that holds the tables, reads the
whole table it is meant for, and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_pairs, decontamination, hard_negatives, language_model, lexical_search, neighbours, packing, quality_classifier, token_counts, url_filter, warc
from quarry.llm import near_duplicates as duplicates
from quarry.llm import quality_rules as rules
from quarry.llm.texts import tokenizer_file
from quarry.session import checkpoint_dir
from quarry.sources.tables import table_path

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, base, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return packing.pack_documents(_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back."""
    path = f"{checkpoint_dir(spark)}/quarry-work/llm/archives-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, base, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_round_trips(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document to token ids, decode them, and digest both."""
    return byte_pairs.round_trip_digests(_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document, and whether they are typical."""
    return rules.judge_documents(_table(spark, base, "documents"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learnt from two thirds of the labels."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False))
    scores = quality_classifier.score_documents(docs, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _remainder(column: str, divisor: int) -> Column:
    """The CRC-32 of an id as text, modulo ``divisor``: a fixed split of documents."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return duplicates.near_duplicate_groups(_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    return neighbours.nearest(_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is, learnt from six sevenths of the documents."""
    held_out = F.coalesce(_remainder("doc_id", 7) == 2, F.lit(False))
    scores = language_model.score_documents(_table(spark, base, "documents"), ~held_out, tokenizer_file("byte_bpe_50k.tiktoken"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def hard_negative_rows(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, in whole numbers of 1/256.  Every
    seventh vector counts for the next label, so that labels and places disagree."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = _table(spark, base, "embeddings").select("vec_id", label.alias("label"), F.when(finite, whole).alias("embedding"))
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 50 == 0)


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_passages(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"))
