"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, and its result is
written as Parquet and read again before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import near_duplicates, packing, quality_classifier, quality_rules
from quarry.llm.texts import stored, tokenizer_file
from quarry.sources.tables import table_path


def typical(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text statistics break a rule or are outliers."""
    return quality_rules.keep_typical(docs)


def good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on all labels, finds of low quality."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality_classifier.keep_good(docs, labels.select("doc_id", F.col("quality").alias("label")))


def unique(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality rules", typical), ("quality classifier", good), ("near duplicates", unique), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
