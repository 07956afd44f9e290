"""Approximate nearest neighbours with a forest of sorted hash strings.

The vectors are dealt into blocks.  In each block, every tree is an array of long
hash strings (signs of random projections) in order.  A query descends to the
longest prefix that it shares in each tree, then all trees go up together to
shorter prefixes until enough candidates are found, which are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import stored

TREES, DEPTH = 24, 32


@dataclass
class HashForest:
    """Sorted hash strings of some vectors, one array per tree."""

    centre: np.ndarray
    planes: np.ndarray
    keys: np.ndarray
    order: np.ndarray

    @classmethod
    def grow(cls, vectors: np.ndarray) -> HashForest:
        planes = np.random.default_rng(3).normal(size=(vectors.shape[1], TREES * DEPTH))
        forest = cls(vectors.mean(axis=0), planes, np.zeros(0), np.zeros(0))
        keys = forest.hashes(vectors)
        forest.order = np.argsort(keys, axis=1, kind="stable")
        forest.keys = np.take_along_axis(keys, forest.order, axis=1)
        return forest

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree (trees x vectors), first sign highest."""
        places = 1 << np.arange(DEPTH - 1, -1, -1, dtype=np.int64)
        parts = [vectors[i : i + 1000] - self.centre for i in range(0, len(vectors), 1000)]
        return np.concatenate([((p @ self.planes > 0).reshape(len(p), TREES, DEPTH) @ places).T for p in parts], axis=1)

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, what shares a prefix with it in any tree, at the longest
        prefix length at which the trees hold ``least`` entries together."""
        hashes = self.hashes(queries)
        low, high = (np.zeros((TREES, len(queries)), np.int64) for _ in range(2))
        todo = np.arange(len(queries))
        for up in range(DEPTH + 1):
            start = hashes[:, todo] >> up << up
            for tree in range(TREES):
                low[tree, todo] = np.searchsorted(self.keys[tree], start[tree])
                high[tree, todo] = np.searchsorted(self.keys[tree], start[tree] + (1 << up))
            todo = todo[(high - low)[:, todo].sum(axis=0) < least]
            if not len(todo):
                break
        for q in range(len(queries)):
            found = np.zeros(self.keys.shape[1], bool)
            for tree in range(TREES):
                found[self.order[tree, low[tree, q] : high[tree, q]]] = True
            yield np.flatnonzero(found)


def _search(index: pd.DataFrame, queries: pd.DataFrame, k: int, share: float) -> pd.DataFrame:
    """The ``k`` nearest found for every query within one block, by distance, then id."""
    rows = []
    if len(index) and len(queries):
        ids, vectors = index["vec_id"].to_numpy(np.int64), np.stack(index["embedding"].to_list()).astype(float)
        asked = np.stack(queries["embedding"].to_list()).astype(float)
        found = HashForest.grow(vectors).candidates(asked, max(k + 1, int(share * len(ids))))
        for query, vector, near in zip(queries["vec_id"].tolist(), asked, found):
            near = near[ids[near] != query]
            distance = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], distance))[:k]
            rows += zip([query] * len(best), ids[near[best]].tolist(), distance[best].tolist())
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def _copies(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, block: int = 5000, share: float = 1.0) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    ``vectors`` has vec_id and embedding; ``is_query`` tells which rows are queries.
    All other rows are candidates for each, in blocks of about ``block`` vectors.  A
    search goes up until a block's trees hold entries for ``share`` of its vectors
    together: more finds more of the true neighbours and takes longer.  Vectors that
    are null, all zero, or hold null or non-finite parts take no part, and only
    vectors of equal length are compared.  Of rows that share a vec_id, the one with the
    smallest vector counts.
    Returns query_id, rank (from 1), vec_id and score, the distance; equal distances
    go by vec_id, and fewer than ``k`` candidates give fewer rows.
    """
    part = F.col("embedding")
    finite = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = vectors.select(F.col("vec_id").cast("long"), part.cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    valid = valid.filter("vec_id is not null").filter(finite & F.exists(part, lambda x: x != 0))
    valid = valid.groupBy("vec_id").agg(F.min(F.struct("embedding", "asks")).alias("row")).select("vec_id", "row.*")
    valid = stored(valid.withColumn("length", F.size(part)), "vectors")
    total, asking = valid.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-total // block) or 1, -(-asking // block) or 1
    own = F.xxhash64("vec_id")
    index = valid.select("vec_id", "embedding", "length", F.pmod(own, F.lit(blocks)).cast("int").alias("block"), _copies(groups).alias("group"))
    queries = valid.filter("asks").select("vec_id", "embedding", "length", F.pmod(own, F.lit(groups)).cast("int").alias("group"), _copies(blocks).alias("block"))
    keys = ["length", "block", "group"]
    found = index.groupBy(keys).cogroup(queries.groupBy(keys)).applyInPandas(lambda a, b: _search(a, b, k, share), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = stored(found, "neighbours").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
