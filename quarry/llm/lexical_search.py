"""Rank documents for text queries by the weights of the terms that they share.

The documents stay where they are: each task indexes the postings of the queries' terms
in its own documents, in lists by falling impact.  A query reads its lists from the top,
looks each new document up in all lists, and notes every position that it has thereby
seen.  The best positions, up to which a list is seen without a gap, bound what unseen
documents can score; the search stops once that is strictly below the k-th score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import offsets, pack, portions, share, stored, terms_of, text_slices, unpack

# Query text in one broadcast, and postings indexed at a time.
PORTION_BYTES, POSTINGS = 4_000_000, 2_000_000
SCALE = 1_000_000_000


@dataclass
class Queries:
    """The distinct terms of some queries, numbered, and each query's terms."""

    numbers: dict[bytes, int]
    terms: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[bytes]) -> Queries:
        numbers: dict[bytes, int] = {}
        return cls(numbers, [np.array(sorted({numbers.setdefault(t, len(numbers)) for t in terms_of(text)}), np.int64) for text in texts])


@dataclass
class ImpactLists:
    """Postings by term, then document, and where each stands by falling impact."""

    starts: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    order: np.ndarray
    places: np.ndarray
    n_docs: int

    @classmethod
    def of(cls, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int) -> ImpactLists:
        by_doc = np.lexsort((doc, term))
        term, doc, impact = term[by_doc], doc[by_doc], impact[by_doc]
        order = np.lexsort((-impact, term))
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        return cls(np.searchsorted(term, np.arange(n_terms + 1)), doc, impact, order, places, n_docs)

    def best(self, terms: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, in no order, with all that belong to the first ``k``
        and score ``floor`` at least.  Scores are of all ``terms``."""
        lists = [(a, b) for a, b in zip(self.starts[terms].tolist(), self.starts[terms + 1].tolist()) if b > a]
        seen = [np.zeros(b - a, bool) for a, b in lists]
        total, known, depth, reach = np.zeros(self.n_docs, np.int64), np.zeros(self.n_docs, bool), 0, 2 * k
        while lists:
            read = np.concatenate([self.docs[self.order[a + depth : min(a + reach, b)]] for a, b in lists])
            new = np.unique(read[~known[read]])
            known[new], bound = True, 0
            for (a, b), marks in zip(lists, seen):
                at = a + np.minimum(np.searchsorted(self.docs[a:b], new), b - a - 1)
                held = self.docs[at] == new
                total[new[held]] += self.impacts[at[held]]
                marks[self.places[at[held]] - a] = True
                gap = int(marks.argmin())
                bound += 0 if marks[gap] else int(self.impacts[self.order[a + gap - 1]])
            least = int(np.partition(total, -k)[-k]) if known.sum() >= k else 0
            if not bound or bound < max(least, floor):
                break
            depth, reach = reach, 2 * reach
        found = np.flatnonzero(total >= max(1, floor))
        return found, total[found]


def _postings(held: Callable[[], Queries], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of the queries' terms, a packed row for each slice of documents,
    with the documents that hold each term."""
    for batch in batches:
        for part, texts in text_slices(batch):
            numbers = held().numbers
            words = [terms_of(text) for text in texts]
            sizes = np.array([len(own) for own in words], np.int64)
            codes = np.fromiter(map(numbers.get, chain.from_iterable(words), repeat(-1)), np.int64, int(sizes.sum()))
            doc = np.repeat(np.arange(len(texts)), sizes)
            keys, counts = np.unique((doc * len(numbers) + codes)[codes >= 0], return_counts=True)
            doc, term = np.divmod(keys, max(len(numbers), 1))
            holding, n = np.unique(term, return_counts=True)
            spread = pa.StructArray.from_arrays([pa.array(holding), pa.array(n)], names=["term", "docs"])
            spread = pa.ListArray.from_arrays(pa.array([0, len(holding)], pa.int32()), spread)
            ranked = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)[doc]
            doc, term, counts = doc[ranked], term[ranked], counts[ranked]
            packed = pack(doc=pa.array(doc, pa.int32()), term=pa.array(term, pa.int32()), count=pa.array(counts, pa.int32()))
            rows = pack(doc_id=pc.fill_null(part.column("doc_id"), 0), size=pa.array(sizes))
            columns = [pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]), spread, pa.array([rows]), pa.array([packed])]
            yield pa.RecordBatch.from_arrays(columns, names=["n_docs", "n_terms", "spread", "docs", "postings"])


SHARDS = "n_docs long, n_terms long, spread array<struct<term: long, docs: long>>, docs binary, postings binary"


@dataclass
class Weights:
    """What scores need to know about all documents."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The score that ``count`` occurrences of a term give a text of ``size`` terms."""
        length = 50 + 50 * size * self.n_docs // self.n_terms
        return self.weights[term] * (SCALE * count // (1000 * count + 20 * length))


def _ranked(held: Callable[[], tuple[Queries, Weights]], k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for every query."""
    queries, weights = held()
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]

    def search(parts: list[tuple[pa.Table, pa.Table]]) -> None:
        ids = np.concatenate([docs.column("doc_id").to_numpy() for docs, _ in parts])
        sizes = np.concatenate([docs.column("size").to_numpy() for docs, _ in parts])
        starts = offsets(np.array([len(docs) for docs, _ in parts]))
        doc = np.concatenate([own.column("doc").to_numpy() + a for (_, own), a in zip(parts, starts)])
        term, count = (np.concatenate([own.column(c).to_numpy() for _, own in parts]).astype(np.int64) for c in ("term", "count"))
        lists = ImpactLists.of(term, doc, weights.impacts(term, count, sizes[doc]), len(queries.numbers), len(ids))
        for q, terms in enumerate(queries.terms):
            old, scores = best[q]
            found, new = lists.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
            own, scores = np.append(old, ids[found]), np.append(scores, new)
            first = np.lexsort((own, -scores))[:k]
            best[q] = own[first], scores[first]

    parts, size = [], 0
    for batch in batches:
        for docs, postings in zip(batch.column("docs"), batch.column("postings")):
            parts.append((unpack(docs.as_py()), unpack(postings.as_py())))
            size += len(parts[-1][1])
            if size >= POSTINGS:
                search(parts)
                parts, size = [], 0
    if size:
        search(parts)
    number = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
    ids, scores = (np.concatenate([np.zeros(0, np.int64), *own]) for own in zip(*best))
    yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(scores)], names=["number", "doc_id", "score"])


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, portion: int = PORTION_BYTES) -> DataFrame:
    """The ``k`` best documents for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Terms are runs of digits,
    ASCII letters and characters beyond ASCII, with A to Z lower-cased.  A document's score
    adds up, over the query's distinct terms, the term's weight, which falls with the number
    of documents holding it, times a share that grows with its occurrences and falls with
    the document's length; all in whole numbers.

    Returns item_id, rank (from 1), doc_id and score: scores above 0, equal ones by doc_id;
    all documents, if fewer than ``k``.  Every row of ``queries`` is a query of its own, and
    every row of ``docs`` a document; those without a doc_id count, but are not ranked.  Null
    and empty texts have no terms.  Queries too large for one broadcast go in portions, each
    with its own pass over the documents.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows, results = docs.select(F.col("doc_id").cast("long"), text), []
    for own in portions(queries.select("item_id", text), portion):
        asked = Queries.of([t for _, t in own])
        terms = share(spark, asked)
        shards = stored(rows.mapInArrow(lambda batches, terms=terms: _postings(terms, batches), SHARDS), "postings")
        n_docs, n_terms = shards.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        spread = shards.select(F.inline("spread")).groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
        weights = np.zeros(len(asked.numbers), np.int64)
        weights[spread["term"]] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * spread["docs"].to_numpy(float) + 1)))
        held = share(spark, (asked, Weights(n_docs, n_terms, weights)))
        found = shards.select("docs", "postings").mapInArrow(lambda batches, held=held: _ranked(held, k, batches), "number long, doc_id long, score long")
        order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
        ranked = stored(found, "ranked").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ids = spark.createDataFrame(list(enumerate(i for i, _ in own)), f"number long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        results.append(ranked.join(ids, "number").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return queries.select("item_id").limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, results)

