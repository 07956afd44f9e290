"""Score documents by a small network over random-indexing word vectors.

Every word has a fixed sparse random index vector.  A word's own vector is the sum
of the index vectors of its neighbours over the whole corpus.  A document is the
mean and the spread of its words' vectors, which a two-layer network turns into a
probability whose temperature is fitted on documents it was not trained on.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import offsets, share, text_slices

BUCKETS, DIMENSIONS, REACH = 8192, 32, 2
REMEMBERED = 300_000
# Runs of letters or digits, and every other visible character by itself.
TOKEN = re.compile(r"\w+|[^\w\s]")


class WordBuckets(dict):
    """The bucket of a word, from 1; bucket 0 stands for no word."""

    def __missing__(self, word: str) -> int:
        bucket = self[word] = 1 + zlib.crc32(word.encode()) % (BUCKETS - 1)
        return bucket

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of all words in order, and how many words each text has."""
        if len(self) > REMEMBERED:
            self.clear()
        words = [TOKEN.findall(text) for text in texts]
        counts = np.array([len(own) for own in words], np.int64)
        return np.fromiter((self[w] for own in words for w in own), np.int64, int(counts.sum())), counts


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For every bucket the dimension that holds 1 and the one that holds -1."""
    random = np.random.default_rng(11)
    plus = random.integers(0, DIMENSIONS, BUCKETS)
    return plus, (plus + random.integers(1, DIMENSIONS, BUCKETS)) % DIMENSIONS


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all word buckets from every text of ``docs``, of length 1.

    The sums have a fixed size, whatever the size of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plus, minus = index_vectors()
        total, known = np.zeros(BUCKETS * DIMENSIONS, np.int64), WordBuckets()
        for batch in batches:
            for _, texts in text_slices(batch):
                words, counts = known.read(texts)
                doc = np.repeat(np.arange(len(texts)), counts)
                for step in range(1, REACH + 1):
                    near = doc[step:] == doc[:-step]
                    a, b = words[:-step][near], words[step:][near]
                    for word, other in ((a, b), (b, a)):
                        total += np.bincount(word * DIMENSIONS + plus[other], minlength=len(total))
                        total -= np.bincount(word * DIMENSIONS + minus[other], minlength=len(total))
        grid = total.reshape(BUCKETS, DIMENSIONS)
        seen = np.flatnonzero(grid.any(axis=1))
        if len(seen):
            yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(grid[seen, i]) for i in range(DIMENSIONS))], names=names)

    names = ["bucket", *(f"v{i}" for i in range(DIMENSIONS))]
    sums = docs.select("text").mapInArrow(run, ", ".join(f"{n} long" for n in names)).groupBy("bucket").agg(*(F.sum(n) for n in names[1:]))
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for row in sums.collect():
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(words: np.ndarray, counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean and the standard deviation of each text's word vectors; zeros without words."""
    out = np.zeros((len(counts), 2 * vectors.shape[1]), np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        own, starts, size = vectors[words], offsets(counts)[:-1][full], counts[full, None]
        mean = np.add.reduceat(own, starts) / size
        out[full] = np.concatenate([mean, np.sqrt(np.maximum(np.add.reduceat(own * own, starts) / size - mean**2, 0))], axis=1)
    return out


@dataclass
class QualityNetwork:
    """Two layers over standardised features, and the temperature of the result."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    temperature: float = 1.0

    def probability(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh((features - self.centre) / self.scale @ self.inner + self.inner_bias)
        return 1 / (1 + np.exp(-np.clip((hidden @ self.outer + self.outer_bias) / self.temperature, -30, 30)))


def train(features: np.ndarray, target: np.ndarray, hidden: int = 16, passes: int = 60, batch: int = 128, rate: float = 0.01, decay: float = 1e-4) -> QualityNetwork:
    """Fit the network with Adam on four fifths of the examples and its temperature
    on the rest.  Without examples every document has an even chance."""
    random = np.random.default_rng(5)
    size = features.shape[1]
    spread = features.std(axis=0) + 1e-3 if len(features) else np.ones(size)
    centre = features.mean(axis=0) if len(features) else np.zeros(size)
    net = QualityNetwork(centre, spread, random.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1))
    order = random.permutation(len(target))
    held, order = order[: len(order) // 5], order[len(order) // 5 :]
    weights = [net.inner, net.inner_bias, net.outer, net.outer_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        random.shuffle(order)
        for at in range(0, len(order), batch):
            rows, step = order[at : at + batch], step + 1
            x = (features[rows] - centre) / spread
            h = np.tanh(x @ net.inner + net.inner_bias)
            error = (1 / (1 + np.exp(-np.clip(h @ net.outer + net.outer_bias, -30, 30))) - target[rows]) / len(rows)
            back = error[:, None] * net.outer * (1 - h**2)
            for w, g, m, v in zip(weights, (x.T @ back, back.sum(axis=0), h.T @ error, error.sum(keepdims=True)), first, second):
                g = g + decay * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        loss = {}
        for net.temperature in np.geomspace(0.25, 8, 41).tolist():
            chance = np.clip(net.probability(features[held]), 1e-9, 1 - 1e-9)
            loss[net.temperature] = -np.where(target[held] == 1, np.log(chance), np.log(1 - chance)).mean()
        net.temperature = min(loss, key=loss.get)
    return net


def score_documents(docs: DataFrame, labelled: DataFrame, training_rows: int = 20_000, whole_rows: bool = False) -> DataFrame:
    """The probability that a document has label 1.

    ``labelled`` has doc_id and label (0 or 1); only the texts of these documents
    train the network, at most ``training_rows`` of them, picked by a hash.  Word
    vectors come from all of ``docs``.  One row per document: doc_id, score,
    predicted (1 from 0.5 up), and with ``whole_rows`` the row itself as ``document``.
    A null text counts as an empty one and gets a score too.
    """
    spark = docs.sparkSession
    vectors = word_vectors(docs)
    shared = share(spark, vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordBuckets()
        for batch in batches:
            for part, texts in text_slices(batch):
                pooled = pool(*known.read(texts), shared())
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(list(pooled), pa.list_(pa.float32()))], names=["label", "features"])

    labels = labelled.filter("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    examples = docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "text").mapInArrow(features, "label int, features array<float>").toPandas()
    x = np.stack(examples["features"].tolist()).astype(float) if len(examples) else np.zeros((0, 2 * DIMENSIONS))
    model = share(spark, (vectors, train(x, examples["label"].to_numpy(float))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vectors, net), known = model(), WordBuckets()
        for batch in batches:
            for part, texts in text_slices(batch):
                score = net.probability(pool(*known.read(texts), vectors))
                kept = [part.column(c) for c in shown]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=[*shown, "score", "predicted"])

    shown = ["doc_id", *["document"] * whole_rows]
    rows = docs.select("doc_id", *[F.struct("*").alias("document")] * whole_rows, "text")
    return rows.mapInArrow(run, rows.select(*shown, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema)


def keep_good(docs: DataFrame, labelled: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, unchanged."""
    return score_documents(docs, labelled, whole_rows=True, **options).filter(F.col("score") >= least).select("document.*")
