"""Score documents by their probability under a language model of the corpus.

A text is its words in lower case and then one end.  Word frequencies with add-one
smoothing give a baseline.  The model proper divides the words into subwords, which it
learns from the corpus, and predicts every one of them, and the end, by self-attention
over the subwords before it.
Counts and attention weights come from the whole training part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from copy import deepcopy
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.attention import Adam, AttentionModel, frequency_places
from quarry.llm.byte_pairs import BytePairMerger, learn_ranks, read_ranks
from quarry.llm.texts import offsets, ranges, share, stored, text_slices

LOWER = bytes(range(256)).lower()
END_WORD = b" "  # no word has a space, so this stands for the end of a text
CHUNK = 512
REMEMBERED = 600_000
TASK_RATE, TASK_BATCH = 0.003, 128
# Subwords are the first entries of a given vocabulary (all bytes and the most general
# merges) and the merges that shorten the corpus most, going by its most frequent words.
SUBWORDS, GIVEN_SUBWORDS, SPELLING_WORDS = 1023, 300, 200_000


def words_of(text: str) -> list[bytes]:
    """Runs of other characters than ASCII white space, with A-Z in lower case."""
    return text.encode().translate(LOWER).split()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word, and the end, occurs in all texts: word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter({END_WORD: batch.num_rows} if batch.num_rows else {})
            for _, texts in text_slices(batch):
                for text in texts:
                    found.update(words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordTable(dict):
    """Numbers for words, each looked up once: its subwords, and ``times``, its count
    (-1: not common)."""

    def __init__(self, merger: BytePairMerger, common: dict[bytes, int]) -> None:
        super().__init__()
        self.merger, self.common = merger, common
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.subwords, self.sizes, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def numbers(self, texts: list[list[bytes]]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self._forget()
        found = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64)
        if self.new:
            ids, sizes = self.merger([" " + w.decode() for w in self.new])
            more = ids, sizes, np.array([self.common.get(w, -1) for w in self.new], np.int64)
            self.subwords, self.sizes, self.times = (np.concatenate(c).astype(np.int64) for c in zip((self.subwords, self.sizes, self.times), more))
            self.starts, self.new = offsets(self.sizes)[:-1], []
        return found

    def spell(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' numbers; all subwords of each text between two ends; and how many
        of these each text has."""
        words, numbers = np.array([len(w) for w in texts], np.int64), self.numbers(texts)
        sizes = self.sizes[numbers]
        begin = offsets(sizes)
        ids = np.full(begin[-1] + 2 * len(texts), SUBWORDS, np.int64)
        if len(numbers):
            ids[ranges(begin[:-1] + np.repeat(2 * np.arange(len(texts)) + 1, words), sizes)] = self.subwords[ranges(self.starts[numbers], sizes)]
        return numbers, ids, np.diff(begin[offsets(words)]) + 2


def _frequent(counts: DataFrame, limit: int) -> Column:
    """Which words occur so often that at most ``limit`` words do, from how many words have each count."""
    above = Window.orderBy(F.desc("n"))
    least = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("words", F.sum("words").over(above)).filter(F.col("words") <= limit).agg(F.min("n")).first()[0]
    return F.lit(False) if least is None else F.col("n") >= least


def _spell(docs: DataFrame, shared: Callable[[], tuple[WordTable, int]]) -> DataFrame:
    """Each text's subwords between two ends, as 16-bit numbers, and its part of the word
    baseline; words whose count the table does not have are listed as rare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ends = shared()
        for batch in batches:
            for part, texts in text_slices(batch):
                words = [words_of(t) for t in texts]
                numbers, ids, lengths = table.spell(words)
                sizes = np.array([len(w) for w in words], np.int64)
                times = table.times[numbers]
                seen = np.full(len(numbers) + len(texts), ends, np.int64)
                seen[np.arange(len(numbers)) + np.repeat(np.arange(len(texts)), sizes)] = times
                first = offsets(sizes + 1)[:-1]
                rare = np.flatnonzero(times < 0)
                spelled = list(chain.from_iterable(words))
                columns = {
                    "row": part.column("row"),
                    "doc_id": part.column("doc_id"),
                    "learns": part.column("learns"),
                    "n_tokens": pa.array(sizes + 1),
                    "known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), first)),
                    "base": pa.array(np.add.reduceat(np.log10(np.maximum(seen, 0) + 1), first)),
                    "ids": pa.array([own.tobytes() for own in np.split(ids.astype(np.uint16), np.cumsum(lengths)[:-1])], pa.binary()),
                    "rare": pa.ListArray.from_arrays(np.searchsorted(rare, offsets(sizes)).astype(np.int32), pa.array([spelled[i] for i in rare.tolist()], pa.binary())),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, "row long, doc_id long, learns boolean, n_tokens long, known long, base double, ids binary, rare array<binary>")


def _subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of spelled texts: the rows, their subwords, and how many each has."""
    for batch in batches:
        for part, texts in text_slices(batch, "ids"):
            yield part, np.frombuffer(b"".join(texts), np.uint16).astype(np.int64), np.array([len(t) // 2 for t in texts], np.int64)


def _examples(spelled: DataFrame, chunks: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``chunks`` runs of up to 512 subwords, picked by hash, and their lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, sizes in _subwords(batches):
            pieces = [part[i : i + CHUNK].tolist() for part in np.split(ids, np.cumsum(sizes)[:-1]) for i in range(0, len(part), CHUNK)]
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.list_(pa.int64()))], names=["ids"])

    rows = spelled.select("ids").mapInArrow(run, "ids array<long>").orderBy(F.xxhash64("ids"), "ids").limit(chunks).collect()
    return np.array([i for r in rows for i in r["ids"]], np.int64), np.array([len(r["ids"]) for r in rows], np.int64)


def _train_on_all(spelled: DataFrame, shared: Callable[[], AttentionModel]) -> np.ndarray:
    """The weights of the shared model after training on every text: each task trains
    a copy on its own texts, and the copies count by their number of subwords."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, learnt = deepcopy(shared()), 0
        adam = Adam(model.weights)
        for _, ids, sizes in _subwords(batches):
            model.fit(ids, sizes, adam, passes=1, batch=TASK_BATCH, rate=TASK_RATE, last_rate=TASK_RATE)
            learnt += len(ids)
        if learnt:
            yield pa.RecordBatch.from_arrays([pa.array([learnt]), pa.array([model.flat_weights()])], names=["subwords", "weights"])

    copies = stored(spelled.select("ids").mapInArrow(run, "subwords long, weights array<float>"), "weights")
    # Added up by place on the executors; the driver gets one set of weights.
    mean = copies.select("subwords", F.posexplode("weights").alias("place", "weight")).groupBy("place").agg(F.sum(F.col("subwords") * F.col("weight").cast("double")) / F.sum("subwords"))
    weights = shared().flat_weights()
    for place, weight in mean.collect():
        weights[place] = weight
    return weights


def score_documents(docs: DataFrame, learns: Column, rank_path: str, common_words: int = 200_000, training_chunks: int = 2000) -> DataFrame:
    """The log10 probability of every whole text under both models.

    ``learns`` tells which rows of ``docs`` (doc_id, text) the models learn from.
    ``rank_path`` names a byte-level BPE rank file, whose first entries begin the subwords.  Counts and attention weights are
    learnt from all of these rows; the weights start from a fit to ``training_chunks``
    runs of up to 512 subwords.  The counts of up to ``common_words`` words are sent to
    all tasks, the others are joined; this changes no result.  One row per row of ``docs``: doc_id, n_tokens (with the end),
    n_known (tokens that the training part has), train_tokens, base_score, score.  A
    null text has no words.  ``docs`` should be a stored table.
    """
    spark = docs.sparkSession
    ranks = {token: rank for token, rank in read_ranks(rank_path).items() if rank < SUBWORDS}
    counts = stored(count_words(docs.filter(learns)), "word-counts")
    total, distinct, texts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.max(F.when(F.col("word") == F.lit(END_WORD), F.col("n"))), F.lit(0))).first()
    is_common = _frequent(counts, common_words)
    common = {bytes(r["word"]): r["n"] for r in counts.filter(is_common | (F.col("word") == F.lit(END_WORD))).collect()}

    words = counts.filter(F.col("word") != F.lit(END_WORD))
    spelled = {b" " + bytes(r["word"]): r["n"] for r in words.filter(_frequent(counts, SPELLING_WORDS)).collect()}
    given = {token: rank for token, rank in read_ranks(rank_path).items() if rank < GIVEN_SUBWORDS}
    # At most one new subword for ten words: they are to be parts that words share.
    ranks, times = learn_ranks(given, spelled, min(SUBWORDS, GIVEN_SUBWORDS + len(spelled) // 10))
    table = WordTable(BytePairMerger(ranks), {w: n for w, n in common.items() if w != END_WORD})
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce(learns, F.lit(False)).alias("learns"), "text")
    texts_spelled = stored(_spell(rows, share(spark, (table, common.get(END_WORD, 0)))), "spelled")
    learning = texts_spelled.filter("learns")
    sample = learning.filter(F.pmod(F.xxhash64("ids"), F.lit(1_000_000)) < 1_000_000 * 2.0 * training_chunks / max(texts, 1))
    model = AttentionModel(SUBWORDS + 1, frequency_places(np.concatenate([times, np.zeros(SUBWORDS - len(times)), [texts]])))
    model.fit(*_examples(sample, training_chunks), Adam(model.weights))
    model.take_weights(_train_on_all(learning, share(spark, model)))
    model.tables()
    shared = share(spark, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, lengths in _subwords(batches):
            score = np.add.reduceat(shared().score(ids, lengths).astype(float), offsets(lengths - 1)[:-1])
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(score)], names=[*part.schema.names[:-1], "score"])

    scored = texts_spelled.select("row", "doc_id", "n_tokens", "known", "base", "ids").mapInArrow(run, "row long, doc_id long, n_tokens long, known long, base double, score double")
    # A word that the training part does not have adds log10(0 + 1), which is nothing.
    rare = texts_spelled.select("row", F.explode("rare").alias("word")).join(words.filter(~is_common), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("base"))
    sums = scored.unionByName(rare, allowMissingColumns=True).groupBy("row")
    scores = sums.agg(*(F.max(c).alias(c) for c in ("doc_id", "n_tokens", "score")), F.sum("known").alias("n_known"), F.sum("base").alias("base"))
    chance = F.col("base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), chance.alias("base_score"), "score")
