"""Find passages of benchmark items in documents, and take them out.

The words of every item are cut into windows of ten; their hashes are broadcast, and
every window of a document is looked up.  A hit is then compared word for word.  A
benchmark too large for one broadcast is gone through in portions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.llm.texts import TERM_BYTES, offsets, portions, ranges, share, stored, terms_of, text_slices

WINDOW = 10
# Benchmark text in one broadcast; its windows take about 20 times as much.
PORTION_BYTES = 8_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPANS = "array<struct<first: long, last: long>>"


@dataclass
class ItemWindows:
    """The distinct windows of some items, by their number of words."""

    words: dict[bytes, int] = field(default_factory=dict)  # numbered from 1
    ids: list[str | None] = field(default_factory=list)
    # For each number of words: hashes in order, words, and the items of each window.
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]]) -> ItemWindows:
        made, places = cls(), {}
        for item, (key, text) in enumerate(items):
            made.ids.append(key)
            codes = np.array([made.words.setdefault(w, len(made.words) + 1) for w in terms_of(text)], np.int64)
            size = min(len(codes), WINDOW)
            for i in range(len(codes) - size + 1 if size else 0):
                places.setdefault(size, {}).setdefault(codes[i : i + size].tobytes(), set()).add(item)
        for size, found in places.items():
            codes = np.frombuffer(b"".join(found), np.int64).reshape(-1, size)
            hashes = _hashes(codes.ravel(), np.arange(len(codes)) * size, size)
            order = np.argsort(hashes, kind="stable")
            owners = [sorted(own) for own in found.values()]
            owners = [owners[i] for i in order]
            made.windows[size] = hashes[order], codes[order], offsets(np.array([len(own) for own in owners])), np.fromiter(chain.from_iterable(owners), np.int64)
        return made

    def hits(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Where windows stand in a run of word numbers (0: in no item): the number of
        words, the first places, and the items found, as (index of the place, item)."""
        known = offsets(codes > 0)
        for size, (hashes, windows, starts, owners) in self.windows.items():
            at = np.flatnonzero(known[size:] - known[:-size] == size)
            wanted = _hashes(codes, at, size)
            low, high = np.searchsorted(hashes, wanted), np.searchsorted(hashes, wanted, "right")
            # Different windows may share a hash, so each of them is compared.
            which, window = np.repeat(np.arange(len(at)), high - low), ranges(low, high - low)
            same = (codes[at[which][:, None] + np.arange(size)] == windows[window]).all(axis=1)
            at, window = at[which[same]], window[same]
            count = starts[window + 1] - starts[window]
            yield size, at, np.repeat(np.arange(len(at)), count), owners[ranges(starts[window], count)]


def _hashes(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(len(starts), np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29)) ^ codes[starts + i].astype(np.uint64)) * FACTOR
    return out


def _marks(held: Callable[[], ItemWindows], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what the items in ``held`` cover to the spans and items found before."""
    for batch in batches:
        for part, texts in text_slices(batch):
            words = [[*terms_of(text), b""] for text in texts]  # the empty word keeps texts apart
            starts = offsets(np.array([len(own) for own in words]))
            items = held()
            codes = np.fromiter(map(items.words.get, chain.from_iterable(words), repeat(0)), np.int64, int(starts[-1]))
            text = np.repeat(np.arange(len(texts)), np.diff(starts))
            steps = np.zeros(len(codes) + 1, np.int64)
            before = part.column("spans")
            owner = starts[np.repeat(np.arange(len(texts)), np.diff(before.offsets.to_numpy()))]
            np.add.at(steps, owner + before.flatten().field("first").to_numpy(), 1)
            np.add.at(steps, owner + before.flatten().field("last").to_numpy() + 1, -1)
            found = [set(own) for own in part.column("items").to_pylist()]
            for size, at, which, item in items.hits(codes):
                np.add.at(steps, at, 1)
                np.add.at(steps, at + size, -1)
                for t, i in np.unique(np.stack([text[at[which]], item]), axis=1).T.tolist():
                    found[t].add(items.ids[i])
            edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
            first, last = edges[::2], edges[1::2] - 1
            spans = pa.StructArray.from_arrays([pa.array(first - starts[text[first]]), pa.array(last - starts[text[first]])], names=["first", "last"])
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)), pa.int32()), spans)
            lists = pa.array([sorted(own - {None}) for own in found], pa.list_(pa.string()))
            columns = {"document": part.column("document"), "text": part.column("text"), "n_words": pa.array(np.diff(starts) - 1), "spans": spans, "items": lists}
            yield pa.RecordBatch.from_arrays([columns[name] for name in batch.schema.names], names=batch.schema.names)


def _marked(docs: DataFrame, benchmark: DataFrame, columns: list[str], portion: int) -> DataFrame:
    """document (a struct of ``columns``), text in UTF-8, n_words, spans and items."""
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.struct(*columns).alias("document"), text, F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    items = benchmark.select(F.col("item_id").cast("string"), text)
    for number, own in enumerate(portions(items, portion)):
        if number:
            rows = stored(rows, "marks")
        held = share(docs.sparkSession, ItemWindows.of(own))
        rows = rows.mapInArrow(lambda batches, held=held: _marks(held, batches), rows.schema)
    return rows


def find_passages(docs: DataFrame, benchmark: DataFrame, portion: int = PORTION_BYTES) -> DataFrame:
    """The words of every document that lie in a window of a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Words are runs of
    digits, ASCII letters and characters beyond ASCII, with A to Z lower-cased.  A window
    is ten words in a row, or all words of a shorter item.  Returns one row per row of
    ``docs``: doc_id; n_words; n_hit, the words inside an occurrence of a window; spans,
    their runs as first and last word, counted from 0; items, the items found, in the
    order of their ids as strings.  Null texts have no words.  An item without an id is
    looked for but not listed.  Without items nothing is hit.
    """
    marked = _marked(docs, benchmark, ["doc_id"], portion)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return marked.select("document.doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items")


def keep_clean(docs: DataFrame, benchmark: DataFrame, portion: int = PORTION_BYTES) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, unchanged."""
    return _marked(docs, benchmark, docs.columns, portion).filter(F.size("spans") == 0).select("document.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame, portion: int = PORTION_BYTES) -> DataFrame:
    """All rows of ``docs``, with every benchmark passage cut from the text.

    A cut goes from the start of its first word to the end of its last one; what stands
    around it stays.  Rows without a passage are unchanged."""
    marked = _marked(docs, benchmark, docs.columns, portion)
    cut = F.when(F.size("spans") > 0, _without(F.col("text"), F.col("spans"))).otherwise(F.col("document.text")).alias("text")
    return marked.select(*(cut if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, own in zip(texts, spans):
        inside = np.frombuffer(text.translate(TERM_BYTES), np.uint8) != 32
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        cuts = [(edges[2 * s["first"]], edges[2 * s["last"] + 1]) for s in own]
        starts, ends = [0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(text)]
        out.append(b"".join(text[a:b] for a, b in zip(starts, ends)).decode())
    return pd.Series(out, dtype=object)
