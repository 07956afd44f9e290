"""Byte-level byte-pair encoding of documents to token ids, and back.

Pre-tokens come from :mod:`quarry.llm.pretokens`.  Those of equal length are
merged together in arrays, each new pre-token once; ids decode by the token
counts kept per text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.pretokens import CachedEncoder, code_point_classes
from quarry.llm.texts import offsets, ranges, share, text_slices

NO_MERGE = 1 << 40
LONG_PIECE = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_tokenizer_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks of a byte-level BPE ``.json`` file whose ids follow its merges, and
    the ids of its special tokens, which stand for themselves inside a text."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    # Printable bytes stand for themselves, the others for 256, 257, ... in order.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    raw = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    return {bytes(raw[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}, special


def learn_ranks(ranks: dict[bytes, int], words: dict[bytes, int], size: int) -> tuple[dict[bytes, int], np.ndarray]:
    """``ranks`` and further tokens, up to ``size``, and how often each token then occurs.

    Each new token joins the two neighbours that are found together most often inside
    ``words``, which come with their counts."""
    token, lengths = BytePairMerger(ranks)([w.decode() for w in words])
    times = np.repeat(np.fromiter(words.values(), float, len(words)), lengths)
    names, ends = sorted(ranks, key=ranks.__getitem__), np.cumsum(lengths)
    # The places of the tokens to the left and right, and the pair that starts at each token (-1: none).
    left, right = np.arange(-1, len(token) - 1), np.arange(1, len(token) + 1)
    pair = token * size + np.append(token[1:], 0)[: len(token)]
    pair[ends - 1] = left[ends - lengths] = -1
    total = np.bincount(pair[pair >= 0], times[pair >= 0], size * size)
    while len(names) < size and total.max() > 0.5:
        first, second = divmod(int(total.argmax()), size)
        at = np.flatnonzero(pair == first * size + second)
        if first == second:  # of a run of equal tokens, every second one starts a pair
            number = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.append(False, right[at[:-1]] == at[1:]), 0, number))
            at = at[(number - run) % 2 == 0]
        gone, before = right[at], left[at]
        before = before[before >= 0]
        touched = np.unique(np.concatenate([before, at, gone]))
        old, goes_on = pair[touched], pair[gone] >= 0
        np.subtract.at(total, old[old >= 0], times[touched[old >= 0]])
        token[at], right[at] = len(names), right[gone]
        left[right[gone[goes_on]]] = at[goes_on]
        pair[at] = np.where(goes_on, 0, -1)
        token[gone] = pair[gone] = -1
        changed = np.concatenate([before[token[before] >= 0], at[goes_on]])
        pair[changed] = token[changed] * size + token[right[changed]]
        new = pair[touched]
        np.add.at(total, new[new >= 0], times[touched[new >= 0]])
        names.append(names[first] + names[second])
    return {name: i for i, name in enumerate(names)}, np.bincount(token[token >= 0], times[token >= 0], size)


class BytePairMerger:
    """Merges the bytes of pre-tokens: always the pair of lowest rank, the leftmost first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        self.of_bytes = self._look_up(self.of_byte[:, None], self.of_byte[None, :]).ravel()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], NO_MERGE)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, flat, and the count of each."""
        raw = [p.encode() for p in pieces]
        whole = np.array([self.ranks.get(r, -1) for r in raw], np.int64)
        sizes = np.array([len(r) for r in raw], np.int64)
        lengths = np.ones(len(raw), np.int64)
        found = [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
        for size in np.unique(sizes[whole < 0]).tolist():
            rows = np.flatnonzero((whole < 0) & (sizes == size))
            if size > LONG_PIECE:
                found += [(np.array([i]), self._merge_long(raw[i])[None]) for i in rows.tolist()]
            else:
                found += self._merge_equal(rows, np.frombuffer(b"".join([raw[i] for i in rows.tolist()]), np.uint8).reshape(-1, size))
        for rows, ids in found:
            lengths[rows] = ids.shape[1]
        begin, flat = offsets(lengths), np.zeros(int(lengths.sum()), np.int64)
        for rows, ids in found:
            flat[begin[rows][:, None] + np.arange(ids.shape[1])] = ids
        return flat, lengths

    def _merge_equal(self, rows: np.ndarray, raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge pieces of equal length: each step takes one pair in every row."""
        ids = self.of_byte[raw]
        ranks = self.of_bytes.take(raw[:, :-1].astype(np.int64) * 256 + raw[:, 1:])
        while ids.shape[1] > 1:
            best = ranks.min(axis=1)
            open_ = best < NO_MERGE
            if not open_.all():
                yield rows[~open_], ids[~open_]
                rows, ids, ranks, best = rows[open_], ids[open_], ranks[open_], best[open_]
            if not len(rows):
                return
            every, at, width = np.arange(len(rows)), ranks.argmin(axis=1), ids.shape[1]
            keep = np.ones(ids.shape, bool)
            keep[every, at + 1] = False
            ids[every, at] = best
            ids = ids[keep].reshape(-1, width - 1)
            ranks = ranks[keep[:, 1:]].reshape(-1, width - 2)
            for place in (at - 1, at):
                valid = np.flatnonzero((place >= 0) & (place < width - 2))
                p = place[valid]
                ranks[valid, p] = self._look_up(ids[valid, p], ids[valid, p + 1])
        yield rows, ids

    def _merge_long(self, raw: bytes) -> np.ndarray:
        """Merge one long piece with a heap of its pairs."""
        ids = self.of_byte[np.frombuffer(raw, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        size, pairs = self.size, self.pairs

        def pair(i: int) -> tuple[int, int, int, int] | None:
            j = after[i]
            rank = pairs.get(ids[i] * size + ids[j]) if j < len(ids) else None
            return None if rank is None else (rank, i, ids[i], ids[j])

        heap = [p for i in range(len(ids)) if (p := pair(i))]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i] if ids[i] == left else len(ids)
            if j >= len(ids) or ids[j] != right:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (p := pair(k)):
                    heapq.heappush(heap, p)
        return np.array([i for i in ids if i >= 0])


class Vocabulary:
    """The bytes of every token id, for decoding."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = {rank: token for token, rank in ranks.items()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(t) for t in ordered], np.int64)
        self.begin = offsets(self.lengths)
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each text, given all ids and how many each text has."""
        lengths = self.lengths.take(ids)
        raw = self.bytes.take(ranges(self.begin.take(ids), lengths)).tobytes()
        ends = offsets(lengths)[offsets(counts)].tolist()
        return [raw[a:b] for a, b in zip(ends, ends[1:])]


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an array of int; a null text has none."""
    encoder = share(docs.sparkSession, _encoder(read_ranks(rank_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text):
                flat, counts = encoder().encode(texts)
                column = pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), pa.array(flat.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, ids])

    return docs.drop(ids).mapInArrow(run, docs.drop(ids).withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode_documents(docs: DataFrame, rank_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the array ``ids`` stands for; null ids give empty bytes."""
    vocabulary = share(docs.sparkSession, Vocabulary(read_ranks(rank_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r or [] for r in batch.column(ids).to_pylist()]
            counts = np.array([len(r) for r in rows], np.int64)
            flat = np.fromiter((i for r in rows for i in r), np.int64, int(counts.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vocabulary().decode(flat, counts), pa.binary())], names=[*batch.schema.names, decoded])

    return docs.drop(decoded).mapInArrow(run, docs.drop(decoded).withColumn(decoded, F.lit(None).cast("binary")).schema)


def round_trip_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both.

    One row per document: doc_id, n_tokens, the SHA-256 of the ids in decimal
    with one space between, and the SHA-256 of the decoded bytes.  A null text
    counts as an empty one; repeated rows each give a row.
    """
    ranks = read_ranks(rank_path)
    tools = share(docs.sparkSession, (_encoder(ranks), Vocabulary(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, vocabulary = tools()
        decimal = [str(i) for i in range(len(vocabulary.lengths))]
        for batch in batches:
            for part, texts in text_slices(batch):
                ids, counts = encoder.encode(texts)
                ends, numbers = offsets(counts).tolist(), [decimal[i] for i in ids.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(counts),
                        pa.array([hashlib.sha256(" ".join(numbers[a:b]).encode()).hexdigest() for a, b in zip(ends, ends[1:])]),
                        pa.array([hashlib.sha256(raw).hexdigest() for raw in vocabulary.decode(ids, counts)]),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encoder(ranks: dict[bytes, int]) -> CachedEncoder:
    return CachedEncoder(BytePairMerger(ranks), code_point_classes())
