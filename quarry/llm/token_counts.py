"""Count the tokens of every document without making their ids.

Documents are cut into pre-tokens.  The counts of pre-tokens that are tokens by
themselves are known beforehand; all others travel once per batch of documents,
with the documents they occur in, to the task that owns them.  There each
distinct pre-token is given to the tokenizer once, and its number of pieces is
added up per document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.pretokens import PieceTable, code_point_classes, split
from quarry.llm.texts import offsets, pack, share, text_slices, unpack

# Distinct pre-tokens whose counts a task remembers; more of them only cost time.
REMEMBERED = 500_000
# Text to a bucket of pre-tokens, and the least number of buckets.
BUCKET_BYTES, LEAST_BUCKETS = 64_000_000, 128


def _known_counts(tokenizer) -> dict[str, int]:
    """Vocabulary entries that are texts by themselves, and their counts."""
    entries = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in dict.fromkeys(entries) if t and "�" not in t]
    return {t: len(e.ids) for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False))}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The token count of every whole text under a byte-level BPE tokenizer.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library with the
    GPT-2 split pattern.  One row per row of ``docs``: doc_id, n_bytes (UTF-8),
    n_tokens, over_limit (more than ``limit`` tokens).  A null text counts as an
    empty one.  Strings of special tokens inside a text count as the library has
    it by default.  Distinct pre-tokens are dealt into one bucket for every
    ``bucket_bytes`` of text, but into 128 at least, so that what one task counts does not
    grow with the corpus.  ``docs`` should be a stored table, so that a repeated task
    sees its rows in the same order.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    buckets = max(LEAST_BUCKETS, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bucket_bytes)
    tokenizer = Tokenizer.from_str(model)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    shared = share(spark, (model, special, _known_counts(tokenizer), code_point_classes()))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model, special, known, classes = shared()
        library = Tokenizer.from_str(model)
        for batch in batches:
            if not batch.num_rows:
                continue
            table, names, keys, sizes, sums, done = PieceTable(), [], [], [], np.zeros(batch.num_rows, np.int64), 0
            for _, texts in text_slices(batch):
                sizes += [len(t.encode()) for t in texts]
                for i, text in enumerate(texts):
                    if any(s in text for s in special):
                        sums[done + i], texts[i] = len(library.encode(text, add_special_tokens=False).ids), ""
                pieces = split(texts, classes)
                numbers, new = table.numbers(pieces)
                names += new
                keys.append(numbers << 32 | np.repeat(np.arange(done, done + len(texts)), pieces.counts))
                done += len(texts)
            keys, times = _runs(np.sort(np.concatenate(keys)))
            number, doc = keys >> 32, keys & 0xFFFFFFFF
            count = np.array([known.get(n, 0) for n in names], np.int64)
            sums += np.bincount(doc, count[number] * times, batch.num_rows).astype(np.int64)
            base = batch.column("row")[0].as_py()
            rows = [(base % buckets, base, True, pack(doc_id=batch.column("doc_id"), n_bytes=sizes, n_tokens=sums))]
            bucket = np.fromiter(table, np.int64, len(table)) % buckets
            rare = count[number] == 0
            number, doc, times = number[rare], doc[rare], times[rare]
            order = np.argsort(bucket[number], kind="stable")
            number, doc, times = number[order], doc[order], times[order]
            edges = np.searchsorted(bucket[number], np.arange(buckets + 1)).tolist()
            for b, (lo, hi) in enumerate(zip(edges, edges[1:])):
                if hi > lo:
                    own, each = _runs(number[lo:hi])
                    docs_of = pa.ListArray.from_arrays(pa.array(offsets(each), pa.int32()), pa.array(doc[lo:hi], pa.int32()))
                    times_of = pa.ListArray.from_arrays(pa.array(offsets(each), pa.int32()), pa.array(times[lo:hi], pa.int32()))
                    rows.append((b, base, False, pack(piece=[names[i] for i in own.tolist()], doc=docs_of, times=times_of)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "base", "whole", "block"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library, counts = Tokenizer.from_str(shared()[0]), {}
        for batch in batches:
            for row in batch.to_pylist():
                block = unpack(row["block"])
                if row["whole"]:
                    at = np.arange(block.num_rows)
                    columns = [block.column(c).combine_chunks() for c in ("doc_id", "n_bytes", "n_tokens")]
                else:
                    pieces = block.column("piece").to_pylist()
                    new = [p for p in pieces if p not in counts]
                    if len(counts) > REMEMBERED:
                        counts, new = {}, pieces
                    counts.update(zip(new, (len(e.ids) for e in library.encode_batch(new, add_special_tokens=False))))
                    each = np.array([counts[p] for p in pieces], np.int64)
                    doc, times = (block.column(c).combine_chunks() for c in ("doc", "times"))
                    weight = np.repeat(each, np.diff(doc.offsets.to_numpy())) * times.values.to_numpy()
                    total = np.bincount(doc.values.to_numpy(), weight).astype(np.int64)
                    at = np.flatnonzero(total)
                    columns = [pa.nulls(len(at), pa.int64()), pa.nulls(len(at), pa.int64()), pa.array(total[at])]
                yield pa.RecordBatch.from_arrays([pa.array(row["base"] + at), *columns], names=["row", "doc_id", "n_bytes", "n_tokens"])

    return (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
        .mapInArrow(frequencies, "bucket long, base long, whole boolean, block binary")
        .repartition("bucket")
        .mapInArrow(sums, "row long, doc_id long, n_bytes long, n_tokens long")
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and how often each occurs."""
    first = np.flatnonzero(np.diff(values, prepend=values[0] - 1 if len(values) else 0))
    return values[first], np.diff(np.append(first, len(values)))
