"""Pack documents into training sequences that never cross a document.

A document's token count is written in binary: it is cut into pieces of the
largest sequence length and then into one piece per set bit.  Pieces of equal
length form a bucket; each is a sequence of its own without padding, and a batch
takes sequences from one bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_pairs import BytePairMerger, read_tokenizer_ranks
from quarry.llm.pretokens import CachedEncoder, code_point_classes
from quarry.llm.texts import offsets, ranges, share, text_slices

END_ID = 1


def binary_lengths(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The piece lengths of all documents in order, longest first, and how many each has."""
    bits = 2 ** np.arange(longest.bit_length() - 2, -1, -1)
    each = np.concatenate([(sizes // longest)[:, None], (sizes[:, None] & bits) > 0], axis=1).astype(np.int64)
    return np.repeat(np.tile(np.append(longest, bits), len(sizes)), each.ravel()), each.sum(axis=1)


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 2048, with_ids: bool = True) -> DataFrame:
    """Cut every document into sequences of power-of-two lengths up to ``longest``.

    ``tokenizer_path`` names a byte-level BPE ``.json`` file of the tokenizers
    library.  A document is its token ids, then the end id 1; a null text is an
    empty one, so it gives one sequence with the end alone.  One row per piece:
    doc_id, start, length, ids_crc32 (of the little-endian unsigned 32-bit ids),
    doc_tokens, sequence_id, offset (always 0: a piece is a whole sequence), and
    with ``with_ids`` the ids themselves.  Buckets are the values of ``length``.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    ranks, special = read_tokenizer_ranks(tokenizer_path)
    encoder = share(docs.sparkSession, CachedEncoder(BytePairMerger(ranks), code_point_classes(), special=special))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                flat, counts = encoder().encode(texts)
                sizes = counts + 1
                ids = np.full(int(sizes.sum()), END_ID, np.uint32)
                ids[ranges(offsets(sizes)[:-1], counts)] = flat
                lengths, pieces = binary_lengths(sizes, longest)
                ends, doc = offsets(lengths), np.repeat(np.arange(len(texts)), pieces)
                raw, cuts = memoryview(ids.tobytes()), (ends * 4).tolist()
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(doc)),
                    "start": pa.array(ends[:-1] - offsets(sizes)[doc]),
                    "length": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                    "doc_tokens": pa.array(sizes[doc]),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    first = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return pieces.select(*first, F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), *["ids"] * with_ids)
