"""Helpers for tasks that read text columns in Arrow batches."""

from __future__ import annotations

import os
import pickle
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from quarry.session import checkpoint_dir

# Text taken at a time inside a task; a longer document is taken alone.
SLICE_BYTES = 2_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive slices of ``batch`` of about ``size`` bytes of text, each
    with its texts; a null text reads as an empty one."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            part = batch.slice(a, b - a)
            yield part, pc.fill_null(part.column(column), "").to_pylist()


# Lower-cases A to Z and turns every other ASCII byte but 0 to 9 and a to z into a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, lower-cased from A to Z: runs of digits, ASCII
    letters and characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def portions(rows: DataFrame, size: int) -> Iterator[list[tuple[Any, bytes]]]:
    """The rows (id, text in UTF-8) in lists of at most ``size`` bytes of text each; a
    longer text is alone.  Only one list at a time is held."""
    own, held = [], 0
    for key, text in rows.toLocalIterator():
        if own and held + len(text) > size:
            yield own
            own, held = [], 0
        own.append((key, bytes(text)))
        held += len(text)
    if own:
        yield own


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every run, one run after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts, and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack(**columns) -> bytes:
    """Columns as one compressed block of bytes, for a shuffle in large pieces."""
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(block: bytes) -> pa.Table:
    with pa.ipc.open_stream(block) as reader:
        return reader.read_all()


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast ``value``; tasks get it by calling what this returns.

    It is unpickled once in each Python worker and kept between tasks.  Its
    classes travel with it, so executors need not have this package."""
    box = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    def get() -> Any:
        if isinstance(box.value[0], bytes):
            box.value[0] = pickle.loads(box.value[0])
        return box.value[0]

    return get


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's checkpoint folder and
    read back, so that what follows neither recomputes it nor depends on executors."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/quarry-work/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
