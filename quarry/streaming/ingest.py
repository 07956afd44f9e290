"""Append every distinct purchases row once to a history table, as a stream.

The feed is read with Structured Streaming's file source.  Re-sent copies
(rows equal in all columns, nulls equal) are removed by streaming
``dropDuplicates`` over all columns, whose state lives in the checkpoint; no
watermark is set, because a row must be kept however late it arrives.  The
Parquet file sink records each micro-batch in its commit log, so a restart
from the checkpoint neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.files import is_folder
from quarry.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless the
    session already names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def feed_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder to stream and the name filter for a table stored at ``path``:
    a folder of part files is streamed whole, a single file by its name."""
    if is_folder(spark, path):
        return path, None
    folder, _, name = path.rpartition("/")
    return folder, name


def purchases_stream(spark: SparkSession, source_dir: str, file_glob: str | None = "purchases*.parquet", max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["purchases"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def run_history_ingest(
    spark: SparkSession,
    source_dir: str,
    history_path: str,
    checkpoint_path: str,
    file_glob: str | None = "purchases*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Process every file now available under ``source_dir`` and return the history table."""
    use_rocksdb_state(spark)
    stream = purchases_stream(spark, source_dir, file_glob, max_files)
    distinct = stream.dropDuplicates(stream.columns)
    query = (
        distinct.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(history_path)
    )
    query.awaitTermination()
    return spark.read.schema(SCHEMAS["purchases"]).parquet(history_path)
