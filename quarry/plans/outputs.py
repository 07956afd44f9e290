"""Tables written by the queries that produce a table rather than a report.

Each table is written with an overwrite under the session's shared work
folder, in a folder derived from the input location, and read back, so the
returned DataFrame is the stored table and a rerun replaces it.
"""

from __future__ import annotations

import functools
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.files import list_names


def input_tag(base: str) -> str:
    return hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]


@functools.lru_cache(maxsize=1)
def code_tag() -> str:
    """A digest of this library's source files.  Folders that a later run
    resumes from (stream checkpoints, merged tables, report jobs) include it,
    so output written by different code is never taken as already done."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


def table_location(spark: SparkSession, base: str, name: str) -> str:
    return work_dir(spark, "tables", input_tag(base), name)


def write_table(spark: SparkSession, df: DataFrame, base: str, name: str, by: str | None = None) -> DataFrame:
    """Replace the table ``name`` with ``df`` and return the stored table.  With ``by``,
    its files are divided by that column, so a reader of one part skips the others."""
    path = table_location(spark, base, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_divided(spark: SparkSession, df: DataFrame, path: str, by: str) -> DataFrame:
    """Write ``df`` to a table divided by column ``by`` and return the stored table.

    Each part is replaced as a whole when the write commits.  Parts that ``df`` no
    longer has are emptied, so a row that moved to another part is not left behind.
    Rows are dealt to files by part and size: a large part gets several files, a small
    one does not get one from every task."""
    before = {part: _data_files(spark, f"{path}/{part}") for part in list_names(spark, path) if part.startswith(f"{by}=")}
    dealt = df.hint("rebalance", F.col(by))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
    empty = spark.createDataFrame([], df.drop(by).schema)
    for part, files in before.items():
        # A part that was written again has new files only.
        if files & _data_files(spark, f"{path}/{part}"):
            empty.write.mode("overwrite").parquet(f"{path}/{part}")
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def _data_files(spark: SparkSession, folder: str) -> set[str]:
    return {name for name in list_names(spark, folder) if name.startswith("part-")}
