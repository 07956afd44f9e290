"""Keep the latest version of each keyed row.

A feed that re-sends rows and later corrects them is reduced to one row per
key.  The winner is chosen with ``row_number() = 1`` over the key, which
Spark plans as a partial top-1 (``WindowGroupLimit``) before the shuffle and
a final top-1 after it, so repeated versions of a hot key are trimmed on the
map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.files import committed, list_names
from quarry.sources.tables import SCHEMAS

# Order that picks the current version of a sale: latest arrival first, then
# the larger total, rating, sale date, product and customer, nulls lowest.
SALE_VERSION_ORDER = ["loaded_at", "total", "rating", "sale_date", "product_id", "customer_id"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (descending columns
    given as strings are taken as ``desc_nulls_last``)."""
    ordering = [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def current_sales(purchases: DataFrame) -> DataFrame:
    """The current version of every sale in a raw purchases feed."""
    return latest_per_key(purchases, ["sale_id"], SALE_VERSION_ORDER)


def _files(spark: SparkSession, path: str) -> set[tuple]:
    """Path, size and time of every file at ``path``; contents are not read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return {tuple(r) for r in listed.select("path", "length", "modificationTime").collect()}


def merge_feed(spark: SparkSession, table: str, feed: str, schema: StructType, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The winning row of every key in the Parquet files at ``feed``, kept at ``table``.

    The table remembers the files it was made of.  If there are only new ones, they are
    merged into it; if a file was replaced or is gone, the table is made anew; if nothing
    changed, nothing is written.  Two copies take turns, so the last whole one outlives a
    stop, and no others pile up.  Because the winner follows from all rows seen, the
    result is the same however the feed is cut into files.
    """
    now, copies = _files(spark, feed), {}
    for copy in ("a", "b"):
        if committed(spark, f"{table}/{copy}/files"):
            rows = spark.read.parquet(f"{table}/{copy}/files").collect()
            copies[copy] = (max(r["turn"] for r in rows), {(r["path"], r["length"], r["modified"]) for r in rows})
    last = max(copies, key=lambda c: copies[c][0], default=None)
    turn, seen = copies.get(last, (0, set()))
    reader = spark.read.schema(schema)
    if last and seen == now:
        return reader.parquet(f"{table}/{last}/rows")
    if last and seen < now:
        rows = reader.parquet(f"{table}/{last}/rows").unionByName(reader.parquet(*sorted(path for path, _, _ in now - seen)))
    else:
        rows = reader.parquet(feed)
    copy = "b" if last == "a" else "a"
    latest_per_key(rows, keys, order).write.mode("overwrite").parquet(f"{table}/{copy}/rows")
    # Written last: a copy without this list, or with an older one, is not used.
    listed = spark.createDataFrame([(turn + 1, *file) for file in now], "turn long, path string, length long, modified timestamp")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{table}/{copy}/files")
    return reader.parquet(f"{table}/{copy}/rows")


def merge_sales(spark: SparkSession, table: str, feed: str) -> DataFrame:
    """The current sales of a purchases feed, one row per sale, kept at ``table``."""
    return merge_feed(spark, table, feed, SCHEMAS["purchases"], ["sale_id"], SALE_VERSION_ORDER)


# State of a stream, by batch.
#
# A table is a folder of parts ``v=<batch>``; a part counts only once Spark's
# commit marker is written, so a stopped write is never read.


def snapshot_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version:09d}"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    names = [n for n in list_names(spark, table) if n.startswith("v=")]
    return sorted(int(n[2:]) for n in names if committed(spark, f"{table.rstrip('/')}/{n}"))


def read_versions(spark: SparkSession, table: str, schema: StructType | str, versions: list[int]) -> DataFrame:
    """The rows of the given batches, one after another."""
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(snapshot_path(table, v) for v in versions))
