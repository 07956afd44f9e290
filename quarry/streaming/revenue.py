"""Running revenue and sale counts per city and month over the purchases stream.

Each micro-batch is compared with the current version of its own sales (latest
arrival of each ``sale_id`` wins).  Only sales whose version changed contribute:
their previous version is subtracted and the new one added, so corrections
replace earlier contributions and late rows are counted whenever they come.

A batch writes the versions it changed and the small table of totals.  The
changes are merged on reading, and every so many batches into one table, so
what a batch writes follows its own size.  All parts are named by batch; a
batch whose totals are already committed is skipped, so a replay after a stop
changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.merge import (
    SALE_VERSION_ORDER,
    committed_versions,
    latest_per_key,
    read_versions,
    snapshot_path,
)
from quarry.sources.tables import SCHEMAS
from quarry.streaming.ingest import purchases_stream

# Batches whose changes are read one by one before they are merged.
MERGE_EVERY = 20
REVENUE_SCHEMA = "city_id int, month_start date, revenue bigint, n_sales bigint, n_totals bigint"


def contributions(sales: DataFrame, shoppers: DataFrame, cities: DataFrame, sign: int) -> DataFrame:
    """Signed per-(city, month) revenue, sale and non-null-total counts of ``sales``."""
    cust = shoppers.select("customer_id", "city_id").where(F.col("city_id").isNotNull())
    city_ids = cities.select("city_id").distinct()
    j = sales.join(cust, "customer_id").join(city_ids, "city_id")
    return j.groupBy("city_id", F.trunc("sale_date", "month").alias("month_start")).agg(
        (F.coalesce(F.sum("total"), F.lit(0)) * sign).cast("bigint").alias("revenue"),
        (F.count("*") * sign).cast("bigint").alias("n_sales"),
        (F.count("total") * sign).cast("bigint").alias("n_totals"),
    )


def _changed(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Old and new versions of the sales whose current row changed."""
    cols = old.columns
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in cols])
    j = new.join(o, new["sale_id"] == o["o_sale_id"], "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in cols])
    diff = j.where(~same)
    new_rows = diff.select(*cols)
    old_rows = diff.where(F.col("o_sale_id").isNotNull()).select(*[F.col(f"o_{c}").alias(c) for c in cols])
    return old_rows, new_rows


def apply_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, shoppers: DataFrame, cities: DataFrame
) -> None:
    merged_table, changes_table, revenue_table = (f"{state_dir}/{name}" for name in ("sales", "changes", "revenue"))
    done = committed_versions(spark, revenue_table)
    if batch_id in done:
        return
    # Only what batches with committed totals wrote counts.
    earlier = [v for v in done if v < batch_id]
    merged = [v for v in committed_versions(spark, merged_table) if v in earlier][-1:]
    changes = [v for v in committed_versions(spark, changes_table) if v in earlier and v > max(merged, default=-1)]
    schema = SCHEMAS["purchases"]
    known = read_versions(spark, merged_table, schema, merged).unionByName(read_versions(spark, changes_table, schema, changes))
    incoming = latest_per_key(batch, ["sale_id"], SALE_VERSION_ORDER)
    old = latest_per_key(known.join(incoming.select("sale_id"), "sale_id", "left_semi"), ["sale_id"], SALE_VERSION_ORDER)
    winners = latest_per_key(old.unionByName(incoming), ["sale_id"], SALE_VERSION_ORDER)
    old_rows, new_rows = _changed(old, winners)
    new_rows.write.mode("overwrite").parquet(snapshot_path(changes_table, batch_id))
    new_rows = read_versions(spark, changes_table, schema, [batch_id])
    delta = contributions(old_rows, shoppers, cities, -1).unionByName(contributions(new_rows, shoppers, cities, 1))
    totals = (
        read_versions(spark, revenue_table, REVENUE_SCHEMA, earlier[-1:]).unionByName(delta)
        .groupBy("city_id", "month_start")
        .agg(F.sum("revenue").alias("revenue"), F.sum("n_sales").alias("n_sales"), F.sum("n_totals").alias("n_totals"))
        .where(F.col("n_sales") != 0)
    )
    if len(changes) + 1 >= MERGE_EVERY:
        latest_per_key(known.unionByName(new_rows), ["sale_id"], SALE_VERSION_ORDER).write.mode("overwrite").parquet(snapshot_path(merged_table, batch_id))
    totals.write.mode("overwrite").parquet(snapshot_path(revenue_table, batch_id))


def current_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    table = f"{state_dir}/revenue"
    r = read_versions(spark, table, REVENUE_SCHEMA, committed_versions(spark, table)[-1:])
    return r.select(
        "city_id", "month_start", F.when(F.col("n_totals") > 0, F.col("revenue")).alias("revenue"), "n_sales"
    )


def run_city_monthly_revenue(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_path: str,
    shoppers: DataFrame,
    cities: DataFrame,
    file_glob: str | None = "purchases*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Process every file now available and return the running totals."""
    stream = purchases_stream(spark, source_dir, file_glob, max_files)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, state_dir, shoppers, cities))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_revenue(spark, state_dir)
