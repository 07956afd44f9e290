"""The purchases feed: merge into current sales, stream into history, and
keep running city revenue.  Each query writes under the session's shared
work folder (derived from ``spark.checkpoint.dir``), in a folder named after
the input, so running it again resumes rather than starts over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.merge import merge_sales
from quarry.plans.outputs import code_tag, input_tag
from quarry.session import work_dir
from quarry.sources.tables import read_table, table_path
from quarry.streaming.ingest import feed_source, run_history_ingest
from quarry.streaming.revenue import run_city_monthly_revenue


def _tag(base: str) -> str:
    return f"{input_tag(base)}-{code_tag()}"


def upsert_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Merge what is new in the feed into the current sales and return them."""
    return merge_sales(spark, work_dir(spark, "sales", _tag(base)), table_path(base, "purchases"))


def stream_purchases_ingest(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "sales_history", _tag(base))
    folder, name = feed_source(spark, table_path(base, "purchases"))
    return run_history_ingest(spark, folder, f"{root}/table", f"{root}/checkpoint", file_glob=name)


def stream_city_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "city_monthly_revenue", _tag(base))
    folder, name = feed_source(spark, table_path(base, "purchases"))
    return run_city_monthly_revenue(
        spark, folder, f"{root}/state", f"{root}/checkpoint",
        read_table(spark, base, "shoppers"), read_table(spark, base, "cities"), file_glob=name,
    )
