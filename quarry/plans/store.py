"""Office-supply store order lines: categories, customers, regions, sales.

Group keys are compared exactly and null keys are left out, as a pandas
group-by does; sums over no values are 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import gain_or_loss, round_decimal
from quarry.operators.distributions import histogram
from quarry.sources.tables import SCHEMAS, read_table


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def first_lines(o: DataFrame, first_n: int | None) -> DataFrame:
    """All lines, or only the first ``first_n`` in file order (a quick-look
    reading of the file that some reports were first written against)."""
    return o if first_n is None else o.orderBy("row_id").limit(first_n)


def head_rows(o: DataFrame, n: int = 5) -> DataFrame:
    """The first n lines in file order, numbered by position."""
    cols = [f.name for f in SCHEMAS["store_orders"].fields]
    top = o.orderBy("row_id").limit(n)
    # The window runs over the n kept rows only.
    return top.select(F.row_number().over(Window.orderBy("row_id")).cast("int").alias("position"), *cols)


def category_counts(o: DataFrame, first_n: int | None = None) -> DataFrame:
    o = first_lines(o, first_n)
    return o.where(F.col("category").isNotNull()).groupBy("category").agg(F.count("*").alias("n_rows"))


def category_profit(o: DataFrame, first_n: int | None = None) -> DataFrame:
    o = first_lines(o, first_n)
    g = o.where(F.col("category").isNotNull()).groupBy("category").agg(_sum0("profit").alias("total_profit"))
    return g.withColumn("result", gain_or_loss("total_profit"))


def customer_share(o: DataFrame, first_n: int | None = None) -> DataFrame:
    """Sales per customer and percentage of all sales (``first_n`` limits the
    input to the first lines in file order)."""
    o = first_lines(o, first_n)
    g = o.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(_sum0("sales").alias("total_sales"))
    grand = g.agg(F.sum("total_sales")).scalar()
    pct = F.when(grand != 0, round_decimal(F.lit(100.0) * F.col("total_sales") / grand, 1))
    return g.select("customer_name", "total_sales", pct.alias("pct"))


def sales_histogram(o: DataFrame, bins: int = 10, first_n: int | None = None) -> DataFrame:
    o = first_lines(o, first_n)
    return histogram(o, "sales", bins)


def region_category_totals(o: DataFrame, first_n: int | None = None) -> DataFrame:
    o = first_lines(o, first_n)
    return o.dropna(subset=["region", "category"]).groupBy("region", "category").agg(
        _sum0("sales").alias("total_sales"), _sum0("profit").alias("total_profit")
    )


def region_profit(o: DataFrame, first_n: int | None = None) -> DataFrame:
    o = first_lines(o, first_n)
    return o.where(F.col("region").isNotNull()).groupBy("region").agg(_sum0("profit").alias("total_profit"))


def sales_quantiles_approx(o: DataFrame, probs=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate sales percentiles per category from a mergeable sketch;
    each value's rank is within n / accuracy of the exact rank."""
    g = o.dropna(subset=["category", "sales"]).groupBy("category").agg(
        F.percentile_approx("sales", list(probs), accuracy).alias("_q")
    )
    return g.select(
        "category",
        F.inline(F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].alias("value")) for i, p in enumerate(probs)])),
    )


def _o(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "store_orders")


def store_head_rows(spark, base):
    return head_rows(_o(spark, base))


def store_category_counts(spark, base):
    return category_counts(_o(spark, base))


def store_category_profit(spark, base):
    return category_profit(_o(spark, base))


def store_customer_share(spark, base):
    return customer_share(_o(spark, base))


def store_sales_histogram(spark, base):
    return sales_histogram(_o(spark, base))


def store_region_category_totals(spark, base):
    return region_category_totals(_o(spark, base))


def store_region_profit(spark, base):
    return region_profit(_o(spark, base))


def store_sales_quantiles_approx(spark, base):
    return sales_quantiles_approx(_o(spark, base))


def profile(o: DataFrame) -> DataFrame:
    """Row count and missing values per column of the order lines."""
    from quarry.operators.cleaning import null_counts

    n = o.agg(F.count("*").alias("n_rows"))
    return null_counts(o).crossJoin(n).select("column_name", "n_rows", F.col("n_nulls").cast("bigint"))


def store_profile(spark, base):
    return profile(_o(spark, base))


def products_together(orders: DataFrame) -> DataFrame:
    """Pairs of products found in the same orders, and how much more often than chance.

    Orders and products are first reduced to distinct rows, so repeated lines of an order
    cost nothing in the join of an order's products with each other."""
    held = orders.where(F.col("product_name").isNotNull()).select("order_id", "product_name").distinct()
    sizes = held.groupBy("product_name").agg(F.count("*").alias("n"))
    a, b = (held.select("order_id", F.col("product_name").alias(f"product_{c}")) for c in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))
    for c in "ab":
        pairs = pairs.join(sizes.select(F.col("product_name").alias(f"product_{c}"), F.col("n").alias(f"n_orders_{c}")), f"product_{c}")
    total = held.agg(F.count_distinct("order_id").cast("double")).scalar()
    lift = F.col("n_orders") * total / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))
    return pairs.select("product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b", lift.alias("lift"))


def store_products_together(spark, base):
    return products_together(read_table(spark, base, "store_orders"))
