"""Tables built from all versions of the sales feed, for other reports to read.

The feed re-sends and corrects sales, so every table here first settles which
version of a sale counts, and at which moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.merge import SALE_VERSION_ORDER, current_sales, merge_feed
from quarry.plans.outputs import code_tag, input_tag, table_location, write_divided, write_table
from quarry.plans.retail import customer_cities
from quarry.session import checkpoint_dir, work_dir
from quarry.sources.tables import SCHEMAS, read_table, read_tables, table_path

MART_COLUMNS = [
    "sale_id", "sale_date", "sale_month", "product_id", "product_name", "price",
    "customer_id", "customer_name", "city_id", "city_name", "total", "rating",
]

# Rows that one task sorts or adds up at a time when products are recommended.
TASK_ROWS = 500_000


def month_of(date: str) -> F.Column:
    return F.trunc(date, "month")


def sales_mart(purchases: DataFrame, products: DataFrame, shoppers: DataFrame, cities: DataFrame) -> DataFrame:
    """Every current sale with its product, customer and city, where they exist."""
    customers = shoppers.select("customer_id", "customer_name", "city_id").join(cities.select("city_id", "city_name"), "city_id", "left")
    sales = current_sales(purchases).withColumn("sale_month", month_of("sale_date"))
    joined = sales.join(products.select("product_id", "product_name", "price"), "product_id", "left").join(customers, "customer_id", "left")
    return joined.select(MART_COLUMNS)


def sale_versions(purchases: DataFrame) -> DataFrame:
    """The feed with ``superseded_at``: when the next version of the sale was loaded,
    null for the current version.  A version tied on ``loaded_at`` with a better one
    is superseded at once."""
    order = Window.partitionBy("sale_id").orderBy(*(F.col(c).asc_nulls_first() for c in SALE_VERSION_ORDER))
    return purchases.withColumn("superseded_at", F.lead("loaded_at").over(order))


def restatement(purchases: DataFrame, shoppers: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city's monthly revenue when the month closed, and now.

    A version counts in the closed figures of its month if it was loaded before the
    month's end and not superseded by then; both figures come from one pass over the
    versions of each sale."""
    versions = sale_versions(purchases).where(F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull())
    versions = versions.withColumn("month_start", month_of("sale_date"))
    month_end = F.add_months("month_start", 1).cast("timestamp_ntz")
    closed = (F.col("loaded_at") < month_end) & (F.col("superseded_at").isNull() | (F.col("superseded_at") >= month_end))
    states = versions.withColumns({"closed": closed, "present": F.col("superseded_at").isNull()}).where("closed or present")
    figures = []
    for state in ("closed", "present"):
        figures += [F.sum(F.when(F.col(state), F.col("total"))).alias(f"{state}_revenue"), F.count_if(state).alias(f"{state}_sales")]
    per_customer = states.groupBy("customer_id", "month_start").agg(*figures)
    joined = per_customer.join(customer_cities(shoppers, cities), "customer_id")
    sums = {c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("closed_revenue", "present_revenue", "closed_sales", "present_sales")}
    out = joined.groupBy("city_name", "month_start").agg(*sums.values())
    return out.select(
        "city_name", "month_start", "closed_revenue", "present_revenue",
        (F.col("present_revenue") - F.col("closed_revenue")).alias("revenue_change"), "closed_sales", "present_sales",
    )


def history(versions: DataFrame) -> DataFrame:
    """The period in which each version of a sale was current.  ``versions`` has one row
    per sale and time of arrival."""
    later = F.lead("loaded_at").over(Window.partitionBy("sale_id").orderBy("loaded_at"))
    rows = versions.withColumn("valid_to", later).withColumnRenamed("loaded_at", "valid_from")
    columns = ["sale_id", "sale_date", "product_id", "customer_id", "total", "rating", "valid_from", "valid_to"]
    return rows.select(*columns, F.col("valid_to").isNull().alias("is_current"))


def feed_audit(purchases: DataFrame) -> DataFrame:
    """What arrived on each day: new sales, corrections, copies, late rows, and by how
    much the revenue changed.

    Copies are counted before the versions of a sale are put in order.  A version changes
    the revenue by its total less that of the version it replaces, so one pass over each
    sale's versions serves all days."""
    distinct = purchases.groupBy(purchases.columns).agg(F.count("*").alias("n"))
    versions = Window.partitionBy("sale_id").orderBy(*(F.col(c).asc_nulls_first() for c in SALE_VERSION_ORDER))
    amount = F.coalesce(F.col("total").cast("long"), F.lit(0))
    rows = distinct.withColumns({"first": F.row_number().over(versions) == 1, "change": amount - F.coalesce(F.lag(amount).over(versions), F.lit(0))})
    days = rows.groupBy(F.to_date("loaded_at").alias("loaded_date")).agg(
        F.sum("n").alias("n_rows"), F.count_if("first").alias("n_new"), F.count_if(~F.col("first")).alias("n_corrections"),
        (F.sum("n") - F.count("*")).alias("n_copies"), F.count_if(month_of("sale_date") < month_of("loaded_at")).alias("n_late"),
        F.sum("change").alias("revenue_change"),
    )
    ends = days.agg(F.min("loaded_date").alias("a"), F.max("loaded_date").alias("b")).where("a is not null")
    calendar = ends.select(F.explode(F.sequence("a", "b")).alias("loaded_date"))
    return calendar.join(days, "loaded_date", "left").fillna(0)


def sales_mart_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the joined sales table, divided by sale month, and return it."""
    mart = sales_mart(*read_tables(spark, base, "purchases", "products", "shoppers", "cities"))
    return write_divided(spark, mart, table_location(spark, base, "sales_mart"), "sale_month")


def sales_restatement_job(spark: SparkSession, base: str) -> DataFrame:
    """Write how each city's months changed after they closed, and return it."""
    table = restatement(*read_tables(spark, base, "purchases", "shoppers", "cities"))
    return write_table(spark, table, base, "sales_restatement")


def sales_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge the feed into a table of all versions of each sale, and write and return the
    period in which each was current."""
    table = work_dir(spark, "sale_versions", f"{input_tag(base)}-{code_tag()}")
    versions = merge_feed(spark, table, table_path(base, "purchases"), SCHEMAS["purchases"], ["sale_id", "loaded_at"], SALE_VERSION_ORDER)
    return write_table(spark, history(versions), base, "sales_history")


def purchases_feed_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the account of each day's arrivals and return it."""
    return write_table(spark, feed_audit(read_table(spark, base, "purchases")), base, "purchases_feed_audit")


def recommendations(purchases: DataFrame, products: DataFrame, shoppers: DataFrame, k: int = 3) -> DataFrame:
    """For every buyer, the ``k`` products not yet bought that go best with those bought.

    Two products are alike by the number of buyers of both over the geometric mean of
    their numbers of buyers; a product's score adds up its likeness to everything that the
    buyer has.  Sales are first reduced to one row per buyer with the set of products, no
    longer than the catalogue.  All later steps keep these rows where they are: only the
    counts of product pairs, summed up in each task, are shuffled again.  The number of
    tasks follows the number of sales and of scores, so that no task grows with the feed."""
    n_sales, n_products = purchases.count(), products.count()
    n_scores = min(n_sales, shoppers.count()) * n_products
    current = current_sales(purchases.repartition(1 + n_sales // TASK_ROWS, "sale_id"))
    sold = current.join(products, "product_id", "left_semi").select("customer_id", "product_id")
    parts = 1 + max(n_sales, n_scores) // TASK_ROWS
    sold = sold.repartition(parts, "customer_id")
    # Customers are looked up by basket: a join of the sales would divide them anew.
    baskets = sold.groupBy("customer_id").agg(F.collect_set("product_id").alias("bought")).join(shoppers, "customer_id", "left_semi")
    pairs = baskets.select("bought", F.explode("bought").alias("had")).select("had", F.explode("bought").alias("product_id"))
    both = pairs.groupBy("had", "product_id").agg(F.count("*").alias("n"))
    alone = both.where("had = product_id").select("product_id", F.col("n").alias("n_product"))
    counts = both.where("had != product_id").join(alone, "product_id").join(alone.toDF("had", "n_had"), "had")
    likeness = counts.select("had", "product_id", (F.col("n") / F.sqrt(F.col("n_had").cast("double") * F.col("n_product"))).alias("likeness"))
    checkpoint_dir(purchases.sparkSession)
    likeness = likeness.checkpoint()
    owned = baskets.select("customer_id", "bought", F.explode("bought").alias("had"))
    if likeness.count() <= TASK_ROWS // 5:  # else both sides are divided by product
        likeness = F.broadcast(likeness)
    else:
        owned = owned.repartition(parts, "had")
    scores = (
        owned.join(likeness, "had")
        .where(~F.array_contains("bought", F.col("product_id")))
        .repartition(parts, "customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.round(F.sum("likeness"), 6).alias("score"))
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    ranked = scores.where("score > 0").withColumn("position", F.row_number().over(best))
    return ranked.where(F.col("position") <= k).select("customer_id", "position", "product_id", "score")


def product_recommendations_job(spark: SparkSession, base: str) -> DataFrame:
    """Write three recommended products for every buyer and return the table."""
    found = recommendations(*read_tables(spark, base, "purchases", "products", "shoppers"))
    return write_table(spark, found, base, "product_recommendations")
