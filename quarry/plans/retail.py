"""Coffee-chain sales: revenue, buyers, products and growth per city.

Inputs are the raw ``purchases`` feed and the ``shoppers``, ``cities`` and
``products`` dimensions.  Every analysis first reduces the feed to the
current sales (latest arrival of each ``sale_id``), then aggregates the
sales per customer *before* joining customers to cities: the join sees one
row per customer (and period or product) instead of one per sale, and the
grouping on city names runs on that small result.  Cities sharing a name
merge, because the analyses group and join by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import exact_div, round_decimal, round_ratio
from quarry.operators.merge import current_sales
from quarry.operators.ranking import top_n_per_group
from quarry.sources.tables import read_table, read_tables


def customer_cities(shoppers: DataFrame, cities: DataFrame) -> DataFrame:
    """``customer_id, city_id, city_name`` for shoppers whose city exists."""
    dims = cities.select("city_id", "city_name")
    return shoppers.select("customer_id", "city_id").where(F.col("city_id").isNotNull()).join(dims, "city_id")


def _current(purchases: DataFrame, current: bool) -> DataFrame:
    """The current sales: ``purchases`` itself when it is already merged."""
    return purchases if current else current_sales(purchases)


def _per_customer(sales: DataFrame, *keys) -> DataFrame:
    return sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id", *keys).agg(
        F.sum("total").alias("revenue"), F.count("*").alias("n_sales")
    )


def consumers_millions(population, scale: int) -> F.Column:
    """25% of a population, in millions, rounded exactly."""
    return round_ratio(F.col(population) * 25, F.lit(100_000_000), scale)


def consumer_estimate(cities: DataFrame) -> DataFrame:
    return cities.select(
        "city_id", "city_name", consumers_millions("population", 2).alias("consumers_millions"), "city_rank"
    )


def monthly_revenue(purchases, shoppers, cities, current: bool = False) -> DataFrame:
    """Revenue per city name and calendar month; undated sales have a null month."""
    sales = _current(purchases, current).withColumns(
        {"year": F.year("sale_date"), "month": F.month("sale_date")}
    )
    per_customer = _per_customer(sales, "year", "month")
    joined = per_customer.join(customer_cities(shoppers, cities), "customer_id")
    return joined.groupBy("city_name", "year", "month").agg(F.sum("revenue").cast("bigint").alias("total_sales"))


def quarter_revenue(
    purchases, shoppers, cities, year: int = 2023, quarter: int = 4, current: bool = False, monthly: DataFrame | None = None
) -> DataFrame:
    """Revenue per city name from sales dated in one calendar quarter.  It is summed
    from ``monthly``, the :func:`monthly_revenue` of the same sales, if that is given."""
    if monthly is not None:
        months = monthly.where((F.col("year") == year) & F.col("month").between(3 * quarter - 2, 3 * quarter))
        return months.groupBy("city_name").agg(F.sum("total_sales").cast("bigint").alias("total_revenue"))
    start = dt.date(year, 3 * quarter - 2, 1)
    end = dt.date(year + (quarter == 4), (3 * quarter) % 12 + 1, 1)
    sales = _current(purchases, current).where((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))
    per_customer = _per_customer(sales)
    joined = per_customer.join(customer_cities(shoppers, cities), "customer_id")
    return joined.groupBy("city_name").agg(F.sum("revenue").cast("bigint").alias("total_revenue"))


def product_orders(purchases: DataFrame, products: DataFrame, current: bool = False) -> DataFrame:
    """Number of current sales per product name (0 when unsold)."""
    counts = (
        _current(purchases, current).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("n"))
    )
    names = products.select("product_id", "product_name")
    return names.join(counts, "product_id", "left").groupBy("product_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_sales")
    )


def city_totals(purchases, shoppers, cities, current: bool = False) -> DataFrame:
    """Per city name: revenue, distinct buyers and number of joined sales."""
    per_customer = _per_customer(_current(purchases, current))
    joined = per_customer.join(customer_cities(shoppers, cities), "customer_id")
    # Each customer belongs to one city, so buyers per city are its customer rows.
    return joined.groupBy("city_name").agg(
        F.sum("revenue").cast("bigint").alias("total_revenue"),
        F.count("*").cast("bigint").alias("n_customers"),
        F.sum("n_sales").cast("bigint").alias("n_sales"),
    )


def city_average(
    purchases, shoppers, cities, per: str = "sale", current: bool = False, totals: DataFrame | None = None
) -> DataFrame:
    """Revenue, buyers and revenue per sale (``per="customer"``: per buyer).
    ``totals`` are the :func:`city_totals` of the same sales, if they are known."""
    t = city_totals(purchases, shoppers, cities, current) if totals is None else totals
    den = F.col("n_sales") if per == "sale" else F.col("n_customers")
    return t.select(
        "city_name", "total_revenue", "n_customers",
        F.when(F.col("total_revenue").isNotNull(), round_ratio("total_revenue", den, 2)).alias("avg_per_sale"),
    )


def city_reach(shoppers: DataFrame, cities: DataFrame) -> DataFrame:
    """Estimated consumers beside registered customers, per city."""
    per_name = (
        customer_cities(shoppers, cities)
        .groupBy("city_name")
        .agg(F.count_distinct("customer_id").cast("bigint").alias("n_customers"))
    )
    return cities.join(per_name, "city_name").select(
        "city_id", "city_name", consumers_millions("population", 2).alias("consumers_millions"), "n_customers"
    )


def top_products(purchases, products, shoppers, cities, k: int = 3, current: bool = False) -> DataFrame:
    """Products with dense rank 1..k by number of sales in each city name."""
    sales = _current(purchases, current).where(F.col("product_id").isNotNull())
    per_customer = _per_customer(sales, "product_id")
    names = products.select("product_id", "product_name")
    joined = per_customer.join(names, "product_id").join(customer_cities(shoppers, cities), "customer_id")
    counts = joined.groupBy("city_name", "product_name").agg(F.sum("n_sales").cast("bigint").alias("n_sales"))
    ranked = top_n_per_group(counts, ["city_name"], [F.col("n_sales").desc()], k, "ranking", "dense_rank")
    return ranked.select("city_name", "product_name", "n_sales", F.col("ranking").cast("int"))


def range_buyers(purchases, shoppers, cities, product_ids=range(1, 15), current: bool = False) -> DataFrame:
    """Distinct buyers of the given products per city name."""
    ids = [int(i) for i in product_ids]
    buyers = (
        _current(purchases, current)
        .where(F.col("product_id").isin(ids) & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )
    joined = buyers.join(customer_cities(shoppers, cities), "customer_id")
    return joined.groupBy("city_name").agg(F.count("*").cast("bigint").alias("n_buyers"))


def monthly_growth(purchases, shoppers, cities, current: bool = False, monthly: DataFrame | None = None) -> DataFrame:
    """Monthly revenue per city name, the previous observed month's revenue
    and the growth in percent; each city's first month is dropped.
    ``monthly`` is the :func:`monthly_revenue` of the same sales, if it is known."""
    if monthly is None:
        monthly = monthly_revenue(purchases, shoppers, cities, current)
    # Months order as in SQL: ascending, a null (undated) month last.
    w = Window.partitionBy("city_name").orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    lagged = monthly.withColumn("prev_sales", F.lag("total_sales").over(w)).where(F.col("prev_sales").isNotNull())
    growth = round_ratio((F.col("total_sales") - F.col("prev_sales")) * 100, F.col("prev_sales"), 2)
    return lagged.select(
        "city_name", F.col("year").cast("int"), F.col("month").cast("int"), "total_sales", "prev_sales",
        growth.alias("growth_pct"),
    )


def market_potential(
    purchases, shoppers, cities, limit: int | None = None, current: bool = False, totals: DataFrame | None = None
) -> DataFrame:
    """Per city: revenue, rent, buyers, consumers, revenue and rent per buyer.

    ``limit`` keeps only the cities with the highest revenue.  ``totals`` are the
    :func:`city_totals` of the same sales, if they are known.
    """
    t = city_totals(purchases, shoppers, cities, current) if totals is None else totals
    out = cities.join(t, "city_name").select(
        "city_id", "city_name", "total_revenue", F.col("estimated_rent").alias("total_rent"), "n_customers",
        consumers_millions("population", 3).alias("consumers_millions"),
        round_ratio("total_revenue", "n_customers", 2).alias("avg_sale_per_customer"),
        round_decimal(exact_div(F.col("estimated_rent").cast("decimal(28,10)"), F.col("n_customers")), 2).alias(
            "avg_rent_per_customer"
        ),
    )
    if limit is not None:
        out = out.orderBy(F.col("total_revenue").desc_nulls_last(), "city_name", "city_id").limit(limit)
    return out


def top_market_cities(purchases, shoppers, cities, k: int = 3, current: bool = False) -> DataFrame:
    """The k city names with the highest revenue, with buyers and revenue per buyer."""
    t = city_totals(purchases, shoppers, cities, current)
    return (
        t.select(
            "city_name", "total_revenue", "n_customers",
            round_ratio("total_revenue", "n_customers", 2).alias("avg_sale_per_customer"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("city_name").asc_nulls_last())
        .limit(k)
    )


def approx_buyers(purchases: DataFrame, shoppers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per city over every purchase row.

    Uses a HyperLogLog++ sketch per city (relative standard deviation
    ``rsd``), merged across partitions, so no distinct set is shuffled.
    """
    buyers = purchases.select("customer_id").where(F.col("customer_id").isNotNull())
    cust = shoppers.select("customer_id", "city_id").where(F.col("city_id").isNotNull())
    joined = buyers.join(cust, "customer_id")
    return joined.groupBy("city_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("n_buyers_est")
    )


def quarantine(purchases: DataFrame, products: DataFrame, shoppers: DataFrame, current: bool = False) -> DataFrame:
    """Current sales whose product or customer is null or unknown, with the
    first failing check as ``reason``; plus a ``passed`` flag for the rest."""
    sales = _current(purchases, current)
    prod = products.select(F.col("product_id").alias("_pid")).distinct()
    cust = shoppers.select(F.col("customer_id").alias("_cid")).distinct()
    flagged = (
        sales.join(prod.withColumn("_pk", F.lit(True)), sales["product_id"] == F.col("_pid"), "left")
        .join(cust.withColumn("_ck", F.lit(True)), sales["customer_id"] == F.col("_cid"), "left")
    )
    reason = (
        F.when(F.col("product_id").isNull(), "null_product")
        .when(F.col("_pk").isNull(), "unknown_product")
        .when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("_ck").isNull(), "unknown_customer")
    )
    return flagged.withColumn("reason", reason).drop("_pid", "_pk", "_cid", "_ck")


def quarantined_sales(purchases, products, shoppers, current: bool = False) -> DataFrame:
    q = quarantine(purchases, products, shoppers, current)
    return q.where(F.col("reason").isNotNull()).select("sale_id", "product_id", "customer_id", "reason")


# Queries over the tables under ``base``.


def buyer_retention(purchases: DataFrame, shoppers: DataFrame, current: bool = False) -> DataFrame:
    """Buyers by month of first purchase, and how many of them buy in each later month.

    A buyer's months are gathered in one grouping; a list holds each calendar month at
    most once, however many sales the buyer has."""
    sales = _current(purchases, current).where(F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull())
    months = sales.groupBy("customer_id").agg(F.collect_set(F.trunc("sale_date", "month")).alias("months"))
    known = months.join(shoppers.select("customer_id"), "customer_id", "left_semi")
    active = known.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count("*").alias("n_buyers"))
    # Every buyer is active in the first month, so that count is the cohort's size.
    first = F.max(F.when(F.col("months_since") == 0, F.col("n_buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("n_cohort", first)


def _t(spark: SparkSession, base: str, *names: str):
    return [read_table(spark, base, n) for n in names]


def sales_consumer_estimate(spark: SparkSession, base: str) -> DataFrame:
    (cities,) = _t(spark, base, "cities")
    return consumer_estimate(cities)


def sales_quarter_revenue(spark: SparkSession, base: str) -> DataFrame:
    return quarter_revenue(*_t(spark, base, "purchases", "shoppers", "cities"))


def sales_product_orders(spark: SparkSession, base: str) -> DataFrame:
    return product_orders(*_t(spark, base, "purchases", "products"))


def sales_city_average(spark: SparkSession, base: str) -> DataFrame:
    return city_average(*_t(spark, base, "purchases", "shoppers", "cities"))


def sales_city_reach(spark: SparkSession, base: str) -> DataFrame:
    return city_reach(*_t(spark, base, "shoppers", "cities"))


def sales_top_products(spark: SparkSession, base: str) -> DataFrame:
    return top_products(*_t(spark, base, "purchases", "products", "shoppers", "cities"))


def sales_range_buyers(spark: SparkSession, base: str) -> DataFrame:
    return range_buyers(*_t(spark, base, "purchases", "shoppers", "cities"))


def sales_monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    return monthly_growth(*_t(spark, base, "purchases", "shoppers", "cities"))


def sales_market_potential(spark: SparkSession, base: str) -> DataFrame:
    return market_potential(*_t(spark, base, "purchases", "shoppers", "cities"))


def sales_top_market_cities(spark: SparkSession, base: str) -> DataFrame:
    return top_market_cities(*_t(spark, base, "purchases", "shoppers", "cities"))


def approx_city_buyers(spark: SparkSession, base: str) -> DataFrame:
    return approx_buyers(*_t(spark, base, "purchases", "shoppers"))


def purchases_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the current sales to one table, divided into those that pass the checks
    and the others with their reason; return the latter."""
    from quarry.plans.outputs import write_table

    flagged = quarantine(*_t(spark, base, "purchases", "products", "shoppers")).withColumn("passed", F.col("reason").isNull())
    checked = write_table(spark, flagged, base, "sales_checked", by="passed")
    return checked.where(~F.col("passed")).select("sale_id", "product_id", "customer_id", "reason")


def sales_city_average_per_buyer(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per distinct buyer, by city name."""
    purchases, shoppers, cities = read_tables(spark, base, "purchases", "shoppers", "cities")
    return city_average(purchases, shoppers, cities, per="customer").withColumnRenamed("avg_per_sale", "avg_per_customer")


def sales_buyer_retention(spark: SparkSession, base: str) -> DataFrame:
    return buyer_retention(*_t(spark, base, "purchases", "shoppers"))
