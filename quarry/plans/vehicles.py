"""Electric-vehicle registrations: cleaning, counts, shares, correlation and
a growth projection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import round_ratio
from quarry.operators.cleaning import backfill, union_all
from quarry.operators.stats import correlations
from quarry.sources.tables import read_table

DROPPED = ["vin", "dol_vehicle_id", "legislative_district"]


def clean(v: DataFrame) -> DataFrame:
    """Drop three identifier columns; backfill postal code and city in file order."""
    return backfill(v.drop(*DROPPED), ["postal_code", "city"], "row_id")


def first_rows(v: DataFrame, first_n: int | None) -> DataFrame:
    """All registrations, or only the first ``first_n`` in file order."""
    return v if first_n is None else v.orderBy("row_id").limit(first_n)


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, n_rows`` for the non-null values of each column."""
    return union_all(
        [
            df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count("*").alias("n_rows"))
            .select(F.lit(c).alias("column_name"), "value", "n_rows")
            for c in columns
        ]
    )


def geography(v: DataFrame, default_county: str | None = None, first_n: int | None = None) -> DataFrame:
    """Registrations by county, city (backfilled) and state.  With
    ``default_county`` missing counties are counted under that name."""
    v = first_rows(v, first_n)
    filled = backfill(v.select("row_id", "county", "city", "state"), ["city"], "row_id")
    if default_county is not None:
        filled = filled.fillna({"county": default_county})
    return value_counts(filled, ["county", "city", "state"])


def makes_models(v: DataFrame, first_n: int | None = None) -> DataFrame:
    return value_counts(first_rows(v, first_n), ["make", "model"])


def type_share(v: DataFrame, first_n: int | None = None) -> DataFrame:
    t = first_rows(v, first_n).where(F.col("electric_vehicle_type").isNotNull())
    g = t.groupBy("electric_vehicle_type").agg(F.count("*").alias("n_rows"))
    total = t.agg(F.count("*")).scalar()
    return g.select("electric_vehicle_type", "n_rows", round_ratio(F.col("n_rows") * 100, total, 1).alias("pct"))


def range_price(v: DataFrame) -> DataFrame:
    return correlations(v, [("electric_range", "base_msrp")]).select("n_pairs", "r")


def forecast(
    v: DataFrame, as_of_year: int | None = None, rate: float = 0.05, years: int = 5, first_n: int | None = None
) -> DataFrame:
    """Registrations projected for each of the next ``years`` years at a
    fixed yearly ``rate``; the start year defaults to today's."""
    year0 = as_of_year if as_of_year is not None else dt.date.today().year
    n = first_rows(v, first_n).agg(F.count("*").cast("double")).scalar()
    steps = v.sparkSession.range(1, years + 1)
    return steps.select(
        (F.lit(year0) + F.col("id")).cast("int").alias("year"),
        (n * F.pow(F.lit(1.0 + rate), F.col("id").cast("double"))).alias("projected"),
    )


def model_year_growth(v: DataFrame) -> DataFrame:
    """Registrations per model year beside those of the model year before, with the
    growth in per cent.  The window is over year values, so a missing year is not
    bridged; it runs over one row per year."""
    years = v.where(F.col("model_year").isNotNull()).groupBy("model_year").agg(F.count("*").alias("n_rows"))
    year_before = Window.orderBy("model_year").rangeBetween(-1, -1)
    grown = years.withColumn("prev_rows", F.first("n_rows").over(year_before))
    return grown.withColumn("growth_pct", F.lit(100.0) * (F.col("n_rows") - F.col("prev_rows")) / F.col("prev_rows"))


def _v(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ev_registrations")


def ev_clean(spark, base):
    """Write the cleaned registration table and return it."""
    from quarry.plans.outputs import write_table

    return write_table(spark, clean(_v(spark, base)), base, "ev_registrations_clean")


def ev_geography(spark, base):
    return geography(_v(spark, base))


def ev_makes_models(spark, base):
    return makes_models(_v(spark, base))


def ev_type_share(spark, base):
    return type_share(_v(spark, base))


def ev_range_price(spark, base):
    return range_price(_v(spark, base))


def ev_forecast(spark, base):
    return forecast(_v(spark, base), as_of_year=2025)


NUMERIC = ["model_year", "electric_range", "base_msrp", "census_tract"]


def numeric_summary(v: DataFrame) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the numeric columns
    of the cleaned registrations."""
    from quarry.operators.stats import summary

    return summary(clean(v), NUMERIC).withColumnRenamed("measure", "column_name")


def ev_numeric_summary(spark, base):
    return numeric_summary(_v(spark, base))


def ev_geography_default_county(spark, base):
    """Registrations by county, missing ones counted under King."""
    return _v(spark, base).fillna({"county": "King"}).groupBy("county").agg(F.count("*").alias("n_rows"))


def ev_model_year_growth(spark, base):
    return model_year_growth(_v(spark, base))
