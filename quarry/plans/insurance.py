"""Insurance policies: category counts, binned joint distributions and
charge trends by age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.distributions import pair_grid, with_bins
from quarry.operators.ml import linear_fit
from quarry.operators.stats import mean_interval
from quarry.sources.tables import read_table

MEASURES = ["age", "bmi", "children", "charges"]


def counts_by_sex(p: DataFrame, columns=("sex", "smoker", "region")) -> DataFrame:
    """Rows per (column, value, sex) where value and sex are both present."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    e = p.select("sex", F.inline(entries))
    e = e.where(F.col("value").isNotNull() & F.col("sex").isNotNull())
    return e.groupBy("column_name", "value", "sex").agg(F.count("*").alias("n_rows"))


def charges_bmi_grid(p: DataFrame, bins: int = 10) -> DataFrame:
    rows = p.dropna(subset=["bmi", "charges", "sex"])
    b = with_bins(rows, ["bmi", "charges"], bins)
    return b.groupBy("sex", "bmi_bin", "charges_bin").agg(F.count("*").alias("n_rows"))


def pairs(p: DataFrame, bins: int = 10) -> DataFrame:
    return pair_grid(p, MEASURES, bins)


def age_trend(p: DataFrame) -> DataFrame:
    rows = p.dropna(subset=["age", "smoker", "charges"])
    m = mean_interval(rows, "charges", ["smoker", "age"])
    return m.select("smoker", "age", "n", F.col("mean").alias("mean_charges"), "ci_low", "ci_high")


def _p(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "policies")


def insurance_counts(spark, base):
    return counts_by_sex(_p(spark, base))


def insurance_charges_bmi_grid(spark, base):
    return charges_bmi_grid(_p(spark, base))


def insurance_pairs(spark, base):
    return pairs(_p(spark, base))


def insurance_age_trend(spark, base):
    return age_trend(_p(spark, base))


def profile(p: DataFrame) -> DataFrame:
    """Row count and missing values per column of the policies table."""
    from quarry.operators.cleaning import null_counts

    n = p.agg(F.count("*").alias("n_rows"))
    return null_counts(p).crossJoin(n).select("column_name", "n_rows", F.col("n_nulls").cast("bigint"))


def insurance_profile(spark, base):
    return profile(_p(spark, base))


def charges_model(policies: DataFrame) -> DataFrame:
    """How charges depend on age, BMI, children, sex, smoking and region, by least squares.

    ``age_smoker`` is what a year of age adds for smokers on top of what it adds for all.
    Women, non-smokers and the north-east are what the other terms are compared with."""
    known = policies.dropna(subset=["age", "bmi", "children", "sex", "smoker", "region", "charges"])
    values = [("sex", "male"), ("smoker", "yes"), ("region", "northwest"), ("region", "southeast"), ("region", "southwest")]
    terms = {f"{c}_{v}": (F.col(c) == v).cast("int") for c, v in values}
    terms["age_smoker"] = F.when(F.col("smoker") == "yes", F.col("age")).otherwise(0)
    return linear_fit(known.withColumns(terms), ["age", "bmi", "children", *terms], "charges")


def insurance_charges_model(spark, base):
    return charges_model(read_table(spark, base, "policies"))
