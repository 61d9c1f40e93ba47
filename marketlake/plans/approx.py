"""Approximate reports: distinct artists, medians, quantiles and the most frequent artists.

Each runs as one partial-aggregated group-by with a fixed-size sketch per group, so memory per
group does not grow with the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.aggregates import rows
from marketlake.plans.models import sales_layers
from marketlake.sources.tables import read_sale_events

# HyperLogLog++ relative standard deviation: 1% keeps the 5% bound at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy. Per-country medians allow 1% of n and
# get ten times better; the global quantiles allow 0.1% and also get ten times better. A sketch
# keeps on the order of `accuracy` samples per group and task, so the per-group one stays small.
MEDIAN_ACCURACY = 1_000
QUANTILE_ACCURACY = 10_000
AMOUNT_QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_artists_by_country(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL artists per country (HyperLogLog++)."""
    return sales.groupBy("country_code").agg(
        F.approx_count_distinct("artist_name", rsd).cast("long").alias("artists_estimate")
    )


def approx_median_sale_by_country(sales: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per country with an amount: the number of amounts and an approximate median amount."""
    return (
        sales.groupBy("country_code")
        .agg(
            F.count("amount_paid_usd").alias("amounts"),
            F.percentile_approx("amount_paid_usd", 0.5, accuracy).alias("median_usd"),
        )
        .filter(F.col("amounts") > 0)
    )


def approx_amount_quantiles(
    sales: DataFrame, quantiles=AMOUNT_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of the dollar amount over all published sales, one row per q."""
    values = sales.agg(
        F.percentile_approx("amount_paid_usd", list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").alias("value")
    )


def approx_top_artists(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k artists with the most sales and their counts.

    Counted exactly: a group-by with a partial aggregate keeps one row per artist per task, and
    the top k is taken by a distributed top-n, so an exact answer costs no more than a sketch.
    Ties at the k-th place are broken by name so the result is repeatable.
    """
    counts = sales.filter(F.col("artist_name").isNotNull()).groupBy("artist_name").agg(rows().alias("sales_estimate"))
    return counts.orderBy(F.desc("sales_estimate"), F.asc("artist_name")).limit(k)


def run_approx_distinct_artists_by_country(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_artists_by_country(sales_layers(read_sale_events(spark, root)).located)


def run_approx_median_sale_by_country(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_sale_by_country(sales_layers(read_sale_events(spark, root)).located)


def run_approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles(sales_layers(read_sale_events(spark, root)).located)


def run_approx_top_artists(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_artists(sales_layers(read_sale_events(spark, root)).located)
