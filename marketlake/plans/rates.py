"""USD rates: merging daily rate deliveries and checking stored dollar amounts against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import epoch_to_date
from marketlake.sources.tables import read_sale_events, read_usd_rates

RATE_COLUMNS = ["currency", "rate_date", "usd_per_unit", "published_at"]


def latest_usd_rates(rates: DataFrame) -> DataFrame:
    """One rate per (currency, day): the latest published revision; repeated rows collapse.

    `max_by` over fixed-width values keeps the aggregate hash-based with a partial step.
    """
    return rates.groupBy("currency", "rate_date").agg(
        F.max_by("usd_per_unit", "published_at").alias("usd_per_unit"),
        F.max("published_at").alias("published_at"),
    ).select(*RATE_COLUMNS)


def upsert_latest_rates(
    spark: SparkSession, deliveries: DataFrame, namespace: str, table: str, location: str
) -> DataFrame:
    """Merge new rate deliveries into the rates table keyed by currency and day.

    A later revision replaces the stored rate of its day; days not in the delivery keep theirs.
    The merged result is checkpointed into the shared checkpoint folder before it replaces the
    table, so the overwrite never reads the files it is replacing.
    """
    from marketlake.session import checkpoint_root
    from marketlake.sinks.tables import write_table

    checkpoint_root(spark)
    merged = deliveries.select(*RATE_COLUMNS)
    name = f"{namespace}.{table}"
    if spark.catalog.tableExists(name):
        merged = spark.table(name).select(*RATE_COLUMNS).unionByName(merged)
    latest = latest_usd_rates(merged).checkpoint(eager=True)
    write_table(latest, namespace, table, location)
    return spark.table(name)


def daily_rate_calendar(latest: DataFrame) -> DataFrame:
    """Per currency, every day from its first to its last rate day with the rate in force.

    Days without a delivery carry the latest earlier rate forward. The calendar is as large as
    the rate table's currencies times its span, independent of the number of sales.
    """
    bounds = latest.groupBy("currency").agg(F.min("rate_date").alias("first_day"), F.max("rate_date").alias("last_day"))
    days = bounds.select(
        "currency", F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    known = latest.select("currency", F.col("rate_date").alias("day"), "usd_per_unit")
    forward = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(known, ["currency", "day"], "left").select(
        "currency", "day", F.last("usd_per_unit", ignorenulls=True).over(forward).alias("rate")
    )


def rate_as_of(sales: DataFrame, latest: DataFrame, day_col: str) -> DataFrame:
    """`sales` plus `rate`: the currency's rate of that day, else of its latest earlier day.

    An as-of join expressed as two broadcast equi-joins: the sale day is clamped to the
    currency's last rate day, then looked up in the daily calendar. Sales never move.
    """
    bounds = (
        latest.groupBy("currency").agg(
            F.min("rate_date").alias("_first_day"), F.max("rate_date").alias("_last_day")
        ).withColumnRenamed("currency", "_b_currency")
    )
    calendar = (
        daily_rate_calendar(latest).withColumnRenamed("currency", "_c_currency")
    )
    with_bounds = sales.join(bounds, sales["currency"] == bounds["_b_currency"], "left")
    lookup_day = F.when(F.col(day_col) >= F.col("_first_day"), F.least(F.col(day_col), F.col("_last_day")))
    keyed = with_bounds.withColumn("_lookup_day", lookup_day)
    joined = keyed.join(
        calendar,
        (keyed["currency"] == calendar["_c_currency"]) & (keyed["_lookup_day"] == calendar["day"]),
        "left",
    )
    return joined.drop("_b_currency", "_first_day", "_last_day", "_lookup_day", "_c_currency", "day")


def usd_amount_reconciliation(raw: DataFrame, latest: DataFrame) -> DataFrame:
    """Each sale's dollar amount recomputed from its local amount and rate, and the difference."""
    sales = raw.filter(
        F.col("utc_date").isNotNull() & F.col("amount_paid").isNotNull() & F.col("amount_paid_usd").isNotNull()
    ).select("_id", "currency", "amount_paid", "amount_paid_usd", epoch_to_date("utc_date").alias("sale_day"))
    rated = rate_as_of(sales, latest, "sale_day")
    expected = F.col("amount_paid") * F.col("rate")
    return rated.select(
        "_id",
        "currency",
        "amount_paid",
        "amount_paid_usd",
        expected.alias("expected_usd"),
        (F.col("amount_paid_usd") - expected).alias("diff"),
    )


# Deliveries published before this instant form the first upsert, the rest the second.
SECOND_DELIVERY_FROM = "2021-04-15 00:00:00"


def run_latest_usd_rates(spark: SparkSession, root: str) -> DataFrame:
    """Upserts the rate rows into a fresh rates table in two deliveries, by publication time,
    so revisions published later replace rates stored by the first delivery."""
    from marketlake.session import scratch_folder

    location = scratch_folder(spark, "usd-rates")
    table = f"usd_rates_{location.rsplit('-', 1)[-1]}"  # of this run alone; standing tables stay
    rates = read_usd_rates(spark, root)
    first = F.col("published_at") < F.to_timestamp(F.lit(SECOND_DELIVERY_FROM))
    upsert_latest_rates(spark, rates.filter(first), "rates", table, location)
    return upsert_latest_rates(spark, rates.filter(~first), "rates", table, location)


def run_usd_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return usd_amount_reconciliation(read_sale_events(spark, root), latest_usd_rates(read_usd_rates(spark, root)))


# The same reports stated in DuckDB SQL over the raw tables; the tests compare the two.

LATEST_CTE = """
latest AS (
  SELECT currency, rate_date, arg_max(usd_per_unit, published_at) AS usd_per_unit,
         max(published_at) AS published_at
  FROM usd_rates GROUP BY 1, 2
)
"""
LATEST_USD_RATES_SQL = f"WITH {LATEST_CTE.strip()}\nSELECT * FROM latest"
USD_AMOUNT_RECONCILIATION_SQL = f"""
WITH {LATEST_CTE.strip()},
s AS (
  SELECT _id, currency, amount_paid, amount_paid_usd,
         CAST(DATE '1970-01-01' + CAST(floor(utc_date / 86400) AS INTEGER) AS DATE) AS sale_day
  FROM sale_events
  WHERE utc_date IS NOT NULL AND amount_paid IS NOT NULL AND amount_paid_usd IS NOT NULL
)
SELECT s._id, s.currency, s.amount_paid, s.amount_paid_usd,
       s.amount_paid * r.usd_per_unit AS expected_usd,
       s.amount_paid_usd - s.amount_paid * r.usd_per_unit AS diff
FROM s ASOF LEFT JOIN latest r ON s.currency = r.currency AND s.sale_day >= r.rate_date
"""
