"""Forecasts of each country's daily number of sales.

A country's level is its mean number of sales a day, in which recent days weigh more. Each weekday has
a factor: the country's own sales on that weekday against its level, held towards the factor of all
countries together, as if `PRIOR_SALES` more had come in the common pattern. So small countries follow
the common week and large ones their own. The forecast is the middle of what a day with that mean
brings, which is below the mean: a country with a sale every third day most likely has none on a given
day.

Days without sales count as zero from the first day of all sales on. Everything is fitted by two
aggregations, over one row per country and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.models import sales_layers
from marketlake.session import scratch_folder
from marketlake.sources.tables import read_sale_events

START = dt.date(2021, 5, 18)
DAYS = 14
#: Days after which a day weighs half.
HALF_LIFE = 28.0
PRIOR_SALES = 50.0


def daily_sales(sales: DataFrame) -> DataFrame:
    """(country_code, day, n) of the sales with a date."""
    dated = sales.where("datetime IS NOT NULL AND country_code IS NOT NULL")
    return dated.groupBy("country_code", F.col("datetime").alias("day")).agg(F.count("*").alias("n"))


def forecast_sales(daily: DataFrame, start: dt.date = START, days: int = DAYS) -> DataFrame:
    """(country_code, sale_date, predicted_sales) for `days` days from `start`, learned from the days
    before it, for every country that has any."""
    past = daily.where(F.col("day") < F.lit(start))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(start), "day") / HALF_LIFE)
    weekday = F.weekday("day")
    first = past.agg(F.min("day").alias("first"))
    calendar = first.where("first IS NOT NULL").select(F.explode(F.sequence("first", F.date_sub(F.lit(start), 1))).alias("day"))
    # The weight of each weekday, and of the whole past, if there are sales every day.
    spans = calendar.groupBy(weekday.alias("weekday")).agg(F.sum(weight).alias("span"))
    spans = spans.withColumn("whole", F.lit(spans.agg(F.sum("span")).scalar()))
    sold = past.groupBy("country_code", weekday.alias("weekday")).agg(F.sum(F.col("n") * weight).alias("sold"))
    common = sold.groupBy("weekday").agg(F.sum("sold").alias("all_sold")).join(spans, "weekday", "right")
    total = sold.agg(F.sum("sold")).scalar()
    common = common.select("weekday", "span", "whole", (F.coalesce("all_sold", F.lit(0.0)) * F.col("whole") / (F.col("span") * total)).alias("common"))
    level = sold.groupBy("country_code").agg(F.map_from_entries(F.collect_list(F.struct("weekday", "sold"))).alias("own"), F.sum("sold").alias("total"))
    dates = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days - 1)))).alias("sale_date")
    ahead = level.select("*", dates).withColumn("weekday", F.weekday("sale_date")).join(common, "weekday")
    mean = F.col("total") / F.col("whole")
    own = F.coalesce(F.col("own")[F.col("weekday")], F.lit(0.0))
    factor = (own + PRIOR_SALES * F.col("common")) / (mean * F.col("span") + PRIOR_SALES)
    return ahead.select("country_code", "sale_date", F.greatest(mean * factor - 1 / 3, F.lit(0.0)).alias("predicted_sales"))


def forecast_errors(daily: DataFrame, forecast: DataFrame, start: dt.date = START) -> DataFrame:
    """The summed absolute error of a forecast, and that of repeating the week before `start`."""
    last_week = daily.where(F.col("day").between(F.date_sub(F.lit(start), 7), F.date_sub(F.lit(start), 1)))
    repeated = last_week.select("country_code", F.weekday("day").alias("weekday"), F.col("n").alias("repeated"))
    actual = daily.withColumnRenamed("day", "sale_date")
    days = forecast.withColumn("weekday", F.weekday("sale_date")).join(actual, ["country_code", "sale_date"], "left").join(repeated, ["country_code", "weekday"], "left")
    n = F.coalesce("n", F.lit(0))
    return days.agg(
        F.sum(F.abs(F.col("predicted_sales") - n)).alias("forecast_error"),
        F.sum(F.abs(F.coalesce("repeated", F.lit(0)) - n)).cast("double").alias("last_week_error"),
    )


def run_forecast_country_sales(spark: SparkSession, root: str) -> DataFrame:
    """The forecast for the last two weeks of May, read back from its table; its error and that of
    repeating the last week are written beside it."""
    path = scratch_folder(spark, "sales-forecast")
    daily_sales(sales_layers(read_sale_events(spark, root)).located).write.parquet(f"{path}/daily")
    daily = spark.read.parquet(f"{path}/daily")
    forecast_sales(daily).write.parquet(f"{path}/forecast")
    forecast = spark.read.parquet(f"{path}/forecast")
    forecast_errors(daily, forecast).write.parquet(f"{path}/errors")
    return forecast
