"""Reading the raw tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import COUNTRY_CODES, SALE_EVENTS, SALE_FEED_TEXT, USD_RATES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Scan `<root>/<name>.parquet`, selecting `columns` in that order when given.

    The select sits directly on the scan, so Parquet reads only those columns.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sale_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales in the declared column order and types."""
    return _typed(read_table(spark, root, "sale_events"), SALE_EVENTS)


def read_sale_feed_text(spark: SparkSession, root: str) -> DataFrame:
    """The second sales feed, every field as text."""
    return _typed(read_table(spark, root, "sale_feed_text"), SALE_FEED_TEXT)


def read_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """The country dictionary: code, name, local currency and EU membership."""
    return _typed(read_table(spark, root, "country_codes"), COUNTRY_CODES)


def read_usd_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily USD rate deliveries, revisions and repeats included."""
    return _typed(read_table(spark, root, "usd_rates"), USD_RATES)
