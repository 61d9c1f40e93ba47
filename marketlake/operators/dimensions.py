"""The country lookup and the published sales table.

Countries are numbered busiest first from 0 (`cc_ref`), ties broken by code with NULL last, so
the numbering is reproducible and "active countries" form a prefix of the key range. Tables
partitioned on `cc_ref` can then prune inactive countries with a single range predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import plain_decimal_to_double, range_bucket
from marketlake.schemas import COUNTRY_REF_COLUMNS, SALES_COLUMNS


def country_code_ref(unique: DataFrame) -> DataFrame:
    """One row per country code (NULL is a group) with its sales count and 0-based rank.

    The window has no partition key on purpose: it runs after the aggregation, over one row per
    distinct code, which is a few hundred rows whatever the number of sales.
    """
    counts = unique.groupBy("country_code").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("count", "country_code", country_number("count").alias("cc_ref")).select(*COUNTRY_REF_COLUMNS)


def country_number(count: str) -> Column:
    """The 0-based rank of a row per country by its number of sales, ties by code with NULL last."""
    order = Window.orderBy(F.desc_nulls_last(count), F.asc_nulls_last("country_code"))
    return (F.row_number().over(order) - 1).cast("long")


def with_country_number(rows: DataFrame, refs: DataFrame) -> DataFrame:
    """Rows with a `country_code` and their country's `cc_ref`; rows without a country are dropped.

    Reports group by code first and number the groups, so that no single sale is shuffled for it.
    """
    return rows.join(refs.filter(F.col("country_code").isNotNull()).select("country_code", "cc_ref"), "country_code")


def attach_country_ref(unique: DataFrame, refs: DataFrame) -> DataFrame:
    """The published sales: unambiguous sales with a country, plus that country's `cc_ref`.

    Sales without a country are dropped although the NULL group has a number. The lookup holds one
    row per distinct code; the planner broadcasts it when its measured size is below the broadcast
    threshold (always, once the lookup is a written table) and shuffles both sides otherwise.
    """
    return with_country_number(unique, refs).select(*SALES_COLUMNS)


def max_country_ref(refs: DataFrame) -> DataFrame:
    """The largest country number, which bounds the range partitioning of the sales tables."""
    return refs.agg(F.max("cc_ref").cast("long").alias("max_cc_ref"))


def activity_cutoff(refs: DataFrame, min_sales_exclusive: int = 20) -> DataFrame:
    """The last country number with strictly more than `min_sales_exclusive` sales, else 0.

    The fallback 0 keeps the busiest country when none passes, which a semi join would lose.
    """
    return refs.filter(F.col("count") > min_sales_exclusive).agg(
        F.coalesce(F.max("cc_ref"), F.lit(0)).cast("long").alias("cutoff")
    )


def numeric_intid(unique: DataFrame) -> DataFrame:
    """Each unambiguous id prefix with the double it becomes when read as a number.

    Distinct texts such as '1.50' and '1.5' share a value, which is why ids stay text elsewhere.
    """
    return unique.select("intId", plain_decimal_to_double("intId").alias("intId_value"))


def range_bucket_counts(refs: DataFrame, step: int = 1) -> DataFrame:
    """Published sales per integer range bucket over the bounds 0, step, ..., max cc_ref.

    The lookup already counts the sales of each country, and all sales of a country share a bucket.
    The upper bound is a scalar subquery, evaluated once and inlined into the bucket expression.
    """
    upper = max_country_ref(refs).scalar()
    return (
        refs.filter(F.col("country_code").isNotNull())
        .select("count", "cc_ref", range_bucket("cc_ref", 0, upper, step).alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("sales"),
            F.min("cc_ref").alias("min_cc_ref"),
            F.max("cc_ref").alias("max_cc_ref"),
        )
    )
