"""Cleaning and id rules: the cleaned sale rows, repeated id prefixes and unambiguous sales.

A sale id is identified by its prefix before the first '&' (`intId`). When two rows share a
prefix nobody can tell which sale is real, so every row of such a prefix is removed, exact
re-deliveries included; keeping one copy would publish a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import epoch_to_date, id_prefix, mask_quotes, text_to_epoch
from marketlake.schemas import CLEAN_SALES_COLUMNS


def sale_date(df: DataFrame, column: str = "utc_date"):
    """The UTC date of a sale time, whatever type the export gave it.

    Numbers are epoch seconds, text is parsed as epoch or ISO text, dates stay, and timestamps are
    truncated in the session zone (they carry no zone of their own).
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.NumericType):
        return epoch_to_date(c)
    if isinstance(dtype, T.StringType):
        return epoch_to_date(text_to_epoch(c))
    if isinstance(dtype, T.DateType):
        return c
    return F.to_date(c)


def with_id_prefix(raw: DataFrame) -> DataFrame:
    """Rows with a non-NULL `_id`, with their `intId` prefix as an extra column."""
    return raw.filter(F.col("_id").isNotNull()).withColumn("intId", id_prefix("_id"))


# The tag columns of the cleaned table and the raw columns they can be copied from.
TAG_SOURCES = {"ST": "slug_type", "IT": "item_type", "AOF": "amount_over_fmt"}


def _tag(raw: DataFrame, tag: str, from_source: bool):
    source = TAG_SOURCES[tag]
    if from_source and source in raw.columns:
        return F.col(source).cast("string").alias(tag)
    return F.lit(source if tag != "AOF" else "amount_over_format").alias(tag)


def clean_sales(raw: DataFrame, tags_from_source: bool = False) -> DataFrame:
    """The cleaned sale rows: one per raw row with an id, repeats kept, 14 columns.

    `ST`, `IT` and `AOF` are the constant tags 'slug_type', 'item_type' and 'amount_over_format';
    with `tags_from_source` they copy the raw `slug_type`, `item_type` and `amount_over_fmt`
    instead. Artist and album names have every '"' replaced by '*', so names differing only
    there merge. Rows without an id cannot be attributed to a sale and are left out.
    """
    return raw.filter(F.col("_id").isNotNull()).select(
        id_prefix("_id").alias("intId"),
        F.col("_id"),
        sale_date(raw).alias("datetime"),
        F.col("country_code").cast("string"),
        _tag(raw, "ST", tags_from_source),
        _tag(raw, "IT", tags_from_source),
        F.col("item_price").cast("double"),
        F.col("amount_paid_usd").cast("double"),
        F.col("currency").cast("string"),
        _tag(raw, "AOF", tags_from_source),
        F.col("art_id").cast("double"),
        F.col("releases").cast("double"),
        mask_quotes("artist_name").alias("artist_name"),
        mask_quotes("album_title").alias("album_title"),
    )


def duplicate_ids(clean: DataFrame) -> DataFrame:
    """Id prefixes on more than one cleaned row, with their row count.

    A partial aggregate runs before the shuffle, so even a prefix carried by a large share of all
    rows reaches the reducer as one row per map task.
    """
    return (
        clean.groupBy("intId")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


def drop_ambiguous_ids(rows: DataFrame) -> DataFrame:
    """Rows (with an `intId` column) whose prefix occurs on exactly one row.

    One aggregation by prefix counts its rows and keeps any one of them: the only one, if the count
    is 1. So the rows are read and shuffled once, a prefix on very many rows is one row per map task
    before the shuffle, and columns that the caller doesn't use are never read.
    """
    kept = [F.any_value(c).alias(c) for c in rows.columns if c != "intId"]
    by_id = rows.groupBy("intId").agg(F.count(F.lit(1)).alias("_rows"), *kept)
    return by_id.filter(F.col("_rows") == 1).select(*rows.columns)


def unique_sales(clean: DataFrame) -> DataFrame:
    """Cleaned sales whose id prefix is unambiguous; all copies of a repeated prefix are gone."""
    return drop_ambiguous_ids(clean).select(*CLEAN_SALES_COLUMNS)


def raw_rows_with_unique_ids(raw: DataFrame) -> DataFrame:
    """Raw rows (all raw columns plus `intId`) that the unambiguous sales keep.

    Reports that need raw columns the cleaned table drops (item type, paid amount, description)
    start here, so they apply exactly the same id rule as the published sales.
    """
    return drop_ambiguous_ids(with_id_prefix(raw))
