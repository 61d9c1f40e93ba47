"""The second, all-text sales feed: typing it, combining it with the main table and finding
sales sent through both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import id_prefix, plain_decimal_to_double, text_to_epoch
from marketlake.operators.aggregates import rows
from marketlake.plans import duckdb_sql as R
from marketlake.plans.models import sales_layers, spend_by_country
from marketlake.schemas import RAW_SALE_COLUMNS
from marketlake.sources.tables import read_sale_events, read_sale_feed_text


def _number(c: str):
    return plain_decimal_to_double(F.trim(F.col(c)))


def feed_text_typed(feed: DataFrame) -> DataFrame:
    """The text feed in the raw sale types; values that cannot be read become NULL, no row fails.

    Times may be epoch seconds, 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SSZ' or a bare date, all
    UTC. Codes and amounts are trimmed; placeholders such as 'NA' or 'N/A' are not numbers.
    """
    code = F.trim(F.col("country_code"))
    return feed.select(
        F.col("_id"),
        text_to_epoch("utc_date").alias("utc_date"),
        F.when(code != "", code).alias("country_code"),
        _number("item_price").alias("item_price"),
        _number("amount_paid_usd").alias("amount_paid_usd"),
        F.upper(F.trim(F.col("currency"))).alias("currency"),
        _number("art_id").alias("art_id"),
        _number("releases").alias("releases"),
        F.col("artist_name"),
        F.col("album_title"),
        F.col("slug_type"),
        F.col("item_type"),
    )


def union_sale_feeds(events: DataFrame, typed_feed: DataFrame) -> DataFrame:
    """Both feeds as one table matched by column name, repeats kept, tagged 'events' or 'feed'."""
    return events.select(*RAW_SALE_COLUMNS, F.lit("events").alias("source")).unionByName(
        typed_feed.select(*RAW_SALE_COLUMNS, F.lit("feed").alias("source"))
    )


def cross_feed_repeats(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Id prefixes present in both feeds, with their row count in each.

    Each side is reduced to one row per prefix before the join.
    """

    def per_prefix(df: DataFrame, name: str) -> DataFrame:
        return (
            df.filter(F.col("_id").isNotNull())
            .groupBy(id_prefix("_id").alias("intId"))
            .agg(rows().alias(name))
        )

    return per_prefix(events, "events_rows").join(per_prefix(feed, "feed_rows"), "intId", "inner")


def country_facts_both_feeds(union: DataFrame) -> DataFrame:
    """Country spend over both feeds, applying the id rule and country numbering to all rows."""
    layers = sales_layers(union)
    return spend_by_country(layers.located, layers.refs)


def run_feed_text_typed(spark: SparkSession, root: str) -> DataFrame:
    return feed_text_typed(read_sale_feed_text(spark, root))


def run_union_sale_feeds(spark: SparkSession, root: str) -> DataFrame:
    return union_sale_feeds(read_sale_events(spark, root), run_feed_text_typed(spark, root))


def run_cross_feed_repeats(spark: SparkSession, root: str) -> DataFrame:
    return cross_feed_repeats(read_sale_events(spark, root), read_sale_feed_text(spark, root))


def run_country_facts_both_feeds(spark: SparkSession, root: str) -> DataFrame:
    return country_facts_both_feeds(run_union_sale_feeds(spark, root).drop("source"))


# The same reports stated in DuckDB SQL over the raw tables; the tests compare the two.

_PLAIN = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_PLAIN}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


_EPOCH = f"""CASE
  WHEN regexp_full_match(trim(utc_date), {_PLAIN}) THEN TRY_CAST(trim(utc_date) AS DOUBLE)
  WHEN regexp_full_match(trim(utc_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}|T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z)')
    THEN epoch(TRY_CAST(replace(replace(trim(utc_date), 'T', ' '), 'Z', '') AS TIMESTAMP))
  WHEN regexp_full_match(trim(utc_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN epoch(CAST(TRY_CAST(trim(utc_date) AS DATE) AS TIMESTAMP))
END"""

FEED_TYPED_CTE = f"""
feed_typed AS (
  SELECT _id, CAST({_EPOCH} AS DOUBLE) AS utc_date,
         CASE WHEN trim(country_code) <> '' THEN trim(country_code) END AS country_code,
         {_num('item_price')} AS item_price, {_num('amount_paid_usd')} AS amount_paid_usd,
         upper(trim(currency)) AS currency, {_num('art_id')} AS art_id, {_num('releases')} AS releases,
         artist_name, album_title, slug_type, item_type
  FROM sale_feed_text
)
"""

_COLS = ", ".join(RAW_SALE_COLUMNS)
UNION_CTE = f"""
union_feeds AS (
  SELECT {_COLS}, 'events' AS source FROM sale_events
  UNION ALL
  SELECT {_COLS}, 'feed' AS source FROM feed_typed
)
"""

FEED_TEXT_TYPED_SQL = f"WITH {FEED_TYPED_CTE.strip()}\nSELECT * FROM feed_typed"
UNION_SALE_FEEDS_SQL = f"WITH {FEED_TYPED_CTE.strip()},\n{UNION_CTE.strip()}\nSELECT * FROM union_feeds"
CROSS_FEED_REPEATS_SQL = """
SELECT e.intId, e.events_rows, f.feed_rows
FROM (SELECT split_part(_id, '&', 1) AS intId, count(*) AS events_rows FROM sale_events
      WHERE _id IS NOT NULL GROUP BY 1) e
JOIN (SELECT split_part(_id, '&', 1) AS intId, count(*) AS feed_rows FROM sale_feed_text
      WHERE _id IS NOT NULL GROUP BY 1) f ON e.intId = f.intId
"""
COUNTRY_FACTS_BOTH_FEEDS_SQL = (
    f"WITH {FEED_TYPED_CTE.strip()},\n{UNION_CTE.strip()},\n"
    + R.with_sales(
        f"""
        SELECT cc_ref AS ref, country_code, count(*) AS total_transactions,
               {R.money_sum('amount_paid_usd')} AS total_sales_usd,
               {R.money_mean('amount_paid_usd')} AS average_sale_usd
        FROM sales GROUP BY 1, 2
        """
    )
    .replace("WITH ", "", 1)
    .replace("FROM sale_events", "FROM union_feeds")
)
