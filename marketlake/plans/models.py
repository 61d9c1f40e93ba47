"""The nine reporting models: staging views and fact tables over the published sales.

What each country spends (`country_facts`, `country_facts_view`), which artists lead each active
country by revenue and by mean sale (`artist_facts`, `artist_max_sales_facts`,
`artist_max_avg_facts`) and both leaders side by side (`complete_artist_by_country`). Thresholds
are parameters: countries need strictly more than 20 sales to be active and strictly more than 100
to be listed in `country_facts_view`.

Every model is a function of DataFrames, so a caller composing several models gets one Catalyst
plan; the build job materializes them as views and tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import to_money
from marketlake.operators.aggregates import money_mean, money_sum
from marketlake.operators.cleaning import clean_sales, unique_sales
from marketlake.operators.dimensions import activity_cutoff, attach_country_ref, country_code_ref, with_country_number
from marketlake.operators.ranking import winners_or_null
from marketlake.plans import duckdb_sql as R

ACTIVE_COUNTRY_MIN_SALES = 20
LISTED_COUNTRY_MIN_SALES = 100


@dataclass(frozen=True)
class SalesLayers:
    """The cleaned rows, the unambiguous rows, the country lookup and the published sales."""

    clean: DataFrame
    unique: DataFrame
    refs: DataFrame
    sales: DataFrame

    @property
    def located(self) -> DataFrame:
        """The sales with a country, for reports that don't need its number."""
        return self.unique.filter(F.col("country_code").isNotNull())


def sales_layers(raw: DataFrame) -> SalesLayers:
    clean = clean_sales(raw)
    unique = unique_sales(clean)
    refs = country_code_ref(unique)
    return SalesLayers(clean, unique, refs, attach_country_ref(unique, refs))


def stg_country_code_ref(refs: DataFrame) -> DataFrame:
    """The country lookup, unchanged."""
    return refs.select("count", "country_code", "cc_ref")


def stg_sales_by_country(sales: DataFrame) -> DataFrame:
    """Every published sale as (country number, exact dollar amount, country code)."""
    return sales.select(
        F.col("cc_ref").cast("long"),
        to_money("amount_paid_usd").alias("amount_paid_usd"),
        F.col("country_code").cast("string"),
    )


def stg_higher_activity_countries(
    sales: DataFrame,
    refs: DataFrame,
    min_sales_exclusive: int = ACTIVE_COUNTRY_MIN_SALES,
    ordered: bool = True,
) -> DataFrame:
    """Sales of active countries: `cc_ref` at or below the activity cutoff.

    The cutoff is a scalar subquery over the lookup, evaluated in the same run; on a table
    partitioned by `cc_ref` it becomes a partition filter, so inactive countries are not read.
    """
    cutoff = activity_cutoff(refs, min_sales_exclusive).scalar()
    active = sales.filter(F.col("cc_ref") <= cutoff)
    if ordered:  # the id splits an artist with very many sales over several sorting tasks
        active = active.orderBy(F.asc("cc_ref"), F.asc("artist_name"), F.asc("intId"))
    return active.select(
        F.col("cc_ref").cast("long"),
        F.col("artist_name").cast("string"),
        to_money("amount_paid_usd").alias("amount_paid_usd"),
        F.col("country_code").cast("string"),
    )


def country_facts(stg_sales: DataFrame, ordered: bool = True) -> DataFrame:
    """Per country number: sales (NULL amounts counted), exact mean and total, highest mean first."""
    out = stg_sales.groupBy("cc_ref").agg(
        F.count("cc_ref").alias("total_transactions"),
        money_mean().alias("average_sale_usd"),
        money_sum().alias("total_sales_usd"),
    )
    out = out.select(
        F.col("cc_ref").alias("ref"), "total_transactions", "average_sale_usd", "total_sales_usd"
    )
    return out.orderBy(F.desc("average_sale_usd")) if ordered else out


def spend_by_country(sales: DataFrame, refs: DataFrame) -> DataFrame:
    """The facts of `country_facts` with the country's code, from sales without a country number."""
    facts = sales.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum().alias("total_sales_usd"),
        money_mean().alias("average_sale_usd"),
    )
    return with_country_number(facts, refs).select(
        F.col("cc_ref").alias("ref"), "country_code", "total_transactions", "total_sales_usd", "average_sale_usd"
    )


def country_facts_view(
    facts: DataFrame,
    refs: DataFrame,
    min_sales_exclusive: int = LISTED_COUNTRY_MIN_SALES,
    ordered: bool = True,
) -> DataFrame:
    """Countries with strictly more than `min_sales_exclusive` sales, with their code."""
    lookup = refs.select(F.col("cc_ref").alias("_lookup_ref"), F.col("country_code").alias("cc"))
    out = (
        facts.filter(F.col("total_transactions") > min_sales_exclusive)
        .join(lookup, F.col("ref") == F.col("_lookup_ref"), "left")
        .select(
            "ref",
            "total_transactions",
            F.col("average_sale_usd").alias("avg_sale_usd"),
            "total_sales_usd",
            "cc",
        )
    )
    return out.orderBy(F.desc("avg_sale_usd")) if ordered else out


def artist_facts(stg_active: DataFrame, ordered: bool = True) -> DataFrame:
    """Revenue and exact mean sale per (country number, artist); a NULL artist is a group."""
    out = stg_active.groupBy("cc_ref", "artist_name").agg(
        money_sum().alias("total_sales_usd"), money_mean().alias("avg_sales_usd")
    )
    out = out.select("cc_ref", F.col("artist_name").alias("artist"), "total_sales_usd", "avg_sales_usd")
    return out.orderBy(F.asc("cc_ref"), F.desc("total_sales_usd")) if ordered else out


def artist_max_sales_facts(facts: DataFrame, ordered: bool = True) -> DataFrame:
    """Every artist tied for the largest revenue in each country; (ref, NULL, NULL) if none."""
    out = winners_or_null(facts, "cc_ref", "total_sales_usd", "artist").select(
        F.col("cc_ref").alias("ref"), F.col("total_sales_usd").alias("max_sales_usd"), "artist"
    )
    return out.orderBy("ref") if ordered else out


def artist_max_avg_facts(facts: DataFrame, ordered: bool = True) -> DataFrame:
    """Every artist tied for the largest 9-place mean sale in each country; one sale can win."""
    out = winners_or_null(facts, "cc_ref", "avg_sales_usd", "artist").select(
        F.col("cc_ref").alias("ref"), F.col("avg_sales_usd").alias("max_avg_usd"), "artist"
    )
    return out.orderBy("ref") if ordered else out


def complete_artist_by_country(
    refs: DataFrame, max_sales: DataFrame, max_avg: DataFrame, ordered: bool = True
) -> DataFrame:
    """Both leaders of each country side by side: m revenue and n mean winners give m x n rows.

    The lookup is right-joined to the revenue winners and the result right-joined to the mean
    winners, both on the lookup's number, so a mean winner whose country lacks a lookup row or a
    revenue winner still appears, with NULL country and revenue leader.
    """
    lookup = refs.select(F.col("cc_ref").alias("_l_ref"), F.col("country_code").alias("_l_code"))
    totals = max_sales.select(F.col("ref").alias("_t_ref"), F.col("artist").alias("highest_selling"))
    means = max_avg.select(F.col("ref").alias("_a_ref"), F.col("artist").alias("highest_average"))
    first = lookup.join(totals, F.col("_l_ref") == F.col("_t_ref"), "right")
    out = first.join(means, F.col("_l_ref") == F.col("_a_ref"), "right").select(
        F.col("_l_ref").alias("ref"),
        F.col("_l_code").alias("country_code"),
        "highest_selling",
        "highest_average",
    )
    return out.orderBy("ref") if ordered else out


@dataclass(frozen=True)
class Models:
    stg_country_code_ref: DataFrame
    stg_sales_by_country: DataFrame
    stg_higher_activity_countries: DataFrame
    country_facts: DataFrame
    country_facts_view: DataFrame
    artist_facts: DataFrame
    artist_max_sales_facts: DataFrame
    artist_max_avg_facts: DataFrame
    complete_artist_by_country: DataFrame


def all_models(
    sales: DataFrame,
    refs: DataFrame,
    active_min_sales: int = ACTIVE_COUNTRY_MIN_SALES,
    listed_min_sales: int = LISTED_COUNTRY_MIN_SALES,
) -> Models:
    """The nine models over one published sales table and its lookup, ordered as published."""
    stg_sales = stg_sales_by_country(sales)
    stg_active = stg_higher_activity_countries(sales, refs, active_min_sales, ordered=False)
    facts = country_facts(stg_sales, ordered=False)
    a_facts = artist_facts(stg_active, ordered=False)
    max_sales = artist_max_sales_facts(a_facts, ordered=False)
    max_avg = artist_max_avg_facts(a_facts, ordered=False)
    return Models(
        stg_country_code_ref=stg_country_code_ref(refs),
        stg_sales_by_country=stg_sales,
        stg_higher_activity_countries=stg_higher_activity_countries(sales, refs, active_min_sales),
        country_facts=facts.orderBy(F.desc("average_sale_usd")),
        country_facts_view=country_facts_view(facts, refs, listed_min_sales),
        artist_facts=a_facts.orderBy(F.asc("cc_ref"), F.desc("total_sales_usd")),
        artist_max_sales_facts=max_sales.orderBy("ref"),
        artist_max_avg_facts=max_avg.orderBy("ref"),
        complete_artist_by_country=complete_artist_by_country(refs, max_sales, max_avg),
    )


MODEL_NAMES = [
    "stg_country_code_ref",
    "stg_sales_by_country",
    "stg_higher_activity_countries",
    "country_facts",
    "country_facts_view",
    "artist_facts",
    "artist_max_sales_facts",
    "artist_max_avg_facts",
    "complete_artist_by_country",
]
VIEW_MODELS = MODEL_NAMES[:3]
TABLE_MODELS = MODEL_NAMES[3:]


# The same models stated in DuckDB SQL over the raw tables; the tests compare the two.

_MODEL_CTES = f"""
stg_sales AS (
  SELECT cc_ref, {R.money('amount_paid_usd')} AS amount_paid_usd, country_code FROM sales
),
cutoff AS (
  SELECT coalesce(max(cc_ref), 0) AS cutoff FROM country_code_ref WHERE count > 20
),
stg_active AS (
  SELECT cc_ref, artist_name, {R.money('amount_paid_usd')} AS amount_paid_usd, country_code
  FROM sales WHERE cc_ref <= (SELECT cutoff FROM cutoff)
),
c_facts AS (
  SELECT cc_ref AS ref, count(cc_ref) AS total_transactions,
         {R.money_mean('amount_paid_usd')} AS average_sale_usd,
         sum(amount_paid_usd) AS total_sales_usd
  FROM stg_sales GROUP BY cc_ref
),
a_facts AS (
  SELECT cc_ref, artist_name AS artist, sum(amount_paid_usd) AS total_sales_usd,
         {R.money_mean('amount_paid_usd')} AS avg_sales_usd
  FROM stg_active GROUP BY cc_ref, artist_name
),
max_sales AS (
  SELECT m.ref, m.max_sales_usd, f.artist
  FROM (SELECT cc_ref AS ref, max(total_sales_usd) AS max_sales_usd FROM a_facts GROUP BY cc_ref) m
  LEFT JOIN a_facts f ON m.ref = f.cc_ref AND m.max_sales_usd = f.total_sales_usd
),
max_avg AS (
  SELECT m.ref, m.max_avg_usd, f.artist
  FROM (SELECT cc_ref AS ref, max(avg_sales_usd) AS max_avg_usd FROM a_facts GROUP BY cc_ref) m
  LEFT JOIN a_facts f ON m.ref = f.cc_ref AND m.max_avg_usd = f.avg_sales_usd
)
"""

STG_COUNTRY_CODE_REF_SQL = R.with_sales("SELECT count, country_code, cc_ref FROM country_code_ref")
STG_SALES_BY_COUNTRY_SQL = R.with_sales("SELECT * FROM stg_sales", _MODEL_CTES)
STG_HIGHER_ACTIVITY_COUNTRIES_SQL = R.with_sales(
    "SELECT * FROM stg_active ORDER BY cc_ref ASC NULLS FIRST, artist_name ASC NULLS FIRST", _MODEL_CTES
)
COUNTRY_FACTS_SQL = R.with_sales(
    "SELECT * FROM c_facts ORDER BY average_sale_usd DESC NULLS LAST", _MODEL_CTES
)
COUNTRY_FACTS_VIEW_SQL = R.with_sales(
    """
    SELECT f.ref, f.total_transactions, f.average_sale_usd AS avg_sale_usd, f.total_sales_usd,
           r.country_code AS cc
    FROM c_facts f LEFT JOIN country_code_ref r ON f.ref = r.cc_ref
    WHERE f.total_transactions > 100
    ORDER BY avg_sale_usd DESC NULLS LAST
    """,
    _MODEL_CTES,
)
ARTIST_FACTS_SQL = R.with_sales(
    "SELECT * FROM a_facts ORDER BY cc_ref ASC NULLS FIRST, total_sales_usd DESC NULLS LAST", _MODEL_CTES
)
ARTIST_MAX_SALES_FACTS_SQL = R.with_sales("SELECT * FROM max_sales ORDER BY ref", _MODEL_CTES)
ARTIST_MAX_AVG_FACTS_SQL = R.with_sales("SELECT * FROM max_avg ORDER BY ref", _MODEL_CTES)
COMPLETE_ARTIST_BY_COUNTRY_SQL = R.with_sales(
    """
    SELECT r.cc_ref AS ref, r.country_code, t.artist AS highest_selling, a.artist AS highest_average
    FROM country_code_ref r
    RIGHT JOIN max_sales t ON r.cc_ref = t.ref
    RIGHT JOIN max_avg a ON r.cc_ref = a.ref
    ORDER BY 1
    """,
    _MODEL_CTES,
)
