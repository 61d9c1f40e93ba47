"""Sales reports over the published and unambiguous sales: trends, leaders and mixes.

Every report aggregates first and does any windowing or dictionary join on the aggregated rows,
so the only shuffle that sees individual sales is a partial-aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import monday_of, to_money
from marketlake.operators.aggregates import money_mean, money_sum, rows
from marketlake.operators.cleaning import raw_rows_with_unique_ids
from marketlake.operators.dimensions import with_country_number
from marketlake.operators.ranking import top_with_ties
from marketlake.plans import duckdb_sql as R
from marketlake.plans.models import sales_layers, spend_by_country
from marketlake.sources.tables import read_country_codes, read_sale_events


def daily_country_sales(sales: DataFrame) -> DataFrame:
    """Sales and dollar revenue per country and day; a NULL date is its own group."""
    return sales.groupBy("country_code", F.col("datetime").alias("sale_date")).agg(
        rows().alias("sales"), money_sum().alias("total_usd")
    )


def monthly_artist_revenue(unique: DataFrame) -> DataFrame:
    """Sales and dollar revenue per artist and calendar month, across all countries."""
    return unique.groupBy("artist_name", F.trunc("datetime", "month").alias("month")).agg(
        rows().alias("sales"), money_sum().alias("total_usd")
    )


def top3_artists_by_country(sales: DataFrame, refs: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-earning artists of every country, ties kept (so possibly more than k)."""
    totals = sales.groupBy("country_code", F.col("artist_name").alias("artist")).agg(
        money_sum().alias("total_sales_usd")
    )
    top = top_with_ties(totals, ["country_code"], "total_sales_usd", k=k, rank_col="rank")
    return with_country_number(top, refs).select(
        "cc_ref", "country_code", "artist", "total_sales_usd", "rank"
    )


def top_artist_by_sale_count(sales: DataFrame, refs: DataFrame) -> DataFrame:
    """The artists with the most sales (by number) in every country, ties kept."""
    counts = sales.groupBy("country_code", F.col("artist_name").alias("artist")).agg(rows().alias("sales"))
    top = top_with_ties(counts, ["country_code"], "sales", k=1)
    return with_country_number(top, refs).select("cc_ref", "country_code", "artist", "sales")


def item_type_mix_by_country(raw_unique: DataFrame) -> DataFrame:
    """Share of each item type among a country's sales."""
    counts = (
        raw_unique.filter(F.col("country_code").isNotNull())
        .groupBy("country_code", "item_type")
        .agg(rows().alias("sales"))
    )
    per_country = Window.partitionBy("country_code")
    return counts.withColumn("share", F.col("sales") / F.sum("sales").over(per_country))


def currency_mix_by_country(unique: DataFrame) -> DataFrame:
    """Sales and dollars per pricing currency within each country."""
    return (
        unique.filter(F.col("country_code").isNotNull())
        .groupBy("country_code", "currency")
        .agg(rows().alias("sales"), money_sum().alias("total_usd"))
    )


def overpay_share_by_country(raw_unique: DataFrame) -> DataFrame:
    """Share of priced sales (price above 0) where the buyer paid more than the price."""
    priced = F.col("item_price") > 0
    overpaid = priced & (F.col("amount_paid") > F.col("item_price"))
    out = (
        raw_unique.filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(
            F.count(F.when(priced, 1)).alias("priced_sales"),
            F.count(F.when(overpaid, 1)).alias("overpaid_sales"),
        )
        .filter(F.col("priced_sales") > 0)
    )
    return out.withColumn("overpay_share", F.col("overpaid_sales") / F.col("priced_sales"))


def artist_country_reach(sales: DataFrame) -> DataFrame:
    """Per artist: distinct buying countries and sales.

    Two group-bys instead of a distinct aggregate: (artist, country) first, with a partial
    aggregate, then per artist over those far fewer rows.
    """
    pairs = (
        sales.filter(F.col("artist_name").isNotNull())
        .groupBy("artist_name", "country_code")
        .agg(rows().alias("n"))
    )
    return pairs.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("countries"), F.sum("n").cast("long").alias("sales")
    )


def sales_by_eu_membership(sales: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Sales and revenue by EU membership of the buyer's country; unknown codes give NULL.

    Sales are aggregated per code before the dictionary join, so the join sees one row per code.
    """
    per_code = sales.groupBy("country_code").agg(rows().alias("n"), money_sum().alias("usd"))
    dictionary = country_codes.select(F.col("code").alias("country_code"), "eu_member")
    return (
        per_code.join(dictionary, "country_code", "left")
        .groupBy("eu_member")
        .agg(F.sum("n").cast("long").alias("sales"), F.sum("usd").alias("total_usd"))
    )


def running_revenue_by_country(sales: DataFrame) -> DataFrame:
    """Dollar revenue per country and day, with the running total through that day."""
    days = (
        sales.filter(F.col("datetime").isNotNull())
        .groupBy("country_code", F.col("datetime").alias("sale_date"))
        .agg(F.coalesce(money_sum(), to_money(F.lit(0))).alias("day_usd"))
    )
    upto = Window.partitionBy("country_code").orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.withColumn("running_usd", F.sum("day_usd").over(upto))


def weekly_country_trend(sales: DataFrame) -> DataFrame:
    """Dollar revenue per country and week (from Monday) with the change from its previous week."""
    weeks = (
        sales.filter(F.col("datetime").isNotNull())
        .groupBy("country_code", monday_of("datetime").alias("week"))
        .agg(F.coalesce(money_sum(), to_money(F.lit(0))).alias("week_usd"))
    )
    previous = F.lag("week_usd").over(Window.partitionBy("country_code").orderBy("week"))
    # Subtracting two decimal(38,9) values would widen past 38 digits and drop a place; sums of
    # money fit in 37 digits, whose difference keeps all 9 places.
    change = F.col("week_usd").cast("decimal(37,9)") - previous.cast("decimal(37,9)")
    return weeks.withColumn("change_usd", change.cast("decimal(38,9)"))


def country_facts_by_month(sales: DataFrame) -> DataFrame:
    """Spend per country and calendar month: sales, exact total and exact mean sale.

    Sales without a date form their own NULL month, so each country's months add up to its
    lookup count.
    """
    return sales.groupBy("country_code", F.trunc("datetime", "month").alias("month")).agg(
        rows().alias("sales"), money_sum().alias("total_usd"), money_mean().alias("average_sale_usd")
    )


def country_facts_named(facts: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Country spend with the country's code, name, local currency and EU membership.

    Codes missing from the dictionary keep NULL name, currency and membership. The facts are one row
    per country already.
    """
    dictionary = (
        country_codes.select(F.col("code").alias("country_code"), "name", F.col("currency").alias("local_currency"), "eu_member")
    )
    return (
        facts.join(dictionary, "country_code", "left")
        .select(
            "ref", "country_code", "name", "local_currency", "eu_member",
            "total_transactions", "average_sale_usd", "total_sales_usd",
        )
    )


def artist_facts_all_countries(sales: DataFrame) -> DataFrame:
    """Revenue and exact mean sale per country and artist over every country, active or not.

    The batch statement of what the streaming artist facts keep current, for reconciling them.
    """
    return sales.groupBy("country_code", F.col("artist_name").alias("artist")).agg(
        money_sum().alias("total_sales_usd"), money_mean().alias("avg_sales_usd")
    )


def name_your_price_by_country(raw_unique: DataFrame) -> DataFrame:
    """Sales without an asking price (price 0) per country, and the mean dollar amount paid."""
    return (
        raw_unique.filter(F.col("country_code").isNotNull() & (F.col("item_price") == 0))
        .groupBy("country_code")
        .agg(rows().alias("sales"), money_mean().alias("avg_paid_usd"))
    )


def physical_format_revenue(raw_unique: DataFrame) -> DataFrame:
    """Sales and revenue of physical items by format description, across all countries."""
    return (
        raw_unique.filter(F.col("item_type") == "p")
        .groupBy("item_description")
        .agg(rows().alias("sales"), money_sum().alias("total_usd"))
    )


def repeated_rows_report(raw: DataFrame) -> DataFrame:
    """Raw rows delivered more than once with identical content, with their number of copies.

    Grouping on all columns treats NULL as equal to NULL, which is what identical content means.
    """
    return (
        raw.groupBy(*raw.columns)
        .agg(rows().alias("copies"))
        .filter(F.col("copies") > 1)
        .select("_id", "utc_date", "artist_name", "copies")
    )


def run_daily_country_sales(spark: SparkSession, root: str) -> DataFrame:
    return daily_country_sales(sales_layers(read_sale_events(spark, root)).located)


def run_monthly_artist_revenue(spark: SparkSession, root: str) -> DataFrame:
    return monthly_artist_revenue(sales_layers(read_sale_events(spark, root)).unique)


def run_top3_artists_by_country(spark: SparkSession, root: str) -> DataFrame:
    layers = sales_layers(read_sale_events(spark, root))
    return top3_artists_by_country(layers.located, layers.refs)


def run_top_artist_by_sale_count(spark: SparkSession, root: str) -> DataFrame:
    layers = sales_layers(read_sale_events(spark, root))
    return top_artist_by_sale_count(layers.located, layers.refs)


def run_item_type_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    return item_type_mix_by_country(raw_rows_with_unique_ids(read_sale_events(spark, root)))


def run_currency_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    return currency_mix_by_country(sales_layers(read_sale_events(spark, root)).unique)


def run_overpay_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    return overpay_share_by_country(raw_rows_with_unique_ids(read_sale_events(spark, root)))


def run_artist_country_reach(spark: SparkSession, root: str) -> DataFrame:
    return artist_country_reach(sales_layers(read_sale_events(spark, root)).located)


def run_sales_by_eu_membership(spark: SparkSession, root: str) -> DataFrame:
    sales = sales_layers(read_sale_events(spark, root)).located
    return sales_by_eu_membership(sales, read_country_codes(spark, root))


def run_running_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return running_revenue_by_country(sales_layers(read_sale_events(spark, root)).located)


def run_weekly_country_trend(spark: SparkSession, root: str) -> DataFrame:
    return weekly_country_trend(sales_layers(read_sale_events(spark, root)).located)


def run_country_facts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return country_facts_by_month(sales_layers(read_sale_events(spark, root)).located)


def run_country_facts_named(spark: SparkSession, root: str) -> DataFrame:
    layers = sales_layers(read_sale_events(spark, root))
    return country_facts_named(spend_by_country(layers.located, layers.refs), read_country_codes(spark, root))


def run_artist_facts_all_countries(spark: SparkSession, root: str) -> DataFrame:
    return artist_facts_all_countries(sales_layers(read_sale_events(spark, root)).located)


def run_name_your_price_by_country(spark: SparkSession, root: str) -> DataFrame:
    return name_your_price_by_country(raw_rows_with_unique_ids(read_sale_events(spark, root)))


def run_physical_format_revenue(spark: SparkSession, root: str) -> DataFrame:
    return physical_format_revenue(raw_rows_with_unique_ids(read_sale_events(spark, root)))


def run_repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return repeated_rows_report(read_sale_events(spark, root))


# The same reports stated in DuckDB SQL over the raw tables; the tests compare the two.

_SUM = R.money_sum("amount_paid_usd")

DAILY_COUNTRY_SALES_SQL = R.with_sales(
    f"SELECT country_code, datetime AS sale_date, count(*) AS sales, {_SUM} AS total_usd "
    "FROM sales GROUP BY country_code, datetime"
)
MONTHLY_ARTIST_REVENUE_SQL = R.with_sales(
    f"SELECT artist_name, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS sales, "
    f"{_SUM} AS total_usd FROM unique_sales GROUP BY 1, 2"
)
TOP3_ARTISTS_BY_COUNTRY_SQL = R.with_sales(
    f"""
    SELECT cc_ref, country_code, artist, total_sales_usd, CAST(rnk AS INTEGER) AS rank FROM (
      SELECT *, rank() OVER (PARTITION BY cc_ref ORDER BY total_sales_usd DESC) AS rnk FROM (
        SELECT cc_ref, country_code, artist_name AS artist, {_SUM} AS total_sales_usd
        FROM sales GROUP BY 1, 2, 3) t
      WHERE total_sales_usd IS NOT NULL) r
    WHERE rnk <= 3
    """
)
TOP_ARTIST_BY_SALE_COUNT_SQL = R.with_sales(
    """
    SELECT cc_ref, country_code, artist, sales FROM (
      SELECT *, rank() OVER (PARTITION BY cc_ref ORDER BY sales DESC) AS rnk FROM (
        SELECT cc_ref, country_code, artist_name AS artist, count(*) AS sales
        FROM sales GROUP BY 1, 2, 3) t) r
    WHERE rnk = 1
    """
)
ITEM_TYPE_MIX_BY_COUNTRY_SQL = R.with_sales(
    """
    SELECT country_code, item_type, sales, sales / sum(sales) OVER (PARTITION BY country_code) AS share
    FROM (SELECT country_code, item_type, count(*) AS sales FROM raw_unique
          WHERE country_code IS NOT NULL GROUP BY 1, 2) t
    """
)
CURRENCY_MIX_BY_COUNTRY_SQL = R.with_sales(
    f"SELECT country_code, currency, count(*) AS sales, {_SUM} AS total_usd FROM unique_sales "
    "WHERE country_code IS NOT NULL GROUP BY 1, 2"
)
OVERPAY_SHARE_BY_COUNTRY_SQL = R.with_sales(
    """
    SELECT country_code, priced_sales, overpaid_sales, overpaid_sales / priced_sales AS overpay_share
    FROM (SELECT country_code,
                 count(*) FILTER (WHERE item_price > 0) AS priced_sales,
                 count(*) FILTER (WHERE item_price > 0 AND amount_paid > item_price) AS overpaid_sales
          FROM raw_unique WHERE country_code IS NOT NULL GROUP BY 1) t
    WHERE priced_sales > 0
    """
)
ARTIST_COUNTRY_REACH_SQL = R.with_sales(
    "SELECT artist_name, count(DISTINCT country_code) AS countries, count(*) AS sales FROM sales "
    "WHERE artist_name IS NOT NULL GROUP BY 1"
)
SALES_BY_EU_MEMBERSHIP_SQL = R.with_sales(
    f"SELECT c.eu_member, count(*) AS sales, {R.money_sum('s.amount_paid_usd')} AS total_usd "
    "FROM sales s LEFT JOIN country_codes c ON s.country_code = c.code GROUP BY 1"
)
RUNNING_REVENUE_BY_COUNTRY_SQL = R.with_sales(
    f"""
    SELECT country_code, sale_date, day_usd,
           sum(day_usd) OVER (PARTITION BY country_code ORDER BY sale_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_usd
    FROM (SELECT country_code, datetime AS sale_date, coalesce({_SUM}, CAST(0 AS DECIMAL(38,9))) AS day_usd
          FROM sales WHERE datetime IS NOT NULL GROUP BY 1, 2) t
    """
)
WEEKLY_COUNTRY_TREND_SQL = R.with_sales(
    f"""
    SELECT country_code, week, week_usd,
           week_usd - lag(week_usd) OVER (PARTITION BY country_code ORDER BY week) AS change_usd
    FROM (SELECT country_code, CAST(date_trunc('week', datetime) AS DATE) AS week,
                 coalesce({_SUM}, CAST(0 AS DECIMAL(38,9))) AS week_usd
          FROM sales WHERE datetime IS NOT NULL GROUP BY 1, 2) t
    """
)
COUNTRY_FACTS_BY_MONTH_SQL = R.with_sales(
    f"SELECT country_code, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS sales, "
    f"{_SUM} AS total_usd, {R.money_mean('amount_paid_usd')} AS average_sale_usd FROM sales GROUP BY 1, 2"
)
COUNTRY_FACTS_NAMED_SQL = R.with_sales(
    f"""
    SELECT f.ref, r.country_code, c.name, c.currency AS local_currency, c.eu_member,
           f.total_transactions, f.average_sale_usd, f.total_sales_usd
    FROM (SELECT cc_ref AS ref, count(*) AS total_transactions,
                 {R.money_mean('amount_paid_usd')} AS average_sale_usd, {_SUM} AS total_sales_usd
          FROM sales GROUP BY cc_ref) f
    LEFT JOIN country_code_ref r ON f.ref = r.cc_ref
    LEFT JOIN country_codes c ON r.country_code = c.code
    """
)
ARTIST_FACTS_ALL_COUNTRIES_SQL = R.with_sales(
    f"SELECT country_code, artist_name AS artist, {_SUM} AS total_sales_usd, "
    f"{R.money_mean('amount_paid_usd')} AS avg_sales_usd FROM sales GROUP BY 1, 2"
)
NAME_YOUR_PRICE_BY_COUNTRY_SQL = R.with_sales(
    f"SELECT country_code, count(*) AS sales, {R.money_mean('amount_paid_usd')} AS avg_paid_usd "
    "FROM raw_unique WHERE country_code IS NOT NULL AND item_price = 0 GROUP BY 1"
)
PHYSICAL_FORMAT_REVENUE_SQL = R.with_sales(
    f"SELECT item_description, count(*) AS sales, {_SUM} AS total_usd FROM raw_unique "
    "WHERE item_type = 'p' GROUP BY 1"
)
REPEATED_ROWS_REPORT_SQL = """
SELECT _id, utc_date, artist_name, copies FROM (
  SELECT _id, url, item_type, utc_date, country_code, track_album_slug_text, country, slug_type,
         amount_paid_fmt, item_price, item_description, art_id, amount_paid, currency,
         amount_paid_usd, package_image_id, amount_over_fmt, artist_name, releases, album_title,
         count(*) AS copies
  FROM sale_events GROUP BY ALL) t
WHERE copies > 1
"""
