"""Album charts and how alike the tastes of countries are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import monday_of
from marketlake.operators.dimensions import activity_cutoff
from marketlake.plans import duckdb_sql as R
from marketlake.plans.models import ACTIVE_COUNTRY_MIN_SALES, sales_layers
from marketlake.sources.tables import read_sale_events

CHART_LENGTH = 40


def weekly_album_chart(unique: DataFrame, length: int = CHART_LENGTH) -> DataFrame:
    """The albums that sold most in each week, ties kept, with their history on the chart.

    Positions come from how many albums reached each number of sales, which is a short list per week,
    so no task has to sort the albums of a week.
    """
    sold = unique.where("datetime IS NOT NULL AND artist_name IS NOT NULL AND album_title IS NOT NULL")
    albums = sold.groupBy(monday_of("datetime").alias("week"), "artist_name", "album_title").agg(F.count("*").alias("sales"))
    better = Window.partitionBy("week").orderBy(F.desc("sales")).rowsBetween(Window.unboundedPreceding, -1)
    levels = albums.groupBy("week", "sales").agg(F.count("*").alias("n"))
    levels = levels.select("week", "sales", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("position")).where(F.col("position") <= length)
    chart = albums.join(levels, ["week", "sales"])
    history = Window.partitionBy("artist_name", "album_title").orderBy("week")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    week_before = F.lag("week").over(history) == F.date_sub("week", 7)
    return chart.select(
        "week",
        "artist_name",
        "album_title",
        "position",
        "sales",
        F.when(week_before, F.lag("position").over(history)).alias("last_position"),
        F.min("position").over(so_far).alias("peak_position"),
        F.count("*").over(so_far).alias("weeks_on_chart"),
    )


def country_taste_similarity(unique: DataFrame, refs: DataFrame, min_sales_exclusive: int = ACTIVE_COUNTRY_MIN_SALES) -> DataFrame:
    """For each two active countries the cosine of their numbers of sales by artist.

    Only countries with an artist in common meet in the join, and an artist brings one row per
    country. A row without artist or sales per country lets all others meet too.
    """
    sold = unique.where("country_code IS NOT NULL AND artist_name IS NOT NULL").groupBy("country_code", "artist_name").agg(F.count("*").alias("n"))
    active = refs.where(F.col("cc_ref") <= activity_cutoff(refs, min_sales_exclusive).scalar()).select("country_code")
    counts = sold.join(active, "country_code")
    lengths = counts.groupBy("country_code").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("length"))
    nobody = lengths.select("country_code", F.lit(None).cast("string").alias("artist_name"), F.lit(0).cast("bigint").alias("n"))
    one = counts.unionByName(nobody)
    other = one.select(F.col("country_code").alias("other_code"), F.col("artist_name").alias("other_artist"), F.col("n").alias("other_n"))
    pairs = one.join(other, one.artist_name.eqNullSafe(other.other_artist) & (one.country_code < other.other_code))
    shared = pairs.groupBy("country_code", "other_code").agg(F.count_if(F.col("n") > 0).alias("shared_artists"), F.sum(F.col("n") * F.col("other_n")).alias("product"))
    measured = shared.join(lengths, "country_code").join(lengths.toDF("other_code", "other_length"), "other_code")
    similarity = F.least(F.col("product") / (F.col("length") * F.col("other_length")), F.lit(1.0))
    return measured.select("country_code", "other_code", "shared_artists", similarity.alias("similarity"))


def run_weekly_album_chart(spark: SparkSession, root: str) -> DataFrame:
    return weekly_album_chart(sales_layers(read_sale_events(spark, root)).unique)


def run_country_taste_similarity(spark: SparkSession, root: str) -> DataFrame:
    layers = sales_layers(read_sale_events(spark, root))
    return country_taste_similarity(layers.unique, layers.refs)


# The same reports stated in DuckDB SQL over the raw tables; the tests compare the two.

WEEKLY_ALBUM_CHART_SQL = R.with_sales(
    """
    SELECT c.week, c.artist_name, c.album_title, c.position, c.sales,
           (SELECT p.position FROM chart p WHERE p.week = c.week - 7 AND p.artist_name = c.artist_name AND p.album_title = c.album_title),
           (SELECT min(p.position) FROM chart p WHERE p.week <= c.week AND p.artist_name = c.artist_name AND p.album_title = c.album_title),
           (SELECT count(*) FROM chart p WHERE p.week <= c.week AND p.artist_name = c.artist_name AND p.album_title = c.album_title)
    FROM chart c
    """,
    """
    chart AS (
      SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY week ORDER BY sales DESC) AS position FROM (
          SELECT CAST(date_trunc('week', datetime) AS DATE) AS week, artist_name, album_title, count(*) AS sales
          FROM unique_sales WHERE datetime IS NOT NULL AND artist_name IS NOT NULL AND album_title IS NOT NULL
          GROUP BY ALL
        )
      ) WHERE position <= 40
    )
    """,
)
COUNTRY_TASTE_SIMILARITY_SQL = R.with_sales(
    """
    SELECT a.country_code, b.country_code AS other_code,
           (SELECT count(*) FROM n x JOIN n y USING (artist_name) WHERE x.country_code = a.country_code AND y.country_code = b.country_code),
           coalesce((SELECT sum(x.n * y.n) FROM n x JOIN n y USING (artist_name) WHERE x.country_code = a.country_code AND y.country_code = b.country_code), 0)
             / (sqrt(a.squares) * sqrt(b.squares))
    FROM (SELECT country_code, sum(n * n) AS squares FROM n GROUP BY 1) a
    JOIN (SELECT country_code, sum(n * n) AS squares FROM n GROUP BY 1) b ON a.country_code < b.country_code
    """,
    """
    n AS (
      SELECT country_code, artist_name, count(*) AS n FROM sales
      WHERE artist_name IS NOT NULL AND cc_ref <= (SELECT coalesce(max(cc_ref), 0) FROM country_code_ref WHERE count > 20)
      GROUP BY ALL
    )
    """,
)
