"""Data quality reports: invalid rows with a reason, unknown country codes and artist names
that reports would count as separate artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import id_prefix
from marketlake.operators.aggregates import rows
from marketlake.schemas import SALE_EVENTS
from marketlake.sources.tables import read_country_codes, read_sale_events

# Quarantine rules in the order they are checked; the first one a row breaks is its reason.
QUARANTINE_REASONS = [
    "null_id",
    "empty_id",
    "null_date",
    "null_country",
    "unknown_country",
    "null_amount",
    "negative_amount",
]


def with_quarantine_reason(raw: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Raw rows plus `reason`, the first rule each breaks, NULL for valid rows.

    The dictionary is small by nature and joined by broadcast after a row-count check, so the
    sales are never shuffled; its codes are unique, so the left join keeps every sale once.
    """
    known = (
        country_codes.select(F.col("code").alias("_known_code")).distinct()
    )
    joined = raw.join(known, raw["country_code"] == known["_known_code"], "left")
    reason = (
        F.when(F.col("_id").isNull(), "null_id")
        .when(id_prefix("_id") == "", "empty_id")
        .when(F.col("utc_date").isNull(), "null_date")
        .when(F.col("country_code").isNull(), "null_country")
        .when(F.col("_known_code").isNull(), "unknown_country")
        .when(F.col("amount_paid_usd").isNull(), "null_amount")
        .when(F.col("amount_paid_usd") < 0, "negative_amount")
    )
    return joined.select(*raw.columns, reason.alias("reason"))


def quarantine_invalid_sales(raw: DataFrame, country_codes: DataFrame) -> DataFrame:
    """The quarantined rows, repeats kept, each with its reason."""
    return with_quarantine_reason(raw, country_codes).filter(F.col("reason").isNotNull())


def valid_sales(raw: DataFrame, country_codes: DataFrame) -> DataFrame:
    """The rows that break no quarantine rule, in the raw columns."""
    return with_quarantine_reason(raw, country_codes).filter(F.col("reason").isNull()).drop("reason")


def write_quarantine(
    raw: DataFrame, country_codes: DataFrame, valid_path: str, quarantine_path: str, counts_path: str
) -> DataFrame:
    """Write the valid rows and the quarantined rows (with reason) as two Parquet tables.

    Rows per reason, counted in the written tables with the valid rows under 'valid', are written
    as a third table, which is returned.
    """
    checked = with_quarantine_reason(raw, country_codes)
    checked.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(valid_path)
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    valid = spark.read.parquet(valid_path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("valid").alias("reason"), "rows"
    )
    held = spark.read.parquet(quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    held.unionByName(valid).coalesce(1).write.mode("overwrite").parquet(counts_path)
    return spark.read.parquet(counts_path)


def country_code_validation(raw: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Sale country codes missing from the dictionary, their sales and a suggested code.

    The suggestion is the dictionary code equal to the value trimmed and upper-cased. Sales are
    counted per code first, so both dictionary joins run over one row per distinct code.
    """
    per_code = (
        raw.filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(rows().alias("sales"))
    )
    codes = country_codes.select(F.col("code")).distinct()
    unknown = per_code.join(codes, per_code["country_code"] == codes["code"], "left_anti")
    suggestions = codes.select(F.col("code").alias("suggestion"))
    return unknown.join(
        suggestions,
        F.upper(F.trim(unknown["country_code"])) == suggestions["suggestion"],
        "left",
    ).select("country_code", "sales", "suggestion")


def name_form(c) -> F.Column:
    """A name with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def artist_name_variants(raw: DataFrame) -> DataFrame:
    """Distinct artist names that share their form with another distinct name.

    Names are counted first; the window then runs over one row per distinct name.
    """
    names = (
        raw.filter(F.col("artist_name").isNotNull() & (F.col("artist_name") != ""))
        .groupBy("artist_name")
        .agg(rows().alias("sales"))
        .withColumn("form", name_form(F.col("artist_name")))
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("form"))
    return names.withColumn("_names", shared).filter(F.col("_names") > 1).select("artist_name", "form", "sales")


def run_quarantine_invalid_sales(spark: SparkSession, root: str) -> DataFrame:
    """Writes the tables and their counts under the checkpoint folder and returns the quarantined rows."""
    from marketlake.session import scratch_folder

    base = scratch_folder(spark, "quarantine")
    write_quarantine(
        read_sale_events(spark, root),
        read_country_codes(spark, root),
        f"{base}/valid",
        f"{base}/quarantined",
        f"{base}/counts",
    )
    return spark.read.parquet(f"{base}/quarantined").select(*SALE_EVENTS.fieldNames(), "reason")


def run_country_code_validation(spark: SparkSession, root: str) -> DataFrame:
    return country_code_validation(read_sale_events(spark, root), read_country_codes(spark, root))


def run_artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return artist_name_variants(read_sale_events(spark, root))


# The same reports stated in DuckDB SQL over the raw tables; the tests compare the two.

_RAW = ", ".join(f"s.{f.name}" for f in SALE_EVENTS.fields)

QUARANTINE_INVALID_SALES_SQL = f"""
SELECT * FROM (
  SELECT {_RAW},
    CASE WHEN s._id IS NULL THEN 'null_id'
         WHEN split_part(s._id, '&', 1) = '' THEN 'empty_id'
         WHEN s.utc_date IS NULL THEN 'null_date'
         WHEN s.country_code IS NULL THEN 'null_country'
         WHEN c.code IS NULL THEN 'unknown_country'
         WHEN s.amount_paid_usd IS NULL THEN 'null_amount'
         WHEN s.amount_paid_usd < 0 THEN 'negative_amount' END AS reason
  FROM sale_events s LEFT JOIN (SELECT DISTINCT code FROM country_codes) c ON s.country_code = c.code
) t WHERE reason IS NOT NULL
"""
COUNTRY_CODE_VALIDATION_SQL = """
SELECT s.country_code, s.sales, c.code AS suggestion
FROM (SELECT country_code, count(*) AS sales FROM sale_events
      WHERE country_code IS NOT NULL
        AND country_code NOT IN (SELECT code FROM country_codes)
      GROUP BY 1) s
LEFT JOIN (SELECT DISTINCT code FROM country_codes) c ON upper(trim(s.country_code)) = c.code
"""
ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_name, form, sales FROM (
  SELECT artist_name, lower(trim(artist_name)) AS form, count(*) AS sales,
         count(*) OVER (PARTITION BY lower(trim(artist_name))) AS names
  FROM sale_events WHERE artist_name IS NOT NULL AND artist_name <> ''
  GROUP BY artist_name) t
WHERE names > 1
"""
