"""Reports over the intermediate layers: cleaned rows, id checks, the country lookup and the
published sales, each read straight from the raw sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.cleaning import duplicate_ids
from marketlake.operators.dimensions import (
    activity_cutoff,
    attach_country_ref,
    max_country_ref,
    numeric_intid,
    range_bucket_counts,
)
from marketlake.plans import duckdb_sql as R
from marketlake.plans.models import sales_layers
from marketlake.schemas import SALE_EVENTS
from marketlake.session import scratch_folder
from marketlake.sources.tables import read_sale_events


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` rows in a total order over every column, ascending with NULL last.

    Ties left after all columns are identical rows, so the preview is the same on every run. The
    sort plus limit is planned as a distributed top-n: each task keeps its own first n rows.
    """
    return df.orderBy(*[F.asc_nulls_last(c) for c in df.columns]).limit(n)


def run_clean_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales_layers(read_sale_events(spark, root)).clean


def run_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_ids(sales_layers(read_sale_events(spark, root)).clean)


def run_unique_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales_layers(read_sale_events(spark, root)).unique


def run_country_code_ref(spark: SparkSession, root: str) -> DataFrame:
    return sales_layers(read_sale_events(spark, root)).refs


def run_sales_with_country_ref(spark: SparkSession, root: str) -> DataFrame:
    """The lookup is written first, so that the planner knows its size and doesn't shuffle the sales."""
    layers = sales_layers(read_sale_events(spark, root))
    path = scratch_folder(spark, "country-lookup")
    layers.refs.write.parquet(path)
    return attach_country_ref(layers.unique, spark.read.parquet(path))


def run_max_country_ref(spark: SparkSession, root: str) -> DataFrame:
    return max_country_ref(sales_layers(read_sale_events(spark, root)).refs)


def run_activity_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return activity_cutoff(sales_layers(read_sale_events(spark, root)).refs)


def run_numeric_intid(spark: SparkSession, root: str) -> DataFrame:
    return numeric_intid(sales_layers(read_sale_events(spark, root)).unique)


def run_range_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    return range_bucket_counts(sales_layers(read_sale_events(spark, root)).refs)


def run_preview_sales(spark: SparkSession, root: str) -> DataFrame:
    return preview_rows(read_sale_events(spark, root))


# The same reports stated in DuckDB SQL over the raw tables; the tests compare the two.

CLEAN_SALES_SQL = R.with_sales("SELECT * FROM clean_sales")
DUPLICATE_IDS_SQL = R.with_sales("SELECT intId, count FROM duplicate_ids")
UNIQUE_SALES_SQL = R.with_sales("SELECT * FROM unique_sales")
COUNTRY_CODE_REF_SQL = R.with_sales("SELECT count, country_code, cc_ref FROM country_code_ref")
SALES_WITH_COUNTRY_REF_SQL = R.with_sales("SELECT * FROM sales")
MAX_COUNTRY_REF_SQL = R.with_sales("SELECT max(cc_ref) AS max_cc_ref FROM country_code_ref")
ACTIVITY_CUTOFF_SQL = R.with_sales(
    "SELECT CAST(coalesce(max(cc_ref), 0) AS BIGINT) AS cutoff FROM country_code_ref WHERE count > 20"
)
NUMERIC_INTID_SQL = R.with_sales(
    r"""
    SELECT intId,
           CASE WHEN regexp_full_match(intId, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(intId AS DOUBLE) END AS intId_value
    FROM unique_sales
    """
)
RANGE_BUCKET_COUNTS_SQL = R.with_sales(
    """
    SELECT CAST(least(greatest(cc_ref + 1, 0), (SELECT max(cc_ref) FROM country_code_ref) + 1) AS BIGINT) AS bucket,
           count(*) AS sales, min(cc_ref) AS min_cc_ref, max(cc_ref) AS max_cc_ref
    FROM sales GROUP BY 1
    """
)
PREVIEW_SALES_SQL = (
    "SELECT * FROM sale_events ORDER BY "
    + ", ".join(f"{f.name} ASC NULLS LAST" for f in SALE_EVENTS.fields)
    + " LIMIT 5"
)
