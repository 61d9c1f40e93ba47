"""The transform job: the raw sales lake to the published sales table and the country lookup.

Three passes over the lake, each reading only the columns it needs:

1. the repeated id prefixes (`_id` only), written as a table,
2. the country lookup (`_id`, `country_code`), anti-joined with the written prefixes,
3. the sales (the ten cleaned columns), anti-joined with the prefixes and joined with the lookup.

Writing the repeated prefixes and the lookup first means each is computed once, and the later
joins read tables whose size the planner knows: they become broadcasts when the tables are small,
and the sales are never shuffled to attach a country number. Both outputs are also exported as
CSV with a header, sales in at most `max_sales_files` files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.cleaning import clean_sales, duplicate_ids
from marketlake.operators.dimensions import attach_country_ref, country_code_ref
from marketlake.schemas import CLEAN_SALES_COLUMNS, COUNTRY_REF_COLUMNS, SALES_COLUMNS
from marketlake.sinks.csv import write_csv
from marketlake.sources.landing import read_category

SALES_CSV_FILES = 8


@dataclass(frozen=True)
class TransformOutputs:
    sales_path: str
    lookup_path: str
    sales_csv_path: str
    lookup_csv_path: str
    repeated_path: str


def output_paths(out_root: str) -> TransformOutputs:
    root = out_root.rstrip("/")
    return TransformOutputs(
        sales_path=f"{root}/sales",
        lookup_path=f"{root}/country_code_ref",
        sales_csv_path=f"{root}/csv/sales",
        lookup_csv_path=f"{root}/csv/country_code_ref",
        repeated_path=f"{root}/duplicate_ids",
    )


def transform_sales(
    spark: SparkSession,
    lake_root: str,
    out_root: str,
    category: str = "lake",
    max_sales_files: int = SALES_CSV_FILES,
) -> TransformOutputs:
    """Write the sales table, the lookup table and their CSV exports; each run replaces them."""
    paths = publish_sales(read_category(spark, lake_root, category), out_root)
    export_sales_csv(spark, paths, max_sales_files)
    return paths


def publish_sales(raw: DataFrame, out_root: str) -> TransformOutputs:
    """Write the repeated prefixes, the lookup table and the sales table of the raw rows."""
    spark, paths = raw.sparkSession, output_paths(out_root)
    clean = clean_sales(raw)
    duplicate_ids(clean).write.mode("overwrite").parquet(paths.repeated_path)
    repeated = spark.read.parquet(paths.repeated_path).select("intId")
    unique = clean.join(repeated, "intId", "left_anti").select(*CLEAN_SALES_COLUMNS)
    country_code_ref(unique).write.mode("overwrite").parquet(paths.lookup_path)
    refs = spark.read.parquet(paths.lookup_path).select(*COUNTRY_REF_COLUMNS)
    attach_country_ref(unique, refs).write.mode("overwrite").parquet(paths.sales_path)
    return paths


def read_sales(spark: SparkSession, paths: TransformOutputs) -> DataFrame:
    return spark.read.parquet(paths.sales_path).select(*SALES_COLUMNS)


def read_lookup(spark: SparkSession, paths: TransformOutputs) -> DataFrame:
    return spark.read.parquet(paths.lookup_path).select(*COUNTRY_REF_COLUMNS)


def export_sales_csv(spark: SparkSession, paths: TransformOutputs, max_sales_files: int = SALES_CSV_FILES) -> None:
    """Export the written sales and lookup as CSV folders with a header row, replacing them."""
    write_csv(read_sales(spark, paths), paths.sales_csv_path, max_files=max_sales_files, unique_key=["intId"])
    write_csv(read_lookup(spark, paths), paths.lookup_csv_path)
