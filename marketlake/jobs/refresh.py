"""End-to-end runs: a raw sales folder through to the nine models, in one session.

Every step replaces its own outputs, so running again, or again after a run stopped midway,
gives the same tables. Appending a batch lands it beside the others (replacing only that
batch on a rerun) and then rebuilds everything derived from the lake: the id rule and the
country numbering depend on all sales, so a new batch can remove earlier sales and renumber
countries, and a rebuild is what keeps every table equal to a full run over all batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs.build_models import build_sales_models
from marketlake.jobs.transform import TransformOutputs, transform_sales
from marketlake.jobs.warehouse import load_warehouse_tables
from marketlake.plans.models import MODEL_NAMES
from marketlake.sinks.tables import qualified, row_counts
from marketlake.sources.lake import read_landed
from marketlake.sources.landing import ingest_sales_files

LAKE_CATEGORY = "lake"


@dataclass(frozen=True)
class Layout:
    """Where a run keeps its outputs under one lake root."""

    lake_root: str

    @property
    def out_root(self) -> str:
        return f"{self.lake_root.rstrip('/')}/published"

    @property
    def warehouse_root(self) -> str:
        return f"{self.lake_root.rstrip('/')}/warehouse"


def refresh_outputs(spark: SparkSession, layout: Layout, namespace: str) -> DataFrame:
    """Rebuild sales, lookup, warehouse tables and models from the lake; (table_name, rows)."""
    outputs: TransformOutputs = transform_sales(spark, layout.lake_root, layout.out_root, LAKE_CATEGORY)
    load_warehouse_tables(spark, outputs, namespace, layout.warehouse_root)
    build_sales_models(spark, namespace, layout.warehouse_root)
    tables = {
        "sales": qualified(namespace, "sales_external"),
        "country_code_ref": qualified(namespace, "country_code_ref_external"),
        "sales_partitioned": qualified(namespace, "sales_partitioned"),
        "sales_clustered": qualified(namespace, "sales_clustered"),
    }
    tables.update({m: qualified(namespace, m) for m in MODEL_NAMES})
    lake_rows = read_landed(spark, layout.lake_root, LAKE_CATEGORY).groupBy().count()
    lake = lake_rows.selectExpr("'lake' AS table_name", "`count` AS rows")
    return lake.unionByName(row_counts(spark, tables))


def full_refresh(spark: SparkSession, input_folder: str, lake_root: str, namespace: str) -> DataFrame:
    """Land the raw folder (replacing the lake), then rebuild every output."""
    layout = Layout(lake_root)
    ingest_sales_files(spark, input_folder, layout.lake_root, LAKE_CATEGORY)
    return refresh_outputs(spark, layout, namespace)


def append_and_refresh(
    spark: SparkSession, batch_folder: str, batch_id: str, lake_root: str, namespace: str
) -> DataFrame:
    """Land one batch without rewriting earlier ones, then rebuild every output."""
    layout = Layout(lake_root)
    ingest_sales_files(spark, batch_folder, layout.lake_root, LAKE_CATEGORY, batch=batch_id)
    return refresh_outputs(spark, layout, namespace)
