"""Catalog tables and views: external tables over Parquet folders, partitioned and sorted copies,
published views and materialized report tables, all inside a namespace such as dev or prod.

Tables are written with an explicit location under a root folder the caller chooses, so the
same job can build dev and prod side by side and nothing lands in a default warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def qualified(namespace: str, name: str) -> str:
    return f"`{namespace}`.`{name}`"


def register_external_table(spark: SparkSession, namespace: str, name: str, path: str) -> str:
    """Create or replace a table over the Parquet files at `path`; the files stay where they are."""
    ensure_namespace(spark, namespace)
    table = qualified(namespace, name)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")
    return table


def write_table(
    df: DataFrame,
    namespace: str,
    name: str,
    location: str,
    partition_by: list[str] | None = None,
) -> str:
    """Replace the table `namespace.name` stored at `location` with `df`."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    table = f"{namespace}.{name}"
    writer.saveAsTable(table)
    return table


def range_clustered(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """`df` range-partitioned and sorted within partitions on `keys`.

    Range partitioning on the full key spreads a large leading-key group (a busy country) over
    several tasks, and the local sort leaves every written file ordered by the keys, which is
    what lets Parquet min/max statistics skip files on the trailing key. Without an explicit
    number of partitions, adaptive execution sizes them from the data it measures.
    """
    cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*keys)


def publish_view(spark: SparkSession, namespace: str, name: str, select_sql: str) -> str:
    """Create or replace the view `namespace.name` over catalog tables."""
    ensure_namespace(spark, namespace)
    view = qualified(namespace, name)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {select_sql}")
    return view


def row_counts(spark: SparkSession, tables: dict[str, str], label: str = "table_name") -> DataFrame:
    """(label, rows) for each named table, computed lazily as one union of counts."""
    parts = [
        spark.table(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, table in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
