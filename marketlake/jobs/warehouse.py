"""The warehouse load: catalog tables over the transform outputs and two physical copies of sales.

`sales_partitioned` has one partition folder per `cc_ref`, so a filter on the country number
reads only its folders. `sales_clustered` has the same partitions with rows stored sorted by
artist inside each, for artist lookups within a country. Both copies are range-partitioned before
the write on a key that ends with the unique `intId`, which spreads a busy country, or a busy
artist within one, over several writers instead of one, and keeps the number of files per folder
in proportion to the folder's size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.jobs.transform import TransformOutputs
from marketlake.sinks.tables import qualified, range_clustered, register_external_table, write_table

EXTERNAL_TABLES = ("sales_external", "country_code_ref_external")
#: The copies of sales and how their rows are sorted.
COPIES = {"sales_partitioned": ["cc_ref", "intId"], "sales_clustered": ["cc_ref", "artist_name", "intId"]}


def load_warehouse_tables(
    spark: SparkSession,
    outputs: TransformOutputs,
    namespace: str,
    warehouse_root: str,
    partitions: int | None = None,
    copies: Iterable[str] = tuple(COPIES),
) -> DataFrame:
    """Register the outputs as tables and write the copies; returns (table_name, rows, partitions)."""
    root = f"{warehouse_root.rstrip('/')}/{namespace}"
    for name, path in zip(EXTERNAL_TABLES, (outputs.sales_path, outputs.lookup_path), strict=True):
        register_external_table(spark, namespace, name, path)
    sales = spark.table(qualified(namespace, "sales_external"))
    for name in copies:
        rows = range_clustered(sales, COPIES[name], partitions)
        write_table(rows, namespace, name, f"{root}/{name}", partition_by=["cc_ref"])
    return warehouse_table_counts(spark, namespace, copies)


def warehouse_table_counts(spark: SparkSession, namespace: str, copies: Iterable[str] = tuple(COPIES)) -> DataFrame:
    """Rows per warehouse table, and distinct cc_ref values for the partitioned copies."""
    parts = []
    for name in (*EXTERNAL_TABLES, *copies):
        df = spark.table(qualified(namespace, name))
        partitions = F.countDistinct("cc_ref") if name in COPIES else F.lit(0)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), partitions.cast("long").alias("partitions")).select(
                F.lit(name).alias("table_name"), "rows", "partitions"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
