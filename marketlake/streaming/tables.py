"""Tables maintained by streaming queries, one micro-batch at a time.

Each micro-batch writes its rows into its own `batch_id=<n>` folder with dynamic partition
overwrite, so re-running a batch after a failure replaces exactly that batch's folder and never
duplicates rows. Readers resolve the table at read time: the latest row per key (for upserts and
deletes) or the latest batch as a whole (for tables rewritten complete every batch).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources.landing import is_missing_path

BATCH_COLUMN = "batch_id"
DELETED_COLUMN = "deleted"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a retried batch replaces its own earlier attempt."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every batch's rows with their `batch_id`; empty when nothing was written yet."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest row of each key across all batches, without keys whose newest row is a delete."""
    log = read_log(spark, path, schema)
    newest = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COLUMN))
    ranked = log.withColumn("_newest", F.row_number().over(newest)).filter(F.col("_newest") == 1)
    if DELETED_COLUMN in log.columns:
        ranked = ranked.filter(~F.col(DELETED_COLUMN))
    return ranked.drop("_newest", BATCH_COLUMN, DELETED_COLUMN)


def latest_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest batch, for tables each batch rewrites in full.

    The newest batch number is a scalar subquery, which prunes every other batch folder.
    """
    log = read_log(spark, path, schema)
    newest = log.agg(F.max(BATCH_COLUMN)).scalar()
    return log.filter(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def snapshot_before(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows of the newest batch before `batch_id` (none before the first batch)."""
    earlier = read_log(spark, path, schema).filter(F.col(BATCH_COLUMN) < int(batch_id))
    newest = earlier.agg(F.max(BATCH_COLUMN)).scalar()
    return earlier.filter(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)
