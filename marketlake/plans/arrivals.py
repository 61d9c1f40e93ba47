"""Late arrivals: sales delivered after sales stamped later than them, and how late they are.

Arrival order is the order of the rows in the raw files: by file, then by row position in the
file (Parquet's `_metadata.row_index`). A sale is late when an earlier-arriving sale carries a
later time; its lateness is the gap to the latest time seen before it.

The running maximum over arrival order is computed as a blocked prefix scan, so no task ever
holds more than one block: rows are cut into blocks of `block_rows` consecutive rows, each
block's maximum is taken, the maxima are scanned in order (one row per block), and a window
inside each block finishes the job. Every shuffle is keyed by block, whose size is bounded; the
rows are already partitioned by block for the window, so joining the per-block offsets back only
moves the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import epoch_to_date
from marketlake.sources.tables import table_path

BLOCK_ROWS = 1_000_000


def with_arrival_position(raw: DataFrame) -> DataFrame:
    """Adds `_file` and `_row` (position in the file) from the scan's metadata."""
    return raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def previous_max_time(positioned: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds `prev_max_time`: the latest `utc_date` among rows that arrived before each row."""
    blocked = positioned.withColumn("_block", F.floor(F.col("_row") / block_rows).cast("long"))
    block_max = blocked.groupBy("_file", "_block").agg(F.max("utc_date").alias("_block_max"))
    before_block = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_max.select("_file", "_block", F.max("_block_max").over(before_block).alias("_offset"))
    within = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local_max", F.max("utc_date").over(within))
    return (
        local.join(offsets, ["_file", "_block"], "left")
        .withColumn("prev_max_time", F.greatest("_offset", "_local_max"))
        .drop("_block", "_offset", "_local_max")
    )


def late_arrival_report(raw_positioned: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per sale day and country: sales, late sales, and the late sales' maximum and mean delay.

    Delays are in hours. Sales without a time are left out; a day and country with no late
    sale still appears, with zero late sales, so the share of late sales can be read off.
    """
    timed = raw_positioned.filter(F.col("utc_date").isNotNull())
    scanned = previous_max_time(timed, block_rows)
    delay = F.col("prev_max_time") - F.col("utc_date")
    late = scanned.withColumn("_late_hours", F.when(delay > 0, delay / 3600.0))
    return late.groupBy(epoch_to_date("utc_date").alias("sale_date"), "country_code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("_late_hours").alias("late_sales"),
        F.max("_late_hours").alias("max_hours_late"),
        F.avg("_late_hours").alias("mean_hours_late"),
    )


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    raw = spark.read.parquet(table_path(root, "sale_events")).select("utc_date", "country_code", "_id")
    return late_arrival_report(with_arrival_position(raw))
