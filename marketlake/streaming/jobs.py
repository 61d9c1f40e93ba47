"""Streaming jobs over raw sales files arriving in a folder.

Every job takes the watched folder, the result table's folder and a checkpoint folder. Progress
(the files already read) and operator state (counts per id, per country, per day) live in the
checkpoint, so a stopped job restarts where it stopped, without losing or repeating a file. A
job started with `available_now=True` processes what is there and stops; otherwise it keeps
running with a processing-time trigger.

Results are tables updated per micro-batch (see `marketlake.streaming.tables`) and read with the
matching `read_*` function; the landed raw table is a Parquet file sink, readable while the job
runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.columns import epoch_to_date, exact_mean, to_money
from marketlake.schemas import CLEAN_SALES_COLUMNS, CLEAN_SALES_SCHEMA, SALE_EVENTS
from marketlake.sources.csv import CSV_OPTIONS, EMPTY_FIELD_MARK, restore_empty_strings
from marketlake.streaming.ids import FACT_PAYLOAD, id_updates, require_monotone_clock
from marketlake.streaming.tables import latest_batch, latest_per_key, read_log, snapshot_before, write_batch


def sale_event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales from Parquet files dropped into `folder`, read with the declared schema."""
    reader = spark.readStream.schema(SALE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales from CSV and Parquet files dropped into `folder`, both with the declared schema."""
    csv_reader = spark.readStream.schema(SALE_EVENTS).options(**CSV_OPTIONS).option("emptyValue", EMPTY_FIELD_MARK)
    pq_reader = spark.readStream.schema(SALE_EVENTS)
    if max_files_per_trigger:
        csv_reader = csv_reader.option("maxFilesPerTrigger", max_files_per_trigger)
        pq_reader = pq_reader.option("maxFilesPerTrigger", max_files_per_trigger)
    csv = restore_empty_strings(csv_reader.option("pathGlobFilter", "*.csv").csv(folder), SALE_EVENTS)
    parquet = pq_reader.option("pathGlobFilter", "*.parquet").parquet(folder)
    return csv.unionByName(parquet)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_ingest(
    spark: SparkSession, watch_folder: str, landed_path: str, checkpoint: str,
    available_now: bool = True, interval: str = "30 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land every new raw file exactly once into a Parquet table at `landed_path`."""
    stream = landing_stream(spark, watch_folder, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(landed_path)


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed table: only files of committed micro-batches are visible."""
    return spark.read.schema(SALE_EVENTS).parquet(landed_path)


def _signed_totals(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of signed updates; amounts are negated for retractions, which keeps them exact decimals."""
    live = updates.filter((F.col("sign") != 0) & F.col("country_code").isNotNull())
    amount = to_money("amount_paid_usd")
    return live.groupBy(*keys).agg(
        F.sum("sign").cast("long").alias("_rows"),
        F.sum(F.when(F.col("sign") > 0, amount).otherwise(-amount)).alias("_total"),
        F.sum(F.when(F.col("amount_paid_usd").isNotNull(), F.col("sign")).otherwise(0)).cast("long").alias("_amounts"),
    )


def _fold_totals(updates: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Add one batch's signed totals to the previous snapshot and write the new snapshot.

    The previous snapshot is the newest batch folder before this batch, so a retried batch
    reads the same input and rewrites the same folder.
    """
    updates.persist()
    try:
        require_monotone_clock(updates)
        delta = _signed_totals(updates, keys)
        previous = snapshot_before(updates.sparkSession, path, batch_id, delta.schema)
        merged = previous.unionByName(delta)
        totals = merged.groupBy(*keys).agg(
            F.sum("_rows").cast("long").alias("_rows"),
            F.sum("_total").cast("decimal(38,9)").alias("_total"),
            F.sum("_amounts").cast("long").alias("_amounts"),
        )
        write_batch(totals, path, batch_id)
    finally:
        updates.unpersist()


def _finish(totals: DataFrame, key_cols: list, total_name: str, mean_name: str, with_rows: bool) -> DataFrame:
    has = F.col("_amounts") > 0
    total = F.when(has, F.col("_total")).cast("decimal(38,9)")
    cols = list(key_cols)
    if with_rows:
        cols.append(F.col("_rows").alias("total_transactions"))
    cols += [total.alias(total_name), F.when(has, exact_mean(F.col("_total"), F.col("_amounts"))).alias(mean_name)]
    return totals.filter(F.col("_rows") > 0).select(*cols)


def _start_updates(
    updates: DataFrame, handle, checkpoint: str, available_now: bool, interval: str
) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(writer, available_now, interval).start()


def start_country_facts(
    spark: SparkSession, watch_folder: str, path: str, checkpoint: str,
    available_now: bool = True, interval: str = "30 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Country spend over the sales seen so far, every row of a repeated prefix excluded."""
    updates = id_updates(sale_event_stream(spark, watch_folder, max_files_per_trigger), FACT_PAYLOAD)
    return _start_updates(
        updates, lambda df, batch_id: _fold_totals(df, path, batch_id, ["country_code"]),
        checkpoint, available_now, interval,
    )


def _totals_schema(keys: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType()) for k in keys]
        + [
            T.StructField("_rows", T.LongType()),
            T.StructField("_total", T.DecimalType(38, 9)),
            T.StructField("_amounts", T.LongType()),
        ]
    )


def read_country_facts(spark: SparkSession, path: str) -> DataFrame:
    totals = latest_batch(spark, path, _totals_schema(["country_code"]))
    return _finish(totals, [F.col("country_code")], "total_sales_usd", "average_sale_usd", True)


def start_artist_facts(
    spark: SparkSession, watch_folder: str, path: str, checkpoint: str,
    available_now: bool = True, interval: str = "30 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Revenue and mean sale per country and artist over the sales seen so far."""
    updates = id_updates(sale_event_stream(spark, watch_folder, max_files_per_trigger), FACT_PAYLOAD)
    return _start_updates(
        updates, lambda df, batch_id: _fold_totals(df, path, batch_id, ["country_code", "artist_name"]),
        checkpoint, available_now, interval,
    )


def read_artist_facts(spark: SparkSession, path: str) -> DataFrame:
    keys = [F.col("country_code"), F.col("artist_name").alias("artist")]
    totals = latest_batch(spark, path, _totals_schema(["country_code", "artist_name"]))
    return _finish(totals, keys, "total_sales_usd", "avg_sales_usd", False)


def _write_checked(updates: DataFrame, rows: DataFrame, path: str, batch_id: int) -> None:
    updates.persist()
    try:
        require_monotone_clock(updates)
        write_batch(rows, path, batch_id)
    finally:
        updates.unpersist()


def start_duplicate_ids(
    spark: SparkSession, watch_folder: str, path: str, checkpoint: str,
    available_now: bool = True, interval: str = "30 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Repeated prefixes with their row counts; `first_repeat` rows are the alerts."""
    updates = id_updates(sale_event_stream(spark, watch_folder, max_files_per_trigger))

    def handle(df: DataFrame, batch_id: int) -> None:
        repeated = df.filter(F.col("id_rows") > 1).select(
            "intId", F.col("id_rows").alias("count"), "first_repeat"
        )
        _write_checked(df, repeated, path, batch_id)

    return _start_updates(updates, handle, checkpoint, available_now, interval)


REPEATED_SCHEMA = T.StructType(
    [
        T.StructField("intId", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("first_repeat", T.BooleanType()),
    ]
)


def read_duplicate_ids(spark: SparkSession, path: str) -> DataFrame:
    """The latest count of every repeated prefix (counts only grow)."""
    return read_log(spark, path, REPEATED_SCHEMA).groupBy("intId").agg(F.max("count").alias("count"))


def read_repeat_alerts(spark: SparkSession, path: str) -> DataFrame:
    """One alert per prefix: the count in the micro-batch where it first repeated."""
    return read_log(spark, path, REPEATED_SCHEMA).filter(F.col("first_repeat")).select("intId", "count")


def start_unique_sales(
    spark: SparkSession, watch_folder: str, path: str, checkpoint: str,
    available_now: bool = True, interval: str = "30 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The unambiguous sales, merged per batch: inserts for new prefixes, deletes on repeats."""
    payload = [c for c in CLEAN_SALES_COLUMNS if c != "intId"]
    updates = id_updates(sale_event_stream(spark, watch_folder, max_files_per_trigger), payload)

    def handle(df: DataFrame, batch_id: int) -> None:
        changes = df.filter(F.col("sign") != 0).select(*CLEAN_SALES_COLUMNS, (F.col("sign") < 0).alias("deleted"))
        _write_checked(df, changes, path, batch_id)

    return _start_updates(updates, handle, checkpoint, available_now, interval)


UNIQUE_CHANGES_SCHEMA = T.StructType(
    CLEAN_SALES_SCHEMA.fields + [T.StructField("deleted", T.BooleanType())]
)


def read_unique_sales(spark: SparkSession, path: str) -> DataFrame:
    """Inserted sales whose prefix has not been deleted since.

    A prefix is inserted at most once and deleted at most once after that (a repeated prefix
    never becomes unambiguous again), so no ordering is needed: the inserts are anti-joined with
    the deleted prefixes, a set as small as the repeats, instead of ranking the whole log by key.
    """
    log = read_log(spark, path, UNIQUE_CHANGES_SCHEMA)
    deleted = log.filter(F.col("deleted")).select("intId")
    return log.filter(~F.col("deleted")).join(deleted, "intId", "left_anti").select(*CLEAN_SALES_COLUMNS)


def start_raw_daily_sales(
    spark: SparkSession, watch_folder: str, path: str, checkpoint: str,
    available_now: bool = True, interval: str = "30 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Daily sales and revenue per country from the raw stream, repeats counted as they come.

    Days are event-time windows of the sale time, so a row adds to its own day however late it is.
    Day totals are kept for the life of the query: one row per country and day.
    """
    raw = sale_event_stream(spark, watch_folder, max_files_per_trigger)
    dated = raw.filter(F.col("utc_date").isNotNull() & F.col("country_code").isNotNull()).withColumn(
        "sale_time", F.timestamp_seconds("utc_date")
    )
    days = (
        dated.groupBy("country_code", F.window("sale_time", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum(to_money("amount_paid_usd")).alias("total_usd"))
        .select(
            "country_code",
            epoch_to_date(F.unix_seconds(F.col("day.start"))).alias("sale_date"),
            "sales",
            "total_usd",
        )
    )
    writer = (
        days.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, path, batch_id))
    )
    return _trigger(writer, available_now, interval).start()


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("sales", T.LongType()),
        T.StructField("total_usd", T.DecimalType(38, 9)),
    ]
)


def read_raw_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    return latest_per_key(spark, path, ["country_code", "sale_date"], DAILY_SCHEMA).select(
        "country_code", "sale_date", "sales", "total_usd"
    )
