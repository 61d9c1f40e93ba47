"""Streaming id rule: per id prefix state that turns arriving sales into signed updates.

The batch rule removes every row of a prefix that occurs more than once. On a stream a prefix
can repeat at any later time, so a sale that was counted must be taken back when its prefix
repeats. `id_updates` keeps, per prefix, a built-in streaming aggregate in Spark's state store
(partitioned by prefix, checkpointed, restored after a restart; nothing runs in Python):

- `id_rows`: the rows seen so far,
- the batch timestamp of its first row and the exact sum of the batch timestamps of all rows,
- its first row (the columns in `payload`).

Within one micro-batch `current_timestamp()` is the batch's own timestamp T, the same for every
row, and larger than that of every earlier batch. After a batch touches a prefix with n rows in
total, first seen at F and timestamp sum S, exactly one earlier row exists if and only if F < T
and S = F + (n - 1) * T: removing one row at F leaves n - 1 rows none above T, summing to
(n - 1) * T only if all sit at T. This gives, per touched prefix:

- `sign = +1` and the row when the prefix has exactly one row (a new unambiguous sale),
- `sign = -1` and the first row when it had exactly one row before this batch (a retraction),
- `sign = 0` otherwise (still repeated, or new and repeated within the batch).

`first_repeat` marks the batch in which a prefix first has more than one row. Summing `sign`
over any grouping gives the batch rule's counts after every batch, in whatever order and however
late the rows come. The output is in update mode: one row per prefix touched by the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.cleaning import clean_sales

# Columns that reports built on the signed updates need from a prefix's first row.
FACT_PAYLOAD = ["country_code", "artist_name", "amount_paid_usd"]

_MS = "decimal(38,0)"


def _batch_ms():
    return F.unix_millis(F.current_timestamp())


def id_updates(raw_stream: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Signed per-prefix updates of a raw sales stream (see the module notes)."""
    payload = list(payload or [])
    clean = clean_sales(raw_stream).withColumn("_batch_ms", _batch_ms())
    aggregates = [
        F.count(F.lit(1)).alias("id_rows"),
        F.min("_batch_ms").alias("_first_ms"),
        F.max("_batch_ms").alias("_last_ms"),
        F.sum(F.col("_batch_ms").cast(_MS)).alias("_ms_sum"),
    ]
    if payload:
        aggregates.append(F.min_by(F.struct(*payload), "_batch_ms").alias("_first"))
    per_id = clean.groupBy("intId").agg(*aggregates)

    now = _batch_ms()
    n = F.col("id_rows")
    first = F.col("_first_ms")
    once_before = (
        (n >= 2)
        & (first < now)
        & (F.col("_ms_sum") == first.cast(_MS) + (n - 1).cast(_MS) * now.cast(_MS))
    )
    sign = F.when(n == 1, 1).when(once_before, -1).otherwise(0).cast("int")
    first_repeat = ((n >= 2) & (first == now)) | once_before
    return per_id.select(
        "intId",
        "id_rows",
        sign.alias("sign"),
        first_repeat.alias("first_repeat"),
        (F.col("_last_ms") == now).alias("clock_ok"),
        *[F.col(f"_first.{c}").alias(c) for c in payload],
    )


def require_monotone_clock(updates: DataFrame) -> None:
    """Fail the batch if a touched prefix has rows stamped after this batch's timestamp.

    That only happens when the driver's clock went backwards across a restart; failing keeps the
    signed counts exact instead of silently misreading which rows are new.
    """
    if updates.filter(~F.col("clock_ok")).limit(1).count() > 0:
        raise RuntimeError("the micro-batch timestamp is older than an earlier batch's")
