"""Top-k per group with ties kept.

Written as a rank filter: Spark pushes a partial group limit below the shuffle for
`rank() <= k`, so each map task ships at most its own top rows per group instead of every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(group_cols, metric: str, descending: bool = True):
    order = F.desc_nulls_last(metric) if descending else F.asc_nulls_last(metric)
    return F.rank().over(Window.partitionBy(*group_cols).orderBy(order))


def top_with_ties(df: DataFrame, group_cols, metric: str, k: int = 1, rank_col: str | None = None) -> DataFrame:
    """Rows whose rank by `metric` (descending, 1 + number of strictly larger values) is <= k.

    Rows with a NULL metric are not ranked.
    """
    ranked = df.filter(F.col(metric).isNotNull()).withColumn("_rank", rank_within(group_cols, metric))
    kept = ranked.filter(F.col("_rank") <= k)
    if rank_col:
        return kept.withColumnRenamed("_rank", rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    return kept.drop("_rank")


def winners_or_null(df: DataFrame, group_col: str, metric: str, member_col: str) -> DataFrame:
    """Per group, every member whose metric equals the group's largest non-NULL metric.

    A group whose metrics are all NULL gives one row with NULL metric and member, the shape a
    join of per-group maxima back onto the members produces.
    """
    order = Window.partitionBy(group_col).orderBy(F.desc_nulls_last(metric))
    ranked = df.select(
        F.col(group_col),
        F.col(metric),
        F.col(member_col),
        F.rank().over(order).alias("_rank"),
        F.row_number().over(order).alias("_row"),
    )
    has_metric = F.col(metric).isNotNull()
    return ranked.filter((F.col("_rank") == 1) & (has_metric | (F.col("_row") == 1))).select(
        F.col(group_col),
        F.col(metric),
        F.when(has_metric, F.col(member_col)).alias(member_col),
    )
