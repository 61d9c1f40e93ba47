"""Country spend segments: k-means over (log10 of sales, mean sale) from fixed starting centers.

The points are one per country, so they are aggregated from the sales once and checkpointed;
each Lloyd iteration is then one small Spark job that returns at most k centers to the driver,
the way iterative learners in Spark keep only the model, never the data, on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.models import sales_layers, spend_by_country
from marketlake.session import checkpoint_root
from marketlake.sources.tables import read_sale_events

SEGMENTS = 4


def country_points(facts: DataFrame) -> DataFrame:
    """(ref, country_code, x, y): x = log10(sales), y = mean sale; countries without a mean drop."""
    return facts.filter(F.col("average_sale_usd").isNotNull()).select(
        "ref",
        "country_code",
        F.log10(F.col("total_transactions").cast("double")).alias("x"),
        F.col("average_sale_usd").cast("double").alias("y"),
    )


def nearest_center(centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest center by Euclidean distance; ties go to the lower index."""
    distances = F.array(
        *[(F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2 for cx, cy in centers]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def kmeans_fixed_start(points: DataFrame, k: int = SEGMENTS):
    """Lloyd's algorithm from the points of the k smallest refs, until no assignment changes.

    Returns (assignment column, final centers). An empty center keeps its position.
    """
    start = points.orderBy("ref").select("x", "y").limit(k).collect()
    centers = [(r.x, r.y) for r in start]
    previous: Column | None = None
    while True:
        current = nearest_center(centers)
        changed = F.lit(1) if previous is None else (current != previous).cast("int")
        stats = (
            points.groupBy(current.alias("segment"))
            .agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.sum(changed).alias("changed"))
            .collect()
        )
        moved = list(centers)
        for s in stats:
            moved[s.segment] = (s.cx, s.cy)
        converged = previous is not None and sum(s.changed for s in stats) == 0
        assignment, centers, previous = current, moved, current
        if converged:
            return assignment, centers


def country_spend_segments(facts: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Each country with its segment and the segment's final center."""
    # One row per country: a single partition keeps the float sums of every iteration in one order.
    points = country_points(facts).coalesce(1).checkpoint(eager=True)
    n = points.count()
    if n == 0:
        return points.select(
            "ref", "country_code", F.lit(None).cast("int").alias("segment"),
            F.lit(None).cast("double").alias("center_x"), F.lit(None).cast("double").alias("center_y"),
        )
    assignment, centers = kmeans_fixed_start(points, min(k, n))
    cx = F.array(*[F.lit(float(c[0])) for c in centers])
    cy = F.array(*[F.lit(float(c[1])) for c in centers])
    return points.select(
        "ref",
        "country_code",
        assignment.alias("segment"),
    ).select(
        "ref",
        "country_code",
        "segment",
        F.element_at(cx, F.col("segment") + 1).alias("center_x"),
        F.element_at(cy, F.col("segment") + 1).alias("center_y"),
    )


def run_country_spend_segments(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    layers = sales_layers(read_sale_events(spark, root))
    return country_spend_segments(spend_by_country(layers.located, layers.refs))
