"""Connected components of an undirected graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b): the smallest node that edges lead to.

    In turn, each node hands the smallest node it knows to its larger neighbours, then to all; that
    flattens chains in a number of rounds that grows with the logarithm of their length. Each round
    is written to the shared checkpoint folder. Loops and repeated edges don't matter.
    """
    spark, path = edges.sparkSession, scratch_folder(edges.sparkSession, "components")

    def kept(links: DataFrame, name: str) -> DataFrame:
        links.write.parquet(f"{path}/{name}")
        return spark.read.schema(links.schema).parquet(f"{path}/{name}")

    def digest(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    # Links point from a node to a smaller one.
    links = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "0")
    state, step = digest(links), 0
    while state[0]:
        step += 1
        # Larger neighbours of each node point to the smallest neighbour (or the node itself).
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Each node and its smaller neighbours point to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = kept(small.where("a > b").distinct(), str(step))
        before, state = state, digest(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
