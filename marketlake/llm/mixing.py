"""Draws documents so that each source supplies its target share of the words.

Targets: source weights share out all words; a source stops at `cap` times its own words, and what
it can't take goes to the others by weight. Every document of a source is then expected
target / source_size times. Running over a source's documents, smallest first, those expectations
add up from one random offset, and a document is taken once for each whole number its share
crosses. As sizes rise along the way, the words taken stay within about one long document of the
target, and no document is taken more than `cap` times.

The running sum needs no task that holds a whole source: documents are counted in slices of equal
size class and hash, the counts are summed up, and each slice goes on from the sum before it.

Null and empty texts have size 0; sources of size 0 have target 0 and aren't drawn. A null source
is a source of its own. Equal rows stand next to each other, so it doesn't matter which is taken.
An empty table gives an empty one. Existing columns named like an added one are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import scratch_folder

WEIGHTS = (5, 2, 1)
CAP = 3
SLICES = 256
SEED = 11


def n_words(text: str) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """Adds `source_no` and `target` to a table of one row per source and its `source_size`.

    Weights go round by the sources' code-point order, null last. With the water level at which a
    source meets its cap in hand, the level of all is found by one pass over the sorted levels.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    held, free = F.coalesce(F.sum(cap * F.col("source_size")).over(by_level), F.lit(0)), F.sum("weight").over(everything)
    return (
        sources.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("full_at", cap * F.col("source_size") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - held) / (free - F.coalesce(F.sum("weight").over(by_level), F.lit(0))))
        # The first source not full at the level that those before it leave fixes the level.
        .withColumn("fits", F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level")))
        .withColumn("level", F.min("fits").over(everything)["level"])
        .withColumn("target", F.least(F.col("level") * F.col("weight"), cap * F.col("source_size").cast("double")))
        .select("source", "source_no", "source_size", "target")
    )


def with_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = CAP, seed: int = SEED) -> DataFrame:
    """`docs` with `size`, `source_size`, `target` and `copies`, the times each document is taken."""
    spark = docs.sparkSession
    sized = (
        docs.withColumn("size", n_words("text"))
        .withColumn("tie", F.xxhash64("doc_id", "text"))
        .withColumn("slice", F.floor(8 * F.log2(F.col("size") + 1)).cast("int") * SLICES + F.pmod("tie", F.lit(SLICES)).cast("int"))
    )
    path = scratch_folder(spark, "mixing")
    counts = sized.groupBy("source", "slice").agg(F.count("*").alias("n"), F.sum("size").alias("slice_size"))
    counts.write.parquet(f"{path}/slices")
    slices = spark.read.schema(counts.schema).parquet(f"{path}/slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, cap)
    targets.coalesce(1).write.parquet(f"{path}/targets")
    targets = spark.read.schema(targets.schema).parquet(f"{path}/targets")

    def numbered(rows: DataFrame) -> DataFrame:
        its = targets.withColumnRenamed("source", "its_source")
        return rows.join(its, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")

    before = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = numbered(slices).select("source_no", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("source_no", "slice").orderBy("size", "tie")
    rank = F.col("begin") + F.row_number().over(inside)
    share = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)

    def reached(n: Column) -> Column:
        return F.floor(offset + n * share)

    return (
        numbered(sized)
        .join(begins, ["source_no", "slice"])
        .withColumn("rank", rank)
        .withColumn("copies", reached(F.col("rank")) - reached(F.col("rank") - 1))
        .drop("tie", "slice", "begin", "rank", "source_no")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    held = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    taken = with_copies(held, **options).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to the mix, beside its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return with_copies(docs).select("doc_id", "size", "source_size", "target", taken)
