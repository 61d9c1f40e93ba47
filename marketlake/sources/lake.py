"""Lake categories: named sets of landed rows that readers always see whole.

    <lake_root>/<category>/data/<folder>    landed rows; a folder never changes once it is listed
    <lake_root>/<category>/listing          which folder holds the rows of which batch

Rows are written to a new folder first. Then one row per batch is appended to the listing, in a single
file, so readers see the state before or after, never one in between, and a run that stops earlier
leaves nothing but an unlisted folder. Landing a batch again replaces its rows, landing without a batch
replaces the whole category. One job at a time may write to a category.

`compact` copies the rows of small files into few large ones and lists the new folder for their
batches. Folders that are no longer listed are kept; `unlisted_folders` names them for a clean-up job.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The batch that a landing without an id writes.
WHOLE_CATEGORY = "whole"
LISTING_DDL = "version bigint, batch string, folder string, replaces_all boolean"
#: Holds the batch of each row where a folder has several.
BATCH_COLUMN = "_batch"
#: How folders with a single batch are called.
BATCH_FOLDER = "batch-"
FILE_BYTES = 128 << 20


def category_path(lake_root: str, category: str) -> str:
    return f"{lake_root.rstrip('/')}/{category}"


def is_missing_path(err: AnalysisException) -> bool:
    """Whether a read failed only because no file matched the path."""
    return err.getCondition() == "PATH_NOT_FOUND"


def _listing(spark: SparkSession, path: str) -> DataFrame:
    """(batch, folder, version) of the batches that the category holds now."""
    try:
        rows = spark.read.schema(LISTING_DDL).parquet(f"{path}/listing")
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        rows = spark.createDataFrame([], LISTING_DDL)
    since = rows.where("replaces_all").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    return rows.where(F.col("version") >= since).groupBy("batch").agg(F.max_by("folder", "version").alias("folder"), F.max("version").alias("version"))


def _commit(path: str, batches: DataFrame, folder: str, replaces_all: bool = False) -> None:
    """List `folder` for `batches`. One row becomes one file, which appears at once."""
    version = _listing(batches.sparkSession, path).agg(F.coalesce(F.max("version"), F.lit(0)) + 1).first()[0]
    rows = batches.select(F.lit(version).cast("bigint").alias("version"), "batch", F.lit(folder).alias("folder"), F.lit(replaces_all).alias("replaces_all"))
    rows.coalesce(1).write.mode("append").parquet(f"{path}/listing")


def land(df: DataFrame, lake_root: str, category: str, batch: str | None = None) -> str:
    """Write `df` as a batch of the category, or in place of the whole category, and return its path."""
    path, folder = category_path(lake_root, category), f"{BATCH_FOLDER}{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/data/{folder}")
    name = df.sparkSession.range(1).select(F.lit(WHOLE_CATEGORY if batch is None else str(batch)).alias("batch"))
    _commit(path, name, folder, replaces_all=batch is None)
    return path


def _folders(spark: SparkSession, path: str, only: str | None = None) -> dict[str, list[str]]:
    """The batches that count in each listed folder: one row of the listing per batch."""
    held: dict[str, list[str]] = {}
    for row in _listing(spark, path).collect():
        if only is None or row.batch == only:
            held.setdefault(row.folder, []).append(row.batch)
    if not held:
        raise FileNotFoundError(f"no landed rows at {path}" + (f" for batch {only}" if only else ""))
    return held


def _rows(spark: SparkSession, path: str, folders: dict[str, list[str]], with_batch: bool = False) -> DataFrame:
    reader, parts = spark.read.option("mergeSchema", True), []
    if single := {f: batches[0] for f, batches in folders.items() if f.startswith(BATCH_FOLDER)}:
        rows = reader.parquet(*(f"{path}/data/{f}" for f in single))
        if with_batch:
            names = spark.createDataFrame(list(single.items()), f"folder string, {BATCH_COLUMN} string")
            rows = rows.join(names, F.element_at(F.split("_metadata.file_path", "/"), -2) == names.folder).drop("folder")
        parts.append(rows)
    for folder in folders.keys() - single.keys():
        rows = reader.parquet(f"{path}/data/{folder}").where(F.col(BATCH_COLUMN).isin(folders[folder]))
        parts.append(rows if with_batch else rows.drop(BATCH_COLUMN))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_landed(spark: SparkSession, lake_root: str, category: str, batch: str | None = None) -> DataFrame:
    """All rows of a category, or of one batch, with all their columns; repeated rows are kept."""
    path = category_path(lake_root, category)
    return _rows(spark, path, _folders(spark, path, batch and str(batch)))


def _files(spark: SparkSession, path: str) -> DataFrame:
    """(folder, path, length) of every data file, listed or not. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{path}/data").select("path", "length")
    return files.withColumn("folder", F.element_at(F.split("path", "/"), -2))


def compact(spark: SparkSession, lake_root: str, category: str, file_bytes: int = FILE_BYTES) -> int:
    """Copy the rows of folders with files of less than half of `file_bytes` into as few files of about
    that size as hold them. Returns the number of files that readers no longer open; 0 if there is
    nothing to gain. The rows stay the same, and so do the batches that they belong to."""
    path = category_path(lake_root, category)
    folders = _folders(spark, path)
    sizes = _files(spark, path).groupBy("folder").agg(F.count("*").alias("n"), F.sum("length").alias("bytes")).collect()
    small = {r.folder: r for r in sizes if r.folder in folders and r.bytes < r.n * file_bytes / 2}
    n_files, n_wanted = sum(r.n for r in small.values()), max(1, round(sum(r.bytes for r in small.values()) / file_bytes))
    if n_files <= n_wanted:
        return 0
    chosen, folder = {f: folders[f] for f in small}, f"compacted-{uuid.uuid4().hex}"
    _rows(spark, path, chosen, with_batch=True).repartition(n_wanted).write.parquet(f"{path}/data/{folder}")
    _commit(path, spark.createDataFrame([(b,) for batches in chosen.values() for b in batches], "batch string"), folder)
    return n_files - n_wanted


def unlisted_folders(spark: SparkSession, lake_root: str, category: str) -> DataFrame:
    """(folder, files, bytes) of data folders that readers don't open any more, or never did."""
    path = category_path(lake_root, category)
    sizes = _files(spark, path).groupBy("folder").agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    return sizes.join(_listing(spark, path), "folder", "left_anti")
