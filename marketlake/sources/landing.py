"""Landing raw sales files in a Parquet lake.

A landing folder may mix CSV ('.csv'), gzip CSV ('.csv.gz'), zipped CSV ('.zip') and Parquet
('.parquet') files. Each format is scanned once with a glob on the folder itself (subfolders are
not descended), all with the same declared schema, and the scans are combined by column name.
Markers such as `_SUCCESS`, unknown suffixes and files without data rows contribute nothing.

Landed rows go to a lake category (see `marketlake.sources.lake`), with their source file and format
as two lineage columns. Readers of the category select the declared columns, and the per-file row
counts are read from the lineage columns instead of parsing the inputs again. A folder without a
readable file is an error, and leaves the lake as it was.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import SALE_EVENTS
from marketlake.sources.csv import read_csv
from marketlake.sources.lake import is_missing_path, land, read_landed
from marketlake.sources.zipcsv import read_csv_zip


# Input formats by file suffix, in the order they are scanned.
FORMAT_GLOBS = {
    "csv": "*.csv",
    "csv.gz": "*.csv.gz",
    "zip": "*.zip",
    "parquet": "*.parquet",
}


def declared_columns(df: DataFrame, schema: T.StructType) -> list[Column]:
    """The schema's columns, cast from the types that the files hold; absent ones are NULL."""
    held = {c.lower() for c in df.columns}
    return [(F.col(f.name) if f.name.lower() in held else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]


def parquet_tables(spark: SparkSession, path: str) -> list[DataFrame]:
    """The Parquet files under `path` with the columns of all of them: one table, or if a column's
    type differs between files, one for each schema."""
    try:
        return [spark.read.option("mergeSchema", True).parquet(path)]
    except Py4JJavaError as err:
        if "CANNOT_MERGE_SCHEMAS" not in str(err.java_exception):
            raise
    files_of: dict[str, list[str]] = {}
    for file in spark.read.format("binaryFile").load(path).select("path", F.col("_metadata.file_path").alias("uri")).collect():
        held = spark.read.parquet(re.sub(r"([\\{}\[\]*?])", r"\\\1", file.path)).schema
        files_of.setdefault(held.json(), []).append(file.uri)
    # Files are left out by name before any is opened, and columns named by folders stay.
    return [
        spark.read.schema(T.StructType.fromJson(json.loads(held))).parquet(path).where(F.col("_metadata.file_path").isin(uris))
        for held, uris in files_of.items()
    ]


def _read_parquet(spark: SparkSession, path: str, schema: T.StructType, with_source: bool) -> DataFrame:
    source = [F.col("_metadata.file_name").alias("_source_file")] if with_source else []
    return reduce(DataFrame.union, (df.select(*declared_columns(df, schema), *source) for df in parquet_tables(spark, path)))


READERS = {
    "csv": read_csv,
    "csv.gz": read_csv,
    "zip": read_csv_zip,
    "parquet": _read_parquet,
}


def format_of(path: str) -> str | None:
    """The input format a file name's suffix names, or None for unknown files."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    for fmt in sorted(FORMAT_GLOBS, key=len, reverse=True):
        if name.endswith("." + fmt):
            return fmt
    return None


def read_landing_folder(
    spark: SparkSession, folder: str, schema: T.StructType = SALE_EVENTS, name_prefix: str = ""
) -> DataFrame:
    """All data rows of the folder's files, with `_source_file` and `_format` columns.

    `folder` may also be a single file, read by its suffix. With `name_prefix`, only files whose
    names start with it are read. A format without any matching file is skipped; it is an error
    if no format has a file.
    """
    single = format_of(folder)
    if single is not None:
        targets = {single: folder}
    else:
        targets = {fmt: f"{folder.rstrip('/')}/{name_prefix}{pattern}" for fmt, pattern in FORMAT_GLOBS.items()}
    parts = []
    for fmt, target in targets.items():
        try:
            df = READERS[fmt](spark, target, schema, with_source=True)
        except AnalysisException as err:
            if is_missing_path(err):
                continue
            raise
        parts.append(df.withColumn("_format", F.lit(fmt)))
    if not parts:
        raise FileNotFoundError(f"no {', '.join(FORMAT_GLOBS)} file at {folder} (names starting with {name_prefix!r})")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_row_counts(landing: DataFrame) -> DataFrame:
    """Data rows per input file (header rows excluded); files without data rows give no row."""
    return landing.groupBy(F.col("_source_file").alias("file_name"), F.col("_format").alias("format")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def read_category(spark: SparkSession, lake_root: str, category: str, schema: T.StructType = SALE_EVENTS) -> DataFrame:
    """Every Parquet file of a lake category as one table, repeated rows kept."""
    df = read_landed(spark, lake_root, category)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_parquet_glob(spark: SparkSession, path: str, schema: T.StructType = SALE_EVENTS) -> DataFrame:
    """All Parquet files under `path` (a folder or a glob) as one table, no deduplication."""
    return _read_parquet(spark, path, schema, with_source=False)


def ingest_sales_files(
    spark: SparkSession,
    folder: str,
    lake_root: str,
    category: str = "lake",
    batch: str | None = None,
    schema: T.StructType = SALE_EVENTS,
    name_prefix: str = "",
) -> tuple[DataFrame, DataFrame]:
    """Land a folder of raw sales files (or one file) as a lake category.

    Returns the category read back and the data rows read per file. The inputs are parsed once:
    the counts come from the landed lineage columns.
    """
    land(read_landing_folder(spark, folder, schema, name_prefix), lake_root, category, batch)
    landed = read_landed(spark, lake_root, category, batch)
    counts = ingest_row_counts(landed.select("_source_file", "_format"))
    return read_category(spark, lake_root, category, schema), counts
