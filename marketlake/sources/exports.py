"""Exports without a declared schema, or whose columns changed over time.

CSV files are read by their own header rows: files with equal headers together, each column by its
name, so the order of columns and files doesn't matter. Headers must not hold line breaks.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import SALE_EVENTS
from marketlake.sources.csv import CSV_OPTIONS, EMPTY_FIELD_MARK, restore_empty_strings
from marketlake.sources.lake import is_missing_path, land, read_landed
from marketlake.sources.landing import parquet_tables

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Of a landed row: its file, and its columns whose values didn't read as their type.
SOURCE_FILE, UNREADABLE = "_source_file", "_unreadable"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_csv_as_text(spark: SparkSession, folder: str) -> DataFrame | None:
    """All rows of the folder's CSV files (plain or gzip) as text, in every column that any file has;
    NULL where a file lacks it. `_source_file` names the file. None if there is no CSV file."""
    files = f"{folder.rstrip('/')}/*.csv*"
    try:
        lines = spark.read.text(files)
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise
    # The header is the first line of a file's first part.
    numbered = lines.where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("n"))
    headers = numbered.groupBy("file").agg(F.min_by("value", "n").alias("header")).groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    parts = []
    for row in headers:
        names = next(csv.reader([row.header]))
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        reader = spark.read.options(**{**CSV_OPTIONS, "enforceSchema": "true"}).option("emptyValue", EMPTY_FIELD_MARK)
        rows = reader.schema(schema).csv(files)
        if len(headers) > 1:  # files are left out by name before any is opened
            rows = rows.where(F.col("_metadata.file_path").isin(row.files))
        parts.append(restore_empty_strings(rows, schema).withColumn(SOURCE_FILE, rows["_metadata.file_name"]))
    return _union(parts) if parts else None


def inferred_types(text: DataFrame) -> dict[str, str]:
    """For each column the first of boolean, bigint and double as which all its values read, else
    string. One aggregation over all rows; a column without values is string."""

    def reads(c: Column) -> dict[str, Column]:
        number = c.rlike(NUMBER)
        return {
            "boolean": F.lower(c).isin("true", "false"),
            "bigint": number & c.rlike("^[+-]?[0-9]+$") & c.try_cast("bigint").isNotNull(),
            "double": number,
        }

    def kind(name: str) -> Column:
        c = F.col(f"`{name}`")
        found = F.lit("string")
        for kind_name, ok in reversed(reads(c).items()):
            found = F.when((F.count(c) > 0) & (F.count_if(ok) == F.count(c)), kind_name).otherwise(found)
        return found.alias(name)

    return text.agg(*map(kind, text.columns)).first().asDict()


def ingest_category(spark: SparkSession, folder: str, lake_root: str, category: str) -> DataFrame:
    """Land a folder of CSV files as a category of any name, in place of what it held. Returns
    (category, column_name, column_type, rows, filled) for each column of the landed table."""
    text = read_csv_as_text(spark, folder)
    if text is None:
        raise FileNotFoundError(f"no CSV file in {folder}")
    text = text.drop(SOURCE_FILE)
    types = inferred_types(text)
    land(text.select(*(F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items())), lake_root, category)
    return describe_category(spark, lake_root, category)


def describe_category(spark: SparkSession, lake_root: str, category: str) -> DataFrame:
    """The columns of a landed category with their types and numbers of values."""
    landed = read_landed(spark, lake_root, category)
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("column_type"), F.count(F.lit(1)).alias("rows"), F.count(f"`{c}`").alias("filled"))
        for c, t in landed.dtypes
    ]
    return landed.agg(F.array(*columns).alias("columns")).select(F.lit(category).alias("category"), F.inline("columns"))


def land_parquet_unchanged(spark: SparkSession, folder: str, lake_root: str, category: str) -> DataFrame:
    """Land a folder of Parquet files with every column under its own name and type, in place of what
    the category held, and return it read back. Times stay the same instants in any session zone.
    Files may lack columns that others have; columns of clashing types are an error."""
    land(spark.read.option("mergeSchema", True).parquet(folder), lake_root, category)
    return read_landed(spark, lake_root, category)


def _as_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns cast to their types, then all others as they are, and the names of the
    declared ones whose values didn't read."""
    declared, held = {f.name: f.dataType for f in schema.fields}, set(df.columns)
    read = {n: F.col(f"`{n}`").try_cast(t) if n in held else F.lit(None).cast(t) for n, t in declared.items()}
    failed = [F.when(F.col(f"`{n}`").isNotNull() & value.isNull(), F.lit(n)) for n, value in read.items() if n in held]
    others = [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*(value.alias(n) for n, value in read.items()), *others, F.array_compact(F.array(*failed)).cast("array<string>").alias(UNREADABLE))


def ingest_changed_exports(
    spark: SparkSession, folder: str, lake_root: str, category: str, schema: T.StructType = SALE_EVENTS
) -> tuple[DataFrame, DataFrame]:
    """Land CSV and Parquet exports whose columns were reordered, left out, added or changed in type as
    one category, in place of what it held. Columns are matched by name; a value that doesn't read as
    its declared type becomes NULL, and so does a column that an export lacks. Added columns are kept.

    Returns the category read back, and (file_name, column_name, unreadable) with the number of values
    that didn't read, which is landed as the category `<category>_unreadable`.
    """
    text = read_csv_as_text(spark, folder)
    parts = [] if text is None else [_as_declared(text, schema)]
    try:
        tables = parquet_tables(spark, f"{folder.rstrip('/')}/*.parquet")
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        tables = []
    parts += [_as_declared(t.withColumn(SOURCE_FILE, F.col("_metadata.file_name")), schema) for t in tables]
    if not parts:
        raise FileNotFoundError(f"no CSV or Parquet file in {folder}")
    land(_union(parts), lake_root, category)
    landed = read_landed(spark, lake_root, category)
    unreadable = landed.select(F.col(SOURCE_FILE).alias("file_name"), F.explode(UNREADABLE).alias("column_name"))
    land(unreadable.groupBy("file_name", "column_name").agg(F.count("*").alias("unreadable")), lake_root, f"{category}_unreadable")
    return landed.drop(SOURCE_FILE, UNREADABLE), read_landed(spark, lake_root, f"{category}_unreadable")
