"""CSV input, plain or gzip-compressed, read with a declared schema.

The CSV dialect of the library: a header row, '"' as quote and as escape (a quote inside a field
is doubled), fields may span lines, white space is data, an unquoted empty field is NULL and a
quoted empty field ("") is the empty string. Spark's reader maps both empty forms to the same
value by default, so the quoted form is read as a marker and turned back into '' in the select,
which keeps NULL and '' apart through any number of round trips.

Gzip files are decompressed by the reader from their suffix. Neither gzip nor multi-line CSV can
be split inside a file, so parallelism comes from the number of files.

Columns are matched by the names in the header row. Files that are read together need the same
header; one that differs fails the read with Spark's message about it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for a quoted empty field while parsing; it cannot occur in text fields of the input.
EMPTY_FIELD_MARK = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "enforceSchema": "false",
}


def restore_empty_strings(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn the quoted-empty marker back into '' in the string columns of `schema`."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == EMPTY_FIELD_MARK, F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def in_header_order(names: list[str], schema: T.StructType) -> T.StructType:
    """The declared columns in the order of a header row; a file without one has the declared order."""
    types = {f.name: f.dataType for f in schema.fields}
    return T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names]) if names else schema


def read_csv(
    spark: SparkSession, paths, schema: T.StructType, with_source: bool = False, multi_line: bool = True
) -> DataFrame:
    """Rows of the CSV files at `paths` (files, folders or globs) in `schema`'s columns and types.

    Values that do not parse as their column's type become NULL. With `with_source` the base name
    of each row's file is added as `_source_file`. `multi_line` allows quoted fields to hold line
    breaks; exports known to have none can turn it off, which lets Spark split large files.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    held = in_header_order(reader.csv(paths).columns, schema)
    df = reader.option("emptyValue", EMPTY_FIELD_MARK).schema(held).csv(paths)
    for f in schema.fields:
        if f.name not in held.names:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    out = restore_empty_strings(df, schema)
    if with_source:
        out = out.withColumn("_source_file", df["_metadata.file_name"])
    return out
