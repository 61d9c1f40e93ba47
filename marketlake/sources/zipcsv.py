"""Zip archives holding one CSV each, the production input format.

Spark has no zip codec, so archives are listed with the `binaryFile` source and unpacked inside
the tasks: each task streams its archives' CSV member through Arrow's CSV reader in blocks and
yields Arrow record batches, never holding the decompressed file. Values are kept as text until
the JVM casts them to the declared types, which gives the same values as Spark's CSV reader.
The files are packed into tasks by size, so archives are read in parallel, one task per archive
for large ones. An archive must fit in one binary value (2 GiB), as `binaryFile` reads whole files.
"""

from __future__ import annotations

import os
import sys
import zipfile

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The task functions below travel to executors by value, so workers need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Decompressed bytes handed to the CSV parser per block.
BLOCK_BYTES = 16 << 20


def _member(archive: zipfile.ZipFile) -> zipfile.ZipInfo:
    members = [m for m in archive.infolist() if not m.is_dir()]
    if len(members) != 1:
        raise ValueError(f"a sales archive holds exactly one CSV, found {len(members)} members")
    return members[0]


def _text_schema(names) -> pa.Schema:
    return pa.schema([pa.field(n, pa.string()) for n in names] + [pa.field("_source_file", pa.string())])


def _unpack(names):
    convert = pacsv.ConvertOptions(
        column_types={n: pa.string() for n in names},
        include_columns=list(names),
        include_missing_columns=True,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    parse = pacsv.ParseOptions(quote_char='"', double_quote=True, escape_char=False, newlines_in_values=True)
    read = pacsv.ReadOptions(use_threads=False, block_size=BLOCK_BYTES)
    schema = _text_schema(names)

    def unpack(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                source = os.path.basename(path)
                # A zero-copy, seekable view of the archive bytes Spark handed over.
                with zipfile.ZipFile(pa.BufferReader(contents[i].as_buffer())) as archive:
                    with archive.open(_member(archive)) as stream:
                        reader = pacsv.open_csv(stream, read_options=read, parse_options=parse, convert_options=convert)
                        for block in reader:
                            cols = [block.column(n) for n in names]
                            cols.append(pa.array([source] * block.num_rows, pa.string()))
                            yield pa.RecordBatch.from_arrays(cols, schema=schema)

    return unpack


def read_csv_zip(spark: SparkSession, paths, schema: T.StructType, with_source: bool = False) -> DataFrame:
    """Rows of the CSV member of each zip archive at `paths`, in `schema`'s columns and types."""
    names = [f.name for f in schema.fields]
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField("_source_file", T.StringType())])
    text = files.mapInArrow(_unpack(names), text_schema)
    typed = [
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    if with_source:
        typed.append(F.col("_source_file"))
    return text.select(*typed)
