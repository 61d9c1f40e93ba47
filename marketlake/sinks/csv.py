"""CSV export in the library's dialect (see `marketlake.sources.csv`).

NULL is written as an unquoted empty field and the empty string as "", quotes are doubled and
white space is kept, so reading an export back with `read_csv` returns equal values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, max_files: int | None = None, unique_key: list[str] | None = None) -> str:
    """Replace the folder at `path` with `df` as CSV files with a header row.

    `max_files` caps the number of data files. It is applied by a shuffle into that many
    partitions rather than by coalescing, so the work before the write keeps its parallelism.
    Given a `unique_key`, the shuffle hashes it: even, and repeatable on a retry. Otherwise rows
    are dealt round-robin, which stays even when many rows are identical copies.
    """
    if not max_files:
        out = df
    elif unique_key:
        out = df.repartition(max_files, *[F.col(c) for c in unique_key])
    else:
        out = df.repartition(max_files)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path
