"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch of changes holds rows (source, lang, tokenizer, n_tokens, sign): sign 1 for a document that
came, -1 for one that went; a revised count is the old one with -1 and the new one with 1. Only the
sums of a batch are stored, in a folder named for it. Committing a batch again replaces that folder,
so a retry never counts twice, and totals are the sums over all folders.

Null sources, languages and versions are groups of their own. A null count is 0. Groups whose
documents have all gone disappear. An empty batch changes nothing. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.token_blocks import encoder

GROUP = ["source", "lang", "tokenizer"]
SUMS_DDL = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """`docs` with `n_tokens` of the whole text and the `tokenizer` version that counted them."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(tokenizer_file).encode_all
        for texts in batches:
            yield pa.array((len(ids) for ids in encode(t.as_py() for t in texts)), pa.int64())

    counted = docs.withColumn("n_tokens", F.arrow_udf(count, "bigint").asNondeterministic()("text"))
    return counted.withColumn("tokenizer", F.lit(version))


def signed(counted: DataFrame, sign: int) -> DataFrame:
    return counted.select(*GROUP, "n_tokens", F.lit(sign).alias("sign"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changes that put new counts in place of old ones."""
    return signed(old, -1).union(signed(new, 1))


def commit_batch(changes: DataFrame, ledger: str, batch: str) -> None:
    """Stores the sums of a batch under its name; the same name again replaces them."""
    sums = changes.groupBy(*GROUP).agg(
        F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens")
    )
    sums.write.mode("overwrite").parquet(f"{ledger}/batch={batch}")


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens of each group over all committed batches."""
    sums = spark.read.schema(SUMS_DDL).parquet(ledger)
    summed = sums.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return summed.where("n_docs != 0 or n_tokens != 0")
