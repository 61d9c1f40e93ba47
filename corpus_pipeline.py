"""Turns the `documents` table into packed token blocks for training, stage by stage.

    run(spark, tables_dir)

Each stage gets what the one before kept, written as Parquet and read again, so that a lost
executor never costs more than the stage at hand. All stages but the last keep the columns of
`documents`; the last returns where each document's tokens lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import decontamination, language_id, mixing, near_duplicates, token_blocks
from marketlake.session import scratch_folder


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts in none of the languages that the labelled documents are in."""
    return language_id.keep_identified(docs, spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of similar texts."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each document as often as its source's target share asks for."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents as packed blocks."""
    return token_blocks.written_digests(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("token_blocks", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the `documents` table."""
    path = scratch_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = stage(spark, docs, tables_dir)
        kept.write.parquet(f"{path}/{name}")
        docs = spark.read.schema(kept.schema).parquet(f"{path}/{name}")
    return docs
