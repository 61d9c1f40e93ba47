"""Names the language of a text by prediction by partial matching (PPM).

For each language, byte contexts of up to two symbols form a tree of counts. The code length of a
text is the sum over its symbols of -log2 P(symbol | context), where a symbol that the deepest
context hasn't seen pays for an escape to the next shorter one. The counts are frozen: all texts
are scored alike, and the language with the shortest code wins.

Symbols are UTF-8 bytes, with A-Z as a-z and everything between words as one symbol. Counts cover
every labelled row; their number is bounded by the alphabet and the number of languages, not by
the rows, so the finished tree goes to every task.

Rows without text or language teach nothing, nor do empty texts. A text that is null or has no letter is `und` with
score 0. If nothing was learned, every text is `und`. Equal code lengths go to the first language
by name. Existing columns named like an added one are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N_SYMBOLS = 1 + 26 + 128
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:] = np.arange(27, N_SYMBOLS)
    return table


SYMBOLS = _symbols()


def trigrams(text: str) -> np.ndarray:
    """Every symbol with the two before it as one number; a text starts as if after two gaps."""
    data = SYMBOLS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 0) | (data[:-1] != 0)
    data = np.concatenate((np.zeros(2, np.int32), data[kept]))
    return (data[:-2] * N_SYMBOLS + data[1:-1]) * N_SYMBOLS + data[2:]


class ContextTree(NamedTuple):
    languages: list[str]
    #: For two symbols, the row of `bits` that holds their context.
    node: np.ndarray
    #: Code length by row, next symbol and language.
    bits: np.ndarray


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """Rows (lang, trigram, n) over all texts, summed up in each task before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                if lang not in totals:
                    totals[lang] = np.zeros(N_SYMBOLS**3, np.int32)
                seen, n = np.unique(trigrams(text.as_py()), return_counts=True)
                totals[lang][seen] += n.astype(np.int32)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())],
                ["lang", "trigram", "n"],
            )

    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    counts = rows.mapInArrow(count, "lang string, trigram bigint, n bigint")
    return counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))


def blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """P(symbol) in contexts (last axis: symbols) from their counts and the next shorter contexts.
    The chance of an escape is the number of distinct symbols seen over that number plus all seen."""
    total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    seen = counts / np.maximum(total + kinds, 1)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    return np.where(counts > 0, seen, escape * shorter)


def grow_tree(counts: DataFrame) -> ContextTree:
    """The frozen tree from trigram counts: at most one row for each trigram and language."""
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    trigram = table["trigram"].to_numpy(np.int64)
    contexts = np.unique(trigram // N_SYMBOLS)
    node = np.full(N_SYMBOLS**2, -1, np.int32)
    node[contexts] = np.arange(len(contexts))
    # Contexts no language has seen fall back to rows for the last symbol alone.
    unseen = node < 0
    node[unseen] = len(contexts) + np.flatnonzero(unseen) % N_SYMBOLS
    bits = np.empty((len(contexts) + N_SYMBOLS, N_SYMBOLS, len(languages)), np.float32)
    for k, lang in enumerate(languages):
        own = (table["lang"] == lang).to_numpy()
        two = np.zeros((len(contexts), N_SYMBOLS))
        np.add.at(two, (np.searchsorted(contexts, trigram[own] // N_SYMBOLS), trigram[own] % N_SYMBOLS), table["n"].to_numpy()[own])
        one = np.zeros((N_SYMBOLS, N_SYMBOLS))
        np.add.at(one, contexts % N_SYMBOLS, two)
        p0 = blend(one.sum(0), np.full(N_SYMBOLS, 1 / N_SYMBOLS))
        p1 = blend(one, p0)
        p2 = blend(two, p1[contexts % N_SYMBOLS])
        bits[:, :, k] = -np.log2(np.concatenate((p2, p1)))
    return ContextTree(languages, node, bits)


def code_lengths(text: str, tree: ContextTree, piece: int = 1 << 18) -> np.ndarray:
    """Bits that each language needs for a text."""
    grams, total = trigrams(text), np.zeros(len(tree.languages))
    for lo in range(0, len(grams), piece):
        part = grams[lo : lo + piece]
        total += tree.bits[tree.node[part // N_SYMBOLS], part % N_SYMBOLS].sum(0, dtype=np.float64)
    return total


def name_language(text: str | None, tree: ContextTree) -> tuple[str, float]:
    """The language, and its probability if all languages were as likely before."""
    if not text or not tree.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    bits = code_lengths(text, tree)
    best = int(bits.argmin())
    return tree.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """`docs` with `lang_pred` and `score`, learned from the text and lang of `labelled`."""
    tree = docs.sparkSession.sparkContext.broadcast(grow_tree(count_trigrams(labelled)))

    def name(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            named = [name_language(t.as_py(), tree.value) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in named], pa.string()), pa.array([s for _, s in named], pa.float64())], ["lang", "score"]
            )

    named = F.arrow_udf(name, "struct<lang: string, score: double>").asNondeterministic()
    return (
        docs.withColumn("lang_pred", named("text"))
        .withColumn("score", F.col("lang_pred.score"))
        .withColumn("lang_pred", F.col("lang_pred.lang"))
    )


def keep_identified(docs: DataFrame, labelled: DataFrame, min_score: float = 0.5) -> DataFrame:
    """`docs` without texts that have no letters, or in which no learned language is likelier than all
    others together. Long texts in a language that wasn't learned stay, under the nearest one."""
    held = docs.select("text", F.struct("*").alias("document"))
    named = identify_languages(held, labelled)
    return named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("document.*")


def held_out(remainder: int, parts: int):
    """Whether a row belongs to the part of the table that teaches nothing."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == remainder


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(2, 4))
    named = identify_languages(docs, docs.where("not held_out"))
    return named.select("doc_id", "held_out", "lang_pred", "score")
