"""Scores texts by cross-entropy difference: how much better a model of chosen target texts
predicts their words than a model of the whole corpus does.

Both models share one vocabulary, every word of the corpus, and one smoothing. The `frequent` most
frequent words are predicted from the word before; all others count there as one entry, and which of
them it is, is predicted from how often each occurs. So the part that goes to every task has a fixed
size, (frequent + 1)^2 loss differences, while the part that grows with the corpus is a table of
words, joined to the words of the documents. No word in that join is frequent, so none is a hot key.

A text starts as if after an infrequent word. Null and empty texts have no tokens and score 0.
Without target texts the target model finds all words alike. Words are told apart by 63-bit hashes,
texts by 64-bit ones; repeated texts score alike. Existing columns named like an added one are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.hashing import hashed_words, letters_and_digits
from marketlake.llm.language_id import blend
from marketlake.session import scratch_folder

FREQUENT = 1023
FOLD = letters_and_digits()


def _counted(values: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values of a task with their counts, in parts of a bounded number of values."""
    held, size = [], 0
    for found in values:
        held.append(found)
        size += len(found)
        if size > 4_000_000:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _count(texts: DataFrame, values_of) -> DataFrame:
    """(value, n) over all texts, where `values_of` turns a text into an array of values."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, n in _counted(values_of(t.as_py()) for batch in batches for t in batch["text"]):
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["value", "n"])

    return texts.select("text").mapInArrow(count, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n"))


def word_hashes(text: str | None) -> np.ndarray:
    """A negative number for each word, so that pairs of frequent words can be the others."""
    return (hashed_words(text, FOLD).hashes | np.uint64(1 << 63)).view(np.int64)


def pairs_and_words(text: str | None, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the one before it as one number, made of their places in the sorted `frequent`
    (its length for other words), and the hashes of the other words."""
    words, n = word_hashes(text), len(frequent)
    place = np.searchsorted(frequent, words)
    ids = np.where(np.append(frequent, 0)[place] == words, place, n)
    return np.append(n, ids[:-1])[: len(ids)] * (n + 1) + ids, words[ids == n]


def pair_losses(counts: DataFrame, size: int) -> np.ndarray:
    """-log2 P(word | word before) by pair, from a table of at most size^2 counts."""
    table, pairs = counts.where("value >= 0").toPandas(), np.zeros(size * size)
    pairs[table["value"].to_numpy(np.int64)] = table["n"].to_numpy()
    pairs = pairs.reshape(size, size)
    alone = blend(pairs.sum(0), np.full(size, 1 / size))
    return -np.log2(np.maximum(blend(pairs, alone), 1e-12)).ravel()


def word_losses(corpus: DataFrame, target: DataFrame) -> DataFrame:
    """(value, target_bits, corpus_bits) for each infrequent word: -log2 of its share among them. The
    more distinct words a model has seen, the more it leaves to a share that is the same for all."""
    corpus, target = (counts.where("value < 0") for counts in (corpus, target))
    n_words = corpus.count()

    def bits(n, counts: DataFrame):
        kinds, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        return -F.log2((n + max(kinds, 1) / max(n_words, 1)) / float(total + max(kinds, 1)))

    joined = corpus.join(target.withColumnRenamed("n", "n_target"), "value", "left")
    return joined.select(
        "value",
        bits(F.coalesce("n_target", F.lit(0)), target).alias("target_bits"),
        bits(F.col("n"), corpus).alias("corpus_bits"),
    )


def _infrequent_words(frequent):
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["text_key"].to_pylist(), batch["text"], strict=True):
                values, n = np.unique(pairs_and_words(text.as_py(), frequent.value)[1], return_counts=True)
                columns = [pa.array(np.full(len(n), key, np.int64)), pa.array(values), pa.array(n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["text_key", "value", "times"])

    return words


def score_by_difference(docs: DataFrame, target: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """`docs` with `n_tokens`, `target_loss`, `corpus_loss` (bits per token) and `score`, the corpus
    loss less the target loss: the higher, the more a text is like the `target` texts, which are
    some of the texts of `docs`."""
    spark, path = docs.sparkSession, scratch_folder(docs.sparkSession, "word-models")
    most = _count(docs, word_hashes).orderBy(F.desc("n"), "value").limit(frequent).select("value").collect()
    known = spark.sparkContext.broadcast(np.sort(np.array([r.value for r in most], np.int64)))
    counts = []
    for name, texts in (("target", target), ("corpus", docs)):
        _count(texts, lambda text: np.concatenate(pairs_and_words(text, known.value))).write.parquet(f"{path}/{name}")
        counts.append(spark.read.schema("value bigint, n bigint").parquet(f"{path}/{name}"))
    shared = spark.sparkContext.broadcast(np.stack([pair_losses(c, len(most) + 1) for c in counts], 1).astype(np.float32))

    @F.arrow_udf("struct<n_tokens: bigint, target_bits: double, corpus_bits: double, n_others: bigint>")
    def by_pairs(texts: pa.Array) -> pa.Array:
        found = [pairs_and_words(t.as_py(), known.value) for t in texts]
        bits = np.array([shared.value[pairs].sum(0, dtype=np.float64) for pairs, _ in found]).reshape(-1, 2)
        sizes = np.array([(len(pairs), len(others)) for pairs, others in found], np.int64).reshape(-1, 2)
        columns = [pa.array(sizes[:, 0]), pa.array(bits[:, 0]), pa.array(bits[:, 1]), pa.array(sizes[:, 1])]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "target_bits", "corpus_bits", "n_others"])

    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    words = keyed.mapInArrow(_infrequent_words(known), "text_key bigint, value bigint, times int")
    # Copies of a text add to both sums alike, so their quotient is that of one copy.
    mean = [(F.sum(F.col("times") * F.col(c)) / F.sum("times")).alias(f"mean_{c}") for c in ("target_bits", "corpus_bits")]
    others = words.join(word_losses(counts[1], counts[0]), "value").groupBy("text_key").agg(*mean)

    # Own columns are numbered meanwhile: no name clashes, and those not asked for aren't shuffled.
    own = {name: f"own_{k}" for k, name in enumerate(docs.columns)}
    held = docs.select(F.xxhash64("text").alias("text_key"), by_pairs("text").alias("pairs"), *(F.col(f"`{c}`").alias(k) for c, k in own.items()))
    scored = held.join(others, "text_key", "left")

    def loss(bits: str):
        rest = F.col("pairs.n_others") * F.coalesce(f"mean_{bits}", F.lit(0.0))
        return F.when(F.col("pairs.n_tokens") > 0, (F.col(f"pairs.{bits}") + rest) / F.col("pairs.n_tokens")).otherwise(0.0)

    added = {
        "n_tokens": F.col("pairs.n_tokens"),
        "target_loss": loss("target_bits"),
        "corpus_loss": loss("corpus_bits"),
        "score": loss("corpus_bits") - loss("target_bits"),
    }
    return scored.select(
        *(F.col(k).alias(c) for c, k in own.items() if c.lower() not in added), *(value.alias(c) for c, value in added.items())
    )


def run_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    # Labels grow with the documents, so they are never copied to every task.
    scored = score_by_difference(docs, docs.join(good.hint("merge"), "doc_id"))
    return scored.select("doc_id", "n_tokens", "target_loss", "corpus_loss", "score")
