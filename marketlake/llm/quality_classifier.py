"""Scores how good a text is by logistic regression over hashed word n-grams.

A text's terms are its words and, between them, its runs of signs, both with their case. A term that
repeats the one before counts as a ditto mark, so that "again again again" looks alike whatever the
word. Runs of one and two terms are hashed to `FEATURES` numbers. Each counts with the square root of
its occurrences, and all of a text together have length 1, so long texts weigh no more than short ones.

The model learns by following the regularised leader (FTRL-proximal): each text moves only the
weights of its own features, each with its own learning rate, and weights without clear evidence stay
0. Labelled texts are dealt into shards of about `SHARD_ROWS`, which learn at the same time; the model
is their mean. It learns from about `MAX_LABELS` labels at most, chosen by the hash of their doc_id;
every text is scored.

Null and empty texts have no features but the one that all texts share. Without labels every score is
0.5. A document labelled twice is good if any label says so. Existing columns named like an added one
are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.hashing import hashed_words, window_hashes
from marketlake.llm.language_id import held_out

FEATURES = 1 << 18
MAX_LABELS = 20_000
SHARD_ROWS = 5_000
PASSES = 6
DITTO = np.uint64(0xD1770)
#: Step size, its offset, and the absolute and squared penalties of a weight.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.01


def _folds() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and which to runs of signs."""
    words = np.arange(256, dtype=np.uint8)
    words[:48] = words[58:65] = words[91:97] = words[123:128] = 0
    signs = np.arange(256, dtype=np.uint8)
    signs[words != 0] = signs[:33] = signs[127] = 0
    return words, signs


WORDS, SIGNS = _folds()


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and their values. Feature 0 is in every text."""
    words, signs = hashed_words(text, WORDS), hashed_words(text, SIGNS)
    order = np.argsort(np.concatenate((words.starts, signs.starts)), kind="stable")
    terms = np.concatenate((words.hashes, signs.hashes))[order]
    terms[1:][terms[1:] == terms[:-1]] = DITTO
    grams = np.concatenate((terms, window_hashes(terms, 2)))
    seen, n = np.unique(grams % np.uint64(FEATURES - 1), return_counts=True)
    values = np.sqrt(n)
    return np.append(0, seen.astype(np.int64) + 1), np.append(1.0, values / max(np.sqrt(n.sum()), 1.0))


def chance(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


class Leader:
    """The state of FTRL: sums of gradients, shifted by the weights they met, and of their squares."""

    def __init__(self):
        self.shifted, self.squares = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(self, at) -> np.ndarray:
        shifted = self.shifted[at]
        pull = np.maximum(np.abs(shifted) - L1, 0) * np.sign(shifted)
        return -pull / ((BETA + np.sqrt(self.squares[at])) / ALPHA + L2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights, before = self.weights(at), self.squares[at]
        gradient = (chance(weights @ values) - label) * values
        after = before + gradient**2
        self.shifted[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / ALPHA * weights
        self.squares[at] = after


def with_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELS) -> DataFrame:
    """The rows of `docs` with `quality` from `labels` (doc_id, quality), for about `most` labelled ids
    at most. These few go to every task, so that no text has to move to its label."""
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max(F.col("quality").cast("int")).alias("quality"))
    parts = 1_000_000
    share = parts * most // max(marks.count(), most, 1)
    return docs.join(F.broadcast(marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share)), "doc_id")


def learn_weights(labelled: DataFrame, shard_rows: int = SHARD_ROWS) -> np.ndarray:
    """The weight of each feature, from rows (text, quality)."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(*features(t.as_py()), y.as_py()) for b in batches for t, y in zip(b["text"], b["quality"], strict=True)]
        leader, order = Leader(), np.random.default_rng(7)
        for _ in range(PASSES if rows else 0):
            for k in order.permutation(len(rows)).tolist():
                leader.learn(*rows[k])
        weights = leader.weights(slice(None))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept] * len(rows))], ["feature", "weight"])

    n_rows = labelled.count()
    shards = labelled.select("text", "quality").repartition(max(1, round(n_rows / shard_rows)))
    # The model has at most FEATURES rows.
    model = shards.mapInArrow(learn, "feature bigint, weight double").groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros(FEATURES)
    weights[model["feature"].to_numpy(np.int64)] = model["weight"].to_numpy() / max(n_rows, 1)
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, good_from: float = 0.7) -> DataFrame:
    """`docs` with `score`, the probability that a text is good, and `predicted`, 1 from `good_from` on."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (features(t.as_py()) for t in texts)
            yield pa.array((float(chance(shared.value[at] @ values)) for at, values in found), pa.float64())

    scored = docs.withColumn("score", F.arrow_udf(measure, "double").asNondeterministic()("text"))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(2, 4))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(2, 4))
    weights = learn_weights(with_quality(docs, labels))
    return score_quality(docs, weights).select("doc_id", "held_out", "score", "predicted")
