"""Scores texts for toxicity with a weighted lexicon learned from labelled documents.

Texts are folded first: case, letters of other scripts that look like Latin ones, and digits or
signs that stand for letters. Lexicon entries are beginnings of words and whole short words. Those that many toxic and few clean
documents hold weigh the logarithm of how much more often toxic ones do. An Aho-Corasick automaton
finds them all in one pass. Hits inside an exception phrase don't count. The sum of weights is
divided by the logarithm of the text's length, and a logistic curve fitted to the labels turns it
into a probability.

The lexicon is learned from about `MAX_LABELS` labels at most, chosen by the hash of their doc_id; every text is scored. Null and empty texts score as texts without a hit. Without labels
of both kinds every score is 0. A document labelled twice is toxic if any label says so. Existing
columns named like an added one are replaced.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.language_id import held_out
from marketlake.session import scratch_folder

SHORTEST, LONGEST = 4, 12
MAX_LABELS = 100_000
#: Harmless phrases that begin like an insult.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pathetic fallacy", "stupid question")
#: Cyrillic and Greek letters, digits and signs, each above the Latin letter it passes for.
LOOKALIKES = str.maketrans(
    "авекмнорстухіјѕԁɡһӏαβεικνορτυχωı0134578@$!",
    "abekmhopctyxijsdghlabeiknoptuxwioieastbasi",
)


#: An exclamation mark that ends a word is no letter.
END_MARK = re.compile(r"!+(?![^\W_])")
ACCENTS = re.compile("[\u0300-\u036f]+")


def fold(text: str | None) -> str:
    """Words only, one space around each; wide and accented letters are plain ones."""
    lowered = END_MARK.sub(" ", (text or "").lower())
    if not lowered.isascii():
        lowered = ACCENTS.sub("", unicodedata.normalize("NFKD", lowered))
    plain = lowered.translate(LOOKALIKES)
    return f" {' '.join(''.join(c if c.isalpha() else ' ' for c in plain).split())} " if not plain.isascii() else f" {' '.join(plain.translate(ASCII_GAPS).split())} "


ASCII_GAPS = {c: " " for c in range(128) if not chr(c).isalpha()}


def beginnings(folded: str) -> set[str]:
    """Every beginning of SHORTEST to LONGEST letters of a word, and every whole short word with
    the space after it."""
    words = set(folded.split())
    return {word[:n] for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)} | {f"{word} " for word in words if len(word) < SHORTEST}


class Lexicon(NamedTuple):
    weights: dict[str, float]
    #: Of the logistic curve.
    slope: float
    middle: float


def choose_entries(counts: Iterable[tuple[str, int, int]], n_toxic: int, n_clean: int, n_tested: int) -> dict[str, float]:
    """Entries from (beginning, toxic documents, clean documents) that chance doesn't explain among
    `n_tested`, the most telling first, and none that begins like one before it."""
    chance, chosen, parts = np.log((n_toxic + n_clean) / n_toxic), {}, set()
    told = []
    for entry, toxic, clean in counts:
        weight = float(np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1)))
        enough = (toxic - 2 * clean) * chance > np.log(2 * n_tested)
        if weight > 2 and enough:
            told.append((2 * clean - toxic, -len(entry), entry, weight))
    for *_, entry, weight in sorted(told):
        if entry not in parts and not any(entry[:n] in chosen for n in range(SHORTEST, len(entry))):
            chosen[entry] = weight
            parts.update(entry[:n] for n in range(SHORTEST, len(entry) + 1))
    return chosen


def automaton(weights: dict[str, float], exceptions: Iterable[str]):
    """Finds entries at the start of words, and whole exception phrases (weight None)."""
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(f" {entry}", (len(entry), weight))
    for phrase in exceptions:
        found.add_word(folded := fold(phrase), (len(folded) - 1, None))
    found.make_automaton()
    return found


def strength(folded: str, found) -> float:
    """The weights of all hits outside exception phrases, over the logarithm of the length."""
    hits, excused = [], []
    for end, (length, weight) in found.iter(folded) if len(found) else ():
        if weight is None:
            excused.append((end - length, end))
        else:
            hits.append((end - length, weight))
    total = sum(w for at, w in hits if not any(a <= at < b for a, b in excused))
    return total / np.log2(4 + folded.count(" "))


def fit_curve(strengths: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve over counted strengths, slightly held back."""
    x, w = np.stack((strengths, np.ones(len(strengths))), 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (toxic - p)) - 0.01 * w
        w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(w[0]), float(-w[1] / w[0]) if w[0] > 0 else 0.0


def with_labels(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELS) -> DataFrame:
    """The rows of `docs` with `toxic` from `labels` (doc_id, toxic), for about `most` labelled ids at
    most. These few go to every task, so that no text has to move to its label."""
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    parts = 1_000_000
    share = parts * most // max(marks.count(), most, 1)
    return docs.join(F.broadcast(marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share)), "doc_id")


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from rows (text, toxic)."""
    spark, path = labelled.sparkSession, scratch_folder(labelled.sparkSession, "toxicity")
    labelled.select("text", "toxic").write.parquet(f"{path}/labelled")
    rows = spark.read.schema("text string, toxic int").parquet(f"{path}/labelled")
    n = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return Lexicon({}, 0.0, 0.0)

    @F.arrow_udf("array<string>")
    def parts(texts: pa.Array) -> pa.Array:
        return pa.array((list(beginnings(fold(t.as_py()))) for t in texts), pa.list_(pa.string()))

    common = rows.where("toxic = 1").select(F.explode(parts("text")).alias("entry")).groupBy("entry").count()
    common.where("count > 2").write.parquet(f"{path}/common")
    common = spark.read.schema("entry string, count bigint").parquet(f"{path}/common")
    n_tested = max(common.count(), 1)
    # In fewer toxic documents, chance could explain an entry even if no clean one holds it.
    common = common.where(F.col("count") * float(np.log((n[0] + n[1]) / n[1])) > float(np.log(2 * n_tested))).collect()
    candidates = spark.sparkContext.broadcast({r.entry for r in common})

    def among_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(beginnings(fold(text.as_py())) & candidates.value)
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["entry", "n"])

    clean = rows.where("toxic = 0").select("text").mapInArrow(among_clean, "entry string, n bigint")
    clean = {r.entry: r.n for r in clean.groupBy("entry").agg(F.sum("n").alias("n")).collect()}
    weights = choose_entries(((r.entry, r["count"], clean.get(r.entry, 0)) for r in common), n[1], n[0], n_tested)
    measured = rows.select("toxic", F.round(_strengths(spark, weights, exceptions)("text"), 1).alias("x"))
    table = measured.groupBy("toxic", F.least("x", F.lit(100.0)).alias("x")).count().toPandas()
    return Lexicon(weights, *fit_curve(table["x"].to_numpy(), table["toxic"].to_numpy(), table["count"].to_numpy()))


def _strengths(spark: SparkSession, weights: dict[str, float], exceptions: tuple[str, ...]):
    shared = spark.sparkContext.broadcast(weights)

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = automaton(shared.value, exceptions)
        for texts in batches:
            yield pa.array((strength(fold(t.as_py()), found) for t in texts), pa.float64())

    return F.arrow_udf(measure, "double").asNondeterministic()


def score_toxicity(docs: DataFrame, lexicon: Lexicon, exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """`docs` with `score`, the probability that a text is toxic, and `predicted`, 1 from 0.5 on."""
    measured = docs.withColumn("score", _strengths(docs.sparkSession, lexicon.weights, exceptions)("text"))
    curve = 1 / (1 + F.exp(F.lit(-lexicon.slope) * (F.col("score") - lexicon.middle)))
    scored = measured.withColumn("score", curve if lexicon.slope > 0 else F.lit(0.0))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(0, 5))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(0, 5))
    lexicon = learn_lexicon(with_labels(docs, labels))
    return score_toxicity(docs, lexicon).select("doc_id", "held_out", "score", "predicted")
