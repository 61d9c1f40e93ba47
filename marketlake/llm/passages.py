"""Removes passages that documents repeat: runs of words seen before anywhere in the corpus.

Two kinds of runs are hashed:

- Whole sentences: the shortest run from every sentence on, and the shortest up to every sentence,
  that has `SENTENCES` sentences and `WORDS` words, or `LONG` words. Together they cover every
  longer run of sentences. Sentences end at `.`, `!`, `?` or a line feed.
- `LONG` words, wherever they start: of any `LONG` such runs in a row, the one with the least hash.
  So any 2 * LONG - 1 repeated words hold one, also if no sentence starts or ends among them. Of
  such a passage, fewer than `LONG` words can stay at either end.

Where a hash occurs more than once, only the first occurrence (by doc_id, then place) stays; the
words of all others are removed, except those that an overlapping first occurrence holds.

Hashes are counted per task before they are shuffled, and only those that repeat are joined back,
so no task holds all occurrences of a common passage.

`n_removed` counts the sentences that lost words, be it all or some.

Null and empty texts have no sentences and stay as they are, as do texts shorter than a run. A
doc_id names a document: of rows that share it, equal texts count as one and other texts as more
occurrences of the same document. Existing columns named like an added one are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.hashing import Words, between_spaces, hashed_words, ranges, span_hashes
from marketlake.session import scratch_folder

SENTENCES = 2
WORDS = 15
LONG = 25
FOLD = between_spaces()
STOPS = np.frombuffer(b".!?", np.uint8)


def sentence_starts(text: str | None) -> tuple[Words, np.ndarray]:
    """The words of a text and the first word of each sentence, with the number of words at the end."""
    words = hashed_words(text, FOLD)
    if not len(words.starts):
        return words, np.zeros(1, np.int64)
    feeds = np.flatnonzero(np.frombuffer(text.encode("utf-8", "replace"), np.uint8) == 10)
    stop = np.isin(words.folded[words.ends[:-1] - 1], STOPS)
    stop |= np.searchsorted(feeds, words.ends[:-1]) < np.searchsorted(feeds, words.starts[1:])
    return words, np.concatenate(([0], np.flatnonzero(stop) + 1, [len(words.starts)]))


def sentence_runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, word after the last) of the shortest runs from and up to every sentence."""
    n = len(starts) - 1
    k = np.arange(n + 1)
    end = np.minimum(np.maximum(k + SENTENCES, np.searchsorted(starts, starts + WORDS)), np.searchsorted(starts, starts + LONG))
    first = np.maximum(np.minimum(k - SENTENCES, np.searchsorted(starts, starts - WORDS, "right") - 1), np.searchsorted(starts, starts - LONG, "right") - 1)
    onward, back = end <= n, (first >= 0) & (end[first] != k)
    return starts[np.concatenate((k[onward], first[back]))], starts[np.concatenate((end[onward], k[back]))]


def least_of_each(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the values that are the least of any `width` in a row, or of all if there are fewer."""
    width = min(width, len(hashes))
    if not width:
        return np.empty(0, np.int64)
    least = _over_windows(np.minimum, hashes, width)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(hashes == _over_windows(np.maximum, np.concatenate((edge, least, edge)), width))


def _over_windows(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """`pick` over every `width` values in a row, by windows of doubled width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def repeatable_runs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first word, word after the last) of every run by which a text is searched."""
    words, starts = sentence_starts(text)
    first, end = sentence_runs(starts)
    anywhere = np.arange(max(0, len(words.starts) - LONG + 1))
    hashes = span_hashes(words.hashes, np.concatenate((first, anywhere)), np.concatenate((end, anywhere + LONG)))
    least = least_of_each(hashes[len(first) :], LONG)
    return np.concatenate((hashes[: len(first)], hashes[len(first) :][least])), np.concatenate((first, least)), np.concatenate((end, least + LONG))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [repeatable_runs(t.as_py()) for t in batch["text"]]
        ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
        if len(ids):
            hashes, first, end = (np.concatenate(c) for c in zip(*found, strict=True))
            columns = [pa.array(hashes.view(np.int64)), ids, pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["run", "doc_id", "first", "end"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` with their texts' repeated passages removed, `n_sentences` (before) and `n_removed`."""
    runs = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_runs, "run bigint, doc_id bigint, first int, end int")
    place = F.struct("doc_id", "first")
    repeated = runs.groupBy("run").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last").drop("last")
    # Written first, so that the join deals both sides itself and can split a run that is everywhere.
    path = scratch_folder(docs.sparkSession, "passages")
    repeated.write.parquet(path)
    again = runs.join(docs.sparkSession.read.schema(repeated.schema).parquet(path), "run").where(place != F.col("kept"))
    after_kept = F.when(F.col("doc_id") == F.col("kept.doc_id"), F.col("kept.first") + F.col("end") - F.col("first"))
    again = again.select("doc_id", F.greatest("first", after_kept).alias("first"), "end").where("first < end")
    spans = again.groupBy(F.col("doc_id").alias("its_doc_id")).agg(F.collect_set(F.struct("first", "end")).alias("spans"))

    @F.arrow_udf("struct<text: string, n_sentences: bigint, n_removed: bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        done = [without_spans(t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True)]
        kinds = {"text": pa.string(), "n_sentences": pa.int64(), "n_removed": pa.int64()}
        columns = [pa.array([d[k] for d in done], kind) for k, kind in enumerate(kinds.values())]
        return pa.StructArray.from_arrays(columns, list(kinds))

    held = docs.select("doc_id", "text", F.struct("*").alias("document"))
    joined = held.join(spans, F.col("doc_id") == F.col("its_doc_id"), "left").withColumn("cut", cut("text", "spans"))
    cleaned = joined.select("document.*", "cut")
    for name in ("text", "n_sentences", "n_removed"):
        cleaned = cleaned.withColumn(name, F.col(f"cut.{name}"))
    return cleaned.drop("cut")


def without_spans(text: str | None, spans: list[dict] | None) -> tuple[str | None, int, int]:
    """The text without the words in any span, the number of its sentences and of those that lost words."""
    words, starts = sentence_starts(text)
    if not spans:
        return text, len(starts) - 1, 0
    spans = [s for s in spans if s["end"] <= len(words.starts)]
    first, end = ranges(np.array([s["first"] for s in spans], np.int64), np.array([s["end"] for s in spans], np.int64))
    data, kept, at = text.encode("utf-8", "replace"), [], 0
    for a, b in zip(first.tolist(), end.tolist(), strict=True):
        kept.append(data[at : words.starts[a]])
        at = int(words.starts[b]) if b < len(words.starts) else len(data)
    lost = np.searchsorted(end, starts[:-1], "right") < np.searchsorted(first, starts[1:])
    return b"".join([*kept, data[at:]]).decode("utf-8"), len(starts) - 1, int(lost.sum())


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    docs = drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "n_sentences", "n_removed", "text")
