"""Removes passages of benchmark items, or the documents that hold them, from training text.

Items are cut into windows of `window` words (a shorter item is one window). A set of the windows'
hashes goes to every task, which slides over the words of each document, compares the words of
every hash hit with the item's own, and marks all words inside a true occurrence.

The set holds at most `block_chars` characters of items. A larger benchmark is worked through in
as many blocks of items, one after the other, with the marks of all blocks united.

Words are runs of letters A-Z (as a-z), digits and non-ASCII characters. Null and empty texts have
no words and no marks. Items without words are ignored; items that repeat an id count once.
Repeated documents are each marked. Existing columns named like an added one are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.hashing import Words, hashed_words, letters_and_digits, ranges, window_hashes

WINDOW = 13
BLOCK_CHARS = 8_000_000
FOLD = letters_and_digits()
RANGE = pa.struct([("word", pa.int64()), ("end_word", pa.int64()), ("byte", pa.int64()), ("end_byte", pa.int64())])
MARKS = pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(RANGE)), ("items", pa.list_(pa.string()))])
MARKS_DDL = (
    "struct<n_words: bigint, ranges: array<struct<word: bigint, end_word: bigint, byte: bigint,"
    " end_byte: bigint>>, items: array<string>>"
)


class WindowIndex:
    """The windows of benchmark items by length: sorted hashes with the item and word each starts
    at, and a table of hash bits in front that most words of a document don't get past."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.items = [(item, hashed_words(text, FOLD)) for item, text in items]
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        for k, (_, words) in enumerate(self.items):
            if length := min(window, len(words.hashes)):
                by_length.setdefault(length, []).append((window_hashes(words.hashes, length), k))
        self.lengths = []
        for length, found in sorted(by_length.items()):
            hashes = np.concatenate([h for h, _ in found])
            owners = np.concatenate([np.full(len(h), k) for h, k in found])
            places = np.concatenate([np.arange(len(h)) for h, _ in found])
            order = np.argsort(hashes)
            shift = np.uint64(64 - max(16, len(hashes).bit_length() + 5))
            table = np.zeros(1 << (64 - int(shift)), bool)
            table[hashes >> shift] = True
            self.lengths.append((length, table, shift, hashes[order], owners[order], places[order]))

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, str | None]]:
        for length, table, shift, known, owners, places in self.lengths:
            hashes = window_hashes(words.hashes, length)
            maybe = np.flatnonzero(table[hashes >> shift])
            first, last = (np.searchsorted(known, hashes[maybe], side) for side in ("left", "right"))
            for at, lo, hi in zip(maybe.tolist(), first.tolist(), last.tolist(), strict=True):
                if lo == hi:
                    continue
                own = run(words, at, length)
                for k in range(lo, hi):
                    item, its_words = self.items[owners[k]]
                    if run(its_words, int(places[k]), length) == own:
                        yield at, at + length, item


def run(words: Words, at: int, length: int) -> bytes:
    """The folded words themselves, to tell a true hit from an equal hash."""
    spans = zip(words.starts[at : at + length].tolist(), words.ends[at : at + length].tolist(), strict=True)
    return b" ".join(words.folded[start:end].tobytes() for start, end in spans)


def marks_of(text: str | None, index: WindowIndex, earlier: dict | None) -> dict:
    words = hashed_words(text, FOLD)
    old = earlier["ranges"] if earlier else []
    starts, ends = [r["word"] for r in old], [r["end_word"] for r in old]
    items = set(earlier["items"]) if earlier else set()
    for start, end, item in index.occurrences(words):
        starts.append(start)
        ends.append(end)
        items.add(item)
    begin, end = ranges(np.array(starts, np.int64), np.array(ends, np.int64))
    joined = zip(begin.tolist(), end.tolist(), words.starts[begin].tolist(), words.ends[end - 1].tolist(), strict=True)
    return {
        "n_words": len(words.starts),
        "ranges": [dict(zip(("word", "end_word", "byte", "end_byte"), r, strict=True)) for r in joined],
        "items": sorted(i for i in items if i is not None),
    }


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str]]]:
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-2 * chars // block_chars) if chars > block_chars else 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    for k in range(n):
        yield [(r.item, r.text) for r in (items.where(block == k) if n > 1 else items).distinct().collect()]


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` with `marks`: its number of words, the ranges of words (and bytes) inside any
    occurrence of a benchmark window, and the ids of the items found, sorted as strings."""
    spark, marked = docs.sparkSession, docs.withColumn("marks", F.lit(None).cast(MARKS_DDL))
    for k, items in enumerate(_blocks(benchmark, block_chars)):
        if k:
            marked = marked.checkpoint()
        shared = spark.sparkContext.broadcast(items)
        marked = marked.withColumn("marks", _marker(shared, window)("text", "marks"))
    return marked


def _marker(shared, window: int):
    def mark(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = WindowIndex(shared.value, window)
        for texts, earlier in batches:
            yield pa.array(
                (marks_of(t.as_py(), index, e.as_py()) for t, e in zip(texts, earlier, strict=True)), MARKS
            )

    return F.arrow_udf(mark, MARKS_DDL).asNondeterministic()  # so that filters don't run it twice


def contamination(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5, **options) -> DataFrame:
    """`docs` with `marks`, `n_words`, `n_hit` (words inside occurrences) and `contaminated`:
    whether any word is hit and the hit words are at least `min_percent` of all."""
    hit = F.aggregate("marks.ranges", F.lit(0).cast("bigint"), lambda n, r: n + r.end_word - r.word)
    return (
        mark_benchmark_words(docs, benchmark, **options)
        .withColumn("n_words", F.col("marks.n_words"))
        .withColumn("n_hit", hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """`docs` without the contaminated ones; the others stay as they are."""
    held = docs.select("text", F.struct("*").alias("document"))
    return contamination(held, benchmark, **options).where(~F.col("contaminated")).select("document.*")


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """`docs` with every marked range of words cut out of `text`; nothing else changes."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return pa.array((without(t.as_py(), m.as_py()["ranges"]) for t, m in zip(texts, marks, strict=True)), pa.string())

    held = docs.select("text", F.struct("*").alias("document"))
    marked = mark_benchmark_words(held, benchmark, **options)
    return marked.withColumn("document", F.col("document").withField("text", cut("text", "marks"))).select("document.*")


def without(text: str | None, marked: list[dict]) -> str | None:
    if not marked:
        return text
    data, kept, at = text.encode("utf-8", "replace"), [], 0
    for r in marked:
        kept.append(data[at : r["byte"]])
        at = r["end_byte"]
    return b"".join([*kept, data[at:]]).decode("utf-8")


def run_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies inside benchmark passages, and in which items'."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("marks.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("marks.items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
