"""Ranked lexical search: the documents that match the terms of a query best.

An index holds blocks of documents. Each block is a grid with a row per term, the most frequent first,
and a column per document, the shortest first. A quadtree (a K2-treap) over the grid keeps a cell only
where a document holds a term. Cells of single documents store the term's impact there, larger ones
the greatest impact inside.

A query follows the paths of all its terms down the tree at once, over the same range of documents.
The weighted sum of the terms' cells bounds the score of every document in the range, so the most
promising ranges are opened first and those that can't reach the best so far never.

Terms are runs of letters A-Z (as a-z), digits and non-ASCII characters. A term's weight falls with
the share of documents that hold it; its impact grows with its occurrences and falls with the
document's length against the mean. Scores are whole numbers.

Documents without terms are in the index and never found. Rows without doc_id are left out. Rows that
share a doc_id are documents of their own; equal scores come in order of doc_id. Queries that share an
id are one, with the terms of all. Queries without terms, or an empty index, give no rows. Terms are
told apart by 64-bit hashes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.hashing import hashed_words, letters_and_digits
from marketlake.session import scratch_folder

FOLD = letters_and_digits()
#: A block ends after so many terms or documents.
BLOCK_TERMS, BLOCK_DOCS = 1_000_000, 1 << 14
#: Queries are searched so many characters at a time.
QUERY_CHARS = 4_000_000
#: Inner cells round their greatest impact up to a whole number of steps.
STEP = 4096
#: Ranges of documents that are opened together.
WIDTH = 32
BLOCK_DDL = "doc_ids binary, terms binary, term_rows binary, holders binary, sizes array<int>, children binary, inner binary, impacts binary"
BLOCK_COLUMNS = [c.split()[0] for c in BLOCK_DDL.split(", ")]
BITS = np.array([bin(k).count("1") for k in range(16)], np.uint8)
#: Children of a cell before the given one, by the cell's bits.
BEFORE = np.array([[bin(k & ((1 << c) - 1)).count("1") for c in range(4)] for k in range(16)], np.uint8)


def spread(numbers: np.ndarray) -> np.ndarray:
    """Every bit moved to twice its place, to leave room for those of the other coordinate."""
    out = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        out = (out | out << np.uint64(shift)) & np.uint64(mask)
    return out


def pack_block(doc_ids: np.ndarray, words: list[np.ndarray], n_docs: int, n_terms: int) -> list:
    """The index row for documents with the given term hashes, in a corpus of `n_docs` documents with
    terms and `n_terms` terms."""
    lengths = np.array([len(w) for w in words], np.int64)
    by_length = np.argsort(lengths, kind="stable")
    column = np.empty(len(words), np.int64)
    column[by_length] = np.arange(len(words))
    terms, row = np.unique(np.concatenate(words), return_inverse=True)
    cells, times = np.unique(row * len(words) + np.repeat(column, lengths), return_counts=True)
    row, column = np.divmod(cells, len(words))
    holders = np.bincount(row, minlength=len(terms))
    term_rows = np.empty(len(terms), np.int32)
    term_rows[np.argsort(-holders, kind="stable")] = np.arange(len(terms))
    relative = 10 + 90 * lengths[by_length] * n_docs // max(n_terms, 1)
    impact = 10**9 * times // (1000 * times + 8 * relative[column])
    place = spread(term_rows[row]) << np.uint64(1) | spread(column)
    order = np.argsort(place)
    place, tops = place[order], impact[order]
    children, inner, sizes, impacts = [], [], [len(place)], tops.astype(np.uint32)
    tops = -(-tops // STEP)
    for _ in range(max(len(terms) - 1, len(words) - 1, 1).bit_length() if len(place) else 0):
        child = np.uint8(1) << (place & np.uint64(3)).astype(np.uint8)
        place = place >> np.uint64(2)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        place, tops = place[first], np.maximum.reduceat(tops, first)
        children.append(np.bitwise_or.reduceat(child, first))
        inner.append(tops.astype(np.uint8))
        sizes.append(len(place))
    bits = np.concatenate([*children[::-1], np.zeros(1 + sum(sizes[1:]) % 2, np.uint8)])
    bits = bits[: len(bits) // 2 * 2]
    packed = [doc_ids[by_length], terms, term_rows, holders.astype(np.int32), sizes[::-1], bits[::2] | bits[1::2] << 4, np.concatenate([*inner[::-1], np.empty(0, np.uint8)]), impacts]
    return [x if isinstance(x, list) else x.tobytes() for x in packed]


class Treap:
    """One block, ready to search. Level 0 is the whole grid, the last one single documents. Behind the
    cells of each level stands an empty one, so that -1 finds nothing."""

    def __init__(self, row: dict):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.term_rows = np.frombuffer(row["term_rows"], np.int32)
        packed, inner = np.frombuffer(row["children"], np.uint8), np.frombuffer(row["inner"], np.uint8)
        bits, self.children, self.first, self.tops, at = np.stack((packed & 15, packed >> 4), 1).ravel(), [], [], [], 0
        for size in row["sizes"][:-1]:
            own = np.append(bits[at : at + size], np.uint8(0))
            n_children = BITS[own]
            self.children.append(own)
            self.first.append(np.cumsum(n_children, dtype=np.int64) - n_children)
            self.tops.append(np.append(inner[at : at + size], np.uint8(0)).astype(np.int64) * STEP)
            at += size
        self.tops.append(np.append(np.frombuffer(row["impacts"], np.uint32), np.uint32(0)).astype(np.int64))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Offers `best` every document whose score can be among the best."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        held = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        rows, weights, depth = self.term_rows[at[held]], weights[held], len(self.children)
        if not len(rows):
            return
        start = int(weights.sum() * self.tops[0][0])
        queue, n = [(-start, 0, 0, np.array([start]), np.zeros(1, np.int64), np.zeros((len(rows), 1), np.int64))], 0
        while queue and -queue[0][0] >= best.least:
            _, _, level, bounds, columns, cells = heapq.heappop(queue)
            if len(bounds) > WIDTH:
                order = np.argpartition(-bounds, WIDTH)
                later, order = order[WIDTH:], order[:WIDTH]
                n += 1
                heapq.heappush(queue, (-int(bounds[later].max()), n, level, bounds[later], columns[later], cells[:, later]))
                columns, cells = columns[order], cells[:, order]
            bits, first = self.children[level][cells], self.first[level][cells]
            low = (rows >> (depth - 1 - level) & 1)[:, None] * 2
            found = [np.where(bits >> child & 1, first + BEFORE[bits, child], -1) for child in (low, low + 1)]
            cells, columns = np.concatenate(found, 1), np.concatenate((2 * columns, 2 * columns + 1))
            bounds = weights @ self.tops[level + 1][cells]
            kept = bounds >= best.least
            if level + 1 == depth:
                best.take(bounds[kept], self.doc_ids[columns[kept]])
            elif kept.any():
                n += 1
                heapq.heappush(queue, (-int(bounds[kept].max()), n, level + 1, bounds[kept], columns[kept], cells[:, kept]))


class Best:
    """The `k` best documents so far: highest score first, then lowest id."""

    def __init__(self, k: int):
        self.k, self.least, self.scores, self.ids = k, 1, np.empty(0, np.int64), np.empty(0, np.int64)

    def take(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def build_index(docs: DataFrame, path: str) -> None:
    """Writes an index of all `docs` (doc_id, text) to the new folder `path`."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")

    @F.arrow_udf("bigint")
    def n_terms(texts: pa.Array) -> pa.Array:
        return pa.array((len(hashed_words(t.as_py(), FOLD).starts) for t in texts), pa.int64())

    counts = docs.select(n_terms("text").alias("n")).agg(F.count_if(F.col("n") > 0).alias("n_docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_terms"))
    counts.write.parquet(f"{path}/counts")
    n_docs, total = docs.sparkSession.read.parquet(f"{path}/counts").first()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, size = [], [], 0

        def block() -> pa.RecordBatch:
            packed = pack_block(np.array(ids, np.int64), words, n_docs, total)
            kinds = [pa.list_(pa.int32()) if isinstance(x, list) else pa.binary() for x in packed]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(packed, kinds, strict=True)], BLOCK_COLUMNS)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc_id)
                words.append(hashed_words(text.as_py(), FOLD).hashes)
                size += len(words[-1])
                if size >= BLOCK_TERMS or len(ids) >= BLOCK_DOCS:
                    yield block()
                    ids, words, size = [], [], 0
        if ids:
            yield block()

    docs.mapInArrow(blocks, BLOCK_DDL).write.parquet(f"{path}/blocks")


def _query_blocks(queries: DataFrame, query_chars: int) -> Iterator[dict[str | None, np.ndarray]]:
    """The distinct terms of each query, for blocks of queries with about `query_chars` characters."""
    texts = queries.where("text is not null").select("query", "text")
    n = -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // query_chars)
    for k in range(n):
        terms: dict[str | None, np.ndarray] = {}
        for query, text in texts.where(F.pmod(F.xxhash64("query"), F.lit(n)) == k).collect():
            terms[query] = np.union1d(terms.get(query, np.empty(0, np.uint64)), hashed_words(text, FOLD).hashes)
        yield terms


def _holders(blocks: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted terms `wanted` is."""
    shared = blocks.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                terms, holders = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["holders"], np.int32)
                _, own, here = np.intersect1d(shared.value, terms, assume_unique=True, return_indices=True)
                total[own] += holders[here]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    counted = blocks.select("terms", "holders").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(wanted), np.int64)
    total[counted["term"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return total


def search_index(spark: SparkSession, path: str, queries: DataFrame, k: int = 10, query_chars: int = QUERY_CHARS) -> DataFrame:
    """(query, rank, doc_id, score) of the `k` best documents for each of `queries` (query, text)."""
    kind, found = queries.schema["query"].dataType, None
    blocks, n_docs = spark.read.schema(BLOCK_DDL).parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/counts").first().n_docs
    for terms_of in _query_blocks(queries.withColumn("query", F.col("query").cast("string")), query_chars):
        vocabulary = np.unique(np.concatenate([*terms_of.values(), np.empty(0, np.uint64)]))
        holders = _holders(blocks, vocabulary)
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
        weighted = {q: (terms, weights[np.searchsorted(vocabulary, terms)]) for q, terms in terms_of.items()}
        best = blocks.mapInArrow(_searcher(spark.sparkContext.broadcast(weighted), k), "query string, doc_id bigint, score bigint")
        found = best if found is None else found.union(best)
    if found is None:
        found = spark.createDataFrame([], "query string, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").cast(kind), "rank", "doc_id", "score")


def _searcher(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: Best(k) for query in shared.value}
        for batch in batches:
            for k_row in range(batch.num_rows):
                block = Treap(batch.slice(k_row, 1).to_pylist()[0])
                for query, (terms, weights) in shared.value.items():
                    block.search(terms, weights, best[query])
        for query, own in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(own.ids), pa.string()), pa.array(own.ids), pa.array(own.scores)], ["query", "doc_id", "score"])

    return search


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    path = scratch_folder(spark, "search-index")
    build_index(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").withColumnRenamed("item_id", "query")
    return search_index(spark, path, items).withColumnRenamed("query", "item_id")
