"""Joins texts whose sets of word shingles have a Jaccard similarity of at least `percent`.

A text's sketch has a number of cells fixed for its size band. Each shingle falls into one cell,
which holds the XOR of the hashes of its shingles. A shingle that only one of two texts has
changes one cell, so the number of cells in which two sketches differ is never more than the
size of the symmetric difference. For similar texts that size is at most `d`, a fixed part of both
sets. By the pigeonhole principle they then agree in one of any d + 1 filled cells taken in one
order for all, and a plain join on cells finds every similar pair:

1. Texts with equal sets become one node. Each node gives its first d + 1 filled cells, and a few
   to spare, for its own band and, if a similar text may be larger, for the next one.
2. Cells of a single node go. Of the others, each node gives up as many as it has to spare, those
   shared by most nodes first: common passages fill those. The rest still has one in common.
3. Cells that over `BUSY` nodes still share go as well, and only the nodes that met in them are
   searched once more, with smaller and far more cells to spare.
4. The nodes of a cell are compared with one of them, then all that this leaves in different
   components with each other. Pairs whose parity sketches (a bit for each hash value, flipped by
   every shingle that has it) differ in over `d` bits are unlike; the rest is decided on full sets.

Only groups are returned, not how many pairs are similar: pairs already in one component are not compared.
Texts without words are linked with nothing. A text of fewer words than a shingle is one shingle.
A few texts fill no more than d cells; pairs of such texts are found by single shingles instead.
Null doc_ids never are a component's id, unless it has no other. Repeated rows are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.hashing import between_spaces, mixed, shingle_set
from marketlake.session import scratch_folder

SHINGLE = 5
PERCENT = 80
FOLD = between_spaces()
BUSY = 50
PARITY_BITS = 1024


def _bands() -> np.ndarray:
    """Smallest set size of each band; sizes in a band differ by half at most."""
    edges = [1]
    while edges[-1] < 1 << 31:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    return np.array(edges)


BANDS = _bands()


def set_hash(shingles: np.ndarray) -> int:
    """One hash for a whole set, as a signed 64-bit integer; 0 for the empty set."""
    if not len(shingles):
        return 0
    both = np.array([np.bitwise_xor.reduce(mixed(shingles)), shingles.sum(dtype=np.uint64)])
    return int(mixed(mixed(both[:1]) + both[1:]).astype(np.int64)[0]) or 1


def cells(shingles: np.ndarray, n_cells: int) -> np.ndarray:
    """The filled cells of a sketch, each as a hash of its place and what it holds, sorted."""
    place = mixed(shingles) % np.uint64(n_cells)
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    held = np.bitwise_xor.reduceat(mixed(shingles[order] + np.uint64(1)), first)
    return np.sort(mixed(held + mixed(place[first] + np.uint64(n_cells))))


def search_keys(shingles: np.ndarray, percent: int = PERCENT, again: bool = False) -> Iterator[tuple[int, int, np.ndarray]]:
    """(group, number to spare, keys) by which similar sets find each other: for each group that
    two similar sets are both in, they share at least one key more than either can spare. For that,
    all sets of a group have the same number to spare, unless they give all their cells.
    The first search has about 3 shingles in a cell, the second half as many."""
    size = len(shingles)
    largest = size * 100 // percent
    own = int(np.searchsorted(BANDS, size, "right")) - 1
    for band in range(own, int(np.searchsorted(BANDS, largest, "right"))):
        group, top = 4 * band + 2 * again, int(BANDS[band + 1]) - 1
        d = (size + min(top, largest)) * (100 - percent) // (100 + percent)
        filled = cells(shingles, -(-2 * top // 3) if again else -(-top // 3))
        to_spare = (2 * top * (100 - percent) // (100 + percent) + 7) // 8
        keys = filled if again else filled[: d + 1 + to_spare]
        yield group, max(0, len(keys) - d - 1), mixed(keys + np.uint64(group))
        if len(filled) <= d:
            yield group + 1, 0, mixed(np.sort(mixed(shingles))[: d + 1] + np.uint64(group + 1))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount((mixed(shingles) >> np.uint64(8) & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def are_similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(a) + len(b) - common)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t.as_py(), FOLD, SHINGLE) for t in batch["text"]]
        columns = [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([set_hash(s) for s in sets], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node"])


def _keys(percent: int, again: bool):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # of this task; copies in other tasks are dropped later
        for batch in batches:
            found: list[tuple[np.ndarray, int, int, int]] = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), FOLD, SHINGLE)
                node = set_hash(shingles)
                if node and node not in done:
                    done.add(node)
                    found += [(k, node, group, spare) for group, spare, k in search_keys(shingles, percent, again)]
            if found:
                lengths = [len(k) for k, *_ in found]
                columns = [np.concatenate([k for k, *_ in found]).view(np.int64)]
                columns += [np.repeat(np.array(c, np.int64), lengths) for c in list(zip(*found, strict=True))[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "node", "band", "spare"])

    return keys


def link_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`: the size of its shingle set and
    the smallest doc_id that links of similar texts lead to, its own included."""
    spark, path = docs.sparkSession, scratch_folder(docs.sparkSession, "near-duplicates")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    members = kept(texts.mapInArrow(_sets, "doc_id bigint, n_shingles bigint, node bigint"), "members")
    nodes = members.where("node != 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    first = kept(_meeting_cells(kept(_shared_cells(texts, percent), "shared-1")), "cells-1")
    busy = first.where(F.col("n_nodes") > BUSY).select("node").distinct()
    compared = kept(_texts_of(texts, nodes.join(first.select("node").distinct(), "node")), "texts")
    second = kept(_shared_cells(compared.join(busy, "node"), percent, again=True), "shared-2")
    used = first.where(F.col("n_nodes") <= BUSY).union(_meeting_cells(second))
    # The node that meets most others in its cells is likely the one that they were copied from.
    used = kept(used.select("key", "node", F.sum("n_nodes").over(Window.partitionBy("node")).alias("met")), "used")

    centers = used.groupBy("key").agg(F.max_by("node", F.struct("met", "node")).alias("a"))
    stars = centers.join(used.withColumnRenamed("node", "b"), "key").where("a != b").select("a", "b").distinct()
    stars = _sketched(_sketched(stars, compared, "a"), compared, "b").where(_maybe_similar(percent)).select("a", "b")
    links = kept(_similar_pairs(stars, compared, percent), "links-1")
    roots = kept(connected_components(links), "roots-1")

    rooted = used.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    several = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rooted = kept(rooted.join(several.select("key"), "key"), "open")
    left, right = (_sketched(rooted.select("key", F.col("node").alias(x), F.col("root").alias(f"root_{x}")), compared, x) for x in "ab")
    apart = (left["key"] == right["key"]) & (F.col("root_a") < F.col("root_b"))
    rest = left.join(right, apart & _maybe_similar(percent)).select("a", "b").distinct()
    links = links.union(_similar_pairs(rest, compared, percent))
    roots = kept(connected_components(kept(links, "links-2")), "roots-2")

    rooted = nodes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = rooted.join(least, "root").select("node", "component_id")
    joined = members.join(component, "node", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _shared_cells(texts: DataFrame, percent: int, again: bool = False) -> DataFrame:
    """(key, node, band, spare) of the cells that several nodes have."""
    keys = texts.select("text").mapInArrow(_keys(percent, again), "key bigint, node bigint, band bigint, spare bigint")
    of_key = Window.partitionBy("key")
    several = F.min("node").over(of_key) != F.max("node").over(of_key)
    return keys.withColumn("several", several).where("several").drop("several").distinct()


def _meeting_cells(shared: DataFrame) -> DataFrame:
    """(key, node, n_nodes) without the busiest cells of each node, as many as it can spare."""
    by_use = Window.partitionBy("node", "band").orderBy(F.desc("n_nodes"), "key")
    counted = shared.join(shared.groupBy("key").agg(F.count("*").alias("n_nodes")), "key")
    left = counted.withColumn("place", F.row_number().over(by_use)).where("place > spare").select("key", "node")
    return left.join(left.groupBy("key").agg(F.count("*").alias("n_nodes")).where("n_nodes > 1"), "key")


def _texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text, size, bits) of given nodes. Rows that share a doc_id are told apart by their sets."""

    @F.arrow_udf("struct<node: bigint, size: bigint, bits: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), FOLD, SHINGLE) for t in texts]
        columns = [pa.array(map(set_hash, sets), pa.int64()), pa.array(map(len, sets), pa.int64())]
        columns.append(pa.array(map(parity_sketch, sets), pa.list_(pa.int64())))
        return pa.StructArray.from_arrays(columns, ["node", "size", "bits"])

    wanted = nodes.withColumnRenamed("doc_id", "its_doc_id")
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("its_doc_id")))
    found = found.select("node", "text", sketch("text").alias("sketch")).where("sketch.node = node")
    return found.groupBy("node").agg(F.first(F.struct("text", "sketch.size", "sketch.bits")).alias("x")).select("node", "x.*")


def _sketched(nodes: DataFrame, texts: DataFrame, side: str) -> DataFrame:
    """A table with a column `side` of nodes, with their sketches in columns named for the side."""
    return nodes.join(texts.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("bits").alias(f"bits_{side}")), side)


def _maybe_similar(percent: int) -> Column:
    """Whether sketches a and b differ in no more bits than similar sets differ in shingles."""
    flips = F.zip_with("bits_a", "bits_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(flips, F.lit(0), lambda n, x: n + x) * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)


def _similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the node pairs (a, b) whose full shingle sets are similar."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sets: dict[str, np.ndarray] = {}

        def of(text: str) -> np.ndarray:
            if text not in sets:
                if len(sets) > 1000:
                    sets.clear()
                sets[text] = shingle_set(text, FOLD, SHINGLE)
            return sets[text]

        return pa.array((are_similar(of(a.as_py()), of(b.as_py()), percent) for a, b in zip(left, right, strict=True)), pa.bool_())

    with_a = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.where(similar("text_a", "text_b")).select("a", "b")


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """`docs` with one document of each component, that of the smallest doc_id. Documents without
    words all stay. A doc_id names a document: rows that share it stay or go together, and of equal
    texts among them one stays."""
    copies = link_similar(docs, percent).where("n_shingles > 0 and doc_id != component_id").select(F.col("doc_id").alias("copy_id"))
    held = docs.select("doc_id", "text", F.struct("*").alias("document"))
    rest = held.join(copies.distinct(), F.col("doc_id") == F.col("copy_id"), "left_anti")
    before = F.lag("text").over(Window.partitionBy("doc_id").orderBy("text"))
    again = F.col("doc_id").isNotNull() & before.isNotNull() & (before == F.col("text")) & F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return rest.withColumn("again", again).where("not again").select("document.*")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return link_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"))
