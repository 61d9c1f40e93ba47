"""Finds hard negatives: rows of another label that an anchor finds almost as alike as its positives.

Rows are dealt evenly into trees of at most `TREE_ROWS` candidates. Each vector gets one more
component, which makes all of a tree equally long; the nearer two are, the larger is then their inner
product. A cover tree over them splits every ball into up to `CHILDREN` balls around points chosen
farthest first. A ball's center and radius bound the inner products of an anchor with all that it
holds. Each search takes the most promising ball first, skips balls that lie outside its window of
scores or can't beat what it has found, and compares the rows of the last balls exactly.

Anchors are a stated share of the rows. Every tree gets all of them, in batches, and keeps the best
few for each; the best of all trees are then chosen per anchor. No task holds more than one tree and
a batch of anchors, and the size of a label or of a group of equal vectors doesn't matter.

Rows with a null id or label, a null vector or a null or non-finite component take no part. Shorter
vectors count as if zeros followed. Rows that are equal count once; equal scores come in order of
id. An anchor without positives, or without negatives in the window, gives no row. Inner products are
exact up to 2**53.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import scratch_folder

TREE_ROWS = 1 << 14
CHILDREN, LEAF_ROWS = 16, 128
CANDIDATE_DDL = "id bigint, label int, vector array<double>"
TREE_DDL = "tree int, ids binary, labels binary, points binary, centers binary, nodes binary"
FOUND_DDL = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
NODE = np.dtype([("radius", "<f8"), ("first", "<i4"), ("last", "<i4"), ("child", "<i4"), ("end_child", "<i4")])


class CoverTree(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    #: Of each ball; the components that vectors came with.
    centers: np.ndarray
    #: Radius, rows and children of each ball, the largest first. A ball without children is a leaf.
    nodes: np.ndarray

    @property
    def size(self) -> float:
        """The common squared length of all vectors with their added component."""
        return float((self.points**2).sum(1).max(initial=0))


def grow_tree(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> CoverTree:
    """A cover tree over the rows of `points`; the rows of each ball end up side by side."""
    squares = (points**2).sum(1)
    full = np.column_stack((points, np.sqrt(squares.max(initial=0) - squares)))
    order, nodes, centers = np.argsort(ids, kind="stable"), [], []

    def add(first: int, last: int, center: np.ndarray, radius: float) -> None:
        nodes.append((radius * (1 + 1e-9), first, last, 0, 0))
        centers.append(center[:-1])

    middle = full[order[0]]
    add(0, len(ids), middle, np.sqrt(((full - middle) ** 2).sum(1).max()))
    at = 0
    while at < len(nodes):
        radius, first, last, *_ = nodes[at]
        if last - first > LEAF_ROWS and radius > 0:
            rows = order[first:last]
            own = full[rows]
            near, owner, chosen = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64), [0]
            for k in range(CHILDREN):
                away = ((own - own[chosen[k]]) ** 2).sum(1)
                owner[away < near] = k
                near = np.minimum(near, away)
                farthest = int(near.argmax())
                if near[farthest] == 0 or k == CHILDREN - 1:
                    break
                chosen.append(farthest)
            by_owner = np.argsort(owner, kind="stable")
            order[first:last], cuts = rows[by_owner], np.searchsorted(owner[by_owner], np.arange(len(chosen) + 1))
            nodes[at] = (radius, first, last, len(nodes), len(nodes) + len(chosen))
            for k, (lo, hi) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
                add(first + lo, first + hi, own[chosen[k]], np.sqrt(near[by_owner[lo:hi]].max()))
        at += 1
    return CoverTree(ids[order], labels[order], points[order], np.array(centers), np.array(nodes, NODE))


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    #: The least and the greatest score wanted.
    low: np.ndarray
    high: np.ndarray


class Best:
    """The `k` best rows found so far for each anchor: highest score first, then lowest id."""

    def __init__(self, n_anchors: int, k: int):
        self.k, self.last_score, self.last_id = k, np.full(n_anchors, -np.inf), np.full(n_anchors, np.iinfo(np.int64).max)
        self.rows = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))

    def take(self, anchor: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        anchor, score, found = (np.concatenate(x) for x in zip(self.rows, (anchor, score, found), strict=True))
        order = np.lexsort((found, -score, anchor))
        anchor, score, found = anchor[order], score[order], found[order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (score[1:] != score[:-1]) | (found[1:] != found[:-1])
        anchor, score, found = anchor[new], score[new], found[new]
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        full = place == self.k - 1
        self.last_score[anchor[full]], self.last_id[anchor[full]] = score[full], found[full]
        self.rows = tuple(x[place < self.k] for x in (anchor, score, found))


def search_tree(tree: CoverTree, anchors: Anchors, k: int, same_label: bool) -> Best:
    """For each anchor the `k` best rows of its label (but itself), or of other labels."""
    best, lengths = Best(len(anchors.ids), k), (anchors.vectors**2).sum(1)

    def bounds(balls: slice, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that rows in the balls can have, by anchor and ball."""
        total = lengths[who, None] + tree_size
        away = np.sqrt(np.maximum(total - 2 * anchors.vectors[who] @ tree.centers[balls].T, 0))
        slack, radius = 1e-9 * total + 1e-6, tree.nodes["radius"][balls]
        return (total - (away + radius) ** 2) / 2 - slack, (total - np.maximum(away - radius, 0) ** 2) / 2 + slack

    def wanted(low: np.ndarray, high: np.ndarray, who: np.ndarray) -> np.ndarray:
        return (high >= np.maximum(anchors.low, best.last_score)[who]) & (low <= anchors.high[who])

    tree_size, everyone = tree.size, np.arange(len(anchors.ids))
    low, high = (x[:, 0] for x in bounds(slice(0, 1), everyone))
    queue = [(-high.max(initial=0), 0, everyone, low, high)]
    while queue:
        _, ball, who, low, high = heapq.heappop(queue)
        still = wanted(low, high, who)
        who = who[still]
        if not len(who):
            continue
        _, first, last, child, end_child = tree.nodes[ball].tolist()
        if child:
            low, high = bounds(slice(child, end_child), who)
            for k_child in range(end_child - child):
                own = wanted(low[:, k_child], high[:, k_child], who)
                if own.any():
                    top = high[own, k_child]
                    heapq.heappush(queue, (-top.max(), child + k_child, who[own], low[own, k_child], top))
            continue
        for begin in range(first, last, LEAF_ROWS):
            rows = slice(begin, min(begin + LEAF_ROWS, last))
            score, found = anchors.vectors[who] @ tree.points[rows].T, tree.ids[rows]
            alike = tree.labels[rows] == anchors.labels[who, None]
            least, least_id = best.last_score[who, None], best.last_id[who, None]
            hit = (alike & (found != anchors.ids[who, None])) if same_label else ~alike
            hit &= (score >= anchors.low[who, None]) & (score <= anchors.high[who, None])
            hit &= (score > least) | ((score == least) & (found < least_id))
            anchor, row = np.nonzero(hit)
            if len(anchor):
                best.take(who[anchor], score[anchor, row], found[row])
    return best


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrays of numbers as rows of equal width, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def candidates(vectors: DataFrame, id_column: str, label: Column, vector_column: str, scale: int = 256) -> DataFrame:
    """(id, label, vector) of the rows that take part; components become whole numbers, in steps of
    one part in `scale`."""
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & label.isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.select(F.col(id_column).cast("bigint").alias("id"), label.cast("int").alias("label"), whole.alias("vector"))


class Forest(NamedTuple):
    trees: DataFrame
    n_trees: int
    width: int

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The `k` best rows of all trees for each anchor (id, label, vector, positive_id,
        positive_score, low, high), with `rank` from 1."""
        width = self.width

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = None
            for batch in batches:
                starts = np.flatnonzero(_numbers(batch["ids"].is_valid())).tolist()
                for begin, end in zip([0, *starts], [*starts, batch.num_rows], strict=True):
                    part = batch.slice(begin, end - begin)
                    if end > begin and part["ids"][0].is_valid:
                        tree, part = _unpacked(part.slice(0, 1).to_pylist()[0], width), part.slice(1)
                    if part.num_rows:
                        own = Anchors(*(_numbers(part[c]) for c in ("id", "label")), _matrix(part["vector"], width), *(_numbers(part[c]) for c in ("low", "high")))
                        who, score, found = search_tree(tree, own, k, same_label).rows
                        told = [part[c].take(pa.array(who)) for c in ("id", "positive_id", "positive_score")]
                        yield pa.RecordBatch.from_arrays([*told, pa.array(found), pa.array(score.astype(np.int64))], [x.split()[0] for x in FOUND_DDL.split(", ")])

        every = anchors.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(max(self.n_trees - 1, 0)))))
        both = self.trees.unionByName(every, allowMissingColumns=True)
        # Each tree comes first, its anchors behind it.
        dealt = both.repartition(max(self.n_trees, 1), "tree").sortWithinPartitions("tree", F.col("ids").isNull())
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        found = dealt.mapInArrow(scan, FOUND_DDL).distinct()
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _unpacked(row: dict, width: int) -> CoverTree:
    points, centers = (np.frombuffer(row[c]).reshape(-1, width) for c in ("points", "centers"))
    return CoverTree(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int32), points, centers, np.frombuffer(row["nodes"], NODE))


def grow_forest(rows: DataFrame, tree_rows: int = TREE_ROWS) -> Forest:
    """Cover trees over all `rows` (id, label, vector), written to the shared checkpoint folder."""
    spark, path = rows.sparkSession, scratch_folder(rows.sparkSession, "cover-trees")
    n_rows, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_trees = -(-n_rows // tree_rows)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(_numbers(b["id"]), _numbers(b["label"]), _matrix(b["vector"], width)) for b in batches if b.num_rows]
        if parts:
            tree = grow_tree(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            packed = [tree.ids, tree.labels, tree.points, tree.centers, tree.nodes]
            columns = [pa.array([x.tobytes()], pa.binary()) for x in packed]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "labels", "points", "centers", "nodes"])

    grown = rows.repartition(max(n_trees, 1)).mapInArrow(grow, TREE_DDL.removeprefix("tree int, "))
    grown.select(F.spark_partition_id().alias("tree"), "*").write.parquet(path)
    return Forest(spark.read.schema(TREE_DDL).parquet(path), n_trees, width)


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80, tree_rows: int = TREE_ROWS
) -> DataFrame:
    """For each of `anchors` (some of `rows`) and each of its `n_positives` best rows of the same
    label, the `n_negatives` best rows of other labels that score at most as high as the positive and
    at least `least_percent` of it: anchor_id, positive_id, rank, negative_id and both scores."""
    forest = grow_forest(rows, tree_rows)
    # Of rows that share an id, one is the anchor.
    own = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    nothing = F.lit(None).cast("bigint")
    free = own.select("*", nothing.alias("positive_id"), nothing.alias("positive_score"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    positives = forest.search(free, n_positives, same_label=True)
    windows = own.join(positives.selectExpr("anchor_id AS id", "id AS positive_id", "score AS positive_score"), "id").select(
        "*",
        F.ceil(F.col("positive_score") * least_percent / 100).cast("double").alias("low"),
        F.col("positive_score").cast("double").alias("high"),
    )
    found = forest.search(windows, n_negatives, same_label=False)
    return found.selectExpr("anchor_id", "positive_id", "rank", "id AS negative_id", "positive_score", "score AS negative_score")
