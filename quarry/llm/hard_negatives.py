"""Mine hard negatives: rows of another label that score just below a positive.

Vectors are dealt into blocks.  Each block gets a cover tree over its vectors, with one
coordinate added that gives all of them the same norm, so that near means a high inner
product.  A node's covering radius then bounds the scores below it: an anchor descends to
the best node first, leaves out nodes outside its score windows, and verifies leaves
exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import offsets, ranges, stored

# Vectors under one tree, and anchors that go through it in one task.
BLOCK, PORTION = 8192, 2048
# A node of at most so many vectors is a leaf; radii shrink by this factor from level to level.
LEAF, SHRINK = 32, 0.8
# Children with fewer vectors than this on average cost more to bound than to compare.
FEW = 4
# Vectors compared in the first round of a search; fewer take less time than the round itself.
STEP = 2048


@dataclass
class CoverTree:
    """A cover tree, flat: the children of a node are numbered in a row, and so are the
    vectors under it."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: float  # the largest squared norm
    centre: np.ndarray  # by node: the vector at its centre, covering radius, vectors, children
    radius: np.ndarray
    start: np.ndarray
    count: np.ndarray
    child: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = (vectors**2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        order = np.arange(len(ids))
        away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
        nodes, at = [[0, away.max(), 0, len(ids), 0, 0]], 0
        while at < len(nodes):
            centre, radius, start, count, child = nodes[at][:5]
            if count > LEAF and radius > 0 and not child:
                first = nodes[at][4] = len(nodes)
                left, placed = order[start : start + count], start
                while len(left):
                    # The node's own centre first, then the first vector not yet covered.
                    pivot, centre = (centre if centre is not None else left[0]), None
                    away = np.sqrt(((points[left] - points[pivot]) ** 2).sum(axis=1))
                    near = (away <= radius * SHRINK) | (left == pivot)
                    # Once the last children hold few vectors, the rest lie far apart and stay in one leaf.
                    apart = len(nodes) - first >= LEAF and placed - nodes[-LEAF][2] < FEW * LEAF
                    near |= apart
                    nodes.append([pivot, away[near].max(), placed, int(near.sum()), -1 if apart else 0, 0])
                    own, left = left[near], left[~near]
                    order[placed : placed + len(own)] = own
                    placed += len(own)
                nodes[at][5] = len(nodes) - nodes[at][4]
            at += 1
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        centre, radius, start, count, child, children = (np.array(c) for c in zip(*nodes))
        # Sums of products up to 2**24 are exact in single precision.
        exact = np.float32 if squares.max() < 1 << 24 else np.float64
        return cls(ids[order], labels[order], vectors[order].astype(exact), float(squares.max()), place[centre], radius, start, count, child, children)

    def bounds(self, nodes: np.ndarray, vector: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that vectors under each node can have."""
        total = square + self.norm
        away = np.sqrt(np.maximum(total - 2.0 * (self.vectors[self.centre[nodes]] @ vector).astype(float), 0))
        slack = 0.5 + 1e-9 * total
        return (total - (away + self.radius[nodes]) ** 2) / 2 - slack, (total - np.maximum(away - self.radius[nodes], 0) ** 2) / 2 + slack

    def search(self, vector: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores from ``low`` to ``high``, its ``k`` best allowed
        vectors: places and scores, the highest first, then the smallest id."""
        square = float(vector @ vector)
        vector = vector.astype(self.vectors.dtype if square * self.norm < 1 << 48 else np.float64)
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in low]
        need, nodes, step = low.copy(), np.zeros(1, np.int64), STEP
        below, above = self.bounds(nodes, vector, square)
        while True:
            # A node is of use if a window has room for a score that it may hold.
            useful = ((above[:, None] >= need) & (below[:, None] <= high)).any(axis=1)
            nodes, below, above = nodes[useful], below[useful], above[useful]
            if not len(nodes):
                return best
            order = np.argsort(-above, kind="stable")
            taken = int(np.searchsorted(np.cumsum(self.count[nodes[order]]), step)) + 1
            now, order, step = nodes[order[:taken]], order[taken:], 2 * step
            inner = self.children[now] > 0
            found = ranges(self.start[now[~inner]], self.count[now[~inner]])
            if len(found):
                # A product with all vectors is cheaper than picking out many.
                scores = (self.vectors @ vector)[found] if 4 * len(found) > len(self.ids) else self.vectors[found] @ vector
                fits = allowed[found]
                found, scores = found[fits], scores[fits].astype(float)
                for i in range(len(low)):
                    fits = (scores >= need[i]) & (scores <= high[i])
                    own, score = np.append(best[i][0], found[fits]), np.append(best[i][1], scores[fits])
                    first = np.lexsort((self.ids[own], -score))[:k]
                    best[i] = own[first], score[first]
                    if len(first) == k:
                        need[i] = max(need[i], score[first[-1]])
            more = ranges(self.child[now[inner]], self.children[now[inner]])
            new_below, new_above = self.bounds(more, vector, square)
            nodes, below, above = (np.concatenate(c) for c in ((nodes[order], more), (below[order], new_below), (above[order], new_above)))


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([pa.array([], pa.float64()), *(c.flatten() for c in column.chunks if len(c))]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def _tree(rows: pa.Table) -> pa.Table:
    tree = CoverTree.grow(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _vectors(rows.column("embedding")))
    return rows.select(["length", "block"]).slice(0, 1).append_column("tree", pa.array([pickle.dumps(vars(tree))], pa.binary()))


def _positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search a tree for the best ``k`` rows that share an anchor's label."""

    def search(trees: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        for tree in (CoverTree(**pickle.loads(t.as_py())) for t in trees.column("tree")):
            labels, ids = anchors.column("label").to_numpy(), anchors.column("vec_id").to_numpy()
            for anchor, label, vector in zip(ids, labels, _vectors(anchors.column("embedding"))):
                allowed = (tree.labels == label) & (tree.ids != anchor)
                [(found, scores)] = tree.search(vector, allowed, np.array([-np.inf]), np.array([np.inf]), k)
                out += zip([int(anchor)] * len(found), tree.ids[found].tolist(), scores.astype(int).tolist())
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor_id", "positive_id", "positive_score"), columns)})

    return search


def _negatives(k: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search a tree for the best ``k`` rows of other labels in each positive's window."""

    def search(trees: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        for tree in (CoverTree(**pickle.loads(t.as_py())) for t in trees.column("tree")):
            rows = zip(anchors.select(["vec_id", "label", "positives"]).to_pylist(), _vectors(anchors.column("embedding")))
            for anchor, vector in rows:
                scores = [p["positive_score"] for p in anchor["positives"]]
                low, high = (np.array(c, float) for c in ([-(-least * s // 100) for s in scores], [most * s // 100 for s in scores]))
                for p, (found, own) in zip(anchor["positives"], tree.search(vector, tree.labels != anchor["label"], low, high, k)):
                    for negative, score in zip(tree.ids[found].tolist(), own.astype(int).tolist()):
                        out.append((anchor["vec_id"], p["positive_id"], p["positive_score"], negative, score))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, list(zip(*out)) or [[]] * 5)})

    return search


def _meet(trees: DataFrame, blocks: int, anchors: DataFrame, portions: int, search: Callable, schema: str) -> DataFrame:
    """Let every anchor search every tree, a portion of anchors and a tree at a time."""
    keys = ["length", "block", "portion"]
    trees = trees.withColumn("portion", F.explode(F.sequence(F.lit(0), F.lit(portions - 1))))
    anchors = anchors.withColumn("portion", F.pmod(F.xxhash64("vec_id"), F.lit(portions)).cast("int"))
    anchors = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return trees.groupBy(keys).cogroup(anchors.groupBy(keys)).applyInArrow(search, schema)


def _best(rows: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(keys).orderBy(F.desc(score), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, block: int = BLOCK
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding, whose components are whole numbers;
    ``is_anchor`` tells which rows are anchors.  A row's score is its inner product with
    the anchor; higher ones come first, equal ones by vec_id.  The positives of an anchor
    are its first ``positives`` other rows of the same label.  Their hard negatives are the
    first ``negatives`` rows of other labels that score from ``least`` to ``most`` per cent
    of the positive.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows without an id, label or vector take no part, nor do vectors with
    null or non-finite components; only vectors of equal length are compared.  Of rows that
    share a vec_id, the one with the smallest label and vector counts.  Scores are exact
    up to 2**53.  All candidates are searched: nothing is approximate.
    """
    part = F.col("embedding")
    finite = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), part.cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = rows.filter("vec_id is not null and label is not null").filter(finite & (F.size(part) > 0))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "asks")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows.withColumn("length", F.size(part)), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, portions = -(-total // block) or 1, -(-asking // PORTION) or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    trees = stored(dealt.groupBy("length", "block").applyInArrow(_tree, "length int, block int, tree binary"), "trees")
    anchors = rows.filter("asks").select("vec_id", "label", "embedding", "length")

    found = _meet(trees, blocks, anchors, portions, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    first = stored(_best(found, ["anchor_id"], "positive_score", "positive_id", positives), "positives")
    # At most ``positives`` rows for each anchor.
    own = first.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _meet(trees, blocks, anchors.join(own, "vec_id"), portions, _negatives(negatives, least, most), schema)
    ranked = _best(stored(found, "negatives"), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
