"""Exact k-nearest neighbours of points with few coordinates.

Training points are divided into blocks of about ``BLOCK`` points by cuts across the
widest axis.  A query first meets the points of the block it lies in; the k-th distance
there is at least the true one.  It then visits every block whose bounding box is within
that reach, and the nearest points of all visits are its neighbours.  So the number of
Spark jobs is the same at every size, and no query meets more points than its
surroundings hold.

The cuts are fitted to a sample of at most ``SAMPLE`` points; they only decide how evenly
the work is divided, never the result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

# Functions that run inside tasks are shipped by value: executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK, SAMPLE = 1000, 200_000
CELLS = 1_000_000  # distances held at a time


def _cuts(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and value of each cut of a binary tree, level after level from place 1 on.
    Points from the value on lie in the upper half; points that are all equal stay in
    the lower one."""
    axis, value = np.zeros(1 << depth, np.int64), np.full(1 << depth, np.inf)
    parts = {1: points}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        if len(part) and (extent := np.ptp(part, axis=0)).any():
            axis[node] = extent.argmax()
            along = part[:, axis[node]]
            middle = np.median(along)
            value[node] = middle if middle > along.min() else along[along > middle].min()
        upper = part[:, axis[node]] >= value[node]
        parts[2 * node], parts[2 * node + 1] = part[~upper], part[upper]
    return axis, value


def _block(points: np.ndarray, axis: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The number of the block that holds each point."""
    node, rows = np.ones(len(points), np.int64), np.arange(len(points))
    for _ in range(len(axis).bit_length() - 1):
        node = 2 * node + (points[rows, axis[node]] >= value[node])
    return node


def _length(gaps: Iterator[np.ndarray], metric: str) -> np.ndarray:
    """Distances from the differences on each axis, rounded so that distances equal in
    exact arithmetic compare equal."""
    if metric == "manhattan":
        return np.round(sum(np.abs(g) for g in gaps), 9)
    return np.round(np.sqrt(sum(g * g for g in gaps)), 9)


def _matrix(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.column_stack([table.column(c).to_numpy() for c in columns])


@dataclass
class Search:
    """What tasks need to know: the columns, and each block's bounding box."""

    features: list[str]
    key: str
    k: int
    metric: str
    group: bool
    block: np.ndarray
    low: np.ndarray
    high: np.ndarray
    usable: np.ndarray  # points of a block that a query may choose, whatever its group

    def distances(self, index: pa.Table, asked: pa.Table, width: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Portions of ``asked`` with their distances to all points; infinite within a group."""
        points = _matrix(index, [f"t_{f}" for f in self.features])
        size = max(1, CELLS // max(len(points), width))
        for at in range(0, asked.num_rows, size):
            part = asked.slice(at, size)
            queries = _matrix(part, [f"q_{f}" for f in self.features])
            found = _length((q[:, None] - p for q, p in zip(queries.T, points.T)), self.metric)
            if self.group:
                found[part.column("q__g").to_numpy()[:, None] == index.column("t__g").to_numpy()] = np.inf
            yield part, found

    def visits(self, index: pa.Table, asked: pa.Table) -> pa.Table:
        """The queries of one block, once for each block they must visit."""
        out = [asked.slice(0, 0).append_column("reach", pa.array([], pa.float64()))]
        for part, found in self.distances(index, asked, len(self.block)):
            queries = _matrix(part, [f"q_{f}" for f in self.features])
            enough = found.shape[1] >= self.k
            reach = np.partition(found, self.k - 1, axis=1)[:, self.k - 1] if enough else np.full(len(queries), np.inf)
            # With too few points at home: the distance within which whole blocks hold enough.
            for row in np.flatnonzero(np.isinf(reach)):
                far = _length((np.maximum(np.abs(q - lo), np.abs(q - hi)) for q, lo, hi in zip(queries[row], self.low.T, self.high.T)), self.metric)
                order = far.argsort()
                held = self.usable[order].cumsum().searchsorted(self.k)
                reach[row] = far[order[held]] if held < len(order) else np.inf
            ends = queries.min(axis=0), queries.max(axis=0)
            gaps = (np.maximum(np.maximum(lo - b, a - hi), 0) for a, b, lo, hi in zip(*ends, self.low.T, self.high.T))
            near = np.flatnonzero(_length(gaps, self.metric) <= reach.max() + 1e-8)
            gaps = (np.maximum(np.maximum(lo - q[:, None], q[:, None] - hi), 0) for q, lo, hi in zip(queries.T, self.low[near].T, self.high[near].T))
            row, box = np.nonzero(_length(gaps, self.metric) <= reach[:, None] + 1e-8)
            rows = part.take(pa.array(row)).set_column(part.schema.get_field_index("block"), "block", pa.array(self.block[near[box]]))
            out.append(rows.append_column("reach", pa.array(reach[row])))
        return pa.concat_tables(out)

    def nearest(self, index: pa.Table, asked: pa.Table) -> pa.Table:
        """The k nearest points of one block for each visiting query, if within its reach."""
        index = index.sort_by(f"t_{self.key}")
        places = [c for c in asked.column_names if c.startswith("q_")]
        chosen = index.select([c for c in index.column_names if c.startswith("t_") and c != "t__g" and c[2:] not in self.features])
        out = []
        for part, found in self.distances(index, asked):
            row, point = np.nonzero((found <= part.column("reach").to_numpy()[:, None]) & np.isfinite(found))
            distance = found[row, point]
            order = np.lexsort((distance, row))  # keeps the order of keys
            order = order[np.arange(len(row)) - np.searchsorted(row, row) < self.k]
            table = part.select(places).take(pa.array(row[order]))
            for name, column in zip(chosen.column_names, chosen.take(pa.array(point[order])).columns):
                table = table.append_column(name, column)
            out.append(table.append_column("distance", pa.array(distance[order])))
        if out:
            return pa.concat_tables(out)
        empty = [asked.select(places).slice(0, 0), chosen.slice(0, 0)]
        fields = [f for t in empty for f in t.schema]
        return pa.schema([*fields, pa.field("distance", pa.float64())]).empty_table()


def knn_neighbours(
    train: DataFrame,
    queries: DataFrame,
    features: list[str],
    key: str,
    k: int,
    metric: str = "manhattan",
    group: str | None = None,
) -> DataFrame:
    """The k nearest training rows of every query, exactly.

    ``train`` has ``key``, the features and any payload columns (prefixed
    ``t_`` in the output); ``queries`` has ``key`` and the features.  With
    ``group``, a query only sees training rows of a different group value
    (cross-validation folds).  Ties in distance go to the smaller training
    key; rows that lack a feature or the group take no part.  Returns
    ``q_<key>, t_<key>, t_<payload>..., distance, nn_rank``.

    Queries at the same place are answered once.  The result is checkpointed to the
    session's checkpoint folder.
    """
    if metric not in ("manhattan", "euclidean"):
        raise ValueError(metric)
    checkpoint_dir(train.sparkSession)
    payload = [c for c in train.columns if c not in features and c != key and c != group]

    def side(rows: DataFrame, prefix: str, keep: list[str]) -> tuple[DataFrame, list[str]]:
        place = [F.col(f).cast("double").alias(f"{prefix}_{f}") for f in features] + ([F.col(group).alias(f"{prefix}__g")] if group else [])
        names = [f"{prefix}_{f}" for f in features] + ([f"{prefix}__g"] if group else [])
        return rows.select(*(F.col(c).alias(f"{prefix}_{c}") for c in keep), *place).dropna(subset=names), names

    tr, place = side(train, "t", [key, *payload])
    # Copies of one training point beyond its k smallest keys never win.
    copies = F.row_number().over(Window.partitionBy(*place).orderBy(f"t_{key}"))
    tr = tr.withColumn("_copy", copies).where(F.col("_copy") <= k).drop("_copy").checkpoint()
    q, asked = side(queries, "q", [key])

    n = tr.count()
    coordinates = [f"t_{f}" for f in features]
    share = F.pmod(F.xxhash64(f"t_{key}"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / max(n, 1)
    axis, value = _cuts(_matrix(tr.where(share).select(coordinates).limit(2 * SAMPLE).toArrow(), coordinates), max(n // BLOCK, 1).bit_length() - 1)

    def numbered(*columns: pd.Series) -> pd.Series:
        return pd.Series(_block(np.column_stack(columns), axis, value))

    numbered.__annotations__ = {"columns": pd.Series, "return": pd.Series}
    block = F.pandas_udf(numbered, "long")
    index = tr.withColumn("block", block(*coordinates))
    ends = [F.min(c).alias(f"low_{c}") for c in coordinates] + [F.max(c).alias(f"high_{c}") for c in coordinates]
    boxes = index.groupBy("block", *(["t__g"] if group else [])).agg(F.count("*").alias("n"), *ends)
    ends = [F.min(f"low_{c}").alias(f"low_{c}") for c in coordinates] + [F.max(f"high_{c}").alias(f"high_{c}") for c in coordinates]
    boxes = boxes.groupBy("block").agg((F.sum("n") - (F.max("n") if group else 0)).alias("usable"), *ends).toArrow()
    low, high = (_matrix(boxes, [f"{end}_{c}" for c in coordinates]) for end in ("low", "high"))
    search = Search(features, key, k, metric, group is not None, boxes.column("block").to_numpy(), low, high, boxes.column("usable").to_numpy())

    places = q.select(asked).distinct().withColumn("block", block(*(f"q_{f}" for f in features)))
    fields = {f.name: f.dataType.simpleString() for f in [*places.schema, *tr.schema]}
    found = [*asked, f"t_{key}", *(f"t_{p}" for p in payload)]
    visits = index.groupBy("block").cogroup(places.groupBy("block")).applyInArrow(
        lambda a, b: search.visits(a, b), ", ".join(f"`{c}` {fields[c]}" for c in [*asked, "block"]) + ", reach double"
    )
    near = index.groupBy("block").cogroup(visits.groupBy("block")).applyInArrow(
        lambda a, b: search.nearest(a, b), ", ".join(f"`{c}` {fields[c]}" for c in found) + ", distance double"
    )
    best = Window.partitionBy(*asked).orderBy("distance", f"t_{key}")
    near = near.withColumn("nn_rank", F.row_number().over(best)).where(F.col("nn_rank") <= k)
    return q.join(near, asked).select(f"q_{key}", f"t_{key}", *(f"t_{p}" for p in payload), "distance", "nn_rank").checkpoint()
