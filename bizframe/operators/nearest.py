"""Exact nearest neighbours of every point in a few dimensions.

A k-d tree cuts space into cells of about ``CELL`` points.  The neighbours inside
a point's own cell bound how far away a nearer one can lie, so the point then
visits only cells whose box reaches within that distance.  Work grows with the
points times the few cells each one visits, not with all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize, top_k_per_group

CELL = 2048
# The tree is fitted on at most so many points; every point is then put into its cell.
SAMPLE = 200_000
# Points that visit one cell in one task, and those compared at once.
VISITORS = 16_384
STEP = 512


class Tree:
    """A complete binary tree of cuts, each at the median of the widest dimension."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.dimensions, self.cuts = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1)
        groups = {0: sample}
        for node in range(len(self.cuts)):
            points = groups.pop(node)
            if len(points):
                self.dimensions[node] = np.ptp(points, axis=0).argmax()
                self.cuts[node] = np.median(points[:, self.dimensions[node]])
            right = points[:, self.dimensions[node]] > self.cuts[node]
            groups[2 * node + 1], groups[2 * node + 2] = points[~right], points[right]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        node, at = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[at, self.dimensions[node]] > self.cuts[node])
        return node - len(self.cuts)


def _points(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(queries: np.ndarray, points: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For steps of queries: the first one's place, and the k nearest points of each with their distances."""
    for start in range(0, len(queries), STEP):
        part = queries[start:start + STEP]
        squares = np.zeros((len(part), len(points)))
        for dimension in range(points.shape[1]):
            squares += (part[:, dimension, None] - points[:, dimension]) ** 2
        near = np.argpartition(squares, k - 1, axis=1)[:, :k] if k < len(points) else np.tile(np.arange(len(points)), (len(part), 1))
        yield start, near, np.sqrt(np.take_along_axis(squares, near, axis=1))


def nearest_points(points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest points of every point, itself included, or all if there are fewer.

    ``points`` has a unique ``id`` (text) and ``point``, an array of finite doubles,
    with no two points equal.  Returns ``id``, ``near_id`` and ``distance``
    (Euclidean); ties at the end of the list fall in any order.
    """
    n = points.count()
    # At least 16 points of the sample lie in each cell.
    depth = max(0, math.ceil(math.log2(max(min(n / CELL, SAMPLE / 16), 1))))
    sample = points.select("point").sample(min(1.0, SAMPLE / max(n, 1)), seed=1).limit(SAMPLE).toPandas()["point"] if depth else []
    tree = Tree(np.array(list(sample)), depth)

    @F.pandas_udf("int")
    def cell_of(column: pd.Series) -> pd.Series:
        return pd.Series(tree.cell_of(np.array(column.tolist())), dtype="int32")

    cells = materialize(points.select("id", "point", cell_of("point").alias("cell")), "cells")
    # The box around each cell's points: one row per cell and dimension.
    sides = (cells.select("cell", F.posexplode("point").alias("dimension", "x")).groupBy("cell", "dimension")
             .agg(F.min("x").alias("low"), F.max("x").alias("high")).toPandas().sort_values(["cell", "dimension"]))
    numbers = sides["cell"].unique().astype(np.int32)
    low, high = (sides[side].to_numpy().reshape(len(numbers), len(sides) // max(len(numbers), 1)) for side in ("low", "high"))

    def visits(cell: pa.Table) -> pa.Table:
        """The cells that may hold one of each point's ``k`` nearest."""
        own, ids, to = _points(cell["point"]), [], []
        for start, _, distances in _nearest(own, own, k):
            part = own[start:start + STEP]
            reach = distances.max(axis=1) if k <= len(own) else np.full(len(part), np.inf)
            gaps = np.zeros((len(part), len(numbers)))
            for dimension in range(own.shape[1]):
                x = part[:, dimension, None]
                gaps += np.maximum(np.maximum(low[:, dimension] - x, x - high[:, dimension]), 0) ** 2
            point, number = np.nonzero(np.sqrt(gaps) <= reach[:, None])
            ids.append(start + point)
            to.append(numbers[number])
        at = pa.array(np.concatenate(ids))
        return pa.table({"id": cell["id"].take(at), "point": cell["point"].take(at), "cell": pa.array(np.concatenate(to))})

    def meet(visitors: pa.Table, cell: pa.Table) -> pa.Table:
        queries, near_ids, found = [], [], []
        if visitors.num_rows:
            for start, near, distances in _nearest(_points(visitors["point"]), _points(cell["point"]), k):
                queries.append(np.repeat(np.arange(start, start + len(near)), near.shape[1]))
                near_ids.append(near.ravel())
                found.append(distances.ravel())
        take = lambda table, places: table["id"].take(pa.array(np.concatenate(places) if places else np.zeros(0, np.int64)))
        return pa.table({"id": take(visitors, queries), "near_id": take(cell, near_ids),
                         "distance": pa.array(np.concatenate(found) if found else np.zeros(0))})

    visitors = materialize(cells.groupBy("cell").applyInArrow(visits, "id string, point array<double>, cell int"), "visits")
    # A cell that many points visit is copied for several tasks.
    shares = visitors.groupBy("cell").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("shares"))
    dealt = visitors.join(shares, "cell").withColumn("share", F.pmod(F.xxhash64("id"), "shares").cast("int"))
    copied = cells.join(shares, "cell").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    near = (dealt.select("id", "point", "cell", "share").groupBy("cell", "share")
            .cogroup(copied.select("id", "point", "cell", "share").groupBy("cell", "share"))
            .applyInArrow(meet, "id string, near_id string, distance double"))
    return top_k_per_group(near, ["id"], k, [F.asc("distance")])
