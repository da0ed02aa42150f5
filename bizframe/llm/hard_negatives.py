"""Hard negatives: rows of another label that lie nearly as close to an anchor as its positives do.

Scores are integer inner products.  Anchors and candidates are dealt into blocks
of bounded size, and every pair of blocks is one task with an inverted index over
the heavy dimensions.  The light dimensions at the end are left out of the index:
their norms bound what they can add to a score.  An anchor first adds up its
partial scores from the index, then a threshold falls step by step, and only rows
whose partial score plus bound reaches it are scored in full, until as many are
found as are asked for or the lowest score that counts is reached.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizframe.operators.analytics import materialize

CANDIDATE_BLOCK = 1 << 14
ANCHOR_BLOCK = 1 << 13
# Anchors whose partial scores are added up at once.
STEP = 128
# The light dimensions hold at most this share of the largest vector length in a block.
LIGHT = 0.5
# Steps in which a threshold falls from the highest possible score to the lowest that counts.
FALLS = 12


class Index:
    """The candidates of one block, by dimension from heavy to light."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        exact = vectors.astype(np.float64)
        self.order = np.argsort(-(exact ** 2).sum(axis=0), kind="stable")
        exact = exact[:, self.order]
        self.length = np.sqrt((exact ** 2).sum(axis=1))
        rest = np.sqrt(np.cumsum(exact[:, ::-1] ** 2, axis=1)[:, ::-1])
        light = rest.max(axis=0, initial=0) <= LIGHT * self.length.max(initial=0)
        self.cut = int(light.argmax()) if light.any() else vectors.shape[1]
        self.heavy = np.ascontiguousarray(exact[:, :self.cut].T)
        self.rest = rest[:, self.cut] if self.cut < vectors.shape[1] else np.zeros(len(vectors))

    def most(self, anchors: np.ndarray) -> np.ndarray:
        """An upper bound of every anchor's score with every candidate."""
        exact = anchors.astype(np.float64)[:, self.order]
        rest = np.sqrt((exact[:, self.cut:] ** 2).sum(axis=1))
        rounding = 1e-12 * np.sqrt((exact ** 2).sum(axis=1))[:, None] * self.length + 0.5
        return exact[:, :self.cut] @ self.heavy + rest[:, None] * self.rest + rounding

    def falling(self, anchor: np.ndarray, most: np.ndarray, allowed: np.ndarray, low: float,
                high: float) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """A falling threshold, with the rows found so far and their scores.

        All allowed rows that score the threshold or more are among them; the
        last threshold is ``low``.
        """
        most = np.where(allowed, most, -np.inf)
        high = min(high, most.max(initial=-np.inf))
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for fall in range(1, FALLS + 1):
            # The first steps are small: few rows lie near the top.
            limit = low if fall == FALLS or high <= low else high - (high - low) * (fall / FALLS) ** 2
            new = np.flatnonzero(most >= limit)
            if len(new):
                most[new] = -np.inf
                rows = np.concatenate((rows, new))
                scores = np.concatenate((scores, self.vectors[new] @ anchor))
            yield limit, rows, scores
            if limit == low:
                return


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def find_positives(index: Index, ids: np.ndarray, labels: np.ndarray, anchors: pa.Table, vectors: np.ndarray,
                   most: np.ndarray, k: int) -> Iterator[tuple[int, list]]:
    """For each anchor, the ``k`` highest scoring rows of its own label: id and score."""
    for i, (own, label) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist())):
        allowed = (labels == label) & (ids != own)
        wanted = min(k, int(allowed.sum()))
        low = -float(index.length.max(initial=0) * np.sqrt((vectors[i].astype(np.float64) ** 2).sum())) * (1 + 1e-9) - 1
        for limit, rows, scores in index.falling(vectors[i], most[i], allowed, low, np.inf):
            if (scores >= limit).sum() >= wanted:
                break
        best = _first(ids[rows], scores, k)
        yield i, [(int(ids[rows[j]]), int(scores[j])) for j in best]


def find_negatives(index: Index, ids: np.ndarray, labels: np.ndarray, anchors: pa.Table, vectors: np.ndarray,
                   most: np.ndarray, k: int, percent: int) -> Iterator[tuple[int, list]]:
    """For each anchor and positive, the ``k`` highest scoring rows of other labels in the
    window below the positive's score: positive id and score, id and score."""
    for i, (label, positives) in enumerate(zip(anchors["label"].to_pylist(), anchors["positives"].to_pylist())):
        positives = [(p["score"], p["id"]) for p in positives if p["score"] >= 0]
        if not positives:
            continue
        low = min(percent * score // 100 for score, _ in positives)
        found: dict[int, list] = {}
        for limit, rows, scores in index.falling(vectors[i], most[i], labels != label, low, max(positives)[0]):
            for score, positive in positives:
                if positive in found:
                    continue
                window = np.flatnonzero((100 * scores >= percent * score) & (scores <= score) & (scores >= limit))
                if len(window) >= k or 100 * limit <= percent * score:
                    best = window[_first(ids[rows[window]], scores[window], k)]
                    found[positive] = [(positive, score, int(ids[rows[j]]), int(scores[j])) for j in best]
            if len(found) == len(positives):
                break
        yield i, [row for rows_ in found.values() for row in rows_]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _by_blocks(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], find: Callable, *found: str) -> DataFrame:
    """Apply ``find`` to every pair of an anchor block and a candidate block; one row per match."""
    across, down = blocks
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    key = ("size", "x", "y")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        at, matches = [], []
        if left.num_rows and right.num_rows:
            size = right["size"][0].as_py()
            index, ids, labels = Index(_matrix(right["vector"], size)), right["id"].to_numpy(), right["label"].to_numpy()
            for start in range(0, left.num_rows, STEP):
                part = left.slice(start, STEP)
                vectors = _matrix(part["vector"], size)
                for i, rows_ in find(index, ids, labels, part, vectors, index.most(vectors)):
                    at += [start + i] * len(rows_)
                    matches += rows_
        columns = list(zip(*matches)) if matches else [()] * len(found)
        return pa.table([left["id"].take(pa.array(at, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                        ["anchor_id", *found])

    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("anchor_id", *found)])
    return (anchors.withColumns({"x": every(across), "y": deal(down)}).groupBy(*key)
            .cogroup(rows.withColumns({"x": deal(across), "y": every(down)}).groupBy(*key))
            .applyInArrow(compare, schema))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Training triples of anchor, positive and hard negative.

    Components become ``floor(scale * x)``, so every score is an exact integer
    inner product; higher scores come first, ties go to the smaller id.  An
    anchor's positives are its first ``positives`` other rows of the same label.
    For each positive, the negatives are the first ``negatives`` rows of other
    labels that score at most as much and at least ``percent`` / 100 of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Anchors without positives,
    positives with a negative score and positives with an empty window give no
    row; an empty table gives none either.  Rows with a null id or label, and
    vectors that are null, hold a null or non-finite component or are too long
    for 64-bit scores (2**31 after scaling) take no part; zero vectors score 0.
    Vectors of different lengths are never compared.  A repeated id counts once,
    with its largest label and vector.  Other columns are not read.
    """
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = materialize(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), scaled.alias("v"),
                F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
        .where(length < float(1 << 62))
        .groupBy("id").agg(F.max(F.struct("label", "v")).alias("row"), F.max("is_anchor").alias("is_anchor"))
        .select("id", "row.label", F.transform("row.v", lambda x: x.cast("long")).alias("vector"), F.size("row.v").alias("size"),
                "is_anchor"), "scaled-vectors")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks = max(1, -(-n // CANDIDATE_BLOCK)), max(1, -(-n_anchors // ANCHOR_BLOCK))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    near = _by_blocks(anchors, rows, blocks, lambda *a: find_positives(*a, positives), "positive_id", "score")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
              .groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives")))
    anchors = materialize(anchors.join(chosen, anchors["id"] == chosen["anchor_id"]).drop("anchor_id"), "anchors")

    hard = _by_blocks(anchors, rows, blocks, lambda *a: find_negatives(*a, negatives, percent),
                      "positive_id", "positive_score", "negative_id", "negative_score")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
