"""Nearest neighbours of a set of query vectors among all vectors, by blocks.

Queries and candidates are dealt into blocks of bounded size and every pair of
blocks is one task: vectors are rounded to 8-bit integers, one matrix product
of the integers gives all distances of the block, and the rounding error of
each vector bounds how far a true distance can lie from them.  Only candidates
that the bounds cannot rule out are measured again on the original vectors, so
the result is exact.  Heaps keep the nearest of each block, and the blocks'
lists are merged per query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizframe.operators.analytics import materialize
from bizframe.sources.io import read_table

CANDIDATE_BLOCK = 1 << 14
QUERY_BLOCK = 1 << 12
# Queries of one matrix product.
STEP = 128


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, scale, squared length of the rounded vector and its distance to the original."""
    vectors = vectors.astype(np.float64)
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    restored = codes * scale[:, None]
    return codes, scale, (restored ** 2).sum(axis=1), np.sqrt(((vectors - restored) ** 2).sum(axis=1))


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> list[tuple[int, float, int]]:
    """(row of the query, distance, id) of the k nearest vectors of each query, itself left out."""
    q_codes, q_scale, q_length, q_error = _rounded(queries)
    codes, scale, length, error = _rounded(vectors)
    # Sums of products of 8-bit numbers are exact in this type.
    exact = np.float32 if vectors.shape[1] * 127 * 127 < 1 << 24 else np.float64
    codes = codes.astype(exact).T
    found = []
    for start in range(0, len(queries), STEP):
        rows = slice(start, start + STEP)
        products = (q_codes[rows].astype(exact) @ codes) * (q_scale[rows, None] * scale)
        total = q_length[rows, None] + length
        rounded = np.sqrt(np.maximum(total - 2 * products, 0))
        slack = q_error[rows, None] + error + 1e-7 * np.sqrt(total)
        slack[query_ids[rows, None] == ids] = np.inf
        most = rounded + slack
        limit = np.partition(most, k - 1, axis=1)[:, k - 1] if k <= len(ids) else np.full(len(most), np.inf)
        for i in range(len(most)):
            near = np.flatnonzero((rounded[i] - slack[i] <= limit[i]) & (slack[i] < np.inf))
            gaps = vectors[near].astype(np.float64) - queries[start + i].astype(np.float64)
            distances = np.sqrt((gaps ** 2).sum(axis=1))
            found += ((start + i, d, v) for d, v in heapq.nsmallest(k, zip(distances.tolist(), ids[near].tolist())))
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors, by Euclidean distance, of every row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``,
    the distance in double precision; ties go to the smaller id.  A query is no
    neighbour of itself; with fewer than ``k`` other vectors it gets them all.
    Rows with a null id, and vectors that are null, empty, all zero or hold a
    null or non-finite component take no part.  Vectors of different lengths
    are never compared.  A repeated id counts once, with its largest vector.  A
    row for which ``is_query`` is null is no query, but still a neighbour.
    """
    is_query = F.coalesce(is_query, F.lit(False))
    usable = (F.exists(vector_col, lambda x: x != 0)
              & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = materialize(
        vectors.where(F.col(id_col).isNotNull() & usable)
        .select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query"))
        .groupBy("id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query"))
        .withColumn("size", F.size("vector")), "vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = max(1, -(-n // CANDIDATE_BLOCK)), max(1, -(-n_queries // QUERY_BLOCK))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    deal = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    candidates = rows.select("id", "vector", "size", deal(across).alias("x"), every(down).alias("y"))
    queries = rows.where("is_query").select("id", "vector", "size", every(across).alias("x"), deal(down).alias("y"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = nearest_in_block(left["id"].to_numpy(), _matrix(left["vector"]),
                                     right["id"].to_numpy(), _matrix(right["vector"]), k)
        at, score, ids = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": left["id"].take(pa.array(at, pa.int64())), "id": pa.array(ids, right["id"].type),
                         "score": pa.array(score, pa.float64())})

    id_type = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("query_id", id_type), T.StructField("id", id_type),
                           T.StructField("score", T.DoubleType())])
    key = ("size", "x", "y")
    found = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(compare, schema)
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every embedding whose id is divisible by 100."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
