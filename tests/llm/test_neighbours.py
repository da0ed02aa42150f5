import numpy as np
import pytest
from pyspark.sql import functions as F

from bizframe.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, id string, score int"


def usable(v):
    return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


def expected(rows, k=10):
    vectors = {i: np.array(v, np.float32).astype(np.float64) for i, v in rows if i is not None and usable(v)}
    out = {}
    for q in vectors:
        if q % 100 == 0:
            near = sorted((float(np.sqrt(((v - vectors[q]) ** 2).sum())), i) for i, v in vectors.items()
                          if i != q and len(v) == len(vectors[q]))[:k]
            out |= {(q, n + 1): (i, pytest.approx(d, rel=1e-12)) for n, (d, i) in enumerate(near)}
    return out


def found(df):
    return {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in df.collect()}


def test_odd_vectors_ties_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 3)
    make = np.random.default_rng(5)
    rows = [(i, make.normal(size=8).astype(np.float32).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(25)] + [(2000 + i, [1e-30 * (i + 1)] * 8) for i in range(3)]
    rows += [(3000, None), (3100, []), (3200, [0.0] * 8), (3300, [1.0, None] * 4), (3400, [float("nan")] * 8),
             (3500, [float("inf")] + [1.0] * 7), (3600, [1.0, 2.0]), (3601, [1.0, 3.0]), (3700, [1e30] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame([(*r, "x", 1) for r in [*rows, rows[0], rows[300]]], SCHEMA)
    assert found(neighbours.nearest(df, F.col("vec_id") % 100 == 0)) == expected(rows)
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 100 == 0).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert found(neighbours.nearest_vectors_job(spark, f"{data_root}/{folder}")) == expected(rows)


def test_a_row_without_a_query_flag_is_still_a_neighbour(spark):
    rows = [(i, [float(i), 1.0], "x", None if i == 2 else int(i == 1)) for i in range(1, 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r.vec_id for r in neighbours.nearest(df, F.col("score") == 1, k=2).orderBy("rank").collect()] == [2, 3]
