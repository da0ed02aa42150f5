"""Similar songs and nearest points against distances of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from bizframe.operators import nearest
from bizframe.plans import charts
from bizframe.plans.similar_songs import MEASURES, similar_songs


def check_lists(rows, points, k):
    """Each song has its true ``k`` nearest others, in order and with true distances."""
    ids = sorted(points)
    matrix = np.array([points[i] for i in ids])
    lists = {i: [] for i in ids}
    for r in sorted(rows, key=lambda r: r.similar_rank):
        assert r.distance == pytest.approx(np.linalg.norm(points[r.spotify_id] - points[r.similar_id]), abs=1e-12)
        lists[r.spotify_id].append(r)
    for i, id_ in enumerate(ids):
        wanted = np.sort(np.delete(np.sqrt(((matrix - matrix[i]) ** 2).sum(axis=1)), i))[:k]
        found = lists[id_]
        assert len({r.similar_id for r in found} - {id_}) == len(found) == len(wanted)
        assert [r.distance for r in found] == pytest.approx(wanted.tolist(), abs=1e-12)
        assert [r.similar_rank for r in found] == list(range(1, len(found) + 1))


def test_all_songs_of_the_charts(spark, sf_small, monkeypatch):
    monkeypatch.setattr(nearest, "CELL", 40)
    df = charts.clean(charts.read_chart_entries(spark, sf_small))
    points = {}
    for name, song in df.select("spotify_id", *MEASURES).toPandas().groupby("spotify_id"):
        if (mean := song[MEASURES].mean()).notna().all():
            points[name] = mean.to_numpy()
    check_lists(similar_songs(df).collect(), points, 10)


def test_many_cells_equal_profiles_and_gaps(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL", 64)
    monkeypatch.setattr(nearest, "VISITORS", 50)
    random = np.random.default_rng(2)
    points = {f"s{i}": p for i, p in enumerate(np.round(random.random((1500, 7)) ** 3, 3))}
    points |= {f"same{i}": np.full(7, 0.25) for i in range(300)} | {f"far{i}": np.full(7, 50.0 + i) for i in range(3)}
    rows = [(i, *map(float, p)) for i, p in points.items()]
    rows += [("s1", *[float("nan")] * 7), ("missing", None, *[0.5] * 6), ("nan", float("nan"), *[0.5] * 6)]
    df = spark.createDataFrame(rows, "spotify_id string, " + ", ".join(f"{m} double" for m in MEASURES))
    check_lists(similar_songs(df, 4).collect(), points, 4)
    assert similar_songs(df.where("spotify_id IN ('s1', 's2', 's3')"), 4).count() == 6
    assert similar_songs(df.limit(0), 4).count() == 0
