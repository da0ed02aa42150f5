"""Artist communities against a plain union-find."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from bizframe.plans import charts
from bizframe.plans.artist_network import artist_network, artist_network_job


def by_union_find(credits):
    parent, partners = {}, defaultdict(set)

    def root(name):
        while parent[name] != name:
            name = parent[name]
        return name

    for names in credits:
        for name in names:
            parent.setdefault(name, name)
            partners[name] |= names - {name}
            low, high = sorted((root(name), root(min(names & parent.keys()))), key=str.encode)
            parent[high] = low
    sizes = Counter(map(root, parent))
    return {(n, len(partners[n]), root(n), sizes[root(n)]) for n in parent}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_union_find(spark, data_root, folder):
    rows = charts.artist_rows(charts.clean(charts.read_chart_entries(spark, f"{data_root}/{folder}")).distinct())
    credits = defaultdict(set)
    for r in rows.where("artist <> ''").collect():
        credits[tuple(r)[:-1]].add(r.artist)
    assert set(map(tuple, artist_network_job(spark, f"{data_root}/{folder}").collect())) == by_union_find(credits.values())


def test_chains_single_artists_and_blank_names(spark):
    rows = [("B, A",), ("B,C",), ("C ,D",), ("solo",), (", solo,",), ("X,X",), ("d",), (" , ",), (None,)]
    got = set(map(tuple, artist_network(spark.createDataFrame(rows, "artists string")).collect()))
    assert got == {("A", 1, "A", 4), ("B", 2, "A", 4), ("C", 2, "A", 4), ("D", 1, "A", 4), ("solo", 0, "solo", 1), ("X", 0, "X", 1),
                   ("d", 0, "d", 1)}
