"""Connected components of a graph given as a table of edges.

Alternating stars: every round links each node's neighbours to the smallest
node known among them, first the larger neighbours, then the smaller ones,
until each component is one star around its smallest node.  A round is two
aggregations with partial combining and two joins whose skewed keys Spark can
split, so a component may hold a large share of all nodes.  Each round's edges
are stored, which keeps plans short and lets a lost executor's work be redone
from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats, loops and edges with a null end do not matter.  Returns ``id`` and
    ``component``, the latter's own row included; no edges give no rows.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    seen, now = None, _fingerprint(edges)
    while now[0] and now != seen:
        edges = materialize(_small_star(_large_star(edges)), "links")
        seen, now = now, _fingerprint(edges)
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
