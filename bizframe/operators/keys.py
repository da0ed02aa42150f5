"""Keyed table maintenance: serial ids, one version per key, upserts.

None of these sort the whole table in one task.  Serial ids are assigned per
key range with broadcast range offsets; "one version per key" is an
aggregate (``max``/``min`` over a struct) that combines partially before
the shuffle, so a key holding a third of the rows is mostly reduced on the
map side instead of landing whole in one task as a window would.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize


def assign_ids(df: DataFrame, order_by: str, name: str = "serial_id", start: int = 1,
               buckets: int | None = None) -> DataFrame:
    """Give rows consecutive ids ``start, start+1, ...`` in ``order_by``
    order (the column must be unique and non-null).

    Rows are range-partitioned and stored, so each keeps the number of its
    range; a row's id is its place within the range after the rows of all
    earlier ranges.  No task sorts more than one range.
    """
    split = df.repartitionByRange(buckets, order_by) if buckets else df.repartitionByRange(order_by)
    ranged = materialize(split.withColumn("__range", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    # One row per range, so one task can add them up.
    before = F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("__range", F.coalesce(before, F.lit(0)).alias("__offset"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(order_by))
    return (ranged.withColumn("__place", place).join(offsets, "__range")
            .withColumn(name, (F.lit(start - 1) + F.col("__offset") + F.col("__place")).cast("bigint"))
            .drop("__range", "__offset", "__place"))


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Column, values: Sequence[str],
                 highest: bool = True) -> DataFrame:
    """One row per key: the ``values`` of the row with the highest (or
    lowest) ``order``.  Rows with a null ``order`` are picked only when the
    key has no other row.  Rows that tie on ``order`` are resolved by their
    values (the largest, or the smallest, as a struct), so the pick never
    depends on row arrival order."""
    if highest:
        packed = F.struct(order.isNotNull().alias("__has"), order.alias("__o"), *[F.col(c) for c in values])
        chosen = F.max(packed)
    else:
        packed = F.struct(order.isNull().alias("__missing"), order.alias("__o"), *[F.col(c) for c in values])
        chosen = F.min(packed)
    return df.groupBy(*keys).agg(chosen.alias("__v")).select(*keys, *[F.col("__v")[c].alias(c) for c in values])


def smallest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         values: Sequence[str]) -> DataFrame:
    """One row per key: the row smallest by ``order`` and then by every
    value column, so the pick is deterministic even among rows that tie."""
    packed = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in values])
    return df.groupBy(*keys).agg(F.min(packed).alias("__v")).select(
        *keys, *[F.col("__v")[c].alias(c) for c in values])


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and replace existing ones.

    ``updates`` must already hold one row per key (see ``pick_per_key``).
    The result is target rows whose key is absent from ``updates`` plus all
    of ``updates``; applying the same updates again gives the same table.
    """
    cols = target.columns
    kept = target.join(updates.select(*keys), on=list(keys), how="left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))
