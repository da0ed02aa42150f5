"""Values carried along ordered rows of a key, without one task per key.

A window over a key puts all its rows into one task.  Here rows are cut into
ranges of (key, order) first, so that a key with a third of all rows spans many
ranges.  Windows run within ranges, and what the last key of each range hands on
to the next range is worked out on one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize


def latest_before(df: DataFrame, by: str, order: str, value: Column, out: str, descending: bool = False,
                  ranges: int | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the rows of the same ``by`` that come before.

    ``order`` must be unique within ``by`` and neither may be null; with
    ``descending`` rows run from high to low, so that ``out`` comes from a later
    row.  ``ranges`` defaults to the session's shuffle partitions.
    """
    along = F.desc(order) if descending else F.asc(order)
    wanted = [ranges] if ranges else []
    ranged = materialize(df.withColumn("__value", value).repartitionByRange(*wanted, F.asc(by), along)
                         .withColumn("__range", F.spark_partition_id()), "ranges")
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    last_value = lambda column, window: F.last(column, ignorenulls=True).over(window)

    # A range hands on its last key's last value and takes one for its first key.
    newest = F.min_by if descending else F.max_by
    valued = ranged.where("__value IS NOT NULL").groupBy("__range", by).agg(newest("__value", order).alias("__handed"))
    ends = ranged.groupBy("__range").agg(F.min(by).alias("first"), F.max(by).alias("last"))
    handed = ends.select("__range", F.col("last").alias(by)).join(valued, ["__range", by]).withColumn("__takes", F.lit(False))
    takes = ends.select("__range", F.col("first").alias(by), F.lit(None).cast(valued.schema["__handed"].dataType).alias("__handed"),
                        F.lit(True).alias("__takes"))
    carried = (takes.unionByName(handed)
               .withColumn("__carried", last_value("__handed", before(by).orderBy("__range", F.desc("__takes"))))
               .where("__takes AND __carried IS NOT NULL").select("__range", by, "__carried"))
    here = last_value("__value", before("__range", by).orderBy(along))
    return (ranged.withColumn("__here", here).join(carried, ["__range", by], "left")
            .select(*df.columns, F.coalesce("__here", "__carried").alias(out)))
