"""Overlapping day ranges, without comparing all ranges of a key.

Two ranges overlap if one contains the other's first day.  A range is cut into
blocks of 1, 2, 4, ... days, at most two of each size, and a day lies in one block
of each size, so an equality join on blocks finds every containing range exactly
once, however long the ranges are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize


def overlapping_pairs(ranges: DataFrame, by: Sequence[str], id_col: str, first: str, last: str) -> DataFrame:
    """Pairs of ranges of the same ``by`` that share a day, once each.

    ``ranges`` has a unique ``id_col`` within ``by`` and dates ``first`` <= ``last``,
    none of them null.  Returns ``by``, ``id_a`` < ``id_b``, and the ``first_day`` and
    ``last_day`` that the two share.
    """
    ranges = materialize(ranges.select(*by, F.col(id_col).alias("id"), F.unix_date(first).alias("first"), F.unix_date(last).alias("last")),
                         "ranges")
    longest = ranges.agg(F.max(F.col("last") - F.col("first") + 1)).first()[0] or 1
    sizes = F.sequence(F.lit(0), F.lit(longest.bit_length() - 1))

    # Whole blocks of a size inside the range, of which those at odd starts and even ends have no larger one around them.
    low, high = F.expr("CEIL(first / POWER(2, size))").cast("long"), F.expr("FLOOR((last + 1) / POWER(2, size))").cast("long") - 1
    blocks = (ranges.withColumn("size", F.explode(sizes)).withColumns({"low": low, "high": high}).where("low <= high")
              .withColumn("block", F.explode(F.array_compact(F.array(
                  F.when(F.col("low") % 2 != 0, F.col("low")), F.when(F.col("high") % 2 == 0, F.col("high"))))))
              .select(*by, "size", "block", F.struct("id", "first", "last").alias("around")))
    starts = ranges.withColumn("size", F.explode(sizes)).select(
        *by, "size", F.expr("FLOOR(first / POWER(2, size))").cast("long").alias("block"), F.struct("id", "first", "last").alias("inner"))
    # Of two ranges with the same first day, each contains the other's.
    once = F.struct("around.first", "around.id") < F.struct("inner.first", "inner.id")
    return blocks.join(starts, [*by, "size", "block"]).where(once).select(
        *by, F.least("around.id", "inner.id").alias("id_a"), F.greatest("around.id", "inner.id").alias("id_b"),
        F.date_from_unix_date("inner.first").alias("first_day"),
        F.date_from_unix_date(F.least("around.last", "inner.last")).alias("last_day"))
