"""Which sets of id columns determine which other columns, up to a share of bad rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize
from bizframe.sources.io import union_all

Test = tuple[tuple[int, ...], int]
# A group of more rows is counted in parts, by this many tasks at most.
LARGE_GROUP, SPREAD = 10_000, 1_000


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys."""
    changes = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(np.concatenate((np.ones(min(len(keys[0]), 1), bool), changes)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bad rows of each column over whole groups, and how often each value occurs in the parts of large ones."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    keys, large = table["key"].to_numpy(), table["is_large"].to_numpy()
    order = np.argsort(keys, kind="stable")
    starts = _runs(keys[order])
    sizes = np.diff(starts, append=len(keys))
    # A row alone in its group is never bad.
    order = order[np.repeat((sizes > 1) | large[order[starts]], sizes)]
    keys, large = keys[order], large[order]
    for place, name in enumerate(table.column_names[2:]):
        values = table[name].to_numpy()[order]
        by_value = np.lexsort((values, keys))
        runs = _runs(keys[by_value], values[by_value])
        counts, first = np.diff(runs, append=len(keys)), by_value[runs]
        part = large[first]
        whole, own = counts[~part], keys[first[~part]]
        bad = int(whole.sum() - np.maximum.reduceat(whole, _runs(own)).sum()) if len(whole) else 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(part.sum() + 1, place, np.int32)), pa.array([None, *keys[first[part]].tolist()], pa.int64()),
             pa.array([None, *values[first[part]].tolist()], pa.int64()), pa.array(np.append(bad, counts[part]))], ["place", "key", "value", "n"])


def _of_set(rows: DataFrame, number: int, ids: tuple[int, ...], columns: Sequence[int]) -> DataFrame:
    """Bad rows of each column within the groups of one set of ids.

    Rows of one group meet in one task, but those of a large group stay spread, and
    only the counts of its values meet."""
    keyed = rows.select(F.xxhash64(F.lit(number), *(f"v{i}" for i in ids)).alias("key"), "row", *(f"v{c}" for c in columns))
    large = keyed.groupBy("key").count().where(F.col("count") > LARGE_GROUP).select("key", F.lit(True).alias("is_large"))
    spread = (keyed.join(F.broadcast(large), "key", "left").withColumn("is_large", F.coalesce("is_large", F.lit(False)))
              .repartition("key", F.when(F.col("is_large"), F.col("row") % SPREAD)))
    counted = spread.select("key", "is_large", *(f"v{c}" for c in columns)).mapInArrow(_count, "place int, key long, value long, n long")
    values = counted.groupBy("place", "key", "value").agg(F.sum("n").alias("n"))
    bad = F.when(F.col("key").isNull(), F.sum("n")).otherwise(F.sum("n") - F.max("n"))
    return (values.groupBy("place", "key").agg(bad.alias("bad"))
            .groupBy("place").agg(F.sum("bad").alias("bad")).select(F.lit(number).alias("number"), "place", "bad"))


def bad_rows(rows: DataFrame, wanted: Iterable[Test]) -> dict[Test, int]:
    """For each set of ids and column, by their places: the fewest rows to remove so
    that rows which agree on the ids agree on the column too."""
    bad = dict.fromkeys(wanted, 0)
    columns: dict[tuple[int, ...], list[int]] = {}
    for ids, column in bad:
        columns.setdefault(ids, []).append(column)
    sets = list(columns.items())
    if sets:
        for r in union_all([_of_set(rows, i, *of_set) for i, of_set in enumerate(sets)]).collect():
            ids, places = sets[r.number]
            bad[ids, places[r.place]] = r.bad
    return bad


def dependencies(df: DataFrame, ids: Sequence[str], max_error: float = 0.05) -> DataFrame:
    """Every smallest set of ``ids`` that determines a column of ``df`` outside it.

    A set determines a column if no more than ``max_error`` of all rows must be
    removed so that rows agreeing on the set agree on the column.  A larger set never
    has more bad rows.  So the large sets that leave out the first ids are tested
    first: what they do not determine, no part of them does.  The search then goes up
    by the size of the sets and never tests a set of which a part determines the
    column already.  It is fastest with the finest ids first.  Returns ``ids``
    (joined by commas, '' for columns that hardly vary), ``column_name``,
    ``bad_rows`` and ``error_share``; an empty table gives no rows.
    """
    # Hashes skip nulls, so whether a value is null is hashed along with it.
    # Every row is tested many times, so even a table of one file is dealt over all tasks.
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(df.select(*(F.xxhash64(F.isnull(c), c).alias(f"v{i}") for i, c in enumerate(df.columns))).repartition(spread)
                       .withColumn("row", F.monotonically_increasing_id()), "digests")
    n, places = rows.count(), [df.columns.index(c) for c in ids]
    bad: dict[Test, int] = {}
    found: list[Test] = []
    determines = lambda test: Fraction(bad[test], n) <= Fraction(str(max_error))

    def open_tests(set_: tuple[int, ...]) -> list[Test]:
        failed = {c for larger, c in bad if set(set_) <= set(larger) and not determines((larger, c))}
        done = {c for smaller, c in found if set(smaller) <= set(set_)}
        return [(set_, c) for c in range(len(df.columns)) if c not in set_ and c not in failed | done]

    for first in range(len(places) if n else 0):
        bad |= bad_rows(rows, open_tests(tuple(places[first:])))
    for size in range(len(places) + 1 if n else 0):
        wanted = [test for set_ in combinations(places, size) for test in open_tests(set_)]
        bad |= bad_rows(rows, [test for test in wanted if test not in bad])
        found += filter(determines, wanted)
    return df.sparkSession.createDataFrame([(",".join(df.columns[i] for i in set_), df.columns[c], bad[set_, c], bad[set_, c] / n) for set_, c in found],
                                           "ids string, column_name string, bad_rows long, error_share double")
