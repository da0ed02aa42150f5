"""Aggregation, ranking and top-k helpers.

These run on aggregated rows wherever possible: a window without a
partition key (or a partition holding a hot key) puts every row through one
task, so totals come from a scalar subquery over an aggregate stored as a
table (computed once, used as a constant) and per-group top-k uses
``row_number``, which Spark plans as a ``WindowGroupLimit`` on both sides of
the shuffle.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.functions.expressions import col, safe_percent
from bizframe.session import run_folder


def total_of(df: DataFrame, value: str | Column) -> Column:
    """The sum of ``value`` over ``df`` as a scalar subquery: Spark runs the
    aggregate once and uses its result as a constant in the outer plan."""
    return df.agg(F.sum(col(value))).scalar()


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute ``df`` once and cut its lineage: it is written as a table in a
    fresh folder under the shared folder and read back, so later plans that
    use it twice (for example a row set and its own total) do not recompute
    its inputs.  (An eager RDD checkpoint would run the plan twice -- once
    to count, once to save -- unless the data were also cached.)"""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_of_total(df: DataFrame, value: str, out: str, scale: int = 2,
                   dtype: str = "decimal(38,2)") -> DataFrame:
    """Add ``out`` = 100 x value / sum(value) rounded half away from zero;
    null when the value is null or the total is zero.

    ``df`` (usually an aggregate) is materialised first, so the total -- a
    scalar subquery -- and the rows read the same stored result instead of
    each recomputing the joins behind it."""
    done = materialize(df)
    total = total_of(done, value)
    return done.withColumn(out, safe_percent(F.col(value), total, scale).cast(dtype))


def rank_desc_within(df: DataFrame, by: str, value: str, out: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + the number of rows in the same ``by`` group with a
    strictly larger ``value`` (ties share a rank and leave gaps; null values
    rank after all others), without putting a whole group in one task.

    A window partitioned by the group sends every row of a group to one
    task, so a group holding a third of the rows would serialise the job.
    Instead:

    1. rows collapse to distinct (group, value) pairs with their counts;
    2. the pairs are range-partitioned on (group, value descending), so a
       large group is spread over several partitions in value order, and
       stored once as a table so the partition numbers are fixed;
    3. within each partition a running count gives the rows ahead of each
       pair there; per (partition, group) totals -- at most partitions x
       groups-per-partition rows -- give the rows ahead in earlier
       partitions;
    4. rank = 1 + both counts, joined back on (group, value).
    """
    df = materialize(df)  # read for the ranks and for the rows
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("__cnt"))
    ranged = materialize(pairs.repartitionByRange(n, F.col(by).asc_nulls_first(), F.col(value).desc_nulls_last())
                         .withColumn("__p", F.spark_partition_id()))
    ahead_here = F.sum("__cnt").over(
        Window.partitionBy("__p", by).orderBy(F.col(value).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("__here", F.coalesce(ahead_here, F.lit(0)))
    blocks = ranged.groupBy("__p", by).agg(F.sum("__cnt").alias("__block"))
    ahead_before = F.sum("__block").over(
        Window.partitionBy(by).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("__p", by, F.coalesce(ahead_before, F.lit(0)).alias("__before"))
    ranks = (local.join(offsets, on=[local["__p"] == offsets["__p"], local[by].eqNullSafe(offsets[by])])
             .select(local[by].alias(by), local[value].alias(value),
                     (F.lit(1) + offsets["__before"] + local["__here"]).cast("int").alias(out)))
    return df.join(ranks, on=[df[by].eqNullSafe(ranks[by]), df[value].eqNullSafe(ranks[value])]).drop(
        ranks[by], ranks[value])


def median_per_group(counted: DataFrame, by: str, value: str, count: str, out: str) -> DataFrame:
    """Exact median of a decimal ``value`` in each ``by`` group; of two middle values, their mean.

    ``counted`` has one row per group and distinct value with its number of
    rows, so the window runs over distinct values only."""
    order = Window.partitionBy(by).orderBy(value)
    ranked = counted.withColumns({
        "__upto": F.sum(count).over(order), "__all": F.sum(count).over(Window.partitionBy(by))})
    middle = lambda place: F.min(F.when(F.col("__upto") >= place, F.col(value)))
    lower, upper = middle(F.floor((F.col("__all") + 1) / 2)), middle(F.floor(F.col("__all") / 2) + 1)
    return ranked.groupBy(by).agg(((lower + upper) * F.lit(Decimal("0.5"))).alias(out))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as TakeOrderedAndProject:
    each task keeps its own k best rows, so only k x tasks rows move)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, by: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``."""
    rn = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    out = df.withColumn("__rn", rn).where(F.col("__rn") <= k)
    if rank_col:
        return out.withColumnRenamed("__rn", rank_col)
    return out.drop("__rn")


def mean_desc_then(key: str, mean: str) -> list[Column]:
    """Order for 'largest mean first, nulls last, ties by key ascending'."""
    return [F.col(mean).desc_nulls_last(), F.col(key).asc_nulls_first()]


def value_counts(df: DataFrame, c: str, out: str = "n") -> DataFrame:
    """Rows per distinct non-null value of ``c``, most frequent first."""
    return df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(out)).orderBy(F.desc(out), F.asc_nulls_first(c))


def first_seen(df: DataFrame, by: str, order_col: str, out: str = "first_seen") -> DataFrame:
    """One row per distinct ``by`` value with the smallest ``order_col``."""
    return df.groupBy(by).agg(F.min(order_col).alias(out))


def first_n(df: DataFrame, by: str, order_col: str, n: int | None,
            out: str = "first_seen") -> DataFrame:
    """Distinct ``by`` values with their first ``order_col``; with ``n``, only
    the n earliest, ties and nulls broken by value ascending, nulls last."""
    seen = first_seen(df, by, order_col, out)
    if n is None:
        return seen
    return seen.orderBy(F.col(out).asc_nulls_last(), F.col(by).asc_nulls_last()).limit(n)


def band_counts(df: DataFrame, value: str, bands: Sequence[tuple[str, Column]],
                label: str = "tier", scale: int = 1) -> DataFrame:
    """Count rows per band and their share of all rows.

    ``bands`` is ``[(label, condition)]``; every band appears, empty ones
    with 0.  The counts come from one global aggregate (partial counts per
    task, one tiny final merge) and are then unpivoted, so the input is
    scanned once whatever the number of bands.
    """
    aggs = [F.count_if(cond).alias(f"b{i}") for i, (_, cond) in enumerate(bands)]
    aggs.append(F.count(F.lit(1)).alias("__all"))
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{name}', b{i}" for i, (name, _) in enumerate(bands))
    out = counts.selectExpr(f"stack({len(bands)}, {stack}) as ({label}, n)", "__all")
    pct = F.round(F.try_divide(F.col("n").cast("decimal(20,0)") * F.lit(Decimal(100)),
                               F.col("__all").cast("decimal(20,0)")), scale)
    return out.select(F.col(label), F.col("n").cast("bigint").alias("n"),
                      pct.cast(f"decimal(10,{scale})").alias("percent"))


def month_spine(spark: SparkSession) -> DataFrame:
    """Twelve rows: month number 1..12 and its English name."""
    return spark.range(1, 13).select(
        F.col("id").cast("int").alias("month_num"),
        F.date_format(F.make_date(F.lit(2000), F.col("id").cast("int"), F.lit(1)), "MMMM").alias("month_name"),
    )


def group_collated(df: DataFrame, key: str, aggs: Iterable[Column],
                   collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Group text keys that are equal ignoring case and accents; the group's
    label is its smallest member in code-point order."""
    folded = df.withColumn("__key", F.collate(F.col(key), collation))
    return folded.groupBy("__key").agg(F.min(F.col(key)).alias(key), *aggs).drop("__key")


def attach_group_total(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Every row plus the sum of ``value`` over its ``by`` group.

    Computed as an aggregate joined back on the key rather than a window:
    a window would put all rows of a hot key into one task, while the
    aggregate combines partially per task and the join lets adaptive
    execution split a skewed key.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias(out))
    return df.join(totals, on=[df[c].eqNullSafe(totals[c]) for c in by], how="inner").drop(
        *[totals[c] for c in by])
