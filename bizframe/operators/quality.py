"""Profiling and data-quality audits.

Constraints that a database checks on insert (primary keys, foreign keys,
column sizes) are expressed here as jobs that count or return the offending
rows, because Parquet tables do not enforce them.  Every audit is one pass:
counts are conditional aggregates, key checks are an aggregate or an anti
join, so nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_null) for each column, zeros included, in one aggregate."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{_quote(c)}', c{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, n_null)")


def _quote(name: str) -> str:
    return name.replace("\\", "\\\\").replace("'", "\\'")


def duplicate_count(df: DataFrame) -> Column:
    """Rows beyond the first copy of each distinct row, nulls equal.

    Written over a struct of all columns: ``count(DISTINCT a, b)`` skips rows
    with a null in any column, a struct does not.
    """
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in df.columns]))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, one union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _as_text(field) -> Column:
    """A column's values as text that compares the way the values do: text
    casts of numbers, dates and times are exact, and adding 0.0 to a
    floating-point value folds -0.0 into 0.0 as numeric equality does."""
    c = F.col(f"`{field.name}`")
    if field.dataType.typeName() in ("double", "float"):
        c = c + F.lit(0.0)
    return c.cast("string")


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Row, null and exact distinct counts of every column of one table, plus
    a ``'*'`` row whose n_distinct counts distinct whole rows (nulls equal).

    Every row is turned into (column, value) pairs that are counted per
    distinct value, and whole rows are grouped by their columns.  The counts
    combine partially in each task, so a value held by a third of the rows
    costs one pair per task, not one per row.  An empty table has its rows too.
    """
    fields = df.schema.fields
    pairs = [F.struct(F.lit(i).alias("i"), _as_text(f).alias("v")) for i, f in enumerate(fields)]
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.i", "p.v")
    per_value = exploded.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    counted = per_value.groupBy("i").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.count("v").alias("n_distinct"))
    rows = df.groupBy(*(f"`{f.name}`" for f in fields)).agg(F.count(F.lit(1)).alias("__n")).agg(
        F.lit(-1).alias("i"), F.sum("__n").alias("n_rows"), F.lit(0).cast("bigint").alias("n_null"),
        F.count(F.lit(1)).alias("n_distinct"))
    names = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(n).alias("column_name"))
                      for i, n in enumerate(["*", *(f.name for f in fields)], -1)))
    columns = df.sparkSession.range(1).select(F.inline(names))
    per_col = columns.join(counted.unionByName(rows), "i", "left").fillna(0, ["n_rows", "n_null", "n_distinct"])
    column_name = F.col("column_name")
    return per_col.select(F.lit(name).alias("table_name"), column_name.alias("column_name"),
                          F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
                          F.col("n_distinct").cast("bigint"))


def audit_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is null or shared with another row: one row per
    offending key value with the number of rows carrying it."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return grouped.where(null_key | (F.col("rows") > 1))


def audit_foreign_key(child: DataFrame, parent: DataFrame, child_col: str,
                      parent_col: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    parent_keys = parent.select(F.col(parent_col).alias("__pk")).where(F.col("__pk").isNotNull())
    return (child.where(F.col(child_col).isNotNull())
            .join(parent_keys, F.col(child_col) == F.col("__pk"), "left_anti"))


def too_long(c: str, size: int) -> Column:
    """Text longer than ``size`` characters; null is never a violation."""
    return F.coalesce(F.char_length(F.col(c)) > F.lit(size), F.lit(False))


def any_of(conds: Sequence[Column]) -> Column:
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conds)


def audit_domains(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count violating rows per declared rule in one pass.

    ``rules`` holds ``(column_name, rule, condition)`` where the condition
    is true on a violating row.  Returns (column_name, rule, bad_rows) for
    rules with at least one violation.
    """
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    stack = ", ".join(f"'{_quote(c)}', '{_quote(r)}', r{i}" for i, (c, r, _) in enumerate(rules))
    out = counts.selectExpr(f"stack({len(rules)}, {stack}) as (column_name, rule, bad_rows)")
    return out.where(F.col("bad_rows") > 0).select("column_name", "rule", F.col("bad_rows").cast("bigint"))
