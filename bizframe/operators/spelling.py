"""Labels joined by edit distance, through an index of labels with letters left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels within two edits still share a variant of so many first letters with up to two left out.
PREFIX = 12


def _one_left_out(text: Column) -> Column:
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def variants(label: Column) -> Column:
    """The label's first letters, also with any one or two of them left out."""
    start = F.substring(label, F.lit(1), F.lit(PREFIX))
    one = _one_left_out(start)
    return F.array_distinct(F.concat(F.array(start), one, F.flatten(F.transform(one, _one_left_out))))


def repairs(labels: DataFrame, by: list[str]) -> DataFrame:
    """For each label, the more frequent label of the same ``by`` that it most likely misspells.

    ``labels`` has ``label`` (distinct within ``by``) and ``label_rows``.  Candidates
    have more rows and are at most one edit away from labels of up to four letters,
    two from longer ones.  The fewest edits win, then the most rows, then the
    first by code point.  Labels without a candidate give no row.
    """
    index = labels.select(*by, "label", "label_rows", F.explode(variants(F.col("label"))).alias("variant"))
    others = index.select(*by, "variant", F.col("label").alias("suggestion"), F.col("label_rows").alias("suggestion_rows"))
    allowed = F.when(F.length("label") <= 4, 1).otherwise(2)
    close = (index.join(others, [*by, "variant"]).where("suggestion_rows > label_rows")
             .withColumn("edits", F.levenshtein("label", "suggestion")).where(F.col("edits") <= allowed))
    best = F.min(F.struct("edits", (-F.col("suggestion_rows")).alias("fewer"), "suggestion"))
    return close.groupBy(*by, "label", "label_rows").agg(best.alias("best")).select(
        *by, "label", "label_rows", "best.suggestion", (-F.col("best.fewer")).alias("suggestion_rows"), "best.edits")
