"""Mix sources to target weights by choosing how often each document is taken.

Every source gets a target number of words, so each of its documents should be
taken target / size times on average.  The whole part is certain; the
fractional part is decided by pivotal rounding: two documents exchange word
mass at random until one of them is taken or left for good, which keeps both
the expected copies of each document and the words of the pair.  The other one
goes on to the next pair.

Pairing runs in many groups of documents at once.  Each group leaves at most
one undecided document, and these meet in the next level of a reduction tree
until one per source is left, so a source's words end within one document of
its target.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizframe.llm.batches import runs_of
from bizframe.llm.words import mix
from bizframe.operators.analytics import materialize
from bizframe.sources.io import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP_ROWS = 20_000
# Fractions closer to 0 or 1 than this are rounding errors of the arithmetic.
TINY = 1e-9


def word_count(text_col: str = "text"):
    """Words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Share all words among the sources: source, source_no, n_docs, source_size, target.

    ``weights`` repeat over the sources in code-point order, null last.  No
    target exceeds ``most_copies`` times its source's size; the excess goes to
    the others by weight.  That is one level ``water`` of words per weight with
    target = least(cap, weight * water), found by adding up the sources in the
    order in which a rising level reaches their caps.  The windows run over
    one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sources = (sources.withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.get(cycle, F.col("source_no") % len(weights)))
               .withColumn("cap", F.col("source_size") * most_copies))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    return (sources.withColumn("level", level)
            .withColumn("water", F.first(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")),
                                         ignorenulls=True).over(everything))
            .select("source", "source_no", "n_docs", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("weight") * F.col("water")).alias("target")))


def settle(sizes: np.ndarray, fractions: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int | None, float]:
    """Round the fractions of one group in pairs, keeping sum(size * fraction).

    Returns 0 or 1 for each row, and the row that is still open (or None) with
    its fraction.
    """
    taken = (fractions > 0.5).astype(np.int32)
    held, p = None, 0.0
    for i in np.flatnonzero((fractions > TINY) & (fractions < 1 - TINY)).tolist():
        q = fractions[i]
        if held is None:
            held, p = i, q
            continue
        rise = min(sizes[held] * (1 - p), sizes[i] * q)
        fall = min(sizes[held] * p, sizes[i] * (1 - q))
        moved = rise if draws[i] * (rise + fall) < fall else -fall
        pair = (held, p + moved / sizes[held]), (i, q - moved / sizes[i])
        held = None
        for row, x in pair:
            if TINY < x < 1 - TINY:
                held, p = row, x
            else:
                taken[row] = x > 0.5
    return taken, held, p


def _pivot(rows: DataFrame, level: int, seed: int) -> DataFrame:
    """Decide all but at most one document of each (source_no, bucket).

    Adds ``extra`` (1 for a further copy, else 0), null for a document still
    open, whose ``fraction`` is what it has now.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, ("source_no", "bucket")):
            draws = mix(table["draw"].to_numpy().view(np.uint64) ^ np.uint64(seed * 1009 + level)) / 2.0 ** 64
            fractions = table["fraction"].to_numpy().copy()
            extra, held, p = settle(table["size"].to_numpy(), fractions, draws)
            if held is not None:
                fractions[held] = p
            still_open = np.arange(len(extra)) == (-1 if held is None else held)
            table = table.set_column(table.column_names.index("fraction"), "fraction", pa.array(fractions))
            yield from table.append_column("extra", pa.array(extra, mask=still_open)).to_batches()

    return (rows.repartition("source_no", "bucket").sortWithinPartitions("source_no", "bucket", "draw", "size")
            .mapInArrow(run, T.StructType([*rows.schema, T.StructField("extra", T.IntegerType())])))


def copies(sized: DataFrame, targets: DataFrame, id_col: str = "doc_id", most_copies: int = MOST_COPIES,
           seed: int = 17) -> DataFrame:
    """Choose ``copies`` for each row of ``sized`` (id, source, size), given ``source_targets``.

    Further columns pass through.  The choice depends on ids, sizes and ``seed`` alone, not on partitions, so
    reruns agree.  A row without words gets no copy.
    """
    rate = F.least(F.try_divide("target", "source_size"), F.lit(float(most_copies)))
    whole = F.floor(rate + TINY).cast("int")
    rows = (sized.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
            .drop("named")
            .withColumn("whole", F.when(F.col("size") > 0, whole).otherwise(0))
            .withColumn("fraction", F.when(F.col("size") > 0, F.greatest(rate - whole, F.lit(0.0))).otherwise(0.0))
            .withColumn("draw", F.xxhash64(id_col))
            .withColumn("bucket", F.pmod(F.xxhash64("draw"), F.ceil(F.col("n_docs") / GROUP_ROWS))))
    groups = -(-(targets.agg(F.max("n_docs")).first()[0] or 0) // GROUP_ROWS)
    done, level = [], 0
    while True:
        paired = materialize(_pivot(rows, level, seed), "mix-level")
        done.append(paired.where("extra IS NOT NULL"))
        rows = paired.where("extra IS NULL").drop("extra")
        if groups <= 1:
            break
        groups, level = -(-groups // GROUP_ROWS), level + 1
        rows = rows.withColumn("bucket", F.floor(F.col("bucket") / GROUP_ROWS))
    chance = F.pmod(F.xxhash64("draw", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    out = rows.withColumn("extra", (chance < F.col("fraction")).cast("int"))
    for part in done:
        out = out.unionByName(part)
    return out.withColumn("copies", F.col("whole") + F.col("extra"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """Copies of each document so that the sources' words meet their targets.

    Returns one row per row of ``docs`` (repeated rows and null ids included):
    id, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken``
    words.  A null source is a source of its own.  No rows give no rows.
    """
    sized = materialize(docs.select(F.col(id_col), F.col(source_col).alias("source"), word_count(text_col).alias("size")),
                        "sizes")
    targets = materialize(source_targets(sized, weights, most_copies), "targets")
    return (copies(sized, targets, id_col, most_copies, seed)
            .select(id_col, "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def resample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, or not at all.

    Rows equal in id, text and source are taken alike, as often as the one of
    them that is taken most.  Further columns may have any name, and no rows
    give no rows.
    """
    digest = F.xxhash64(text_col, source_col).alias("digest")
    sized = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    word_count(text_col).alias("size"), digest), "sizes")
    targets = materialize(source_targets(sized, weights, most_copies), "targets")
    taken = (copies(sized, targets, "id", most_copies, seed).groupBy(F.col("id").alias("taken_id"), F.col("digest").alias("taken_digest"))
             .agg(F.max("copies").alias("copies")).where("copies > 0"))
    # Whole rows travel as one column, so that their names can't clash with those of the join.
    rows = docs.select(F.col(id_col).alias("id"), digest, F.struct("*").alias("doc"))
    return (rows.join(taken, F.col("id").eqNullSafe(F.col("taken_id")) & (F.col("digest") == F.col("taken_digest")))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that a 5:2:1 mix of their sources takes of each."""
    return (mix_sources(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))
