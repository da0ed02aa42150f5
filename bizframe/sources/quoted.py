"""Records of delimited text whose quoted fields may hold line breaks, found by many tasks.

A line break ends a record only where the quotes before it are balanced.  Spark
splits a file into blocks of whole lines, and a block alone can't tell whether
it begins inside a quoted field.  So the blocks are cut into runs of a fixed
number of lines, and the quotes of every run are counted first; their sum over the
earlier runs of the file tells how each one begins.  Lines of one record are then
put together, also across runs.  No task needs more than a run at once, however
large the file's blocks are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize

# Lines of a run: 2 to this power at most.
RUN_BITS = 14


def quoted_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """One row per record of the files under ``path``, without each file's header: column ``record``.

    A quote may stand only around a field or, doubled, inside a quoted one.
    ``encoding`` must write quotes and line breaks as ASCII does.  Empty lines
    between records are skipped.
    """
    text = F.decode(F.col("value").cast("binary"), encoding)
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"), text.alias("text"))
             .select("file", F.struct("block", F.shiftright("line", RUN_BITS).alias("part")).alias("run"), "line", "text",
                     (F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))).alias("quotes")))
    in_file = Window.partitionBy("file").orderBy("run")
    earlier_runs = in_file.rowsBetween(Window.unboundedPreceding, -1)
    runs = (lines.groupBy("file", "run").agg(F.sum("quotes").alias("quotes"))
            .select("file", "run", F.coalesce(F.sum("quotes").over(earlier_runs), F.lit(0)).alias("before"),
                    (F.row_number().over(in_file) == 1).alias("opens")))

    in_run = Window.partitionBy("file", "run").orderBy("line")
    so_far = in_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.col("before") + F.sum("quotes").over(so_far)
    lines = materialize(
        lines.join(runs, ["file", "run"]).withColumn("after", after)
        .withColumn("begins", (F.col("after") - F.col("quotes")) % 2 == 0).withColumn("ends", F.col("after") % 2 == 0)
        .select("file", "run", "line", "text", "begins", "ends",
                F.max(F.when(F.col("begins"), F.col("line"))).over(so_far).alias("first"),
                (F.col("opens") & (F.row_number().over(in_run) == 1)).alias("heads")), "lines")

    # A run that begins inside a record goes on with the last one begun before it.
    begun = (lines.groupBy("file", "run").agg(F.max_by("first", "line").alias("last"))
             .select("file", "run", F.last("last", ignorenulls=True).over(earlier_runs).alias("carried")))
    broken = (lines.where("NOT (begins AND ends)").join(begun, ["file", "run"])
              .groupBy("file", F.coalesce("first", "carried").alias("record_no"))
              .agg(F.array_sort(F.collect_list(F.struct("run", "line", "text"))).alias("parts"), F.max("heads").alias("heads"))
              .select(F.array_join("parts.text", "\n").alias("record"), "heads"))
    records = lines.where("begins AND ends").select(F.col("text").alias("record"), "heads").unionByName(broken)
    # What is left of a line break of two characters.
    whole = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    return records.where("NOT heads").select(whole.alias("record")).where("record <> ''")
