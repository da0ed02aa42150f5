"""Structured Streaming versions of the analyses.

Each job reads a landing folder of Parquet files as a stream, applies the
same row-level cleaning as its batch analysis, keeps the aggregate state in
Spark's checkpointed state store and writes every micro-batch to a
*changelog* sink: ``<sink>/batch_id=<n>`` holds the keys that batch
changed, written with overwrite so that replaying a batch after a failure
rewrites the same folder instead of appending twice.  ``read_latest`` turns
the changelog into the current table by keeping, per key, the row of the
highest batch.

Progress lives in the checkpoint folder: stopping a job and starting it
again with the same checkpoint resumes after the last committed batch, so
no row is lost or counted twice.  State that must be kept for the whole
stream (global de-duplication, per-song totals) grows with the number of
distinct keys; on large clusters run these jobs with the RocksDB state
store provider so state lives on local disk rather than executor heap.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizframe.operators.keys import smallest_row_per_key
from bizframe.plans import charts, logistics, orders, supply_chain


def read_landing(spark: SparkSession, landing_dir: str, schema, max_files_per_batch: int | None = None) -> DataFrame:
    """A landing folder of Parquet files as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing_dir)


def changelog_sink(sink_dir: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer storing each micro-batch under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
    return write


def read_latest(spark: SparkSession, sink_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a changelog sink: per key, the row of the
    highest batch id (an aggregate that combines partially per task)."""
    log = spark.read.parquet(sink_dir)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col("__v")[c].alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with the default trigger to consume
    everything available and stop; re-raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Default trigger: consume everything available now, then stop.  Pass for
# example ``{"processingTime": "1 minute"}`` to keep a job running.
RUN_TO_END = {"availableNow": True}


def _start(df: DataFrame, checkpoint_dir: str, sink_dir: str, mode: str,
           trigger: dict | None = None) -> StreamingQuery:
    return (df.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(changelog_sink(sink_dir))
            .trigger(**(trigger or RUN_TO_END))
            .start())


# ---------------------------------------------------------------- order export


MONTHLY_KEYS = ["Order_Month"]


def monthly_sales_stream(stream: DataFrame, checkpoint_dir: str, sink_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Strict monthly sales over streamed export rows.  Each row is cleaned
    on its own; the state is one running sum per month, so rows dated long
    before others still land in their own month."""
    clean = orders.clean_strict(stream)
    agg = clean.groupBy(F.date_format("Order_Date", "yyyy-MM").alias("Order_Month")).agg(
        F.sum("Amount").alias("Amount"))
    return _start(agg, checkpoint_dir, sink_dir, "update", trigger)


def monthly_sales_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_latest(spark, sink_dir, MONTHLY_KEYS).select(
        "Order_Month", F.col("Amount").cast("decimal(28,2)")).orderBy("Order_Month")


# ---------------------------------------------------------------- charts


def song_popularity_stream(stream: DataFrame, checkpoint_dir: str, sink_dir: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Per-song chart rows and mean popularity over streamed chart rows."""
    kept = charts.clean(stream)
    agg = kept.groupBy("spotify_id").agg(F.count(F.lit(1)).alias("chart_rows"),
                                         F.avg("song_popularity").alias("song_popularity"))
    return _start(agg, checkpoint_dir, sink_dir, "update", trigger)


def song_popularity_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_latest(spark, sink_dir, ["spotify_id"]).select(
        "spotify_id", F.col("chart_rows").cast("bigint"), F.col("song_popularity").cast("double"))


WEEKLY_SUMS = ("week_start date, spotify_id string, chart_rows bigint, popularity_sum double, popularity_rows bigint, "
               "newest date, batch_id int, kind string")


def _weekly_log(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(WEEKLY_SUMS).option("basePath", sink_dir).parquet(sink_dir)


def weekly_song_rows_stream(stream: DataFrame, checkpoint_dir: str, sink_dir: str,
                            lateness_days: int = 60, trigger: dict | None = None) -> StreamingQuery:
    """Weekly rows and mean popularity per song over event-time weeks from Monday to Sunday.

    The watermark trails the newest snapshot date of earlier batches by
    ``lateness_days``.  A batch adds its rows to the open weeks, closes the weeks
    that ended before the watermark, and stores rows of weeks closed before as
    corrections, so a row counts however late it comes.  Spark's own windowed
    aggregation would drop such rows.

    Each batch stores its open weeks, the weeks it closed and its corrections as
    sums under ``<sink>/batch_id=<n>/kind=<kind>``.  Only open weeks are read by
    the next batch; a batch that is repeated after a failure starts from the same
    ones and writes the same folder again.
    """
    day = F.to_date("snapshot_date_fromAPI")
    rows = charts.clean(stream).where("snapshot_date_fromAPI IS NOT NULL").select(
        F.trunc(day, "week").alias("week_start"), "spotify_id", "song_popularity", day.alias("day"))

    def add(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy("week_start", "spotify_id").agg(
            F.count("*").alias("chart_rows"), F.coalesce(F.sum(F.col("song_popularity").cast("double")), F.lit(0.0)).alias("popularity_sum"),
            F.count("song_popularity").alias("popularity_rows"), F.max("day").alias("newest"))
        sums, watermark = arrived.withColumn("is_new", F.lit(True)), F.lit(None).cast("date")
        if batch_id:
            log = _weekly_log(batch.sparkSession, sink_dir).where(F.col("batch_id") == batch_id - 1)
            newest = log.agg(F.max("newest")).first()[0]
            watermark = F.date_sub(F.lit(newest).cast("date"), lateness_days)
            sums = sums.unionByName(log.where("kind = 'open'").drop("batch_id", "kind").withColumn("is_new", F.lit(False)))
        over = F.coalesce(F.date_add("week_start", 7) <= watermark, F.lit(False))
        kind = F.when(~over, "open").when(F.col("is_new"), "correction").otherwise("closed")
        (sums.groupBy("week_start", "spotify_id", kind.alias("kind"))
         .agg(*(F.sum(c).alias(c) for c in ("chart_rows", "popularity_sum", "popularity_rows")), F.max("newest").alias("newest"))
         .write.mode("overwrite").partitionBy("kind").parquet(f"{sink_dir}/batch_id={batch_id}"))

    return (rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add)
            .trigger(**(trigger or RUN_TO_END)).start())


def weekly_song_rows_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Closed weeks with their corrections, and the open weeks as they stand."""
    log = _weekly_log(spark, sink_dir)
    latest = log.agg(F.max("batch_id")).first()[0]
    sums = log.where((F.col("kind") != "open") | (F.col("batch_id") == latest)).groupBy("week_start", "spotify_id").agg(
        F.sum("chart_rows").alias("chart_rows"), F.try_divide(F.sum("popularity_sum"), F.sum("popularity_rows")).alias("song_popularity"))
    return sums.withColumn("week_start", F.col("week_start").cast("timestamp_ntz"))


# ---------------------------------------------------------------- delivery network


WAREHOUSE_KEYS = ["country", "warehouse_name"]


def warehouse_kpis_stream(stream: DataFrame, network: logistics.Network, checkpoint_dir: str,
                          sink_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Warehouse KPIs over streamed shipment records against static routes,
    vehicles, warehouses and drivers.

    Cleaned rows are de-duplicated across the whole stream (state keyed by
    the cleaned row), so a repeat arriving in a later batch changes
    nothing.  The aggregates kept in state are additive (counts and sums);
    ratios are formed when the result is read.

    Routes, vehicles and drivers grow with the network, and every micro-batch joins
    them anew, so they are merged rather than sent through the driver each time.
    """
    clean = logistics.clean_shipment_rows(stream).dropDuplicates()
    growing = {name: getattr(network, name).hint("merge") for name in ("routes", "vehicles", "drivers")}
    detail = logistics.shipment_detail_from(clean, replace(network, **growing))
    agg = detail.groupBy(*WAREHOUSE_KEYS).agg(*logistics.kpi_aggregates())
    return _start(agg, checkpoint_dir, sink_dir, "update", trigger)


def warehouse_kpis_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    latest = read_latest(spark, sink_dir, WAREHOUSE_KEYS)
    return logistics.kpi_projection(latest)


# ---------------------------------------------------------------- supply chain


def order_items_stream(stream: DataFrame, checkpoint_dir: str, table_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append order-item rows to an append-only Parquet table.

    Item rows are de-duplicated across the whole stream, so exact repeats in
    different batches are written once; the file sink's commit log makes a
    restarted query write each batch exactly once.
    """
    items = supply_chain.item_rows(supply_chain.stage(stream)).dropDuplicates()
    return (items.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint_dir)
            .option("path", table_dir)
            .trigger(**(trigger or RUN_TO_END))
            .start())


def order_items_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current item table: one row per item id (differing rows of one id
    resolved as the batch table does)."""
    rows = spark.read.parquet(table_dir)
    order = [F.col("order_id").isNull(), F.col("order_id")]
    return smallest_row_per_key(rows, ["order_item_id"], order, supply_chain.ITEM_COLUMNS)
