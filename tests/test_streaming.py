"""Streaming jobs give the batch result whatever the batch boundaries, and
resume after a stop without losing or repeating rows."""

from __future__ import annotations

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from bizframe.plans import charts, logistics, orders, supply_chain
from bizframe.streaming import jobs
from comparing import rows_of


def land(spark, data_dir, table, folder, files=3):
    """Write a table into ``folder`` as ``files`` chunks in its row order,
    one write per chunk so the chunks arrive oldest first; returns the
    table (the stream reads ``folder/*``)."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    indexed = df.select("*", F.col("_metadata.row_index").alias("_row"))
    size = -(-df.count() // files)
    for k in range(files):
        chunk = indexed.where((F.col("_row") >= k * size) & (F.col("_row") < (k + 1) * size)).drop("_row")
        chunk.coalesce(1).write.parquet(f"{folder}/chunk-{k}")
    return df


def run(spark, start, landing, schema, run_dir):
    stream = jobs.read_landing(spark, f"{landing}/*", schema, max_files_per_batch=1)
    jobs.run_to_end(start(stream, f"{run_dir}/checkpoint", f"{run_dir}/sink"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_monthly_sales_stream_equals_batch(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    df = land(spark, data_dir, "order_extract", f"{scratch}/landing")
    run(spark, jobs.monthly_sales_stream, f"{scratch}/landing", df.schema, scratch)
    assert rows_of(jobs.monthly_sales_result(spark, f"{scratch}/sink")) == rows_of(
        orders.monthly_sales_job(spark, data_dir))


def test_song_popularity_stream_equals_batch(spark, odd_dir, scratch):
    df = land(spark, odd_dir, "chart_entries", f"{scratch}/landing")
    run(spark, jobs.song_popularity_stream, f"{scratch}/landing", df.schema, scratch)
    clean = charts.cleaned(spark, odd_dir)
    expected = clean.groupBy("spotify_id").agg(F.count(F.lit(1)).cast("bigint"),
                                               F.avg("song_popularity").cast("double"))
    assert rows_of(jobs.song_popularity_result(spark, f"{scratch}/sink")) == rows_of(expected)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_weekly_stream_counts_late_rows_in_their_week(spark, sf_tiny, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        check_weekly_stream(spark, sf_tiny, scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def check_weekly_stream(spark, sf_tiny, scratch):
    df = land(spark, sf_tiny, "chart_entries", f"{scratch}/landing", files=4)
    run(spark, jobs.weekly_song_rows_stream, f"{scratch}/landing", df.schema, scratch)
    clean = charts.cleaned(spark, sf_tiny)
    week = F.date_trunc("week", F.col("snapshot_date_fromAPI")).cast("timestamp_ntz")
    weekly = (clean.where(F.col("snapshot_date_fromAPI").isNotNull())
              .groupBy(week.alias("week_start"), "spotify_id")
              .agg(F.count(F.lit(1)).cast("bigint"), F.avg("song_popularity").cast("double")))
    assert rows_of(jobs.weekly_song_rows_result(spark, f"{scratch}/sink")) == rows_of(weekly)


@pytest.mark.parametrize("latest_first", [False, True])
def test_weekly_stream_corrects_closed_weeks(spark, odd_dir, scratch, latest_first):
    """Rows up to years late, in two orders of arrival, with a restart before every chunk."""
    df = spark.read.parquet(f"{odd_dir}/chart_entries.parquet")
    day = F.coalesce(F.unix_date(F.try_to_date("snapshot_date", "yyyy-MM-dd")), F.lit(0))
    order = F.ntile(3).over(Window.orderBy(-day if latest_first else F.xxhash64("spotify_id", "snapshot_date")))
    chunks = df.withColumn("chunk", order)
    for k in (1, 2, 3):
        chunks.where(F.col("chunk") == k).drop("chunk").coalesce(1).write.parquet(f"{scratch}/landing/chunk-{k}")
        run(spark, jobs.weekly_song_rows_stream, f"{scratch}/landing", df.schema, scratch)
    clean = charts.clean(df).where("snapshot_date_fromAPI IS NOT NULL")
    weekly = clean.groupBy(F.date_trunc("week", "snapshot_date_fromAPI").cast("timestamp_ntz"), "spotify_id").agg(
        F.count("*"), F.avg("song_popularity"))
    assert rows_of(jobs.weekly_song_rows_result(spark, f"{scratch}/sink")) == rows_of(weekly)
    kinds = {r.kind for r in spark.read.parquet(f"{scratch}/sink").select("kind").distinct().collect()}
    assert kinds == {"open", "closed", "correction"} if not latest_first else {"open", "correction"} <= kinds


def test_warehouse_kpis_stream_dedups_across_batches(spark, odd_dir, scratch):
    df = land(spark, odd_dir, "shipments", f"{scratch}/landing", files=4)
    net = logistics.load_network(spark, odd_dir)
    run(spark, lambda s, c, k: jobs.warehouse_kpis_stream(s, net, c, k), f"{scratch}/landing", df.schema, scratch)
    assert rows_of(jobs.warehouse_kpis_result(spark, f"{scratch}/sink")) == rows_of(logistics.warehouse_kpis(net))


def test_warehouse_kpis_stream_broadcasts_warehouses_only(spark, odd_dir, scratch, monkeypatch):
    net = logistics.load_network(spark, odd_dir)
    monkeypatch.setattr(jobs, "_start", lambda df, *args: df)
    plan = jobs.warehouse_kpis_stream(net.shipments, net, scratch, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 3 and plan.count("BroadcastHashJoin") == 1


def test_order_items_stream_resumes_without_repeats(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/supply_raw.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    # both halves share every exact repeat of the first half
    first.repartition(2).write.parquet(f"{scratch}/landing/part-1")
    run(spark, jobs.order_items_stream, f"{scratch}/landing", raw.schema, scratch)
    second.unionByName(first).repartition(2).write.parquet(f"{scratch}/landing/part-2")
    run(spark, jobs.order_items_stream, f"{scratch}/landing", raw.schema, scratch)
    got = jobs.order_items_result(spark, f"{scratch}/sink")
    assert rows_of(got) == rows_of(supply_chain.order_items_job(spark, odd_dir))
    stored = spark.read.parquet(f"{scratch}/sink")
    assert stored.count() == stored.distinct().count()


def test_monthly_sales_stream_restart_neither_loses_nor_repeats(spark, sf_tiny, scratch):
    df = spark.read.parquet(f"{sf_tiny}/order_extract.parquet")
    indexed = df.select("*", F.col("_metadata.row_index").alias("_row"))
    half = df.count() // 2
    indexed.where(F.col("_row") < half).drop("_row").coalesce(1).write.parquet(f"{scratch}/landing/chunk-0")
    run(spark, jobs.monthly_sales_stream, f"{scratch}/landing", df.schema, scratch)
    partial = rows_of(jobs.monthly_sales_result(spark, f"{scratch}/sink"))
    # a rerun with nothing new changes nothing
    run(spark, jobs.monthly_sales_stream, f"{scratch}/landing", df.schema, scratch)
    assert rows_of(jobs.monthly_sales_result(spark, f"{scratch}/sink")) == partial
    indexed.where(F.col("_row") >= half).drop("_row").coalesce(1).write.parquet(f"{scratch}/landing/chunk-1")
    run(spark, jobs.monthly_sales_stream, f"{scratch}/landing", df.schema, scratch)
    assert rows_of(jobs.monthly_sales_result(spark, f"{scratch}/sink")) == rows_of(orders.monthly_sales_job(spark, sf_tiny))
