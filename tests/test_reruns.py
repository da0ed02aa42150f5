"""Jobs that store results: reruns, changed input, odd text and pruned scans."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from bizframe.functions.expressions import distance_to_km
from bizframe.operators.quality import table_profile
from bizframe.plans import charts, orders, supply_chain


def test_monthly_replay_sees_changed_input(spark, sf_tiny, scratch):
    raw = supply_chain.read_extract(spark, sf_tiny)
    path = f"{scratch}/supply_raw.parquet"

    def prices(df):
        df.write.mode("overwrite").parquet(path)
        first = supply_chain.monthly_upserts_job(spark, scratch)
        again = supply_chain.monthly_upserts_job(spark, scratch)
        assert first.inputFiles() == again.inputFiles()  # nothing is computed twice
        return {r.product_card_id: r.product_price for r in first.collect()}

    before = prices(raw)
    after = prices(raw.withColumn("product_price", (F.col("product_price") * 2).cast("decimal(18,4)")))
    assert after == {k: v and 2 * v for k, v in before.items()} and any(before.values())


def test_results_of_an_earlier_run_stay_readable(spark, sf_tiny):
    first, second = (charts.clean_job(spark, sf_tiny) for _ in range(2))
    assert first.count() == second.count() > 0


def test_long_distances_are_kept(spark):
    texts = ["20000000000 km", "120 miles", "1,200 km", "far", None, "9" * 40 + " km"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string").select(distance_to_km("d")).collect()]
    assert got == [Decimal(20000000000), Decimal("193.08"), Decimal(1), Decimal(0), None, None]


def test_text_round_trip_keeps_breaks_ids_and_empty_tables(spark, scratch):
    schema = "Order_Id string, Customer_Name string, Order_Date timestamp_ntz, Product_Category string, Amount decimal(18,2)"
    # Names and ids are made up for the test.
    clean = spark.createDataFrame([("007", "Line\nBreak", None, "1.50", Decimal("2.50")), (" 12", 'Quote " mark', None, "Nan", None)], schema)
    rows = sorted(map(tuple, orders.csv_round_trip(clean, f"{scratch}/a").collect()))
    assert rows == [(" 12", 'Quote " mark', None, None, None), ("007", "Line\nBreak", None, "1.50", 2.5)]
    assert orders.csv_round_trip(clean.limit(0), f"{scratch}/b").collect() == []
    raw = spark.createDataFrame([("ORD-1", "a\nb", "2024-01-02", "Toys", "3.00"), ("ORD-2", None, "2024-01-02", "Toys", "3.00")],
                                "order_id string, customer_name string, order_date string, product_category string, amount string")
    for report, main in ((orders.report_strict, "cleaned_orders"), (orders.report_lenient, "processed_orders")):
        assert {r.file_name: r.row_count for r in report(raw, f"{scratch}/{main}").collect()}[main] == 1
        assert {r.row_count for r in report(raw.limit(0), f"{scratch}/{main}-none").collect()} == {0}


def test_on_time_count_reads_only_its_columns(spark, sf_tiny, capsys):
    supply_chain.on_time_counts_job(spark, sf_tiny).explain("formatted")
    read = next(line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema"))
    names = {field.split(":")[0] for field in read.partition("struct<")[2].rstrip(">").split(",")}
    assert names == {"order_id", "order_item_id", "days_for_shipping_real", "days_for_shipment_scheduled"}


def test_profile_of_empty_and_microsecond_tables(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert {tuple(r) for r in table_profile("t", empty).collect()} == {("t", c, 0, 0, 0) for c in ("a", "b", "*")}
    times = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ'2024-01-01 00:00:00.000001'), (TIMESTAMP_NTZ'2024-01-01 00:00:00.000002') AS t(at)")
    assert {tuple(r) for r in table_profile("t", times).collect()} == {("t", "at", 2, 0, 2), ("t", "*", 2, 0, 2)}
