"""Order-export cleaning policies and summaries."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from bizframe.plans import orders

HEADER = ["Order Id", "Customer Name", "Order Date", "Product Category", "Amount"]

# Made-up export rows covering padding, a repeat, missing and unreadable values.
ROWS = [
    ("ord 1", " ann lee MD ", "2024-01-05", "toys", "500"),
    ("ord 1", " ann lee MD ", "2024-01-05", "toys", "500"),
    ("ord 2", None, "2024-01-09", "toys", "10"),
    ("ord 3", "bo o'neil", "bad", "toys", "10"),
    ("ord 4", "bo o'neil", "2024-02-01", "toys", "1,200"),
    ("ord 5", "bo o'neil", "2024-02-02", None, "2000"),
    ("ord 6", "bo o'neil", "2024-02-03", "home appliance", "2000.01"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"`{h}` string" for h in HEADER))


def test_strict_cleaning(raw):
    got = sorted(tuple(r) for r in orders.clean_strict(raw).collect())
    assert got == [
        ("Ord_1", "Ann_Lee_Md", dt.datetime(2024, 1, 5), "Toys", D("500.00")),
        ("Ord_1", "Ann_Lee_Md", dt.datetime(2024, 1, 5), "Toys", D("500.00")),
        ("Ord_6", "Bo_O'Neil", dt.datetime(2024, 2, 3), "Home Appliance", D("2000.01")),
    ]


def test_strict_summaries_agree(raw):
    clean = orders.clean_strict(raw)
    cats = [(r.Product_Category, r.Amount) for r in orders.category_spend(clean).collect()]
    assert cats == [("Home Appliance", D("2000.01")), ("Toys", D("1000.00"))]
    months = orders.monthly_sales(clean).collect()
    assert sum(r.Amount for r in months) == sum(a for _, a in cats)
    tiers = [(r.tier, r.n) for r in orders.spend_tiers(clean).collect()]
    assert tiers == [("High", 1), ("Mid", 0), ("Low", 2)]
    per_customer = [(r.tier, r.n) for r in orders.spend_tiers_per_customer(clean).collect()]
    assert per_customer == [("High", 1), ("Mid", 1), ("Low", 0)]


def test_lenient_cleaning(raw):
    got = sorted(tuple(r) for r in orders.clean_lenient(raw).collect())
    assert got == [
        ("ord 1", "_Ann_Lee_Md_", dt.datetime(2024, 1, 5), "Toys", D("500.00")),
        ("ord 5", "Bo_O'Neil", dt.datetime(2024, 2, 2), None, D("2000.00")),
        ("ord 6", "Bo_O'Neil", dt.datetime(2024, 2, 3), "Home Appliance", D("2000.01")),
    ]
    months = [(r.Order_Month, r.Amount) for r in orders.monthly_sales(orders.clean_lenient(raw)).collect()]
    assert months == [("2024-01", D("500.00")), ("2024-02", D("4000.01"))]
    written = orders.clean_lenient_as_written(raw).collect()
    assert len(written) == 4 and {r.Customer_Name for r in written} >= {"Nan"}


def test_customer_totals_and_largest(raw):
    clean = orders.clean_lenient(raw)
    totals = [(r.Customer_Name, r.Total_Spend) for r in orders.customer_totals(clean).collect()]
    assert totals[0] == ("Bo_O'Neil", D("4000.01")) and totals[-1] == ("_Ann_Lee_Md_", D("500.00"))
    assert [r.Amount for r in orders.largest(clean, 2).collect()] == [D("2000.01"), D("2000.00")]
    top = [(r.Customer_Name, r.Amount) for r in orders.top_customers(clean, 1).collect()]
    assert top == [("Bo_O'Neil", D("4000.01"))]


def test_csv_round_trip_keeps_padding_and_reads_tokens_as_null(raw, scratch):
    clean = orders.clean_lenient_as_written(raw)
    back = orders.csv_round_trip(clean, f"{scratch}/rt")
    got = sorted((tuple(r) for r in back.collect()), key=lambda t: t[0])
    assert ("ord 1", "_Ann_Lee_Md_", dt.datetime(2024, 1, 5), "Toys", 500.0) in got
    assert ("ord 2", None, dt.datetime(2024, 1, 9), "Toys", 10.0) in got
    text = "".join(open(os.path.join(f"{scratch}/rt", f)).read() for f in sorted(os.listdir(f"{scratch}/rt"))
                   if f.endswith(".csv"))
    assert text.startswith("Order_Id,Customer_Name,Order_Date,Product_Category,Amount")
    assert "_Ann_Lee_Md_" in text and "2024-01-05 00:00:00" in text


def test_reports_write_outputs_and_replace_on_rerun(raw, scratch):
    first = {r.file_name: r.row_count for r in orders.report_strict(raw, f"{scratch}/strict").collect()}
    assert first == {"cleaned_orders": 3, "total_spending_per_category": 2, "monthly_sales_trend": 2,
                     "top_5_customers": 2}
    again = {r.file_name: r.row_count for r in orders.report_strict(raw, f"{scratch}/strict").collect()}
    assert again == first
    lenient = {r.file_name: r.row_count for r in orders.report_lenient(raw, f"{scratch}/lenient").collect()}
    assert lenient == {"processed_orders": 3, "Total_Spend": 3, "Monthly_Sales": 2}


def test_strict_monthly_matches_duckdb_statement(spark, data_root):
    from comparing import duckdb_rows, rows_of

    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        assert rows_of(orders.monthly_sales_job(spark, data_dir)) == duckdb_rows(
            data_dir, orders.MONTHLY_SALES_STRICT_SQL)


def test_category_and_month_totals_agree_on_generated_data(spark, sf_small):
    clean = orders.clean_strict_job(spark, sf_small)
    a = sum(r.Amount for r in orders.category_spend(clean).collect())
    b = sum(r.Amount for r in orders.monthly_sales(clean).collect())
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("clean_strict", orders.CLEAN_STRICT_SQL),
                                      ("category_spend", orders.CATEGORY_SPEND_SQL),
                                      ("top_customers", orders.TOP_CUSTOMERS_SQL),
                                      ("spend_tiers", orders.SPEND_TIERS_SQL),
                                      ("clean_lenient", orders.CLEAN_LENIENT_SQL),
                                      ("top_customers_lenient", orders.TOP_CUSTOMERS_LENIENT_SQL),
                                      ("monthly_sales_lenient", orders.MONTHLY_SALES_LENIENT_SQL)])
def test_order_reports_match_duckdb_statements(spark, data_root, folder, name, sql):
    from comparing import duckdb_rows, rows_of

    data_dir = f"{data_root}/{folder}"
    job = getattr(orders, f"{name}_job")
    assert rows_of(job(spark, data_dir)) == duckdb_rows(data_dir, sql)


def test_strict_report_summaries_equal_direct_results(spark, sf_tiny, scratch):
    raw = orders.read_order_extract(spark, sf_tiny)
    orders.report_strict(raw, f"{scratch}/r").collect()
    back = spark.read.option("header", True).csv(f"{scratch}/r/total_spending_per_category")
    direct = orders.category_spend(orders.clean_strict(raw))
    assert sorted((r[0], str(r[1])) for r in back.collect()) == sorted((r[0], str(r[1])) for r in direct.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_and_largest_match_duckdb(spark, data_root, folder):
    from comparing import duckdb_rows, rows_of

    data_dir = f"{data_root}/{folder}"
    totals_sql = f"""
    WITH r AS ({orders.CLEAN_LENIENT_SQL})
    SELECT r.*, CAST(sum(Amount) OVER (PARTITION BY Customer_Name) AS DECIMAL(28,2)) AS Total_Spend FROM r
    """
    assert rows_of(orders.customer_totals_job(spark, data_dir)) == duckdb_rows(data_dir, totals_sql)
    largest_sql = f"""
    SELECT * FROM ({orders.CLEAN_LENIENT_SQL})
    ORDER BY Amount DESC, Customer_Name ASC NULLS FIRST, Order_Id ASC NULLS FIRST, Order_Date ASC NULLS FIRST,
             Product_Category ASC NULLS FIRST LIMIT 10
    """
    got = [tuple(r) for r in orders.largest_job(spark, data_dir).collect()]
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_extract AS SELECT * FROM '{data_dir}/order_extract.parquet'")
    assert got == [tuple(r) for r in con.execute(largest_sql).fetchall()]
    tiers_sql = f"""
    WITH t AS (SELECT Customer_Name, sum(Amount) AS s FROM ({orders.CLEAN_STRICT_SQL}) GROUP BY 1),
    b AS (SELECT count(*) FILTER (WHERE s > 2000) AS hi, count(*) FILTER (WHERE s > 500 AND s <= 2000) AS mid,
                 count(*) FILTER (WHERE s <= 500) AS lo, count(*) AS n FROM t)
    SELECT 'High', hi FROM b UNION ALL SELECT 'Mid', mid FROM b UNION ALL SELECT 'Low', lo FROM b
    """
    got_tiers = {(r.tier, r.n) for r in orders.spend_tiers_per_customer_job(spark, data_dir).collect()}
    assert got_tiers == set(duckdb_rows(data_dir, tiers_sql))
