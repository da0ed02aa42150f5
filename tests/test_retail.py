"""Shop analyses: hand-worked results on the small shop, and agreement
with the DuckDB statements on the generated tables."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from bizframe.plans import retail
from comparing import duckdb_rows, rows_of
from shop_seed import seed_shop


@pytest.fixture(scope="module")
def shop(spark):
    return seed_shop(spark)


@pytest.fixture(scope="module")
def odd_shop(spark):
    return seed_shop(spark, odd=True)


def test_completed_product_value(shop):
    got = {(r.order_id, r.product_name): r.avg_product_value for r in retail.completed_product_value(shop).collect()}
    assert got == {(1, 'Laptop 14"'): D("2400.00"), (1, "Headphones"): D("190.00"),
                   (2, "Headphones"): D("1000.00"), (5, "Shoes"): D("120.00")}


def test_average_order_value(shop, odd_shop):
    assert retail.average_order_value(shop).first()[0] == D("1236.67")
    # the odd order 6 is ' completed ' with one priced line and one line whose
    # discount is null: 3710 + 0 (null skipped) over 4 orders.
    assert retail.average_order_value(odd_shop).first()[0] == D("927.50")


def test_category_share(shop, spark):
    got = {r.category: r.category_share_of_revenue for r in retail.category_share(shop).collect()}
    assert got == {"Electronics": D("92.86"), "Clothing": D("5.04"), "Home": D("2.10")}
    assert retail.category_share(shop, year=2030).count() == 0


def test_customer_order_count_includes_customers_without_orders(odd_shop):
    got = {r.customer_id: r.total_orders for r in retail.customer_order_count(odd_shop).collect()}
    assert got == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1}
    got = {r.customer_id: r.total_orders for r in retail.customer_order_count(
        seed_shop(odd_shop.items.sparkSession)).collect()}
    assert got == {1: 2, 2: 1, 3: 1, 4: 1}


def test_missing_email(odd_shop):
    assert sorted(r.customer_id for r in retail.missing_email(odd_shop).collect()) == [3, 5]


def test_high_value_orders_threshold_is_strict(shop):
    got = {r.order_id: (r.order_total, r.order_flag) for r in retail.high_value_orders(shop).collect()}
    assert got == {1: (D("2590.00"), "High Value Order"), 2: (D("1000.00"), "Normal Order"),
                   3: (D("75.00"), "Normal Order"), 4: (D("81.00"), "Normal Order"),
                   5: (D("120.00"), "Normal Order")}


def test_monthly_revenue_has_twelve_months(shop, spark):
    got = [(r.month_name, r.total_revenue) for r in retail.monthly_revenue(shop, spark).collect()]
    assert len(got) == 12 and got[0] == ("January", D("2590"))
    assert got[1] == ("February", D("1156")) and got[2] == ("March", D("120"))
    assert all(v == 0 for _, v in got[3:]) and got[11][0] == "December"
    written = [(r.month_name, r.total_revenue) for r in retail.monthly_revenue_as_written(shop, spark).collect()]
    assert written == [("January", D("2590")), ("February", D("1156")), ("March", D("120"))]


def test_product_rank(shop):
    got = {(r.category, r.product_name): (r.total_revenue, r.revenue_rank) for r in retail.product_rank(shop).collect()}
    assert got == {("Electronics", 'Laptop 14"'): (D("2400.00"), 1), ("Electronics", "Headphones"): (D("1190.00"), 2),
                   ("Clothing", "Shoes"): (D("120.00"), 1), ("Clothing", "T-Shirt"): (D("75.00"), 2),
                   ("Home", "Coffee Maker"): (D("81.00"), 1)}


def test_rank_ties_share_a_rank_and_leave_gaps(spark):
    shop = seed_shop(spark)
    items = shop.items.unionByName(spark.createDataFrame(
        [(10, 5, 3, 2, D("0")), (11, 5, 3, 1, D("80"))], shop.items.schema))
    # T-Shirt gains 50 + 5 and now totals 130, ahead of Shoes at 120.
    ranked = retail.product_rank(retail.Shop(shop.products, shop.customers, shop.orders, items))
    clothing = sorted((r.revenue_rank, r.product_name) for r in ranked.collect() if r.category == "Clothing")
    assert clothing == [(1, "T-Shirt"), (2, "Shoes")]
    tie_items = shop.items.unionByName(spark.createDataFrame([(12, 5, 3, 2, D("80"))], shop.items.schema))
    # T-Shirt gains 10 and totals 85, the same as a new product Socks.
    products = shop.products.unionByName(spark.createDataFrame([(6, "Socks", "Clothing", D("85"))],
                                                               shop.products.schema))
    tie_items = tie_items.unionByName(spark.createDataFrame([(13, 5, 6, 1, D("0"))], shop.items.schema))
    ranked = retail.product_rank(retail.Shop(products, shop.customers, shop.orders, tie_items))
    clothing = sorted((r.revenue_rank, r.product_name) for r in ranked.collect() if r.category == "Clothing")
    assert clothing == [(1, "Shoes"), (2, "Socks"), (2, "T-Shirt")]


def test_repeat_customers(shop):
    assert [(r.customer_id, r.order_count) for r in retail.repeat_customers(shop).collect()] == [(1, 2)]


def test_top_products(shop):
    got = [(r.product_name, r.total_revenue) for r in retail.top_products(shop).collect()]
    assert got == [('Laptop 14"', D("2400")), ("Headphones", D("1190")), ("Shoes", D("120"))]


def test_category_revenue_and_as_written(shop):
    got = [(r.category, r.total_revenue) for r in retail.category_revenue(shop).collect()]
    assert got == [("Home", D("81")), ("Clothing", D("195")), ("Electronics", D("3590"))]
    written = {r.category: r.total_revenue for r in retail.category_revenue_as_written(shop).collect()}
    assert written == {"Home": D("89.90"), "Clothing": D("195"), "Electronics": D("3599.95")}


def test_customer_spend_tiers_keep_empty_bands(shop):
    got = [(r.tier, r.n, r.percent) for r in retail.customer_spend_tiers(shop).collect()]
    # customer 1: 2590 + 120, customer 2: 1000, customer 3: 75, customer 4: 81
    assert got == [("Low", 2, D("50.0")), ("Mid", 1, D("25.0")), ("High", 1, D("25.0"))]


def test_orphan_rows_and_load_audit(spark, odd_shop, scratch):
    got = sorted(tuple(r) for r in retail.orphan_rows(odd_shop).collect())
    assert got == [("shop_order_items", 8, "order_id", 99), ("shop_order_items", 9, "product_id", 42)]
    report = {r.table_name: tuple(r)[1:] for r in retail.load(odd_shop, f"{scratch}/load").collect()}
    assert report["shop_order_items"] == (9, 0, 2, 0)
    assert report["shop_orders"] == (7, 0, 0, 0)
    again = {r.table_name: tuple(r)[1:] for r in retail.load(odd_shop, f"{scratch}/load").collect()}
    assert again == report


def test_serial_ids_are_consecutive_in_key_order(spark):
    ids = [(i * 7919 + 3) % 100003 for i in range(500)]
    df = spark.createDataFrame([(k,) for k in ids], "product_id bigint")
    from bizframe.operators.keys import assign_ids

    got = sorted((r.product_id, r.serial_id) for r in assign_ids(df, "product_id", buckets=7).collect())
    assert [s for _, s in got] == list(range(1, 501))
    assert [p for p, _ in got] == sorted(ids)


DUCKDB_SQL = {
    "category_share": retail.CATEGORY_SHARE_SQL,
    "category_revenue": retail.CATEGORY_REVENUE_SQL,
    "customer_order_count": retail.CUSTOMER_ORDER_COUNT_SQL,
    "missing_email": retail.MISSING_EMAIL_SQL,
    "repeat_customers": retail.REPEAT_CUSTOMERS_SQL,
    "high_value_orders": retail.HIGH_VALUE_ORDERS_SQL,
    "top_products": retail.TOP_PRODUCTS_SQL,
    "product_rank": retail.PRODUCT_RANK_SQL,
    "monthly_revenue": retail.MONTHLY_REVENUE_SQL,
    "average_order_value": retail.AVERAGE_ORDER_VALUE_SQL,
    "completed_product_value": retail.COMPLETED_PRODUCT_VALUE_SQL,
    "category_revenue_as_written": retail.CATEGORY_REVENUE_AS_WRITTEN_SQL,
    "monthly_revenue_as_written": retail.MONTHLY_REVENUE_AS_WRITTEN_SQL,
    "customer_spend_tiers": retail.CUSTOMER_SPEND_TIERS_SQL,
    "customer_cohorts": retail.CUSTOMER_COHORTS_SQL,
}


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    job = getattr(retail, f"{name}_job")
    assert rows_of(job(spark, data_dir)) == duckdb_rows(data_dir, DUCKDB_SQL[name])


def test_rank_desc_within_matches_window_rank_on_a_skewed_group(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from bizframe.operators.analytics import rank_desc_within

    # one hot group holding most rows, ties, and null values and groups
    rows = [("hot", i % 37 if i % 11 else None) for i in range(3000)]
    rows += [("cold", v) for v in (5, 5, 3, None)] + [(None, 1), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = rank_desc_within(df, "g", "v", "r", partitions=7)
    expected = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    assert rows_of(got) == rows_of(expected)


def test_load_audit_matches_brute_force_on_odd_tables(spark, odd_dir, scratch):
    import duckdb

    got = {r.table_name: tuple(r)[1:] for r in retail.load(retail.load_shop(spark, odd_dir), f"{scratch}/l").collect()}
    con = duckdb.connect()
    for t in retail.SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    sizes = {t: retail.TEXT_SIZES[t] for t in retail.SHOP_TABLES}
    refs = {"shop_orders": [("customer_id", "shop_customers", "customer_id")],
            "shop_order_items": [("order_id", "shop_orders", "order_id"), ("product_id", "shop_products", "product_id")]}
    for t in retail.SHOP_TABLES:
        key = retail.SHOP_KEYS[t]
        n = con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        pk = con.execute(f"SELECT count(*) FROM {t} WHERE {key} IS NULL OR {key} IN "
                         f"(SELECT {key} FROM {t} GROUP BY {key} HAVING count(*) > 1)").fetchone()[0]
        orphan = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pk_} FROM {p} WHERE {pk_} IS NOT NULL))"
                             for c, p, pk_ in refs.get(t, [])) or "FALSE"
        fk = con.execute(f"SELECT count(*) FROM {t} WHERE {orphan}").fetchone()[0]
        long_ = " OR ".join(f"coalesce(length({c}) > {s}, FALSE)" for c, s in sizes[t].items()) or "FALSE"
        tl = con.execute(f"SELECT count(*) FROM {t} WHERE {long_}").fetchone()[0]
        assert got[t] == (n, pk, fk, tl), t


def test_customer_cohorts_hand_worked(shop):
    got = [tuple(r) for r in retail.customer_cohorts(shop).collect()]
    # customer 1 first orders in January and again in March (offset 2)
    assert got == [("2025-01", 0, 1, D("2590")), ("2025-01", 2, 1, D("120")), ("2025-02", 0, 3, D("1156"))]


def test_orphan_rows_match_brute_force(spark, odd_dir):
    from comparing import duckdb_rows

    sql = """
    SELECT 'shop_orders', order_id, 'customer_id', customer_id FROM shop_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
    UNION ALL
    SELECT 'shop_order_items', order_item_id, 'order_id', order_id FROM shop_order_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'shop_order_items', order_item_id, 'product_id', product_id FROM shop_order_items
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
    """
    assert rows_of(retail.orphan_rows_job(spark, odd_dir)) == duckdb_rows(odd_dir, sql)


def test_report_tables_equal_the_analyses(spark, sf_tiny, scratch):
    t = retail.load_shop(spark, sf_tiny)
    counts = {r.query_name: r.row_count for r in retail.report(t, spark, f"{scratch}/rep").collect()}
    assert len(counts) == 11
    stored = rows_of(spark.read.parquet(f"{scratch}/rep/retail_product_rank"))
    assert stored == rows_of(retail.product_rank(t))
    assert counts["retail_monthly_revenue"] == 12
    again = {r.query_name: r.row_count for r in retail.report(t, spark, f"{scratch}/rep").collect()}
    assert again == counts
