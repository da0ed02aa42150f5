"""Supply-chain normalisation, KPIs, audits, upserts and text staging."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizframe.plans import supply_chain as sc


def extract(spark, rows):
    """Staging rows from dicts; unspecified columns are null."""
    schema = StructType.fromDDL(sc.STAGING_DDL)
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def item(i, order, product, price, region, od, sd, real, sched, total, **extra):
    row = dict(order_item_id=i, order_id=order, product_card_id=product, order_item_cardprod_id=product,
               product_price=D(price), order_item_product_price=D(price), order_region=region,
               order_date=od, shipping_date=sd, days_for_shipping_real=real,
               days_for_shipment_scheduled=sched, order_item_total=D(total), customer_id=1,
               order_customer_id=1, product_status=0, customer_fname="Ann", customer_lname="",
               customer_segment="Consumer", product_name=f"P{product}", late_delivery_risk=0)
    row.update(extra)
    return row


@pytest.fixture(scope="module")
def raw(spark):
    return extract(spark, [
        item(1, 10, 7, "5.00", "West", "1/1/2018 23:59", "1/2/2018 0:01", 1, 1, "10.00"),
        item(2, 10, 8, "9.00", "West", "1/1/2018 23:59", "1/2/2018 0:01", 1, 1, "9.00"),
        item(3, 11, 7, "6.00", "East", "1/5/2018 8:00", "1/9/2018 8:00", None, 4, "6.00"),
    ])


def test_tables_from_the_extract(raw):
    t = sc.build_tables(raw)
    assert (t.customers.count(), t.products.count(), t.orders.count(), t.order_items.count()) == (1, 2, 2, 3)
    p7 = t.products.where("product_card_id = 7").first()
    assert p7.product_price == D("6.0000") and p7.product_status == 0
    c = t.customers.first()
    assert c.first_name == "Ann" and c.last_name is None
    o10 = t.orders.where("order_id = 10").first()
    assert o10.order_datetime == dt.datetime(2018, 1, 1, 23, 59) and o10.ship_datetime == dt.datetime(2018, 1, 2, 0, 1)


def test_kpis(raw):
    t = sc.build_tables(raw)
    assert sc.avg_days_to_ship(t.orders).first()[0] == D("2.50")
    assert {r.status: r.cnt for r in sc.on_time_counts(t.orders).collect()} == {"On-Time": 1, "Delayed": 1}
    assert [(r.order_region, r.revenue) for r in sc.region_revenue(t.orders, t.order_items).collect()] == [
        ("West", D("19.00")), ("East", D("6.00"))]


def test_collated_regions_merge_case_and_accents(spark):
    raw = extract(spark, [
        item(1, 1, 1, "1", "Highlands", "1/1/2018 1:00", "1/2/2018 1:00", 1, 1, "1.00"),
        item(2, 2, 1, "1", "HIGHLANDS", "1/1/2018 1:00", "1/2/2018 1:00", 1, 1, "2.00"),
        item(3, 3, 1, "1", "Côte", "1/1/2018 1:00", "1/2/2018 1:00", 1, 1, "4.00"),
        item(4, 4, 1, "1", "cote", "1/1/2018 1:00", "1/2/2018 1:00", 1, 1, "8.00"),
        item(5, 5, 1, "1", None, "1/1/2018 1:00", "1/2/2018 1:00", 1, 1, "16.00"),
    ])
    t = sc.build_tables(raw)
    got = {r.order_region: r.revenue for r in sc.region_revenue_collated(t.orders, t.order_items).collect()}
    assert got == {"HIGHLANDS": D("3.00"), "Côte": D("12.00"), None: D("16.00")}


def test_order_items_collapse_exact_repeats_and_prefer_lowest_order(spark):
    raw = extract(spark, [
        item(1, 10, 7, "5.00", "West", None, None, 1, 1, "10.00"),
        item(1, 10, 7, "5.00", "West", None, None, 1, 1, "10.00"),
        item(2, 12, 7, "5.00", "West", None, None, 1, 1, "10.00"),
        item(2, 11, 7, "5.00", "West", None, None, 1, 1, "10.00"),
        item(3, None, 7, "5.00", "West", None, None, 1, 1, "10.00"),
        item(None, 13, 7, "5.00", "West", None, None, 1, 1, "10.00"),
    ])
    got = {r.order_item_id: r.order_id for r in sc.order_items(raw).collect()}
    assert got == {1: 10, 2: 11, 3: None}


def test_upsert_inserts_replaces_and_is_idempotent(raw, spark):
    existing = sc.products(raw)
    batch = extract(spark, [item(9, 20, 7, "7.50", "West", "2/1/2025 1:00", None, 1, 1, "7.50"),
                            item(10, 21, 99, "1.00", "West", "2/1/2025 1:00", None, 1, 1, "1.00")])
    once = sc.merge_product_batch(existing, batch)
    got = {r.product_card_id: r.product_price for r in once.collect()}
    assert got == {7: D("7.5000"), 8: D("9.0000"), 99: D("1.0000")}
    twice = sc.merge_product_batch(once, batch)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_monthly_replay_equals_latest_batch_version(spark, sf_tiny, scratch):
    raw = sc.read_extract(spark, sf_tiny)
    replayed = sc.replay_monthly_upserts(raw, f"{scratch}/replay")
    staged = sc.stage(raw)
    keyed = sc.product_rows(staged.withColumn("_batch", sc.batch_order_key(staged)), ("_batch",))
    expected = sc.pick_per_key(
        keyed, ["product_card_id"],
        F.struct(F.col("_batch"), F.coalesce(F.col("order_item_id"), F.lit(-(2 ** 62)))), sc.PRODUCT_COLUMNS)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, expected.collect()))
    # a rerun resumes from the progress table and gives the same table
    again = sc.replay_monthly_upserts(raw, f"{scratch}/replay")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, replayed.collect()))


def test_key_and_domain_audits(spark):
    raw = extract(spark, [
        item(1, 10, 7, "5.00", "West", "1/1/2018 1:00", "bad", 1, 1, "1.00", customer_street="A"),
        item(2, 10, 7, "-5.00", "West", "1/1/2018 1:00", "", 1, 1, "1.00", customer_street="B"),
        item(3, None, 7, "5.00", "W" * 300, "1/1/2018 1:00", "1/1/2018 1:00:30", 1, 1, "1.00"),
    ])
    keys = {(r.table_name, r.key_value): r.versions for r in sc.key_audit(raw).collect()}
    assert keys[("customers", 1)] == 3 and keys[("products", 7)] == 2
    domain = {(r.column_name, r.rule): r.bad_rows for r in sc.domain_audit(raw).collect()}
    assert domain == {("shipping_date", "bad_datetime"): 2, ("order_id", "null_key"): 1,
                      ("order_item_product_price", "negative"): 1, ("product_price", "negative"): 1,
                      ("order_region", "too_long"): 1}


def test_load_and_kpi_report_replace_on_rerun(raw, spark, scratch):
    counts = {r.table_name: r.row_count for r in sc.load(raw, f"{scratch}/load").collect()}
    assert counts == {"raw_rows": 3, "customers": 1, "products": 2, "orders": 2, "order_items": 3}
    assert {r.table_name: r.row_count for r in sc.load(raw, f"{scratch}/load").collect()} == counts
    kpis = {r.query_name: r.row_count for r in sc.kpi_report(spark, f"{scratch}/load", f"{scratch}/kpi").collect()}
    assert kpis == {"supply_avg_days_to_ship": 1, "supply_on_time_counts": 2, "supply_region_revenue": 2}


def test_csv_staging_round_trip_with_odd_text(spark, scratch):
    # Made-up text with quotes, commas, line breaks, empty text and
    # windows-1252 punctuation, to exercise the text reader.
    odd = [item(1, 10, 7, "5.00", 'West "Coast", 1', "1/1/2018 1:00", None, 1, 1, "1.00",
                product_description="line one\nline two", customer_lname="", customer_city="Köln – Süd “x”"),
           item(2, 11, 8, "5.00", None, "", "1/1/2018 1:00", None, 1, "2.00", customer_street="\\N?")]
    raw = extract(spark, odd)
    path = f"{scratch}/csv"
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    try:
        (raw.coalesce(1).write.option("header", True).option("quoteAll", True).option("escape", '"')
         .option("nullValue", "\\N").option("emptyValue", '""').option("encoding", "windows-1252")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{path}/file"))
    finally:
        spark.conf.set("spark.sql.legacy.javaCharsets", "false")
    rows, malformed = sc.stage_from_csv(spark, f"{path}/file", f"{path}/staged")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    assert malformed.count() == 0


def test_late_risk_model_beats_threshold_on_holdout(spark, sf_small):
    from bizframe.plans import late_risk

    orders = sc.orders_job(spark, sf_small)
    scored = late_risk.late_risk_model(orders)
    acc = late_risk.holdout_accuracy(scored, orders).first()
    assert acc.orders > 0 and acc.accuracy >= 0.9
    assert scored.where("probability < 0 or probability > 1 or predicted not in (0, 1)").count() == 0


def test_approx_customers_within_five_percent(spark, sf_small):
    raw = sc.read_extract(spark, sf_small)
    month = sc.month_bucket(sc.parse_mdy_datetime("order_date")).alias("order_month")
    exact = raw.groupBy("market", month).agg(F.count_distinct("order_customer_id").alias("exact"))
    approx = sc.approx_customers_by_market(raw)
    on = [approx[c].eqNullSafe(exact[c]) for c in ("market", "order_month")]
    joined = approx.join(exact, on, "full")
    assert joined.where("exact is null or approx_customers is null").count() == 0
    assert joined.where("abs(approx_customers - exact) > 0.05 * exact").count() == 0


def _mdy(text):
    import re

    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?", text or "")
    if not m:
        return None
    try:
        return dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5]), int(m[6] or 0))
    except ValueError:
        return None


def test_tables_match_brute_force_on_odd_rows(spark, odd_dir):
    raw = [r.asDict() for r in sc.read_extract(spark, odd_dir).collect()]

    def nz(v):
        return None if v == "" else v

    def pick(rows, key, highest):
        """Winning row per key; keys whose best rank is shared by differing
        rows (repeated item ids) are left out, as any of them may win."""
        best, tied = {}, set()
        for r in rows:
            k = r[key]
            if k is None:
                continue
            item = r["order_item_id"]
            rank = (item is not None, item if item is not None else 0)
            if not highest:
                rank = (item is None, item if item is not None else 0)
            if k not in best or (rank > best[k][0] if highest else rank < best[k][0]):
                best[k] = (rank, r)
                tied.discard(k)
            elif rank == best[k][0] and r != best[k][1]:
                tied.add(k)
        return {k: v[1] for k, v in best.items() if k not in tied}

    customers = {k: (k, *[nz(r[f"customer_{c}"]) for c in ("fname", "lname", "email", "segment", "city", "state",
                                                             "country", "street", "zipcode")])
                 for k, r in pick(raw, "customer_id", False).items()}
    raw_df = sc.read_extract(spark, odd_dir)
    got_customers = {r.customer_id: tuple(r) for r in sc.customers(raw_df).collect()}
    assert {k: got_customers[k] for k in customers} == customers
    products = {k: (k, nz(r["product_name"]), r["product_category_id"], r["category_id"], nz(r["category_name"]),
                    r["product_price"], r["product_status"]) for k, r in pick(raw, "product_card_id", True).items()}
    got_products = {r.product_card_id: tuple(r) for r in sc.products(raw_df).collect()}
    assert {k: got_products[k] for k in products} == products
    orders = {k: (k, r["order_customer_id"], r["order_status"], r["order_region"], r["order_state"],
                  r["order_country"], r["order_city"], r["market"], _mdy(r["order_date"]), _mdy(r["shipping_date"]),
                  r["days_for_shipment_scheduled"], r["days_for_shipping_real"], r["late_delivery_risk"],
                  r["delivery_status"], r["shipping_mode"], r["order_profit_per_order"], r["sales_per_customer"],
                  r["benefit_per_order"]) for k, r in pick(raw, "order_id", False).items()}
    got_orders = {r.order_id: tuple(r) for r in sc.orders(raw_df).collect()}
    assert {k: got_orders[k] for k in orders} == orders
    items = {}
    for r in raw:
        if r["order_item_id"] is None:
            continue
        t = (r["order_item_id"], r["order_id"], r["order_item_cardprod_id"], r["order_item_quantity"],
             r["order_item_product_price"], r["order_item_total"], r["order_item_discount"],
             r["order_item_discount_rate"], r["order_item_profit_ratio"], r["sales"])
        cur = items.get(t[0])
        rank = (t[1] is None, t[1] if t[1] is not None else 0)
        if cur is None or rank < (cur[1] is None, cur[1] if cur[1] is not None else 0):
            items[t[0]] = t
    got = {r.order_item_id: tuple(r) for r in sc.order_items(raw_df).collect()}
    assert got.keys() == items.keys()
    assert all(got[k][1] == items[k][1] for k in items)


@pytest.mark.parametrize("name,sql", [("region_revenue", sc.REGION_REVENUE_SQL),
                                      ("on_time_counts", sc.ON_TIME_COUNTS_SQL),
                                      ("avg_days_to_ship", sc.AVG_DAYS_TO_SHIP_SQL),
                                      ("late_share_by_mode", sc.LATE_SHARE_BY_MODE_SQL),
                                      ("market_monthly_revenue", sc.MARKET_MONTHLY_REVENUE_SQL)])
def test_kpis_match_duckdb_statements(spark, sf_small, name, sql):
    from comparing import duckdb_rows, rows_of

    job = getattr(sc, f"{name}_job")
    assert rows_of(job(spark, sf_small)) == duckdb_rows(sf_small, sql)


def test_rank_segment_and_audits_match_duckdb(spark, sf_small):
    from comparing import duckdb_rows, rows_of

    items = """SELECT order_item_id, arg_min({'order_id': order_id, 'pid': order_item_cardprod_id,
                                             'total': order_item_total}, (order_id IS NULL, order_id)) AS v
               FROM supply_raw WHERE order_item_id IS NOT NULL GROUP BY order_item_id"""
    products = """SELECT product_card_id, arg_max({'cat': nullif(category_name, ''), 'name': nullif(product_name, '')},
                                                 (order_item_id IS NOT NULL, order_item_id)) AS v
                  FROM supply_raw WHERE product_card_id IS NOT NULL GROUP BY product_card_id"""
    rank_sql = f"""
    WITH i AS ({items}), p AS ({products}),
    r AS (SELECT i.v.pid AS pid, sum(i.v.total) AS revenue FROM i GROUP BY 1)
    SELECT p.v.cat, p.product_card_id, p.v.name, CAST(r.revenue AS DECIMAL(28,4)),
           CAST(rank() OVER (PARTITION BY p.v.cat ORDER BY r.revenue DESC NULLS LAST) AS INTEGER)
    FROM r JOIN p ON r.pid = p.product_card_id
    """
    assert rows_of(sc.product_rank_in_category_job(spark, sf_small)) == duckdb_rows(sf_small, rank_sql)
    customers = """SELECT customer_id, arg_min(nullif(customer_segment, ''), (order_item_id IS NULL, order_item_id)) AS seg
                   FROM supply_raw WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    orders = """SELECT order_id, arg_min(order_customer_id, (order_item_id IS NULL, order_item_id)) AS cid
                FROM supply_raw WHERE order_id IS NOT NULL GROUP BY order_id"""
    seg_sql = f"""
    WITH i AS ({items}), o AS ({orders}), c AS ({customers}),
    j AS (SELECT c.seg, c.customer_id, o.order_id, i.v.total AS total
          FROM i JOIN o ON i.v.order_id = o.order_id JOIN c ON o.cid = c.customer_id)
    SELECT seg, count(DISTINCT customer_id), count(DISTINCT order_id), CAST(round(sum(total), 2) AS DECIMAL(28,2)),
           CAST(round(sum(total) / count(DISTINCT customer_id), 2) AS DECIMAL(28,2))
    FROM j GROUP BY seg
    """
    assert rows_of(sc.customer_segment_spend_job(spark, sf_small)) == duckdb_rows(sf_small, seg_sql)
    key_sql = """
    SELECT 'products', product_card_id, count(DISTINCT {'a': nullif(product_name, ''), 'b': product_category_id,
           'c': category_id, 'd': nullif(category_name, ''), 'e': product_price, 'f': product_status})
    FROM supply_raw WHERE product_card_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT {'a': nullif(product_name, ''),
           'b': product_category_id, 'c': category_id, 'd': nullif(category_name, ''), 'e': product_price,
           'f': product_status}) >= 2
    """
    got = {tuple(r) for r in sc.key_audit_job(spark, sf_small).where("table_name = 'products'").collect()}
    assert got == set(duckdb_rows(sf_small, key_sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_domain_audit_matches_duckdb(spark, data_root, folder):
    import duckdb

    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW supply_raw AS SELECT * FROM '{data_dir}/supply_raw.parquet'")
    cols = con.execute("DESCRIBE supply_raw").fetchall()
    parts = []
    for name, dtype, *_ in cols:
        if dtype == "VARCHAR" and name not in sc.UNBOUNDED_TEXT:
            size = sc.TEXT_SIZES.get(name, 255)
            parts.append(f"SELECT '{name}', 'too_long', count(*) FILTER (WHERE length({name}) > {size}) FROM supply_raw")
    for c in sc.DATETIME_COLUMNS:
        ok = (f"regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}(:\\d{{2}})?') AND "
              f"try_strptime({c}, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) IS NOT NULL")
        parts.append(f"SELECT '{c}', 'bad_datetime', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce({ok}, FALSE)) "
                     f"FROM supply_raw")
    for c in sc.KEY_COLUMNS:
        parts.append(f"SELECT '{c}', 'null_key', count(*) FILTER (WHERE {c} IS NULL) FROM supply_raw")
    for c in sc.NON_NEGATIVE:
        parts.append(f"SELECT '{c}', 'negative', count(*) FILTER (WHERE {c} < 0) FROM supply_raw")
    expected = {tuple(r) for r in con.execute(" UNION ALL ".join(parts)).fetchall() if r[2] > 0}
    got = {tuple(r) for r in sc.domain_audit_job(spark, data_dir).collect()}
    assert got == expected


def test_collated_region_revenue_matches_duckdb(spark, sf_small):
    from comparing import duckdb_rows, rows_of

    sql = f"""
    WITH o AS ({sc._ORDERS_SQL}), i AS ({sc._ITEMS_SQL}),
    j AS (SELECT o.order_region AS r, i.v.total AS total FROM i JOIN o ON i.v.order_id = o.order_id)
    SELECT min(r), CAST(round(sum(total), 2) AS DECIMAL(28,2))
    FROM j GROUP BY CASE WHEN r IS NULL THEN NULL ELSE lower(strip_accents(r)) END
    """
    assert rows_of(sc.region_revenue_collated_job(spark, sf_small)) == duckdb_rows(sf_small, sql)
