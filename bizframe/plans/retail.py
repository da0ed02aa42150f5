"""Shop analyses over products, customers, orders and order lines.

Line revenue is ``quantity x unit_price x (1 - discount/100)`` in exact
decimals (``net_revenue``).  Unless an analysis says otherwise every order
status counts.  Text keys (category, product name) are grouped exactly as
stored, so case and spacing variants stay apart and null is its own group.

Physical shape: the line table is the fact; products and orders are joined
on their ids.  At scale the product table is small enough for adaptive
execution to broadcast it at run time (its size is measured, not assumed);
the order join is a sort-merge join whose skewed partitions (one customer or
product holding a large share of lines) adaptive execution splits.  Every
aggregate combines partially per task before its shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizframe.functions.expressions import exact_ratio, is_blank, net_revenue, year_range
from bizframe.operators.analytics import (band_counts, materialize, month_spine, rank_desc_within,
                                          share_of_total, top_k)
from bizframe.operators.keys import assign_ids
from bizframe.operators.quality import any_of, audit_foreign_key, too_long
from bizframe.session import run_folder
from bizframe.sources.io import read_table, union_all, write_table


@dataclass(frozen=True)
class Shop:
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    items: DataFrame


def load_shop(spark: SparkSession, data_dir: str) -> Shop:
    return Shop(
        products=read_table(spark, data_dir, "shop_products"),
        customers=read_table(spark, data_dir, "shop_customers"),
        orders=read_table(spark, data_dir, "shop_orders"),
        items=read_table(spark, data_dir, "shop_order_items"),
    )


def _is_completed(status) -> F.Column:
    return F.lower(F.trim(status)) == F.lit("completed")


def lines_with_products(t: Shop) -> DataFrame:
    """Order lines joined to their product; lines without one drop out."""
    items = t.items.select("order_id", "product_id", "quantity", "discount")
    products = t.products.select("product_id", "product_name", "category", "unit_price")
    return (items.join(products, "product_id")
            .withColumn("revenue", net_revenue("quantity", "unit_price", "discount")))


def lines_with_orders(t: Shop, orders: DataFrame | None = None) -> DataFrame:
    """Order lines joined to their order and product; lines without both drop
    out.  The order join comes first: when the orders are filtered (one
    year, completed only) it removes most lines before the product join."""
    orders = orders if orders is not None else t.orders
    items = t.items.select("order_id", "product_id", "quantity", "discount").join(orders, "order_id")
    products = t.products.select("product_id", "product_name", "category", "unit_price")
    return (items.join(products, "product_id")
            .withColumn("revenue", net_revenue("quantity", "unit_price", "discount")))


# ---------------------------------------------------------------- analyses


def bought_together(t: Shop, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold together, with
    how much more often than by chance (``lift``).  Repeated lines of a product
    in one order count once.  Products in too few orders leave before the
    pairs are made."""
    held = materialize(
        t.items.select("order_id", "product_id").join(t.orders.select("order_id"), "order_id")
        .join(t.products.select("product_id"), "product_id").distinct(), "order_products")
    orders = held.agg(F.count_distinct("order_id")).scalar()
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    common = held.join(sold, "product_id")
    side = lambda x: common.select("order_id", F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}"))
    pairs = (side("a").join(side("b"), "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    together = F.col("orders_together").cast("double")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (together / F.col("orders_a")).alias("confidence_ab"), (together / F.col("orders_b")).alias("confidence_ba"),
                        (together * orders / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


def completed_product_value(t: Shop) -> DataFrame:
    """Revenue of each completed order per product name, rounded to cents.

    The value reads as an "average product value": the group's revenue over
    the number of distinct orders in the group.  Every group holds exactly
    one order (the order id is a grouping key), so the division by one is
    left out of the plan instead of costing a distinct-count stage.
    """
    orders = t.orders.where(_is_completed(F.col("status"))).select("order_id", "status")
    lines = lines_with_orders(t, orders)
    return (lines.groupBy("order_id", "product_name", "status")
            .agg(F.sum("revenue").alias("v"))
            .select("order_id", "product_name", "status",
                    F.round("v", 2).cast("decimal(38,2)").alias("avg_product_value")))


def average_order_value(t: Shop) -> DataFrame:
    """Completed revenue divided by the number of completed orders that have
    at least one joined line, rounded to cents.

    Revenue is first summed per order, then the per-order sums are averaged
    in a global aggregate: two partial aggregations instead of one
    distinct-count expansion.
    """
    orders = t.orders.where(_is_completed(F.col("status"))).select("order_id")
    per_order = lines_with_orders(t, orders).groupBy("order_id").agg(F.sum("revenue").alias("r"))
    return per_order.agg(exact_ratio(F.sum("r"), F.count(F.lit(1)), 2, "decimal(38,2)").alias("avg_order_value"))


def category_share(t: Shop, year: int = 2025) -> DataFrame:
    """Each category's percentage of one year's revenue, highest first."""
    orders = t.orders.where(year_range("order_date", year)).select("order_id")
    per_cat = (lines_with_orders(t, orders).groupBy("category")
               .agg(F.sum("revenue").alias("rev")))
    out = share_of_total(per_cat, "rev", "category_share_of_revenue")
    return (out.select("category", "category_share_of_revenue")
            .orderBy(F.col("category_share_of_revenue").desc_nulls_last(), F.col("category").asc_nulls_first()))


def customer_order_count(t: Shop) -> DataFrame:
    """Orders per customer, zero for customers with none.

    Orders are counted per customer id first (partial aggregation handles a
    customer holding many orders), then joined to the customer rows.
    """
    counts = (t.orders.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders")))
    return (t.customers.select("customer_id", "customer_name")
            .join(counts, "customer_id", "left")
            .select("customer_id", "customer_name",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders")))


def missing_email(t: Shop) -> DataFrame:
    """Customers whose email is null or blank after trimming spaces."""
    return t.customers.where(is_blank("email")).select("customer_id", "customer_name")


def high_value_orders(t: Shop, threshold: int | Decimal = 1000) -> DataFrame:
    """Total of each order with lines, flagged 'High Value Order' when the
    unrounded total is strictly above ``threshold``."""
    totals = (lines_with_orders(t, t.orders.select("order_id")).groupBy("order_id")
              .agg(F.sum("revenue").alias("total")))
    flag = F.when(F.col("total") > F.lit(Decimal(threshold)), F.lit("High Value Order")).otherwise(F.lit("Normal Order"))
    return totals.select("order_id", F.round("total", 2).cast("decimal(38,2)").alias("order_total"),
                         flag.alias("order_flag"))


def _monthly(t: Shop, year: int) -> DataFrame:
    orders = (t.orders.where(year_range("order_date", year))
              .select("order_id", F.month("order_date").alias("month_num")))
    return (lines_with_orders(t, orders).groupBy("month_num")
            .agg(F.sum("revenue").alias("total_revenue")))


def monthly_revenue(t: Shop, spark: SparkSession, year: int = 2025) -> DataFrame:
    """Revenue in each of the twelve months of ``year``; empty months are 0.

    The twelve-row month list is joined by broadcast (its size is fixed).
    """
    per_month = _monthly(t, year)
    return (F.broadcast(month_spine(spark)).join(per_month, "month_num", "left")
            .orderBy("month_num")
            .select("month_name",
                    F.coalesce("total_revenue", F.lit(Decimal(0))).cast("decimal(38,6)").alias("total_revenue")))


def monthly_revenue_as_written(t: Shop, spark: SparkSession, year: int = 2025) -> DataFrame:
    """Only the months of ``year`` that have joined lines, in calendar order
    (the form in which an inner join after the month list drops the empty
    months)."""
    per_month = _monthly(t, year)
    return (per_month.join(F.broadcast(month_spine(spark)), "month_num")
            .orderBy("month_num")
            .select("month_name",
                    F.coalesce("total_revenue", F.lit(Decimal(0))).cast("decimal(38,6)").alias("total_revenue")))


def product_rank(t: Shop) -> DataFrame:
    """Rank product names within each category by unrounded revenue."""
    sums = (lines_with_products(t).groupBy("category", "product_name")
            .agg(F.sum("revenue").alias("rev")))
    ranked = rank_desc_within(sums, "category", "rev", "revenue_rank")
    return ranked.select("category", "product_name",
                         F.round("rev", 2).cast("decimal(38,2)").alias("total_revenue"),
                         F.col("revenue_rank").cast("int"))


def repeat_customers(t: Shop, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` distinct orders."""
    counts = (t.orders.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count_distinct("order_id").alias("order_count"))
              .where(F.col("order_count") >= min_orders))
    return (t.customers.select("customer_id", "customer_name").join(counts, "customer_id")
            .select("customer_id", "customer_name", F.col("order_count").cast("bigint")))


def top_products(t: Shop, k: int = 3) -> DataFrame:
    """The ``k`` product names with the most revenue, rounded to whole units."""
    sums = (lines_with_products(t).groupBy("product_name")
            .agg(F.round(F.sum("revenue"), 0).cast("decimal(38,0)").alias("total_revenue")))
    return top_k(sums, k, [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()])


def category_revenue(t: Shop) -> DataFrame:
    """Unrounded revenue per category, smallest first."""
    return (lines_with_products(t).groupBy("category")
            .agg(F.sum("revenue").cast("decimal(38,6)").alias("total_revenue"))
            .orderBy(F.col("total_revenue").asc_nulls_first(), F.col("category").asc_nulls_first()))


def category_revenue_as_written(t: Shop) -> DataFrame:
    """Per-category total of quantity x price minus discount/100, the source
    report's unparenthesised formula (the percent is subtracted as an
    amount once per line)."""
    lines = lines_with_products(t).withColumn(
        "v", F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
        - F.col("discount") * F.lit(Decimal("0.01")))
    return (lines.groupBy("category")
            .agg(F.sum("v").cast("decimal(38,6)").alias("total_revenue")))


def customer_spend_tiers(t: Shop, edges: tuple[int, int] = (500, 2000)) -> DataFrame:
    """Customers per lifetime-spend band: Low <= 500 < Mid <= 2000 < High."""
    lo, hi = (F.lit(Decimal(e)) for e in edges)
    spend = (lines_with_orders(t, t.orders.select("order_id", "customer_id"))
             .where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("revenue").alias("spend"))
             .where(F.col("spend").isNotNull()))
    s = F.col("spend")
    return band_counts(spend, "spend", [("Low", s <= lo), ("Mid", (s > lo) & (s <= hi)), ("High", s > hi)])


def customer_cohorts(t: Shop) -> DataFrame:
    """Retention by first-order month: for each cohort (the calendar month
    of a customer's first dated order) and each month offset since then,
    the customers who ordered and the revenue of their joined lines.

    First months are one grouped minimum per customer; orders then join
    their customer's first month (a sort-merge join whose hot customers
    adaptive execution splits) and lines join orders as in every shop
    analysis.  All statuses count; orders without a customer or date are
    left out.
    """
    dated = (t.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .select("order_id", "customer_id", F.trunc("order_date", "month").alias("month")))
    first = dated.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    tagged = dated.join(first, "customer_id").withColumn(
        "months_since_first", F.months_between("month", "cohort").cast("int"))
    active = tagged.groupBy("cohort", "months_since_first").agg(
        F.count_distinct("customer_id").alias("customers"))
    revenue = (lines_with_orders(t, tagged.select("order_id", "cohort", "months_since_first"))
               .groupBy("cohort", "months_since_first").agg(F.sum("revenue").alias("revenue")))
    out = active.join(revenue, ["cohort", "months_since_first"], "left")
    return (out.select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since_first",
                       F.col("customers").cast("bigint"),
                       F.coalesce("revenue", F.lit(Decimal(0))).cast("decimal(38,6)").alias("revenue"))
            .orderBy("cohort_month", "months_since_first"))


# ---------------------------------------------------------------- jobs
# Each ``*_job(spark, data_dir)`` reads the raw tables from ``data_dir`` and
# returns the analysis of the same name above with its default parameters.


def completed_product_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed_product_value(load_shop(spark, data_dir))


def average_order_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_order_value(load_shop(spark, data_dir))


def category_share_job(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    return category_share(load_shop(spark, data_dir), year)


def customer_order_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_count(load_shop(spark, data_dir))


def missing_email_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_email(load_shop(spark, data_dir))


def high_value_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_value_orders(load_shop(spark, data_dir))


def monthly_revenue_job(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    return monthly_revenue(load_shop(spark, data_dir), spark, year)


def monthly_revenue_as_written_job(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    return monthly_revenue_as_written(load_shop(spark, data_dir), spark, year)


def product_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_rank(load_shop(spark, data_dir))


def repeat_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_customers(load_shop(spark, data_dir))


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products(load_shop(spark, data_dir))


def category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue(load_shop(spark, data_dir))


def category_revenue_as_written_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue_as_written(load_shop(spark, data_dir))


def customer_spend_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_tiers(load_shop(spark, data_dir))


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(load_shop(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB SQL stating what each analysis returns, over views named after the
# raw tables.  Used by the tests as an independent statement of the result.

_REV = "(i.quantity * p.unit_price * (1 - i.discount * 0.01))"
_LINES = f"""
  SELECT i.order_id, p.product_name, p.category, CAST({_REV} AS DECIMAL(38,6)) AS revenue
  FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id
"""

CATEGORY_SHARE_SQL = f"""
WITH l AS ({_LINES}),
c AS (
  SELECT l.category, sum(l.revenue) AS rev
  FROM l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_date >= DATE '2025-01-01' AND o.order_date < DATE '2026-01-01'
  GROUP BY l.category),
u AS (SELECT category, CAST(rev * 1000000 AS HUGEINT) AS r,
            (SELECT CAST(sum(rev) * 1000000 AS HUGEINT) FROM c) AS t FROM c)
SELECT category,
       CAST(CASE WHEN t = 0 OR r IS NULL THEN NULL
                 ELSE sign(r) * ((2 * abs(r) * 10000 + t) // (2 * t)) / 100 END AS DECIMAL(38,2))
         AS category_share_of_revenue
FROM u
"""

CATEGORY_REVENUE_SQL = f"""
WITH l AS ({_LINES})
SELECT category, CAST(sum(revenue) AS DECIMAL(38,6)) AS total_revenue FROM l GROUP BY category
"""

CUSTOMER_ORDER_COUNT_SQL = """
SELECT c.customer_id, c.customer_name, CAST(count(o.order_id) AS BIGINT) AS total_orders
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name
"""

MISSING_EMAIL_SQL = """
SELECT customer_id, customer_name FROM shop_customers
WHERE email IS NULL OR trim(email, ' ') = ''
"""

REPEAT_CUSTOMERS_SQL = """
SELECT c.customer_id, c.customer_name, CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count
FROM shop_customers c JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name HAVING count(DISTINCT o.order_id) >= 2
"""

HIGH_VALUE_ORDERS_SQL = f"""
WITH l AS ({_LINES})
SELECT l.order_id, CAST(round(sum(l.revenue), 2) AS DECIMAL(38,2)) AS order_total,
       CASE WHEN sum(l.revenue) > 1000 THEN 'High Value Order' ELSE 'Normal Order' END AS order_flag
FROM l JOIN shop_orders o ON l.order_id = o.order_id
GROUP BY l.order_id
"""

TOP_PRODUCTS_SQL = f"""
WITH l AS ({_LINES})
SELECT product_name, CAST(round(sum(revenue), 0) AS DECIMAL(38,0)) AS total_revenue
FROM l GROUP BY product_name
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 3
"""

PRODUCT_RANK_SQL = f"""
WITH l AS ({_LINES}),
s AS (SELECT category, product_name, sum(revenue) AS rev FROM l GROUP BY category, product_name)
SELECT category, product_name, CAST(round(rev, 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM s
"""

MONTHLY_REVENUE_SQL = f"""
WITH l AS ({_LINES}),
m AS (
  SELECT month(o.order_date) AS mn, sum(l.revenue) AS rev
  FROM l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_date >= DATE '2025-01-01' AND o.order_date < DATE '2026-01-01'
  GROUP BY 1),
s AS (SELECT range AS mn FROM range(1, 13))
SELECT strftime(make_date(2000, s.mn::INTEGER, 1), '%B') AS month_name,
       CAST(coalesce(m.rev, 0) AS DECIMAL(38,6)) AS total_revenue
FROM s LEFT JOIN m ON s.mn = m.mn ORDER BY s.mn
"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH l AS ({_LINES})
SELECT CAST(sign(sum(l.revenue)) * ((2 * abs(CAST(sum(l.revenue) * 1000000 AS HUGEINT))
                                     + count(DISTINCT l.order_id) * 10000)
            // nullif(2 * count(DISTINCT l.order_id) * 10000, 0)) / 100 AS DECIMAL(38,2)) AS avg_order_value
FROM l JOIN shop_orders o ON l.order_id = o.order_id
WHERE lower(trim(o.status, ' ')) = 'completed'
"""

COMPLETED_PRODUCT_VALUE_SQL = f"""
WITH l AS ({_LINES})
SELECT l.order_id, l.product_name, o.status,
       CAST(sign(sum(l.revenue)) * ((2 * abs(CAST(sum(l.revenue) * 1000000 AS HUGEINT))
                                     + count(DISTINCT l.order_id) * 10000)
            // (2 * count(DISTINCT l.order_id) * 10000)) / 100 AS DECIMAL(38,2)) AS avg_product_value
FROM l JOIN shop_orders o ON l.order_id = o.order_id
WHERE lower(trim(o.status, ' ')) = 'completed'
GROUP BY l.order_id, l.product_name, o.status
"""



# ---------------------------------------------------------------- load, audits, report

# Declared sizes of the shop's text columns, in characters.
TEXT_SIZES = {
    "shop_products": {"product_name": 100, "category": 50},
    "shop_customers": {"customer_name": 100, "email": 120, "country": 60},
    "shop_orders": {"status": 20},
    "shop_order_items": {},
}

# Typed layouts of the four stored shop tables.
SHOP_DDL = {
    "shop_products": "product_id bigint, product_name string, category string, unit_price decimal(10,2)",
    "shop_customers": "customer_id bigint, customer_name string, email string, country string",
    "shop_orders": "order_id bigint, customer_id bigint, order_date date, status string",
    "shop_order_items": "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
                        "discount decimal(5,2)",
}
SHOP_KEYS = {"shop_products": "product_id", "shop_customers": "customer_id",
             "shop_orders": "order_id", "shop_order_items": "order_item_id"}
SHOP_TABLES = tuple(SHOP_DDL)


def _shop_by_name(t: Shop) -> dict[str, DataFrame]:
    return {"shop_products": t.products, "shop_customers": t.customers,
            "shop_orders": t.orders, "shop_order_items": t.items}


def orphan_rows(t: Shop) -> DataFrame:
    """Rows whose non-null reference matches no parent, for quarantine:
    (child_table, child_id, column_name, missing_value)."""
    checks = [
        ("shop_orders", t.orders, "order_id", "customer_id", t.customers, "customer_id"),
        ("shop_order_items", t.items, "order_item_id", "order_id", t.orders, "order_id"),
        ("shop_order_items", t.items, "order_item_id", "product_id", t.products, "product_id"),
    ]
    parts = []
    for table, child, child_key, col, parent, parent_key in checks:
        bad = audit_foreign_key(child.select(child_key, col), parent, col, parent_key)
        parts.append(bad.select(F.lit(table).alias("child_table"), F.col(child_key).alias("child_id"),
                                F.lit(col).alias("column_name"), F.col(col).alias("missing_value")))
    return union_all(parts)


def _load_metrics(name: str, df: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    key = SHOP_KEYS[name]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    pk = per_key.agg(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0))).scalar()
    flags = [too_long(c, size) for c, size in TEXT_SIZES[name].items()]
    rows = df
    orphan_conds = []
    refs = {"shop_orders": [("customer_id", "shop_customers", "customer_id")],
            "shop_order_items": [("order_id", "shop_orders", "order_id"),
                                 ("product_id", "shop_products", "product_id")]}.get(name, [])
    for i, (col, parent, parent_key) in enumerate(refs):
        keys = (stored[parent].select(F.col(parent_key).alias(f"__p{i}")).where(F.col(f"__p{i}").isNotNull())
                .distinct().withColumn(f"__hit{i}", F.lit(True)))
        rows = rows.join(keys, F.col(col) == F.col(f"__p{i}"), "left")
        orphan_conds.append(F.col(col).isNotNull() & F.col(f"__hit{i}").isNull())
    totals = rows.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_if(any_of(orphan_conds)).alias("fk_orphans"),
                      F.count_if(any_of(flags)).alias("too_long"))
    return totals.select(
        F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
        F.coalesce(pk, F.lit(0)).cast("bigint").alias("pk_violations"), F.col("fk_orphans").cast("bigint"), F.col("too_long").cast("bigint"))


def load(t: Shop, out_dir: str) -> DataFrame:
    """Store the four shop tables typed and unchanged, then audit the stored
    tables: rows written, primary-key, foreign-key and declared-length
    violations per table.  Each table is written with overwrite, so a rerun
    after a stop replaces it."""
    spark = t.items.sparkSession
    by_name = _shop_by_name(t)
    for name in SHOP_TABLES:
        write_table(by_name[name], f"{out_dir}/{name}", StructType.fromDDL(SHOP_DDL[name]))
    stored = {name: spark.read.parquet(f"{out_dir}/{name}") for name in SHOP_TABLES}
    return union_all([_load_metrics(name, stored[name], stored) for name in SHOP_TABLES])


def report(t: Shop, spark: SparkSession, out_dir: str) -> DataFrame:
    """Run the eleven shop analyses with default parameters, store each
    result under its name and return (query_name, row_count) per table."""
    results = {
        "retail_completed_product_value": completed_product_value(t),
        "retail_average_order_value": average_order_value(t),
        "retail_category_share": category_share(t),
        "retail_customer_order_count": customer_order_count(t),
        "retail_missing_email": missing_email(t),
        "retail_high_value_orders": high_value_orders(t),
        "retail_monthly_revenue": monthly_revenue(t, spark),
        "retail_product_rank": product_rank(t),
        "retail_repeat_customers": repeat_customers(t),
        "retail_top_products": top_products(t),
        "retail_category_revenue": category_revenue(t),
    }
    parts = []
    for name, df in results.items():
        path = write_table(df, f"{out_dir}/{name}")
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("query_name"), "row_count"))
    return union_all(parts)


def serial_ids(t: Shop, start: int = 1) -> DataFrame:
    """Consecutive serial ids from ``start`` in product id order."""
    return assign_ids(t.products.select("product_id"), "product_id", "serial_id", start)


def orphan_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the offending rows as a quarantine table (replacing an earlier
    run's) and return it."""
    path = write_table(orphan_rows(load_shop(spark, data_dir)), run_folder(spark, "shop_orphan_rows"))
    return spark.read.parquet(path)


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(load_shop(spark, data_dir), run_folder(spark, "retail_load"))


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(load_shop(spark, data_dir), spark, run_folder(spark, "retail_report"))


def customer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cohorts(load_shop(spark, data_dir))


def serial_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return serial_ids(load_shop(spark, data_dir))

CATEGORY_REVENUE_AS_WRITTEN_SQL = """
SELECT p.category, CAST(sum(i.quantity * p.unit_price - i.discount * 0.01) AS DECIMAL(38,6)) AS total_revenue
FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id GROUP BY p.category
"""

MONTHLY_REVENUE_AS_WRITTEN_SQL = f"""
WITH l AS ({_LINES})
SELECT strftime(make_date(2000, month(o.order_date), 1), '%B') AS month_name,
       CAST(coalesce(sum(l.revenue), 0) AS DECIMAL(38,6)) AS total_revenue
FROM l JOIN shop_orders o ON l.order_id = o.order_id
WHERE o.order_date >= DATE '2025-01-01' AND o.order_date < DATE '2026-01-01'
GROUP BY month(o.order_date) ORDER BY month(o.order_date)
"""

CUSTOMER_SPEND_TIERS_SQL = f"""
WITH l AS ({_LINES}),
s AS (SELECT o.customer_id, sum(l.revenue) AS spend FROM l JOIN shop_orders o ON l.order_id = o.order_id
      WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id HAVING sum(l.revenue) IS NOT NULL),
b AS (SELECT count(*) FILTER (WHERE spend <= 500) AS lo,
             count(*) FILTER (WHERE spend > 500 AND spend <= 2000) AS mid,
             count(*) FILTER (WHERE spend > 2000) AS hi, count(*) AS n FROM s),
t AS (SELECT 'Low' AS tier, lo AS k, n FROM b UNION ALL SELECT 'Mid', mid, n FROM b
      UNION ALL SELECT 'High', hi, n FROM b)
SELECT tier, CAST(k AS BIGINT) AS n,
       CAST(CASE WHEN n > 0 THEN ((2 * 1000 * k + n) // (2 * n)) / 10 END AS DECIMAL(10,1)) AS percent
FROM t
"""

CUSTOMER_COHORTS_SQL = f"""
WITH d AS (SELECT order_id, customer_id, date_trunc('month', order_date) AS m FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort FROM d GROUP BY customer_id),
t AS (SELECT d.order_id, d.customer_id, f.cohort,
             CAST(date_diff('month', f.cohort, d.m) AS INTEGER) AS months_since_first
      FROM d JOIN f ON d.customer_id = f.customer_id),
a AS (SELECT cohort, months_since_first, count(DISTINCT customer_id) AS customers FROM t GROUP BY 1, 2),
l AS ({_LINES}),
r AS (SELECT t.cohort, t.months_since_first, sum(l.revenue) AS revenue
      FROM l JOIN t ON l.order_id = t.order_id GROUP BY 1, 2)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.months_since_first, a.customers,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(38,6)) AS revenue
FROM a LEFT JOIN r ON a.cohort = r.cohort AND a.months_since_first = r.months_since_first
"""
