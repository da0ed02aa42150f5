"""Supply-chain extract: normalise one wide row-per-item table into
customers, products, orders and order items, store them, and report KPIs.

The extract repeats order, customer and product columns on every item.
Each target table keeps one row per key, chosen by a fixed rule so reruns
give identical tables:

* customers and orders -- the row with the lowest order_item_id;
* products -- the row with the highest order_item_id (latest version wins);
* order items -- exact repeats collapse; among differing rows the lowest
  order_id wins.

Each pick is a grouped ``min_by``/``max_by``/``min`` over a struct, which
combines partially per task before the shuffle.  A product sitting on a
tenth of all items is therefore reduced on the map side instead of being
funnelled whole through one task, as a ``row_number`` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizframe.functions.expressions import (approx_distinct, empty_to_null, exact_ratio,
                                            month_bucket, parse_mdy_datetime, safe_percent)
from bizframe.operators.analytics import group_collated, rank_desc_within
from bizframe.operators.keys import pick_per_key, smallest_row_per_key, upsert
from bizframe.operators.quality import audit_domains, audit_foreign_key, audit_primary_key, too_long
from bizframe.session import resumable_folder, run_folder
from bizframe.sources.io import read_csv_typed, read_table, union_all, write_table

# The staging layout of the extract, in file column order.
STAGING_DDL = (
    "type string, days_for_shipping_real int, days_for_shipment_scheduled int, "
    "benefit_per_order decimal(18,4), sales_per_customer decimal(18,4), delivery_status string, "
    "late_delivery_risk int, category_id int, category_name string, customer_city string, "
    "customer_country string, customer_email string, customer_fname string, customer_id bigint, "
    "customer_lname string, customer_password string, customer_segment string, customer_state string, "
    "customer_street string, customer_zipcode string, department_id int, department_name string, "
    "latitude decimal(10,6), longitude decimal(10,6), market string, order_city string, "
    "order_country string, order_customer_id bigint, order_date string, order_id bigint, "
    "order_item_cardprod_id bigint, order_item_discount decimal(18,4), "
    "order_item_discount_rate decimal(18,6), order_item_id bigint, order_item_product_price decimal(18,4), "
    "order_item_profit_ratio decimal(18,6), order_item_quantity int, sales decimal(18,4), "
    "order_item_total decimal(18,4), order_profit_per_order decimal(18,4), order_region string, "
    "order_state string, order_status string, product_card_id bigint, product_category_id int, "
    "product_description string, product_image string, product_name string, product_price decimal(18,4), "
    "product_status int, shipping_date string, shipping_mode string"
)


def staging_schema() -> StructType:
    """The staging layout as a ``StructType`` (parsed by the active session)."""
    return StructType.fromDDL(STAGING_DDL)

# Customer columns: target name <- extract column.
CUSTOMER_COLUMNS = {
    "first_name": "customer_fname", "last_name": "customer_lname", "email": "customer_email",
    "segment": "customer_segment", "city": "customer_city", "state": "customer_state",
    "country": "customer_country", "street": "customer_street", "zipcode": "customer_zipcode",
}
PRODUCT_COLUMNS = ["product_name", "product_category_id", "category_id", "category_name",
                   "product_price", "product_status"]
ORDER_COLUMNS = ["customer_id", "order_status", "order_region", "order_state", "order_country",
                 "order_city", "market", "order_datetime", "ship_datetime", "days_ship_scheduled",
                 "days_ship_real", "late_delivery_risk", "delivery_status", "shipping_mode",
                 "order_profit", "sales_per_customer", "benefit_per_order"]
ITEM_COLUMNS = ["order_id", "product_card_id", "order_item_quantity", "order_item_price",
                "order_item_total", "order_item_discount", "order_item_discount_rate",
                "order_item_profit_ratio", "sales"]

# Declared text sizes of the extract; other text columns are 255, and the
# product description and image are unbounded.
TEXT_SIZES = {
    "type": 50, "delivery_status": 50, "customer_zipcode": 50, "order_date": 50, "shipping_date": 50,
    "customer_segment": 100, "market": 100, "order_status": 100, "shipping_mode": 100,
}
UNBOUNDED_TEXT = ("product_description", "product_image")
KEY_COLUMNS = ("order_item_id", "order_id", "customer_id", "product_card_id")
NON_NEGATIVE = ("order_item_quantity", "order_item_product_price", "product_price")
DATETIME_COLUMNS = ("order_date", "shipping_date")


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supply_raw")


def stage(raw: DataFrame) -> DataFrame:
    """Conform the extract to the declared staging schema."""
    return raw.to(staging_schema())


# ---------------------------------------------------------------- table projections


def customer_rows(raw: DataFrame, *extra: F.Column) -> DataFrame:
    """Per-row customer values (empty text as null), before the pick."""
    return raw.where(F.col("customer_id").isNotNull()).select(
        *extra, "customer_id", "order_item_id",
        *[empty_to_null(F.col(src)).alias(dst) for dst, src in CUSTOMER_COLUMNS.items()])


def product_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return raw.where(F.col("product_card_id").isNotNull()).select(
        *extra, "product_card_id", "order_item_id",
        empty_to_null(F.col("product_name")).alias("product_name"),
        "product_category_id", "category_id",
        empty_to_null(F.col("category_name")).alias("category_name"),
        "product_price", "product_status")


def order_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_item_id",
        F.col("order_customer_id").alias("customer_id"),
        "order_status", "order_region", "order_state", "order_country", "order_city", "market",
        parse_mdy_datetime("order_date").alias("order_datetime"),
        parse_mdy_datetime("shipping_date").alias("ship_datetime"),
        F.col("days_for_shipment_scheduled").alias("days_ship_scheduled"),
        F.col("days_for_shipping_real").alias("days_ship_real"),
        F.col("late_delivery_risk").cast("tinyint").alias("late_delivery_risk"),
        "delivery_status", "shipping_mode",
        F.col("order_profit_per_order").alias("order_profit"),
        "sales_per_customer", "benefit_per_order")


def item_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("order_item_id").isNotNull()).select(
        "order_item_id", "order_id",
        F.col("order_item_cardprod_id").alias("product_card_id"),
        "order_item_quantity",
        F.col("order_item_product_price").alias("order_item_price"),
        "order_item_total", "order_item_discount", "order_item_discount_rate",
        "order_item_profit_ratio", "sales")


def customers(raw: DataFrame, columns: Sequence[str] = tuple(CUSTOMER_COLUMNS)) -> DataFrame:
    """One row per customer id, from its row with the lowest item id.

    Naming the ``columns`` that are needed keeps the others out of the scan;
    so do ``orders`` and ``order_items``."""
    return pick_per_key(customer_rows(raw), ["customer_id"], F.col("order_item_id"), columns, highest=False)


def products(raw: DataFrame) -> DataFrame:
    """One row per product card id, from its row with the highest item id."""
    return pick_per_key(product_rows(raw), ["product_card_id"], F.col("order_item_id"),
                        PRODUCT_COLUMNS, highest=True)


def orders(raw: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One order header per order id, from its row with the lowest item id."""
    return pick_per_key(order_rows(raw), ["order_id"], F.col("order_item_id"), columns, highest=False)


def order_items(raw: DataFrame, last: str = ITEM_COLUMNS[-1]) -> DataFrame:
    """One row per item id; among differing rows the lowest order id wins
    (nulls last), then the smallest remaining values in column order.  The
    columns after ``last`` are left out, which cannot change the pick."""
    order = [F.col("order_id").isNull(), F.col("order_id")]
    return smallest_row_per_key(item_rows(raw), ["order_item_id"], order, ITEM_COLUMNS[:ITEM_COLUMNS.index(last) + 1])


# ---------------------------------------------------------------- KPIs


def avg_days_to_ship(orders_df: DataFrame) -> DataFrame:
    """Mean calendar days from order to shipping, exact, 2 places."""
    days = F.datediff(F.to_date("ship_datetime"), F.to_date("order_datetime"))
    both = orders_df.where(F.col("order_datetime").isNotNull() & F.col("ship_datetime").isNotNull())
    return both.agg(exact_ratio(F.sum(days), F.count(F.lit(1)), 2, "decimal(10,2)").alias("avg_days_to_ship"))


def on_time_counts(orders_df: DataFrame) -> DataFrame:
    """Orders shipped on time (real days <= scheduled days) versus delayed;
    an unknown day count is delayed."""
    status = F.when(F.col("days_ship_real") <= F.col("days_ship_scheduled"), F.lit("On-Time")) \
        .otherwise(F.lit("Delayed"))
    return orders_df.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("cnt"))


def _order_item_join(orders_df: DataFrame, items_df: DataFrame, order_cols: list[str]) -> DataFrame:
    return items_df.select("order_id", "order_item_total").join(
        orders_df.select("order_id", *order_cols), "order_id")


def region_revenue(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Item totals per order region as stored, highest first."""
    joined = _order_item_join(orders_df, items_df, ["order_region"])
    return (joined.groupBy("order_region")
            .agg(F.round(F.sum("order_item_total"), 2).cast("decimal(28,2)").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("order_region").asc_nulls_first()))


def region_revenue_collated(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Region revenue with regions equal ignoring case and accents merged;
    each group is labelled by its smallest member in code-point order."""
    joined = _order_item_join(orders_df, items_df, ["order_region"])
    out = group_collated(joined, "order_region", [F.sum("order_item_total").alias("rev")])
    return (out.select("order_region", F.round("rev", 2).cast("decimal(28,2)").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("order_region").asc_nulls_first()))


def market_monthly_revenue(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    joined = _order_item_join(orders_df, items_df, ["market", "order_datetime"])
    return (joined.groupBy("market", month_bucket("order_datetime").alias("order_month"))
            .agg(F.round(F.sum("order_item_total"), 2).cast("decimal(28,2)").alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


def late_share_by_mode(orders_df: DataFrame) -> DataFrame:
    agg = orders_df.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("late_delivery_risk") == 1).alias("late_orders"))
    return agg.select("shipping_mode", "orders", "late_orders",
                      safe_percent("late_orders", "orders", 2, "decimal(10,2)").alias("late_percent"))


def product_rank_in_category(items_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Products ranked by item revenue within their category; ties share a
    rank, null revenue ranks last."""
    rev = items_df.groupBy("product_card_id").agg(F.sum("order_item_total").alias("revenue"))
    joined = rev.join(products_df.select("product_card_id", "category_name", "product_name"), "product_card_id")
    ranked = rank_desc_within(joined, "category_name", "revenue", "revenue_rank")
    return ranked.select("category_name", "product_card_id", "product_name",
                         F.col("revenue").cast("decimal(28,4)"), F.col("revenue_rank").cast("int"))


def customer_segment_spend(customers_df: DataFrame, orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    per_order = items_df.groupBy("order_id").agg(F.sum("order_item_total").alias("rev"))
    per_customer = (per_order.join(orders_df.select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev")))
    agg = per_customer.join(customers_df.select("customer_id", "segment"), "customer_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("rev").alias("rev"))
    return agg.select("segment", "customers", "orders",
                      F.round("rev", 2).cast("decimal(28,2)").alias("revenue"),
                      exact_ratio("rev", "customers", 2, "decimal(28,2)").alias("revenue_per_customer"))


CUBE_COLUMNS = ("market", "category_name", "order_month")


def sales_cube(items_df: DataFrame, orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Orders, customers, units, revenue and profit for every combination of
    market, category and month with all subtotals; ``grouped_by`` names the
    columns a row is grouped by, and the others are null.

    Items are first summed per order and category, so the cube multiplies
    those sums and not the items."""
    joined = (items_df.join(orders_df.select("order_id", "market", "customer_id", "order_datetime"), "order_id", "left")
              .join(products_df.select("product_card_id", "category_name"), "product_card_id", "left"))
    profit = F.col("order_item_total") * F.col("order_item_profit_ratio")
    summed = joined.groupBy("market", "category_name", F.date_format("order_datetime", "yyyy-MM").alias("order_month"),
                            "order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("order_item_quantity").alias("units"),
        F.sum("order_item_total").alias("revenue"), F.sum(profit).alias("profit"))
    names = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS))
    return (summed.cube(*CUBE_COLUMNS)
            .agg(names.alias("grouped_by"), F.sum("items").alias("items"), F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"), F.sum("units").alias("units"),
                 F.round(F.sum("revenue"), 2).cast("decimal(28,2)").alias("revenue"),
                 F.round(F.sum("profit"), 2).cast("decimal(28,2)").alias("profit"))
            .select("grouped_by", *CUBE_COLUMNS, "items", "orders", "customers", "units", "revenue", "profit"))


def approx_customers_by_market(raw: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct ordering customers per market and order month
    (HLL sketch, about 0.4% relative standard error)."""
    month = month_bucket(parse_mdy_datetime("order_date"))
    return (raw.groupBy("market", month.alias("order_month"))
            .agg(approx_distinct("order_customer_id", lg_k).alias("approx_customers")))


# ---------------------------------------------------------------- audits


def key_audit(raw: DataFrame) -> DataFrame:
    """Keys whose raw rows disagree on their table's columns: one row per
    (table, key) with two or more distinct value tuples."""
    specs = [
        ("customers", "customer_id", customer_rows(raw), list(CUSTOMER_COLUMNS)),
        ("products", "product_card_id", product_rows(raw), PRODUCT_COLUMNS),
        ("orders", "order_id", order_rows(raw), ORDER_COLUMNS),
        ("order_items", "order_item_id", item_rows(raw), ITEM_COLUMNS),
    ]
    parts = []
    for table, key, rows, cols in specs:
        versions = (rows.groupBy(key).agg(F.count_distinct(F.struct(*cols)).alias("versions"))
                    .where(F.col("versions") >= 2))
        parts.append(versions.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                                     F.col("versions").cast("bigint")))
    return union_all(parts)


def domain_rules(raw: DataFrame) -> list[tuple[str, str, F.Column]]:
    """(column, rule, violating-row condition) for every declared rule."""
    rules = []
    for f in raw.schema.fields:
        if f.dataType.typeName() == "string" and f.name not in UNBOUNDED_TEXT:
            rules.append((f.name, "too_long", too_long(f.name, TEXT_SIZES.get(f.name, 255))))
    for c in DATETIME_COLUMNS:
        rules.append((c, "bad_datetime", F.col(c).isNotNull() & parse_mdy_datetime(c).isNull()))
    for c in KEY_COLUMNS:
        rules.append((c, "null_key", F.col(c).isNull()))
    for c in NON_NEGATIVE:
        rules.append((c, "negative", F.coalesce(F.col(c) < 0, F.lit(False))))
    return rules


def domain_audit(raw: DataFrame) -> DataFrame:
    """Violating rows per (column, rule), rules with none left out.  One
    aggregate of conditional counts, then an unpivot."""
    return audit_domains(raw, domain_rules(raw))


# ---------------------------------------------------------------- load and reports


@dataclass(frozen=True)
class SupplyTables:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame


def build_tables(raw: DataFrame) -> SupplyTables:
    staged = stage(raw)
    return SupplyTables(customers(staged), products(staged), orders(staged), order_items(staged))


TABLE_NAMES = ("customers", "products", "orders", "order_items")


def load(raw: DataFrame, out_dir: str) -> DataFrame:
    """Stage the extract, build and store the four tables (parents before
    children, each write replacing the previous one) and report row counts.

    The counts are read back from the stored tables, so they describe what
    was written.  Key audits of the stored tables are stored beside them
    under ``_audit``.
    """
    spark = raw.sparkSession
    staged = stage(raw)
    tables = build_tables(staged)
    for name in TABLE_NAMES:
        write_table(getattr(tables, name), f"{out_dir}/{name}")
    stored = read_load(spark, out_dir)
    audits = union_all([
        audit_primary_key(stored.customers, ["customer_id"]).select(F.lit("customers").alias("table_name"), F.col("rows")),
        audit_primary_key(stored.products, ["product_card_id"]).select(F.lit("products").alias("table_name"), F.col("rows")),
        audit_primary_key(stored.orders, ["order_id"]).select(F.lit("orders").alias("table_name"), F.col("rows")),
        audit_primary_key(stored.order_items, ["order_item_id"]).select(F.lit("order_items").alias("table_name"), F.col("rows")),
        audit_foreign_key(stored.order_items, stored.orders, "order_id", "order_id")
        .select(F.lit("order_items.order_id").alias("table_name"), F.lit(1).cast("bigint").alias("rows")),
        audit_foreign_key(stored.order_items, stored.products, "product_card_id", "product_card_id")
        .select(F.lit("order_items.product_card_id").alias("table_name"), F.lit(1).cast("bigint").alias("rows")),
        audit_foreign_key(stored.orders, stored.customers, "customer_id", "customer_id")
        .select(F.lit("orders.customer_id").alias("table_name"), F.lit(1).cast("bigint").alias("rows")),
    ])
    write_table(audits.groupBy("table_name").agg(F.sum("rows").alias("violating_rows")), f"{out_dir}/_audit")
    counts = [staged.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("raw_rows").alias("table_name"), "row_count")]
    for name in TABLE_NAMES:
        counts.append(getattr(stored, name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return union_all(counts)


def read_load(spark: SparkSession, out_dir: str) -> SupplyTables:
    return SupplyTables(*(spark.read.parquet(f"{out_dir}/{n}") for n in TABLE_NAMES))


def kpi_report(spark: SparkSession, load_dir: str, out_dir: str) -> DataFrame:
    """Read the stored load, compute and store the three KPIs, and return
    (query_name, row_count) per stored result."""
    t = read_load(spark, load_dir)
    results = {
        "supply_avg_days_to_ship": avg_days_to_ship(t.orders),
        "supply_on_time_counts": on_time_counts(t.orders),
        "supply_region_revenue": region_revenue(t.orders, t.order_items),
    }
    parts = []
    for name, df in results.items():
        write_table(df, f"{out_dir}/{name}")
        parts.append(spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("query_name"), "row_count"))
    return union_all(parts)


# ---------------------------------------------------------------- product upserts


def merge_product_batch(existing: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Upsert a batch of extract rows into a product table: products in the
    batch take the batch's latest version, others keep their row."""
    return upsert(existing, products(stage(batch_raw)), ["product_card_id"])


def batch_order_key(raw: DataFrame) -> F.Column:
    """Month of ordering as ``yyyyMM``; unreadable dates sort last."""
    ts = parse_mdy_datetime("order_date")
    return F.coalesce((F.year(ts) * 100 + F.month(ts)), F.lit(999999))


def _finished(spark: SparkSession, path: str) -> bool:
    """Whether a stored table's write completed (its success marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except Exception:
        return False


def replay_monthly_upserts(raw: DataFrame, out_dir: str) -> DataFrame:
    """Replay the extract as monthly product batches, storing one table
    version per batch under ``out_dir/v=<yyyyMM>``.

    The extract is read once: the latest version of each product within
    each month is one grouped aggregate, stored under ``out_dir/_batches``.
    Each version is then the previous stored version upserted with one
    month of those rows, read back from storage so the lineage stays one
    step long.  A version counts as finished once its write has committed
    (the success marker Spark writes last); a rerun skips finished versions
    and resumes with the first unfinished one, which it rewrites.  Only the
    list of distinct months, a bounded set, reaches the driver.
    """
    spark = raw.sparkSession
    batches_path = f"{out_dir}/_batches"
    if not _finished(spark, batches_path):
        staged = stage(raw)
        keyed = product_rows(staged.withColumn("_batch", batch_order_key(staged)), ("_batch",))
        per_batch = pick_per_key(keyed, ["_batch", "product_card_id"], F.col("order_item_id"),
                                 PRODUCT_COLUMNS, highest=True)
        per_batch.write.mode("overwrite").partitionBy("_batch").parquet(batches_path)
    per_batch = spark.read.parquet(batches_path)
    batches = [r[0] for r in per_batch.select("_batch").distinct().orderBy("_batch").collect()]
    done = 0
    while done < len(batches) and _finished(spark, f"{out_dir}/v={batches[done]}"):
        done += 1
    current = (spark.read.parquet(f"{out_dir}/v={batches[done - 1]}") if done
               else per_batch.drop("_batch").limit(0))
    for b in batches[done:]:
        path = f"{out_dir}/v={b}"
        merged = upsert(current, per_batch.where(F.col("_batch") == b).drop("_batch"), ["product_card_id"])
        write_table(merged, path)
        current = spark.read.parquet(path)
    return current


# ---------------------------------------------------------------- jobs
# Each ``*_job(spark, data_dir)`` reads the raw tables from ``data_dir`` and
# returns the analysis of the same name above with its default parameters.


def customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers(stage(read_extract(spark, data_dir)))


def products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products(stage(read_extract(spark, data_dir)))


def orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders(stage(read_extract(spark, data_dir)))


def order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_items(stage(read_extract(spark, data_dir)))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(read_extract(spark, data_dir))


def avg_days_to_ship_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_days_to_ship(orders(_staged(spark, data_dir), ["order_datetime", "ship_datetime"]))


def on_time_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_time_counts(orders(_staged(spark, data_dir), ["days_ship_scheduled", "days_ship_real"]))


def region_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _staged(spark, data_dir)
    return region_revenue(orders(raw, ["order_region"]), order_items(raw, "order_item_total"))


def region_revenue_collated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _staged(spark, data_dir)
    return region_revenue_collated(orders(raw, ["order_region"]), order_items(raw, "order_item_total"))


def market_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _staged(spark, data_dir)
    return market_monthly_revenue(orders(raw, ["market", "order_datetime"]), order_items(raw, "order_item_total"))


def late_share_by_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_share_by_mode(orders(_staged(spark, data_dir), ["late_delivery_risk", "shipping_mode"]))


def product_rank_in_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _staged(spark, data_dir)
    return product_rank_in_category(order_items(raw, "order_item_total"), products(raw))


def customer_segment_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _staged(spark, data_dir)
    return customer_segment_spend(customers(raw, ["segment"]), orders(raw, ["customer_id"]),
                                  order_items(raw, "order_item_total"))


def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _staged(spark, data_dir)
    cube = sales_cube(order_items(raw), orders(raw), products(raw))
    return spark.read.parquet(write_table(cube, run_folder(spark, "supply_sales_cube")))


def approx_customers_by_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_customers_by_market(read_extract(spark, data_dir))


def key_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_audit(stage(read_extract(spark, data_dir)))


def domain_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return domain_audit(stage(read_extract(spark, data_dir)))


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(read_extract(spark, data_dir), run_folder(spark, "supply_load"))


def kpi_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    load_dir = run_folder(spark, "supply_load")
    load(read_extract(spark, data_dir), load_dir).collect()
    return kpi_report(spark, load_dir, run_folder(spark, "supply_kpi_report"))


def monthly_upserts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = resumable_folder(spark, "supply_products_monthly", f"{data_dir}/supply_raw.parquet")
    return replay_monthly_upserts(read_extract(spark, data_dir), folder)


# ---------------------------------------------------------------- delimited text staging


def stage_from_csv(spark: SparkSession, path: str, stage_path: str,
                   encoding: str = "windows-1252") -> tuple[DataFrame, DataFrame]:
    """Read the extract as delimited text by column position into the
    staging schema: header skipped, every field quoted with doubled inner
    quotes, line breaks inside fields allowed, ``\\N`` for null.  Returns
    ``(rows, malformed)``; lines whose field count or values do not fit are
    reported in ``malformed`` and not loaded.  The parsed lines are stored
    once at ``stage_path``, the staging table, and the malformed lines as a
    report table beside it (``<stage_path>_malformed``)."""
    rows, malformed = read_csv_typed(spark, path, staging_schema(), encoding=encoding, null_token="\\N",
                                     stage_path=stage_path)
    report = write_table(malformed, f"{stage_path}_malformed")
    return rows, spark.read.parquet(report)


# ---------------------------------------------------------------- DuckDB statements
# Order headers come from the row with the lowest item id per order; item
# facts from the row with the lowest order id per item.

_MDY_SQL = """CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}(:\\d{{2}})?')
  THEN try_strptime({c}, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) END"""

_ORDERS_SQL = f"""
  SELECT order_id, unnest(o.v) FROM (
    SELECT order_id, arg_min({{'customer_id': order_customer_id, 'order_region': order_region, 'market': market,
                               'order_datetime': {_MDY_SQL.format(c='order_date')},
                               'ship_datetime': {_MDY_SQL.format(c='shipping_date')},
                               'days_ship_scheduled': days_for_shipment_scheduled,
                               'days_ship_real': days_for_shipping_real,
                               'late_delivery_risk': late_delivery_risk, 'shipping_mode': shipping_mode}},
                             (order_item_id IS NULL, order_item_id)) AS v
    FROM supply_raw WHERE order_id IS NOT NULL GROUP BY order_id) o
"""

_ITEMS_SQL = """
  SELECT order_item_id, arg_min({'order_id': order_id, 'total': order_item_total},
                                (order_id IS NULL, order_id)) AS v
  FROM supply_raw WHERE order_item_id IS NOT NULL GROUP BY order_item_id
"""

REGION_REVENUE_SQL = f"""
WITH o AS ({_ORDERS_SQL}), i AS ({_ITEMS_SQL})
SELECT o.order_region, CAST(round(sum(i.v.total), 2) AS DECIMAL(28,2)) AS revenue
FROM i JOIN o ON i.v.order_id = o.order_id GROUP BY o.order_region
"""

ON_TIME_COUNTS_SQL = f"""
WITH o AS ({_ORDERS_SQL})
SELECT CASE WHEN days_ship_real <= days_ship_scheduled THEN 'On-Time' ELSE 'Delayed' END AS status,
       count(*) AS cnt
FROM o GROUP BY 1
"""

AVG_DAYS_TO_SHIP_SQL = f"""
WITH o AS ({_ORDERS_SQL}),
d AS (SELECT date_diff('day', CAST(order_datetime AS DATE), CAST(ship_datetime AS DATE)) AS days FROM o
      WHERE order_datetime IS NOT NULL AND ship_datetime IS NOT NULL)
SELECT CAST(CASE WHEN count(*) > 0 THEN
         sign(sum(days)) * ((2 * abs(sum(days)) * 100 + count(*)) // (2 * count(*))) / 100 END AS DECIMAL(10,2))
       AS avg_days_to_ship
FROM d
"""

LATE_SHARE_BY_MODE_SQL = f"""
WITH o AS ({_ORDERS_SQL}),
a AS (SELECT shipping_mode, count(*) AS n, count(*) FILTER (WHERE late_delivery_risk = 1) AS late
      FROM o GROUP BY shipping_mode)
SELECT shipping_mode, n AS orders, late AS late_orders,
       CAST(((2 * 10000 * late + n) // (2 * n)) / 100 AS DECIMAL(10,2)) AS late_percent
FROM a
"""

MARKET_MONTHLY_REVENUE_SQL = f"""
WITH o AS ({_ORDERS_SQL}), i AS ({_ITEMS_SQL})
SELECT o.market, strftime(o.order_datetime, '%Y-%m') AS order_month,
       CAST(round(sum(i.v.total), 2) AS DECIMAL(28,2)) AS revenue, count(DISTINCT o.order_id) AS orders
FROM i JOIN o ON i.v.order_id = o.order_id GROUP BY 1, 2
"""
