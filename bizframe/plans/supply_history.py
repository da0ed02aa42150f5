"""What was known when: customer details and product prices along order time.

Both follow values of a key through time, and one customer or product may hold a
large share of all rows, so they run on ranges of (key, time) instead of one
window per key (``operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.functions.expressions import parse_mdy_datetime
from bizframe.operators.sequences import latest_before
from bizframe.plans.supply_chain import CUSTOMER_COLUMNS, customer_rows, order_items, orders, read_extract, stage
from bizframe.session import run_folder
from bizframe.sources.io import write_table


def customer_versions(dated: DataFrame) -> DataFrame:
    """One version per customer and time, of rows with the columns of ``customer_rows`` and a ``valid_from``.

    Of several rows at one time, the one with the highest item id counts, then
    the greatest version; nulls are lowest in both.
    """
    version = F.struct(*CUSTOMER_COLUMNS)
    return (dated.groupBy("customer_id", "valid_from").agg(F.max(F.struct("order_item_id", version.alias("version"))).alias("row"))
            .select("customer_id", "valid_from", "row.version"))


def customer_periods(versions: DataFrame) -> DataFrame:
    """The periods in which each customer's details stayed the same.

    A customer who returns to earlier details gets another period; the last one
    is open (``valid_to`` null, ``is_current``).
    """
    followed = latest_before(versions, "customer_id", "valid_from", F.struct("version"), "before")
    changes = followed.where("before IS NULL OR NOT before.version <=> version").drop("before")
    ended = latest_before(changes, "customer_id", "valid_from", F.col("valid_from"), "valid_to", descending=True)
    return ended.select("customer_id", "version.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def customer_history(raw: DataFrame, out_dir: str) -> DataFrame:
    """Store every customer's periods and, apart from them, the rows without a readable order time.

    Writes ``<out_dir>/history`` and ``<out_dir>/quarantine`` (the extract's rows
    as they came) and replaces what an earlier run left there.
    """
    ordered = parse_mdy_datetime("order_date")
    known = raw.where("customer_id IS NOT NULL")
    write_table(known.where(ordered.isNull()), f"{out_dir}/quarantine")
    dated = customer_rows(known.where(ordered.isNotNull()), ordered.alias("valid_from"))
    return raw.sparkSession.read.parquet(write_table(customer_periods(customer_versions(dated)), f"{out_dir}/history"))


def item_prices_at_order(raw: DataFrame) -> DataFrame:
    """Every order item with the price its product was last known to have before the order.

    That is the price of the product's latest item ordered strictly earlier that
    has one, however long ago; of items at that time the highest id counts.  Items
    without a product or a dated order are left out.
    """
    dated = orders(raw, ["order_datetime"]).where("order_datetime IS NOT NULL")
    items = (order_items(raw, "order_item_price").where("product_card_id IS NOT NULL").join(dated, "order_id")
             .select("order_item_id", "order_id", "product_card_id", "order_datetime", "order_item_quantity", "order_item_price"))
    priced = F.when(F.col("order_item_price").isNotNull(), F.struct("order_item_id", "order_item_price"))
    times = items.groupBy("product_card_id", "order_datetime").agg(F.max(priced).alias("newest"))
    price = F.when(F.col("newest").isNotNull(), F.struct(F.col("newest.order_item_price").alias("price"), F.col("order_datetime").alias("at")))
    known = latest_before(times, "product_card_id", "order_datetime", price, "known").drop("newest")
    change = (F.col("order_item_price") - F.col("known.price")) * F.col("order_item_quantity")
    return items.join(known, ["product_card_id", "order_datetime"]).select(
        "order_item_id", "order_id", "product_card_id", "order_datetime", "order_item_quantity", "order_item_price",
        F.col("known.price").alias("known_price"), F.col("known.at").alias("known_at"),
        change.cast("decimal(30,4)").alias("price_effect"))


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_history(stage(read_extract(spark, data_dir)), run_folder(spark, "customer-history"))


def item_prices_at_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_prices_at_order(stage(read_extract(spark, data_dir)))
