"""How many customers each two markets share, kept as sketches by month.

A sketch stands for the set of customers of one market and month in a few
kilobytes.  New months add their sketches to the store; earlier rows are never
read again, since sketches can be united.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.functions.expressions import month_bucket, parse_mdy_datetime
from bizframe.plans.supply_chain import read_extract
from bizframe.session import run_folder

# 2 ** 16 registers: a standard error of 0.4 %.
PRECISION = 16


def add_rows(raw: DataFrame, store_dir: str) -> None:
    """Add the customers of a batch of extract rows to the stored sketches of their months."""
    month = month_bucket(parse_mdy_datetime("order_date"))
    rows = raw.select(month.alias("month"), "market", "order_customer_id").dropna()
    (rows.groupBy("month", "market").agg(F.hll_sketch_agg("order_customer_id", PRECISION).alias("customers"))
     .write.mode("append").parquet(store_dir))


def shared_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    """For every month and pair of markets, customers up to then in either and in both.

    Markets are paired in code-point order, also in months without orders.  Both
    numbers are estimates.
    """
    stored = spark.read.parquet(store_dir).groupBy("month", "market").agg(F.hll_union_agg("customers").alias("customers"))
    months = stored.agg(F.collect_set("month")).scalar()
    grid = stored.select("market").distinct().select("market", F.explode(months).alias("month"))
    so_far = Window.partitionBy("market").orderBy("month")
    known = grid.join(stored, ["month", "market"], "left").select("month", "market", F.hll_union_agg("customers").over(so_far).alias("customers"))
    one, other = (known.select("month", F.col("market").alias(f"market_{x}"), F.col("customers").alias(x)) for x in "ab")
    size = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch).cast("double"), F.lit(0.0))
    either = size(F.coalesce(F.hll_union("a", "b"), "a", "b"))
    return (one.join(other, "month").where("market_a < market_b").withColumn("customers_either", either)
            .select("month", "market_a", "market_b", "customers_either",
                    F.greatest(size("a") + size("b") - F.col("customers_either"), F.lit(0.0)).alias("customers_both")))


def shared_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_folder(spark, "market-customers")
    add_rows(read_extract(spark, data_dir), store)
    return shared_customers(spark, store)
