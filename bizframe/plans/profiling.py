"""Row counts, column profiles, label repairs and column dependencies of the raw input tables.

The profile is the first look at a new extract: rows, nulls and exact
distinct values per column, and how many whole rows are repeats.  Each
table is read once; the per-table results are unioned into one frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.operators.dependencies import dependencies
from bizframe.operators.quality import table_profile, table_row_counts
from bizframe.operators.spelling import repairs
from bizframe.sources.io import read_table, union_all

# The raw tables of the five workloads.
RAW_TABLES = ("shop_products", "shop_customers", "shop_orders", "shop_order_items", "warehouses",
              "drivers", "vehicles", "shipments", "routes", "supply_raw", "order_extract", "chart_entries")

# Columns that hold one of a few labels each.
LABEL_COLUMNS = (("vehicles", "vehicle_type"), ("shipments", "status"), ("shop_products", "category"), ("shop_customers", "country"),
                 ("warehouses", "country"), ("order_extract", "product_category"), ("supply_raw", "category_name"),
                 ("supply_raw", "order_region"))
EXTRACT_IDS = ("order_item_id", "order_id", "customer_id", "product_card_id", "category_id", "department_id")


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, n_rows, n_null, n_distinct) for every column
    of every table, plus a ``'*'`` row per table counting distinct rows."""
    return union_all([table_profile(name, df) for name, df in tables.items()])


def row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_row_counts(raw_tables(spark, data_dir))


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_tables(raw_tables(spark, data_dir))


def label_repairs_job(spark: SparkSession, data_dir: str, columns: Sequence[tuple[str, str]] = LABEL_COLUMNS) -> DataFrame:
    """Likely misspelt labels with the label each one stands for, compared without case and surrounding spaces."""
    counts = [read_table(spark, data_dir, table).groupBy(F.lower(F.trim(column)).alias("label")).agg(F.count("*").alias("label_rows"))
              .where("label <> ''").select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "label", "label_rows")
              for table, column in columns]
    return repairs(union_all(counts), ["table_name", "column_name"])


def column_dependencies_job(spark: SparkSession, data_dir: str, max_error: float = 0.05) -> DataFrame:
    """What belongs to the order, the customer, the product or the item in the wide extract."""
    return dependencies(read_table(spark, data_dir, "supply_raw"), EXTRACT_IDS, max_error)
