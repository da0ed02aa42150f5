"""Order-export analyses: two cleaning policies and their summaries.

The export arrives as text in five columns (order id, customer name, order
date, product category, amount).  Two cleaning policies exist:

* **strict** -- names, ids and categories are stripped, spaces become
  underscores, text is title-cased; any incomplete row (a missing or
  ``nan`` field, an unreadable date or amount) is dropped; repeats stay.
* **lenient** -- names are title-cased without stripping (padding becomes
  underscores), categories title-cased; rows missing a name, date or amount
  are dropped, then repeated rows are removed.

Both are single projections plus a filter (the lenient one adds one
``distinct``), so they run in the scan's code-generated stage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, StringType, StructField, StructType,
                               TimestampNTZType)

from bizframe.functions.expressions import (month_bucket, parse_iso_datetime, strip_text,
                                            title_case, to_number)
from bizframe.operators.analytics import attach_group_total, band_counts, top_k
from bizframe.operators.cleaning import normalize_headers
from bizframe.session import run_folder
from bizframe.sources.io import read_csv_inferred, read_csv_text, read_table, union_all, write_csv

CLEAN_COLUMNS = ["Order_Id", "Customer_Name", "Order_Date", "Product_Category", "Amount"]

CLEAN_SCHEMA = StructType([
    StructField("Order_Id", StringType()),
    StructField("Customer_Name", StringType()),
    StructField("Order_Date", TimestampNTZType()),
    StructField("Product_Category", StringType()),
    StructField("Amount", DecimalType(18, 2)),
])

AMOUNT_TYPE = "decimal(18,2)"


def read_order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export, every column text."""
    return read_table(spark, data_dir, "order_extract")


def canonical_headers(raw: DataFrame) -> DataFrame:
    """Headers stripped, title-cased and with spaces as underscores
    (``order_id`` -> ``Order_Id``)."""
    return normalize_headers(raw, strip=True, title=True, underscores=True)


def _text(df: DataFrame, name: str):
    return F.col(name).cast("string")


def clean_strict(raw: DataFrame) -> DataFrame:
    """Strictly cleaned rows (see module doc).  Null text first reads
    ``'nan'``, which title-cases to ``'Nan'`` and so drops the row."""
    df = canonical_headers(raw)
    nan = F.lit("nan")

    def name_like(c):
        return title_case(F.replace(strip_text(F.coalesce(_text(df, c), nan)), F.lit(" "), F.lit("_")))

    out = df.select(
        name_like("Order_Id").alias("Order_Id"),
        name_like("Customer_Name").alias("Customer_Name"),
        parse_iso_datetime(F.col("Order_Date")).alias("Order_Date"),
        title_case(strip_text(F.coalesce(_text(df, "Product_Category"), nan))).alias("Product_Category"),
        to_number(F.col("Amount"), AMOUNT_TYPE).alias("Amount"),
    )
    nan_title = F.lit("Nan")
    return out.where(
        F.col("Order_Date").isNotNull() & F.col("Amount").isNotNull()
        & (F.col("Order_Id") != nan_title) & (F.col("Customer_Name") != nan_title)
        & (F.col("Product_Category") != nan_title))


def _lenient_projection(raw: DataFrame, fill_nan: bool) -> DataFrame:
    df = canonical_headers(raw)

    def filled(c):
        return F.coalesce(F.col(c), F.lit("nan")) if fill_nan else F.col(c)

    return df.select(
        F.col("Order_Id").alias("Order_Id"),
        title_case(F.replace(filled("Customer_Name"), F.lit(" "), F.lit("_"))).alias("Customer_Name"),
        parse_iso_datetime(F.col("Order_Date")).alias("Order_Date"),
        title_case(filled("Product_Category")).alias("Product_Category"),
        to_number(F.col("Amount"), AMOUNT_TYPE).alias("Amount"),
    )


def clean_lenient(raw: DataFrame) -> DataFrame:
    """Leniently cleaned rows: missing name, date or amount dropped, then one
    copy of each distinct row."""
    out = _lenient_projection(raw, fill_nan=False)
    return out.na.drop(subset=["Customer_Name", "Order_Date", "Amount"]).distinct()


def clean_lenient_as_written(raw: DataFrame) -> DataFrame:
    """Lenient cleaning where a missing name or category becomes the text
    ``'Nan'`` and the row survives, as a frame library's string conversion
    does with missing values."""
    out = _lenient_projection(raw, fill_nan=True)
    return out.na.drop(subset=["Order_Date", "Amount"]).distinct()


# ---------------------------------------------------------------- summaries


def category_spend(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("Product_Category").agg(F.sum("Amount").alias("Amount"))
            .orderBy(F.col("Product_Category").asc_nulls_first()))


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Amount per calendar month that has rows, months ascending."""
    return (clean.groupBy(month_bucket("Order_Date").alias("Order_Month"))
            .agg(F.sum("Amount").alias("Amount"))
            .orderBy(F.col("Order_Month").asc_nulls_first()))


def top_customers(clean: DataFrame, k: int = 5) -> DataFrame:
    totals = clean.groupBy("Customer_Name").agg(F.sum("Amount").alias("Amount"))
    return top_k(totals, k, [F.col("Amount").desc_nulls_last(), F.col("Customer_Name").asc_nulls_first()])


def _tiers(df: DataFrame, value: str, edges: tuple[int, int]) -> DataFrame:
    lo, hi = (F.lit(Decimal(e)) for e in edges)
    v = F.col(value)
    return band_counts(df, value, [("High", v > hi), ("Mid", (v > lo) & (v <= hi)), ("Low", v <= lo)])


def spend_tiers(clean: DataFrame, edges: tuple[int, int] = (500, 2000)) -> DataFrame:
    """Order rows per amount band (High > 2000, Mid > 500, Low <= 500)."""
    return _tiers(clean, "Amount", edges)


def spend_tiers_per_customer(clean: DataFrame, edges: tuple[int, int] = (500, 2000)) -> DataFrame:
    """Customers per band of their total amount."""
    totals = clean.groupBy("Customer_Name").agg(F.sum("Amount").alias("total"))
    return _tiers(totals, "total", edges)


def customer_totals(clean: DataFrame) -> DataFrame:
    """Every row with its customer's total spend, highest totals first."""
    out = attach_group_total(clean, ["Customer_Name"], "Amount", "Total_Spend")
    return (out.select(*CLEAN_COLUMNS, "Total_Spend")
            .orderBy(F.col("Total_Spend").desc_nulls_last(), F.col("Amount").desc_nulls_last()))


def largest(clean: DataFrame, k: int | None = 10) -> DataFrame:
    """Rows by amount descending (ties by the other columns ascending,
    nulls first); with ``k``, only the first k."""
    ordered = clean.orderBy(F.col("Amount").desc_nulls_last(),
                            *[F.col(c).asc_nulls_first() for c in
                              ("Customer_Name", "Order_Id", "Order_Date", "Product_Category")])
    return ordered.limit(k) if k is not None else ordered


# ---------------------------------------------------------------- round trip and reports


def csv_round_trip(clean: DataFrame, path: str) -> DataFrame:
    """Write rows as headed comma-separated text and read them back with
    inferred types; missing-value tokens (NA, N/A, null, nan) read as null."""
    spark = clean.sparkSession
    write_csv(clean, path)
    back = read_csv_inferred(spark, path, multi_line=True, columns=clean.columns,
                             text=("Order_Id", "Customer_Name", "Product_Category"))
    return back.select(
        F.col("Order_Id").cast("string"), F.col("Customer_Name").cast("string"),
        F.col("Order_Date").cast("timestamp_ntz"), F.col("Product_Category").cast("string"),
        F.col("Amount").cast("double"))


def _csv_row_counts(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    parts = []
    for name, path in outputs.items():
        parts.append(read_csv_text(spark, path, multi_line=True, columns=["first"])
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("file_name"), F.col("row_count").cast("bigint")))
    return union_all(parts)


def report_strict(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean strictly and write four headed text outputs under ``out_dir``:
    cleaned rows, category totals, monthly totals and the top five
    customers.  Returns (file_name, row_count) per output; a rerun replaces
    the outputs.

    The export is cleaned once: the three summaries are computed from the
    cleaned rows read back from their written file with exact types, not by
    cleaning the export again for each summary.
    """
    spark = raw.sparkSession
    paths = {"cleaned_orders": write_csv(clean_strict(raw), f"{out_dir}/cleaned_orders")}
    clean = read_clean_csv(spark, paths["cleaned_orders"])
    summaries = {
        "total_spending_per_category": category_spend(clean),
        "monthly_sales_trend": monthly_sales(clean),
        "top_5_customers": top_customers(clean, 5),
    }
    for name, df in summaries.items():
        paths[name] = write_csv(df, f"{out_dir}/{name}", single_file=True)
    return _csv_row_counts(spark, paths)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned rows written by ``write_csv``, read back with their exact types."""
    return (spark.read.schema(CLEAN_SCHEMA).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))


def report_lenient(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean leniently and write processed rows, the rows by amount, and the
    monthly totals computed from the processed rows read back from their
    file.  Returns (file_name, row_count) per output."""
    spark = raw.sparkSession
    headers = normalize_headers(raw, underscores=True)
    clean = clean_lenient(headers)
    processed = write_csv(clean, f"{out_dir}/processed_orders")
    back = read_clean_csv(spark, processed)
    by_amount = write_csv(back.orderBy(F.col("Amount").desc_nulls_last()), f"{out_dir}/Total_Spend")
    monthly = write_csv(monthly_sales(back), f"{out_dir}/Monthly_Sales", single_file=True)
    return _csv_row_counts(spark, {"processed_orders": processed, "Total_Spend": by_amount,
                                   "Monthly_Sales": monthly})


# ---------------------------------------------------------------- jobs
# Each ``*_job(spark, data_dir)`` reads the raw tables from ``data_dir`` and
# returns the analysis of the same name above with its default parameters.


def clean_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_strict(read_order_extract(spark, data_dir))


def clean_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lenient(read_order_extract(spark, data_dir))


def clean_lenient_as_written_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lenient_as_written(read_order_extract(spark, data_dir))


def category_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_spend(clean_strict_job(spark, data_dir))


def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales(clean_strict_job(spark, data_dir))


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers(clean_strict_job(spark, data_dir), 5)


def spend_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_tiers(clean_strict_job(spark, data_dir))


def spend_tiers_per_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_tiers_per_customer(clean_strict_job(spark, data_dir))


def monthly_sales_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales(clean_lenient_job(spark, data_dir))


def customer_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_totals(clean_lenient_job(spark, data_dir))


def largest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest(clean_lenient_job(spark, data_dir), 10)


def top_customers_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers(clean_lenient_job(spark, data_dir), 10)


def csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_round_trip(clean_lenient_job(spark, data_dir), run_folder(spark, "orders_csv_round_trip"))


def report_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_strict(read_order_extract(spark, data_dir), run_folder(spark, "orders_report_strict"))


def report_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_lenient(read_order_extract(spark, data_dir), run_folder(spark, "orders_report_lenient"))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the cleaned rows and the monthly totals.

_AMOUNT_SQL = """CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
     THEN CAST(CAST(trim(amount) AS DOUBLE) AS DECIMAL(18,2)) END"""

_DATE_SQL = """CASE WHEN regexp_full_match(trim(order_date), '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
     THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END"""

MONTHLY_SALES_STRICT_SQL = f"""
WITH c AS (
  SELECT {_DATE_SQL} AS d, {_AMOUNT_SQL} AS a,
         lower(trim(coalesce(order_id, 'nan'))) AS i,
         lower(trim(coalesce(customer_name, 'nan'))) AS n,
         lower(trim(coalesce(product_category, 'nan'))) AS p
  FROM order_extract)
SELECT strftime(d, '%Y-%m') AS Order_Month, CAST(sum(a) AS DECIMAL(28,2)) AS Amount
FROM c WHERE d IS NOT NULL AND a IS NOT NULL AND i <> 'nan' AND n <> 'nan' AND p <> 'nan'
GROUP BY 1 ORDER BY 1
"""


def _title_sql(expr: str) -> str:
    """DuckDB title case: letter runs get an upper-case first letter and
    lower-case rest; other runs are kept."""
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')")


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


_CLEAN_STRICT_SQL = f"""
  SELECT {_title_sql(f"replace({_strip_sql('coalesce(order_id, ' + repr('nan') + ')')}, ' ', '_')")} AS Order_Id,
         {_title_sql(f"replace({_strip_sql('coalesce(customer_name, ' + repr('nan') + ')')}, ' ', '_')")} AS Customer_Name,
         {_DATE_SQL} AS Order_Date,
         {_title_sql(_strip_sql("coalesce(product_category, 'nan')"))} AS Product_Category,
         {_AMOUNT_SQL} AS Amount
  FROM order_extract
"""

_STRICT_ROWS_SQL = f"""
  SELECT * FROM ({_CLEAN_STRICT_SQL})
  WHERE Order_Date IS NOT NULL AND Amount IS NOT NULL
    AND Order_Id <> 'Nan' AND Customer_Name <> 'Nan' AND Product_Category <> 'Nan'
"""

CLEAN_STRICT_SQL = _STRICT_ROWS_SQL

CATEGORY_SPEND_SQL = f"""
SELECT Product_Category, CAST(sum(Amount) AS DECIMAL(28,2)) AS Amount FROM ({_STRICT_ROWS_SQL}) GROUP BY 1
"""

TOP_CUSTOMERS_SQL = f"""
SELECT Customer_Name, CAST(sum(Amount) AS DECIMAL(28,2)) AS Amount FROM ({_STRICT_ROWS_SQL})
GROUP BY 1 ORDER BY Amount DESC, Customer_Name ASC LIMIT 5
"""

_LENIENT_ROWS_SQL = f"""
  SELECT DISTINCT * FROM (
    SELECT order_id AS Order_Id, {_title_sql("replace(customer_name, ' ', '_')")} AS Customer_Name,
           {_DATE_SQL} AS Order_Date, {_title_sql("product_category")} AS Product_Category,
           {_AMOUNT_SQL} AS Amount
    FROM order_extract)
  WHERE Customer_Name IS NOT NULL AND Order_Date IS NOT NULL AND Amount IS NOT NULL
"""

CLEAN_LENIENT_SQL = _LENIENT_ROWS_SQL

TOP_CUSTOMERS_LENIENT_SQL = f"""
SELECT Customer_Name, CAST(sum(Amount) AS DECIMAL(28,2)) AS Amount FROM ({_LENIENT_ROWS_SQL})
GROUP BY 1 ORDER BY Amount DESC, Customer_Name ASC LIMIT 10
"""

MONTHLY_SALES_LENIENT_SQL = f"""
SELECT strftime(Order_Date, '%Y-%m') AS Order_Month, CAST(sum(Amount) AS DECIMAL(28,2)) AS Amount
FROM ({_LENIENT_ROWS_SQL}) GROUP BY 1
"""

SPEND_TIERS_SQL = f"""
WITH r AS ({_STRICT_ROWS_SQL}),
b AS (SELECT count(*) FILTER (WHERE Amount > 2000) AS hi,
             count(*) FILTER (WHERE Amount > 500 AND Amount <= 2000) AS mid,
             count(*) FILTER (WHERE Amount <= 500) AS lo, count(*) AS n FROM r),
t AS (SELECT 'High' AS tier, hi AS k, n FROM b UNION ALL SELECT 'Mid', mid, n FROM b
      UNION ALL SELECT 'Low', lo, n FROM b)
SELECT tier, CAST(k AS BIGINT) AS n,
       CAST(CASE WHEN n > 0 THEN ((2 * 1000 * k + n) // (2 * n)) / 10 END AS DECIMAL(10,1)) AS percent
FROM t
"""
