"""Forecast the units of every product for the coming months.

Each product's monthly units are smoothed with several weights for recent months;
the weight whose one-month-ahead errors were smallest so far makes the forecast.
A product's series is an array of months, so all products are fitted at once by
array functions, whatever the number of products or rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize
from bizframe.plans.supply_chain import order_items, orders, read_extract, stage

# Shares of the newest month in the smoothed level; 0 is the plain mean of all months.
WEIGHTS = (0.0, 0.05, 0.1, 0.2, 0.35, 0.6)
HELD_OUT, AHEAD = 3, 3


def monthly_units(raw: DataFrame) -> DataFrame:
    """Units per product and month number (years times 12 plus months)."""
    dated = orders(raw, ["order_datetime"]).where("order_datetime IS NOT NULL")
    items = order_items(raw, "order_item_quantity").where("product_card_id IS NOT NULL").join(dated, "order_id")
    month = (F.year("order_datetime") * 12 + F.month("order_datetime") - 1).alias("month")
    return items.groupBy("product_card_id", month).agg(F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units"))


def _smoothed(series: Column, weight: float) -> Column:
    """Level after the last month, and the mean squared error of each level as a forecast of the next month."""
    start = F.struct(F.lit(0.0).alias("level"), F.lit(0).alias("n"), F.lit(0.0).alias("errors"))

    def step(state: Column, units: Column) -> Column:
        n = state["n"] + 1
        share = F.greatest(F.lit(weight), 1 / n)
        error = F.when(state["n"] > 0, F.pow(units - state["level"], 2)).otherwise(0.0)
        return F.struct((state["level"] + share * (units - state["level"])).alias("level"), n.alias("n"),
                        (state["errors"] + error).alias("errors"))

    return F.aggregate(series, start, step, lambda s: F.struct((s["errors"] / F.greatest(s["n"], F.lit(1))).alias("error"), s["level"].alias("level")))


def forecast(series: Column) -> Column:
    """Units expected in each coming month, from an array of monthly units; 0 without any month."""
    return F.greatest(F.array_min(F.array(*(_smoothed(series, w) for w in WEIGHTS)))["level"], F.lit(0.0))


def demand_forecast(units: DataFrame) -> DataFrame:
    """Actual and forecast units of every product, from three months before the latest month to two after it.

    The latest month may be incomplete, so it is forecast, not learned from.
    Forecasts of the three months before it are a hold-out: they use earlier months
    only.  Months without orders count as 0.
    """
    units = materialize(units, "monthly-units")
    first, latest = units.agg(F.min("month"), F.max("month")).first()
    if latest is None:
        first = latest = 0
    by_month = units.groupBy("product_card_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("units"))

    def series(end: int) -> Column:
        months = F.sequence(F.lit(first), F.lit(end - 1)) if end > first else F.array().cast("array<int>")
        return F.transform(months, lambda m: F.coalesce(F.try_element_at("units", m), F.lit(0)).cast("double"))

    start = latest - HELD_OUT
    fitted = by_month.select("product_card_id", "units", forecast(series(start)).alias("held_out"), forecast(series(latest)).alias("coming"))
    months = F.explode(F.sequence(F.lit(start), F.lit(latest + AHEAD - 1))).alias("month")
    actual = F.when(F.col("month") < latest, F.coalesce(F.try_element_at("units", "month"), F.lit(0)))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return fitted.select("*", months).select(
        "product_card_id", name.alias("month"), actual.cast("long").alias("actual_units"),
        F.when(F.col("month") < latest, F.col("held_out")).otherwise(F.col("coming")).alias("forecast_units"))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_forecast(monthly_units(stage(read_extract(spark, data_dir))))
