"""Delivery-network report: clean shipments, routes and vehicles, join them
with warehouses and drivers, and report KPIs.

Shipments arrive as received: repeated records, re-spelled statuses, dates
in several layouts and costs as text.  Cleaning is one projection per
table; repeats are removed after cleaning so that rows differing only in
spelling collapse while genuine updates stay.

Physical shape: shipments and routes are the two large inputs and meet in
a sort-merge join on shipment_id.  Warehouses is a fixed 40-row table and
is broadcast explicitly; vehicles and drivers grow with the network, so the
choice is left to adaptive execution, which broadcasts them only when their
measured size is under the threshold.  A warehouse holding a quarter of all
shipments never causes skew because its join is a broadcast and its
aggregates combine partially per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.functions.expressions import (canonicalize_labels, concat_or_empty,
                                            distance_to_km, month_bucket, parse_date_multi,
                                            safe_percent, to_number)
from bizframe.operators.analytics import materialize, median_per_group
from bizframe.operators.intervals import overlapping_pairs
from bizframe.sources.io import read_table, union_all

# Status spellings and the label each maps to (compared trimmed, lower-case).
STATUS_LABELS = {
    "Delivered": ["delivered", "delvered"],
    "Pending": ["pending"],
    "In Transit": ["in transit"],
}

# Known vehicle-type misspellings and their repair (compared trimmed,
# lower-case); every other value is kept exactly as stored.
VEHICLE_TYPE_REPAIRS = {
    "Truck": ["trcuk"],
    "Lorry": ["lorrie"],
    "Van": ["vann"],
}


@dataclass(frozen=True)
class Network:
    shipments: DataFrame
    routes: DataFrame
    vehicles: DataFrame
    warehouses: DataFrame
    drivers: DataFrame


def load_network(spark: SparkSession, data_dir: str) -> Network:
    return Network(*(read_table(spark, data_dir, n)
                     for n in ("shipments", "routes", "vehicles", "warehouses", "drivers")))


def clean_shipment_rows(shipments: DataFrame) -> DataFrame:
    """Typed, status-normalised shipment rows (repeats not yet removed)."""
    return shipments.select(
        "shipment_id",
        parse_date_multi("ship_date").alias("ship_date"),
        parse_date_multi("expected_delivery").alias("expected_delivery"),
        parse_date_multi("actual_delivery").alias("actual_delivery"),
        "warehouse_id", "driver_id", "vehicle_id", "weight",
        canonicalize_labels("status", STATUS_LABELS, default="Unknown").alias("status"),
        to_number("shipping_cost", "decimal(10,2)").alias("shipping_cost"),
    )


def clean_shipments(shipments: DataFrame) -> DataFrame:
    """Distinct cleaned shipment rows (nulls compare equal).

    Rows are hash-partitioned by shipment_id before the de-duplication:
    equal rows share a shipment_id, so the distinct needs no shuffle of its
    own, and the join with routes on shipment_id reuses the partitioning
    instead of shuffling the shipments a second time.
    """
    return clean_shipment_rows(shipments).repartition("shipment_id").distinct()


def clean_routes(routes: DataFrame) -> DataFrame:
    """Route legs with the distance text converted to kilometres."""
    return routes.select("route_id", "shipment_id", distance_to_km("distance").alias("distance_km"),
                         "expected_duration", "actual_duration")


def clean_vehicles(vehicles: DataFrame) -> DataFrame:
    """Vehicles with the three known type misspellings repaired."""
    return vehicles.select("vehicle_id",
                           canonicalize_labels("vehicle_type", VEHICLE_TYPE_REPAIRS, keep_others=True)
                           .alias("vehicle_type"),
                           "license_plate", "cost_per_unit")


DETAIL_COLUMNS = ["shipment_id", "warehouse_name", "country", "driver_id", "driver_name", "vehicle_id",
                  "license_plate", "vehicle_type", "status", "ship_date", "expected_delivery",
                  "actual_delivery", "distance_km", "weight", "shipping_cost", "expected_duration",
                  "actual_duration", "late_flag"]


def shipment_detail_from(shipments: DataFrame, t: Network) -> DataFrame:
    """Join cleaned shipment rows to routes, vehicles, warehouses, drivers.

    Inner joins throughout: a shipment lacking any partner vanishes and one
    with several routes gives several rows.  late_flag is 1 when the actual
    duration is known and longer than expected.
    """
    routes = clean_routes(t.routes)
    vehicles = clean_vehicles(t.vehicles)
    drivers = t.drivers.select("driver_id", concat_or_empty("first_name", "last_name").alias("driver_name"))
    warehouses = t.warehouses.select("warehouse_id", "warehouse_name", "country")
    joined = (shipments.join(routes, "shipment_id")
              .join(warehouses, "warehouse_id")
              .join(vehicles, "vehicle_id")
              .join(drivers, "driver_id"))
    late = F.when(F.col("actual_duration").isNotNull()
                  & (F.col("actual_duration") > F.col("expected_duration")), F.lit(1)).otherwise(F.lit(0))
    return joined.withColumn("late_flag", late).select(*DETAIL_COLUMNS)


def shipment_detail(t: Network) -> DataFrame:
    return shipment_detail_from(clean_shipments(t.shipments), t)


def _exact_avg(c: str) -> F.Column:
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))


def kpi_aggregates() -> list:
    """Aggregates of the warehouse report over detail rows."""
    delivered = F.col("status") == F.lit("Delivered")
    return [
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(delivered).alias("delivered_shipments"),
        F.count_if(delivered & (F.col("late_flag") == 0)).alias("_on_time"),
        F.sum("distance_km").alias("_dist_sum"), F.count("distance_km").alias("_dist_n"),
        F.sum("shipping_cost").alias("_cost_sum"), F.count("shipping_cost").alias("_cost_n"),
    ]


def kpi_projection(df: DataFrame) -> DataFrame:
    """Turn the additive aggregates of ``kpi_aggregates`` into the report."""
    return df.select(
        "country", "warehouse_name",
        F.col("total_shipments").cast("bigint"),
        F.col("delivered_shipments").cast("bigint"),
        safe_percent("_on_time", "total_shipments", 2, "decimal(10,2)").alias("on_time_percent"),
        F.round(F.try_divide(F.col("_dist_sum"), F.col("_dist_n").cast("decimal(20,0)")), 2)
        .cast("decimal(16,2)").alias("avg_distance_km"),
        F.round(F.try_divide(F.col("_cost_sum"), F.col("_cost_n").cast("decimal(20,0)")), 2)
        .cast("decimal(10,2)").alias("avg_shipping_cost"),
        F.col("_cost_sum").cast("decimal(20,2)").alias("total_revenue"),
    )


def warehouse_kpis_from(detail: DataFrame) -> DataFrame:
    agg = detail.groupBy("country", "warehouse_name").agg(*kpi_aggregates())
    return kpi_projection(agg).orderBy(F.col("on_time_percent").desc_nulls_last(),
                                       F.col("country").asc_nulls_first(),
                                       F.col("warehouse_name").asc_nulls_first())


def warehouse_kpis(t: Network) -> DataFrame:
    """KPIs per (country, warehouse name), best on-time rate first."""
    return warehouse_kpis_from(shipment_detail(t))


def _late_share(detail: DataFrame, keys: list[str]) -> DataFrame:
    return (detail.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("legs"), F.count_if(F.col("late_flag") == 1).alias("late_legs"),
                 _exact_avg("distance_km").alias("_avg_km")))


def vehicle_type_kpis(t: Network) -> DataFrame:
    """Legs, late share and mean distance per repaired vehicle type."""
    agg = _late_share(shipment_detail(t), ["vehicle_type"])
    return agg.select("vehicle_type", F.col("legs").cast("bigint"), F.col("late_legs").cast("bigint"),
                      safe_percent("late_legs", "legs", 2, "decimal(10,2)").alias("late_percent"),
                      F.round("_avg_km", 2).cast("decimal(16,2)").alias("avg_distance_km"))


def driver_late_rate(t: Network) -> DataFrame:
    """Late share of each driver's route legs."""
    agg = _late_share(shipment_detail(t), ["driver_id", "driver_name"])
    return agg.select("driver_id", "driver_name", F.col("legs").cast("bigint"),
                      F.col("late_legs").cast("bigint"),
                      safe_percent("late_legs", "legs", 2, "decimal(10,2)").alias("late_percent"))


def monthly_cost(t: Network) -> DataFrame:
    """Cleaned shipment rows, distinct shipments and cost per warehouse and
    month of shipping (no joins, so orphans count)."""
    clean = clean_shipments(t.shipments)
    return (clean.groupBy("warehouse_id", month_bucket("ship_date").alias("ship_month"))
            .agg(F.count(F.lit(1)).alias("shipment_rows"),
                 F.count_distinct("shipment_id").alias("shipments"),
                 F.sum("shipping_cost").cast("decimal(20,2)").alias("total_cost")))


def orphan_audit(t: Network) -> DataFrame:
    """Shipments that drop out of the detail join, with the missing partner.

    Each shipment row is tagged by left joins against the partner keys,
    then rows are combined per shipment id; only flagged ids are returned.
    """
    def keys(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(F.col(col).alias(col)).where(F.col(col).isNotNull()).distinct() \
            .withColumn(flag, F.lit(True))

    rows = t.shipments.select("shipment_id", "warehouse_id", "driver_id", "vehicle_id")
    tagged = (rows.join(F.broadcast(keys(t.warehouses, "warehouse_id", "_w")), "warehouse_id", "left")
              .join(keys(t.drivers, "driver_id", "_d"), "driver_id", "left")
              .join(keys(t.vehicles, "vehicle_id", "_v"), "vehicle_id", "left"))
    per_id = tagged.groupBy("shipment_id").agg(
        F.bool_or(F.coalesce("_w", F.lit(False))).alias("has_w"),
        F.bool_or(F.coalesce("_d", F.lit(False))).alias("has_d"),
        F.bool_or(F.coalesce("_v", F.lit(False))).alias("has_v"))
    routed = keys(t.routes, "shipment_id", "has_r")
    out = per_id.join(routed, "shipment_id", "left").select(
        "shipment_id",
        F.col("has_r").isNull().alias("no_route"),
        (~F.col("has_w")).alias("no_warehouse"),
        (~F.col("has_d")).alias("no_driver"),
        (~F.col("has_v")).alias("no_vehicle"))
    return out.where(F.col("no_route") | F.col("no_warehouse") | F.col("no_driver") | F.col("no_vehicle"))


def route_distance_outliers(t: Network, k: int = 3) -> DataFrame:
    """Route legs further from their warehouse's median distance than ``k``
    times the median of all such deviations, to review before they distort
    averages.  A leg counts once for every warehouse on its shipment's rows."""
    origins = t.shipments.where(F.col("warehouse_id").isNotNull()).select("shipment_id", "warehouse_id").distinct()
    legs = (t.routes.select("route_id", "shipment_id", "distance", distance_to_km("distance").alias("distance_km"))
            .where(F.col("distance_km").isNotNull()).join(origins, "shipment_id"))
    distances = materialize(legs.groupBy("warehouse_id", "distance_km").agg(F.count(F.lit(1)).alias("n")), "distances")
    medians = median_per_group(distances, "warehouse_id", "distance_km", "n", "median")
    gap = F.abs(F.col("distance_km") - F.col("median"))
    gaps = (distances.join(medians, "warehouse_id").groupBy("warehouse_id", gap.alias("gap"), "median")
            .agg(F.sum("n").alias("n")))
    spread = median_per_group(gaps, "warehouse_id", "gap", "n", "deviation").join(medians, "warehouse_id")
    return (legs.join(spread, "warehouse_id").where(gap > F.col("deviation") * F.lit(k))
            .select("warehouse_id", "route_id", "shipment_id", "distance", "distance_km",
                    F.col("median").cast("double").alias("median_km"),
                    F.col("deviation").cast("double").alias("deviation_km")))


# ---------------------------------------------------------------- jobs
# Each ``*_job(spark, data_dir)`` reads the raw tables from ``data_dir`` and
# returns the analysis of the same name above with its default parameters.


def double_bookings(t: Network) -> DataFrame:
    """Vehicles and drivers that were on two shipments at the same time, and the days they share.

    A booking runs from a shipment's first shipping day to its last actual
    delivery or, without one, its last expected one; updates of a shipment extend
    its booking.  Bookings that lack a day or end before they start are left out.
    """
    shipped = clean_shipments(t.shipments)
    known = [(name, shipped.join(table.select(f"{name}_id"), f"{name}_id", "left_semi"))
             for name, table in (("vehicle", t.vehicles), ("driver", t.drivers))]
    bookings = union_all([
        rows.groupBy(F.lit(name).alias("resource"), F.col(f"{name}_id").alias("resource_id"), "shipment_id")
        .agg(F.min("ship_date").alias("first"), F.coalesce(F.max("actual_delivery"), F.max("expected_delivery")).alias("last"))
        for name, rows in known]).where("first <= last")
    return overlapping_pairs(bookings, ["resource", "resource_id"], "shipment_id", "first", "last").withColumnsRenamed(
        {"id_a": "shipment_a", "id_b": "shipment_b"})



def clean_shipments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_shipments(read_table(spark, data_dir, "shipments"))


def clean_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_routes(read_table(spark, data_dir, "routes"))


def clean_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_vehicles(read_table(spark, data_dir, "vehicles"))


def shipment_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipment_detail(load_network(spark, data_dir))


def warehouse_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_kpis(load_network(spark, data_dir))


def vehicle_type_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_type_kpis(load_network(spark, data_dir))


def driver_late_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_late_rate(load_network(spark, data_dir))


def monthly_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cost(load_network(spark, data_dir))


def orphan_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_audit(load_network(spark, data_dir))


def route_distance_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_distance_outliers(load_network(spark, data_dir))


def double_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_bookings(load_network(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

_DATE = """CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}|\\d{{4}}/\\d{{2}}/\\d{{2}}')
  THEN TRY_CAST(replace(trim({c}), '/', '-') AS DATE) END"""

CLEAN_SHIPMENTS_SQL = f"""
SELECT DISTINCT shipment_id,
  {_DATE.format(c='ship_date')} AS ship_date,
  {_DATE.format(c='expected_delivery')} AS expected_delivery,
  {_DATE.format(c='actual_delivery')} AS actual_delivery,
  warehouse_id, driver_id, vehicle_id, weight,
  CASE WHEN lower(trim(status)) IN ('delivered', 'delvered') THEN 'Delivered'
       WHEN lower(trim(status)) = 'pending' THEN 'Pending'
       WHEN lower(trim(status)) = 'in transit' THEN 'In Transit'
       ELSE 'Unknown' END AS status,
  CASE WHEN regexp_full_match(trim(shipping_cost), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
       THEN CAST(trim(shipping_cost) AS DECIMAL(10,2)) END AS shipping_cost
FROM shipments
"""

CLEAN_ROUTES_SQL = """
WITH r AS (
  SELECT route_id, shipment_id, distance, expected_duration, actual_duration,
         regexp_extract(distance, '^\\s*([0-9]+(\\.[0-9]+)?)', 1) AS num FROM routes)
SELECT route_id, shipment_id,
  CAST(CASE WHEN distance IS NULL THEN NULL
            ELSE round(CAST(CASE WHEN num = '' THEN '0' ELSE num END AS DECIMAL(12,2)), 2)
                 * (CASE WHEN lower(distance) LIKE '%miles%' THEN 1.609 ELSE 1 END) END AS DECIMAL(16,5))
    AS distance_km,
  expected_duration, actual_duration
FROM r
"""

WAREHOUSE_KPIS_SQL = f"""
WITH s AS ({CLEAN_SHIPMENTS_SQL}),
r AS ({CLEAN_ROUTES_SQL}),
v AS (SELECT vehicle_id FROM vehicles),
d AS (SELECT driver_id FROM drivers),
j AS (
  SELECT w.country, w.warehouse_name, s.status, r.distance_km, s.shipping_cost,
         CASE WHEN r.actual_duration IS NOT NULL AND r.actual_duration > r.expected_duration
              THEN 1 ELSE 0 END AS late_flag
  FROM s JOIN r ON s.shipment_id = r.shipment_id
         JOIN warehouses w ON s.warehouse_id = w.warehouse_id
         JOIN v ON s.vehicle_id = v.vehicle_id
         JOIN d ON s.driver_id = d.driver_id),
a AS (
  SELECT country, warehouse_name, count(*) AS n,
         count(*) FILTER (WHERE status = 'Delivered') AS delivered,
         count(*) FILTER (WHERE status = 'Delivered' AND late_flag = 0) AS on_time,
         CAST(sum(distance_km) * 100000 AS HUGEINT) AS dist_u, count(distance_km) AS dist_n,
         CAST(sum(shipping_cost) * 100 AS HUGEINT) AS cost_c, count(shipping_cost) AS cost_n,
         sum(shipping_cost) AS cost_sum
  FROM j GROUP BY country, warehouse_name)
SELECT country, warehouse_name, CAST(n AS BIGINT) AS total_shipments, CAST(delivered AS BIGINT) AS delivered_shipments,
       CAST(((2 * 10000 * on_time + n) // (2 * n)) / 100 AS DECIMAL(10,2)) AS on_time_percent,
       CAST(CASE WHEN dist_n > 0 THEN (2 * dist_u + dist_n * 1000) // (2 * dist_n * 1000) / 100 END
            AS DECIMAL(16,2)) AS avg_distance_km,
       CAST(CASE WHEN cost_n > 0 THEN (2 * cost_c + cost_n) // (2 * cost_n) / 100 END AS DECIMAL(10,2))
         AS avg_shipping_cost,
       CAST(cost_sum AS DECIMAL(20,2)) AS total_revenue
FROM a
"""

_DETAIL_SQL = f"""
  SELECT s.shipment_id, s.driver_id, coalesce(dr.first_name, '') || ' ' || coalesce(dr.last_name, '') AS driver_name,
         CASE WHEN lower(trim(v.vehicle_type)) = 'trcuk' THEN 'Truck'
              WHEN lower(trim(v.vehicle_type)) = 'lorrie' THEN 'Lorry'
              WHEN lower(trim(v.vehicle_type)) = 'vann' THEN 'Van'
              ELSE v.vehicle_type END AS vehicle_type,
         r.distance_km,
         CASE WHEN r.actual_duration IS NOT NULL AND r.actual_duration > r.expected_duration
              THEN 1 ELSE 0 END AS late_flag
  FROM ({CLEAN_SHIPMENTS_SQL}) s
  JOIN ({CLEAN_ROUTES_SQL}) r ON s.shipment_id = r.shipment_id
  JOIN warehouses w ON s.warehouse_id = w.warehouse_id
  JOIN vehicles v ON s.vehicle_id = v.vehicle_id
  JOIN drivers dr ON s.driver_id = dr.driver_id
"""

VEHICLE_TYPE_KPIS_SQL = f"""
WITH a AS (
  SELECT vehicle_type, count(*) AS legs, count(*) FILTER (WHERE late_flag = 1) AS late,
         CAST(sum(distance_km) * 100000 AS HUGEINT) AS dist_u, count(distance_km) AS dist_n
  FROM ({_DETAIL_SQL}) GROUP BY vehicle_type)
SELECT vehicle_type, CAST(legs AS BIGINT) AS legs, CAST(late AS BIGINT) AS late_legs,
       CAST(((2 * 10000 * late + legs) // (2 * legs)) / 100 AS DECIMAL(10,2)) AS late_percent,
       CAST(CASE WHEN dist_n > 0 THEN (2 * dist_u + dist_n * 1000) // (2 * dist_n * 1000) / 100 END
            AS DECIMAL(16,2)) AS avg_distance_km
FROM a
"""

DRIVER_LATE_RATE_SQL = f"""
WITH a AS (
  SELECT driver_id, driver_name, count(*) AS legs, count(*) FILTER (WHERE late_flag = 1) AS late
  FROM ({_DETAIL_SQL}) GROUP BY driver_id, driver_name)
SELECT driver_id, driver_name, CAST(legs AS BIGINT) AS legs, CAST(late AS BIGINT) AS late_legs,
       CAST(((2 * 10000 * late + legs) // (2 * legs)) / 100 AS DECIMAL(10,2)) AS late_percent
FROM a
"""

MONTHLY_COST_SQL = f"""
SELECT warehouse_id, strftime(ship_date, '%Y-%m') AS ship_month, CAST(count(*) AS BIGINT) AS shipment_rows,
       CAST(count(DISTINCT shipment_id) AS BIGINT) AS shipments, CAST(sum(shipping_cost) AS DECIMAL(20,2)) AS total_cost
FROM ({CLEAN_SHIPMENTS_SQL}) GROUP BY 1, 2
"""
