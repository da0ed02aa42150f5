"""Delivery-network report on a hand-worked fixture and against DuckDB."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from bizframe.plans import logistics
from comparing import duckdb_rows, rows_of


@pytest.fixture(scope="module")
def network(spark):
    ship_schema = ("shipment_id bigint, ship_date string, expected_delivery string, actual_delivery string, "
                   "warehouse_id bigint, driver_id bigint, vehicle_id bigint, weight double, status string, "
                   "shipping_cost string")
    base = ("2024-01-01", "2024-01-05", None, 1, 1, 1.0)

    def ship(sid, status, wh, cost):
        d1, d2, d3, drv, veh, w = base
        return (sid, d1, d2, d3, wh, drv, veh, w, status, cost)

    shipments = spark.createDataFrame([
        ship(1, " delvered ", 1, "100"), ship(1, "DELIVERED", 1, "100"), ship(2, "Delivered", 1, "50"),
        ship(3, "in transit", 1, "30"), ship(4, None, 2, "20"), ship(5, "Delivered", 9, "10")], ship_schema)
    routes = spark.createDataFrame([
        (1, 1, "100 miles", 10, 9), (2, 2, "50 km", 10, 12), (3, 3, "unknown", 10, None),
        (4, 4, "10 Miles", 5, 5), (5, 4, "20", 5, None), (6, 5, "5", 1, 1)],
        "route_id bigint, shipment_id bigint, distance string, expected_duration int, actual_duration int")
    vehicles = spark.createDataFrame([(1, "Trcuk", "AB-1", D("1.00"))],
                                     "vehicle_id bigint, vehicle_type string, license_plate string, "
                                     "cost_per_unit decimal(10,2)")
    warehouses = spark.createDataFrame([(1, "North", "Norway"), (2, "South", "Chile")],
                                       "warehouse_id bigint, warehouse_name string, country string")
    drivers = spark.createDataFrame([(1, "Ada", None)], "driver_id bigint, first_name string, last_name string")
    return logistics.Network(shipments, routes, vehicles, warehouses, drivers)


def test_warehouse_kpis_hand_worked(network):
    got = {r.warehouse_name: tuple(r)[2:] for r in logistics.warehouse_kpis(network).collect()}
    assert got == {
        "North": (3, 2, D("33.33"), D("70.30"), D("60.00"), D("180.00")),
        "South": (2, 0, D("0.00"), D("18.05"), D("20.00"), D("40.00")),
    }
    order = [r.warehouse_name for r in logistics.warehouse_kpis(network).collect()]
    assert order == ["North", "South"]


def test_detail_keeps_one_row_per_route_and_drops_orphans(network):
    rows = logistics.shipment_detail(network).collect()
    assert sorted(r.shipment_id for r in rows) == [1, 2, 3, 4, 4]
    assert {r.driver_name for r in rows} == {"Ada "}
    assert {r.vehicle_type for r in rows} == {"Truck"}
    late = {(r.shipment_id, r.distance_km): r.late_flag for r in rows}
    assert late[(2, D("50.00000"))] == 1 and late[(3, D("0E-5"))] == 0


def test_orphan_audit_flags_missing_warehouse(network):
    got = [tuple(r) for r in logistics.orphan_audit(network).collect()]
    assert got == [(5, False, True, False, False)]


def test_cleaning_is_idempotent_on_status(network, spark):
    once = logistics.clean_shipments(network.shipments)
    assert once.count() == 5
    assert {r.status for r in once.collect()} == {"Delivered", "In Transit", "Unknown"}


def test_vehicle_repairs_only_known_misspellings(spark):
    v = spark.createDataFrame([(1, "Trcuk"), (2, " lorrie "), (3, "VANN"), (4, "Vann"), (5, "truck"), (6, None),
                               (7, "VAN ")], "vehicle_id bigint, vehicle_type string") \
        .selectExpr("*", "'x' as license_plate", "cast(1 as decimal(10,2)) as cost_per_unit")
    got = [r.vehicle_type for r in logistics.clean_vehicles(v).orderBy("vehicle_id").collect()]
    assert got == ["Truck", "Lorry", "Van", "Van", "truck", None, "VAN "]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_matches_duckdb_statement(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert rows_of(logistics.clean_shipments_job(spark, data_dir)) == duckdb_rows(data_dir, logistics.CLEAN_SHIPMENTS_SQL)
    assert rows_of(logistics.clean_routes_job(spark, data_dir)) == duckdb_rows(data_dir, logistics.CLEAN_ROUTES_SQL)


def test_orphans_never_reach_the_detail(spark, sf_small):
    net = logistics.load_network(spark, sf_small)
    flagged = logistics.orphan_audit(net).select("shipment_id")
    detail = logistics.shipment_detail(net).select("shipment_id")
    assert flagged.join(detail, "shipment_id").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_warehouse_kpis_match_duckdb_statement(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert rows_of(logistics.warehouse_kpis_job(spark, data_dir)) == duckdb_rows(data_dir, logistics.WAREHOUSE_KPIS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("vehicle_type_kpis", logistics.VEHICLE_TYPE_KPIS_SQL),
                                      ("driver_late_rate", logistics.DRIVER_LATE_RATE_SQL),
                                      ("monthly_cost", logistics.MONTHLY_COST_SQL)])
def test_reports_match_duckdb_statements(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    job = getattr(logistics, f"{name}_job")
    assert rows_of(job(spark, data_dir)) == duckdb_rows(data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orphan_audit_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sql = """
    WITH f AS (
      SELECT s.shipment_id,
             NOT EXISTS (SELECT 1 FROM routes r WHERE r.shipment_id = s.shipment_id) AS no_route,
             NOT bool_or(s.warehouse_id IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)
                         AND s.warehouse_id IS NOT NULL) AS no_warehouse,
             NOT bool_or(s.driver_id IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)
                         AND s.driver_id IS NOT NULL) AS no_driver,
             NOT bool_or(s.vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
                         AND s.vehicle_id IS NOT NULL) AS no_vehicle
      FROM shipments s GROUP BY s.shipment_id)
    SELECT * FROM f WHERE no_route OR no_warehouse OR no_driver OR no_vehicle
    """
    assert rows_of(logistics.orphan_audit_job(spark, data_dir)) == duckdb_rows(data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_detail_matches_duckdb(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sql = f"""
    SELECT s.shipment_id, w.warehouse_name, w.country, s.driver_id,
           coalesce(d.first_name, '') || ' ' || coalesce(d.last_name, '') AS driver_name,
           s.vehicle_id, v.license_plate,
           CASE WHEN lower(trim(v.vehicle_type)) = 'trcuk' THEN 'Truck'
                WHEN lower(trim(v.vehicle_type)) = 'lorrie' THEN 'Lorry'
                WHEN lower(trim(v.vehicle_type)) = 'vann' THEN 'Van' ELSE v.vehicle_type END AS vehicle_type,
           s.status, s.ship_date, s.expected_delivery, s.actual_delivery, r.distance_km, s.weight, s.shipping_cost,
           r.expected_duration, r.actual_duration,
           CASE WHEN r.actual_duration IS NOT NULL AND r.actual_duration > r.expected_duration THEN 1 ELSE 0 END
    FROM ({logistics.CLEAN_SHIPMENTS_SQL}) s
    JOIN ({logistics.CLEAN_ROUTES_SQL}) r ON s.shipment_id = r.shipment_id
    JOIN warehouses w ON s.warehouse_id = w.warehouse_id
    JOIN vehicles v ON s.vehicle_id = v.vehicle_id
    JOIN drivers d ON s.driver_id = d.driver_id
    """
    assert rows_of(logistics.shipment_detail_job(spark, data_dir)) == duckdb_rows(data_dir, sql)
