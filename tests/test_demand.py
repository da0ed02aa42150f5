"""Demand forecasts: the hold-out beats repeating the last month, and actual units are exact."""

from __future__ import annotations

from collections import defaultdict

import pytest

from bizframe.plans import demand, supply_chain


def month_name(m):
    return f"{m // 12:04d}-{m % 12 + 1:02d}"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_hold_out_beats_the_last_month(spark, data_root, folder):
    raw = supply_chain.stage(supply_chain.read_extract(spark, f"{data_root}/{folder}"))
    units = defaultdict(int)
    for r in demand.monthly_units(raw).collect():
        units[r.product_card_id, r.month] = r.units
    first, latest = min(m for _, m in units), max(m for _, m in units)
    products = {p for p, _ in units}
    rows = {(r.product_card_id, r.month): r for r in demand.demand_forecast(demand.monthly_units(raw)).collect()}
    assert rows.keys() == {(p, month_name(m)) for p in products for m in range(latest - 3, latest + 3)}
    error = repeated = 0
    for product in products:
        size = 1 + sum(units[product, m] for m in range(first, latest - 3)) / (latest - 3 - first)
        for m in range(latest - 3, latest + 3):
            row = rows[product, month_name(m)]
            assert row.forecast_units >= 0
            assert row.actual_units == (units[product, m] if m < latest else None)
            if m < latest:
                error += (row.forecast_units - row.actual_units) ** 2 / size
                repeated += (units[product, latest - 4] - row.actual_units) ** 2 / size
    assert error <= 0.9 * repeated


def test_short_histories(spark):
    schema = "product_card_id long, month int, units long"
    rows = demand.demand_forecast(spark.createDataFrame([(1, 24000, 5)], schema)).orderBy("month").collect()
    assert [(r.month, r.actual_units, r.forecast_units) for r in rows] == [
        ("1999-10", 0, 0.0), ("1999-11", 0, 0.0), ("1999-12", 0, 0.0), ("2000-01", None, 0.0), ("2000-02", None, 0.0), ("2000-03", None, 0.0)]
    assert demand.demand_forecast(spark.createDataFrame([], schema)).count() == 0
