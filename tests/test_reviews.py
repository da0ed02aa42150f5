"""Outlier, consistency, basket and cube reports against plain recounts of the tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from statistics import median

import pytest

from bizframe.plans import charts, logistics, retail, supply_chain

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_route_distance_outliers(spark, data_root, folder):
    tables = logistics.load_network(spark, f"{data_root}/{folder}")
    origins = defaultdict(set)
    for s in tables.shipments.select("shipment_id", "warehouse_id").collect():
        if s.warehouse_id is not None:
            origins[s.shipment_id].add(s.warehouse_id)
    by_warehouse = defaultdict(list)
    for r in logistics.clean_routes(tables.routes).collect():
        for w in origins[r.shipment_id] if r.distance_km is not None else ():
            by_warehouse[w].append((r.route_id, r.distance_km))
    want = set()
    for w, legs in by_warehouse.items():
        middle = median(d for _, d in legs)
        spread = median(abs(d - middle) for _, d in legs)
        want |= {(w, r, float(middle), float(spread)) for r, d in legs if abs(d - middle) > 3 * spread}
    got = logistics.route_distance_outliers_job(spark, f"{data_root}/{folder}").collect()
    assert {(r.warehouse_id, r.route_id, r.median_km, r.deviation_km) for r in got} == want and len(got) == len(want)


@FOLDERS
def test_rank_movement_consistency(spark, data_root, folder):
    rows = charts.cleaned(spark, f"{data_root}/{folder}").select(
        "spotify_id", "country", "snapshot_date_fromAPI", "daily_rank_top50list", "daily_rank_movement").collect()
    ranks, want = defaultdict(set), defaultdict(int)
    for song, country, day, rank, _ in rows:
        ranks[song, country, day].add(rank)
    for song, country, day, rank, move in rows:
        before = ranks.get((song, country, day - timedelta(days=1))) if day else None
        if before and move is not None and rank + move not in before:
            want[song, country, day, rank, move, rank + move, tuple(sorted(before))] += 1
    got = charts.rank_movement_consistency_job(spark, f"{data_root}/{folder}").collect()
    assert {(*r[:6], tuple(r.previous_ranks)): r.chart_rows for r in got} == want


@FOLDERS
def test_bought_together(spark, data_root, folder):
    t = retail.load_shop(spark, f"{data_root}/{folder}")
    orders = {r[0] for r in t.orders.select("order_id").collect()}
    products = {r[0] for r in t.products.select("product_id").collect()}
    baskets, alone, pairs = defaultdict(set), defaultdict(int), defaultdict(int)
    for o, p in t.items.select("order_id", "product_id").collect():
        if o in orders and p in products:
            baskets[o].add(p)
    for held in baskets.values():
        for p in held:
            alone[p] += 1
        for pair in combinations(sorted(held), 2):
            pairs[pair] += 1
    want = {(a, b): (n, alone[a], alone[b], pytest.approx(n * len(baskets) / (alone[a] * alone[b])))
            for (a, b), n in pairs.items() if n >= 2}
    got = retail.bought_together_job(spark, f"{data_root}/{folder}").collect()
    assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift) for r in got} == want


@FOLDERS
def test_sales_cube(spark, data_root, folder):
    raw = supply_chain.stage(supply_chain.read_extract(spark, f"{data_root}/{folder}"))
    orders = {r.order_id: r for r in supply_chain.orders(raw).collect()}
    category = {r.product_card_id: r.category_name for r in supply_chain.products(raw).collect()}
    groups = defaultdict(list)
    for i in supply_chain.order_items(raw).collect():
        o = orders.get(i.order_id)
        values = (o and o.market, category.get(i.product_card_id),
                  o.order_datetime.strftime("%Y-%m") if o and o.order_datetime else None)
        for mask in range(8):
            chosen = [mask >> k & 1 for k in range(3)]
            names = ",".join(n for n, c in zip(supply_chain.CUBE_COLUMNS, chosen) if c)
            groups[(names, *(v if c else None for v, c in zip(values, chosen)))].append((i, o))
    cents = lambda xs: sum(xs, Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP) if xs else None
    want = {}
    for key, rows in groups.items():
        units = [i.order_item_quantity for i, _ in rows if i.order_item_quantity is not None]
        want[key] = (len(rows), len({i.order_id for i, _ in rows} - {None}), len({o.customer_id for _, o in rows if o} - {None}),
                     sum(units) if units else None, cents([i.order_item_total for i, _ in rows if i.order_item_total is not None]),
                     cents([i.order_item_total * i.order_item_profit_ratio for i, _ in rows
                            if i.order_item_total is not None and i.order_item_profit_ratio is not None]))
    got = supply_chain.sales_cube_job(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == want and len(got) == len(want)
