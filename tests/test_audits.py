"""Overlaps, label repairs, column dependencies and shared customers against plain searches."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bizframe.functions.expressions import parse_mdy_datetime
from bizframe.operators import dependencies as dependency_search
from bizframe.operators.dependencies import dependencies
from bizframe.operators.intervals import overlapping_pairs
from bizframe.operators.spelling import repairs
from bizframe.plans import logistics, profiling, shared_customers


def overlaps(ranges):
    """Sweep over the ranges of each key by first day."""
    out = set()
    by_key = defaultdict(list)
    for *key, id_, first, last in ranges:
        by_key[tuple(key)].append((first, last, id_))
    for key, own in by_key.items():
        for (f, l, i), (g, m, j) in combinations(sorted(own), 2):
            if g <= l:
                out.add((*key, min(i, j), max(i, j), g, min(l, m)))
    return out


def test_overlaps_of_short_and_very_long_ranges(spark):
    day = lambda n: dt.date(1969, 11, 1) + dt.timedelta(days=n)
    ranges = [(i % 3, i, day(i * 7 % 100), day(i * 7 % 100 + i * i % 23)) for i in range(150)]
    ranges += [(0, 900, dt.date(1, 1, 1), dt.date(9999, 12, 31)), (0, 901, day(30), day(30)), (0, 902, day(30), day(30))]
    got = overlapping_pairs(spark.createDataFrame(ranges, "k int, id int, f date, l date"), ["k"], "id", "f", "l").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == overlaps(ranges)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_double_bookings(spark, data_root, folder):
    t = logistics.load_network(spark, f"{data_root}/{folder}")
    found = defaultdict(lambda: ([], [], []))
    ids = {"vehicle": {r[0] for r in t.vehicles.select("vehicle_id").collect()}, "driver": {r[0] for r in t.drivers.select("driver_id").collect()}}
    for r in logistics.clean_shipments(t.shipments).collect():
        for resource in ids:
            if r[f"{resource}_id"] in ids[resource]:
                for days, c in zip(found[resource, r[f"{resource}_id"], r.shipment_id], ("ship_date", "actual_delivery", "expected_delivery")):
                    days += [r[c]] if r[c] else []
    ranges = [(*key, min(s), max(a or e)) for key, (s, a, e) in found.items() if s and (a or e) and min(s) <= max(a or e)]
    got = logistics.double_bookings(t).collect()
    assert len(got) == len(set(got)) > 10 and set(map(tuple, got)) == overlaps(ranges)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_all_labels(labels):
    out = set()
    for label, n in labels.items():
        near = [(edits(label, other), -m, other) for other, m in labels.items() if m > n]
        near = [x for x in near if x[0] <= (1 if len(label) <= 4 else 2)]
        if near:
            e, m, other = min(near)
            out.add((label, n, other, -m, e))
    return out


def test_repairs_equal_all_pairs(spark):
    words = ["truck", "trcuk", "truk", "rucks", "van", "vann", "va", "v", "a", "zürich", "zurich", "international shipments", "xinternational shipmentsx",
             "intrnational shipmets", "zzinternational shipment", "aaaaaaaaaaaa", "aaaaaaaaaaaaaa", "aaaaaaaaaabb", "abcabcabcabcabc", "bcabcabcabcabcx"]
    labels = {w: 1 + 7 * i % 11 for i, w in enumerate(words)}
    got = repairs(spark.createDataFrame([("t", *x) for x in labels.items()], "t string, label string, label_rows long"), ["t"]).drop("t")
    assert set(map(tuple, got.collect())) == by_all_labels(labels)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs_of_all_label_columns(spark, data_root, folder):
    expected = set()
    for table, column in profiling.LABEL_COLUMNS:
        rows = spark.read.parquet(f"{data_root}/{folder}/{table}.parquet").select(column).collect()
        labels = Counter(r[0].strip(" ").lower() for r in rows if r[0] and r[0].strip(" "))
        expected |= {(table, column, *r) for r in by_all_labels(labels)}
    got = set(map(tuple, profiling.label_repairs_job(spark, f"{data_root}/{folder}").collect()))
    assert got == expected
    assert ("trcuk", "truck") in {(r[2], r[4]) for r in got}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dependencies_equal_a_plain_search(spark, data_root, folder):
    ids = profiling.EXTRACT_IDS[:4]
    df = spark.read.parquet(f"{data_root}/{folder}/supply_raw.parquet").select(
        *ids, "order_date", "market", "customer_fname", "customer_street", "product_name", "product_price", "order_item_quantity", "type")
    rows = [r.asDict() for r in df.collect()]
    determined = {}
    for size in range(len(ids) + 1):
        for set_ in combinations(ids, size):
            for column in set(df.columns) - set(set_):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in set_)][r[column]] += 1
                bad = len(rows) - sum(max(g.values()) for g in groups.values())
                if 20 * bad <= len(rows) and not any(c == column and set(s) < set(set_) for s, c in determined):
                    determined[set_, column] = bad
    expected = {(",".join(s), c, bad, bad / len(rows)) for (s, c), bad in determined.items()}
    assert set(map(tuple, dependencies(df, ids).collect())) == expected
    assert dependencies(df.limit(0), ids).count() == 0


def test_shared_customers_added_month_by_month(spark, sf_small, scratch):
    raw = spark.read.parquet(f"{sf_small}/supply_raw.parquet")
    ordered = parse_mdy_datetime("order_date")
    for batch in (ordered < F.lit("2024-06-15"), ordered >= F.lit("2024-06-15")):  # one month comes in two batches
        shared_customers.add_rows(raw.where(batch), f"{scratch}/store")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in shared_customers.shared_customers(spark, f"{scratch}/store").collect()}
    seen, months = defaultdict(set), set()
    rows = [r for r in raw.select(F.date_format(ordered, "yyyy-MM").alias("m"), "market", "order_customer_id").collect() if None not in tuple(r)]
    markets = sorted({r.market for r in rows})
    for r in rows:
        seen[r.m, r.market].add(r.order_customer_id)
        months.add(r.m)
    so_far = defaultdict(set)
    for month in sorted(months):
        for market in markets:
            so_far[market] |= seen[month, market]
        for a, b in combinations(markets, 2):
            either, both = got.pop((month, a, b))
            exact = len(so_far[a] | so_far[b])
            assert abs(either - exact) <= 0.05 * exact
            assert 0 <= both and abs(both - len(so_far[a] & so_far[b])) <= 0.05 * exact
    assert not got


def test_dependencies_look_at_large_sets_first(spark, monkeypatch):
    """What all ids together leave open is not tested with fewer; large groups are counted in parts."""
    rows = [(i // 2, i % 3, i // 40, i) for i in range(120)]
    df = spark.createDataFrame(rows, "fine int, coarse int, by_fine int, free int")
    tested, count = [], dependency_search.bad_rows
    monkeypatch.setattr(dependency_search, "LARGE_GROUP", 5)
    monkeypatch.setattr(dependency_search, "bad_rows", lambda rows, wanted: tested.extend(wanted := list(wanted)) or count(rows, wanted))
    got = set(map(tuple, dependencies(df.withColumn("free", F.col("free") % 2), ["fine", "coarse"], 0.0).collect()))
    assert got == {("fine", "by_fine", 0, 0.0), ("fine,coarse", "free", 0, 0.0)}
    tested.clear()
    double = df.union(df.withColumn("free", -F.col("free") - 1))
    assert {r.column_name for r in dependencies(double, ["fine", "coarse"], 0.0).collect()} == {"by_fine"}
    assert [ids for ids, column in tested if column == 3] == [(0, 1)]
