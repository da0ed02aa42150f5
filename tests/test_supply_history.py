"""Customer periods and prices at order time, against plain replays of the rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from bizframe.functions.expressions import parse_mdy_datetime
from bizframe.operators.sequences import latest_before
from bizframe.plans import supply_chain, supply_history
from comparing import rows_of


def low_null(value):
    return (value is not None, value)


@pytest.mark.parametrize("ranges", [1, 7])
@pytest.mark.parametrize("descending", [False, True])
def test_latest_before_equals_plain_search(spark, ranges, descending):
    rows = [(0, i, None if i % 3 else i * 10) for i in range(60)] + [(k, i, i if k % 2 else None) for k in range(1, 9) for i in range(4)]
    df = spark.createDataFrame(rows, "k int, t int, v int").repartition(3)
    got = {(r.k, r.t): r.found for r in latest_before(df, "k", "t", F.col("v"), "found", descending, ranges).collect()}
    for k, t, _ in rows:
        before = [(u, v) for j, u, v in rows if j == k and v is not None and (u > t if descending else u < t)]
        expected = (min(before) if descending else max(before))[1] if before else None
        assert got[k, t] == expected


def replay(raw):
    rows = defaultdict(list)
    columns = supply_chain.CUSTOMER_COLUMNS.values()
    for r in raw.withColumn("at", parse_mdy_datetime("order_date")).where("customer_id IS NOT NULL AND at IS NOT NULL").collect():
        version = tuple(r[c] if r[c] != "" else None for c in columns)
        rows[r.customer_id].append((r.at, low_null(r.order_item_id), tuple(map(low_null, version))))
    out = []
    for customer, found in rows.items():
        changes = []
        for at, same_time in groupby(sorted(found), key=lambda r: r[0]):
            version = tuple(v for _, v in list(same_time)[-1][2])
            if not changes or changes[-1][1] != version:
                changes.append((at, version))
        ends = [at for at, _ in changes[1:]] + [None]
        out += [(customer, *version, at, end, end is None) for (at, version), end in zip(changes, ends)]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_history_equals_a_plain_replay(spark, data_root, scratch, folder):
    raw = supply_chain.stage(supply_chain.read_extract(spark, f"{data_root}/{folder}"))
    for _ in range(2):  # a rerun replaces both tables
        got = supply_history.customer_history(raw, scratch)
    expected = replay(raw)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert len(expected) > len({r[0] for r in expected})
    undated = raw.where("customer_id IS NOT NULL").where(parse_mdy_datetime("order_date").isNull())
    assert rows_of(spark.read.parquet(f"{scratch}/quarantine")) == rows_of(undated)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prices_at_order_equal_a_plain_search(spark, data_root, folder):
    got = supply_history.item_prices_at_order_job(spark, f"{data_root}/{folder}").collect()
    by_product = defaultdict(list)
    for r in got:
        if r.order_item_price is not None:
            by_product[r.product_card_id].append((r.order_datetime, r.order_item_id, r.order_item_price))
    for r in got:
        at, _, price = max((x for x in by_product[r.product_card_id] if x[0] < r.order_datetime), default=(None, None, None))
        assert (r.known_at, r.known_price) == (at, price)
        full = None not in (price, r.order_item_price, r.order_item_quantity)
        assert r.price_effect == ((r.order_item_price - price) * r.order_item_quantity if full else None)
    raw = supply_chain.stage(supply_chain.read_extract(spark, f"{data_root}/{folder}"))
    dated = supply_chain.orders(raw, ["order_datetime"]).where("order_datetime IS NOT NULL")
    assert len(got) == supply_chain.order_items(raw).where("product_card_id IS NOT NULL").join(dated, "order_id").count() > 100
