"""Reusable DataFrame steps on small made-up frames with odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizframe.operators import analytics, cleaning, keys, quality


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(
        [(1, " ann ", "x", None), (2, "Nan", "", 3.0), (2, "Nan", "", 3.0), (3, None, "y", 1.5)],
        "id int, name string, tag string, score double")


def test_normalize_and_rename_headers(spark):
    df = spark.createDataFrame([(1, 2)], "` order id ` int, `amount` int")
    assert cleaning.normalize_headers(df, strip=True, title=True, underscores=True).columns == ["Order_Id", "Amount"]
    assert cleaning.normalize_headers(df, underscores=True).columns == ["_order_id_", "amount"]
    with pytest.raises(ValueError):
        cleaning.normalize_headers(spark.createDataFrame([(1, 2)], "`a ` int, `a` int"), strip=True)
    assert cleaning.rename_columns(df, {"amount": "total", "missing": "x"}).columns == [" order id ", "total"]


def test_missing_value_steps(people):
    assert cleaning.drop_missing(people).count() == 2
    assert cleaning.drop_missing(people, ["name"]).count() == 3
    filled = cleaning.fill_missing(people, {"name": "?", "score": 0.0, "absent": 1})
    assert sorted(r.name for r in filled.collect()) == [" ann ", "?", "Nan", "Nan"]
    nulled = cleaning.sentinel_to_null(people, ["Nan", ""])
    assert nulled.where("name is null").count() == 3 and nulled.where("tag is null").count() == 2
    assert cleaning.distinct_rows(people).count() == 3


def test_coerce_columns_skips_absent(people):
    out = cleaning.coerce_columns(people, {"score": lambda c: c * 2, "absent": lambda c: c})
    assert sorted(r.score for r in out.collect() if r.score is not None) == [3.0, 6.0, 6.0]


def test_value_counts_first_n_and_bands(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", 2), (None, 5), ("c", None)], "k string, t int")
    assert [tuple(r) for r in analytics.value_counts(df, "k").collect()] == [("a", 2), ("b", 1), ("c", 1)]
    assert [tuple(r) for r in analytics.first_n(df, "k", "t", 2).collect()] == [("b", 1), ("a", 2)]
    bands = analytics.band_counts(df, "t", [("low", F.col("t") <= 2), ("high", F.col("t") > 2)])
    assert [tuple(r)[:2] for r in bands.collect()] == [("low", 2), ("high", 2)]


def test_top_k_per_group_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("x", "b", 1.0), ("x", "a", 1.0), ("x", "c", 2.0), ("y", "d", None), ("y", "e", 0.5)],
                               "g string, k string, m double")
    got = analytics.top_k_per_group(df, ["g"], 2, analytics.mean_desc_then("k", "m"), "r")
    assert sorted(tuple(r) for r in got.collect()) == [("x", "a", 1.0, 2), ("x", "c", 2.0, 1), ("y", "d", None, 2),
                                                       ("y", "e", 0.5, 1)]


def test_group_total_and_collated_grouping(spark):
    df = spark.createDataFrame([("A", 1), ("a", 2), ("á", 4), (None, 8), (None, 16)], "k string, v int")
    totals = {(r.k, r.v): r.t for r in analytics.attach_group_total(df, ["k"], "v", "t").collect()}
    assert totals[(None, 8)] == 24 and totals[("a", 2)] == 2
    folded = {r.k: r.s for r in analytics.group_collated(df, "k", [F.sum("v").alias("s")]).collect()}
    assert folded == {"A": 7, None: 24}


def test_audits(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None)], "cid int, pid int")
    assert {tuple(r) for r in quality.audit_primary_key(parent, ["id"]).collect()} == {(None, 1), (2, 2)}
    assert [r.cid for r in quality.audit_foreign_key(child, parent, "pid", "id").collect()] == [11]
    prof = {r.column_name: r.n_null for r in quality.null_profile(parent).collect()}
    assert prof == {"id": 1}
    assert parent.agg(quality.duplicate_count(parent)).first()[0] == 1


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    once = keys.upsert(target, updates, ["k"])
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(map(tuple, keys.upsert(once, updates, ["k"]).collect())) == sorted(map(tuple, once.collect()))
