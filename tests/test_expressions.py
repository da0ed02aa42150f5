"""Scalar expressions on hand-picked values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizframe.functions import expressions as X


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values, dtype="string"):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_capitalises_after_any_non_letter(spark):
    got = apply(spark, X.title_case, ["kristi rush md", "bo o'neil", "ann_lee_md", "ÉLAN élan", "a1b", "", None,
                                      "  padded  ", "MIXED case"])
    assert got == ["Kristi Rush Md", "Bo O'Neil", "Ann_Lee_Md", "Élan Élan", "A1B", "", None,
                   "  Padded  ", "Mixed Case"]


def test_strip_text_removes_all_surrounding_whitespace(spark):
    assert apply(spark, X.strip_text, [" \t a b \n", "x", None]) == ["a b", "x", None]
    assert apply(spark, lambda c: X.strip_text(c, all_whitespace=False), ["\t a \t"]) == ["\t a \t"]


def test_to_number_accepts_only_plain_numbers(spark):
    got = apply(spark, X.to_number, ["123.45", " 7 ", "1,200", "$5", "NaN", "abc", "", "-3.5", "1e3", None, "12d"])
    assert got == [Decimal("123.45"), Decimal("7.00"), None, None, None, None, None, Decimal("-3.50"),
                   Decimal("1000.00"), None, None]


def test_to_number_rounds_half_away_from_zero(spark):
    got = apply(spark, lambda c: X.to_number(c, "decimal(10,2)"), ["1.005", "-1.005", "2.675"])
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.68")]


def test_to_whole_number(spark):
    got = apply(spark, X.to_whole_number, ["57", "57.0", " 57.00 ", "57.5", "NEW", "n/a", "", None, "-3"])
    assert got == [57, 57, 57, None, None, None, None, None, -3]


def test_parse_iso_datetime(spark):
    got = apply(spark, X.parse_iso_datetime, ["2024-02-29", " 2024-01-05 13:04:05 ", "2023-02-30", "2019",
                                              "05/01/2024", "not a date", "", None])
    assert got == [dt.datetime(2024, 2, 29), dt.datetime(2024, 1, 5, 13, 4, 5), None, None, None, None, None, None]


def test_parse_date_multi(spark):
    got = apply(spark, X.parse_date_multi, ["2024-03-01", "2024/03/02", "02-03-2024", "", "TBD", None,
                                            "2024-02-30", "2024-03/01"])
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), None, None, None, None, None, None]


def test_parse_mdy_datetime_allows_unpadded_fields(spark):
    got = apply(spark, X.parse_mdy_datetime, ["1/18/2018 2:27", "12/31/2017 23:59:58", "1/1/2018", "", None,
                                              "13/1/2018 1:00"])
    assert got == [dt.datetime(2018, 1, 18, 2, 27), dt.datetime(2017, 12, 31, 23, 59, 58), None, None, None, None]


def test_distance_to_km(spark):
    got = apply(spark, X.distance_to_km, ["120 miles", "120 Miles", " 120 MILES", "95 km", "95.5 km", "95",
                                          "1,200 km", "unknown", "", None, "10.005 miles"])
    assert got == [Decimal("193.08000"), Decimal("193.08000"), Decimal("193.08000"), Decimal("95.00000"),
                   Decimal("95.50000"), Decimal("95.00000"), Decimal("1.00000"), Decimal("0.00000"),
                   Decimal("0.00000"), None, Decimal("16.10609")]


def test_to_boolean(spark):
    assert apply(spark, X.to_boolean, ["True", " false ", "true", "yes", "", None]) == [True, False, True, None,
                                                                                       None, None]


def test_net_revenue_is_exact_and_null_safe(spark):
    df = spark.createDataFrame([(2, Decimal("1200.00"), Decimal("0")), (1, Decimal("90.00"), Decimal("10")),
                                (3, Decimal("9.99"), Decimal("3.33")), (None, Decimal("1"), Decimal("0")),
                                (1, Decimal("1"), None)],
                               "q int, p decimal(10,2), d decimal(5,2)")
    got = [r[0] for r in df.select(X.net_revenue("q", "p", "d")).collect()]
    assert got[:3] == [Decimal("2400"), Decimal("81"), Decimal("28.971999")]
    assert got[3:] == [None, None]


def test_canonicalize_labels(spark):
    mapping = {"Delivered": ["delivered", "delvered"], "Pending": ["pending"]}
    got = apply(spark, lambda c: X.canonicalize_labels(c, mapping, default="Unknown"),
                [" delvered ", "DELIVERED", "pending ", "lost", None])
    assert got == ["Delivered", "Delivered", "Pending", "Unknown", "Unknown"]
    kept = apply(spark, lambda c: X.canonicalize_labels(c, {"Truck": ["trcuk"]}, keep_others=True),
                 ["Trcuk", "truck", "VAN ", None])
    assert kept == ["Truck", "truck", "VAN ", None]


@pytest.mark.parametrize("num,den,expected", [(1, 3, Decimal("33.33")), (2, 3, Decimal("66.67")),
                                              (1, 0, None), (0, 5, Decimal("0.00"))])
def test_safe_percent(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "a long, b long")
    assert df.select(X.safe_percent("a", "b")).first()[0] == expected


def test_to_datetime_tries_layouts_in_order(spark):
    got = apply(spark, lambda c: X.to_datetime(c, ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "MM/dd/yyyy"]),
                ["2024-01-05 10:00:00", " 2024-01-06 ", "01/07/2024", "7 Jan 2024", None])
    assert got == [dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 7), None, None]


def test_split_explode_keeps_empty_pieces(spark):
    from bizframe.operators.cleaning import split_explode

    df = spark.createDataFrame([(1, "a, b,,c,"), (2, None), (3, "x|y")], "id int, s string")
    got = sorted((r.id, r.p) for r in split_explode(df, "s", "p").collect() if r.id != 2)
    assert got == [(1, ""), (1, ""), (1, "a"), (1, "b"), (1, "c"), (3, "x|y")]
    assert [r.p for r in split_explode(df, "s", "p").where("id = 2").collect()] == [None]
    piped = sorted(r.p for r in split_explode(df.where("id = 3"), "s", "p", sep="|").collect())
    assert piped == ["x", "y"]
