"""Property tests: each example is a whole list of generated values checked
in one Spark job, to keep the number of jobs small."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bizframe.functions import expressions as X
from bizframe.operators import analytics
from bizframe.plans import orders

SETTINGS = settings(max_examples=15, deadline=None)
# Letters whose upper case is a single letter; a leading German sharp s
# upper-cases to "SS" in Spark, a known difference from Python's title().
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ éÉñ_'-1 \t")), max_size=12)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_title_case_is_idempotent_and_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(X.title_case("v").alias("t"))
    rows = once.select("t", X.title_case("t").alias("tt")).collect()
    for v, r in zip(values, rows):
        assert r.t == r.tt
        assert r.t == v.title()


NUMBERS = st.decimals(min_value=-10**9, max_value=10**9, places=4, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(NUMBERS, min_size=1, max_size=30))
def test_to_number_rounds_like_decimal_half_up(spark, values):
    texts = [f"  {v}  " for v in values]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "v string")
           .select(X.to_number("v", "decimal(18,2)")).collect()]
    assert got == [v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-100, 3000)), min_size=0, max_size=40))
def test_band_counts_sum_to_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    v = F.col("v")
    out = analytics.band_counts(df, "v", [("low", v <= 500), ("mid", (v > 500) & (v <= 2000)), ("high", v > 2000)])
    counts = {r.tier: r.n for r in out.collect()}
    assert sum(counts.values()) == sum(1 for x in values if x is not None)
    assert set(counts) == {"low", "mid", "high"}


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = orders.read_order_extract(spark, odd_dir)
    a = sorted(map(tuple, orders.monthly_sales(orders.clean_strict(raw)).collect()))
    b = sorted(map(tuple, orders.monthly_sales(orders.clean_strict(raw.repartition(7))).collect()))
    c = sorted(map(tuple, orders.monthly_sales(orders.clean_strict(raw.coalesce(1))).collect()))
    assert a == b == c


def test_cleaning_twice_equals_cleaning_once(spark, odd_dir):
    raw = orders.read_order_extract(spark, odd_dir)
    once = orders.clean_lenient(raw)
    again = orders.clean_lenient(once.select(
        F.col("Order_Id").alias("order_id"), F.col("Customer_Name").alias("customer_name"),
        F.date_format("Order_Date", "yyyy-MM-dd HH:mm:ss").alias("order_date"),
        F.col("Product_Category").alias("product_category"), F.col("Amount").cast("string").alias("amount")))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


@pytest.mark.parametrize("scale", [0, 2, 4])
def test_ratio_is_rounded_once(spark, scale):
    rng = random.Random(scale)
    pairs = [(2871, 28667), (1, 8), (-1, 8), (5, -1000), (0, 7), (3, 0)]
    pairs += [(rng.randrange(10 ** rng.randrange(1, 12)), rng.randrange(1, 10 ** rng.randrange(1, 10))) for _ in range(400)]
    df = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", X.exact_ratio("n", "d", scale).alias("r"), X.safe_percent("n", "d", scale).alias("p"))
    place = Decimal(1).scaleb(-scale)
    with localcontext() as context:
        context.prec = 60
        for n, d, ratio, percent in df.collect():
            for got, factor in ((ratio, 1), (percent, 100)):
                want = (Decimal(factor * n) / Decimal(d)).quantize(place, ROUND_HALF_UP) if d else None
                assert got == want, (n, d)
