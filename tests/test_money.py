import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sales_engine.functions import money_label, money_sum, numeric_sum, round_half_even_exact


def test_round_by_exact_binary_value(spark):
    vals = [2.675, 25.005, 1.005, 0.125, 0.375, 205.255, -2.675, 0.0, 1e-300, 123456.785]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.r for r in df.select(round_half_even_exact(F.col("x"), 2).alias("r")).collect()]
    assert got == [round(v, 2) for v in vals]
    assert got[1] == 25.0


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 50), st.floats(0, 1e6, allow_nan=False)), min_size=1, max_size=200))
def test_round_matches_python(spark, pairs):
    df = spark.createDataFrame([(q, p) for q, p in pairs], "q int, p double")
    got = [r.r for r in df.select(round_half_even_exact(F.col("q") * F.col("p"), 2).alias("r")).collect()]
    assert got == [round(q * p, 2) for q, p in pairs]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(-1e9, 1e9, allow_nan=False), min_size=1, max_size=100))
def test_label_matches_python_format(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.l for r in df.select(money_label(F.col("x")).alias("l")).collect()]
    assert got == [format(v, ",.2f") + " €" for v in vals]


def test_label_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (1285.5,), (0.0,)], "x double")
    assert [r.l for r in df.select(money_label(F.col("x")).alias("l")).collect()] == [None, None, "1,285.50 €", "0.00 €"]


def test_sums(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,), (float("nan"),)], "m double")
    r = df.agg(money_sum(F.col("m")).alias("s"), numeric_sum(F.col("m")).alias("n")).collect()[0]
    assert math.isnan(r.s) and r.n == 0.3
    empty = spark.createDataFrame([(None,)], "m double").agg(money_sum(F.col("m")).alias("s"), numeric_sum(F.col("m")).alias("n")).collect()[0]
    assert (empty.s, empty.n) == (None, 0.0)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=300))
def test_sum_does_not_depend_on_order(spark, cents):
    vals = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in vals], "m double")
    a = df.repartition(1).agg(money_sum(F.col("m"))).collect()[0][0]
    b = df.repartition(5).orderBy(F.rand(3)).agg(money_sum(F.col("m"))).collect()[0][0]
    assert a == b == float(sum(cents)) / 100


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-(2.0**62), 2.0**62, allow_nan=False), min_size=1, max_size=100))
def test_label_exact_for_large_amounts(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.l for r in df.select(money_label(F.col("x")).alias("l")).collect()]
    assert got == [format(v, ",.2f") + " €" for v in vals]


def test_tiny_and_huge_amounts_are_summed_without_loss(spark):
    tiny = spark.createDataFrame([(1e-7,)] * 10, "x double")
    assert tiny.agg(money_sum(F.col("x"))).first()[0] == pytest.approx(1e-6)
    # One huge amount must not make the others' sum depend on their order.
    cents = [0.1] * 10 + [0.2] * 10
    mixed = spark.createDataFrame([(x,) for x in [*cents, 2.0**52]], "x double")
    assert mixed.agg(money_sum(F.col("x"))).first()[0] == 2.0**52 + 3.0


def test_large_amounts_are_rounded_to_cents(spark):
    values = [50000000000000.015625, -50000000000000.015625, 2.0**51 + 0.5, 2.0**46 + 0.484375, 2.0**60]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(round_half_even_exact(F.col("x"))).collect()
    assert [r[0] for r in rows] == [round(v, 2) for v in values]
