"""Approximate jobs stay within their stated error bounds, checked against exact answers."""

import math

from pyspark.sql import functions as F

from sales_engine.functions import numeric
from sales_engine.plans import jobs


def _within_rank(values, got, q, tol):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol * n for r in ranks)


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {r.jour: (r.n_rows, r.approx_customers) for r in jobs.approx_distinct_customers_per_day(spark, sf001).collect()}
    b = jobs.bronze(spark, sf001).where(F.col("jour").isNotNull())
    exact = {r.jour: (r.n, r.c) for r in b.groupBy("jour").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("client_id").alias("c")).collect()}
    assert set(got) == set(exact)
    for day, (n, c) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - c) <= 0.05 * c


def test_basket_quantiles_within_rank_bound(spark, sf001):
    silver = jobs.silver(spark, sf001).select("segment", numeric(F.col("panier_moyen")).alias("b")).where(F.col("b").isNotNull())
    per_segment = {}
    for r in silver.collect():
        per_segment.setdefault(r.segment, []).append(r.b)
    got = jobs.approx_basket_quantiles(spark, sf001).collect()
    assert {r.segment for r in got} == set(per_segment)
    for r in got:
        vals = sorted(per_segment[r.segment])
        assert r.n == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _within_rank(vals, v, q, 0.01)


def test_top_products_bound(spark, sf001):
    b = jobs.bronze(spark, sf001).where(F.col("produit_id").isNotNull())
    exact = {r.produit_id: r.c for r in b.groupBy("produit_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(exact.values())
    got = {r.produit_id: r.approx_count for r in jobs.approx_top_products(spark, sf001).collect()}
    assert len(got) == min(20, len(exact))
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for p, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert p in got
