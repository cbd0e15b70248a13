"""Breakdowns kept by changes against a full recomputation. Silver rows are made up for the test."""

import random

from sales_engine.operators import gold
from sales_engine.plans import breakdowns
from sales_engine.sources.tables import read_silver

from helpers import multiset

SILVER = "client_id int, client_nom string, pays string, segment string, jour string, total_depense double, nb_achats long"


def test_totals_equal_a_recomputation_after_each_change(spark, work):
    pick = random.Random(4)
    silver, stored = f"{work}/silver", f"{work}/gold"
    for step in range(4):
        days = pick.sample(["2026-03-01", "2026-03-02", "2026-03-03", None], 2)
        rows = [
            (i, pick.choice(["a", "b", None]), pick.choice(["FR", "BE", "fr", None]), pick.choice("PE"), pick.choice(days), pick.choice([0.1, 0.2, 1e13, None, float("nan")]), 1)
            for i in range(12)
        ]
        fresh = spark.createDataFrame(rows, SILVER)
        # The second time stands for a run that is repeated after a failure.
        for _ in range(2):
            breakdowns.refresh(spark, fresh, silver, stored, f"step-{step}")
        now = read_silver(spark, silver)
        assert multiset(breakdowns.country_totals(spark, stored).collect()) == multiset(gold.revenue_by_country(now).collect())
        assert multiset(breakdowns.customer_totals(spark, stored).collect()) == multiset(gold.spend_by_customer(now).collect())
