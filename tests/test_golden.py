"""The eight-message pipeline case: midnight boundary, tie, zone offset, null country,
a duplicate and junk. The customers, products and amounts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from sales_engine.operators import gold
from sales_engine.operators.messages import bronze_from_records
from sales_engine.operators.silver import customer_daily

from helpers import records_from_texts

MESSAGES = [
    '{"vente_id":1,"client_id":1,"produit_id":1,"timestamp":"2025-03-01T09:00:00.000001","quantite":1,"montant":200.0,"client_nom":"Ana","produit_nom":"Écran","categorie":"Électronique","pays":"France","segment":"Particulier"}',
    '{"vente_id":2,"client_id":1,"produit_id":2,"timestamp":"2025-03-01T23:59:59.999999","quantite":2,"montant":25.0,"client_nom":"Ana","produit_nom":"Câble","categorie":"Électronique","pays":"France","segment":"Particulier"}',
    '{"vente_id":3,"client_id":1,"produit_id":1,"timestamp":"2025-03-02T00:00:00","quantite":1,"montant":200.0,"client_nom":"Ana","produit_nom":"Écran","categorie":"Électronique","pays":"France","segment":"Particulier"}',
    '{"vente_id":4,"client_id":2,"produit_id":1,"timestamp":"2025-03-01T12:00:00","quantite":2,"montant":400.0,"client_nom":"Bo","produit_nom":"Écran","categorie":"Électronique","pays":"Espagne","segment":"Entreprise"}',
    '{"vente_id":5,"client_id":3,"produit_id":1,"timestamp":"2025-03-02T08:00:00","quantite":2,"montant":400.0,"client_nom":"Cy","produit_nom":"Écran","categorie":"Électronique","pays":"France","segment":"Entreprise"}',
    '{"vente_id":6,"client_id":4,"produit_id":3,"timestamp":"2025-03-01T23:30:00-05:00","quantite":1,"montant":30.25,"client_nom":"Di","produit_nom":"Guide \'SQL\'","categorie":"Livre","pays":null,"segment":"Particulier"}',
    '{"vente_id":6,"client_id":4,"produit_id":3,"timestamp":"2025-03-01T23:30:00-05:00","quantite":1,"montant":30.25,"client_nom":"Di","produit_nom":"Guide \'SQL\'","categorie":"Livre","pays":null,"segment":"Particulier"}',
    "not json",
]

EXPECTED_DETAIL = [
    (2, "Bo", "Espagne", "Entreprise", "2025-03-01", 2, 400.0, 1, 400.0, False),
    (3, "Cy", "France", "Entreprise", "2025-03-02", 2, 400.0, 1, 400.0, False),
    (1, "Ana", "France", "Particulier", "2025-03-01", 3, 225.0, 2, 112.5, True),
    (1, "Ana", "France", "Particulier", "2025-03-02", 1, 200.0, 1, 200.0, False),
    (4, "Di", None, "Particulier", "2025-03-01", 2, 60.5, 2, 30.25, True),
    (None, None, None, None, None, None, None, 1, None, False),
]


@pytest.fixture(scope="module")
def silver(spark):
    bronze = bronze_from_records(records_from_texts(spark, MESSAGES))
    return customer_daily(bronze).cache()


def test_bronze_keeps_every_message(spark):
    bronze = bronze_from_records(records_from_texts(spark, MESSAGES))
    assert bronze.count() == 8
    assert bronze.where(F.col("jour") == "2025-03-01").count() == 5


def test_silver_detail_in_order(silver):
    rows = [tuple(r) for r in gold.detail(silver).collect()]
    assert rows == EXPECTED_DETAIL


def test_kpis(silver):
    k = gold.kpis(silver).collect()[0]
    assert k.revenue == 1285.5 and k.volume == 8
    assert k.basket == 160.6875
    assert k.revenue_label == "1,285.50 €" and k.basket_label == "160.69 €"


def test_top_client_is_best_customer_day(silver):
    assert [r.client_nom for r in gold.top_client(silver).collect()] == ["Bo"]


def test_countries_and_shares(silver):
    assert [tuple(r) for r in gold.revenue_by_country(silver).collect()] == [("Espagne", 400.0), ("France", 825.0)]
    shares = {r.pays: r.share for r in gold.country_share(silver).collect()}
    assert shares == {"Espagne": 400.0 / 1225.0, "France": 825.0 / 1225.0}


def test_spend_by_customer(silver):
    got = {(r.client_nom, r.segment): r.total_depense for r in gold.spend_by_customer(silver).collect()}
    assert got == {
        ("Ana", "Particulier"): 425.0,
        ("Bo", "Entreprise"): 400.0,
        ("Cy", "Entreprise"): 400.0,
        ("Di", "Particulier"): 60.5,
        (None, None): None,
    }


def test_report_is_empty_without_rows(spark):
    from sales_engine.schemas import SILVER_SCHEMA

    empty = spark.createDataFrame([], SILVER_SCHEMA)
    assert gold.report(empty).kpis.count() == 0
    k = gold.kpis(empty).collect()[0]
    assert (k.revenue, k.volume, k.basket) == (0.0, 0, 0.0)


def test_junk_only(spark):
    silver = customer_daily(bronze_from_records(records_from_texts(spark, ["oops", "{"])))
    rows = silver.collect()
    assert len(rows) == 1 and rows[0].nb_achats == 2 and rows[0].est_client_fidele
    k = gold.kpis(silver).collect()[0]
    assert (k.revenue, k.volume) == (0.0, 2)
    assert gold.top_client(silver).count() == 0


def test_null_amount_and_averages(spark):
    msgs = [
        '{"client_id":9,"client_nom":"Ed","timestamp":"2026-03-01T10:00:00","montant":10.0}',
        '{"client_id":9,"client_nom":"Ed","timestamp":"2026-03-01T11:00:00","montant":null}',
    ]
    silver = customer_daily(bronze_from_records(records_from_texts(spark, msgs)))
    r = silver.collect()[0]
    assert (r.nb_achats, r.panier_moyen, r.total_depense) == (2, 10.0, 10.0)
    assert gold.kpis(silver).collect()[0].basket == 5.0


def test_nan_amount_makes_spend_nan(spark):
    msgs = [
        '{"client_id":9,"timestamp":"2026-03-01T10:00:00","montant":NaN}',
        '{"client_id":9,"timestamp":"2026-03-01T11:00:00","montant":3.5}',
    ]
    silver = customer_daily(bronze_from_records(records_from_texts(spark, msgs)))
    import math

    assert math.isnan(silver.collect()[0].total_depense)
    assert gold.top_customer_days(silver).count() == 0
    assert gold.kpis(silver).collect()[0].revenue == 0.0


def test_silver_independent_of_partitioning(spark):
    from helpers import multiset

    recs = records_from_texts(spark, MESSAGES * 5)
    a = customer_daily(bronze_from_records(recs.repartition(1))).collect()
    b = customer_daily(bronze_from_records(recs.repartition(7, "offset"))).collect()
    assert multiset(a) == multiset(b)
    assert sum(r.nb_achats for r in a) == 40


def test_shares_sum_to_one(spark, sf0001):
    from sales_engine.plans import jobs

    shares = [r.share for r in jobs.country_share(spark, sf0001).collect()]
    assert shares and abs(sum(shares) - 1.0) < 1e-9
    mix = jobs.category_mix_by_country(spark, sf0001).groupBy("pays").agg(F.sum("share").alias("s")).collect()
    assert all(r.s is None or abs(r.s - 1.0) < 1e-9 for r in mix)


def test_messages_equal_bronze_rows_equal_purchases(spark, sf0001):
    from sales_engine.plans import jobs

    recs = jobs.records(spark, sf0001)
    bronze = bronze_from_records(recs)
    silver = customer_daily(bronze)
    n = recs.count()
    assert bronze.count() == n
    assert silver.agg(F.sum("nb_achats")).collect()[0][0] == n


def test_segment_change_splits_the_day_and_namesakes_merge(spark):
    # Made-up sales: customer 7 changes segment within one day; ids 8 and 9 share a name.
    msgs = [
        '{"client_id":7,"client_nom":"Lou","pays":"France","segment":"Particulier","timestamp":"2026-03-01T10:00:00","montant":5.0}',
        '{"client_id":7,"client_nom":"Lou","pays":"France","segment":"Entreprise","timestamp":"2026-03-01T11:00:00","montant":6.0}',
        '{"client_id":8,"client_nom":"Max","pays":"France","segment":"Particulier","timestamp":"2026-03-01T10:00:00","montant":1.5}',
        '{"client_id":9,"client_nom":"Max","pays":"Belgique","segment":"Particulier","timestamp":"2026-03-02T10:00:00","montant":2.5}',
    ]
    silver = customer_daily(bronze_from_records(records_from_texts(spark, msgs)))
    lou = silver.where(F.col("client_id") == 7).collect()
    assert len(lou) == 2 and all(not r.est_client_fidele for r in lou)
    by_name = {(r.client_nom, r.segment): r.total_depense for r in gold.spend_by_customer(silver).collect()}
    assert by_name[("Max", "Particulier")] == 4.0
    assert by_name[("Lou", "Particulier")] == 5.0 and by_name[("Lou", "Entreprise")] == 6.0


def test_amounts_are_summed_as_given(spark):
    # A made-up discounted sale: the amount is not quantity x price and is kept as sent.
    msgs = ['{"client_id":1,"produit_id":5,"quantite":3,"montant":10.0,"timestamp":"2026-03-01T10:00:00"}']
    r = customer_daily(bronze_from_records(records_from_texts(spark, msgs))).collect()[0]
    assert (r.total_quantite, r.total_depense) == (3, 10.0)


from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

_row = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from(["Ana", "ana", None]),
    st.sampled_from(["France", " France", None]),
    st.sampled_from(["Particulier", "Entreprise", None]),
    st.sampled_from(["2026-03-01", "2026-03-02", None]),
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.just(float("nan")), st.integers(-100000, 100000).map(lambda c: c / 100)),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(_row, min_size=1, max_size=60))
def test_rollup_matches_brute_force(spark, rows):
    import math

    from sales_engine.schemas import BRONZE_SCHEMA

    full = [(None, r[0], None, None, r[5], r[6], r[1], None, None, r[2], r[3], None, r[4]) for r in rows]
    bronze = spark.createDataFrame(full, BRONZE_SCHEMA)
    got = {tuple(r[:5]): r for r in customer_daily(bronze).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r[:5], []).append(r)
    assert set(got) == set(groups)
    for key, members in groups.items():
        g = got[key]
        qty = [m[5] for m in members if m[5] is not None]
        amounts = [m[6] for m in members if m[6] is not None]
        assert g.total_quantite == (sum(qty) if qty else None)
        assert g.nb_achats == len(members) and g.est_client_fidele == (len(members) >= 2)
        if any(math.isnan(a) for a in amounts):
            assert math.isnan(g.total_depense) and math.isnan(g.panier_moyen)
        elif amounts:
            exact = float(sum(Decimal(repr(a)) for a in amounts))
            assert g.total_depense == exact and g.panier_moyen == exact / len(amounts)
        else:
            assert g.total_depense is None and g.panier_moyen is None
