"""Order lines to messages. The lines, customers and products are made up for the test."""

import datetime
import json

from pyspark.sql import functions as F
from sales_engine.operators.messages import parse_sales
from sales_engine.schemas import CUSTOMER_SCHEMA, LINE_SCHEMA, PRODUCT_SCHEMA


def _inputs(spark):
    lines = spark.createDataFrame(
        [
            (1, 10, 100, datetime.datetime(2026, 3, 5, 10, 0, 0), 1),
            (1, 10, 100, datetime.datetime(2026, 3, 5, 10, 0, 0), 1),
            (2, 11, 101, datetime.datetime(2026, 3, 5, 23, 59, 59, 5), 3),
            (3, 99, 999, None, None),
            (4, 10, 102, datetime.datetime(2026, 3, 6, 8, 0, 0), 2),
        ],
        LINE_SCHEMA,
    )
    customers = spark.createDataFrame([(10, "Zoé Ünal", "Lyon", "France", "Particulier"), (11, "Acme SA", None, None, "Entreprise")], CUSTOMER_SCHEMA)
    products = spark.createDataFrame([(100, "Livre « L'été »", "Livre", 25.005), (101, "Câble", "Électronique", 2.675), (102, "Sans prix", None, None)], PRODUCT_SCHEMA)
    return lines, customers, products


def test_publish_and_read_back(spark, work):
    from sales_engine.plans import pipelines

    lines, customers, products = _inputs(spark)
    pipelines.publish_sales(spark, lines, customers, products, f"{work}/topic")
    back = pipelines.read_published(spark, f"{work}/topic")
    assert back.count() == 5
    assert back.where(F.col("produit_nom") == "Livre « L'été »").count() == 2


def test_lines_to_kpis_counts_every_line(spark, sf0001):
    from sales_engine.functions import numeric_sum
    from sales_engine.plans import jobs

    k = jobs.lines_to_kpis(spark, sf0001).collect()[0]
    assert k.volume == jobs.load(spark, sf0001, "lignes_commande").count()
    priced = jobs.price_lines(spark, sf0001).agg(numeric_sum(F.col("montant"))).collect()[0][0]
    assert k.revenue == priced


def test_published_messages_equal_sale_events(spark, sf0001):
    from sales_engine.plans import jobs
    from sales_engine.schemas import SALE_SCHEMA

    from helpers import multiset

    events = jobs.sale_events(spark, sf0001)
    as_wire = events.select(
        *[F.when(F.col(c).between(-(2**31), 2**31 - 1), F.col(c)).cast("int").alias(c) if c in ("vente_id", "client_id", "produit_id") else F.col(c) for c in SALE_SCHEMA.names]
    )
    assert multiset(jobs.publish_sales(spark, sf0001).collect()) == multiset(as_wire.collect())
    assert multiset(jobs.publish_sales_stream(spark, sf0001).collect()) == multiset(as_wire.collect())
    assert multiset(jobs.stream_enrich_lines(spark, sf0001).collect()) == multiset(events.collect())
from hypothesis import strategies as st

_text = st.one_of(st.none(), st.text(max_size=12))
_event = st.tuples(
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    _text,
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
    _text, _text, _text, _text, _text,
)
