"""Cleaned Silver, bought-together products, revenue alerts and live ingestion metrics on small made-up rows."""

import datetime

from pyspark.sql import functions as F
from sales_engine.plans import jobs, pipelines
from sales_engine.schemas import SALE_SCHEMA

from helpers import multiset


def _bronze(spark, sales):
    """Bronze rows from (client, product, day, amount, name, ingestion day of March 2026)."""
    rows = [
        (1, client, product, f"{day}T10:00:00", 1, amount, name, "p", "c", "France", "Particulier", datetime.datetime(2026, 3, late), day)
        for client, product, day, amount, name, late in sales
    ]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SALE_SCHEMA)
    return spark.createDataFrame(rows, f"{columns}, date_ingestion timestamp, jour string")


def test_cleaned_silver_ignores_redeliveries_and_spelling(spark, work):
    day = "2026-03-02"
    sales = [
        (7, 1, day, 10.0, "Ana", 3),
        (7, 1, day, 10.0, "Ana", 4),
        (7, 1, day, 10.0, "ANA", 3),
        (8, 1, day, 5.0, "Bo", 3),
        (None, 1, day, 5.0, "Bo", 3),
        (8, 1, day, float("nan"), "Bo", 3),
        (8, 1, day, None, "Bo", 3),
        (8, 1, "2026-02-30", 5.0, "Bo", 3),
    ]
    accounts = spark.createDataFrame([(7, "Ana", "Lyon", None, "Entreprise")], "id long, nom string, ville string, pays string, segment string")
    silver = pipelines.clean_silver(_bronze(spark, sales), accounts, f"{work}/clean")
    assert multiset(silver.collect()) == multiset(
        [(7, "Ana", None, "Entreprise", day, 2, 20.0, 2, 10.0, True), (8, None, None, None, day, 1, 5.0, 1, 5.0, False)]
    )
    assert [tuple(r) for r in spark.read.parquet(f"{work}/clean/report").collect()] == [(3, 1, 4)]
    reasons = spark.read.parquet(f"{work}/clean/dropped").groupBy("reason").count().collect()
    assert {r[0]: r[1] for r in reasons} == {"no_customer": 1, "no_amount": 2, "bad_day": 1}


def test_ingestion_metrics_add_up_to_the_topic(spark, sf0001):
    records = jobs.records(spark, sf0001)
    got = jobs.stream_ingestion_metrics(spark, sf0001)
    expected = records.groupBy(F.date_trunc("minute", "timestamp")).agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)), F.count_distinct("partition")
    )
    assert multiset(got.drop("n_unreadable").collect()) == multiset(expected.collect())
    parsed = jobs.parse_sale_messages(spark, sf0001)
    assert got.agg(F.sum("n_unreadable")).first()[0] == parsed.count() - parsed.dropna("all").count()
