"""Erasure of customers from stored Bronze and Silver."""

import datetime

from pyspark.sql import functions as F

from sales_engine.operators.silver import customer_daily
from sales_engine.plans.erasure import erase_customers
from sales_engine.schemas import BRONZE_SCHEMA
from sales_engine.sources.tables import read_bronze, read_silver, upsert_silver_days

from helpers import multiset

STAMP = datetime.datetime(2026, 3, 1)


def _sale(client, name, day):
    time = day and f"{day}T10:00:00"
    return (1, client, 5, time, 2, 3.5, name, "Stylo", "Papeterie", "FR", "pro", STAMP, day)


def test_erasure_keeps_sales_and_rewrites_only_their_days(spark, work):
    rows = [_sale(1, "Ana", "2026-03-01"), _sale(1, "Ana", "2026-03-01"), _sale(2, "Ana", "2026-03-01"),
            _sale(2, "Bo", "2026-03-02"), _sale(1, "Ana", None), _sale(None, "Ana", None), _sale(None, None, None)]
    bronze, silver = f"{work}/bronze", f"{work}/silver"
    table = spark.createDataFrame(rows, BRONZE_SCHEMA)
    table.write.partitionBy("jour").parquet(bronze)
    upsert_silver_days(spark, customer_daily(table), silver)
    requests = spark.createDataFrame([(1,), (1,), (None,), (99,)], "client_id long")

    def files(day):
        return set(spark.read.parquet(f"{bronze}/jour={day}").inputFiles())

    untouched = files("2026-03-02")
    expected = [(r[0], None, *r[2:6], None, *r[7:]) if r[1] == 1 else r for r in rows]
    for _ in range(2):
        erase_customers(spark, requests, bronze, silver)
        erased = read_bronze(spark, bronze)
        assert multiset(erased.collect()) == multiset(expected)
        assert files("2026-03-02") == untouched
        rollup = customer_daily(erased)
        assert multiset(read_silver(spark, silver).select(*rollup.columns).collect()) == multiset(rollup.collect())
        assert spark.read.parquet(silver).where(F.col("client_id") == 1).count() == 0
