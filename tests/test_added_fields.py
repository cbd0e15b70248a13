"""Fields that producers began to send after Bronze was in use."""

import json

from pyspark.sql import functions as F

from sales_engine.operators.silver import customer_daily, customer_daily_with_main
from sales_engine.plans.erasure import erase_customers
from sales_engine.plans.pipelines import rebuild_silver
from sales_engine.schemas import BRONZE_COLUMNS
from sales_engine.sources.compaction import compact_days
from sales_engine.sources.tables import read_bronze, read_silver, upsert_silver_days
from sales_engine.sources.topic import read_records
from sales_engine.streaming.ingest import ingest

from helpers import multiset, records_from_texts


def sale(customer, channel="absent", day="2026-03-02", **more):
    """A made-up sale message."""
    fields = {"client_id": customer, "timestamp": f"{day}T10:00:00", "montant": 1.5, "quantite": 2, **more}
    return json.dumps(fields if channel == "absent" else fields | {"canal": channel})


def run(spark, work, payloads, offset, added=()):
    records_from_texts(spark, payloads, start_offset=offset).write.mode("append").parquet(f"{work}/topic")
    stream = read_records(spark, f"{work}/topic", stream=True)
    ingest(stream, f"{work}/bronze", f"{work}/checkpoint", available_now=True, added=added).awaitTermination()


def test_rows_before_and_after_are_one_table(spark, work):
    run(spark, work, [sale(1, "web"), sale(2)], 0)
    assert read_bronze(spark, f"{work}/bronze").columns == BRONZE_COLUMNS
    stored = {r[0] for r in read_bronze(spark, f"{work}/bronze").select(F.input_file_name()).collect()}
    later = [sale(1, "web"), sale(1, "app"), sale(3, 5), sale(3, True), sale(3, ["web"]), sale(4, None), "no sale"]
    run(spark, work, later, 10, ["canal"])
    bronze = read_bronze(spark, f"{work}/bronze")
    assert bronze.columns == [*BRONZE_COLUMNS, "canal"]
    got = multiset(bronze.select("client_id", "canal").collect())
    assert got == multiset([(1, None), (2, None), (1, "web"), (1, "app"), (3, "5"), (3, None), (3, None), (4, None), (None, None)])
    assert stored <= {r[0] for r in bronze.select(F.input_file_name()).collect()}

    compact_days(spark, f"{work}/bronze", "2026-04-01")
    assert multiset(read_bronze(spark, f"{work}/bronze").select("client_id", "canal").collect()) == got
    main = ("canal", "canal_principal")
    silver = rebuild_silver(spark, f"{work}/bronze", f"{work}/silver", main=main).silver
    assert {r.client_id: r.canal_principal for r in silver.collect()} == {1: "app", 2: None, 3: "5", 4: None, None: None}

    upsert_silver_days(spark, silver, f"{work}/days")
    erase_customers(spark, spark.createDataFrame([(2,)], "client_id long"), f"{work}/bronze", f"{work}/days", main)
    left = read_silver(spark, f"{work}/days").where("client_id is not null")
    assert {r.client_id: r.canal_principal for r in left.collect()} == {1: "app", 3: "5", 4: None}
    assert read_bronze(spark, f"{work}/bronze").where("canal = 'web'").count() == 1


def test_main_value_beside_the_plain_rollup(spark):
    amounts = [0.1, 0.2, None, float("nan"), 1e13, 25.005]
    rows = [(i % 3 or None, "N", None, "S", "2026-03-02", 1 + i % 2, amounts[i % 6] if i % 3 else amounts[i % 3], [None, "b", "B", "é", "z"][i * i % 5]) for i in range(90)]
    bronze = spark.createDataFrame(rows, "client_id int, client_nom string, pays string, segment string, jour string, quantite int, montant double, canal string")
    got = customer_daily_with_main(bronze, "canal", "main")
    assert multiset(got.drop("main").collect()) == multiset(customer_daily(bronze).collect())
    for row in got.collect():
        values = [r[7] for r in rows if r[0] == row.client_id and r[7] is not None]
        assert row.main == min(values, key=lambda v: (-values.count(v), v))
    assert customer_daily_with_main(bronze.limit(0), "canal", "main").count() == 0
