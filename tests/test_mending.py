"""Bronze mended from the topic after records were lost or landed twice."""

from collections import Counter

from pyspark.sql import functions as F

from sales_engine.operators.messages import bronze_from_records
from sales_engine.plans import jobs, mending
from sales_engine.plans.mending import mend_bronze
from sales_engine.schemas import SALE_COLUMNS
from sales_engine.sources.tables import read_bronze

from helpers import multiset, records_from_texts


def test_counts_agree_after_mending(spark, sf0001, work):
    records, path = jobs.records(spark, sf0001), f"{work}/bronze"
    digit, whole_day = F.col("offset") % 10, F.to_date("timestamp") == "2026-03-10"
    landed = records.where((digit != 3) | whole_day).unionByName(records.where((digit == 7) & ~whole_day)).unionByName(records.where((digit == 7) & ~whole_day))
    # Rows from before the topic's first record come from elsewhere.
    stored = bronze_from_records(landed).unionByName(jobs.bronze(spark, sf0001).where("date_ingestion < '2026-02-10'"))
    stored = stored.withColumn("jour", F.nullif("jour", F.lit("")))
    stored.write.partitionBy("jour").parquet(path)
    expected = bronze_from_records(records).drop("date_ingestion", "jour")
    older = jobs.bronze(spark, sf0001).where("date_ingestion < '2026-02-10'").drop("date_ingestion", "jour")
    before = {r[0] for r in read_bronze(spark, path).select(F.input_file_name()).distinct().collect()}

    report = mend_bronze(spark, records, path).collect()
    assert multiset(read_bronze(spark, path).drop("date_ingestion", "jour").collect()) == multiset(expected.unionByName(older).collect())
    topic = Counter(r[0] or None for r in bronze_from_records(records).select("jour").collect())
    assert {r.jour: r.n_topic for r in report} == topic
    assert all(r.n_before + r.n_added - r.n_removed == r.n_topic for r in report) and sum(r.n_removed for r in report) > 50
    after = {r[0] for r in read_bronze(spark, path).select(F.input_file_name()).distinct().collect()}
    untouched = {r.jour for r in report if r.jour and not r.n_added and not r.n_removed}
    assert untouched and {f for f in before if f.split("jour=")[1][:10] in untouched} <= after

    again = mend_bronze(spark, records, path)
    assert again.where("n_added > 0 or n_removed > 0").count() == 0
    assert {r[0] for r in read_bronze(spark, path).select(F.input_file_name()).distinct().collect()} == after


def test_tasks_do_not_grow_with_the_rows(spark, sf0001, work, monkeypatch):
    records, path = jobs.records(spark, sf0001), f"{work}/bronze"
    stored = bronze_from_records(records.where("offset % 10 != 3")).withColumn("jour", F.nullif("jour", F.lit("")))
    stored.write.partitionBy("jour").parquet(path)
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    own = {name: spark.conf.get(name) for name in settings}
    monkeypatch.setattr(mending, "PARTITION_ROWS", 200, raising=False)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        report = mend_bronze(spark, records, path)
        # One file for each partition in which the sales were counted.
        assert len(report.inputFiles()) >= records.count() // 200
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    finally:
        for name, value in own.items():
            spark.conf.set(name, value)
    assert read_bronze(spark, path).count() == records.count()


def test_only_sales_that_disagree_are_kept(spark):
    # Made-up payloads: unreadable ones, an amount that is no number, and a sale.
    texts = [None, "broken", '{"montant": NaN}', '{"vente_id": 1, "timestamp": "2026-03-02T10:00:00"}']
    topic = bronze_from_records(records_from_texts(spark, [text for text in texts for _ in range(3)]))
    bronze = bronze_from_records(records_from_texts(spark, [*texts[:2] * 3, *texts[2:] * 2, texts[2]]))
    found = mending.count_differences(topic, bronze).collect()
    assert [(r.vente_id, r.jour, r.n_topic, r.n_bronze) for r in found] == [(1, "2026-03-02", 3, 2)]
    assert mending.count_differences(topic, topic).count() == 0


def test_odd_rows_are_mended(spark, work):
    # Made-up payloads: unreadable ones are null sales without a day.
    sale = '{"vente_id": %d, "timestamp": "2026-03-0%dT10:00:00"}'
    records = records_from_texts(spark, [None, "broken", sale % (1, 2), sale % (1, 2), sale % (2, 3), sale % (4, 5)])

    def rows(texts, time):
        return bronze_from_records(records_from_texts(spark, texts), F.lit(time).cast("timestamp"))

    landed = [None, sale % (1, 2), sale % (2, 3), sale % (3, 3)]
    stored = rows(landed, "2026-03-10").unionByName(rows([*landed, None, None], "2026-03-11"))
    # From before the first record, and without an ingestion time: both stay.
    stored = stored.unionByName(rows([None, sale % (2, 3)], "2026-01-01")).unionByName(rows([sale % (2, 3), sale % (7, 7)], None))
    stored.write.partitionBy("jour").parquet(f"{work}/bronze")

    report = mend_bronze(spark, records, f"{work}/bronze")
    assert multiset(report.collect()) == multiset([
        (None, 2, 4, 0, 2), ("2026-03-02", 2, 2, 0, 0), ("2026-03-03", 1, 4, 0, 3), ("2026-03-05", 1, 0, 1, 0),
    ])
    after = read_bronze(spark, f"{work}/bronze").select("vente_id", F.date_format("date_ingestion", "MM-dd")).where("vente_id is null or vente_id < 4")
    assert multiset(after.collect()) == multiset([
        (None, "03-10"), (None, "03-11"), (None, "01-01"), (1, "03-10"), (1, "03-11"), (2, "03-10"), (2, "01-01"), (2, None),
    ])


def test_nothing_to_mend(spark, work):
    empty = records_from_texts(spark, ["{}"]).limit(0)
    bronze_from_records(records_from_texts(spark, ["{}"])).write.partitionBy("jour").parquet(f"{work}/bronze")
    assert mend_bronze(spark, empty, f"{work}/bronze").collect() == []
    assert read_bronze(spark, f"{work}/bronze").count() == 1


def test_stored_rows_are_searched_for_surplus_once(spark, sf0001, work):
    jobs.bronze(spark, sf0001).withColumn("jour", F.nullif("jour", F.lit(""))).write.partitionBy("jour").parquet(f"{work}/bronze")
    rows = read_bronze(spark, f"{work}/bronze")
    surplus = rows.where("quantite = 3").select(*SALE_COLUMNS).distinct().withColumn("n_surplus", F.lit(1))
    surplus.write.parquet(f"{work}/surplus")
    marked = mending.with_surplus(rows, spark.read.parquet(f"{work}/surplus"), F.col("jour") > "2026-03-01")
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("Relation ") == 2 and marked.count() == rows.count()
    assert marked.where("n_surplus is not null").count() == rows.where("quantite = 3 and jour > '2026-03-01'").count() > 0
