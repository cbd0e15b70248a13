"""Streaming ingestion on landed topic folders. Payloads are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from sales_engine.sources.tables import read_bronze
from sales_engine.sources.topic import read_records
from sales_engine.streaming.ingest import SinkCheckpointMismatch, ingest

from helpers import multiset, records_from_texts


def _msg(i, day):
    return json.dumps({"vente_id": i, "client_id": 1, "produit_id": 2, "timestamp": f"{day}T10:00:00", "quantite": 1,
                       "montant": 1.5, "client_nom": "Ana", "produit_nom": "X", "categorie": "Y", "pays": "France", "segment": "Particulier"})


def _run(spark, topic, bronze, ck, **kw):
    ingest(read_records(spark, topic, stream=True), bronze, ck, available_now=True, **kw).awaitTermination()


def test_ingest_restart_and_late_event(spark, work):
    topic, bronze, ck = f"{work}/topic", f"{work}/bronze", f"{work}/ck"
    records_from_texts(spark, [_msg(i, "2026-03-05") for i in range(5)] + ["junk"]).write.parquet(topic)
    _run(spark, topic, bronze, ck)
    assert read_bronze(spark, bronze).count() == 6
    _run(spark, topic, bronze, ck)
    assert read_bronze(spark, bronze).count() == 6
    records_from_texts(spark, [_msg(9, "2026-03-01")], start_offset=10).write.mode("append").parquet(topic)
    _run(spark, topic, bronze, ck)
    b = read_bronze(spark, bronze)
    assert b.count() == 7
    assert b.where(F.col("jour") == "2026-03-01").count() == 1
    assert dict(b.dtypes)["jour"] == "string"
    assert b.where(F.col("jour").isNull()).count() == 1


def test_used_sink_with_new_checkpoint_is_rejected(spark, work):
    topic, bronze = f"{work}/topic", f"{work}/bronze"
    records_from_texts(spark, [_msg(1, "2026-03-05")]).write.parquet(topic)
    _run(spark, topic, bronze, f"{work}/ck1")
    with pytest.raises(SinkCheckpointMismatch):
        _run(spark, topic, bronze, f"{work}/ck2")
    _run(spark, topic, bronze, f"{work}/ck3", allow_existing=True)
    assert read_bronze(spark, bronze).count() == 2


def test_stream_equals_batch_on_topic(spark, sf0001, work):
    from sales_engine.operators.messages import bronze_from_records
    from sales_engine.plans import jobs

    from helpers import multiset

    batch = bronze_from_records(jobs.records(spark, sf0001)).drop("date_ingestion")
    streamed = jobs.ingest_sales_stream(spark, sf0001).drop("date_ingestion")
    assert multiset(streamed.collect()) == multiset(batch.collect())


def test_stream_rollup_matches_batch(spark, sf0001):
    from sales_engine.operators.messages import bronze_from_records
    from sales_engine.operators.silver import customer_daily
    from sales_engine.plans import jobs

    from helpers import multiset

    batch = customer_daily(bronze_from_records(jobs.records(spark, sf0001)))
    assert multiset(jobs.stream_customer_daily(spark, sf0001).collect()) == multiset(batch.collect())


def test_alerts_once_per_pair(spark, sf0001):
    from sales_engine.operators.messages import bronze_from_records
    from sales_engine.functions import numeric_sum
    from sales_engine.plans import jobs

    alerts = jobs.spend_threshold_alerts(spark, sf0001)
    b = bronze_from_records(jobs.records(spark, sf0001)).where(F.col("client_id").isNotNull() & F.col("jour").isNotNull())
    final = b.groupBy("client_id", "jour").agg(numeric_sum(F.col("montant")).alias("spend"))
    expected = {(r.client_id, r.jour) for r in final.where(F.col("spend") >= 5000.0).collect()}
    got = [(r.client_id, r.jour) for r in alerts.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """The topic landed as one file per topic partition, streamed one file per batch."""
    from sales_engine.plans import jobs
    from sales_engine.session import new_work_dir

    path = f"{new_work_dir(spark, 'landed')}/topic"
    recs = jobs.records(spark, sf0001)
    for p in sorted(r.partition for r in recs.select("partition").distinct().collect()):
        recs.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(path)
    return path


def _batches(spark, path):
    return read_records(spark, path, stream=True, options={"maxFilesPerTrigger": "1"})


def test_stream_dedupe_across_batches(spark, sf0001, work):
    from sales_engine.operators.messages import bronze_from_records, dedupe_records
    from sales_engine.plans import jobs

    from helpers import multiset

    recs = jobs.records(spark, sf0001)
    topic = f"{work}/topic"
    for p in sorted(r.partition for r in recs.select("partition").distinct().collect()):
        recs.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(topic)
    # A later landing delivers every record again, at the same topic positions.
    recs.coalesce(1).write.mode("append").parquet(topic)
    q = ingest(_batches(spark, topic), f"{work}/bronze", f"{work}/ck", available_now=True, dedupe_positions=True)
    q.awaitTermination()
    got = read_bronze(spark, f"{work}/bronze").drop("date_ingestion")
    expected = bronze_from_records(dedupe_records(recs)).drop("date_ingestion")
    assert multiset(got.collect()) == multiset(expected.collect())


def test_markers_are_bounded(spark, work, monkeypatch):
    from sales_engine.streaming import sinks

    monkeypatch.setattr(sinks, "MARKERS_KEPT", 2)
    topic, bronze, ck = f"{work}/topic", f"{work}/bronze", f"{work}/ck"
    for i in range(4):
        records_from_texts(spark, [_msg(i, "2026-03-05")], start_offset=i).write.mode("append").parquet(topic)
    q = ingest(read_records(spark, topic, stream=True, options={"maxFilesPerTrigger": "1"}), bronze, ck, available_now=True)
    q.awaitTermination()
    assert read_bronze(spark, bronze).count() == 4
    fs, path = sinks.filesystem(spark, f"{ck}/batch_commits")
    assert len(fs.listStatus(path)) == 2


def test_compacted_stream_silver_equals_rollup(spark, sf0001):
    from sales_engine.operators.messages import bronze_from_records
    from sales_engine.operators.silver import customer_daily
    from sales_engine.plans import jobs

    from helpers import multiset

    got = jobs.stream_silver_compaction(spark, sf0001)
    assert got.columns == customer_daily(bronze_from_records(jobs.records(spark, sf0001))).columns
    assert multiset(got.collect()) == multiset(customer_daily(bronze_from_records(jobs.records(spark, sf0001))).collect())


def test_bounded_dedupe_drops_copies_within_the_delay(spark, work):
    from sales_engine.operators.messages import bronze_from_records, dedupe_records

    from helpers import multiset

    recs = records_from_texts(spark, [_msg(i, "2026-03-05") for i in range(6)])
    topic = f"{work}/topic"
    recs.write.parquet(topic)
    recs.write.mode("append").parquet(topic)
    ingest(_batches(spark, topic), f"{work}/bronze", f"{work}/ck", available_now=True, dedupe_positions=True, dedupe_within="7 days").awaitTermination()
    got = read_bronze(spark, f"{work}/bronze").drop("date_ingestion")
    assert multiset(got.collect()) == multiset(bronze_from_records(dedupe_records(recs)).drop("date_ingestion").collect())


def test_files_per_day_caps_files(spark, sf0001, work):
    import os

    from sales_engine.plans import jobs

    ingest(jobs.record_stream(spark, sf0001), f"{work}/bronze", f"{work}/ck", available_now=True, files_per_day=2).awaitTermination()
    assert read_bronze(spark, f"{work}/bronze").count() == jobs.records(spark, sf0001).count()
    root = f"{work}/bronze".replace("file:", "")
    for d in os.listdir(root):
        if d.startswith("jour="):
            assert len([f for f in os.listdir(os.path.join(root, d)) if f.endswith(".parquet")]) <= 2


def test_quarantine_stream_splits_records(spark, sf0001, work):
    from sales_engine.operators.messages import bronze_from_records, classify_records, valid_records
    from sales_engine.plans import jobs
    from sales_engine.streaming.ingest import ingest_with_quarantine

    from helpers import multiset

    ingest_with_quarantine(jobs.record_stream(spark, sf0001), f"{work}/bronze", f"{work}/quarantine", f"{work}/ck", available_now=True).awaitTermination()
    recs = jobs.records(spark, sf0001)
    good = read_bronze(spark, f"{work}/bronze").drop("date_ingestion")
    bad = spark.read.parquet(f"{work}/quarantine")
    assert good.count() + bad.count() == recs.count()
    expected = bronze_from_records(valid_records(classify_records(recs))).drop("date_ingestion")
    assert multiset(good.collect()) == multiset(expected.collect())


def _with(day, client=1, amount=6000.0):
    return json.dumps(json.loads(_msg(1, "2026-03-05")) | {"timestamp": day, "client_id": client, "montant": amount})


def _land_days(spark, topic):
    """Three landed files, so three micro-batches, with null, empty and real sale times in each."""
    for i in range(3):
        rows = [_with(None), _with(""), _with(""), _with("2026-03-05T10:00:00"), "junk"]
        records_from_texts(spark, rows, start_offset=10 * i).coalesce(1).write.mode("append").parquet(topic)
    return read_records(spark, topic, stream=True, options={"maxFilesPerTrigger": "1"})


def _fail_once(monkeypatch, module, name):
    """Make a function fail at its first call."""
    real, calls = getattr(module, name), []

    def fail_first(*args, **kwargs):
        calls.append(name)
        if len(calls) == 1:
            raise OSError("broken off for the test")
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, fail_first)


def test_a_batch_that_fails_after_its_write_is_not_written_twice(spark, work, monkeypatch):
    from sales_engine.streaming import sinks

    topic, bronze, ck = f"{work}/topic", f"{work}/bronze", f"{work}/ck"
    records_from_texts(spark, [_msg(i, "2026-03-05") for i in range(5)] + ["junk"]).write.parquet(topic)
    _fail_once(monkeypatch, sinks, "touch")
    with pytest.raises(Exception, match="broken off"):
        _run(spark, topic, bronze, ck)
    assert read_bronze(spark, bronze).count() == 6
    _run(spark, topic, bronze, ck)
    assert read_bronze(spark, bronze).count() == 6


def test_quarantine_that_fails_between_its_writes_is_not_written_twice(spark, work, monkeypatch):
    from sales_engine.streaming import ingest as ingestion

    topic = f"{work}/topic"
    records_from_texts(spark, [_msg(1, "2026-03-05"), "junk", "more junk"]).write.parquet(topic)

    def run():
        stream = read_records(spark, topic, stream=True)
        ingestion.ingest_with_quarantine(stream, f"{work}/bronze", f"{work}/bad", f"{work}/ck", available_now=True).awaitTermination()

    _fail_once(monkeypatch, ingestion, "to_bronze")
    with pytest.raises(Exception, match="broken off"):
        run()
    run()
    assert spark.read.parquet(f"{work}/bad").count() == 2 and read_bronze(spark, f"{work}/bronze").count() == 1


def test_a_replayed_publication_replaces_its_records(spark, work):
    from sales_engine.sources.topic import publish

    rows = spark.createDataFrame([(_msg(i, "2026-03-05"),) for i in range(4)], "value string")
    for _ in range(2):
        publish(rows, f"{work}/topic", batch="query-0")
    publish(rows, f"{work}/topic", batch="query-1")
    assert read_records(spark, f"{work}/topic").count() == 8


def test_equal_rows_are_spread_over_tasks(spark):
    from sales_engine.streaming.sinks import spread_by

    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")

    junk = spark.range(400).selectExpr("cast(null as string) as jour", "'junk' as text")
    tasks = spread_by(junk, ["jour"], 8).groupBy(F.spark_partition_id()).count()
    try:
        assert tasks.count() >= 4
    finally:
        spark.conf.unset(coalesce)
