"""Merging small Bronze files. Payloads are made up for the test."""

import threading
import time

import pytest
from pyspark.sql import functions as F

from sales_engine.plans import jobs
from sales_engine.session import touch
from sales_engine.sources import tables
from sales_engine.sources.compaction import UnfinishedBatch, compact_days, day_files
from sales_engine.sources.tables import read_bronze, replacing_days
from sales_engine.sources.topic import read_records
from sales_engine.streaming.ingest import ingest

from helpers import multiset, records_from_texts


def run(spark, topic, bronze, checkpoint):
    stream = read_records(spark, topic, stream=True, options={"maxFilesPerTrigger": "1"})
    ingest(stream, bronze, checkpoint, available_now=True).awaitTermination()


def paths(bronze, day):
    return {r[0] for r in bronze.where(F.col("jour") == day).select(F.input_file_name()).distinct().collect()}


def test_closed_days_are_merged_and_ingestion_goes_on(spark, sf0001, work):
    topic, bronze, checkpoint = f"{work}/topic", f"{work}/bronze", f"{work}/checkpoint"
    odd = [None, '{"timestamp":"05/03/2026 10:00:00"}', '{"timestamp":"a+b %/=c"}']
    records = jobs.records(spark, sf0001).unionByName(records_from_texts(spark, odd * 4))
    for part in range(3):
        records.where(F.pmod("offset", F.lit(4)) == part).coalesce(1).write.mode("append").parquet(topic)
    run(spark, topic, bronze, checkpoint)
    before, files = multiset(read_bronze(spark, bronze).collect()), {r.jour: r.files for r in day_files(spark, bronze).collect()}
    open_day = "2026-03-08"
    kept = paths(read_bronze(spark, bronze), open_day)
    report = {r.jour: r for r in compact_days(spark, bronze, open_day, checkpoint).collect()}
    assert multiset(read_bronze(spark, bronze).collect()) == before
    assert {None, "05/03/2026"} <= set(report) == {d for d in files if d is None or d < open_day}
    assert "a+b %/=c" in files
    assert all((r.files_before, r.files_after) == (files[d], 1) for d, r in report.items()) and max(files.values()) == 3
    assert paths(read_bronze(spark, bronze), open_day) == kept

    merged = paths(read_bronze(spark, bronze), "2026-03-05")
    compact_days(spark, bronze, open_day, checkpoint)
    assert paths(read_bronze(spark, bronze), "2026-03-05") == merged
    records.where(F.pmod("offset", F.lit(4)) == 3).coalesce(1).write.mode("append").parquet(topic)
    run(spark, topic, bronze, checkpoint)
    assert read_bronze(spark, bronze).count() == records.count()
    compact_days(spark, bronze, open_day, checkpoint)
    assert read_bronze(spark, bronze).count() == records.count()


def test_large_days_keep_several_files(spark, sf0001, work):
    rows = jobs.bronze(spark, sf0001).withColumn("jour", F.lit("2026-03-01"))
    rows.repartition(12).write.partitionBy("jour").parquet(f"{work}/bronze")
    (size,) = (r.bytes for r in day_files(spark, f"{work}/bronze").collect())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        (report,) = compact_days(spark, f"{work}/bronze", "2026-03-08", target_bytes=size // 3).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert report.files_before == 12 and 1 < report.files_after <= 4
    assert multiset(read_bronze(spark, f"{work}/bronze").collect()) == multiset(rows.collect())


def test_an_unfinished_batch_is_refused(spark, sf0001, work):
    touch(spark, f"{work}/checkpoint/offsets/4")
    with pytest.raises(UnfinishedBatch):
        compact_days(spark, f"{work}/bronze", "2026-03-08", f"{work}/checkpoint")


def test_readers_wait_for_replaced_days(spark, sf0001, work, monkeypatch):
    path = f"{work}/bronze"
    jobs.bronze(spark, sf0001).write.partitionBy("jour").parquet(path)
    seen = []
    reader = threading.Thread(target=lambda: seen.append((read_bronze(spark, path).count(), time.monotonic())))
    with replacing_days(spark, path):
        reader.start()
        time.sleep(2)
        assert not seen
        end = time.monotonic()
    reader.join()
    assert seen[0][0] == jobs.bronze(spark, sf0001).count() and seen[0][1] > end

    monkeypatch.setattr(tables, "REPLACEMENT_WAIT", 0)
    with pytest.raises(ValueError), replacing_days(spark, path):
        raise ValueError
    with pytest.raises(TimeoutError):
        read_bronze(spark, path)
    with replacing_days(spark, path):
        pass
    assert read_bronze(spark, path).count() == seen[0][0]
