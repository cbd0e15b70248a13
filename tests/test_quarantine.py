"""The split of topic records into a quarantine and Bronze. Payloads are made up for the test."""

import json

from pyspark.sql import functions as F

from sales_engine.operators.messages import classify_records
from sales_engine.plans import jobs, pipelines
from sales_engine.schemas import INT_FIELDS, SALE_COLUMNS
from sales_engine.sources.tables import read_bronze

from helpers import multiset, records_from_texts

SALE = {name: 1 if name in INT_FIELDS else "x" for name in SALE_COLUMNS} | {"montant": 2.5, "timestamp": "2026-03-05T10:00:00"}


def _payload(**changes):
    return json.dumps(SALE | changes)


def test_bad_and_valid_records_are_read_apart(spark, sf0001, work):
    staged = pipelines.quarantine(jobs.records(spark, sf0001), work)
    files = {name: {r[0] for r in staged.where(rule).select(F.input_file_name()).distinct().collect()} for name, rule in (("bad", "reason is not null"), ("valid", "reason is null"))}
    assert files["bad"] and files["valid"] and not files["bad"] & files["valid"]


def test_every_record_goes_to_one_side(spark, work):
    payloads = [None, None, b"\xff", "junk", "junk", "{}", _payload(), _payload(), _payload(vente_id="1"), _payload(timestamp=None), _payload(pays=None)]
    records = records_from_texts(spark, payloads)
    records = records.unionByName(records.where("offset in (0, 6)")).coalesce(1)
    own = spark.conf.get(pipelines.OPEN_FILES)
    staged = pipelines.quarantine(records, work)
    assert spark.conf.get(pipelines.OPEN_FILES) == own
    expected = classify_records(records)
    assert staged.columns == expected.columns and multiset(staged.collect()) == multiset(expected.collect())
    bad = spark.read.parquet(f"{work}/quarantine").select("offset", "reason").collect()
    assert multiset(bad) == multiset(expected.where("reason is not null").select("offset", "reason").collect())
    assert len({r.reason for r in bad}) + 1 == pipelines.REASON_VALUES and len(bad) == 9 and read_bronze(spark, f"{work}/bronze").count() == 4


def test_more_files_may_be_open_than_there_are_values(spark):
    own = spark.conf.get(pipelines.OPEN_FILES)
    with pipelines.unsorted_partitions(spark, 7):
        # With as many open files as allowed, Spark sorts the rest of the rows.
        assert int(spark.conf.get(pipelines.OPEN_FILES)) > 7
    assert spark.conf.get(pipelines.OPEN_FILES) == own


def test_one_side_may_be_empty(spark, work):
    for name, payloads in {"valid": [_payload()], "bad": ["junk", None], "none": []}.items():
        staged = pipelines.quarantine(records_from_texts(spark, payloads), f"{work}/{name}")
        assert staged.count() == len(payloads)
        assert spark.read.parquet(f"{work}/{name}/quarantine").count() == (len(payloads) if name == "bad" else 0)
