import math

import pytest
from corpus_tables import documents, odd_documents
from pyspark.sql import functions as F

from sales_engine.llm.mixing import find_exponent, mix_sources
from sales_engine.llm.queries import source_mix

SOURCES = {"big": 600, "middle": 150, "small": 50}


def table(spark):
    return documents(spark, [(f"{s} text {i}", s) for s, n in SOURCES.items() for i in range(n)])


def weights(shares, exponent):
    powers = [p**exponent for p in shares]
    return [p / sum(powers) for p in powers]


def test_exponent_meets_the_entropy(spark):
    shares = [0.7, 0.2, 0.1]
    target = 0.95
    a = find_exponent(spark.createDataFrame([(p,) for p in shares], "share double"), target_entropy=target)
    assert -sum(w * math.log(w) for w in weights(shares, a)) == pytest.approx(target, abs=1e-6)


def test_exponent_meets_the_repetition_limit(spark):
    shares = [0.75, 0.1875, 0.0625]
    a = find_exponent(spark.createDataFrame([(p,) for p in shares], "share double"), max_repetition=3)
    times = [w / p for w, p in zip(weights(shares, a), shares, strict=True)]
    assert times[2] / times[0] == pytest.approx(3, abs=1e-6)


def test_extreme_targets(spark):
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    assert find_exponent(shares, target_entropy=5.0) == 0
    assert find_exponent(shares, max_repetition=100) == 0
    assert find_exponent(shares, max_repetition=1) == 1
    with pytest.raises(ValueError):
        find_exponent(shares)


def test_every_document_is_used_and_none_beyond_the_limit(spark):
    mixed = mix_sources(table(spark), max_repetition=2.5).cache()
    uses = mixed.groupBy("source", "doc_id").count()
    per_source = {r.source: r for r in uses.groupBy("source").agg(F.count("*").alias("n"), F.min("count").alias("least"), F.max("count").alias("most")).collect()}
    assert {s: r.n for s, r in per_source.items()} == SOURCES
    assert (per_source["big"].least, per_source["big"].most) == (1, 1)
    assert (per_source["small"].least, per_source["small"].most) == (2, 3)
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").count() == 0


def test_token_shares_meet_the_weights_in_every_long_stretch(spark):
    mixed = mix_sources(table(spark), max_repetition=2.5).cache()
    target = {r.source: r.weight for r in mixed.select("source", "weight").distinct().collect()}
    assert sum(target.values()) == pytest.approx(1)
    for part in ("mix_at >= 0", "mix_at < 0.5", "mix_at >= 0.5"):
        sums = {r.source: r.t for r in mixed.where(part).groupBy("source").agg(F.sum("tokens").alias("t")).collect()}
        for source, weight in target.items():
            assert sums[source] / sum(sums.values()) == pytest.approx(weight, abs=0.02)


def test_passes_take_documents_in_another_order(spark):
    mixed = mix_sources(documents(spark, [("a b c", "big")] * 900 + [("a b c", "small")] * 300), max_repetition=3)
    order = {copy: [r.doc_id for r in mixed.where(f"source = 'small' and copy = {copy}").orderBy("mix_at").collect()] for copy in (0, 1)}
    assert sorted(order[0]) == sorted(order[1]) and order[0] != order[1]


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    got = mix_sources(odd, max_repetition=1)
    assert got.count() == odd.count() and got.where("source is null").count() == 2
    assert "kept" not in {r.weight for r in got.collect()}
    assert mix_sources(odd.limit(0), max_repetition=2).count() == 0


def test_no_python_runs_on_the_executors(spark):
    plan = mix_sources(table(spark), max_repetition=2)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_the_query_returns_whole_documents(spark, work):
    texts = [("first text", "a"), ("second text", "b")]
    documents(spark, texts).write.parquet(f"{work}/documents.parquet")
    assert {(r.text, r.source) for r in source_mix(spark, work).collect()} == set(texts)
