import numpy as np
from corpus_tables import by_id, documents, odd_documents
from pyspark.sql import functions as F

from sales_engine.llm.sharding import balance_groups, difference, number_slots, shard_documents


def piles_of(sizes, places, k):
    return np.bincount(places[:, 0], weights=sizes, minlength=k)


def test_differencing_two_piles():
    sizes = np.array([8, 7, 6, 5, 4])
    places = difference(np.array([[s, 0] for s in sizes]))
    # The known result of differencing for these numbers: 16 and 14.
    assert sorted(piles_of(sizes, places, 2)) == [14, 16]


def test_differencing_keeps_each_item_whole_and_balances():
    sizes = np.random.default_rng(1).integers(1, 5000, 500)
    rows = np.zeros((500, 7), dtype=np.int64)
    rows[:, 3] = sizes
    places = difference(rows)
    assert all(sorted(row) == list(range(7)) for row in places)
    piles = np.bincount(places[:, 3], weights=sizes, minlength=7)
    assert piles.sum() == sizes.sum() and piles.max() - piles.min() <= 5


def test_many_blocks_and_levels(spark):
    groups = spark.range(500).select(F.col("id").alias("item"), (F.col("id") % 97 + 1).alias("bytes"))
    placed = balance_groups(groups, shards=4, block_items=9).join(groups, "item")
    piles = [r[0] for r in placed.groupBy("shard").agg(F.sum("bytes")).select("sum(bytes)").collect()]
    assert placed.count() == 500 and len(piles) == 4 and max(piles) - min(piles) <= 5


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    docs = documents(spark, [f"text {i % 40} " * (i % 40 + 1) for i in range(400)])
    rows = number_slots(shard_documents(docs, 5), "doc_id")
    assert rows.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    for shard in rows.groupBy("shard").agg(F.count("*").alias("n"), F.collect_set("slot").alias("slots")).collect():
        assert sorted(shard.slots) == list(range(shard.n))


def test_one_group_larger_than_a_shard(spark):
    rows = shard_documents(documents(spark, ["x" * 1000] * 50 + [f"y{i}" for i in range(30)]), 4)
    big = {r.shard for r in rows.where("text like 'x%'").collect()}
    assert len(big) == 1
    others = rows.where("text like 'y%'").groupBy("shard").count().collect()
    assert {r.shard for r in others}.isdisjoint(big) and len(others) == 3


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    got = shard_documents(odd, 3)
    assert got.count() == odd.count() and set(got.columns) == set(odd.columns)
    assert got.where("shard is null or shard not in (0, 1, 2)").count() == 0
    assert len({r.shard for r in got.where("text is null").collect()}) == 1
    assert number_slots(got, "doc_id").count() == odd.count()
    assert by_id(shard_documents(odd.limit(0))) == {}
