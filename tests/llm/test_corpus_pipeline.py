import random
import sys
from pathlib import Path

import pytest
from corpus_tables import documents, odd_documents

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline

WORDS = "the river runs to a quiet town and people walk by it with their dogs in early light".split()


def tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    passage = "an item that nobody should learn by heart before the final test of the year"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return passage


def test_every_stage_takes_effect(spark, work):
    pick = random.Random(12)
    prose = lambda: " ".join(f"{pick.choice(WORDS)} {pick.choice(WORDS)}{pick.randrange(99)}." if i % 5 == 0 else pick.choice(WORDS) for i in range(150))
    clean = [(prose(), "big" if i % 4 else "small") for i in range(60)]
    passage = "an item that nobody should learn by heart before the final test of the year"
    texts = [*clean, *clean[:5], (f"{prose()} {passage} {prose()}", "big"), (" ".join(w + "$$$" for w in prose().split()), "big"), ("too short", "big")]
    tables(spark, work, documents(spark, texts))
    rows = corpus_pipeline.run(spark, work).collect()
    assert {r.doc_id for r in rows} == set(range(60))
    copies = {i: sum(r.doc_id == i for r in rows) for i in range(60)}
    assert all(copies[i] == 1 for i in range(60) if i % 4) and all(copies[i] in (1, 2) for i in range(0, 60, 4)) and len(rows) > 60
    assert all(len({r.shard for r in rows if r.doc_id == i}) == 1 for i in range(60))


@pytest.mark.parametrize("rows", [None, 0])
def test_stages_keep_the_columns_on_odd_and_empty_tables(spark, work, rows):
    docs = odd_documents(spark) if rows is None else odd_documents(spark).limit(0)
    tables(spark, work, docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, work)
        # Only mixing repeats documents, and at most once.
        most = 2 if stage is corpus_pipeline.mixed_documents else 1
        assert result.columns == docs.columns and result.count() <= most * docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, work).count() == docs.count()


def test_one_row_stays_of_repeated_rows(spark, work):
    odd = odd_documents(spark)
    kept = corpus_pipeline.distinct_documents(spark, odd, work).collect()
    ids = [r.doc_id for r in kept if r.doc_id is not None]
    assert len(ids) == len(set(ids)) and sum(r.doc_id is None for r in kept) == 2


def test_different_texts_with_one_id_stay(spark, work):
    pick = random.Random(13)
    copied, other, third = (" ".join(f"{pick.choice(WORDS)}{pick.randrange(999)}" for _ in range(80)) for _ in range(3))
    docs = documents(spark, [copied]).unionByName(documents(spark, [copied], first=5)).unionByName(documents(spark, [other], first=5))
    docs = docs.unionByName(documents(spark, [third], first=5)).unionByName(documents(spark, [third], first=5))
    kept = corpus_pipeline.distinct_documents(spark, docs, work).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(0, copied), (5, other), (5, third)])
