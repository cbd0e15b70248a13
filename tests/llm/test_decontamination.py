import random

import pytest
from corpus_tables import documents, odd_documents

from sales_engine.llm.decontamination import drop_contaminated, find_leaks, words_of


def shingles(text, n=5):
    words = words_of(text)
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_force(texts, items):
    found = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            if own := shingles(item):
                share = len(own & shingles(text)) / len(own)
                if share >= 0.8:
                    found[d, i] = share
    return found


def tables(spark):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    items = [text(n) for n in (5, 6, 9, 15, 16, 17, 33, 60, 130)] + ["two words", "", None, "two words"]
    texts = [text(400) for _ in range(10)]
    for item in items[:9]:
        own = item.split()
        for changed in (0, 1, 2, 4):
            near = list(own)
            for _ in range(changed):
                near[pick.randrange(len(near))] = "other"
            texts.append(f"{text(300)} {'  '.join(near).upper()}, {text(900)}")
    texts += ["Two, words!", "some two words here and there", "", None]
    return texts, items, documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


@pytest.mark.parametrize("block_words", [10**6, 40])
def test_matches_brute_force(spark, block_words):
    texts, items, docs, benchmark = tables(spark)
    expected = brute_force(texts, items)
    got = {(r.doc_id, r.item_id): r.containment for r in find_leaks(docs, benchmark, block_words=block_words).collect()}
    assert got == pytest.approx(expected) and len(got) > 15
    kept = drop_contaminated(docs, benchmark, block_words=block_words)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_items_without_an_id_of_their_own_are_searched(spark):
    texts = [f"text {c} has words that only item {c} has" for c in "abcd"]
    items = spark.createDataFrame(list(zip([7, 7, None, None], texts, strict=True)), "item_id long, text string").coalesce(1)
    docs = documents(spark, [*(f"before {t} after" for t in texts), "none of them"])
    found = find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7), (2, None), (3, None)} and len(found) == 4
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [4]


def test_odd_rows_and_empty_tables(spark):
    odd, items = odd_documents(spark), tables(spark)[3]
    assert drop_contaminated(odd, items).collect() == odd.collect()
    assert find_leaks(odd.limit(0), items).count() == 0
    assert find_leaks(odd, items.limit(0)).columns == ["doc_id", "item_id", "containment"]
    assert drop_contaminated(odd, items.limit(0)).count() == odd.count()
