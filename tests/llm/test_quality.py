import random
from collections import Counter

import numpy as np
from corpus_tables import by_id, documents, odd_documents
from hypothesis import given, settings
from hypothesis import strategies as st

from sales_engine.llm.quality import estimate_accuracies, judge_quality, measure, repeated_words

WORDS = "the river runs to a quiet town and people walk by it with their dogs in early light".split()


def prose(pick, n):
    words = [pick.choice(WORDS) + ("" if i % 9 else ".") for i in range(n)]
    return " ".join(words)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=60))
def test_repeated_words_match_brute_force(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    assert repeated_words(words) == len(covered)


def test_measures():
    text = "One  tw\u00f6 #3\x0b<x>\n\nOne\n \nOne\nOne "
    assert measure(text)[:4] == (7, 3 + 3 + 2 + 3 + 9, 3, 1)
    assert measure(None)[:5] == measure("")[:5] == (0, 0, 0, 0, 0)


def test_estimation_finds_the_useful_rules():
    # Rule 0 recognises bad documents, rules 1 and 2 are right less often, rule 3 votes the same on all.
    pick = np.random.default_rng(2)
    good = pick.random(20_000) < 0.8
    votes = np.stack([np.where(pick.random(20_000) < np.where(good, at_good, at_bad), -1, 1) for at_good, at_bad in ((0.02, 0.95), (0.1, 0.7), (0.1, 0.8), (0.05, 0.05))], axis=1)
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    on_good, on_bad, prior = estimate_accuracies(rows, counts.astype(float))
    assert abs(prior - 0.8) < 0.02
    assert np.allclose(on_good, [0.02, 0.1, 0.1, 0.05], atol=0.03)
    assert np.allclose(on_bad, [0.95, 0.7, 0.8, 0.05], atol=0.03)


def test_junk_goes_and_clean_texts_stay(spark):
    pick = random.Random(4)
    clean = [prose(pick, 150) for _ in range(80)]
    junk = [" ".join(w.upper() + "!!" for w in prose(pick, 120).split()) for _ in range(8)]
    junk += [" ".join(w + "$$$" for w in prose(pick, 120).split()) for _ in range(8)]
    got = by_id(judge_quality(documents(spark, clean + junk)))
    assert all(got[i].quality.kept for i in range(80) if not got[i].quality.base_failed)
    assert not any(got[i].quality.kept for i in range(80, 96))


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    got = judge_quality(odd)
    assert got.count() == odd.count() and not any(r.quality.kept for r in got.collect())
    assert judge_quality(odd.limit(0)).count() == 0
