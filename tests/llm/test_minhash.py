import random
from hashlib import sha256

import numpy as np
import pytest
from corpus_tables import documents, odd_documents

from sales_engine.llm.minhash import LONG_WORD, fingerprint_documents, jaccard, near_copies, shingle_hashes, short_signature, spliced


def shingles(text, n=5):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a or b else 1.0


def sample_texts(n, seed):
    """Texts of which some are edited copies of others."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgé", k=pick.randrange(1, 9))) for _ in range(300)]
    texts = []
    for _ in range(n):
        if texts and pick.random() < 0.6:
            own = pick.choice(texts).split(" ")
            for _ in range(pick.randrange(4)):
                own[pick.randrange(len(own))] = pick.choice(words)
        else:
            own = pick.choices(words, k=pick.randrange(1, 120))
        texts.append(" ".join(own))
    return texts


def test_shingles_are_told_apart_and_found_again():
    pick = random.Random(3)
    words = [pick.choice(["x", "Y", "zz", "é", "w" * (LONG_WORD + 3), "w" * (LONG_WORD + 4)]) for _ in range(20_000)]
    text = "".join(w + pick.choice([" ", "\n", "\t \r"]) for w in words)
    hashes = shingle_hashes(text)
    assert len(hashes) == len(words) - 4 and len(set(hashes.tolist())) == len(shingles(text))
    assert shingle_hashes("  ").tolist() == [] and len(shingle_hashes("one two")) == 1
    assert shingle_hashes("A b\tc d e").tolist() == shingle_hashes(" a B c  D\ne ").tolist()


def test_signatures_estimate_similarity():
    texts = sample_texts(60, 4)
    for a, b in zip(texts, texts[1:] + texts[:1], strict=True):
        x, y = shingle_hashes(a), shingle_hashes(b)
        assert jaccard(np.unique(x), np.unique(y)) == similarity(a, b)
        assert abs((short_signature(x) == short_signature(y)).mean() - similarity(a, b)) < 0.2


@pytest.mark.parametrize("tasks", ["1", "5"])
def test_each_text_is_compared_with_the_next(spark, tasks):
    texts = [*sample_texts(40, 5), None, "", "\U0001f600" * 7, "x"]
    docs = documents(spark, texts, first=10).repartition(7)
    settings = {"spark.sql.shuffle.partitions": tasks, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = {r.key: r for r in fingerprint_documents(docs).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(got) == list(range(10, 10 + len(texts)))
    for i, own in enumerate(texts):
        own, after, r = own or "", texts[i - 1] or "", got[10 + i]
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert spliced(own, after) == edited
        assert (r.n_chars, r.edited_sha256) == (len(own), sha256(edited.encode()).hexdigest())
        assert (r.jaccard_edited, r.jaccard_next) == (similarity(own, edited), similarity(own, after))
        assert abs(r.near_edited - r.jaccard_edited) < 0.25 and abs(r.near_next - r.jaccard_next) < 0.25
        assert r.fingerprint == short_signature(shingle_hashes(own)).tobytes()


def components(texts, least=0.8):
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and similarity(texts[i], texts[j]) >= least:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_copies_match_brute_force(spark):
    # Each text differs from the one before by a word, so the first and the last are far apart.
    chain = [" ".join([*(f"new{j}" for j in range(i)), *(f"old{j}" for j in range(i, 60))]) for i in range(30)]
    texts = [*sample_texts(150, 6), *chain, *["same words here"] * 20, "Same  words\there", None, ""]
    got = {r.doc_id: r.component_id for r in near_copies(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == components(texts)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert fingerprint_documents(docs).count() == near_copies(docs).count() == docs.count()
    assert fingerprint_documents(docs.where("false")).collect() == near_copies(docs.where("false")).collect() == []
    (alone,) = fingerprint_documents(documents(spark, ["a b c d"])).collect()
    assert (alone.near_next, alone.n_chars) == (1.0, 7)
