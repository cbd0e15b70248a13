"""Document fingerprints by MinHash, and near copies found through them.

A text is the set of its word shingles. Each of ``PERMUTATIONS`` universal hash functions orders all
shingles anew, and the signature has the least value of the text's shingles under each of them. Two
texts agree at a place with a probability equal to the Jaccard similarity of their sets, so the
share of equal places estimates it. All hashing is done on numpy arrays.

Near copies agree on whole bands of the signature. Spark joins the texts on their bands, and the
pairs are then checked by their true Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from sales_engine.llm.components import connected_components
from sales_engine.llm.storage import store

# A band holds for texts of similarity s with probability s ** 5; 24 bands miss 1 pair in 14,000 at 0.8.
BANDS, BAND_ROWS = 24, 5
PERMUTATIONS = BANDS * BAND_ROWS
SHINGLE_WORDS, LEAST_SIMILARITY = 5, 0.8
# Words that are hashed together, and the bytes from which a word is replaced by its hash.
BLOCK_WORDS, LONG_WORD = 8192, 64

_random = np.random.Generator(np.random.PCG64(42))
FACTORS = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
NO_SHINGLE = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Powers:
    """Powers of the hash base and of its inverse, as many as the longest block so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            n = 1 << (n - 1).bit_length()
            self.up, self.down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        return self.up, self.down


POWERS = Powers()


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return [w if len(w) < LONG_WORD else xxh64_digest(w).hex().encode() for w in words]


def _block_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    """A hash for each shingle of a block: the block's prefix sums give the hash of any stretch."""
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    up, down = POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    hashes = (sums[ends] - sums[starts]) * down[starts]
    # Mixed, so that every bit depends on all others.
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(33))


def shingle_hashes(text: str | None, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash for each shingle of the text; fewer words than a shingle are one."""
    words = words_of(text)
    if not words:
        return np.empty(0, dtype=np.uint64)
    shingle = min(shingle, len(words))
    blocks = range(0, len(words) - shingle + 1, BLOCK_WORDS)
    return np.concatenate([_block_hashes(words[i : i + BLOCK_WORDS + shingle - 1], shingle) for i in blocks])


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of the hashes under each permutation."""
    least = NO_SHINGLE.copy()
    for start in range(0, len(hashes), 2048):
        values = np.multiply.outer(FACTORS, hashes[start : start + 2048])
        values += SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def short_signature(hashes: np.ndarray) -> np.ndarray:
    """The last 16 bits of each place: unequal places agree by chance once in 65,536 times."""
    return signature(hashes).astype(">u2")


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two arrays of distinct hashes; two empty ones are equal."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


# --- fingerprints of texts and of what follows them ---------------------------

FOLLOWED = "key {key}, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double, jaccard_edited double, jaccard_next double"


class Fingerprint:
    """What comparisons need of a text."""

    def __init__(self, text: str):
        hashes = shingle_hashes(text)
        self.text, self.places, self.hashes = text, short_signature(hashes), np.unique(hashes)

    def near(self, other: Fingerprint) -> tuple[float, float]:
        """Likeness of the fingerprints, and the similarity that it estimates."""
        return float((self.places == other.places).mean()), jaccard(self.hashes, other.hashes)


def spliced(text: str, after: str) -> str:
    """The text with the last half of its characters replaced by as many of the start of ``after``."""
    half = len(text) // 2
    return text[: len(text) - half] + after[:half]


def compare(key, own: Fingerprint, after: Fingerprint) -> tuple:
    """The columns of ``FOLLOWED`` for one text and the one after it."""
    text = spliced(own.text, after.text)
    edited = Fingerprint(text)
    (near_edited, jaccard_edited), (near_next, jaccard_next) = own.near(edited), own.near(after)
    sha = sha256(text.encode("utf-8", "replace")).hexdigest()
    return key, len(own.text), sha, own.places.tobytes(), edited.places.tobytes(), near_edited, near_next, jaccard_edited, jaccard_next


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, and how close they are.

    The edited version ends with the start of the next document in descending order of ``key``; the
    first document follows the last one. ``near_edited`` and ``near_next`` are the likeness of the
    fingerprints of the text and its edited version, and of the text and the next one.
    ``jaccard_edited`` and ``jaccard_next`` are the true similarities.

    Null texts count as empty, and two texts without words are alike. Null keys come last. Rows with
    equal keys are ordered by their texts' hashes. An empty table gives no row.
    """
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    order = (F.desc("key"), F.xxhash64("text"))
    kind = FOLLOWED.format(key=rows.schema["key"].dataType.simpleString())
    names = [part.split()[0] for part in kind.split(", ")]

    def followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compares each row of a task with the one after it. The task's first and last texts are
        given back for the comparison across tasks."""
        own, unknown = None, [None] * (len(names) - 1)
        for batch in batches:
            out = []
            for new_key, new_text in zip(batch["key"], batch["text"], strict=True):
                after = Fingerprint(new_text)
                if own is None:
                    out.append((new_key, *unknown, "first", new_text))
                else:
                    out.append((*compare(own_key, own, after), None, None))
                own_key, own = new_key, after
            yield pd.DataFrame(out, columns=[*names, "edge", "text"], dtype=object)
        if own is not None:
            yield pd.DataFrame([(own_key, *unknown, "last", own.text)], columns=[*names, "edge", "text"], dtype=object)

    laid = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    done = store(laid.mapInPandas(followed, f"{kind}, edge string, text string").withColumn("task", F.spark_partition_id()), "fingerprints")
    # One row for each task from here on.
    firsts = done.where("edge = 'first'").select("task", F.col("text").alias("after"))
    tasks = firsts.select("task")
    following = F.coalesce(F.lead("task").over(Window.orderBy("task")), F.min("task").over(Window.partitionBy()))
    pairs = done.where("edge = 'last'").select("task", "key", "text").join(tasks.withColumn("next", following), "task")
    pairs = pairs.drop("task").join(firsts, F.col("next") == firsts["task"]).select("key", "text", "after")

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [compare(k, Fingerprint(own), Fingerprint(after)) for k, own, after in batch.itertuples(index=False)]
            yield pd.DataFrame(found, columns=names, dtype=object)

    return done.where("edge is null").select(*names).unionByName(pairs.mapInPandas(across, kind))


# --- near copies ----------------------------------------------------------------


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of a signature."""
    return least.reshape(BANDS, BAND_ROWS) @ FACTORS[:BAND_ROWS] + np.arange(BANDS, dtype=np.uint64)


def _describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Hash of the words of each text, its bands and its distinct shingles."""
    for texts in batches:
        rows = []
        for text in texts:
            hashes = np.unique(shingle_hashes(text))
            words = np.uint64(xxh64_intdigest(b" ".join(words_of(text))))
            rows.append((words.view(np.int64), band_keys(signature(hashes)).view(np.int64), hashes.tobytes()))
        yield pd.DataFrame(rows, columns=["words", "bands", "shingles"])


def _similarities(a: pd.Series, b: pd.Series) -> pd.Series:
    sets = ((np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)) for x, y in zip(a, b, strict=True))
    return pd.Series([jaccard(x, y) for x, y in sets], dtype="float64")


def similar_pairs(members: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` that connect all texts of a bucket whose similarity is ``least`` or more.

    ``members`` has ``(bucket, node)`` and ``shingles`` has ``(node, shingles)``. In each bucket all
    texts are compared with the smallest node. 1 minus the similarity is a distance, so two texts can
    only be similar when their distances from that node differ by at most ``1 - least``. Those
    that are similar to it are already connected; only the others need further comparisons.
    """

    def with_similarity(pairs: DataFrame) -> DataFrame:
        own = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
        other = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
        found = pairs.distinct().join(own, "a").join(other, "b")
        return store(found.select("a", "b", F.pandas_udf(_similarities, "double")("of_a", "of_b").alias("similarity")), "similarities")

    centres = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    around = members.join(centres, "bucket").where("node <> centre").select("bucket", "node", "centre")
    compared = with_similarity(around.select(F.col("centre").alias("a"), F.col("node").alias("b")))
    near = compared.select(F.col("a").alias("centre"), F.col("b").alias("node"), "similarity")
    placed = store(around.join(near, ["centre", "node"]).select("bucket", "node", "similarity"), "bucket-members")
    apart = placed.where(F.col("similarity") < least).toDF("bucket", "a", "from_a")
    others = placed.toDF("bucket", "b", "from_b")
    rest = apart.join(others, "bucket").where(
        (F.abs(F.col("from_a") - F.col("from_b")) <= 1 - least + 1e-9) & ((F.col("from_b") >= least) | (F.col("a") < F.col("b")))
    )
    return compared.unionByName(with_similarity(rest.select("a", "b"))).where(F.col("similarity") >= least).select("a", "b")


def near_copies(
    docs: DataFrame, least: float = LEAST_SIMILARITY, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, component_id)`` for every row: texts that share ``least`` of their shingles are linked.

    ``component_id`` is the smallest id that links reach. Texts with the same words are one node,
    so large groups of copies cost one row; those without words are copies of each other. Rows with
    a null id take part in no link, and their component is that of their words, or null.
    """
    rows = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
    described = F.pandas_udf(_describe, "words long, bands array<long>, shingles binary")("text")
    rows = store(rows.select("doc_id", described.alias("d")).select("doc_id", "d.*"), "signatures")
    nodes = rows.where("doc_id is not null").groupBy("words").agg(
        F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"), F.any_value("shingles").alias("shingles")
    )
    # Different texts may share an id; a link between them changes nothing.
    nodes = store(nodes, "signature-nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket")).distinct()
    sets = nodes.select("node", "shingles").dropDuplicates(["node"])
    components = connected_components(similar_pairs(members, sets, least))
    classes = nodes.join(components, "node", "left").select("words", F.coalesce("component", "node").alias("component_id"))
    return rows.join(classes, "words", "left").select("doc_id", "component_id")
