"""Benchmark items inside training documents.

An item leaks when a document contains at least 80 % of the item's five-word shingles. Documents
are often far longer than items, so the search is for containment, not for similarity of the whole
texts. Items are partitioned by size. Each one is searched by its MinHash sketch: the shingles with
the smallest hashes, so many that a document with 80 % of an item's shingles must hold one of the
sketch. Documents that hold a sketched shingle are then compared with the whole item.

The items are a query set. They go to the tasks in blocks of bounded size, and each block is one
pass over the documents; the documents are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sales_engine.llm.storage import store

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Words of items that one pass sends to each task.
BLOCK_WORDS = 2_000_000
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words of letters, digits and underscores; case and punctuation don't matter."""
    return WORD.findall((text or "").lower())


class ItemIndex:
    """Sketches and shingles of one block of items, which are told apart by their place in it."""

    def __init__(self, items: Iterable[tuple[int | None, str | None]], shingle: int, least: float):
        self.shingle, self.least = shingle, least
        self.word_ids: dict[str, int] = {}
        self.item_ids: list[int | None] = []
        self.shingles: list[set[tuple[int, ...]]] = []
        sketched: dict[int, set[int]] = {}
        for item_id, text in items:
            ids = [self.word_ids.setdefault(word, len(self.word_ids) + 1) for word in words_of(text)]
            own = self.shingles_of(ids)
            if not own:
                continue
            item = len(self.shingles)
            self.item_ids.append(item_id)
            self.shingles.append(own)
            hashes = sorted((xxh64_intdigest(np.array(s).tobytes()), s) for s in own)
            for _, s in hashes[: self.sketch_size(len(own))]:
                sketched.setdefault(int(self.keys(np.array(s, dtype=np.uint64)[None, :])[0]), set()).add(item)
        self.sketched = sketched
        self.sketch_keys = np.array(sorted(sketched), dtype=np.uint64)

    def sketch_size(self, size: int) -> int:
        """Hashes kept for the items of a size class, which ends at a power of two."""
        largest = 1 << (size - 1).bit_length()
        return math.floor((1 - self.least) * largest + 1e-9) + 1

    def shingles_of(self, ids: list[int]) -> set[tuple[int, ...]]:
        """Distinct shingles; fewer words than a shingle are one shingle."""
        if len(ids) < self.shingle:
            return {tuple(ids)} if ids else set()
        return set(zip(*(ids[i:] for i in range(self.shingle)), strict=False))

    @staticmethod
    def keys(rows: np.ndarray) -> np.ndarray:
        """One 64-bit key for each row of word ids."""
        key = np.zeros(len(rows), dtype=np.uint64)
        for column in rows.T:
            key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key

    def search(self, text: str | None) -> list[dict]:
        """Items that the text contains, with the contained share of their shingles."""
        get = self.word_ids.get
        ids = np.array([get(word, 0) for word in words_of(text)], dtype=np.uint64)
        if not len(ids) or not len(self.sketch_keys):
            return []
        rows = np.lib.stride_tricks.sliding_window_view(ids, min(self.shingle, len(ids)))
        rows = rows[(rows != 0).all(axis=1)]
        if not len(rows):
            return []
        keys = self.keys(rows)
        at = np.searchsorted(self.sketch_keys, keys).clip(max=len(self.sketch_keys) - 1)
        found = {i for key in set(keys[self.sketch_keys[at] == keys].tolist()) for i in self.sketched[key]}
        if not found:
            return []
        own = set(map(tuple, rows.tolist()))
        shares = ((item, len(self.shingles[item] & own) / len(self.shingles[item])) for item in sorted(found))
        return [{"item_id": self.item_ids[item], "containment": share} for item, share in shares if share >= self.least]


def _blocks(items: DataFrame, key: str, text: str, block_words: int) -> Iterator[list[tuple[int | None, str | None]]]:
    """The items in blocks of about ``block_words`` words."""
    block, words = [], 0
    for row in items.select(key, text).toLocalIterator():
        block.append((row[0], row[1]))
        words += len(row[1] or "") // 5
        if words >= block_words:
            yield block
            block, words = [], 0
    if block:
        yield block


def with_leaks(docs: DataFrame, index: ItemIndex, text: str = "text") -> DataFrame:
    """Documents with ``leaks``: the items of one block that each contains."""

    @F.pandas_udf("array<struct<item_id: long, containment: double>>")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([index.search(t) for t in texts], dtype=object)

    return docs.withColumn("leaks", leaks(docs[text]))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle: int = SHINGLE_WORDS,
    least: float = MIN_CONTAINMENT,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every document that contains an item.

    Texts of fewer than ``shingle`` words are one shingle, so a short item is only found in a text
    that consists of the same words. Items without words are in no document. Every other item is
    searched, also without an id or with that of another item. Repeated documents and repeated
    items give repeated rows.
    """
    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))
    found = None
    for block in _blocks(items, item_key, item_text, block_words):
        part = with_leaks(rows, ItemIndex(block, shingle, least)).select("doc_id", F.inline("leaks"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.where("false").select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("containment"))
    return found


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle: int = SHINGLE_WORDS,
    least: float = MIN_CONTAINMENT,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The documents that contain no item, with their columns. Null and empty texts stay."""
    columns = [F.col(f"row.{name}") for name in docs.columns]
    rows = docs.select(F.struct("*").alias("row"), docs[text].alias("text"))
    for place, block in enumerate(_blocks(items, item_key, item_text, block_words)):
        if place:
            rows = store(rows, "decontaminated")
        rows = with_leaks(rows, ItemIndex(block, shingle, least)).where(F.size("leaks") == 0).drop("leaks")
    return rows.select(*columns)
