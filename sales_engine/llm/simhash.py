"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word
shingles, so similar texts differ in few bits. To find fingerprints within a few bits of each
other, each one is mapped to the number of ones in each of 32 two-bit segments. The Manhattan
distance between two such count vectors is never above the number of differing bits. The count
vectors are cells of a grid: two fingerprints within a distance d have a cell in common when each
also enters the cells up to half of d away. That cell is the key of a join, and the pairs it finds
are checked bit by bit.

Equal fingerprints are one node throughout, so large groups of copies cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sales_engine.llm.components import connected_components
from sales_engine.llm.storage import store

HASH_SEED = 42
# The lower bit of each segment.
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles, repeats included; 0 for a text without words.

    Words end at ASCII white space, and A-Z are lower-cased. A text with fewer words than a shingle
    is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle, len(words)))]
    count = len(parts[-1])
    hashes = (xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, zip(*parts, strict=False)))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 1 << 16):
        part = np.fromiter(hashes, dtype=">u8", count=min(1 << 16, count - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Documents with ``fingerprint`` (long)."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints(docs[text]))


def segment_counts(value: str) -> str:
    """SQL: the ones in each two-bit segment of a long, in that segment's place."""
    odd = f"shiftrightunsigned({value}, 1)"
    return f"((({value} ^ {odd}) & {LOW_BITS}L) | shiftleft({value} & {odd} & {LOW_BITS}L, 1))"


def neighbour_cells(cell: str) -> str:
    """SQL: the cells at a distance of one, as an array; every count stays within 0 to 2."""
    count = f"(shiftrightunsigned({cell}, i) & 3L)"
    up = f"if({count} < 2, {cell} ^ shiftleft(if({count} = 0, 1L, 3L), i), null)"
    down = f"if({count} > 0, {cell} ^ shiftleft(if({count} = 1, 1L, 3L), i), null)"
    return f"array_compact(flatten(transform(sequence(0, 62, 2), i -> array({up}, {down}))))"


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``(low, high)`` of distinct ``fingerprint`` values that differ in ``max_bits`` or fewer.

    Each fingerprint enters about 50 cells for up to 2 bits, and about 50 times as many for each
    two bits more. Spark takes the cells to be as small as the fingerprints, so the join names its
    method: sent to every task, the cells would first have to fit into the driver.
    """
    cells = prints.select("fingerprint", F.expr(f"array({segment_counts('fingerprint')})").alias("cells"))
    for _ in range((max_bits + 1) // 2):
        near = f"flatten(transform(cells, c -> {neighbour_cells('c')}))"
        cells = cells.withColumn("cells", F.expr(f"array_distinct(concat(cells, {near}))"))
    cells = cells.select("fingerprint", F.explode("cells").alias("cell"))
    low = cells.withColumnRenamed("fingerprint", "low")
    high = cells.withColumnRenamed("fingerprint", "high")
    differing = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    return (
        low.join(high.hint("merge"), (low["cell"] == high["cell"]) & (F.col("low") < F.col("high")) & (differing <= max_bits))
        .select("low", "high")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that links reach. Texts without words share the
    fingerprint 0. Rows with a null id take part in no link; their component is that of their
    fingerprint, or null. Repeated rows give repeated rows.
    """
    rows = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
    rows = store(with_fingerprint(rows, shingle=shingle).select("doc_id", "fingerprint"), "fingerprints")
    nodes = store(
        rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes"
    )
    low = nodes.select(F.col("fingerprint").alias("low"), F.col("node").alias("a"))
    high = nodes.select(F.col("fingerprint").alias("high"), F.col("node").alias("b"))
    # Both sides of these joins grow with the documents, and the stored ones are larger than their files.
    links = close_pairs(nodes, max_bits).join(low.hint("merge"), "low").join(high.hint("merge"), "high").select("a", "b")
    classes = (
        nodes.join(connected_components(links).hint("merge"), "node", "left")
        .select(F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id"))
    )
    return rows.join(classes, rows["fingerprint"] == classes["print"], "left").drop("print")
