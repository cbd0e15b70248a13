"""Shards of equal bytes from groups that must stay together.

Rows with equal texts form a group, and a group is never split. The groups are spread by
Karmarkar-Karp differencing: the two partial partitions with the largest spread between their
fullest and emptiest pile are combined, the fullest piles of one with the emptiest of the other,
until one partition is left.

Differencing runs in levels. Each task combines one block of groups. The blocks' piles are then
the items of the next level, until a single block is left, so no task holds more than a block.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_engine.llm.storage import store

# Groups, or blocks of groups, that one task combines.
BLOCK_ITEMS = 20_000
# Rows that are numbered together; a power of two, so that none spans two tasks.
STRETCH_ROWS = 1024


def difference(piles: np.ndarray) -> np.ndarray:
    """Combine partial partitions into one.

    ``piles`` has a row of pile sizes for each partial partition; an indivisible group is a row
    with one size and zeros. The result has, for each of these piles, the pile that it joins.
    """
    n, k = piles.shape
    if n == 0:
        return np.empty((0, k), dtype=np.int64)
    first = np.argsort(-piles, axis=1, kind="stable")
    sums = list(np.take_along_axis(piles, first, axis=1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order]
        sums[a] = sums[b] = None
        merges.append((a, b, order))
        sums.append(total)
        heapq.heappush(heap, (int(total[-1] - total[0]), len(sums) - 1))
    places: list = [None] * len(sums)
    places[-1] = np.arange(k)
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, order = merges[node - n]
        at = np.empty(k, dtype=np.int64)
        at[order] = places[node]
        places[a], places[b], places[node] = at, at[::-1], None
    out = np.empty((n, k), dtype=np.int64)
    np.put_along_axis(out, first, np.array(places[:n]), axis=1)
    return out


def _combine_block(items: pd.DataFrame, shards: int) -> pd.DataFrame:
    """The pile that each pile of the block's items joins, and a last row with the block's piles."""
    items = items.sort_values("item")
    piles = np.zeros((len(items), shards), dtype=np.int64)
    for row, sizes in enumerate(items["piles"]):
        piles[row, : len(sizes)] = sizes
    places = difference(piles)
    total = np.zeros(shards, dtype=np.int64)
    np.add.at(total, places, piles)
    single = len(items) and len(items["piles"].iloc[0]) == 1
    return pd.DataFrame(
        {
            "block": items["block"].iloc[0],
            "item": pd.array([*items["item"], None], dtype="Int64"),
            "places": [*(places[:, :1] if single else places), None],
            "piles": [*[None] * len(items), total],
        }
    )


def balance_groups(groups: DataFrame, shards: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The shard of each group, as ``(item, shard)``, from ``(item long, bytes long)``.

    ``item`` is unique. No group gives no row.
    """

    def combine(items: pd.DataFrame) -> pd.DataFrame:
        return _combine_block(items, shards)

    items = store(groups.select("item", F.array("bytes").alias("piles")), "shard-groups")
    count, levels = items.count(), []
    while True:
        blocks = max(1, math.ceil(count / block_items))
        level = store(
            items.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
            .groupBy("block")
            .applyInPandas(combine, "block long, item long, places array<long>, piles array<long>"),
            "shard-level",
        )
        levels.append(level.where(F.col("item").isNotNull()).select("item", "block", "places"))
        if blocks == 1:
            break
        items = level.where(F.col("item").isNull()).select(F.col("block").alias("item"), "piles")
        count = blocks
    placed = levels.pop().drop("block")
    while levels:
        above = placed.select(F.col("item").alias("block"), F.col("places").alias("above"))
        placed = levels.pop().join(above, "block").select(
            "item", F.expr("transform(places, p -> above[cast(p as int)])").alias("places")
        )
    return placed.select("item", F.col("places")[0].cast("int").alias("shard"))


def byte_size(text: str) -> F.Column:
    """UTF-8 bytes of a text and one for its end; 1 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_by_bytes(
    rows: DataFrame, shards: int, group: F.Column, size: F.Column, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """``rows`` with a column ``shard``: 0 to ``shards`` - 1, of nearly equal total ``size``.

    Rows of equal ``group`` (a long, never null) share a shard. Balance ends where one group is
    larger than a shard's fair part. Repeated rows stay, an empty table gives an empty table.
    """
    sizes = rows.groupBy(group.alias("item")).agg(F.sum(size).alias("bytes"))
    placed = balance_groups(sizes, shards, block_items)
    rows = rows.drop("shard")
    return rows.join(placed, group == placed["item"], "left").drop(placed["item"])


def shard_documents(docs: DataFrame, shards: int = 16, text: str = "text") -> DataFrame:
    """Documents with their ``shard``. Equal texts share a shard; null texts count as equal.

    Texts are told apart by a 64-bit hash: two texts that collide would only share a shard.
    """
    return shard_by_bytes(docs, shards, F.xxhash64(text), byte_size(text))


def number_slots(rows: DataFrame, order: str) -> DataFrame:
    """Rows of a sharded table with ``slot``, which counts from 0 without gaps within each shard.

    Rows are numbered within stretches of up to ``STRETCH_ROWS`` that a task wrote, by ``order``, and
    each stretch's numbers start after those of the ones before it. No task sorts a whole shard, nor
    all copies of a text.
    """
    stretch = F.expr(f"monotonically_increasing_id() div {STRETCH_ROWS}L")
    rows = store(rows.drop("slot", "part").withColumn("part", stretch), "shard-rows")
    starts = (
        rows.groupBy("shard", "part")
        .count()
        .select(
            "shard",
            "part",
            (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("start"),
        )
    )
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(order))
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "part"])
        .withColumn("slot", (F.col("start") + F.col("place") - 1).cast("long"))
        .drop("start", "place", "part")
    )
