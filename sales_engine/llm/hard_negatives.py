"""Hard negatives for training embeddings: rows of another label that score almost like a positive.

A row's score is its inner product with an anchor. Most rows need no score at all. The anchors
form a spanning tree of short edges, and a row's score at an anchor differs from that at the
parent anchor by at most the length of the edge times the row's own length (Cauchy-Schwarz). Going
down the tree, each row thus has bounds for its score, and only rows whose bounds overlap the
window of scores that can still enter the result are scored.

The anchors are taken in blocks of bounded size. Each block is a query set against all rows: the
tasks scan their own rows and return the few best for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_engine.llm.storage import store
from sales_engine.session import new_work_dir

# Anchors that are searched together, rows that are scored together, and chunks of them for one task.
BLOCK_ANCHORS, CHUNK_ROWS, CHUNKS_PER_TASK = 2048, 4096, 16
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Best:
    """The best rows so far with a score from ``low`` to ``high``: at most ``keep``, ties by smaller id."""

    def __init__(self, low: float, high: float, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.scores, self.ids = np.empty(0), np.empty(0, dtype=np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if not fits.any():
            return
        scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
        first = np.lexsort((ids, -scores))[: self.keep]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.keep:
            self.low = self.scores[-1]


@dataclass
class Anchors:
    """A block of anchors as a spanning tree: ``edges`` has each one's distance from its parent."""

    ids: list[int]
    labels: list[int]
    vectors: np.ndarray
    children: list[list[int]]
    edges: np.ndarray


@dataclass
class Chunk:
    """Rows to be scored together."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.vectors, axis=1)


def spanning_tree(ids: list[int], labels: list[int], vectors: np.ndarray) -> Anchors:
    """The minimum spanning tree of the anchors, from the first one (Prim). Small branches come last."""
    n = len(ids)
    squares, parent, order = (vectors**2).sum(axis=1), np.zeros(n, dtype=int), [0]
    distance = np.full(n, np.inf)
    while len(order) < n:
        new = order[-1]
        to_new = np.maximum(squares + squares[new] - 2 * vectors @ vectors[new], 0)
        distance[new] = np.nan
        nearer = to_new < distance
        distance[nearer], parent[nearer] = to_new[nearer], new
        order.append(int(np.nanargmin(distance)))
    size, children = np.ones(n, dtype=int), [[] for _ in ids]
    for node in reversed(order[1:]):
        size[parent[node]] += size[node]
        children[parent[node]].append(node)
    for branches in children:
        branches.sort(key=lambda node: -size[node])
    return Anchors(ids, labels, vectors, children, np.linalg.norm(vectors - vectors[parent], axis=1))


def search_chunk(anchors: Anchors, chunk: Chunk, wanted: list[list[Best]], same_label: bool) -> int:
    """Offer the chunk's rows to what each anchor wants; returns how many scores that took.

    Only rows with the anchor's label count, or only those with another one. An anchor is never
    offered itself.
    """
    scored = 0
    # Small branches are taken first, so few anchors' bounds are kept at a time.
    stack = [(0, np.full(len(chunk.ids), -np.inf), np.full(len(chunk.ids), np.inf))]
    while stack:
        node, low, high = stack.pop()
        # Half a unit covers rounding, as scores are whole numbers.
        reach = anchors.edges[node] * chunk.lengths + 0.5
        low, high = low - reach, high + reach
        overlaps = np.zeros(len(low), dtype=bool)
        for best in wanted[node]:
            overlaps |= (high >= best.low) & (low <= best.high)
        counts = ((chunk.labels == anchors.labels[node]) == same_label) & (chunk.ids != anchors.ids[node])
        # The root is scored in full, as all bounds start from it.
        rows = np.flatnonzero(overlaps & counts) if node else np.arange(len(low))
        scores = chunk.vectors[rows] @ anchors.vectors[node]
        low[rows] = high[rows] = scores
        scored += len(rows)
        offered = counts[rows]
        for best in wanted[node]:
            best.offer(scores[offered], chunk.ids[rows][offered])
        stack += [(child, low, high) for child in anchors.children[node]]
    return scored


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows as chunks of at most ``CHUNK_ROWS``, each in one row of bytes."""

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"]).astype(np.float64)
        values = (rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), vectors)
        return pd.DataFrame([[v.tobytes() for v in values]], columns=["ids", "labels", "vectors"])

    waiting = pd.DataFrame()
    for batch in batches:
        waiting = pd.concat([waiting, batch], ignore_index=True)
        while len(waiting) >= CHUNK_ROWS:
            yield packed(waiting[:CHUNK_ROWS])
            waiting = waiting[CHUNK_ROWS:]
    if len(waiting):
        yield packed(waiting)


def best_rows(chunks: DataFrame, anchors: Anchors, windows: list[list[tuple[int, float, float]]], keep: int, same_label: bool) -> DataFrame:
    """``(anchor, window, rank, id, score)``: the best rows of each window, from rank 1.

    ``windows`` has the windows of each anchor: a number, and the least and largest score.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = [[Best(low, high, keep) for _, low, high in own] for own in windows]
        for batch in batches:
            for row in batch.itertuples():
                ids, labels = np.frombuffer(row.ids, dtype=np.int64), np.frombuffer(row.labels, dtype=np.int64)
                vectors = np.frombuffer(row.vectors).reshape(len(ids), -1)
                search_chunk(anchors, Chunk(ids, labels, vectors), wanted, same_label)
        found = [
            (anchor, number, int(i), int(score))
            for anchor, own, bests in zip(anchors.ids, windows, wanted, strict=True)
            for (number, _, _), best in zip(own, bests, strict=True)
            for i, score in zip(best.ids, best.scores, strict=True)
        ]
        yield pd.DataFrame(found, columns=["anchor", "window", "id", "score"])

    found = chunks.mapInPandas(search, "anchor long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Each row for which ``is_anchor`` holds has as positives the other rows of its label with the
    highest scores. For each positive, the negatives are the rows of other labels that score
    highest without exceeding the positive, from ``least_percent`` of its score on. Ties go to the
    smaller id. Vectors hold whole numbers, and scores stay below 2**53.

    Rows with a null id, label, vector or component, or a component that is not finite, take no
    part. Of rows with the same id, the one with the least label, then vector, counts. Shorter
    vectors are filled up with zeros. An empty table gives no row.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        vectors[key].cast("long").alias("id"),
        vectors[label].cast("long").alias("label"),
        vectors[vector].cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and forall(vector, x -> abs(x) < double('infinity'))")
    n, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(n / CHUNK_ROWS / CHUNKS_PER_TASK))
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("vector")))
    rows = usable.withColumn("vector", filled).repartition(tasks, "id").groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    rows = store(rows.select("id", "row.*"), "vectors")
    chunks = store(rows.mapInPandas(_pack, "ids binary, labels binary, vectors binary"), "vector-chunks")
    asked = rows.where("anchor")
    blocks = math.ceil(asked.count() / block_anchors)
    out = new_work_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(out)
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        if not own:
            continue
        anchors = spanning_tree([r["id"] for r in own], [r["label"] for r in own], np.array([r["vector"] for r in own]))
        # A few rows for each anchor of the block.
        found = best_rows(chunks, anchors, [[(0, -np.inf, np.inf)] for _ in own], positives, same_label=True).collect()
        scores = {(r["anchor"], r["id"]): r["score"] for r in found}
        windows = {i: [] for i in anchors.ids}
        for (anchor, positive), score in scores.items():
            windows[anchor].append((positive, -(-least_percent * score // 100), score))
        hard = best_rows(chunks, anchors, list(windows.values()), negatives, same_label=False)
        known = spark.createDataFrame([(*pair, score) for pair, score in scores.items()], "anchor long, window long, positive_score long")
        hard.join(known, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"),
            F.col("window").alias("positive_id"),
            "rank",
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(out)
    return spark.read.schema(RESULT).parquet(out)
