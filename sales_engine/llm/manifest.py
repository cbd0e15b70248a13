"""Merkle manifest of a dataset: one root hash for all rows, and a proof for each row.

The rows of each source are the leaves of a tree, in order of their key: every ``FANOUT``
consecutive nodes become one node of the next level until one is left. The roots of the sources
are the leaves of a last tree. A row's proof consists of the hashes beside its path to the root;
whoever holds the row and the proof can compute the root anew and so notice any change.

Leaves lie in aligned blocks, and the levels inside a block need no exchange. Above them the
blocks proceed as in a butterfly network. In each round every block swaps its subtree's root with
one block of each neighbouring subtree, and all of them compute the parent. Each block thus learns
the hashes beside its own path on the way up, and nothing has to be handed down afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_engine.llm.storage import store

FANOUT = 16
# Levels of the tree inside a block, and blocks that one task hashes.
BLOCK_LEVELS, BLOCKS_PER_TASK = 3, 4
PATH = "array<struct<before: string, after: string>>"


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and the value; ``-`` for null."""
    texts = (column.cast("string") for column in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, which counts from 0 without gaps within each group, in this order.

    The rows are laid out in ranges, so that a large group spreads over many tasks. A task numbers
    its own rows, and its count goes on from that of the tasks before it. ``group`` is never null.
    """
    laid = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The upper bits of this id are the task, the lower ones count its rows.
    laid = store(laid.withColumn("_at", F.monotonically_increasing_id()), "numbered-rows").withColumn("_task", F.shiftright("_at", 33))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        laid.groupBy(group, "_task")
        .agg(F.min("_at").alias("first"), F.count("*").alias("n"))
        .select(group, "_task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    )
    return laid.join(starts, [group, "_task"]).select(*(laid[c] for c in rows.columns), (F.col("_at") + F.col("shift")).alias("place"))


def swap_roots(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``(tree, place, root, path)`` for every node of ``(tree, place, hash)``.

    ``tree`` is never null, and ``place`` counts from 0 without gaps. ``path`` has the hashes
    before and after the node's own ancestor on each level, joined to one text each.
    """
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("n"))
    state = nodes.join(sizes, "tree").withColumn("path", F.array().cast(PATH))
    largest, span = sizes.agg(F.max("n")).first()[0] or 0, 1
    while span < largest:
        state = store(state, "subtree-roots")
        node, slot = F.expr(f"place div {span}L"), F.col("place") % span
        # The last subtree may have fewer members than its neighbours; each of them then serves several.
        members = F.least(F.lit(span), F.col("n") - node * span)
        served = F.when(node % fanout == 0, F.array(slot)).otherwise(F.sequence(slot, F.lit(span - 1).cast("long"), members))
        sent = state.select("*", node.alias("node"), slot.alias("own"), F.explode(served).alias("slot"))
        own = F.struct("place", "n", "hash", "path", "node")
        met = sent.groupBy("tree", F.expr(f"node div {fanout}L").alias("parent"), "slot").agg(
            F.array_sort(F.collect_list(F.struct("node", "hash"))).alias("roots"),
            F.collect_list(F.when(F.col("slot") == F.col("own"), own)).alias("members"),
        )
        met = met.select("tree", "roots", F.explode("members").alias("m"))
        beside = (F.array_join(F.expr(f"filter(roots, r -> r.node {side} m.node).hash"), "") for side in "<>")
        level = F.struct(*(text.alias(name) for text, name in zip(beside, ("before", "after"), strict=True)))
        above = F.sha2(F.array_join("roots.hash", "").cast("binary"), 256)
        open_tree = F.col("m.n") > span
        state = met.select(
            "tree",
            "m.place",
            F.when(open_tree, above).otherwise(F.col("m.hash")).alias("hash"),
            "m.n",
            F.when(open_tree, F.concat("m.path", F.array(level))).otherwise(F.col("m.path")).alias("path"),
        )
        span *= fanout
    return state.select("tree", "place", F.col("hash").alias("root"), "path")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def block_levels(leaves: list[str], whole_tree: bool) -> list[list[str]]:
    """The levels of a block from its leaves up to its root. A whole tree ends with its first single node."""
    levels = [list(leaves)]
    while len(levels[-1]) > 1 if whole_tree else len(levels) <= BLOCK_LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def prove_block(leaves: list[str], claims: list[str], whole_tree: bool, path: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """For each leaf: the hash of its proof, and the root that its claim leads to.

    ``path`` has the texts before and after the block's ancestors, up to the root.
    """
    tail, rest = "".join(before + after for before, after in path), list(path)
    tails, sides = [tail], [rest]
    for level in reversed(block_levels(leaves, whole_tree)[:-1]):
        above, above_sides, tails, sides = tails, sides, [], []
        for i in range(len(level)):
            start = i - i % FANOUT
            beside = "".join(level[start:i]), "".join(level[i + 1 : start + FANOUT])
            tails.append(beside[0] + beside[1] + above[i // FANOUT])
            sides.append([beside, *above_sides[i // FANOUT]])
    out = []
    for claim, proof, steps in zip(claims, tails, sides, strict=True):
        for before, after in steps:
            claim = digest(before + claim + after)
        out.append((digest(proof), claim))
    return out


def prove_rows(leaves: DataFrame, tree: str, key: str, leaf: str = "leaf", claim: str = "claim") -> DataFrame:
    """``(key, leaf, subroot, root, proof_sha256, folded_root)`` for every row of ``leaves``.

    ``leaf`` is the hash of the row, and ``claim`` the hash to check against the manifest:
    ``folded_root`` equals ``root`` only if both are the same. A null ``tree`` is a tree of its own
    and comes first. Rows with equal keys are ordered by their hashes; a null key comes first.
    An empty table gives no row.
    """
    rows = leaves.select(
        F.struct(F.col(tree).alias("name")).alias("tree"),
        F.col(key).alias("key"),
        F.col(leaf).alias("leaf"),
        F.col(claim).alias("claim"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = store(rows, "leaves")
    size = FANOUT**BLOCK_LEVELS
    tasks = math.ceil(rows.count() / size / BLOCKS_PER_TASK) or 1
    members = F.array_sort(F.collect_list(F.struct("place", "key", "leaf", "claim")))
    blocks = (
        number_rows(rows, "tree", ["key", "leaf", "row"])
        .withColumn("block", F.expr(f"place div {size}L"))
        .repartition(tasks, "tree", "block")
        .groupBy("tree", "block")
        .agg(members.alias("m"))
        .select("tree", "block", *(F.col(f"m.{name}").alias(name) for name in ("key", "leaf", "claim")))
    )
    blocks = store(blocks, "leaf-blocks")
    whole = blocks.groupBy("tree").agg((F.count("*") == 1).alias("whole"))
    blocks = blocks.join(whole, "tree")

    @F.pandas_udf("string")
    def block_root(leaves: pd.Series, whole: pd.Series) -> pd.Series:
        return pd.Series([block_levels(own, single)[-1][0] for own, single in zip(leaves, whole, strict=True)], dtype=object)

    tops = store(swap_roots(blocks.select("tree", F.col("block").alias("place"), block_root("leaf", "whole").alias("hash"))), "subtrees")
    subroots = tops.where("place = 0").select(F.lit(0).alias("all"), "tree", F.col("root").alias("hash"))
    last = number_rows(subroots, "all", ["tree"])
    roots = swap_roots(last.select(F.col("all").alias("tree"), "place", "hash")).select("place", "root", F.col("path").alias("top"))
    per_tree = last.join(roots, "place").select("tree", F.col("hash").alias("subroot"), "root", "top")
    paths = tops.drop("root").join(per_tree, "tree").select("tree", F.col("place").alias("block"), "subroot", "root", F.concat("path", "top").alias("path"))

    def proofs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                path = [(level["before"], level["after"]) for level in b.path]
                proof, folded = zip(*prove_block(b.leaf, b.claim, b.whole, path), strict=True)
                yield pd.DataFrame(
                    {"key": b.key, "leaf": b.leaf, "subroot": b.subroot, "root": b.root, "proof_sha256": proof, "folded_root": folded}
                )

    kind = rows.schema["key"].dataType.simpleString()
    texts = ", ".join(f"{name} string" for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root"))
    return blocks.join(paths, ["tree", "block"]).mapInPandas(proofs, f"key {kind}, {texts}")
