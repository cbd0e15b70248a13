"""Connected components of a graph given by its links.

Large-star and small-star steps alternate until every node is linked to the smallest node of its
component (Kiveris et al., Connected Components in MapReduce and Beyond, 2014). Each step is a
group-by and a join; the graph never leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_engine.llm.storage import store


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links of each node's larger (or smaller) neighbours to the smallest of its neighbourhood."""
    if larger:
        pairs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = links
    least = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    # Links take far more room in memory than in their files, so they are never sent to every task.
    joined = pairs.join(least.hint("merge"), "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``, both long).

    The component is its smallest node. Nulls, self-links and repeated links have no effect.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = store(links, "links")
    before = None
    while True:
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before or not now[0]:
            break
        before = now
        links = store(_star(_star(links, larger=True), larger=False), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
