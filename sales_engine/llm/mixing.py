"""Mixing sources to target weights by temperature.

A source with the share p of all tokens gets a weight in proportion to p ** exponent. An exponent
of 1 keeps the natural shares and 0 makes all sources equal. The exponent is found by bisection:
either the entropy of the weights meets a target, or no document is repeated more often than a
limit allows.

The weights are then realised in whole documents. Each source's documents lie in blocks. One pass
over a source takes its blocks in a pseudo-random order, each pass in another order, until the
source's token budget is used. The budget is such that every document is used at least once.

All steps are DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_engine.llm.storage import store

# Bisection: halvings of the exponent's range whose midpoints one job evaluates together.
HALVINGS_PER_JOB = 5
BISECTION_JOBS = 6


def token_count(text: str) -> F.Column:
    """Words between ASCII white space, and one token for the document's end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def _sums(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent a: the sums of p ** a and of p ** a * ln p over all sources."""
    p = F.col("share")
    row = shares.agg(
        *(F.sum(F.pow(p, F.lit(a))).alias(f"z{i}") for i, a in enumerate(exponents)),
        *(F.sum(F.pow(p, F.lit(a)) * F.log(p)).alias(f"s{i}") for i, a in enumerate(exponents)),
    ).first()
    return [(row[f"z{i}"], row[f"s{i}"]) for i in range(len(exponents))]


def find_exponent(
    shares: DataFrame, target_entropy: float | None = None, max_repetition: float | None = None
) -> float:
    """The exponent for ``(share double)``, one row per source.

    ``target_entropy`` in nats: the exponent, 0 to 8, whose weights have this entropy, or the
    nearest that the sources allow. ``max_repetition``: the least exponent, 0 to 1, with which no
    source is repeated more than this many times (1 or more) when each document is used at least
    once. Exactly one of them is given.
    """
    if (target_entropy is None) == (max_repetition is None):
        raise ValueError("give either target_entropy or max_repetition")
    if max_repetition is not None and max_repetition < 1:
        raise ValueError("max_repetition must be 1 or more")
    low, high = 0.0, 8.0 if max_repetition is None else 1.0
    least, most = shares.agg(F.min("share"), F.max("share")).first()
    if least is None:
        return 1.0

    def too_flat(a: float, z: float, s: float) -> bool:
        if max_repetition is not None:
            return (least / most) ** (a - 1) > max_repetition
        return math.log(z) - a * s / z > target_entropy

    for _ in range(BISECTION_JOBS):
        steps = 2**HALVINGS_PER_JOB
        points = [low + (high - low) * i / steps for i in range(steps + 1)]
        flat = [too_flat(a, *sums) for a, sums in zip(points, _sums(shares, points), strict=True)]
        a, b = 0, steps
        if not flat[0]:
            return low
        if flat[-1]:
            return high
        while b - a > 1:
            middle = (a + b) // 2
            a, b = (middle, b) if flat[middle] else (a, middle)
        low, high = points[a], points[b]
    return high


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repetition: float | None = None,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Documents, repeated as their source's weight asks, in an order that keeps the weights.

    Adds ``tokens``, ``weight`` (of the source), ``copy`` (0 for the first use of a document) and
    ``mix_at`` (0 up to 1). Sorted by ``mix_at``, any long stretch of the result holds the sources
    by their weights. With ``keep_text`` false the result lacks the text. A null source is a source of its own; empty and null texts count one token;
    repeated rows are separate documents. An empty table gives an empty table.
    """
    own = {"tokens", "weight", "copy", "mix_at"} | (set() if keep_text else {text.lower()})
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c.lower() not in own)).alias("row"),
        F.struct(docs[source].alias("name")).alias("source"),
        F.xxhash64(docs[key], docs[text]).alias("hash"),
        token_count(docs[text]).alias("tokens"),
    )
    per_source = store(
        rows.groupBy("source").agg(F.sum("tokens").alias("total"), F.count("*").alias("n")), "mix-sources"
    )
    total, n = per_source.agg(F.sum("total"), F.sum("n")).first()
    shares = per_source.withColumn("share", F.col("total") / F.lit(float(total or 1)))
    exponent = find_exponent(shares, target_entropy, max_repetition)
    scale = _sums(shares, [exponent])[0][0] or 1.0
    # Weight over share is least for the source that is used exactly once.
    fewest = shares.agg(F.min(F.pow("share", F.lit(exponent - 1.0)))).first()[0] or 1.0
    budgets = shares.select(
        "source",
        "total",
        (F.pow("share", F.lit(exponent)) / scale).alias("weight"),
        F.greatest(
            F.col("total"), (F.pow("share", F.lit(exponent - 1.0)) / fewest * F.col("total")).cast("long")
        ).alias("budget"),
    )
    # As many blocks as documents in a block: neither grows with the whole source.
    blocks = max(1, math.isqrt(n or 0))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("hash", F.lit(seed)), F.lit(blocks)))
    uses = (
        rows.groupBy("source", "block")
        .agg(F.sum("tokens").alias("block_tokens"))
        .join(budgets, "source")
        .withColumn("copy", F.explode(F.expr("sequence(0, cast((budget - 1) div total as int))")))
    )
    permuted = Window.partitionBy("source", "copy").orderBy(F.xxhash64("block", "copy", F.lit(seed)), "block")
    start = F.col("copy") * F.col("total") + F.sum("block_tokens").over(permuted) - F.col("block_tokens")
    uses = (
        uses.withColumn("start", start)
        .where("start < budget")
        .groupBy("source", "block")
        .agg(F.first("weight").alias("weight"), F.first("budget").alias("budget"), F.collect_list(F.struct("copy", "start")).alias("uses"))
    )
    in_block = Window.partitionBy("source", "block").orderBy("hash").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("before", F.coalesce(F.sum("tokens").over(in_block), F.lit(0)))
        .join(uses, ["source", "block"])
        .withColumn("use", F.explode(F.expr("filter(uses, u -> u.start + before < budget)")))
        .select(
            "row.*",
            "tokens",
            "weight",
            F.col("use.copy").alias("copy"),
            ((F.col("use.start") + F.col("before")) / F.col("budget")).alias("mix_at"),
        )
    )
