"""From raw documents to balanced shards of a training corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns the
documents that it keeps; ``run`` writes every stage's result and passes it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_engine.llm import decontamination, mixing, quality, sharding, simhash
from sales_engine.llm.queries import MAX_REPETITION, SHARDS
from sales_engine.llm.storage import load, store


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """Whole documents in one column beside those that an operator reads, so that no names clash."""
    return docs.select(F.struct("*").alias("document"), *needed)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality.judge_quality(_packed(docs, "text"), keep_text=False)
    return judged.where("quality.kept").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Different texts that share an id are different documents. Rows without an id stay, as no
    result can name them.
    """
    named = docs.where("doc_id is not null")
    # Equal for rows with the same id and text only.
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    groups = simhash.near_duplicates(named.select(row.alias("row"), "text"), shingle=3, max_bits=2, key="row")
    ids = named.select(row.alias("row"), F.col("doc_id").alias("id")).distinct()
    first = (
        groups.join(ids, groups["doc_id"] == ids["row"])
        .groupBy("component_id")
        .agg(F.min(F.struct("id", "row")).alias("first"))
        .select(F.col("first.row").alias("first"))
    )
    packed = _packed(named, row.alias("row"))
    kept = packed.join(first, packed["row"] == first["first"], "left_semi").dropDuplicates(["row"])
    return kept.select("document.*").unionByName(docs.where("doc_id is null"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, load(spark, tables_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    packed = _packed(docs, "doc_id", "source", "text")
    return mixing.mix_sources(packed, max_repetition=MAX_REPETITION, keep_text=False).select("document.*")


def sharded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
