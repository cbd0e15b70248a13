"""The corpus operators applied to a folder of tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_engine.llm import decontamination, hard_negatives, line_dedup, manifest, minhash, mixing, quality, secrets, sharding, simhash, token_counts, toxicity, url_filter
from sales_engine.llm.storage import load, store

SHARDS = 16
MAX_REPETITION = 2.0
# Verdict, host and start of the path.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Texts whose id has this remainder are held out from training.
FOLDS, HELD_OUT_FOLD = 5, 0


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    rows = load(spark, tables_dir, "documents").select(
        "doc_id",
        sharding.byte_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    rows = sharding.shard_by_bytes(store(rows, "document-sizes"), SHARDS, F.col("text_hash"), F.col("size"))
    return sharding.number_slots(rows.drop("text_hash"), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their texts and places in training order, small sources repeated up to twice."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_repetition=MAX_REPETITION)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in ``TOKENIZER_DIR``."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(docs, vocabulary).drop("text")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, those dropped as repeated, and the hash of the text that remains."""
    kept = line_dedup.drop_repeated_lines(load(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality.judge_quality(docs, keep_text=False)
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")
    return judged.select("doc_id", *(f"quality.{name}" for name in base))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(load(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page."""
    return url_filter.judge_urls(load(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out fold."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    model = toxicity.train(docs, load(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of their shingles found there."""
    return decontamination.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of secrets in every document."""
    found = secrets.find_secrets(load(spark, tables_dir, "documents"))
    kinds = [kind for kind in secrets.KINDS if kind != "random"]
    fixed = F.filter("spans", lambda s: s["kind"] < len(kinds))
    counts = (F.size(F.expr(f"filter(spans, s -> s.kind = {place})")).cast("long") for place in range(len(kinds)))
    return found.select(
        "doc_id",
        *(count.alias(f"n_{kind}") for kind, count in zip(kinds, counts, strict=True)),
        F.sha2(secrets.describe_spans(fixed).cast("binary"), 256).alias("base_sha256"),
        secrets.describe_spans(F.col("spans")).alias("spans"),
    )


def hard_negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, scored in whole 256ths.

    The label of every seventh embedding is changed to the next one first, so that close rows with
    different labels occur.
    """
    rows = load(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    whole = F.expr("transform(cast(embedding as array<double>), x -> if(abs(x) < double('infinity'), floor(256 * x), null))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select("vec_id", whole.alias("embedding"), label.alias("label"))
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how close they are."""
    found = minhash.fingerprint_documents(load(spark, tables_dir, "documents"))
    prints = {name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")}
    return found.withColumnRenamed("key", "doc_id").withColumns(prints)


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash, proof and root of every document, and whether the document still leads to that root.

    To show that changes are noticed, a fifth of the documents is checked with its A-Z in lower case.
    """
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    docs = load(spark, tables_dir, "documents").select(*columns)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", line_dedup.UPPER, line_dedup.LOWER)
    checked = [F.when(altered, lowered).otherwise(F.col(c)) if c == "text" else F.col(c) for c in columns]
    leaves = docs.select("doc_id", "source", manifest.row_hash([F.col(c) for c in columns]).alias("leaf"), manifest.row_hash(checked).alias("claim"))
    proven = manifest.prove_rows(leaves, "source", "doc_id").withColumnRenamed("key", "doc_id")
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
