"""Merging the small files of closed Bronze days.

Ingestion adds at least one file per micro-batch and day, so old days end up in many small files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_engine.session import new_work_dir, path_exists
from sales_engine.sources.tables import read_bronze, replacing_days
from sales_engine.streaming.sinks import latest_batch

TARGET_BYTES = 128 * 1024 * 1024


class UnfinishedBatch(RuntimeError):
    """Ingestion stopped within a micro-batch, which it will write again."""


def day_files(spark: SparkSession, path: str) -> DataFrame:
    """``(jour, files, bytes)`` of every day folder, from the file listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    folder = F.regexp_extract("path", r"/jour=([^/]*)/", 1)
    day = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    return (
        files.select(F.nullif(day, F.lit("__HIVE_DEFAULT_PARTITION__")).alias("jour"), "length")
        .groupBy("jour")
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def fewest_files(size: Column, target: int) -> Column:
    return F.greatest(F.ceil(size / target), F.lit(1))


def compact_days(spark: SparkSession, path: str, open_from: str, checkpoint: str | None = None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each day before ``open_from`` (compared as text; null days too) towards
    ``target_bytes``, and return ``(jour, n_rows, files_before, files_after)`` of these days.

    A day of up to the target size gets one file. A larger one is rewritten when it has more than
    twice the files it needs. All other days keep their files, so a second run changes nothing.
    The merged rows are written aside first and then take their days' places. ``read_bronze`` waits
    meanwhile, so it never finds a day missing or twice; a query that is already running fails if
    its files are gone, and can be repeated. Ingestion must be stopped, and goes on from its
    checkpoint afterwards. If ``checkpoint`` is given, a micro-batch that it would write again is an
    error.
    """
    if checkpoint is not None:
        last = latest_batch(spark, checkpoint)
        if last is not None and not path_exists(spark, f"{checkpoint.rstrip('/')}/batch_commits/{last}"):
            raise UnfinishedBatch(f"micro-batch {last} of {checkpoint} is not complete: resume ingestion before compacting {path}")
    work = new_work_dir(spark, "compaction")
    closed = F.col("jour").isNull() | (F.col("jour") < open_from)
    day_files(spark, path).where(closed).write.parquet(f"{work}/before")
    before = spark.read.parquet(f"{work}/before")
    small = F.col("bytes") <= target_bytes
    crowded = before.where(F.when(small, F.col("files") > 1).otherwise(F.col("files") > 2 * fewest_files(F.col("bytes"), target_bytes)))
    days = crowded.select(F.col("jour").alias("day"), fewest_files(F.col("bytes"), target_bytes).alias("parts"))
    if not days.isEmpty():
        bronze = read_bronze(spark, path)
        rows = bronze.where(closed).join(days, bronze["jour"].eqNullSafe(days["day"]))
        # Each part of a day goes to one task and so to one file.
        part = F.pmod(F.monotonically_increasing_id(), F.col("parts"))
        rows.withColumn("part", part).write.parquet(f"{work}/rows")
        merged = spark.read.parquet(f"{work}/rows").repartition("jour", "part").sortWithinPartitions("jour", "client_id").select(*bronze.columns)
        with replacing_days(spark, path):
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("jour").parquet(path)
    after = day_files(spark, path).select(F.col("jour").alias("day"), F.col("files").alias("files_after"))
    counts = read_bronze(spark, path).where(closed).groupBy(F.col("jour").alias("counted")).agg(F.count("*").alias("n_rows"))
    return (
        before.join(after, before["jour"].eqNullSafe(after["day"]))
        .join(counts, before["jour"].eqNullSafe(counts["counted"]))
        .select("jour", "n_rows", F.col("files").alias("files_before"), "files_after")
    )
