"""Multi-step flows over table locations: publish, ingest, rebuild, report, repair."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_engine.operators import cleaning, gold, sales
from sales_engine.operators.messages import classify_records, parse_sales, quarantine_rows, to_bronze, valid_records
from sales_engine.operators.silver import customer_daily
from sales_engine.schemas import EVENT_SCHEMA
from sales_engine.sources.tables import read_bronze, read_silver, rows_of_days, upsert_silver_days, write_silver
from sales_engine.sources.topic import publish, read_records
from sales_engine.streaming.ingest import ingest
from sales_engine.streaming.sinks import write_batch


def publish_sales(spark: SparkSession, lines: DataFrame, customers: DataFrame, products: DataFrame, topic_path: str | None, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Enrich, price and encode order lines, and publish one unkeyed message per line."""
    publish(sales.encode_sales(sales.build_sales(lines, customers, products)), topic_path, fmt, options)


def read_published(spark: SparkSession, topic_path: str, fmt: str = "parquet") -> DataFrame:
    """Published messages read back and parsed with the 11-field sale schema."""
    return parse_sales(read_records(spark, topic_path, fmt))


def ingest_all(spark: SparkSession, topic_path: str | None, bronze_path: str, checkpoint: str, *, fmt: str = "parquet", allow_existing: bool = False, options: dict[str, str] | None = None, table_fmt: str = "parquet") -> None:
    """Drain the topic into Bronze with a bounded streaming run and wait for it."""
    records = read_records(spark, topic_path, fmt, options, stream=True)
    ingest(records, bronze_path, checkpoint, available_now=True, allow_existing=allow_existing, fmt=table_fmt).awaitTermination()


@dataclass
class Rebuild:
    """A Silver rebuild: the stored table read back and the top customer-days preview."""

    silver: DataFrame
    preview: DataFrame


def rebuild_silver(spark: SparkSession, bronze_path: str, silver_path: str, *, show_preview: bool = False, table_fmt: str = "parquet", main: tuple[str, str] | None = None) -> Rebuild:
    """Roll all of Bronze up to Silver and replace the stored Silver table.

    A missing Bronze fails before anything is written. The preview reads the
    written Silver back instead of recomputing the rollup from Bronze. ``main`` names a Bronze field
    and a Silver column for its most frequent value, such as ``("canal", "canal_principal")``.
    """
    bronze = read_bronze(spark, bronze_path, table_fmt)
    write_silver(spark, customer_daily(bronze, main=main), silver_path, table_fmt)
    stored = read_silver(spark, silver_path, table_fmt)
    preview = gold.top_customer_days(stored)
    if show_preview:
        preview.show(truncate=False)
    return Rebuild(silver=stored, preview=preview)


def clean_silver(bronze: DataFrame, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned Silver and return it read back (see ``operators.cleaning``).

    Below ``out_dir``, a new folder, are ``silver``, ``dropped`` (unusable rows with their reason)
    and ``report``: one row whose ``kept``, ``repeated`` and ``dropped`` add up to the Bronze rows.
    """
    spark = bronze.sparkSession
    marked = cleaning.with_drop_reason(bronze)
    usable = marked.where(F.col("reason").isNull())
    cleaning.cleaned_silver(usable, accounts).write.parquet(f"{out_dir}/silver")
    marked.where(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/dropped")
    silver = spark.read.parquet(f"{out_dir}/silver")
    kept = silver.agg(F.coalesce(F.sum("nb_achats"), F.lit(0))).scalar()
    report = marked.agg(F.count_if(F.col("reason").isNull()).alias("usable"), F.count("reason").alias("dropped"))
    report.select(kept.alias("kept"), (F.col("usable") - kept).alias("repeated"), "dropped").write.parquet(f"{out_dir}/report")
    return silver


# Session setting: files that a task writes side by side, one for each partition value. Once it has as many, and
# by default from the start, it sorts its rows by that value first, which takes memory for all of them.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# Valid records and six reasons.
REASON_VALUES = 7


@contextmanager
def unsorted_partitions(spark: SparkSession, values: int) -> Iterator[None]:
    """Write tables partitioned by a column of at most ``values`` values without sorting by it."""
    own = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, max(int(own), values + 1))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, own)


def quarantine(records: DataFrame, out_dir: str) -> DataFrame:
    """Validate topic records: below ``out_dir``, a new folder, are ``quarantine`` (bad records with
    their reason) and ``bronze``. Returns all records with their ``reason``, read back."""
    spark = records.sparkSession
    classified = classify_records(records).withColumn("_stamp", F.current_timestamp())
    # By reason, so that bad and valid records are each read without the others.
    with unsorted_partitions(spark, REASON_VALUES):
        classified.write.partitionBy("reason").parquet(f"{out_dir}/classified")
    staged = spark.read.schema(classified.schema).parquet(f"{out_dir}/classified").select(*classified.columns)
    quarantine_rows(staged).write.parquet(f"{out_dir}/quarantine")
    valid = parse_sales(valid_records(staged), keep=["_stamp"])
    write_batch(to_bronze(valid, F.col("record__stamp")), 0, f"{out_dir}/bronze", out_dir, ["jour"], order_by="client_id")
    return staged.drop("_stamp")


def rows_of_changed_days(bronze: DataFrame, since) -> DataFrame:
    """All Bronze rows of the day keys (null included) that received rows after ``since``."""
    changed = bronze.where(F.col("date_ingestion") > F.lit(since).cast("timestamp"))
    days = changed.select(F.col("jour").alias("day")).distinct()
    return rows_of_days(bronze, days)


def refresh_silver_days(spark: SparkSession, bronze_path: str, silver_path: str, since, fmt: str = "parquet", main: tuple[str, str] | None = None) -> DataFrame:
    """Recompute only the Silver days that received Bronze rows after ``since`` (for example
    the time of the last rebuild) and merge them into the day-partitioned Silver.

    Late sales land in old days, so those days are recomputed whole; other days keep
    their stored rows. Returns the stored Silver read back. ``main`` is that of ``rebuild_silver``.
    """
    bronze = read_bronze(spark, bronze_path, fmt)
    upsert_silver_days(spark, customer_daily(rows_of_changed_days(bronze, since), main=main), silver_path, fmt)
    return read_silver(spark, silver_path, fmt)


def catch_up(spark: SparkSession, topic_path: str | None, bronze_path: str, checkpoint: str, silver_path: str, fmt: str = "parquet", *, options: dict[str, str] | None = None, table_fmt: str = "parquet") -> Rebuild:
    """After downtime: append the topic to the existing Bronze, then rebuild Silver over it."""
    ingest_all(spark, topic_path, bronze_path, checkpoint, fmt=fmt, allow_existing=True, options=options, table_fmt=table_fmt)
    return rebuild_silver(spark, bronze_path, silver_path, table_fmt=table_fmt)


def lines_to_kpis(spark: SparkSession, lines: DataFrame, customers: DataFrame, products: DataFrame, work: str) -> DataFrame:
    """Order lines -> topic -> Bronze -> Silver -> the report's KPI row."""
    topic, bronze, silver = f"{work}/topic", f"{work}/bronze", f"{work}/silver"
    publish_sales(spark, lines, customers, products, topic)
    ingest_all(spark, topic, bronze, f"{work}/checkpoints/ingest")
    rebuild_silver(spark, bronze, silver)
    return gold.report(read_silver(spark, silver)).kpis


def offset_ranges(records: DataFrame, span: int) -> dict[tuple[str, int], tuple[int, int]]:
    """Per (topic, partition): from the smallest offset to ``span`` above it, inclusive.

    Collects one row per topic partition.
    """
    rows = records.groupBy("topic", "partition").agg(F.min("offset").alias("lo")).collect()
    return {(r["topic"], r["partition"]): (r["lo"], r["lo"] + span) for r in rows}


def backfill(spark: SparkSession, topic_path: str, ranges: dict[tuple[str, int], tuple[int, int]], bronze_path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Re-ingest the records inside the given inclusive offset ranges into Bronze.

    A bounded run with its own checkpoint, apart from the continuous ingestion. On
    Kafka the ranges become starting and ending offsets; on a landed folder they are
    a filter that Parquet statistics push down to the scan.
    """
    if fmt == "kafka":
        import json

        start: dict[str, dict[str, int]] = {}
        end: dict[str, dict[str, int]] = {}
        for (t, p), (lo, hi) in ranges.items():
            start.setdefault(t, {})[str(p)] = lo
            end.setdefault(t, {})[str(p)] = hi + 1
        records = read_records(spark, topic_path, "kafka", {"startingOffsets": json.dumps(start), "endingOffsets": json.dumps(end)})
    else:
        records = read_records(spark, topic_path, fmt, stream=True)
    cond = F.lit(False)
    for (t, p), (lo, hi) in ranges.items():
        cond = cond | ((F.col("topic") == t) & (F.col("partition") == p) & F.col("offset").between(lo, hi))
    selected = records.where(cond)
    if fmt == "kafka":
        from sales_engine.operators.messages import bronze_from_records

        write_batch(bronze_from_records(selected), 0, bronze_path, checkpoint, ["jour"], order_by="client_id")
        return
    ingest(selected, bronze_path, checkpoint, available_now=True).awaitTermination()


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Sale events written by a stream of enriched lines."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_SCHEMA.names)
