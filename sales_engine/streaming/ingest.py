"""Topic -> Bronze ingestion."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sales_engine.operators.messages import (
    bronze_from_records,
    classify_records,
    ingestion_stamp,
    parse_sales,
    quarantine_rows,
    to_bronze,
    valid_records,
)
from sales_engine.session import has_data_files
from sales_engine.sources.tables import add_fields
from sales_engine.streaming.sinks import append_partitioned, checkpoint_used, start_batches, write_batch


class SinkCheckpointMismatch(RuntimeError):
    """A used table paired with a new checkpoint would re-ingest from the start."""


def guard_sink(spark: SparkSession, table: str, checkpoint: str, allow_existing: bool) -> None:
    """Refuse a table that already holds data with a checkpoint that has none, unless the
    caller says the table's rows come from elsewhere (``allow_existing``)."""
    if not allow_existing and not checkpoint_used(spark, checkpoint) and has_data_files(spark, table):
        raise SinkCheckpointMismatch(
            f"{table} already holds data but checkpoint {checkpoint} is new: "
            "resume with the table's own checkpoint, or pass allow_existing=True to append"
        )


def ingest(
    records: DataFrame,
    bronze_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    processing_time: str | None = None,
    clock: Column | datetime | None = None,
    fmt: str = "parquet",
    allow_existing: bool = False,
    dedupe_positions: bool = False,
    dedupe_within: str | None = None,
    files_per_day: int | None = None,
    added: Sequence[str] = (),
    name: str | None = None,
) -> StreamingQuery:
    """Continuously append every topic record to Bronze, partitioned by day key.

    Each record becomes one Bronze row, malformed ones included (as nulls); each
    micro-batch is stamped with its processing time. Progress is kept in
    ``checkpoint``, so a restart continues where the last run stopped and late sales
    land in their own day. A Parquet Bronze has a partition for each day and micro-batch; rows
    from elsewhere join it through ``write_batch``. Each file is sorted by customer, which single
    customers are found by (see ``sources.customers``). ``dedupe_positions`` drops records delivered twice at the
    same topic position, remembering seen positions in the query state. By default
    every position is remembered (exact, state grows with the topic); with
    ``dedupe_within`` (for example ``"7 days"``) a position is forgotten once the broker
    time has moved that far past it, which bounds the state for copies that arrive
    within that delay. ``files_per_day`` caps the files each micro-batch writes per day
    (at the cost of one shuffle per batch); by default each task writes one file per
    day it holds. ``added`` names text fields that producers send beyond the 11 declared ones;
    from this run on they are stored too. Rows stored before have nulls there.
    """
    spark = records.sparkSession
    guard_sink(spark, bronze_path, checkpoint, allow_existing)
    if dedupe_positions and dedupe_within:
        records = records.withWatermark("timestamp", dedupe_within).dropDuplicatesWithinWatermark(
            ["topic", "partition", "offset"]
        )
    elif dedupe_positions:
        records = records.dropDuplicates(["topic", "partition", "offset"])
    if fmt != "delta":
        add_fields(spark, bronze_path, added)
    bronze = bronze_from_records(records, clock, added)
    return start_batches(
        bronze,
        append_partitioned(bronze_path, checkpoint, ["jour"], fmt, files_per_day, "client_id"),
        checkpoint,
        available_now=available_now,
        processing_time=processing_time,
        name=name,
    )


def ingest_with_quarantine(
    records: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    processing_time: str | None = None,
    clock: Column | datetime | None = None,
    fmt: str = "parquet",
    allow_existing: bool = False,
) -> StreamingQuery:
    """Validate records as they arrive: bad ones go to the quarantine table with their
    reason, valid ones to Bronze. A micro-batch that fails between the two writes is written
    again as a whole, and replaces what it wrote before."""
    spark = records.sparkSession
    guard_sink(spark, bronze_path, checkpoint, allow_existing)
    guard_sink(spark, quarantine_path, checkpoint, allow_existing)
    classified = classify_records(records).withColumn("_stamp", ingestion_stamp(clock))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(quarantine_rows(batch), batch_id, quarantine_path, checkpoint, fmt=fmt)
            good = to_bronze(parse_sales(valid_records(batch), keep=["_stamp"]), F.col("record__stamp"))
            write_batch(good, batch_id, bronze_path, checkpoint, ["jour"], fmt, "client_id")
        finally:
            batch.unpersist()

    return start_batches(classified, write, checkpoint, available_now=available_now, processing_time=processing_time)
