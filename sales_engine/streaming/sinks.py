"""Micro-batch writers.

Bronze and the other append-only tables are written with ``foreachBatch`` as ordinary
partitioned folders that any reader can use. Each micro-batch has a partition of its
own, so a batch that is replayed after a failure replaces what it wrote before. Each
finished batch also leaves a marker in the query's own checkpoint, which saves the
replay where nothing is left to do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sales_engine.session import filesystem, path_exists, remove_file, touch


def latest_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The number of the last micro-batch that a streaming checkpoint has planned, or None."""
    fs, jpath = filesystem(spark, f"{checkpoint.rstrip('/')}/offsets")
    names = (status.getPath().getName() for status in fs.listStatus(jpath)) if fs.exists(jpath) else ()
    return max((int(name) for name in names if name.isdigit()), default=None)


def checkpoint_used(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a streaming checkpoint already recorded progress."""
    return latest_batch(spark, checkpoint) is not None


MARKERS_KEPT = 100
# Partition column that holds the micro-batch of each row.
BATCH_COLUMN = "ingest_batch"


def once_per_batch(checkpoint: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer so each batch id is written at most once for this checkpoint.

    Spark replays only the last uncommitted batch, so old markers are never read
    again; each run removes the markers it wrote itself beyond the last
    ``MARKERS_KEPT``.
    """
    written: list[str] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{checkpoint.rstrip('/')}/batch_commits/{batch_id}"
        if path_exists(spark, marker):
            return
        write(batch, batch_id)
        touch(spark, marker)
        written.append(marker)
        while len(written) > MARKERS_KEPT:
            remove_file(spark, written.pop(0))

    return run


def start_batches(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``write`` run once per micro-batch (see ``once_per_batch``).

    ``available_now`` drains what is there and stops; otherwise the query runs until
    stopped, every ``processing_time`` if given.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(once_per_batch(checkpoint, write))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def spread_by(batch: DataFrame, partition_by: list[str], files_per_partition: int) -> DataFrame:
    """Spread a batch over (partition values, salt) with ``files_per_partition`` salt values,
    so a partitioned write makes at most that many files per partition value, and a large
    partition value is still written by several tasks. The salt goes by row, so that equal
    rows are spread too."""
    salted = batch.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(files_per_partition)))
    return salted.repartition(*[F.col(c) for c in partition_by], "_salt").drop("_salt")


def batch_label(writer_id: str, batch_id: int) -> str:
    """A name for one micro-batch of one streaming query, the same on every replay."""
    return f"{hashlib.sha256(writer_id.encode()).hexdigest()[:12]}-{batch_id}"


def write_batch(
    batch: DataFrame,
    batch_id: int,
    path: str,
    writer_id: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    order_by: str | None = None,
) -> None:
    """Add a micro-batch to the table at ``path`` exactly once, however often it is replayed.

    ``writer_id`` names the streaming query, such as its checkpoint. Each batch has a partition of
    its own (``BATCH_COLUMN``), below those of ``partition_by``, and a replay replaces it. On Delta
    the table's log recognises the batch instead. ``order_by`` sorts the rows within each file.
    """
    if order_by:
        batch = batch.sortWithinPartitions(*(partition_by or []), order_by)
    if fmt == "delta":
        writer = batch.write.format(fmt).mode("append").option("txnAppId", writer_id).option("txnVersion", batch_id)
        writer = writer.option("mergeSchema", "true")
        partitions = partition_by or []
    else:
        labelled = batch.withColumn(BATCH_COLUMN, F.lit(batch_label(writer_id, batch_id)))
        writer = labelled.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        partitions = [*(partition_by or []), BATCH_COLUMN]
    (writer.partitionBy(*partitions) if partitions else writer).save(path)


def append_partitioned(
    path: str,
    writer_id: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    files_per_partition: int | None = None,
    order_by: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """A batch writer that adds each batch to ``path`` once (see ``write_batch``), with at most
    ``files_per_partition`` files per partition value and batch, when given."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if partition_by and files_per_partition:
            batch = spread_by(batch, partition_by, files_per_partition)
        write_batch(batch, batch_id, path, writer_id, partition_by, fmt, order_by)

    return write


def append_versions(
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    files_per_partition: int = 4,
) -> Callable[[DataFrame, int], None]:
    """A batch writer for the updated rows of a streaming aggregation: appends them with
    the batch id, so the latest version of each key can be read back. ``partition_by``
    lays the versions out by a key column (such as the day) for pruned reads; each batch
    then writes at most ``files_per_partition`` files per value. Its values must not be
    empty texts, which a folder name cannot tell from null. A replayed batch repeats its
    versions, which changes no result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        if partition_by:
            versions = spread_by(versions, partition_by, files_per_partition)
        writer = versions.write.format(fmt).mode("append")
        (writer.partitionBy(*partition_by) if partition_by else writer).save(path)

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], fmt: str = "parquet", columns: list[str] | None = None) -> DataFrame:
    """The latest version of each key written by ``append_versions`` (null keys match null).

    Grouping by the key with ``max_by`` on the batch id keeps one version per key inside
    each task before the shuffle, so keys updated in every batch do not move all their
    versions.
    """
    from sales_engine.sources.tables import load_text_day

    versions = load_text_day(spark, path, fmt)
    values = [c for c in versions.columns if c not in keys and c != "_batch"]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    out = latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
    return out.select(*columns) if columns else out
