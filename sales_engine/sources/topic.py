"""The sales topic: records in, messages out.

A topic is either a Kafka topic (``fmt="kafka"`` with ``kafka.bootstrap.servers`` and
``subscribe``/``topic`` options) or a folder of landed records in the Kafka record
layout (``RECORD_SCHEMA``), such as a connector export. Both read as the same
columns, so every downstream step is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_engine.schemas import RECORD_SCHEMA
from sales_engine.session import filesystem

# Name of the sales topic the producer publishes to.
DEFAULT_TOPIC = "ventes_stream"
# Session setting: partitions over which batch jobs spread topic records before parsing them.
PARTITIONS_SETTING = "spark.sales_engine.topicPartitions"


def _file_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """A streaming file source reads folders: a single landed file is read through its
    folder with a file-name filter."""
    fs, jpath = filesystem(spark, path)
    if fs.exists(jpath) and fs.isFile(jpath):
        return str(jpath.getParent().toString()), {"pathGlobFilter": jpath.getName()}
    return path, {}


def read_records(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    stream: bool = False,
) -> DataFrame:
    """Topic records as a batch or streaming DataFrame.

    Kafka starts from the earliest retained record unless ``startingOffsets`` says
    otherwise, and its offset ranges are split over at least as many tasks as the
    cluster has cores. Folder sources are read with the fixed record schema, never
    inferred.
    """
    opts = dict(options or {})
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        # Split offset ranges so parsing is not limited to one task per topic partition.
        opts.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        return reader.format("kafka").options(**opts).load()
    opts.setdefault("recursiveFileLookup", "true")
    if stream:
        path, extra = _file_source(spark, path)
        opts = {**extra, **opts}
    return reader.format(fmt).schema(RECORD_SCHEMA).options(**opts).load(path)


def read_table_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Stream the files of a table location (a folder, or a single landed file) with a fixed schema."""
    base, extra = _file_source(spark, path)
    return spark.readStream.format(fmt).schema(schema).options(**{**extra, **(options or {})}).load(base)


def spread(records: DataFrame) -> DataFrame:
    """Records in as many partitions as the session setting ``PARTITIONS_SETTING`` names.

    JSON parsing is CPU-bound per record, and a topic export in one Parquet row group is
    otherwise parsed by one task. Spreading shuffles all payloads, so without the setting the
    records stay as they are scanned.
    """
    partitions = records.sparkSession.conf.get(PARTITIONS_SETTING, None)
    return records.repartition(int(partitions)) if partitions else records


def publish(
    messages: DataFrame,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    topic: str = DEFAULT_TOPIC,
    batch: str | None = None,
) -> None:
    """Publish messages (a ``value`` column of JSON text or bytes) without a key.

    To Kafka the rows go as they are; to a folder they are appended in the record
    layout (null key, UTF-8 bytes, topic name), so the folder reads back as a topic.
    Only a broker assigns partitions and offsets: records published to a folder have
    none, so position-based dedupe and gap checks do not apply to them. With ``batch`` the
    records of a folder get a subfolder of this name, and publishing it again replaces them.
    """
    value = F.col("value").cast("binary")
    if fmt == "kafka":
        opts = {"topic": topic, **(options or {})}
        messages.select(value.alias("value")).write.format("kafka").options(**opts).save()
        return
    records = messages.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    writer = records.write.format(fmt).options(**(options or {}))
    if batch:
        writer.mode("overwrite").save(f"{path.rstrip('/')}/{batch}")
    else:
        writer.mode("append").save(path)
