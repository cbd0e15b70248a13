"""Mending a Bronze that lost records or holds them too often, from the topic itself.

Bronze keeps no topic positions, so the sales are counted: each one must be in Bronze as often as
on the topic.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_engine.operators.messages import bronze_from_records, ingestion_stamp
from sales_engine.schemas import BRONZE_COLUMNS, SALE_COLUMNS
from sales_engine.session import new_work_dir
from sales_engine.sources.tables import read_bronze, replacing_days, rows_of_days

PARTITIONS = "spark.sql.shuffle.partitions"
# Rows that one shuffle partition takes on average: some 30 MB.
PARTITION_ROWS = 250_000


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffle into enough partitions for ``rows``, so that the work of one task does not grow with them.

    The session's own number holds if it is higher, and again afterwards.
    """
    own = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, max(int(own), rows // PARTITION_ROWS + 1))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, own)


def _day() -> F.Column:
    """The day; an empty one counts as null, as folders cannot tell them apart."""
    return F.nullif("jour", F.lit(""))


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> F.Column:
    return reduce(and_, (left[c].eqNullSafe(right[c]) for c in columns))


def count_differences(topic: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each sale that one holds more often than the other, with its day, ``n_topic`` and ``n_bronze``.
    Nulls are equal, and so are NaN amounts."""
    columns = [*SALE_COLUMNS, _day().alias("jour")]
    both = topic.select(*columns, F.lit(1).alias("t"), F.lit(0).alias("b")).unionByName(bronze.select(*columns, F.lit(0).alias("t"), F.lit(1).alias("b")))
    counts = both.groupBy(*SALE_COLUMNS, "jour").agg(F.sum("t").alias("n_topic"), F.sum("b").alias("n_bronze"))
    return counts.where("n_topic != n_bronze")


def with_surplus(rows: DataFrame, surplus: DataFrame, where: F.Column) -> DataFrame:
    """``rows`` with the ``n_surplus`` of their sale in ``surplus``, null for other sales and for rows that
    do not meet ``where``."""
    return rows.join(surplus, where & _same(rows, surplus, SALE_COLUMNS), "left").select(*(rows[c] for c in rows.columns), "n_surplus")


def without_surplus(copies: DataFrame) -> DataFrame:
    """``copies`` without ``n_surplus`` of each sale, the last ingested ones first.

    Copies are counted, not ranked one by one, so one very frequent sale needs no large group.
    """
    columns = [c for c in copies.columns if c != "n_surplus"]
    counted = copies.groupBy(*columns).agg(F.count("*").alias("n"), F.first("n_surplus").alias("n_surplus"))
    later = Window.partitionBy(*SALE_COLUMNS).orderBy(F.desc("date_ingestion"), "jour").rowsBetween(Window.unboundedPreceding, -1)
    still = F.greatest(F.col("n_surplus") - F.coalesce(F.sum("n").over(later), F.lit(0)), F.lit(0))
    kept = F.greatest(F.col("n") - still, F.lit(0)).cast("int")
    return counted.withColumn("n", kept).withColumn("n", F.explode(F.array_repeat(F.lit(1), F.col("n")))).select(*columns)


def mend_bronze(spark: SparkSession, records: DataFrame, bronze_path: str) -> DataFrame:
    """Bring day-partitioned Parquet Bronze in line with all ``records`` of the topic, and return per day
    ``n_topic``, ``n_before`` (rows in Bronze), ``n_added`` and ``n_removed``.

    Only days with a difference are rewritten. Rows ingested before the topic's earliest record are
    from elsewhere and stay. Fields beyond the declared ones are null in the added rows. Ingestion must
    be stopped, and goes on from its checkpoint afterwards.
    """
    work = new_work_dir(spark, "mending")
    bronze = read_bronze(spark, bronze_path)
    first, n_records = records.agg(F.min("timestamp"), F.count("*")).first()
    from_topic = F.col("date_ingestion") >= F.lit(first)
    # Counted before the days are rewritten.
    bronze.groupBy(_day().alias("jour")).agg(F.count_if(from_topic).alias("n_before"), F.count("*").alias("n_rows")).write.parquet(f"{work}/days")
    stored = spark.read.parquet(f"{work}/days")
    n_rows = stored.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    with partitions_for(spark, n_records + n_rows):
        differences = _mend(spark, records, bronze, bronze_path, from_topic, work)
    excess = F.col("n_bronze") - F.col("n_topic")
    changes = differences.select("jour", F.lit(0).alias("n_before"), F.greatest(-excess, F.lit(0)).alias("n_added"), F.greatest(excess, F.lit(0)).alias("n_removed"))
    before = stored.where("n_before > 0").select("jour", "n_before", F.lit(0).alias("n_added"), F.lit(0).alias("n_removed"))
    by_day = before.unionByName(changes).groupBy("jour").agg(*(F.sum(c).alias(c) for c in ("n_before", "n_added", "n_removed")))
    return by_day.select("jour", (F.col("n_before") + F.col("n_added") - F.col("n_removed")).alias("n_topic"), "n_before", "n_added", "n_removed")


def _mend(spark: SparkSession, records: DataFrame, bronze: DataFrame, bronze_path: str, from_topic: F.Column, work: str) -> DataFrame:
    """Rewrite the days with a difference, and return the differences found."""
    count_differences(bronze_from_records(records), bronze.where(from_topic)).write.parquet(f"{work}/differences")
    differences = spark.read.parquet(f"{work}/differences")
    excess = F.col("n_bronze") - F.col("n_topic")
    if not differences.isEmpty():
        days = differences.select(F.col("jour").alias("day")).distinct()
        rows = rows_of_days(bronze.withColumn("jour", _day()), days)
        surplus = differences.where(excess > 0).select(*SALE_COLUMNS, excess.alias("n_surplus"))
        with_surplus(rows, surplus, from_topic).write.parquet(f"{work}/rows")
        marked = spark.read.parquet(f"{work}/rows")
        missing = differences.where(excess < 0).withColumn("copy", F.explode(F.array_repeat(F.lit(1), (-excess).cast("int"))))
        added = missing.withColumn("date_ingestion", ingestion_stamp()).select(*BRONZE_COLUMNS)
        without_surplus(marked.where("n_surplus is not null")).unionByName(added, allowMissingColumns=True).write.parquet(f"{work}/changed")
        same = marked.where("n_surplus is null").drop("n_surplus")
        mended = same.unionByName(spark.read.parquet(f"{work}/changed")).hint("rebalance", "jour").sortWithinPartitions("jour", "client_id")
        with replacing_days(spark, bronze_path):
            mended.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("jour").parquet(bronze_path)
    return differences
