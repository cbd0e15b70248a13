"""Erasure requests: remove customers' identity from the stored tables and keep their sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_engine.operators.silver import customer_daily
from sales_engine.session import new_work_dir
from sales_engine.sources.customers import BATCH_CUSTOMERS, sales_of
from sales_engine.sources.tables import read_bronze, replaced_tables, replacing_days, upsert_silver_days


def without_identity(bronze: DataFrame, requests: DataFrame) -> DataFrame:
    """The Bronze days that hold a customer of ``requests`` (``client_id``), whole, with the id and
    name of those customers null. Null ids in ``requests`` ask for nothing.

    A few customers are looked up (see ``sources.customers``). For more, the ids of all of Bronze are
    read. Either way only the days found are read whole."""
    asked = requests.where("client_id is not null").select(F.col("client_id").alias("_asked")).distinct()
    match = bronze["client_id"] == asked["_asked"]
    few = [row[0] for row in asked.limit(BATCH_CUSTOMERS + 1).collect()]
    found = sales_of(bronze, few) if len(few) <= BATCH_CUSTOMERS else bronze.join(asked, match, "left_semi")
    # Each day is a folder, which the driver lists anyway, so they can be named in a filter.
    days = [row[0] for row in found.select("jour").distinct().collect()]
    affected = F.col("jour").isin([day for day in days if day is not None])
    if None in days:
        affected |= F.col("jour").isNull()
    rows = bronze.where(affected).join(asked, match, "left")
    kept = F.col("_asked").isNull()
    identity = {"client_id", "client_nom"}
    return rows.select(*(F.when(kept, F.col(c)).alias(c) if c in identity else F.col(c) for c in bronze.columns))


class ReplacedTablesLeft(RuntimeError):
    """Earlier versions of Silver still hold what is to be erased."""


def erase_customers(spark: SparkSession, requests: DataFrame, bronze_path: str, silver_path: str, main: tuple[str, str] | None = None) -> None:
    """Erase the customers of ``requests`` from day-partitioned Parquet Bronze and Silver.

    Only days that hold one of them are rewritten, and their old files are removed. Bronze comes
    last: after a failure, another run still finds the days whose work is unfinished. A run
    without anything to erase changes nothing. Ingestion must not write to Bronze meanwhile. Earlier
    versions of Silver that a rebuild left beside it must be removed first. ``main`` is the one that
    Silver was built with (see ``operators.silver.customer_daily``).
    """
    if left := replaced_tables(spark, silver_path):
        raise ReplacedTablesLeft(f"remove these earlier versions of Silver first: {', '.join(left)}")
    staged = new_work_dir(spark, "erasure")
    without_identity(read_bronze(spark, bronze_path), requests).write.parquet(staged)
    rows = spark.read.parquet(staged)
    upsert_silver_days(spark, customer_daily(rows, main=main), silver_path)
    with replacing_days(spark, bronze_path):
        (
            rows.hint("rebalance", "jour")
            .sortWithinPartitions("jour", "client_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("jour")
            .parquet(bronze_path)
        )
