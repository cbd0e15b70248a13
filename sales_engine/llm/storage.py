"""Reading the corpus tables and storing results that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sales_engine.session import new_work_dir


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    The written table cuts the lineage, survives lost executors, and gives every later step the
    same rows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
