"""Finding and handing over what Bronze stores about single customers.

Every file that ingestion or compaction writes has its rows in order of ``client_id``. The file's
statistics and dictionary then tell whether a customer is in it, and where, so most of Bronze
stays unread. Many customers together are in nearly every file, so they are found in one pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_engine.session import filesystem, new_work_dir
from sales_engine.sources.tables import read_bronze

# Customers that are looked up by the files' statistics.
BATCH_CUSTOMERS = 200
# Exports that one task writes, as each is a file of its own.
TASK_EXPORTS = 50
# Empty exports that are written at the same time.
WRITERS = 16


def sales_of(bronze: DataFrame, customers: list[int]) -> DataFrame:
    """All Bronze rows of these customers, unchanged. Rows without a customer belong to nobody.

    Bronze is scanned once, however many customers there are.
    """
    wanted = sorted(set(customers))
    if not wanted:
        return bronze.where("false")
    if len(wanted) > BATCH_CUSTOMERS:
        ids = bronze.sparkSession.createDataFrame([(customer,) for customer in wanted], "wanted long")
        return bronze.join(F.broadcast(ids), F.col("client_id") == F.col("wanted"), "left_semi")
    # Single comparisons, as Spark hands only their range to the files for a long list.
    return bronze.where(reduce(or_, (F.col("client_id") == customer for customer in wanted)))


def write_empty_exports(bronze: DataFrame, customers: set[int], out_dir: str) -> None:
    """An export without rows for each of these customers: copies of one that Spark writes."""
    if not customers:
        return
    spark = bronze.sparkSession
    empty = f"{new_work_dir(spark, 'empty-export')}/export"
    bronze.where("false").coalesce(1).write.parquet(empty)
    source_fs, source = filesystem(spark, empty)
    target_fs, _ = filesystem(spark, out_dir)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def copy(customer: int) -> None:
        target = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/customer={customer}")
        if not jvm.org.apache.hadoop.fs.FileUtil.copy(source_fs, source, target_fs, target, False, conf):
            raise OSError(f"cannot write the empty export {out_dir}/customer={customer}")

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(copy, customers))


def export_customers(spark: SparkSession, requests: DataFrame, bronze_path: str, out_dir: str) -> DataFrame:
    """Write one export for each customer in ``requests`` (``client_id``) and return them all.

    The new location ``out_dir`` gets a folder ``customer=<id>`` for each of them, also where Bronze
    holds no sale. Only the ids come to the driver.
    """
    customers = {row[0] for row in requests.select("client_id").dropna().distinct().collect()}
    bronze, found = read_bronze(spark, bronze_path), f"{new_work_dir(spark, 'found-sales')}/sales"
    sales_of(bronze, list(customers)).write.parquet(found)
    sales = spark.read.schema(bronze.schema).parquet(found)
    tasks = len(customers) // TASK_EXPORTS + 1
    sales.withColumn("customer", F.col("client_id")).repartition(tasks, "customer").write.partitionBy("customer").parquet(out_dir)
    known = {row[0] for row in sales.select("client_id").distinct().collect()}
    write_empty_exports(bronze, customers - known, out_dir)
    return spark.read.schema(bronze.schema).option("recursiveFileLookup", "true").parquet(out_dir)
