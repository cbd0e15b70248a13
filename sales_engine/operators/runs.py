"""Producer runs: sale numbers restart at 1 whenever a producer starts, so only the run and the
number together identify a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_engine.operators.ordering import in_order


def with_run(sales: DataFrame) -> DataFrame:
    """Distinct sales with a sale time, each with its ``run``, from 1 in order of time.

    In order of ``sold_at`` and ``vente_id``, a run begins wherever the number doesn't go up. A
    restart goes unnoticed when the first number that arrives is higher than the last one before it.

    Every task looks at its own stretch of the order. Its first sale is compared with the last one
    of the task before, and its runs are counted on from there.
    """
    rows = sales.where("sold_at is not null").distinct()
    laid = in_order(rows, [F.col(c) for c in ("sold_at", "vente_id", *(c for c in rows.columns if c not in ("sold_at", "vente_id")))])
    own = Window.partitionBy("_task").orderBy("_at")
    begins = F.col("vente_id") <= F.lag("vente_id").over(own)
    marked = laid.withColumn("_begun", F.sum(F.coalesce(begins, F.lit(False)).cast("long")).over(own))
    # One row for each task.
    tasks = marked.groupBy("_task").agg(
        F.min_by("vente_id", "_at").alias("first"), F.max_by("vente_id", "_at").alias("last"), F.max("_begun").alias("begun")
    )
    before = F.lag("last").over(Window.orderBy("_task"))
    tasks = tasks.withColumn("restart", F.coalesce(F.col("first") <= before, before.isNull()).cast("long"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counted = F.coalesce(F.sum(F.col("begun") + F.col("restart")).over(earlier), F.lit(0)) + F.col("restart")
    starts = tasks.select("_task", counted.alias("_runs"))
    return marked.join(starts, "_task").select(*rows.columns, (F.col("_runs") + F.col("_begun")).alias("run"))


def run_summary(sales: DataFrame) -> DataFrame:
    """Per ``run``: first and last sale time, largest number, sales, and numbers that never arrived."""
    return sales.groupBy("run").agg(
        F.min("sold_at").alias("first_sale"),
        F.max("sold_at").alias("last_sale"),
        F.max("vente_id").alias("last_id"),
        F.count("*").alias("n_sales"),
        (F.max("vente_id") - F.count("*")).alias("n_missing"),
    )
