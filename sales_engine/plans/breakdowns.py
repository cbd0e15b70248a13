"""The report's breakdowns by country and by customer, kept current by changes.

Instead of totals, signed changes are stored: each refresh adds one set, which holds what the new
customer-days add and what the replaced ones take away. A breakdown is the sum of all sets. The
first set comes from a Silver that was empty before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_engine.functions import numeric
from sales_engine.functions.money import exact_parts
from sales_engine.session import path_exists
from sales_engine.sources.tables import read_silver, rows_of_days, upsert_silver_days

GROUPS = ["pays", "client_nom", "segment"]
MEASURES = ["n_days", "n_spends", "exact", "rest"]


def signed(silver: DataFrame, sign: int) -> DataFrame:
    """What these customer-days add to the breakdowns, or take away. NaN and null spends add nothing
    but their customer-day."""
    spend = numeric(F.col("total_depense"))
    exact, rest = exact_parts(spend)
    values = (F.lit(1), F.when(spend.isNotNull(), 1).otherwise(0), F.coalesce(exact, F.lit(0)), F.coalesce(rest, F.lit(0.0)))
    return silver.select(*GROUPS, *((value * sign).alias(name) for value, name in zip(values, MEASURES, strict=True)))


def _summed(changes: DataFrame, keys: list[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))


def refresh(spark: SparkSession, silver: DataFrame, silver_path: str, gold_path: str, run: str) -> None:
    """Replace the days of ``silver`` in the stored Silver, and store what that changes in the breakdowns.

    Only the days at hand are read. ``run`` names the refresh. The changes are written before Silver
    is touched and never twice, so a run that failed can be repeated.
    """
    changes = f"{gold_path.rstrip('/')}/run={run}"
    if not path_exists(spark, f"{changes}/_SUCCESS"):
        stored = read_silver(spark, silver_path)
        days = silver.select(F.col("jour").alias("day")).distinct()
        replaced = rows_of_days(stored, days)
        both = _summed(signed(silver, 1).unionByName(signed(replaced, -1)), GROUPS)
        both.where(" or ".join(f"{name} <> 0" for name in MEASURES)).write.mode("overwrite").parquet(changes)
    upsert_silver_days(spark, silver, silver_path)


def totals(spark: SparkSession, gold_path: str, keys: list[str], before: str | None = None) -> DataFrame:
    """Spend per group of ``keys`` that has customer-days: null where none of them has a spend.
    ``before`` leaves out the changes of that run."""
    changes = spark.read.option("basePath", gold_path).parquet(f"{gold_path.rstrip('/')}/run=*")
    if before is not None:
        changes = changes.where(F.col("run").cast("string") != before)
    spend = F.when(F.col("n_spends") > 0, F.col("exact").cast("double") + F.col("rest"))
    return _summed(changes, keys).where("n_days > 0").select(*keys, spend.alias("total_depense"))


def country_totals(spark: SparkSession, gold_path: str, before: str | None = None) -> DataFrame:
    """Spend per country, as ``gold.revenue_by_country`` would find it in the whole Silver."""
    known = totals(spark, gold_path, ["pays"], before).where("pays is not null")
    return known.select("pays", F.coalesce("total_depense", F.lit(0.0)).alias("total_depense"))


def customer_totals(spark: SparkSession, gold_path: str) -> DataFrame:
    """Spend per name and segment, as ``gold.spend_by_customer`` would find it in the whole Silver."""
    return totals(spark, gold_path, ["client_nom", "segment"])
