"""Bronze to Silver: the customer-day rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_engine.functions import money_sum
from sales_engine.functions.money import exact_parts
from sales_engine.schemas import SILVER_COLUMNS, SILVER_KEYS

# Purchases in one customer-day from which the customer counts as loyal.
LOYALTY_THRESHOLD = 2


def customer_daily(bronze: DataFrame, loyalty_threshold: int = LOYALTY_THRESHOLD, main: tuple[str, str] | None = None) -> DataFrame:
    """One row per customer, day and variant of name, country and segment.

    Null is a key value of its own (unparseable messages form one all-null group)
    and text is compared exactly. Nothing is deduplicated. total_quantite and
    total_depense skip nulls (null when none; a NaN amount makes the spend NaN),
    nb_achats counts rows, panier_moyen divides the spend by the non-null amounts,
    and a customer-day is loyal from ``loyalty_threshold`` purchases.

    One shuffle: the four measures are combined on the map side, so the hot
    account's rows shrink to one partial row per task before the exchange.
    Works on streaming input too (stateful aggregation).

    ``main`` names a Bronze field and a further column for its most frequent value (see
    ``customer_daily_with_main``).
    """
    if main:
        return customer_daily_with_main(bronze, *main, loyalty_threshold)
    rolled = bronze.groupBy(*SILVER_KEYS).agg(
        F.sum("quantite").alias("total_quantite"),
        money_sum(F.col("montant")).alias("total_depense"),
        F.count(F.lit(1)).alias("nb_achats"),
        F.count("montant").alias("_n_amounts"),
    )
    return _with_averages(rolled, loyalty_threshold).select(*SILVER_COLUMNS)


def _with_averages(rolled: DataFrame, loyalty_threshold: int) -> DataFrame:
    return rolled.withColumns({
        "panier_moyen": F.try_divide(F.col("total_depense"), F.col("_n_amounts").cast("double")),
        "est_client_fidele": F.col("nb_achats") >= loyalty_threshold,
    })


def customer_daily_with_main(bronze: DataFrame, field: str, name: str, loyalty_threshold: int = LOYALTY_THRESHOLD) -> DataFrame:
    """``customer_daily`` with ``name``: the value of ``field`` in most rows of each group.

    Ties go to the value that sorts first by code point; it is null where all values are. The rows
    are added up per value first, so no group's values are gathered in one place.
    """
    exact, rest = exact_parts(F.col("montant"))
    per_value = bronze.groupBy(*SILVER_KEYS, F.col(field).alias("_value")).agg(
        F.sum("quantite").alias("_quantity"),
        F.sum(exact).alias("_exact"),
        F.sum(rest).alias("_rest"),
        F.count("*").alias("_rows"),
        F.count("montant").alias("_amounts"),
    )
    order = F.when(F.col("_value").isNotNull(), F.struct(-F.col("_rows"), "_value"))
    rolled = per_value.groupBy(*SILVER_KEYS).agg(
        F.sum("_quantity").alias("total_quantite"),
        (F.coalesce(F.sum("_exact").cast("double"), F.lit(0.0)) + F.sum("_rest")).alias("total_depense"),
        F.sum("_rows").alias("nb_achats"),
        F.sum("_amounts").alias("_n_amounts"),
        F.min_by("_value", order).alias(name),
    )
    return _with_averages(rolled, loyalty_threshold).select(*SILVER_COLUMNS, name)
