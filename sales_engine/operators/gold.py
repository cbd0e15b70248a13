"""Silver to Gold: headline KPIs, rankings, breakdowns and the sales report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_engine.functions import money_label, money_sum, numeric, numeric_sum
from sales_engine.schemas import SILVER_KEYS

# Customer-days shown in the top preview.
PREVIEW_SIZE = 10


def _spend_order(spend: str = "total_depense") -> list[Column]:
    """Highest numeric spend first, then null/NaN spends; keys break ties deterministically."""
    s = F.col(spend)
    return [
        (s.isNull() | F.isnan(s)).asc(),
        s.desc(),
        *[F.col(k).asc_nulls_last() for k in SILVER_KEYS],
    ]


def top_customer_days(silver: DataFrame, k: int = PREVIEW_SIZE) -> DataFrame:
    """The ``k`` customer-days with the largest numeric spend (null and NaN never qualify),
    highest first. Planned as a per-partition top-k (no full sort)."""
    s = F.col("total_depense")
    return silver.where(s.isNotNull() & ~F.isnan(s)).orderBy(*_spend_order()).limit(k)


def top_client(silver: DataFrame) -> DataFrame:
    """client_nom of the single highest-spend customer-day; no row when no spend is numeric."""
    return top_customer_days(silver, 1).select("client_nom")


def detail(silver: DataFrame) -> DataFrame:
    """Every Silver row, highest spend first, null and NaN spends last."""
    return silver.orderBy(*_spend_order())


def _top_client_name() -> Column:
    """Aggregate: client_nom of the row with the largest numeric spend, ties broken by the
    keys ascending with nulls last (the order of ``top_customer_days``); null if none."""
    spend = numeric(F.col("total_depense"))
    order = [(-spend).alias("spend")]
    for k in SILVER_KEYS:
        order += [F.col(k).isNull().alias(f"{k}_missing"), F.col(k).alias(k)]
    return F.min_by(F.col("client_nom"), F.when(spend.isNotNull(), F.struct(*order)))


def _kpi_row(agg: DataFrame) -> DataFrame:
    basket = F.when(F.col("volume") > 0, F.col("revenue") / F.col("volume")).otherwise(F.lit(0.0))
    return agg.withColumn("basket", basket).withColumn("revenue_label", money_label(F.col("revenue"))).withColumn(
        "basket_label", money_label(F.col("basket"))
    )


def kpis(silver: DataFrame) -> DataFrame:
    """One row, also for empty input: revenue, volume (messages, not units), global basket
    (revenue / volume, 0 without sales; not the mean of the baskets) and money labels."""
    agg = silver.agg(
        numeric_sum(F.col("total_depense")).alias("revenue"),
        F.coalesce(F.sum("nb_achats"), F.lit(0)).cast("bigint").alias("volume"),
    )
    return _kpi_row(agg).select("revenue", "volume", "basket", "revenue_label", "basket_label")


def _country_totals(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("pays").isNotNull())
        .groupBy("pays")
        .agg(numeric_sum(F.col("total_depense")).alias("total_depense"))
    )


def revenue_by_country(silver: DataFrame) -> DataFrame:
    """Spend per non-null country (compared exactly), ordered by country code points."""
    return _country_totals(silver).orderBy("pays")


def country_share(silver: DataFrame) -> DataFrame:
    """Each country's fraction of the spend over all non-null countries (null when that is 0).

    The denominator is a scalar subquery over the per-country totals, so no window
    gathers rows into one task.
    """
    by_country = _country_totals(silver)
    total = by_country.agg(money_sum(F.col("total_depense"))).scalar()
    share = F.try_divide(F.col("total_depense"), F.nullif(total, F.lit(0.0)))
    return by_country.select("pays", "total_depense", share.alias("share"))


def spend_by_customer(silver: DataFrame) -> DataFrame:
    """Spend over all days per (client_nom, segment): namesakes in a segment merge;
    null when no spend of the group is numeric."""
    return silver.groupBy("client_nom", "segment").agg(
        money_sum(numeric(F.col("total_depense"))).alias("total_depense")
    )


def money_labels(silver: DataFrame) -> DataFrame:
    """Each Silver row's keys, spend and spend label such as '1,234.50 €'."""
    return silver.select(*SILVER_KEYS, "total_depense", money_label(F.col("total_depense")).alias("depense_label"))


@dataclass
class Report:
    """The sales report: a KPI row with the top client, and the chart and table inputs."""

    kpis: DataFrame
    countries: DataFrame
    shares: DataFrame
    customers: DataFrame
    detail: DataFrame


def report(silver: DataFrame) -> Report:
    """The sales report over Silver. The KPI row, with the top client, comes from one
    aggregation over Silver and has no row when Silver has none."""
    agg = silver.agg(
        numeric_sum(F.col("total_depense")).alias("revenue"),
        F.coalesce(F.sum("nb_achats"), F.lit(0)).cast("bigint").alias("volume"),
        _top_client_name().alias("top_client"),
        F.count(F.lit(1)).alias("_rows"),
    )
    head = _kpi_row(agg).where(F.col("_rows") > 0).select(
        "revenue", "volume", "basket", "revenue_label", "basket_label", "top_client"
    )
    return Report(
        kpis=head,
        countries=revenue_by_country(silver),
        shares=country_share(silver),
        customers=spend_by_customer(silver),
        detail=detail(silver),
    )
