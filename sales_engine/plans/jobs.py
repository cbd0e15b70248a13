"""One job per report or check, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the tables as ``<name>.parquet``: the topic
landing ``messages_ventes``, ``bronze_ventes``, ``lignes_commande``, ``produits``,
``comptes_clients``, ``silver_ancien`` and ``etiquettes_churn``. Jobs that write
(streams, publishing, quarantine) put their outputs in a fresh folder under the
shared ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_engine.operators import analytics, anomalies, approx, attributes, churn, customers, drift, gold, history, messages, quality, recommendations, sales
from sales_engine.operators.silver import customer_daily as rollup
from sales_engine.plans import pipelines, repair
from sales_engine.schemas import LINE_SCHEMA
from sales_engine.session import new_work_dir
from sales_engine.sources import pages, tables, topic
from sales_engine.streaming import ingest as ingestion
from sales_engine.streaming import baskets, layers, rollups
from sales_engine.streaming.sinks import BATCH_COLUMN, append_partitioned, batch_label, start_batches

# Day keys (inclusive, compared as text) that the day-range rollup reads.
BRONZE_DAY_RANGE = ("2026-02-23", "2026-03-01")
# A backfill re-ingests each topic partition from its first offset to this many offsets past it.
BACKFILL_SPAN = 1000

# Broker time from which topic records belong to the live layer of Silver.
LIVE_FROM = datetime(2026, 3, 16, tzinfo=timezone.utc)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_records(spark, table_path(tables_dir, "messages_ventes"))


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records spread over the cores for CPU-bound parsing (see ``topic.spread``)."""
    return topic.spread(records(spark, tables_dir))


def record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_records(spark, table_path(tables_dir, "messages_ventes"), stream=True)


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_bronze(spark, table_path(tables_dir, "bronze_ventes"))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rolled up from the Bronze snapshot."""
    return rollup(bronze(spark, tables_dir))


# --- topic records ----------------------------------------------------------


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_payloads(parsed_records(spark, tables_dir))


def parse_sale_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.parse_sales(parsed_records(spark, tables_dir))


def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.to_bronze(messages.parse_sales(parsed_records(spark, tables_dir)), messages.INGESTION_CLOCK)


def flagship_top_customer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw topic records: the ten customer-days with the highest spend."""
    return gold.top_customer_days(rollup(messages.bronze_from_records(parsed_records(spark, tables_dir))))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the topic: bad records to a quarantine table, valid ones to Bronze."""
    work = new_work_dir(spark, "quarantine")
    pipelines.quarantine(records(spark, tables_dir), work)
    return spark.read.parquet(f"{work}/quarantine")


def repair_quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the topic, then correct the bad records and append those that can be saved to Bronze."""
    work = new_work_dir(spark, "repair")
    bad = pipelines.quarantine(records(spark, tables_dir), work).where("reason is not null")
    return repair.repair_quarantine(bad, f"{work}/bronze", f"{work}/unrepaired", work)


def dedupe_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.dedupe_records(records(spark, tables_dir))


def redelivered_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.redelivered_payloads(parsed_records(spark, tables_dir))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.offset_gap_report(records(spark, tables_dir))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and kind of value in the topic's payloads, declared or not."""
    return drift.payload_fields(parsed_records(spark, tables_dir))


def late_sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.late_sales_by_day(parsed_records(spark, tables_dir))


# --- Bronze and Silver ------------------------------------------------------


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze(spark, tables_dir)


def customer_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver(spark, tables_dir)


def bronze_day_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    first, last = BRONZE_DAY_RANGE
    return day_range_rollup(spark, table_path(tables_dir, "bronze_ventes"), first, last)


def day_range_rollup(spark: SparkSession, bronze_path: str, first_day: str, last_day: str) -> DataFrame:
    """customer_daily over the Bronze days between ``first_day`` and ``last_day`` (text order).

    On day-partitioned Bronze the filter prunes partitions; on a single file it is
    pushed to the Parquet scan.
    """
    b = tables.read_bronze(spark, bronze_path)
    return rollup(b.where(F.col("jour").between(first_day, last_day)))


def cleaned_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned Silver, the dropped rows with their reason, and a report of both."""
    return pipelines.clean_silver(
        bronze(spark, tables_dir), load(spark, tables_dir, "comptes_clients"), new_work_dir(spark, "cleaned-silver")
    )


def tolerant_silver_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_silver(spark, table_path(tables_dir, "silver_ancien"))


def empty_report_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.has_data(spark, table_path(tables_dir, "silver_ancien"))


# --- Gold ---------------------------------------------------------------------


def top_customer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.top_customer_days(silver(spark, tables_dir))


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.kpis(silver(spark, tables_dir))


def top_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.top_client(silver(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.revenue_by_country(silver(spark, tables_dir))


def country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.country_share(silver(spark, tables_dir))


def spend_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.spend_by_customer(silver(spark, tables_dir))


def silver_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.detail(silver(spark, tables_dir))


def silver_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted Silver detail, stored in pages."""
    path = new_work_dir(spark, "detail-pages")
    pages.write_pages(silver(spark, tables_dir), path)
    return pages.read_pages(spark, path)


def money_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.money_labels(silver(spark, tables_dir))


def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's KPI row over the stored Silver; no row when it is missing or empty."""
    return gold.report(tables.read_silver(spark, table_path(tables_dir, "silver_ancien"))).kpis


# --- order lines ------------------------------------------------------------


def _lines(spark, d):
    return load(spark, d, "lignes_commande"), load(spark, d, "comptes_clients"), load(spark, d, "produits")


def enrich_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, accounts, _ = _lines(spark, tables_dir)
    return sales.enrich_customers(lines, accounts)


def enrich_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, _, products = _lines(spark, tables_dir)
    return sales.enrich_products(lines, products)


def price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, _, products = _lines(spark, tables_dir)
    return sales.price_lines(lines, products)


def sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.build_sales(*_lines(spark, tables_dir))


def encode_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.encode_sales(sales.build_sales(*_lines(spark, tables_dir)))


def publish_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the order lines as messages to a topic folder and read them back parsed."""
    path = f"{new_work_dir(spark, 'publish')}/topic"
    pipelines.publish_sales(spark, *_lines(spark, tables_dir), path)
    return pipelines.read_published(spark, path)


def lines_to_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipelines.lines_to_kpis(spark, *_lines(spark, tables_dir), new_work_dir(spark, "lines-to-kpis"))


def unknown_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, accounts, _ = _lines(spark, tables_dir)
    return quality.unknown_customer_lines(lines, accounts)


def customer_attributes_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the customer's name, country and segment in force when they were sold, from
    the stored history of all Bronze and topic sales."""
    path = f"{new_work_dir(spark, 'attributes')}/history"
    stored, new = bronze(spark, tables_dir), messages.bronze_from_records(parsed_records(spark, tables_dir), messages.INGESTION_CLOCK)
    attributes.attribute_history(stored.unionByName(new)).write.parquet(path)
    return attributes.attributes_at_sale(load(spark, tables_dir, "lignes_commande"), spark.read.parquet(path))


# --- analytics ----------------------------------------------------------------


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_revenue(bronze(spark, tables_dir))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_kpis(silver(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.revenue_by_category(bronze(spark, tables_dir))


def product_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.product_sales_ranking(bronze(spark, tables_dir))


def revenue_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.revenue_by_segment(bronze(spark, tables_dir))


def revenue_country_segment_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.revenue_country_segment_cube(silver(spark, tables_dir))


def top_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_customers_per_country(bronze(spark, tables_dir))


def customer_lifetime_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_lifetime_spend(bronze(spark, tables_dir))


def customer_day_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_day_rank(silver(spark, tables_dir))


def running_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.running_customer_spend(bronze(spark, tables_dir))


def loyal_day_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.loyal_day_share(silver(spark, tables_dir))


def category_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.category_mix_by_country(bronze(spark, tables_dir))


def quantity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.quantity_distribution(bronze(spark, tables_dir))


def hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_revenue(bronze(spark, tables_dir))


def new_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.new_customers_per_day(bronze(spark, tables_dir))


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_retention_cohorts(bronze(spark, tables_dir))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(bronze(spark, tables_dir))


def customer_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_purchase_gaps(bronze(spark, tables_dir))


def frequently_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.frequently_bought_together(bronze(spark, tables_dir))


def dashboard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's headline figures at the end of every day on which Bronze could have grown."""
    return history.dashboard_history(bronze(spark, tables_dir))


def revenue_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.revenue_anomaly_alerts(bronze(spark, tables_dir))


# --- data quality -------------------------------------------------------------


def day_key_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.day_key_anomalies(bronze(spark, tables_dir))


def customer_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_attribute_drift(bronze(spark, tables_dir))


def namesake_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.namesake_customers(bronze(spark, tables_dir))


def unknown_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_product_sales(bronze(spark, tables_dir), load(spark, tables_dir, "produits"))


def price_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_consistency_check(bronze(spark, tables_dir), load(spark, tables_dir, "produits"))


def bronze_day_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bronze_day_freshness(bronze(spark, tables_dir))


def silver_bronze_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.silver_bronze_reconciliation(load(spark, tables_dir, "silver_ancien"), bronze(spark, tables_dir))


def silver_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.silver_change_report(load(spark, tables_dir, "silver_ancien"), silver(spark, tables_dir))


def ingestion_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ingestion_lag_by_day(bronze(spark, tables_dir))


# --- approximate ----------------------------------------------------------------


def approx_distinct_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_per_day(bronze(spark, tables_dir))


def approx_basket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_basket_quantiles(silver(spark, tables_dir))


def approx_ingestion_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_ingestion_lag_percentiles(bronze(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(bronze(spark, tables_dir))


# --- churn ----------------------------------------------------------------------


def sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All Bronze rows plus every topic record parsed with its day key."""
    cols = ["client_id", "jour", "montant"]
    topic_rows = messages.bronze_from_records(parsed_records(spark, tables_dir), messages.INGESTION_CLOCK)
    return bronze(spark, tables_dir).select(*cols).unionByName(topic_rows.select(*cols))


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.churn_features(sales_history(spark, tables_dir), load(spark, tables_dir, "comptes_clients"))


def churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability for every account; the held-out ROC AUC is written beside the run."""
    features = churn_features(spark, tables_dir)
    model = churn.train(features, load(spark, tables_dir, "etiquettes_churn"))
    model.metrics(spark).write.parquet(f"{new_work_dir(spark, 'churn')}/metrics")
    return model.scores


# --- streams --------------------------------------------------------------------


def ingest_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the topic into a new day-partitioned Bronze and read it back."""
    work = new_work_dir(spark, "ingest")
    query = ingestion.ingest(record_stream(spark, tables_dir), f"{work}/bronze", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    return tables.read_bronze(spark, f"{work}/bronze")


def ingest_and_rebuild_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest and rebuild-silver commands twice; the second round finds nothing new."""
    from sales_engine.__main__ import main

    work = new_work_dir(spark, "commands")
    for _ in range(2):
        main(["ingest", "--topic", table_path(tables_dir, "messages_ventes"), "--bronze", f"{work}/bronze", "--checkpoint", f"{work}/checkpoint"])
        if main(["rebuild-silver", "--bronze", f"{work}/bronze", "--silver", f"{work}/silver"]):
            raise RuntimeError("rebuild-silver failed")
    return tables.read_silver(spark, f"{work}/silver")


def stream_dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "dedupe-ingest")
    query = ingestion.ingest(
        record_stream(spark, tables_dir), f"{work}/bronze", f"{work}/checkpoint", available_now=True, dedupe_positions=True
    )
    query.awaitTermination()
    return tables.read_bronze(spark, f"{work}/bronze")


def stream_quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "quarantine-stream")
    query = ingestion.ingest_with_quarantine(
        record_stream(spark, tables_dir), f"{work}/bronze", f"{work}/quarantine", f"{work}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/quarantine").drop(BATCH_COLUMN)


def stream_customer_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-silver")
    rollups.stream_customer_daily(record_stream(spark, tables_dir), f"{work}/silver", f"{work}/checkpoint", available_now=True).awaitTermination()
    return rollups.read_stream_silver(spark, f"{work}/silver")


def stream_silver_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the live Silver from the topic, then compact its versions into a plain table."""
    work = new_work_dir(spark, "stream-silver-compact")
    rollups.stream_customer_daily(record_stream(spark, tables_dir), f"{work}/versions", f"{work}/checkpoint", available_now=True).awaitTermination()
    return rollups.compact_stream_silver(spark, f"{work}/versions", f"{work}/silver")


def stream_top_customer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.top_customer_days(stream_customer_daily(spark, tables_dir))


def stream_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-daily")
    rollups.stream_daily_kpis(record_stream(spark, tables_dir), f"{work}/kpis", f"{work}/checkpoint", available_now=True).awaitTermination()
    return rollups.read_daily_kpis(spark, f"{work}/kpis")


def stream_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-hourly")
    rollups.stream_hourly_revenue(record_stream(spark, tables_dir), f"{work}/hourly", f"{work}/checkpoint", available_now=True).awaitTermination()
    return rollups.read_hourly_revenue(spark, f"{work}/hourly")


def spend_threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "alerts")
    rollups.spend_threshold_alerts(record_stream(spark, tables_dir), f"{work}/alerts", f"{work}/checkpoint", available_now=True).awaitTermination()
    return rollups.read_alerts(spark, f"{work}/alerts")


def lambda_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from a batch layer over old topic records and a live layer over new ones."""
    path = new_work_dir(spark, "layers")
    layers.build_batch_layer(records(spark, tables_dir), layers.hand_over(records(spark, tables_dir), LIVE_FROM), path)
    layers.start_live_layer(record_stream(spark, tables_dir), path, available_now=True).awaitTermination()
    return layers.read_layers(spark, path)


def stream_customer_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's purchases in baskets, kept up to date from the topic."""
    work = new_work_dir(spark, "baskets")
    baskets.stream_customer_baskets(record_stream(spark, tables_dir), f"{work}/slots", f"{work}/checkpoint", available_now=True).awaitTermination()
    return baskets.read_customer_baskets(spark, f"{work}/slots")


def stream_ingestion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ingestion-metrics")
    rollups.stream_ingestion_metrics(record_stream(spark, tables_dir), f"{work}/minutes", f"{work}/checkpoint", available_now=True).awaitTermination()
    return rollups.read_ingestion_metrics(spark, f"{work}/minutes")


def _line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_table_stream(spark, table_path(tables_dir, "lignes_commande"), LINE_SCHEMA)


def stream_enrich_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich and price order lines as they stream in, against the static dimensions."""
    work = new_work_dir(spark, "enrich-stream")
    events = sales.build_sales(_line_stream(spark, tables_dir), load(spark, tables_dir, "comptes_clients"), load(spark, tables_dir, "produits"))
    start_batches(events, append_partitioned(f"{work}/events", f"{work}/checkpoint"), f"{work}/checkpoint", available_now=True).awaitTermination()
    return pipelines.read_events(spark, f"{work}/events")


def publish_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one message per order line as lines stream in; read the topic back parsed."""
    work = new_work_dir(spark, "publish-stream")
    events = sales.build_sales(_line_stream(spark, tables_dir), load(spark, tables_dir, "comptes_clients"), load(spark, tables_dir, "produits"))

    def write(batch: DataFrame, batch_id: int) -> None:
        topic.publish(sales.encode_sales(batch), f"{work}/topic", batch=batch_label(f"{work}/checkpoint", batch_id))

    start_batches(events, write, f"{work}/checkpoint", available_now=True).awaitTermination()
    return pipelines.read_published(spark, f"{work}/topic")


def backfill_topic_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-ingest each topic partition's first 1001 offsets into a repair Bronze."""
    work = new_work_dir(spark, "backfill")
    ranges = pipelines.offset_ranges(records(spark, tables_dir), BACKFILL_SPAN)
    pipelines.backfill(spark, table_path(tables_dir, "messages_ventes"), ranges, f"{work}/bronze", f"{work}/checkpoint")
    return tables.read_bronze(spark, f"{work}/bronze")

