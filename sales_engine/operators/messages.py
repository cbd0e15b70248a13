"""Topic records: decoding, parsing, Bronze rows, validation and topic hygiene.

Every function works on batch and streaming DataFrames of topic records
(``RECORD_SCHEMA``) unless it says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sales_engine.functions import (
    day_key,
    decode_payload,
    is_utf8,
    utc_date_of,
    valid_day,
    with_parsed,
    with_sale,
)
from sales_engine.schemas import INT_FIELDS, SALE_COLUMNS
from sales_engine.session import checkpoint_root

# Fixed ingestion time for reproducible Bronze rows built in batch.
INGESTION_CLOCK = datetime(2026, 3, 30, tzinfo=timezone.utc)


def decode_payloads(records: DataFrame) -> DataFrame:
    """partition, offset and the payload decoded as UTF-8 text (``value_text``)."""
    return records.select("partition", "offset", decode_payload(F.col("value")).alias("value_text"))


def parse_sales(records: DataFrame, keep: list[str] | None = None, added: Iterable[str] = ()) -> DataFrame:
    """The 11 sale columns parsed from each record's payload; malformed input gives nulls.

    ``keep`` names record columns (such as ``timestamp`` or ``offset``) to carry along,
    renamed with a ``record_`` prefix so they never clash with the sale columns. ``added`` names
    further text fields to read.
    """
    extra = [F.col(c).alias(f"record_{c}") for c in (keep or [])]
    return with_sale(records.select(decode_payload(F.col("value")).alias("_text"), *extra), "_text", added)


def ingestion_stamp(clock: Column | datetime | None = None) -> Column:
    """The ingestion time: ``current_timestamp()`` (fixed per micro-batch in a stream),
    or the given timestamp or column, to make rows reproducible."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, datetime):
        return F.lit(clock).cast("timestamp")
    return clock


def to_bronze(sales: DataFrame, clock: Column | datetime | None = None, added: Iterable[str] = ()) -> DataFrame:
    """Bronze rows: the sale columns unchanged, ``date_ingestion`` and the day key ``jour``, then the
    ``added`` fields.

    ``clock`` defaults to ``current_timestamp()``, which a streaming query fixes per
    micro-batch; pass a timestamp to make the rows reproducible.
    """
    return sales.select(
        *[F.col(c) for c in SALE_COLUMNS],
        ingestion_stamp(clock).alias("date_ingestion"),
        day_key(F.col("timestamp")).alias("jour"),
        *added,
    )


def bronze_from_records(records: DataFrame, clock: Column | datetime | None = None, added: Iterable[str] = ()) -> DataFrame:
    """Decode, parse and stamp topic records: what ingestion appends to Bronze."""
    return to_bronze(parse_sales(records, added=added), clock, added)


# --- validation -------------------------------------------------------------

_INT_RANGE = (-(2**31), 2**31 - 1)


def classify_records(records: DataFrame) -> DataFrame:
    """Records with a ``reason`` column: the first rule the record breaks, null when valid.

    'null_payload'; 'not_utf8'; 'not_json_object' (not one JSON object); 'missing_field'
    (a wire key absent, names case-sensitive, JSON null allowed); 'bad_field' (a value of
    the wrong kind: whole numbers within INT range for ids and quantity, a finite number
    for the amount, strings for text); 'bad_day' (null sale time, or its first 10
    characters not a real YYYY-MM-DD date).

    Each payload is parsed once with every wire field typed VARIANT, which keeps the
    JSON kind of each value (absent, null, whole number, fraction, string...).
    """
    cols = records.columns
    raw_schema = T.StructType([T.StructField(c, T.VariantType(), True) for c in SALE_COLUMNS])
    text = records.select(*cols, decode_payload(F.col("value")).alias("_text"))
    parsed = with_parsed(text, "_text", raw_schema, "_raw")
    kinds = parsed.select(
        *cols,
        F.col("_raw").isNotNull().alias("_is_object"),
        *[F.schema_of_variant(F.col("_raw")[c]).alias(f"_k_{c}") for c in SALE_COLUMNS],
        F.try_variant_get(F.col("_raw")["montant"], "$", "double").alias("_amount"),
        F.try_variant_get(F.col("_raw")["timestamp"], "$", "string").alias("_time"),
        *[F.try_variant_get(F.col("_raw")[c], "$", "bigint").alias(f"_i_{c}") for c in INT_FIELDS],
    )

    missing = F.lit(False)
    bad = F.lit(False)
    for c in SALE_COLUMNS:
        kind = F.col(f"_k_{c}")
        missing = missing | kind.isNull()
        if c in INT_FIELDS:
            ok = (kind == "BIGINT") & F.col(f"_i_{c}").between(*_INT_RANGE)
        elif c == "montant":
            amount = F.col("_amount")
            numeric_kind = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
            ok = numeric_kind & ~F.isnan(amount) & (F.abs(amount) < float("inf"))
        else:
            ok = kind == "STRING"
        bad = bad | ((kind != "VOID") & ~F.coalesce(ok, F.lit(False)))
    bad_day = (F.col("_k_timestamp") == "VOID") | valid_day(day_key(F.col("_time"))).isNull()

    reason = (
        F.when(F.col("value").isNull(), "null_payload")
        .when(~is_utf8(F.col("value")), "not_utf8")
        .when(~F.col("_is_object"), "not_json_object")
        .when(missing, "missing_field")
        .when(bad, "bad_field")
        .when(bad_day, "bad_day")
    )
    return kinds.select(*cols, reason.alias("reason"))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """The quarantine layout: partition, offset, decoded text and reason of bad records."""
    return classified.where(F.col("reason").isNotNull()).select(
        "partition", "offset", decode_payload(F.col("value")).alias("value_text"), "reason"
    )


def valid_records(classified: DataFrame) -> DataFrame:
    """The records that pass validation, in the record layout."""
    return classified.where(F.col("reason").isNull()).drop("reason")


# --- topic hygiene ----------------------------------------------------------


def dedupe_records(records: DataFrame) -> DataFrame:
    """One record per topic position (topic, partition, offset).

    Copies at one position are identical, so grouping on the whole record is the
    same as grouping on the position; it lets the aggregation combine copies on the
    map side before the shuffle.
    """
    return records.select("topic", "partition", "offset", "timestamp", "value").distinct()


def redelivered_payloads(records: DataFrame) -> DataFrame:
    """Sale payloads found at two or more distinct positions (producer retries).

    Only payloads that parse to at least one non-null field count. Exact repeats of
    one position count once.

    Two passes keep the shuffle small: first a 64-bit hash of each payload is grouped
    with its positions (a few bytes per record, no parsing); then only records whose
    hash occurs at two or more positions are grouped on their exact bytes, so hash
    collisions never merge different payloads. Each repeated payload is parsed once.
    """
    hashed = records.where(F.col("value").isNotNull()).select(
        F.xxhash64("value").alias("_h"), "value", "partition", "offset", "timestamp"
    )
    repeated = (
        hashed.select("_h", "partition", "offset")
        .distinct()
        .groupBy("_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_h")
    )
    positions = (
        hashed.join(repeated, "_h", "left_semi")
        .groupBy("value", "partition", "offset")
        .agg(F.min("timestamp").alias("ts_min"), F.max("timestamp").alias("ts_max"))
    )
    found = (
        positions.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_positions"),
            F.min("ts_min").alias("first_seen"),
            F.max("ts_max").alias("last_seen"),
        )
        .where(F.col("n_positions") >= 2)
    )
    sales = parse_sales(found, keep=["value", "n_positions", "first_seen", "last_seen"])
    return sales.where(F.coalesce(*[F.col(c).cast("string") for c in SALE_COLUMNS]).isNotNull()).select(
        decode_payload(F.col("record_value")).alias("value_text"),
        F.col("record_n_positions").alias("n_positions"),
        F.col("record_first_seen").alias("first_seen"),
        F.col("record_last_seen").alias("last_seen"),
    )


def offset_gap_report(records: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct offsets, range, missing offsets and gap runs.

    A gap run starts after each present offset whose successor is absent, except the
    last one. That is counted with an anti-join of the distinct offsets against
    themselves shifted by one, which spreads over all executors even when one
    partition holds most records (a window ordered by offset would not).
    """
    pos = ["topic", "partition"]
    # Counted once and checkpointed: the counts, the offsets and their successors all
    # come from this table, so the records are scanned and shuffled a single time.
    checkpoint_root(records.sparkSession)
    per_offset = records.groupBy(*pos, "offset").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    offsets = per_offset.select(*pos, "offset")
    successors = offsets.select(*pos, (F.col("offset") - 1).alias("offset"))
    run_ends = offsets.join(successors, on=pos + ["offset"], how="left_anti")
    gaps = run_ends.groupBy(*pos).agg((F.count(F.lit(1)) - 1).alias("n_gaps"))
    summary = per_offset.groupBy(*pos).agg(
        F.sum("copies").alias("n_records"),
        F.count(F.lit(1)).alias("n_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return summary.join(gaps, on=pos, how="left").select(
        *pos,
        "n_records",
        "n_offsets",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("missing"),
        F.coalesce(F.col("n_gaps"), F.lit(0)).cast("bigint").alias("n_gaps"),
    )


def late_sales_by_day(records: DataFrame) -> DataFrame:
    """Per valid sale day: records, records that reached the topic a day or more later,
    and the largest delay in days (broker time taken as a UTC date)."""
    sales = parse_sales(records, keep=["timestamp"])
    dated = sales.select(
        valid_day(day_key(F.col("timestamp"))).alias("jour"),
        utc_date_of(F.col("record_timestamp")).alias("broker_day"),
    )
    delay = F.datediff(F.col("broker_day"), F.col("jour"))
    by_day = dated.groupBy("jour").agg(
        F.count("jour").alias("n_sales"),
        F.count_if(delay >= 1).alias("n_late"),
        F.max(delay).cast("int").alias("max_delay"),
    )
    # A filter on the day itself would be moved below the parse and parse every payload twice.
    return by_day.where(F.col("n_sales") > 0)
