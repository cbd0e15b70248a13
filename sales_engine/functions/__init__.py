"""Column expressions used across the engine. All are Spark built-ins, so they
stay inside whole-stage code generation and never leave the JVM."""

from sales_engine.functions.money import (
    money_label,
    money_sum,
    numeric,
    numeric_sum,
    round_half_even_exact,
)
from sales_engine.functions.text import decode_payload, is_utf8
from sales_engine.functions.times import (
    day_key,
    event_time_text,
    hour_key,
    has_zone_suffix,
    utc_date_of,
    valid_day,
    zoneless_instant_utc,
)
from sales_engine.functions.json_codec import encode_sale, with_parsed, with_sale

__all__ = [
    "decode_payload",
    "is_utf8",
    "encode_sale",
    "with_parsed",
    "with_sale",
    "day_key",
    "valid_day",
    "hour_key",
    "has_zone_suffix",
    "event_time_text",
    "utc_date_of",
    "zoneless_instant_utc",
    "money_sum",
    "numeric",
    "numeric_sum",
    "money_label",
    "round_half_even_exact",
]
