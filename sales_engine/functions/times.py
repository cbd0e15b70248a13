"""Day keys and sale times.

Sale times travel as zoneless ISO text. The day key is a plain text prefix,
never validated or converted between zones, so late or oddly written sales
still land somewhere. Date-aware reports use ``valid_day`` on top of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_HOUR = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}"
_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def day_key(sale_time: Column) -> Column:
    """The first 10 characters of the sale time text (shorter text whole, null stays null)."""
    return F.substring(sale_time, 1, 10)


def valid_day(text: Column) -> Column:
    """The DATE of text written exactly YYYY-MM-DD that is a real calendar date, else null."""
    return F.when(text.rlike(_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def hour_key(sale_time: Column) -> Column:
    """'YYYY-MM-DDTHH' when the sale time starts with a real date and hour, else null."""
    prefix = F.substring(sale_time, 1, 13)
    hour = F.substring(sale_time, 12, 2).try_cast("int")
    ok = sale_time.rlike(_HOUR) & valid_day(F.substring(sale_time, 1, 10)).isNotNull() & (hour <= 23)
    return F.when(ok, prefix)


def has_zone_suffix(sale_time: Column) -> Column:
    """True when the time text ends with 'Z' or with '+HH:MM' / '-HH:MM'."""
    return sale_time.rlike(_ZONE)


def zoneless_instant_utc(sale_time: Column) -> Column:
    """TIMESTAMP of text written exactly 'YYYY-MM-DDTHH:MM:SS[.f{1,6}]' (no zone), read as UTC.

    Null for any other layout or an impossible date or time. Independent of the
    session time zone.
    """
    instant = F.concat(sale_time, F.lit("Z")).try_cast("timestamp")
    return F.when(sale_time.rlike(_LOCAL_TIME), instant)


def utc_date_of(instant: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def event_time_text(sold_at: Column) -> Column:
    """Zoneless ISO text of a TIMESTAMP_NTZ: 'YYYY-MM-DDTHH:MM:SS', then '.ffffff' only when
    the microseconds are not zero; null for null."""
    base = F.date_format(sold_at, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(sold_at, "SSSSSS")
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))
