"""Payload text: the topic carries bytes, the engine works on UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_payload(value: Column) -> Column:
    """Decode a binary payload as UTF-8, never failing.

    Invalid byte sequences become U+FFFD, one per maximal invalid subpart (the
    Unicode replacement best practice); valid text is kept byte for byte. Null stays
    null and an empty payload gives the empty string.
    """
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the binary payload is valid UTF-8 (null for a null payload)."""
    return F.is_valid_utf8(value.cast("string"))
