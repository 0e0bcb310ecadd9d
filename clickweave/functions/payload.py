"""Decoding of raw message payloads.

A payload is UTF-8 JSON bytes.  Invalid bytes become U+FFFD; a payload that is
null, empty, malformed or not a JSON object decodes to null fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four fields of an activity event, all read as text.
EVENT_FIELDS = ("event_time", "user_id", "page_url", "event_type")
WIRE_SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value) -> Column:
    """Binary payload as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))
