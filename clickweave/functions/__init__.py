"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from clickweave.functions.payload import decode_utf8
from clickweave.functions.times import (
    floor_time,
    iso_utc_timestamp,
    micros_between,
    seconds_between,
    timestamp_text,
    utc_date_text,
    week_start,
)

__all__ = [
    "decode_utf8",
    "floor_time", "iso_utc_timestamp", "micros_between", "seconds_between",
    "timestamp_text", "utc_date_text", "week_start",
]
