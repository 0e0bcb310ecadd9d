"""Time expressions that do not depend on the session time zone.

Buckets are computed on epoch microseconds, so an hour, a day or a week is
always a UTC period regardless of the session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
DAY_MICROS = 86_400 * MICROS

# ISO-8601 event time: date, 'T', time with an optional fraction of up to six
# digits, and an optional zone 'Z' or +hh:mm / -hh:mm.
# (``\z`` anchors at the very end; ``$`` would also accept a trailing line break.)
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_utc_timestamp(text) -> Column:
    """Read ISO-8601 text as a UTC instant; anything else gives null.

    Text without a zone is taken as UTC by appending 'Z' before the cast, so the
    result never depends on the session time zone.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_EVENT_TIME), zoned.try_cast("timestamp"))


def floor_time(ts, seconds: int) -> Column:
    """Start of the epoch-aligned period of ``seconds`` that contains ``ts``."""
    step = seconds * MICROS
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step).cast("long")))


def _epoch_day(ts) -> Column:
    """Days since 1970-01-01 UTC, in whole numbers: doubles would round far-off times to the next day."""
    micros = F.unix_micros(_col(ts))
    return F.call_function("div", micros - F.pmod(micros, F.lit(DAY_MICROS).cast("long")), F.lit(DAY_MICROS).cast("long")).cast("int")


def utc_date_text(ts) -> Column:
    """'yyyy-MM-dd' of the UTC day of ``ts``; null for a null time."""
    return F.date_from_unix_date(_epoch_day(ts)).cast("string")


def week_start(ts) -> Column:
    """Monday 00:00 UTC of the week holding ``ts`` as a date (1970-01-05 was a Monday)."""
    days = _epoch_day(ts)
    return F.date_from_unix_date(days - F.pmod(days - F.lit(4), F.lit(7)))


def micros_between(start, end) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero.

    Subtracting second-truncated epochs would give 2 for 00:00:00.9 to
    00:00:02.1; working on microseconds gives the right 1.
    """
    return F.call_function("div", micros_between(start, end), F.lit(MICROS).cast("long"))


def timestamp_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC with the fraction of a second, trailing zeros trimmed.

    This is Spark's timestamp-to-string cast under a UTC session.
    """
    return _col(ts).cast("string")
