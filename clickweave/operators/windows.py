"""Event-time window aggregates.

Windows are half-open ``[start, start + size)`` and aligned to the epoch.  All
aggregates are plain ``groupBy`` on a window column, so Spark combines map-side
before the shuffle; a sliding window expands each row into ``size / slide``
windows before the partial aggregate.  The same functions run on a watermarked
streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import (
    ACTIVE_USER_SLIDE_SECONDS,
    ACTIVE_USER_WINDOW_SECONDS,
    PAGE_VIEW,
    PAGE_VIEW_WINDOW_SECONDS,
)
from clickweave.functions.times import MICROS, floor_time

# Relative standard deviation of the HyperLogLog++ sketch behind approximate
# active users: 2% keeps every window within the serving table's error budget.
ACTIVE_USERS_RSD = 0.02


def _dur(seconds: int) -> str:
    return f"{seconds} seconds"


def page_view_counts(events: DataFrame, window_seconds: int = PAGE_VIEW_WINDOW_SECONDS) -> DataFrame:
    """Page views per URL per tumbling window: window_start, window_end, page_url, view_count."""
    views = events.where((F.col("event_type") == PAGE_VIEW) & F.col("event_time").isNotNull())
    counts = views.groupBy(F.window("event_time", _dur(window_seconds)).alias("w"), "page_url").agg(
        F.count(F.lit(1)).alias("view_count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "page_url", "view_count")


def active_users(events: DataFrame, exact: bool = False, window_seconds: int = ACTIVE_USER_WINDOW_SECONDS,
                 slide_seconds: int = ACTIVE_USER_SLIDE_SECONDS, rsd: float = ACTIVE_USERS_RSD,
                 closed_until: str | None = None) -> DataFrame:
    """Distinct non-null users per sliding window, over every event type.

    ``exact=False`` keeps a fixed-size HyperLogLog++ sketch per window, which is
    what a stream can hold; ``exact=True`` counts distinct users (batch only).
    ``closed_until`` names a column with a time: the row doesn't count in windows that end by then.
    """
    steps = window_seconds // slide_seconds
    if exact and not closed_until and steps * slide_seconds == window_seconds and steps <= 32:
        return _exact_active_users(events, steps, slide_seconds)
    rows = events.where(F.col("event_time").isNotNull())
    win = F.window("event_time", _dur(window_seconds), _dur(slide_seconds)).alias("w")
    if closed_until:
        rows = rows.withColumn("w", win).where(F.col(closed_until).isNull() | (F.col("w.end") > F.col(closed_until)))
        win = F.col("w")
    measure = (F.count_distinct("user_id") if exact else F.approx_count_distinct("user_id", rsd))
    agg = rows.groupBy(win).agg(measure.alias("active_user_count"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.col("active_user_count").cast("long"))


def _exact_active_users(events: DataFrame, steps: int, slide_seconds: int) -> DataFrame:
    """Distinct users in windows of ``steps`` slides, from one row for each user and block of windows.

    The slides in which a user is active are the bits of one number for each block, so users are told apart before
    rows are copied into windows.  The last windows of a block reach into the next one: its first slides count in both.
    """
    block = 65 - steps
    slide = F.lit(slide_seconds * MICROS)
    active = events.where(F.col("event_time").isNotNull()).select(
        "user_id", F.call_function("div", F.unix_micros(floor_time("event_time", slide_seconds)), slide).alias("slide"))
    place = F.pmod("slide", F.lit(block))
    places = F.when(place < steps - 1, F.array(place, place + block)).otherwise(F.array(place))
    seen = (active.select("user_id", "slide", F.explode(places).alias("place"))
            .groupBy("user_id", (F.col("slide") - F.col("place")).alias("first"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(place))")).alias("seen")))
    windows = F.expr(f"filter(sequence(0, {block - 1}), i -> (seen & shiftleft({2 ** steps - 1}L, i)) != 0)")
    counts = (seen.select("user_id", "first", F.explode(windows).alias("i"))
              .groupBy((F.col("first") + F.col("i")).alias("slide")).agg(F.count("user_id").alias("active_user_count")))
    return counts.select(F.timestamp_micros(F.col("slide") * slide).alias("window_start"),
                         F.timestamp_micros((F.col("slide") + steps) * slide).alias("window_end"), "active_user_count")


def event_type_counts(events: DataFrame, window_seconds: int = 3600, start_name: str = "hour_start") -> DataFrame:
    """Rows per window and event type (unknown and null types kept as their own groups)."""
    rows = events.where(F.col("event_time").isNotNull())
    return rows.groupBy(floor_time("event_time", window_seconds).alias(start_name), "event_type").agg(
        F.count(F.lit(1)).alias("event_count"))


def busiest_minutes(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` one-minute windows with most events; ties go to the earlier window.

    Counting is a partial aggregate; the ranking runs over one row per minute.
    """
    per_minute = events.where(F.col("event_time").isNotNull()).groupBy(
        floor_time("event_time", 60).alias("minute_start")).agg(F.count(F.lit(1)).alias("events"))
    top = per_minute.orderBy(F.col("events").desc(), F.col("minute_start")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("events").desc(), "minute_start")))
    return ranked.select(F.col("rank").cast("int"), "minute_start", "events")


def page_views_hourly(events: DataFrame) -> DataFrame:
    """Page views per UTC hour and page (null page kept as its own group)."""
    views = events.where((F.col("event_type") == PAGE_VIEW) & F.col("event_time").isNotNull())
    return views.groupBy(floor_time("event_time", 3600).alias("hour_start"), "page_url").agg(
        F.count(F.lit(1)).alias("view_count"))
