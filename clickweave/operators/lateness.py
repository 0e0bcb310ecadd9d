"""How a micro-batch stream treats late rows, evaluated over stored messages.

A streaming job sees messages in micro-batches.  After batch k its watermark is
``W_k`` = latest event time among the rows that feed it, minus the delay.  A
stateful output drops a row of batch k when the row's window ends at or before
``W_(k-1)`` (sessions: when the row's own time is at or before it).  Stateless
outputs drop nothing.

Given the batch each stored message was (or would be) delivered in, these
functions compute the watermark sequence and each row's fate with ordinary
aggregations and joins, which answers what-if questions (other delays, other
outputs) over the full history without replaying a stream.  The per-batch
watermark table has one row per micro-batch, so its size follows the time span,
not the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import BAG_PAGE, ITEM_PAGES, PAGE_VIEW, PAID_PAGE, SESSION_END, SESSION_START, WATERMARK_DELAY_SECONDS
from clickweave.functions.times import MICROS, floor_time

BATCH = "batch_start"


def assign_batches(events: DataFrame, batch_seconds: int = 60, time_col: str = "broker_time") -> DataFrame:
    """Tag each row with the start of its broker-time micro-batch."""
    return events.withColumn(BATCH, floor_time(time_col, batch_seconds))


def output_filter(output: str):
    """Condition selecting the rows that feed (and move the watermark of) one streaming output."""
    if output == "page_views":
        return F.col("event_type") == PAGE_VIEW
    if output == "sessions":
        return F.col("event_type").isin(SESSION_START, SESSION_END) & F.col("user_id").isNotNull()
    if output == "bags":
        page = F.col("page_url")
        return (F.col("event_type") == PAGE_VIEW) & F.col("user_id").isNotNull() & (
            page.isin(BAG_PAGE, PAID_PAGE) | page.startswith(ITEM_PAGES))
    if output in ("active_users", "all"):
        return F.lit(True)
    raise ValueError(f"unknown output {output!r}")


def output_rows(events: DataFrame, output: str) -> DataFrame:
    """Rows that feed one streaming output."""
    return events.where(output_filter(output))


def previous_watermarks(events: DataFrame, rows: DataFrame | None, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                        lag: int = 1, output: str | None = None) -> DataFrame:
    """Per micro-batch: (batch_start, prev_watermark), the watermark ``lag`` batches back.

    ``lag=1`` judges batch k against the watermark after batch k-1.  Spark's
    stateful aggregates filter late rows with the watermark that was current when
    the previous batch started, which is ``lag=2``.  ``events`` holds every row of
    the replay, so batches without rows of this output still count; the list of
    batches and the output's latest time per batch come from one aggregation.
    """
    feeds = output_filter(output) if output else F.lit(True)
    per_batch = events.groupBy(BATCH).agg(F.max(F.when(feeds, F.col("event_time"))).alias("_max"))
    before = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -lag)
    prev = F.max("_max").over(before)
    return per_batch.select(
        BATCH, F.timestamp_micros(F.unix_micros(prev) - F.lit(delay_seconds * MICROS)).alias("prev_watermark"))


def watermarks_by_batch(events: DataFrame, output: str, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Watermark after every batch (all batches of the replay): (batch_start, watermark)."""
    per_batch = events.groupBy(BATCH).agg(F.max(F.when(output_filter(output), F.col("event_time"))).alias("_max"))
    upto = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wm = per_batch.select(
        BATCH, F.timestamp_micros(F.unix_micros(F.max("_max").over(upto)) - F.lit(delay_seconds * MICROS))
        .alias("watermark"))
    return wm


def with_prev_watermark(events: DataFrame, output: str, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                        lag: int = 1) -> DataFrame:
    rows = output_rows(events, output)
    return rows.join(previous_watermarks(events, None, delay_seconds, lag, output), BATCH, "left")


def late(bound: Column) -> Column:
    """True when ``bound`` (a window end, or a row time) is at or before the previous watermark."""
    return F.coalesce(bound <= F.col("prev_watermark"), F.lit(False))


def window_end(seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(floor_time("event_time", seconds)) + F.lit(seconds * MICROS))


def kept_tumbling(events: DataFrame, output: str, window_seconds: int,
                  delay_seconds: int = WATERMARK_DELAY_SECONDS, lag: int = 1) -> DataFrame:
    """Rows of ``output`` that a tumbling-window aggregate keeps (null times never kept)."""
    rows = with_prev_watermark(events, output, delay_seconds, lag)
    return rows.where(F.col("event_time").isNotNull() & ~late(window_end(window_seconds)))


def sliding_memberships(events: DataFrame, window_seconds: int = 300, slide_seconds: int = 60,
                        delay_seconds: int = WATERMARK_DELAY_SECONDS, output: str = "active_users",
                        lag: int = 1) -> DataFrame:
    """(row, window) memberships of a sliding-window aggregate with a ``dropped`` flag."""
    rows = with_prev_watermark(events, output, delay_seconds, lag).where(F.col("event_time").isNotNull())
    n = window_seconds // slide_seconds
    last_start = F.unix_micros(floor_time("event_time", slide_seconds))
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                         lambda i: F.timestamp_micros(last_start - i.cast("long") * F.lit(slide_seconds * MICROS)))
    exploded = rows.withColumn("window_start", F.explode(starts))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_seconds * MICROS))
    return exploded.withColumn("window_end", end).withColumn("dropped", late(F.col("window_end")))


def kept_markers(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Session markers the stateful session job keeps: time not null and after the previous watermark."""
    rows = with_prev_watermark(events, "sessions", delay_seconds)
    return rows.where(F.col("event_time").isNotNull() & ~late(F.col("event_time")))


def delay_sweep(events: DataFrame, output: str, window_seconds: int, delays_minutes) -> DataFrame:
    """Rows of ``output`` with a time, and how many each watermark delay drops.

    The per-batch maxima are computed once; each delay only adds a row per batch.
    """
    rows = output_rows(events, output).where(F.col("event_time").isNotNull())
    per_batch = events.groupBy(BATCH).agg(F.max(F.when(output_filter(output), F.col("event_time"))).alias("_max"))
    per_delay = per_batch.select(BATCH, "_max", F.explode(F.array(*[F.lit(d) for d in delays_minutes]))
                                 .alias("delay_minutes"))
    before = Window.partitionBy("delay_minutes").orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    wm = per_delay.select(BATCH, "delay_minutes", F.timestamp_micros(
        F.unix_micros(F.max("_max").over(before)) - F.col("delay_minutes").cast("long") * F.lit(60 * MICROS))
        .alias("prev_watermark"))
    judged = rows.select(BATCH, "event_time").join(wm, BATCH)
    res = judged.groupBy("delay_minutes").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count(F.when(late(window_end(window_seconds)), 1)).alias("dropped"))
    return res.select(F.col("delay_minutes").cast("int"), "page_views", "dropped",
                      (F.col("dropped") / F.col("page_views")).cast("double").alias("dropped_share"))
