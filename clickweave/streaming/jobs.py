"""The five live outputs of the activity stream.

``define_events`` decodes the message stream once; each output applies its own
filter before its watermark, so only its own rows move its watermark, and keeps
its own checkpoint so it can be restarted on its own.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from clickweave.config import (
    PAGE_VIEW,
    PAGE_VIEW_WINDOW_SECONDS,
    SESSION_END,
    SESSION_START,
    SESSION_TIMEOUT_SECONDS,
    WATERMARK_DELAY_SECONDS,
)
from clickweave.config import ensure_utc
from clickweave.operators import windows
from clickweave.operators.parsing import enrich_events, parse_events
from clickweave.operators.sketches import VISITORS_RSD
from clickweave.streaming.session_state import pair_markers
from clickweave.streaming.sinks import UpsertTable, rocksdb_state, start_append_table, start_feed, start_lake, start_upsert


def _delay(seconds: int) -> str:
    return f"{seconds} seconds"


def single_watermark(spark) -> None:
    """Judge late rows against the watermark after the previous micro-batch.

    By default Spark (3.4 and later) filters late rows of a stateful operator
    with the watermark from one batch earlier still, to support chains of
    stateful operators.  Every output here has a single stateful operator, and
    its rule is: a row of batch k is late when its window ends (or, for session
    markers, its time is) at or before the watermark after batch k-1.  Spark's
    single-watermark mode applies exactly that.
    """
    spark.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")


def define_events(messages: DataFrame) -> DataFrame:
    """Parsed events of a message stream (no watermark; outputs add their own)."""
    return parse_events(messages)


def page_view_stream(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                     window_seconds: int = PAGE_VIEW_WINDOW_SECONDS) -> DataFrame:
    single_watermark(events.sparkSession)
    views = events.where(F.col("event_type") == PAGE_VIEW).withWatermark("event_time", _delay(delay_seconds))
    return windows.page_view_counts(views, window_seconds)


def active_user_stream(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                       closed_until: str | None = None) -> DataFrame:
    single_watermark(events.sparkSession)
    return windows.active_users(events.withWatermark("event_time", _delay(delay_seconds)), closed_until=closed_until)


def visitor_stream(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Approximate distinct visitors per page and hour."""
    single_watermark(events.sparkSession)
    views = events.where((F.col("event_type") == PAGE_VIEW) & F.col("user_id").isNotNull())
    hours = views.withWatermark("event_time", _delay(delay_seconds)).groupBy(F.window("event_time", "1 hour"), "page_url")
    return hours.agg(F.approx_count_distinct("user_id", VISITORS_RSD).alias("visitors")).select(
        F.col("window.start").alias("hour_start"), "page_url", "visitors")


def event_type_stream(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Events per minute and type."""
    single_watermark(events.sparkSession)
    minutes = events.withWatermark("event_time", _delay(delay_seconds)).groupBy(F.window("event_time", "1 minute"), "event_type")
    return minutes.agg(F.count(F.lit(1)).alias("event_count")).select(
        F.col("window.start").alias("window_start"), "event_type", "event_count")


def session_stream(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                   timeout_seconds: int = SESSION_TIMEOUT_SECONDS, in_time: bool = False) -> DataFrame:
    """Sessions emitted once final: completed or timed out, each exactly once.

    ``in_time`` says that ``events`` holds no late markers any more.  Start it inside ``sinks.rocksdb_state``.
    """
    single_watermark(events.sparkSession)
    markers = (events.where(F.col("event_type").isin(SESSION_START, SESSION_END) & F.col("user_id").isNotNull()
                            & F.col("event_time").isNotNull())
               .select("user_id", "event_time", F.unix_micros("event_time").alias("at"),
                       (F.col("event_type") == SESSION_END).cast("int").alias("is_end"))
               .withWatermark("event_time", _delay(delay_seconds)))
    if not in_time:
        # This drops markers at or before the watermark; a window alone would still take them while it is open.
        markers = markers.dropDuplicates(["user_id", "event_time", "is_end"])
    return pair_markers(markers, timeout_seconds)


def page_view_table(path: str, base: DataFrame | None = None) -> UpsertTable:
    return UpsertTable(path, ["window_start", "page_url"], ["window_start", "window_end", "page_url", "view_count"],
                       required=["window_start", "window_end", "page_url"], base=base)


def active_user_table(path: str, base: DataFrame | None = None) -> UpsertTable:
    return UpsertTable(path, ["window_start"], ["window_start", "window_end", "active_user_count"], base=base)


def user_session_table(path: str, base: DataFrame | None = None) -> UpsertTable:
    return UpsertTable(path, ["user_id"], ["user_id", "session_start_time", "session_end_time",
                                           "session_duration_seconds"],
                       order_col="session_start_time", base=base)


@dataclass
class OutputPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def start_all(messages: DataFrame, root: str, processing_time=None, page_view_base: DataFrame | None = None,
              session_base: DataFrame | None = None, feed_servers: str | None = None, trigger: dict | None = None,
              feed_topic: str = "enriched_activity"):
    """Start the lake, feed, page-view, active-user and session outputs from one message stream.

    Returns the queries and the three upsert tables; wait with
    ``spark.streams.awaitAnyTermination()`` to end when any output ends.
    """
    ensure_utc(messages.sparkSession)
    p = OutputPaths(root)
    events = define_events(messages)
    no_users = messages.sparkSession.createDataFrame([], "window_start timestamp, window_end timestamp, active_user_count long")
    pv, au, us = page_view_table(p.page_views, page_view_base), active_user_table(p.active_users, no_users), \
        user_session_table(p.user_sessions, session_base)
    with rocksdb_state(messages.sparkSession):
        queries = [
            start_lake(events, p.lake, p.ck_lake, trigger),
            start_feed(enrich_events(events, processing_time), p.ck_feed, p.feed, feed_servers, feed_topic, trigger),
            start_upsert(page_view_stream(events), pv, p.ck_page_views, trigger=trigger),
            start_upsert(active_user_stream(events), au, p.ck_active_users, trigger=trigger),
            start_upsert(session_stream(events), us, p.ck_sessions, output_mode="append", trigger=trigger),
        ]
    return queries, {"page_views": pv, "active_users": au, "user_sessions": us}


def start_session_history(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append every emitted session to a history table."""
    with rocksdb_state(messages.sparkSession):
        return start_append_table(session_stream(define_events(messages)), path, checkpoint, trigger)


class LateRowCounter(StreamingQueryListener):
    """Counts the rows that stateful operators drop as too late, over all micro-batches.

    Register it with ``spark.streams.addListener`` before the outputs start.  ``dropped``
    has the count for each run id, and ``ended`` the runs whose count is complete.
    """

    def __init__(self):
        self.dropped, self.ended = Counter(), set()

    def onQueryStarted(self, event):
        pass

    def onQueryIdle(self, event):
        pass

    def onQueryProgress(self, event):
        self.dropped[str(event.progress.runId)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryTerminated(self, event):
        self.ended.add(str(event.runId))
