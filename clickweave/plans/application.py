"""The whole application over a stored topic: five outputs that are stopped partway and resumed."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.config import SESSION_END, ensure_utc, work_dir
from clickweave.operators.parsing import enrich_events, read_enriched
from clickweave.plans.lake_jobs import await_all
from clickweave.plans.queries import in_open_windows, session_markers_in_time
from clickweave.sources.tables import read_lake, read_messages, read_table
from clickweave.streaming import jobs
from clickweave.streaming.replay import TopicReplay
from clickweave.streaming.sinks import UpsertTable, rocksdb_state, start_feed, start_lake, start_upsert


@dataclass
class Application:
    """The five outputs over the topic's deliveries, each with a checkpoint of its own under ``root``."""

    topic: TopicReplay
    root: str
    page_views: UpsertTable
    active_users: UpsertTable
    sessions: UpsertTable

    def __post_init__(self):
        self.of_users, self.of_sessions = self.topic.for_output("active_users"), self.topic.for_output("sessions")

    def start(self, trigger: dict) -> list[StreamingQuery]:
        """Starts or resumes all outputs."""
        events = self.topic.delivered()
        columns = ("event_time", "user_id", "page_url", "event_type", "event_date")
        return [
            start_lake(events.select(*columns), f"{self.root}/lake", f"{self.root}/ck_lake", trigger),
            start_feed(enrich_events(events), f"{self.root}/ck_feed", f"{self.root}/feed", trigger=trigger),
            start_upsert(jobs.page_view_stream(in_open_windows(self.topic.stream(), 60)), self.page_views,
                         f"{self.root}/ck_page_views", trigger=trigger),
            start_upsert(jobs.active_user_stream(self.of_users.stream(), closed_until="prev_watermark"), self.active_users,
                         f"{self.root}/ck_active_users", trigger=trigger),
            self.start_sessions(trigger)]

    def start_sessions(self, trigger: dict) -> StreamingQuery:
        with rocksdb_state(self.topic.spark):
            return start_upsert(session_markers_in_time(self.of_sessions.stream()), self.sessions, f"{self.root}/ck_sessions",
                                "append", trigger)

    def run_until_stopped(self, waiting: DataFrame) -> None:
        """Lets every output commit the input there is, delivers ``waiting``, and stops all outputs before they read it."""
        # An output starts its next micro-batch after an hour, so the stop falls between two of them.
        queries = self.start({"processingTime": "1 hour"})
        try:
            while not all(q.lastProgress and q.lastProgress.numInputRows for q in queries):
                failed = next((q.exception() for q in queries if q.exception()), None)
                if failed:
                    raise failed
                time.sleep(0.2)
            self.topic.deliver(waiting)
        finally:
            for query in queries:
                query.stop()

    def totals(self) -> DataFrame:
        """Rows that each output has stored, and the sum that its kind of row allows."""
        spark = self.topic.spark
        timed, none = F.count("event_time"), F.lit(None).cast("long")
        stored = {"lake": (read_lake(spark, f"{self.root}/lake"), timed),
                  "enriched_feed": (read_enriched(spark.read.text(f"{self.root}/feed")), timed),
                  "page_views": (self.page_views.read(spark), F.coalesce(F.sum("view_count"), F.lit(0))),
                  "active_users": (self.active_users.read(spark), F.max(none)),
                  "sessions": (self.sessions.read(spark), F.coalesce(F.sum("session_duration_seconds"), F.lit(0)))}
        rows = [df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("total")).select(F.lit(name).alias("output"), "row_count", "total")
                for name, (df, total) in stored.items()]
        result = rows[0]
        for row in rows[1:]:
            result = result.unionByName(row)
        return result


def restart_all_outputs(spark: SparkSession, data_dir: str, stop_at: float | None = 0.5) -> DataFrame:
    """Runs all five outputs over the topic, stops them partway and resumes them from their checkpoints; reports what each holds.

    ``stop_at`` is the share of the topic's time span that is read before the stop; None runs without one.
    """
    root = work_dir(ensure_utc(spark), "application")
    topic = TopicReplay(read_messages(spark, data_dir), f"{root}/replay", "page_views", for_all=True)
    users = spark.createDataFrame([], "window_start timestamp, window_end timestamp, active_user_count long")
    app = Application(topic, root, jobs.page_view_table(f"{root}/page_views", read_table(spark, data_dir, "page_view_counts")),
                      jobs.active_user_table(f"{root}/active_users", users),
                      jobs.user_session_table(f"{root}/sessions", read_table(spark, data_dir, "user_sessions")))
    events = topic.topic.drop("broker_day")
    first, last = events.agg(F.min(F.unix_micros("batch_start")), F.max(F.unix_micros("batch_start"))).first()
    if stop_at is None or first is None:
        topic.deliver(events)
    else:
        early = F.unix_micros("batch_start") <= int(first + stop_at * (last - first))
        topic.deliver(events.where(early))
        app.run_until_stopped(events.where(~early))
    await_all(spark, app.start({"availableNow": True}))
    # The end of the input completes the sessions that are still open; the other outputs need no such event.
    topic.deliver(topic.closing({"event_type": SESSION_END}))
    await_all(spark, [app.start_sessions({"availableNow": True})])
    return app.totals()
