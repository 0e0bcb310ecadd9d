"""Batch jobs over a folder of tables, one function per report or job.

Each function takes a session and the folder that holds the tables
(``activity_messages``, ``lake_events``, ``user_sessions``,
``page_view_counts``, ``view_count_batches``) and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import BAG_PAGE, PAGE_VIEW, SESSION_END, SESSION_TIMEOUT_SECONDS, ensure_checkpoint_dir, ensure_utc
from clickweave.operators import lake as lake_ops
from clickweave.operators import messages as msg_ops
from clickweave.functions.times import floor_time
from clickweave.operators import lateness, models, pages, reports, serving, sessions, sketches, windows
from clickweave.plans import serving_jobs
from clickweave.plans.table_jobs import OVERLAP_END, OVERLAP_FIRST
from clickweave.operators.parsing import (
    enrich_events,
    quarantine_counts,
    parse_events,
    read_enriched,
    split_messages,
    with_event_columns,
)
from clickweave.streaming import jobs as live
from clickweave.streaming.abandoned_bags import abandoned_bag_stream
from clickweave.streaming.replay import TopicReplay
from clickweave.streaming.session_state import SESSION_SCHEMA
from clickweave.streaming.sinks import StoppedOnce, UpsertTable, rocksdb_state, start_append_table, start_upsert
from clickweave.sources.tables import read_lake, read_lake_range, read_messages, read_table, table_path

log = logging.getLogger("clickweave.plans")

# Processing time stamped on the enriched feed when a fixed clock is wanted.
FIXED_PROCESSING_TIME = "2024-03-11 00:00:00"


def events(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed events of the data folder's messages, optionally with message columns kept."""
    ensure_utc(spark)
    return parse_events(read_messages(spark, data_dir), keep=keep)


def lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event lake table of the data folder."""
    ensure_utc(spark)
    return read_lake(spark, table_path(data_dir, "lake_events"))


def _lake_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the lake and of the messages together."""
    columns = ("event_time", "user_id", "page_url", "event_type")
    return lake(spark, data_dir).select(*columns).unionByName(events(spark, data_dir).select(*columns))


# --- decoding -----------------------------------------------------------------

def parsed_events(spark, data_dir):
    """Every message as one typed event row."""
    return events(spark, data_dir)


def quarantine_bad_messages(spark, data_dir):
    """Quarantine unusable messages into a side table (accepted ones become parsed events);
    returns the quarantined rows read back from the side table."""
    root = serving_jobs.scratch(spark, "quarantine")
    for reason, messages in serving_jobs.quarantine_job(spark, data_dir, f"{root}/accepted", f"{root}/quarantine").collect():
        log.info("quarantined %s messages: %s", messages, reason)
    return spark.read.parquet(f"{root}/quarantine")


def quarantined_messages(spark, data_dir):
    """Messages unusable as events, each with the first reason."""
    _, bad = split_messages(read_messages(ensure_utc(spark), data_dir))
    return bad


def enriched_events(spark, data_dir, processing_time: str = FIXED_PROCESSING_TIME):
    """Every event as enriched JSON text, stamped with a fixed processing time."""
    return enrich_events(events(spark, data_dir), processing_time)


def enriched_feed_roundtrip(spark, data_dir, processing_time: str = FIXED_PROCESSING_TIME):
    """Enriched texts read back into typed events."""
    return read_enriched(enriched_events(spark, data_dir, processing_time))


# --- windows -----------------------------------------------------------------

def page_views_per_minute(spark, data_dir):
    """Page views per URL in 1-minute event-time windows over all messages."""
    return windows.page_view_counts(events(spark, data_dir))


def active_users_exact(spark, data_dir):
    """Exact distinct users in 5-minute windows sliding by 1 minute, all event types."""
    return windows.active_users(events(spark, data_dir), exact=True)


def active_users_approx(spark, data_dir):
    """HyperLogLog estimate of distinct users in 5-minute windows sliding by 1 minute."""
    return windows.active_users(events(spark, data_dir), exact=False)


def event_type_counts_hourly(spark, data_dir):
    """Events per UTC hour and event type, unknown and missing types kept."""
    return windows.event_type_counts(events(spark, data_dir), 3600, "hour_start")


def busiest_minutes(spark, data_dir):
    """The twenty event-time minutes with most events, ties to the earlier minute."""
    return windows.busiest_minutes(events(spark, data_dir), 20)


def page_views_hourly(spark, data_dir):
    """Lake page views per UTC hour and page."""
    return windows.page_views_hourly(lake(spark, data_dir))


# --- daily reports -------------------------------------------------------------

def daily_active_users(spark, data_dir):
    """Exact distinct users per event date over the lake."""
    return reports.daily_active_users(lake(spark, data_dir))


def top_pages_daily(spark, data_dir):
    """The ten most viewed pages of each event date."""
    return reports.top_pages_daily(events(spark, data_dir), 10)


def unique_visitors_per_page_daily(spark, data_dir):
    """Exact distinct visitors and views per event date and page."""
    return reports.unique_visitors_per_page(events(spark, data_dir))


def user_daily_summary(spark, data_dir):
    """Per user and date: events, counts per known type, first and last event time."""
    return reports.user_daily_summary(events(spark, data_dir))


def hot_user_share(spark, data_dir):
    """Per date, the most active user and its share of all events."""
    return reports.hot_user_share(events(spark, data_dir))


def unknown_event_types(spark, data_dir):
    """Event type values outside the known four, with events, users and first time."""
    return reports.unknown_event_types(with_event_columns(read_messages(ensure_utc(spark), data_dir)))


def late_arrival_profile(spark, data_dir):
    """Messages per broker hour and lateness bucket."""
    return reports.late_arrival_profile(events(spark, data_dir, keep=("broker_time",)))


def user_activity_span(spark, data_dir):
    """Per user over lake and stream: first and last seen, active days, events, in lake."""
    return reports.user_activity_span(lake(spark, data_dir), events(spark, data_dir))


def returning_users_weekly(spark, data_dir):
    """Users of each first-seen week that are active in each later week."""
    return reports.returning_users_weekly(lake(spark, data_dir), events(spark, data_dir))


def page_transitions(spark, data_dir):
    """Counts of consecutive page views of a user at most 30 minutes apart."""
    return reports.page_transitions(events(spark, data_dir), 1800)


def next_page_model(spark, data_dir):
    """Per page, the three most likely next pages with their probability."""
    return reports.next_page_model(page_transitions(spark, data_dir), 3)


def checkout_funnel_daily(spark, data_dir):
    """Users per date reaching item page, bag, payment and confirmation in order."""
    return reports.checkout_funnel_daily(events(spark, data_dir))


def purchase_attribution(spark, data_dir):
    """Item pages that users viewed on the way to a purchase, with their share of the credit."""
    return pages.purchase_attribution(_lake_and_stream(spark, data_dir))


def page_url_catalogue(spark, data_dir):
    """Every page address seen, with the page that it means."""
    return pages.page_url_catalogue(_lake_and_stream(spark, data_dir))


# --- sessions ------------------------------------------------------------------

def session_pairs(spark, data_dir):
    """Every start paired with a directly following end, of any length."""
    return sessions.sessionize(events(spark, data_dir), timeout_seconds=None)


def sessions_with_timeout(spark, data_dir):
    """Completed and timed-out sessions under the 15-minute timeout."""
    return sessions.sessionize(events(spark, data_dir), SESSION_TIMEOUT_SECONDS)


def sessions_day_timeout(spark, data_dir):
    """Completed and timed-out sessions under a 24-hour timeout."""
    return sessions.sessionize(events(spark, data_dir), 86_400)


def latest_session_per_user(spark, data_dir):
    """Each user's session with the latest start."""
    return sessions.latest_sessions(sessions_with_timeout(spark, data_dir))


def open_session_state(spark, data_dir):
    """Sessions still open at the end of the input, with their deadline."""
    return sessions.open_sessions(events(spark, data_dir), SESSION_TIMEOUT_SECONDS)


def session_timeout_sweep(spark, data_dir):
    """Session counts for timeouts of 5, 15, 30, 60 and 1440 minutes."""
    return sessions.session_timeout_sweep(events(spark, data_dir))


def lake_sessions_history(spark, data_dir):
    """Sessions of the lake period under the 15-minute rules."""
    return sessions.sessionize(lake(spark, data_dir), SESSION_TIMEOUT_SECONDS)


def merge_sessions_into_serving(spark, data_dir):
    """The latest-session table after merging all sessions, as written in one commit."""
    return serving_jobs.merge_sessions_job(spark, data_dir, serving_jobs.scratch(spark, "user_sessions"))


def sessions_per_user_daily(spark, data_dir):
    """Sessions per user and start date, completed and timed out."""
    return reports.sessions_per_user_daily(sessions_with_timeout(spark, data_dir))


def session_completion_daily(spark, data_dir):
    """Sessions, completed sessions and completion rate per start date."""
    return reports.session_completion_daily(sessions_with_timeout(spark, data_dir))


def session_duration_stats_daily(spark, data_dir):
    """Count, mean, minimum, lower median and maximum of completed durations per day."""
    return reports.session_duration_stats_daily(sessions_with_timeout(spark, data_dir))


def pages_per_session(spark, data_dir):
    """Each session with the page views of its user while it lasted."""
    activity = sessions.user_activity(events(spark, data_dir))
    return reports.sessions_with_page_views(sessions.sessionize(activity, SESSION_TIMEOUT_SECONDS), activity)


def bounce_sessions_daily(spark, data_dir):
    """Sessions with at most one page view, and their share, per start date."""
    return reports.bounce_sessions_daily(pages_per_session(spark, data_dir))


# --- sketches --------------------------------------------------------------------

def unique_visitors_per_page_approx(spark, data_dir):
    """HyperLogLog estimate of distinct visitors per date and page."""
    return sketches.unique_visitors_per_page_approx(events(spark, data_dir))


def session_duration_percentiles_approx(spark, data_dir):
    """Approximate median, 90th and 99th percentile of completed durations per day."""
    return sketches.duration_percentiles_daily(sessions_with_timeout(spark, data_dir))


def top_pages_approx(spark, data_dir):
    """Pages above 1% of a day's views with their counts."""
    return sketches.top_pages_approx(events(spark, data_dir))


# --- messages --------------------------------------------------------------------

def message_field_profile(spark, data_dir):
    """Fields that producers send, by JSON type, with the first and last time each was seen."""
    return msg_ops.message_field_profile(with_event_columns(read_messages(ensure_utc(spark), data_dir)))


def dedup_messages(spark, data_dir):
    """One row per delivered message identity."""
    return msg_ops.dedup_messages(read_messages(ensure_utc(spark), data_dir))


def duplicate_messages_report(spark, data_dir):
    """Per broker date: delivered rows, messages, repeated rows and producer retries."""
    return msg_ops.duplicate_messages_report(read_messages(ensure_utc(spark), data_dir))


def partition_offset_gaps(spark, data_dir):
    """Per topic partition: offset range, messages, missing offsets and broker time range."""
    return msg_ops.partition_offset_gaps(read_messages(ensure_utc(spark), data_dir))


# --- lake and serving tables ---------------------------------------------------------

def lake_partition_counts(spark, data_dir):
    """Per lake date partition: rows, users and event time range."""
    return lake_ops.lake_partition_counts(lake(spark, data_dir))


def lake_daily_event_mix(spark, data_dir):
    """Lake rows and users per date and event type."""
    return lake_ops.lake_daily_event_mix(lake(spark, data_dir))


def lake_date_range_scan(spark, data_dir, first_date: str = "2024-02-20", last_date: str = "2024-02-26"):
    """Lake rows of an event-date range, reading only those partitions."""
    return read_lake_range(ensure_utc(spark), table_path(data_dir, "lake_events"), first_date, last_date)


def batch_row_counts(spark, data_dir):
    """Rows per update batch id, empty and redelivered batches flagged."""
    return serving.batch_row_counts(read_table(ensure_utc(spark), data_dir, "view_count_batches"))


def serving_table_preview(spark, data_dir, n: int = 10):
    """The first rows of the page-view serving table in key order."""
    table = read_table(ensure_utc(spark), data_dir, "page_view_counts")
    return serving.table_preview(table, ["window_start", "page_url"], n)


def serving_count_audit(spark, data_dir):
    """Windows where the page-view serving table disagrees with a lake recount."""
    table = read_table(ensure_utc(spark), data_dir, "page_view_counts")
    return serving.serving_count_audit(table, lake(spark, data_dir), OVERLAP_FIRST, OVERLAP_END)


def session_table_audit(spark, data_dir):
    """Rows of the latest-session table that break the session rules."""
    return serving.session_table_audit(read_table(ensure_utc(spark), data_dir, "user_sessions"))


# --- stream outputs over a replay of the stored topic ------------------------------------
#
# The ``stream_*`` jobs run the live outputs of ``clickweave.streaming`` over the topic, a broker
# day at a time.  The lateness reports further down need no stream: they evaluate the same
# watermark rule, with every broker minute as one micro-batch, for all rows at once.

def replay_events(spark, data_dir, materialize: bool = True):
    """Parsed events with their message position and broker-minute micro-batch.

    The stream evaluations read these rows several times (per-batch watermarks,
    then the rows themselves, for up to three outputs), so by default they are
    written once to the checkpoint folder and the payloads are decoded once.
    """
    ev = lateness.assign_batches(events(spark, data_dir, keep=("kafka_partition", "kafka_offset", "broker_time")), 60)
    if not materialize:
        return ev
    ensure_checkpoint_dir(spark)
    return ev.checkpoint(eager=True)


def _topic_replay(spark, data_dir, output: str) -> TopicReplay:
    """The data folder's topic, ready to be replayed through one live output."""
    return TopicReplay(read_messages(ensure_utc(spark), data_dir), serving_jobs.scratch(spark, "replay"), output)


def in_open_windows(stream: DataFrame, window_seconds: int) -> DataFrame:
    """Rows whose window was still open when they arrived (null times never are)."""
    return stream.where(F.col("event_time").isNotNull() & ~lateness.late(lateness.window_end(window_seconds)))


def upserted(replay: TopicReplay, define, keys: list[str], schema: str, required: list[str] | None = None,
             order_col: str | None = None, output_mode: str = "update", table_type: type[UpsertTable] = UpsertTable,
             **run_options) -> DataFrame:
    """The table that is left when every micro-batch of ``define(stream)`` is upserted by ``keys``, starting empty."""
    empty = replay.spark.createDataFrame([], schema)
    table = table_type(f"{replay.folder}/table", keys, empty.columns, order_col, required or keys, empty)
    replay.run(lambda stream: start_upsert(define(stream), table, f"{replay.folder}/checkpoint", output_mode),
               **run_options)
    return table.read(replay.spark)


def stream_page_view_counts(spark, data_dir, **options):
    """Page-view serving table after the stream upserted its per-minute counts."""
    counts = upserted(_topic_replay(spark, data_dir, "page_views"),
                      lambda stream: live.page_view_stream(in_open_windows(stream, 60)), serving.PAGE_VIEW_KEY,
                      "window_start timestamp, window_end timestamp, page_url string, view_count long", **options)
    table = read_table(spark, data_dir, "page_view_counts").select(*serving.PAGE_VIEW_COLUMNS)
    return serving.upsert(table, counts.withColumn("_o", F.lit(0)), serving.PAGE_VIEW_KEY,
                          ("window_end", "view_count"), ("_o",))


def resume_after_stop(spark, data_dir):
    """Page-view serving table of a stream that is stopped inside a micro-batch, after its rows were written
    and before Spark commits it, and restarted from its checkpoint."""
    return stream_page_view_counts(spark, data_dir, table_type=StoppedOnce, restarts=1)


def stream_active_users(spark, data_dir, **options):
    """Active-user table (starting empty) after the stream upserted its windows."""
    return upserted(_topic_replay(spark, data_dir, "active_users"),
                    lambda stream: live.active_user_stream(stream, closed_until="prev_watermark"), ["window_start"],
                    "window_start timestamp, window_end timestamp, active_user_count long", **options)


def stream_session_rows(spark, data_dir):
    """Every session the session stream emits, appended to a history table."""
    with rocksdb_state(spark):
        return emitted_rows(_topic_replay(spark, data_dir, "sessions"), session_markers_in_time, {"event_type": SESSION_END})


def session_markers_in_time(stream: DataFrame) -> DataFrame:
    """The session stream over the markers that arrived in time."""
    return live.session_stream(stream.where(~lateness.late(F.col("event_time"))), in_time=True)


def emitted_rows(replay: TopicReplay, define, closing_event: dict[str, str]) -> DataFrame:
    """Rows that ``define(stream)`` appends to a history table, each once it is final."""
    history = f"{replay.folder}/history"
    replay.run(lambda stream: start_append_table(define(stream), history, f"{replay.folder}/checkpoint"), closing_event)
    return replay.spark.read.schema(define(replay.stream()).schema).parquet(history)


def stream_abandoned_bags(spark, data_dir):
    """An alert for each bag that a user left for 30 minutes, appended once the watermark has passed them."""
    with rocksdb_state(spark):
        return emitted_rows(_topic_replay(spark, data_dir, "bags"),
                            lambda stream: abandoned_bag_stream(stream.where(~lateness.late(F.col("event_time"))), in_time=True),
                            {"event_type": PAGE_VIEW, "page_url": BAG_PAGE})


def stream_user_sessions(spark, data_dir, **options):
    """Latest-session table after the session stream upserted each user's latest session."""
    with rocksdb_state(spark):
        latest = upserted(_topic_replay(spark, data_dir, "sessions"), session_markers_in_time, ["user_id"], SESSION_SCHEMA,
                          order_col="session_start_time", output_mode="append", closing_event={"event_type": SESSION_END}, **options)
    return sessions.merge_latest_sessions(read_table(spark, data_dir, "user_sessions"), latest)


def stream_page_views_hourly(spark, data_dir):
    """Hourly page-view counts, each hour appended once when the watermark has passed it."""
    counts = emitted_rows(_topic_replay(spark, data_dir, "page_views"),
                          lambda stream: live.page_view_stream(in_open_windows(stream, 3600), window_seconds=3600),
                          {"event_type": PAGE_VIEW})
    return counts.select(F.col("window_start").alias("hour_start"), "page_url", "view_count")


def stream_unique_visitors_hourly(spark, data_dir):
    """Approximate distinct visitors per page and hour, upserted by the stream."""
    return upserted(_topic_replay(spark, data_dir, "page_views"),
                    lambda stream: live.visitor_stream(in_open_windows(stream, 3600)), ["hour_start", "page_url"],
                    "hour_start timestamp, page_url string, visitors long", required=["hour_start"])


def stream_event_type_counts(spark, data_dir):
    """Per-minute counts of each event type, upserted by the stream."""
    return upserted(_topic_replay(spark, data_dir, "all"),
                    lambda stream: live.event_type_stream(in_open_windows(stream, 60)), ["window_start", "event_type"],
                    "window_start timestamp, event_type string, event_count long", required=["window_start"])


def late_rows_by_output(spark, data_dir):
    """Rows each stateful output drops as too late in the replay (one per dropped window for active users)."""
    ev = replay_events(spark, data_dir).where(F.col("event_time").isNotNull())
    cols = ["kafka_partition", "kafka_offset", "event_time"]
    pv = lateness.with_prev_watermark(ev, "page_views").where(lateness.late(lateness.window_end(60)))
    au = lateness.sliding_memberships(ev, 300, 60).where(F.col("dropped"))
    se = lateness.with_prev_watermark(ev, "sessions").where(lateness.late(F.col("event_time")))
    none_ts = F.lit(None).cast("timestamp").alias("window_start")
    return (pv.select(F.lit("page_views").alias("output"), *cols, none_ts)
            .unionByName(au.select(F.lit("active_users").alias("output"), *cols, "window_start"))
            .unionByName(se.select(F.lit("sessions").alias("output"), *cols, none_ts)))


def watermark_by_batch(spark, data_dir):
    """Watermark of each stateful output after every replayed micro-batch."""
    ev = replay_events(spark, data_dir)
    parts = [lateness.watermarks_by_batch(ev, o).select(F.lit(o).alias("output"), "batch_start", "watermark")
             for o in ("page_views", "active_users", "sessions")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def watermark_delay_sweep(spark, data_dir, delays_minutes=(0, 1, 2, 5, 10, 30)):
    """Page views the replayed page-view stream drops for several watermark delays."""
    return lateness.delay_sweep(replay_events(spark, data_dir), "page_views", 60, delays_minutes)


# --- models ---------------------------------------------------------------------------------

def user_segments(spark, data_dir):
    """Five behaviour segments of users by k-means over standardised activity features."""
    return models.kmeans_segments(models.user_features(events(spark, data_dir)), k=5)


def page_view_forecast(spark, data_dir, test_day: str = "2024-03-10 00:00:00"):
    """Hourly page-view forecast of the last stream day from the hours before it."""
    return models.forecast_hourly(models.hourly_page_views(lake(spark, data_dir), events(spark, data_dir), test_day), test_day)


def session_completion_model(spark, data_dir, split_time: str = "2024-03-09 00:00:00"):
    """Chance that a session completes, from its first two minutes of activity."""
    activity = sessions.user_activity(events(spark, data_dir))
    feats = models.completion_features(sessions.sessionize(activity, SESSION_TIMEOUT_SECONDS), activity)
    return models.completion_model(feats, split_time)


def user_return_model(spark, data_dir, training_cut: str = "2024-02-26 00:00:00", cut: str = "2024-03-04 00:00:00"):
    """Chance that each user known before the stream's week comes back in it."""
    # Read several times, so the messages are decoded once.
    ensure_checkpoint_dir(spark)
    return models.return_model(_lake_and_stream(spark, data_dir).checkpoint(eager=True), training_cut, cut)


# --- sink bookkeeping -------------------------------------------------------------------------

def quarantine_reason_counts(spark, data_dir):
    """Quarantined messages per reason, as the validation step logs them."""
    _, bad = split_messages(read_messages(ensure_utc(spark), data_dir))
    return quarantine_counts(bad)


def page_dwell_time_daily(spark, data_dir):
    """Time users stay on each page before their next view, per day."""
    return reports.page_dwell_time_daily(events(spark, data_dir), 1800)


def partition_lateness_hourly(spark, data_dir):
    """Lateness of delivered messages per topic partition and broker hour."""
    return msg_ops.partition_lateness_hourly(events(spark, data_dir, keep=("kafka_partition", "broker_time")))
