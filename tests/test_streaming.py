"""Live Structured Streaming jobs against the replay evaluation of the same messages."""

import tempfile
import time

from pyspark.sql import functions as F

from clickweave.operators import lateness, sessions, windows
from clickweave.operators.parsing import parse_events
from clickweave.sources.streams import read_message_files_stream
from clickweave.streaming import jobs
from clickweave.streaming.sinks import UpsertTable, start_upsert
from conftest import rows_of
from replay_helpers import message, stage_replay, to_frame


def replay(spark, rows):
    ev = parse_events(to_frame(spark, rows), keep=("kafka_partition", "kafka_offset", "broker_time"))
    return lateness.assign_batches(ev, 60)


def late_page_views():
    # One micro-batch per broker minute; the first batch moves the watermark to 10:08:30.
    return [
        message("2024-01-01 10:11:00", 1, "2024-01-01T10:10:30Z", "u1", "page_view"),
        message("2024-01-01 10:12:00", 2, "2024-01-01T10:07:30Z", "u1", "page_view"),
        message("2024-01-01 10:13:00", 3, "2024-01-01T10:07:30Z", "u1", "page_view"),
        message("2024-01-01 10:13:01", 4, "2024-01-01T10:08:10Z", "u1", "page_view"),
        message("2024-01-01 10:14:00", 5, None, "u1", "page_view"),
    ]


def test_replay_drop_rule_uses_watermark_after_previous_batch(spark):
    kept = lateness.kept_tumbling(replay(spark, late_page_views()), "page_views", 60)
    got = rows_of(windows.page_view_counts(kept).select("window_start", "view_count"))
    starts = [(r[0].strftime("%H:%M"), r[1]) for r in got]
    assert starts == [("10:08", 1), ("10:10", 1)]


def test_live_page_view_stream_matches_replay(spark):
    rows = late_page_views()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = stage_replay(rows, f"{root}/src")
    stream = jobs.define_events(read_message_files_stream(spark, src, max_files_per_trigger=1))
    table = jobs.page_view_table(f"{root}/table")
    counter = jobs.LateRowCounter()
    spark.streams.addListener(counter)
    q = start_upsert(jobs.page_view_stream(stream), table, f"{root}/ck")
    q.awaitTermination()
    live = rows_of(table.read(spark))
    kept = lateness.kept_tumbling(replay(spark, rows), "page_views", 60)
    assert live == rows_of(windows.page_view_counts(kept))
    assert len(live) == 2
    deadline = time.monotonic() + 30
    while str(q.runId) not in counter.ended and time.monotonic() < deadline:
        time.sleep(0.1)
    spark.streams.removeListener(counter)
    late = lateness.with_prev_watermark(replay(spark, rows), "page_views").where(lateness.late(lateness.window_end(60)))
    assert counter.dropped[str(q.runId)] == late.count() > 0


def session_replay_rows():
    # Markers spread over broker minutes, some out of order; user 'zz' ends the replay far ahead.
    r = []
    add = lambda b, o, t, u, e: r.append(message(b, o, t, u, e))
    add("2024-01-01 10:00:10", 1, "2024-01-01T10:00:00Z", "a", "session_start")
    add("2024-01-01 10:01:10", 2, "2024-01-01T10:01:00Z", "a", "session_end")
    add("2024-01-01 10:01:20", 3, "2024-01-01T10:00:30Z", "b", "session_end")
    add("2024-01-01 10:02:10", 4, "2024-01-01T10:00:40Z", "b", "session_start")
    add("2024-01-01 10:03:10", 5, "2024-01-01T10:02:00Z", "c", "session_start")
    add("2024-01-01 10:04:10", 6, "2024-01-01T10:04:00Z", "c", "session_start")
    add("2024-01-01 10:05:10", 7, "2024-01-01T10:05:00Z", "c", "session_end")
    add("2024-01-01 10:06:10", 8, "2024-01-01T10:06:00Z", "d", "session_start")
    add("2024-01-01 10:30:10", 9, "2024-01-01T10:30:00Z", "d", "session_end")
    add("2024-01-01 10:31:10", 10, "2024-01-01T10:20:00Z", "a", "session_start")
    add("2024-01-01 10:32:10", 11, "2024-01-01T10:32:00Z", "e", "session_start")
    add("2024-01-01 10:32:20", 12, "2024-01-01T10:32:00Z", "e", "session_end")
    add("2024-01-01 10:40:10", 13, "2024-01-01T11:40:00Z", "zz", "session_end")
    return r


def test_live_session_stream_matches_batch_rules_over_kept_markers(spark):
    rows = session_replay_rows()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = stage_replay(rows, f"{root}/src")
    stream = read_message_files_stream(spark, src, max_files_per_trigger=1)
    q = jobs.start_session_history(stream, f"{root}/history", f"{root}/ck", trigger={"processingTime": "0 seconds"})
    q.processAllAvailable()
    q.stop()
    live = rows_of(spark.read.parquet(f"{root}/history"))
    kept = lateness.kept_markers(replay(spark, rows))
    want = rows_of(sessions.sessionize(kept.where(F.col("user_id") != "zz"), 900))
    assert live == want
    users = {r[0] for r in live}
    assert {"a", "c", "d", "e"} <= users and "b" in users


def test_session_stream_resumes_with_open_sessions(spark):
    rows = session_replay_rows()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{root}/src"
    # First run sees the first half of the micro-batches, with sessions still open.
    stage_replay(rows[:6], src)
    trigger = {"processingTime": "0 seconds"}
    q = jobs.start_session_history(read_message_files_stream(spark, src, 1), f"{root}/history", f"{root}/ck", trigger)
    q.processAllAvailable()
    q.stop()
    stage_more(rows, 6, src)
    q = jobs.start_session_history(read_message_files_stream(spark, src, 1), f"{root}/history", f"{root}/ck", trigger)
    q.processAllAvailable()
    q.stop()
    resumed = rows_of(spark.read.parquet(f"{root}/history"))
    kept = lateness.kept_markers(replay(spark, rows))
    assert resumed == rows_of(sessions.sessionize(kept.where(F.col("user_id") != "zz"), 900))


def stage_more(rows, start, src):
    """Add the broker minutes of ``rows[start:]`` as later files of the same replay folder."""
    import os

    later = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage_replay(rows[start:], later)
    existing = len(os.listdir(src))
    for i, name in enumerate(sorted(os.listdir(later))):
        target = os.path.join(src, f"batch-{existing + i:05d}.parquet")
        with open(os.path.join(later, name), "rb") as a, open(target, "wb") as b:
            b.write(a.read())
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


class FailingOnce(UpsertTable):
    """An upsert table whose write fails the first time it sees batch 1."""

    failed = False

    def write_batch(self, batch, batch_id):
        if batch_id == 1 and not FailingOnce.failed:
            FailingOnce.failed = True
            super().write_batch(batch, batch_id)
            raise RuntimeError("sink unavailable")
        super().write_batch(batch, batch_id)


def test_failed_sink_batch_is_reapplied_on_restart(spark):
    rows = late_page_views()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = stage_replay(rows, f"{root}/src")
    cols = ["window_start", "window_end", "page_url", "view_count"]
    table = FailingOnce(f"{root}/table", ["window_start", "page_url"], cols,
                        required=["window_start", "window_end", "page_url"])
    stream = jobs.define_events(read_message_files_stream(spark, src, max_files_per_trigger=1))
    q = start_upsert(jobs.page_view_stream(stream), table, f"{root}/ck")
    try:
        q.awaitTermination()
    except Exception as err:
        assert "sink unavailable" in str(err)
    assert FailingOnce.failed
    stream = jobs.define_events(read_message_files_stream(spark, src, max_files_per_trigger=1))
    start_upsert(jobs.page_view_stream(stream), table, f"{root}/ck").awaitTermination()
    kept = lateness.kept_tumbling(replay(spark, rows), "page_views", 60)
    assert rows_of(table.read(spark)) == rows_of(windows.page_view_counts(kept))


def test_stateless_feeds_match_batch(spark, data_root):
    from clickweave.plans import lake_jobs, queries

    d = f"{data_root}/odd"
    assert rows_of(lake_jobs.stream_enriched_feed(spark, d)) == rows_of(queries.enriched_events(spark, d))
    assert rows_of(lake_jobs.ingest_events_to_lake(spark, d)) == rows_of(queries.parsed_events(spark, d))
    counts = {r.output: r.row_count for r in lake_jobs.run_all_outputs(spark, d).collect()}
    n = queries.parsed_events(spark, d).count()
    assert counts["lake"] == n and counts["enriched_feed"] == n
    assert counts["user_sessions"] >= spark.read.parquet(f"{d}/user_sessions.parquet").count()


def test_outputs_read_a_topic_stored_as_a_folder(spark, data_root):
    from clickweave.plans import lake_jobs

    d, split = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("activity_messages", "page_view_counts", "user_sessions"):
        spark.read.parquet(f"{d}/{name}.parquet").repartition(3).write.parquet(f"{split}/{name}.parquet")
    assert rows_of(lake_jobs.run_all_outputs(spark, split)) == rows_of(lake_jobs.run_all_outputs(spark, d))
    assert rows_of(lake_jobs.stream_enriched_feed(spark, split)) == rows_of(lake_jobs.stream_enriched_feed(spark, d))


CROSS_BATCH = [
    ("across batches", [("10:00:10", "10:00:00", "session_start"), ("10:01:10", "10:01:00", "session_end")],
     [("10:00:00", "10:01:00", 60)]),
    ("earlier end arrives second", [("10:01:10", "10:01:00", "session_start"), ("10:02:10", "10:00:30", "session_end")],
     [("10:01:00", None, 900)]),
    ("earlier start arrives second", [("10:01:10", "10:01:00", "session_end"), ("10:02:10", "10:00:30", "session_start")],
     [("10:00:30", "10:01:00", 30)]),
]


def test_live_sessions_across_batches(spark):
    import datetime as dt


    day = "2024-01-01"
    for name, marks, want in CROSS_BATCH:
        rows = [message(f"{day} {b}", i, f"{day}T{t}Z", "u", kind) for i, (b, t, kind) in enumerate(marks)]
        rows.append(message(f"{day} 11:00:00", 99, f"{day}T12:00:00Z", "zz", "session_end"))
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        src = stage_replay(rows, f"{root}/src")
        q = jobs.start_session_history(read_message_files_stream(spark, src, 1), f"{root}/history", f"{root}/ck",
                                       {"processingTime": "0 seconds"})
        q.processAllAvailable()
        q.stop()
        got = rows_of(spark.read.parquet(f"{root}/history").where("user_id = 'u'").drop("user_id"))

        def at(hms):
            return dt.datetime.fromisoformat(f"{day}T{hms}")

        assert got == [(at(s), at(e) if e else None, d) for s, e, d in want], name


def test_live_sessions_at_distant_times(spark):
    """Markers in the year 9999, which pandas times can't hold."""
    marks = [("2024-01-01T00:00:00Z", "session_start"), ("2024-01-01T00:01:00Z", "session_end"),
             ("9999-12-01T00:00:00Z", "session_start"), ("9999-12-01T00:00:30Z", "session_end")]
    rows = [message("2024-01-01 10:00:00", i, at, "u", kind) for i, (at, kind) in enumerate(marks)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = stage_replay(rows, f"{root}/src")
    q = jobs.start_session_history(read_message_files_stream(spark, src, 1), f"{root}/history", f"{root}/ck",
                                   {"processingTime": "0 seconds"})
    q.processAllAvailable()
    q.stop()
    # The last session waits for a later watermark; the first one is final.
    got = spark.read.parquet(f"{root}/history").selectExpr("cast(session_start_time as string)", "session_duration_seconds")
    assert [tuple(r) for r in got.collect()] == [("2024-01-01 00:00:00", 60)]


def test_live_active_users_drop_per_window(spark):
    rows = late_page_views() + [message("2024-01-01 10:12:30", 6, "2024-01-01T10:07:40Z", "u2", "click")]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = stage_replay(rows, f"{root}/src")
    stream = jobs.define_events(read_message_files_stream(spark, src, max_files_per_trigger=1))
    table = jobs.active_user_table(f"{root}/table")
    start_upsert(jobs.active_user_stream(stream), table, f"{root}/ck").awaitTermination()
    live = rows_of(table.read(spark))
    kept = lateness.sliding_memberships(replay(spark, rows), 300, 60).where(~F.col("dropped"))
    exact = kept.groupBy("window_start", "window_end").agg(F.count_distinct("user_id").alias("n"))
    assert live == rows_of(exact)


def test_bag_alert_comes_when_its_wait_is_over(spark):
    from clickweave.streaming.abandoned_bags import abandoned_bag_stream
    from clickweave.streaming.sinks import rocksdb_state, start_append_table

    day = "2024-01-01"
    # Made-up views: the user goes on viewing items after leaving the bag; the last row moves the watermark to 10:40:01.
    views = [("10:05:00", "u", "/shop/item/1"), ("10:10:00", "u", "/bag"), ("10:25:00", "u", "/shop/item/2"),
             ("10:09:00", "paid", "/bag"), ("10:39:00", "paid", "/pay/done"), ("10:42:01", "zz", "/shop/item/3")]
    rows = [message(f"{day} {at}", i, f"{day}T{at}Z", user, "page_view", page) for i, (at, user, page) in enumerate(views)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    alerts = abandoned_bag_stream(jobs.define_events(read_message_files_stream(spark, stage_replay(rows, f"{root}/src"), 1)))
    with rocksdb_state(spark):
        start_append_table(alerts, f"{root}/alerts", f"{root}/ck").awaitTermination()
    got = spark.read.parquet(f"{root}/alerts").selectExpr("user_id", "date_format(bag_time, 'HH:mm')", "item_url")
    assert rows_of(got) == [("u", "10:10", "/shop/item/1")]
    assert "Pandas" not in alerts._jdf.queryExecution().toString()
