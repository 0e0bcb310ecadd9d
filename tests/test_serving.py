"""Keyed upserts, key constraints and batch reports of the serving tables."""

import datetime as dt
import tempfile

from clickweave.operators import serving
from clickweave.streaming.sinks import UpsertTable, compact_to
from conftest import rows_of

W = dt.datetime(2024, 1, 1, 10, 0)
BATCH_SCHEMA = ("batch_id long, row_seq long, window_start timestamp, window_end timestamp, page_url string, "
                "view_count long")
TABLE_SCHEMA = "window_start timestamp, window_end timestamp, page_url string, view_count long"


def row(b, seq, key, value, start=W):
    return (b, seq, start, None if start is None else start + dt.timedelta(minutes=1), key, value)


STEPS = [
    [row(0, 0, "a", 1), row(0, 1, "b", 1)],
    [row(1, 0, "a", 3), row(1, 1, "c", 1)],
    [row(1, 0, "a", 3), row(1, 1, "c", 1)],  # batch 1 delivered again
    [],
    [row(3, 0, "b", 5), row(3, 1, "b", 4)],
    [row(4, 0, "c", None)],
    [row(5, 0, None, 9), row(5, 1, "d", 1)],
]


def test_upsert_steps_reduce_to_latest_row_per_key(spark):
    empty = spark.createDataFrame([], TABLE_SCHEMA)
    batches = spark.createDataFrame([r for step in STEPS for r in step], BATCH_SCHEMA)
    got = {r.page_url: r.view_count for r in serving.apply_view_count_batches(empty, batches).collect()}
    assert got == {"a": 3, "b": 4, "c": None, "d": 1}
    _, rejected = serving.split_by_key_constraints(batches)
    assert [(r.batch_id, r.reason) for r in rejected.collect()] == [(5, "null_page_url")]


def test_upsert_sink_is_idempotent_per_batch(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    table = UpsertTable(path, ["window_start", "page_url"], ["window_start", "window_end", "page_url", "view_count"],
                        order_col="row_seq", required=["window_start", "window_end", "page_url"])
    for i, step in enumerate(STEPS):
        df = spark.createDataFrame(step, BATCH_SCHEMA)
        bid = step[0][0] if step else 2
        table.write_batch(df, bid)
        if i == 1:
            first = rows_of(table.read(spark))
        if i == 2:
            assert rows_of(table.read(spark)) == first
    got = {r.page_url: r.view_count for r in table.read(spark).collect()}
    assert got == {"a": 3, "b": 4, "c": None, "d": 1}
    assert table.rejected[5] == 1 and table.written[2] == 0
    compacted = compact_to(spark, table, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/compacted")
    assert rows_of(compacted.read(spark)) == rows_of(table.read(spark))
    compacted.write_batch(spark.createDataFrame([row(0, 0, "a", 8)], BATCH_SCHEMA), 0)
    assert {r.page_url: r.view_count for r in compacted.read(spark).collect()}["a"] == 8


def test_batch_row_counts_fill_gaps(spark):
    rows = [row(0, 0, "a", 1), row(0, 0, "a", 1), row(3, 0, "b", 1)]
    got = rows_of(serving.batch_row_counts(spark.createDataFrame(rows, BATCH_SCHEMA)))
    assert got == [(0, 2, 1, True, False), (1, 0, 0, False, True), (2, 0, 0, False, True), (3, 1, 1, False, False)]


def test_upsert_keeps_base_rows_and_replaces_values(spark):
    base = spark.createDataFrame([(W, W + dt.timedelta(minutes=1), "a", 10), (W, W + dt.timedelta(minutes=1), "z", 7)],
                                 TABLE_SCHEMA)
    batches = spark.createDataFrame([row(0, 0, "a", 2)], BATCH_SCHEMA)
    got = {r.page_url: r.view_count for r in serving.apply_view_count_batches(base, batches).collect()}
    assert got == {"a": 2, "z": 7}


def test_session_table_audit_rules(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("ok", t, t + dt.timedelta(seconds=60.5), 60), ("null", None, None, 900),
            ("to", t, None, 100), ("neg", t, t - dt.timedelta(seconds=5), -5),
            ("long", t, t + dt.timedelta(seconds=1000), 1000), ("wrong", t, t + dt.timedelta(seconds=10), 11),
            ("fine_timeout", t, None, 900)]
    df = spark.createDataFrame(rows, "user_id string, session_start_time timestamp, session_end_time timestamp, "
                                     "session_duration_seconds long")
    got = {r.user_id: r.rule for r in serving.session_table_audit(df).collect()}
    assert got == {"null": "null_start", "to": "timeout_duration", "neg": "end_before_start",
                   "long": "over_timeout", "wrong": "wrong_duration"}
