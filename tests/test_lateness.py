"""The replay evaluation of late data against a step-by-step model of the micro-batches."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clickweave.operators import lateness
from conftest import rows_of

T0 = dt.datetime(2024, 1, 1, 10, 0)
SCHEMA = "broker_time timestamp, event_time timestamp, user_id string, page_url string, event_type string"


def random_rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        broker = T0 + dt.timedelta(seconds=rnd.randint(0, 3600))
        late = rnd.choice([0, 0, 0, 5, 170, 185, 600, -60])
        event = None if rnd.random() < 0.03 else broker - dt.timedelta(seconds=late, microseconds=rnd.randint(0, 999))
        rows.append((broker, event, rnd.choice(["a", "b", None]), "/p", rnd.choice(["page_view", "click", "session_start"])))
    return rows


def model_drops(rows, delay=120, window=60, lag=1):
    """Walk broker minutes in order, keeping the page-view watermark after each batch."""
    batches = {}
    for r in rows:
        batches.setdefault(r[0].replace(second=0, microsecond=0), []).append(r)
    marks, dropped, latest = [], [], None
    for b in sorted(batches):
        judge = marks[-lag] if len(marks) >= lag else None
        for r in batches[b]:
            if r[4] != "page_view" or r[1] is None:
                continue
            start = r[1].replace(second=0, microsecond=0)
            if judge is not None and start + dt.timedelta(seconds=window) <= judge:
                dropped.append(r)
        times = [r[1] for r in batches[b] if r[4] == "page_view" and r[1] is not None]
        if times:
            latest = max([latest] + times) if latest else max(times)
        marks.append(latest - dt.timedelta(seconds=delay) if latest else None)
    return sorted((r[0], r[1]) for r in dropped)


def test_drop_rule_matches_model(spark):
    for seed in (1, 2):
        rows = random_rows(seed)
        ev = lateness.assign_batches(spark.createDataFrame(rows, SCHEMA), 60)
        for lag in (1, 2):
            judged = lateness.with_prev_watermark(ev, "page_views", 120, lag).where(
                F.col("event_time").isNotNull() & lateness.late(lateness.window_end(60)))
            assert rows_of(judged.select("broker_time", "event_time")) == model_drops(rows, lag=lag)


def test_delay_sweep_never_grows(spark):
    ev = lateness.assign_batches(spark.createDataFrame(random_rows(3), SCHEMA), 60)
    res = rows_of(lateness.delay_sweep(ev, "page_views", 60, (0, 1, 2, 5, 10, 30)))
    dropped = [r[2] for r in res]
    assert dropped == sorted(dropped, reverse=True)
    two = [r for r in res if r[0] == 2][0]
    model = len(model_drops(random_rows(3)))
    assert two[2] == model
