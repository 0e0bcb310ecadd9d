"""Session rules: worked cases, and the Spark operators against a plain Python model."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickweave.operators import ordering, sessions
from conftest import rows_of

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)
EV_SCHEMA = "event_time timestamp, user_id string, page_url string, event_type string, event_date string"


def at(spec):
    h, m, s = spec.split(":")
    sec = float(s)
    return T0.replace(hour=int(h), minute=int(m)) + dt.timedelta(seconds=sec)


def events(spark, marks, user="u"):
    kinds = {"S": "session_start", "E": "session_end", "V": "page_view"}
    rows = [(at(t), user, "/", kinds[k], None) for k, t in marks]
    return spark.createDataFrame(rows, EV_SCHEMA)


CASES = [
    ("truncation", [("S", "10:00:00.9"), ("E", "10:00:02.1")], [("10:00:00.9", "10:00:02.1", 1)]),
    ("unmatched end", [("E", "10:00:00")], []),
    ("restart", [("S", "10:00:00"), ("S", "10:05:00"), ("E", "10:06:00")], [("10:05:00", "10:06:00", 60)]),
    ("second end", [("S", "10:00:00"), ("E", "10:01:00"), ("E", "10:02:00")], [("10:00:00", "10:01:00", 60)]),
    ("never closed", [("S", "10:00:00")], [("10:00:00", None, 900)]),
    ("on the limit", [("S", "10:00:00"), ("E", "10:15:00")], [("10:00:00", "10:15:00", 900)]),
    ("over the limit", [("S", "10:00:00"), ("E", "10:40:00")], [("10:00:00", None, 900)]),
    ("restart after expiry", [("S", "10:00:00"), ("S", "10:30:00"), ("E", "10:31:00")],
     [("10:00:00", None, 900), ("10:30:00", "10:31:00", 60)]),
    ("views do not extend", [("S", "10:00:00"), ("V", "10:14:00"), ("E", "10:20:00")], [("10:00:00", None, 900)]),
    ("two sessions", [("S", "10:00:00"), ("E", "10:01:00"), ("S", "10:02:00"), ("E", "10:05:00")],
     [("10:00:00", "10:01:00", 60), ("10:02:00", "10:05:00", 180)]),
    ("tie", [("E", "10:00:00"), ("S", "10:00:00")], [("10:00:00", "10:00:00", 0)]),
    ("repeated start", [("S", "10:00:00"), ("S", "10:00:00"), ("E", "10:00:30")], [("10:00:00", "10:00:30", 30)]),
]


@pytest.mark.parametrize("name,marks,want", CASES, ids=[c[0] for c in CASES])
def test_session_cases(spark, name, marks, want):
    got = rows_of(sessions.sessionize(events(spark, marks), 900).drop("user_id"))
    assert got == [(at(s), at(e) if e else None, d) for s, e, d in want]


def model_sessions(markers, timeout):
    """Plain Python statement of the rules over (user, time, is_end) tuples."""
    out = []
    by_user = {}
    for u, t, e in markers:
        by_user.setdefault(u, []).append((t, e))
    for u, ms in by_user.items():
        ms.sort()
        for i, (t, e) in enumerate(ms):
            if e:
                continue
            nxt = ms[i + 1] if i + 1 < len(ms) else None
            gap = (nxt[0] - t) if nxt else None
            if nxt and gap <= dt.timedelta(seconds=timeout) if timeout is not None else nxt is not None:
                if nxt[1]:
                    out.append((u, t, nxt[0], int(gap.total_seconds() // 1) if gap.days >= 0 else None))
                continue
            if timeout is not None:
                out.append((u, t, None, timeout))
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessionize_matches_model_across_buckets(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for u in ["hot"] * 6 + ["a", "b", "c"]:
        t = T0
        for _ in range(rnd.randint(5, 60)):
            t += dt.timedelta(seconds=rnd.choice([0, 1, 30, 400, 899, 900, 901, 2000, 5000]),
                              microseconds=rnd.choice([0, 0, 1, 999999]))
            rows.append((t, u, "/", rnd.choice(["session_start", "session_end", "page_view"]), None))
        rows.append(rows[-1])  # a repeated row
    df = spark.createDataFrame(rows, EV_SCHEMA)
    markers = [(r[1], r[0], 1 if r[3] == "session_end" else 0) for r in rows if r[3] != "page_view"]
    for timeout in (900, 86_400, None):
        got = rows_of(sessions.sessions_from_starts(sessions_with_small_buckets(df), timeout))
        assert got == model_sessions(markers, timeout), timeout


def sessions_with_small_buckets(df):
    m = sessions.session_markers(df)
    nxt = ordering.with_next_row(m, ["user_id"], ["event_time", "is_end"], "event_time", bucket_seconds=600)
    return nxt.where(F.col("is_end") == 0).select(
        "user_id", F.col("event_time").alias("start_time"), F.col("next_event_time").alias("next_time"),
        F.col("next_is_end").alias("next_is_end"))


def test_count_in_ranges_matches_model(spark):
    rnd = random.Random(5)
    pts = [("k" + str(rnd.randint(0, 2)), T0 + dt.timedelta(seconds=rnd.randint(0, 20_000))) for _ in range(400)]
    pts += pts[:20]
    rng = []
    for i in range(60):
        k = "k" + str(rnd.randint(0, 3))
        s = T0 + dt.timedelta(seconds=rnd.randint(-100, 20_000))
        rng.append((k, i, s, s + dt.timedelta(seconds=rnd.choice([0, 10, 900, 4000]))))
    rng.append(("k0", 999, pts[0][1], pts[0][1]))
    p = spark.createDataFrame(pts, "k string, t timestamp")
    r = spark.createDataFrame(rng, "k string, id int, s timestamp, e timestamp")
    got = rows_of(ordering.count_in_ranges(p, r, ["k"], "t", ["id"], "s", "e", {"n": F.lit(1)}, bucket_seconds=700))
    want = sorted((i, sum(1 for pk, pt in pts if pk == k and s <= pt <= e)) for k, i, s, e in rng)
    assert got == want


def test_latest_and_merge(spark):
    s = spark.createDataFrame([("a", at("10:00:00"), None, 900), ("a", at("10:30:00"), at("10:31:00"), 60),
                               ("b", at("10:05:00"), None, 900)],
                              "user_id string, session_start_time timestamp, session_end_time timestamp, "
                              "session_duration_seconds long")
    current = spark.createDataFrame([("a", at("09:00:00"), None, 900), ("z", at("09:00:00"), at("09:01:00"), 60)],
                                    s.schema)
    merged = rows_of(sessions.merge_latest_sessions(current, s))
    assert merged == [("a", at("10:30:00"), at("10:31:00"), 60), ("b", at("10:05:00"), None, 900),
                      ("z", at("09:00:00"), at("09:01:00"), 60)]


def test_open_sessions(spark):
    ev = events(spark, [("S", "10:00:00"), ("E", "10:01:00"), ("S", "10:10:00")], "a").unionByName(
        events(spark, [("S", "10:20:00")], "b")).unionByName(events(spark, [("S", "09:00:00")], "c"))
    got = rows_of(sessions.open_sessions(ev, 900))
    assert got == [("a", at("10:10:00"), at("10:25:00")), ("b", at("10:20:00"), at("10:35:00"))]
