"""Sketch-based estimates stay within their error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from clickweave.plans import queries as Q
from clickweave.plans import table_jobs as J


def rel_errors(est, exact, key, col_est, col_exact, floor, share):
    joined = est.join(exact, key, "full_outer").collect()
    errs = []
    for r in joined:
        e, x = r[col_est], r[col_exact]
        assert e is not None and x is not None, r
        assert abs(e - x) <= max(floor, share * x), r
        errs.append(abs(e - x) / x if x else 0.0)
    return sum(errs) / max(1, len(errs))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_active_users_approx_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = Q.active_users_approx(spark, d).select("window_start", F.col("active_user_count").alias("e"))
    exact = Q.active_users_exact(spark, d).select("window_start", F.col("active_user_count").alias("x"))
    assert rel_errors(est, exact, "window_start", "e", "x", 3, 0.15) <= 0.03


def test_visitors_approx_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = Q.unique_visitors_per_page_approx(spark, d).withColumnRenamed("visitors", "e")
    exact = Q.unique_visitors_per_page_daily(spark, d).withColumnRenamed("visitors", "x")
    assert rel_errors(est, exact, ["event_date", "page_url"], "e", "x", 3, 0.10) <= 0.03


def test_sketch_merges_meet_bound(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = {(r.period, r.period_start): r.active_users for r in J.daily_active_users_from_sketches(spark, d).collect()}
    ev = Q.events(spark, d).where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    day = ev.groupBy(F.lit("day").alias("p"), F.to_timestamp(F.to_date("event_time")).alias("s")).agg(
        F.count_distinct("user_id").alias("x"))
    week = ev.groupBy(F.lit("week").alias("p"), F.to_timestamp(F.date_trunc("week", "event_time")).alias("s")).agg(
        F.count_distinct("user_id").alias("x"))
    exact = {(r.p, r.s): r.x for r in day.unionByName(week).collect()}
    assert est.keys() == exact.keys()
    for k, x in exact.items():
        assert abs(est[k] - x) <= (3 if x < 60 else 0.05 * x), (k, est[k], x)


def test_percentiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    sess = Q.sessions_with_timeout(spark, d).where(F.col("session_end_time").isNotNull())
    durations = {}
    for r in sess.select(F.to_date("session_start_time").cast("string").alias("d"), "session_duration_seconds").collect():
        durations.setdefault(r.d, []).append(r.session_duration_seconds)
    for r in Q.session_duration_percentiles_approx(spark, d).collect():
        vals = durations[r.start_date]
        assert r.sessions == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in vals if x < v) / len(vals)
            at_or_below = sum(1 for x in vals if x <= v) / len(vals)
            assert v in vals and below <= q + 0.01 and at_or_below >= q - 0.01


def test_top_pages_approx_covers_heavy_pages(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {(r.event_date, r.page_url): r.estimated_views for r in Q.top_pages_approx(spark, d).collect()}
    ev = Q.events(spark, d).where((F.col("event_type") == "page_view") & F.col("event_date").isNotNull()
                                  & F.col("page_url").isNotNull())
    counts = {(r.event_date, r.page_url): r.n for r in ev.groupBy("event_date", "page_url").agg(F.count("*").alias("n")).collect()}
    totals = {}
    for (day, _), n in counts.items():
        totals[day] = totals.get(day, 0) + n
    for key, n in counts.items():
        share = n / totals[key[0]]
        if share > 0.01:
            assert key in got and abs(got[key] - n) <= 0.001 * totals[key[0]]
        if share <= 0.005:
            assert key not in got


def test_stream_active_users_bounds(spark, data_root):
    from clickweave.operators import lateness

    d = f"{data_root}/sf0.01"
    est = Q.stream_active_users(spark, d).select("window_start", F.col("active_user_count").alias("e"))
    kept = lateness.sliding_memberships(Q.replay_events(spark, d), 300, 60).where(~F.col("dropped"))
    exact = kept.groupBy("window_start").agg(F.count_distinct("user_id").alias("x"))
    assert rel_errors(est, exact, "window_start", "e", "x", 3, 0.15) <= 0.03


def test_stream_unique_visitors_hourly_bounds(spark, data_root):
    from clickweave.functions.times import floor_time
    from clickweave.operators import lateness

    d = f"{data_root}/sf0.01"
    est = Q.stream_unique_visitors_hourly(spark, d).withColumnRenamed("visitors", "e")
    kept = lateness.kept_tumbling(Q.replay_events(spark, d), "page_views", 3600).where(F.col("user_id").isNotNull())
    exact = kept.groupBy(floor_time("event_time", 3600).alias("hour_start"), "page_url").agg(
        F.count_distinct("user_id").alias("x"))
    joined = est.join(exact, (est.hour_start == exact.hour_start) & est.page_url.eqNullSafe(exact.page_url), "full_outer")
    rows = joined.select(est.e, exact.x).collect()
    assert all(r.e is not None and r.x is not None for r in rows)
    assert all(abs(r.e - r.x) <= max(3, 0.15 * r.x) for r in rows)
    assert sum(abs(r.e - r.x) / r.x for r in rows) / len(rows) <= 0.03
