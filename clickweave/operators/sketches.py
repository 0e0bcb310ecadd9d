"""Fixed-size summaries: distinct-count sketches, quantiles and heavy hitters.

Sketches are built per partition and merged, so memory per group stays fixed
however many events a group holds.  Hourly HLL sketches are stored as binary
columns and merged into days and weeks without rereading events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import PAGE_VIEW
from clickweave.functions.times import floor_time, utc_date_text, week_start

# log2 of the HLL register count: 2^14 registers, about 0.8% relative error.
HLL_LG_K = 14
# HyperLogLog++ relative standard deviation for per-page visitor estimates.
VISITORS_RSD = 0.02
# Pages that a frequent-items sketch tracks at once.
TRACKED_PAGES = 10_000


def unique_visitors_per_page_approx(events: DataFrame, rsd: float = VISITORS_RSD) -> DataFrame:
    """Estimated distinct visitors per day and page (the set of keys is exact)."""
    rows = events.where((F.col("event_type") == PAGE_VIEW) & F.col("event_date").isNotNull()
                        & F.col("page_url").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("event_date", "page_url").agg(F.approx_count_distinct("user_id", rsd).alias("visitors"))


def hourly_user_sketches(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HLL sketch of user ids per UTC hour: (hour_start, sketch)."""
    rows = events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy(floor_time("event_time", 3600).alias("hour_start")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def active_users_from_sketches(hourly: DataFrame) -> DataFrame:
    """Daily and weekly (Monday) active-user estimates merged from hourly sketches."""
    day = F.to_timestamp(utc_date_text("hour_start"))
    week = F.to_timestamp(week_start("hour_start"))
    tagged = hourly.select(F.explode(F.array(
        F.struct(F.lit("day").alias("period"), day.alias("period_start")),
        F.struct(F.lit("week").alias("period"), week.alias("period_start")))).alias("p"), "sketch")
    merged = tagged.groupBy(F.col("p.period").alias("period"), F.col("p.period_start").alias("period_start")).agg(
        F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select("period", "period_start", F.hll_sketch_estimate("sketch").cast("long").alias("active_users"))


def duration_percentiles_daily(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of completed durations per start date (rank error 1/accuracy)."""
    done = sessions.where(F.col("session_end_time").isNotNull())
    day = utc_date_text("session_start_time").alias("start_date")
    res = done.groupBy(day).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("session_duration_seconds", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return res.select("start_date", "sessions", *[F.col("q")[i].cast("long").alias(n)
                                                  for i, n in enumerate(["p50", "p90", "p99"])])


def top_pages_approx(events: DataFrame, share: float = 0.01, report_floor: float = 0.005) -> DataFrame:
    """Pages with more than ``share`` of a day's views, with estimated counts, in bounded memory.

    A day's views pass through frequent-items sketches of a fixed size, which tasks fill and
    then merge.  An estimate is off by at most 3.5 views in ``TRACKED_PAGES``, far less than half the distance
    between ``report_floor`` and ``share``, so no page below the floor is reported.
    """
    views = events.where((F.col("event_type") == PAGE_VIEW) & F.col("event_date").isNotNull()
                         & F.col("page_url").isNotNull())
    days = views.groupBy("event_date").agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_accumulate(page_url, {TRACKED_PAGES}), {int(1 / report_floor)})").alias("pages"),
        F.count(F.lit(1)).alias("n"))
    found = days.select("event_date", "n", F.inline("pages"))
    return found.where(F.col("count") > F.col("n") * (share + report_floor) / 2).select(
        "event_date", F.col("item").alias("page_url"), F.col("count").alias("estimated_views"))
