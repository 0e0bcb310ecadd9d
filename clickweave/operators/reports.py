"""Daily and per-user reports over parsed events.

Every report is an aggregation that Spark combines map-side before shuffling.
Rankings run on already-aggregated rows (one per day and page, or per day and
user), never on raw events, so a hot user or page only adds one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import CLICK, KNOWN_EVENT_TYPES, PAGE_VIEW, SESSION_END, SESSION_START, ensure_checkpoint_dir
from clickweave.functions.times import MICROS, utc_date_text, week_start
from clickweave.operators.ordering import count_in_ranges, top_k_per_group, with_next_row


def _views(events: DataFrame, *required: str) -> DataFrame:
    cond = F.col("event_type") == PAGE_VIEW
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return events.where(cond)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users per event date (exact text), all event types."""
    rows = events.where(F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("event_date").agg(F.count_distinct("user_id").alias("active_users"))


def top_pages_daily(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed pages of each day; ties by page in code point order."""
    counts = _views(events, "event_date", "page_url").groupBy("event_date", "page_url").agg(
        F.count(F.lit(1)).alias("view_count"))
    ranked = top_k_per_group(counts, ["event_date"], [F.col("view_count").desc(), F.col("page_url")], n,
                             salt_cols=["page_url"])
    return ranked.select("event_date", "rank", "page_url", "view_count")


def unique_visitors_per_page(events: DataFrame) -> DataFrame:
    """Exact distinct visitors and views per day and page."""
    rows = _views(events, "event_date", "page_url", "user_id")
    return rows.groupBy("event_date", "page_url").agg(
        F.count_distinct("user_id").alias("visitors"), F.count(F.lit(1)).alias("views"))


def user_daily_summary(events: DataFrame) -> DataFrame:
    """Per user and day: events, counts per known type, first and last event time."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
    t = F.col("event_type")
    return rows.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(t == PAGE_VIEW, 1)).alias("page_views"),
        F.count(F.when(t == CLICK, 1)).alias("clicks"),
        F.count(F.when(t == SESSION_START, 1)).alias("starts"),
        F.count(F.when(t == SESSION_END, 1)).alias("ends"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))


def hot_user_share(events: DataFrame) -> DataFrame:
    """Per day, the most active user (ties by smallest id) and its share of events."""
    rows = events.where(F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
    per_user = rows.groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    # The smallest (-count, id) is the most active user; it combines map-side like the sum.
    top = per_user.groupBy("event_date").agg(
        F.sum("n").alias("events"), F.min(F.struct((-F.col("n")).alias("n"), "user_id")).alias("top"))
    return top.select("event_date", "events", F.col("top.user_id").alias("top_user"), (-F.col("top.n")).alias("top_events"),
                      (-F.col("top.n") / F.col("events")).cast("double").alias("top_share"))


def unknown_event_types(events: DataFrame) -> DataFrame:
    """Event type values outside the known four (null included), from JSON-object rows."""
    rows = events.where(F.col("is_object") & ~F.coalesce(F.col("event_type").isin(*KNOWN_EVENT_TYPES), F.lit(False)))
    return rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.min("event_time").alias("first_seen"))


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Messages per broker hour and lateness bucket (broker_time - event_time)."""
    late = F.unix_micros("broker_time") - F.unix_micros("event_time")
    bucket = (F.when(F.col("event_time").isNull(), "no_time")
              .when(late < 0, "ahead")
              .when(late < F.lit(120 * MICROS), "under_2m")
              .when(late < F.lit(300 * MICROS), "2m_to_5m")
              .when(late < F.lit(3600 * MICROS), "5m_to_1h")
              .otherwise("over_1h"))
    hour = F.timestamp_micros(F.floor(F.unix_micros("broker_time") / F.lit(3600 * MICROS)) * F.lit(3600 * MICROS))
    return events.groupBy(hour.alias("hour_start"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages"))


def user_activity_span(lake: DataFrame, stream: DataFrame) -> DataFrame:
    """First and last seen, active days and events per user over lake and stream together."""
    cols = ["user_id", "event_time"]
    both = (lake.select(*cols, F.lit(True).alias("from_lake"))
            .unionByName(stream.select(*cols, F.lit(False).alias("from_lake")))
            .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()))
    return both.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count_distinct(utc_date_text("event_time")).alias("active_days"),
        F.count(F.lit(1)).alias("events"), F.max("from_lake").alias("in_lake"))


def returning_users_weekly(lake: DataFrame, stream: DataFrame) -> DataFrame:
    """Users per first-seen week (cohort) active in each later week, over lake and stream."""
    cols = ["user_id", "event_time"]
    both = (lake.select(*cols).unionByName(stream.select(*cols))
            .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()))
    active = both.groupBy("user_id", week_start("event_time").alias("week")).agg(
        F.min("event_time").alias("first_in_week"))
    # Cohort = earliest active week; one row per user and week, so no raw events are joined.
    w = Window.partitionBy("user_id")
    weeks = active.withColumn("cohort", F.min("week").over(w))
    res = weeks.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_users"))
    return res.select(F.col("cohort").cast("string").alias("cohort_week"),
                      F.col("week").cast("string").alias("activity_week"), "active_users")


def page_transitions(events: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Counts of consecutive page views of a user at most ``max_gap_seconds`` apart."""
    views = _views(events, "user_id", "event_time", "page_url").select("user_id", "event_time", "page_url")
    nxt = with_next_row(views, ["user_id"], ["event_time", "page_url"], "event_time")
    gap = F.unix_micros("next_event_time") - F.unix_micros("event_time")
    pairs = nxt.where(F.col("next_event_time").isNotNull() & (gap <= F.lit(max_gap_seconds * MICROS)))
    return pairs.groupBy(F.col("page_url").alias("from_url"), F.col("next_page_url").alias("to_url")).agg(
        F.count(F.lit(1)).alias("transitions"))


def next_page_model(transitions: DataFrame, top: int = 3) -> DataFrame:
    """Per page, the ``top`` most likely next pages with their transition probability."""
    totals = transitions.groupBy("from_url").agg(F.sum("transitions").alias("_total"))
    ranked = top_k_per_group(transitions, ["from_url"], [F.col("transitions").desc(), F.col("to_url")], top,
                             salt_cols=["to_url"])
    return ranked.join(totals, "from_url").select(
        "from_url", "rank", "to_url", (F.col("transitions") / F.col("_total")).cast("double").alias("probability"))


def checkout_funnel_daily(events: DataFrame) -> DataFrame:
    """Users per day reaching item page, then bag, then payment, then confirmation, in order.

    Each step is the first qualifying view at or after the previous step's time,
    found with a join against one row per (user, day) and a partial aggregate.
    """
    views = _views(events, "user_id", "event_date", "page_url").select("user_id", "event_date", "page_url", "event_time")
    # Only the funnel's pages matter; they are stored once, so that the steps don't decode the events again.
    ensure_checkpoint_dir(views.sparkSession)
    views = views.where(F.col("page_url").startswith("/shop/item/") | F.col("page_url").isin("/bag", "/pay", "/pay/done")).checkpoint()
    key = ["user_id", "event_date"]
    step = views.where(F.col("page_url").startswith("/shop/item/")).groupBy(*key).agg(
        F.min("event_time").alias("t1"))
    reached = step
    for i, url in enumerate(["/bag", "/pay", "/pay/done"], start=2):
        prev = f"t{i - 1}"
        nxt = (views.where(F.col("page_url") == url).join(reached.select(*key, prev), key)
               .where(F.col("event_time") >= F.col(prev)).groupBy(*key).agg(F.min("event_time").alias(f"t{i}")))
        reached = reached.join(nxt, key, "left")
    return reached.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("item_users"), F.count("t2").alias("bag_users"),
        F.count("t3").alias("pay_users"), F.count("t4").alias("done_users"))


def sessions_with_page_views(sessions: DataFrame, events: DataFrame, timeout_seconds: int = 900) -> DataFrame:
    """Each session with the number of its user's page views while it lasted.

    A session lasts from its start to its end, or to start + timeout when it
    timed out; both bounds are inclusive.  Counted with a per-user sweep, not a
    join of views to sessions.
    """
    views = _views(events, "user_id", "event_time").select("user_id", "event_time")
    ranges = sessions.select(
        "user_id", "session_start_time",
        F.col("session_end_time").isNotNull().alias("completed"),
        F.coalesce(F.col("session_end_time"),
                   F.col("session_start_time") + F.make_dt_interval(secs=F.lit(timeout_seconds))).alias("_end"))
    counts = count_in_ranges(views, ranges, ["user_id"], "event_time", ["user_id", "session_start_time", "completed"],
                             "session_start_time", "_end", {"page_views": F.lit(1)})
    return counts.select("user_id", "session_start_time", "completed", F.col("page_views").cast("long"))


def bounce_sessions_daily(with_views: DataFrame) -> DataFrame:
    """Per start date: sessions, bounces (at most one page view) and bounce rate."""
    day = utc_date_text("session_start_time").alias("start_date")
    res = with_views.groupBy(day).agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("page_views") <= 1, 1)).alias("bounces"))
    return res.select("start_date", "sessions", "bounces",
                      (F.col("bounces") / F.col("sessions")).cast("double").alias("bounce_rate"))


def sessions_per_user_daily(sessions: DataFrame) -> DataFrame:
    day = utc_date_text("session_start_time").alias("start_date")
    done = F.col("session_end_time").isNotNull()
    return sessions.groupBy("user_id", day).agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(done, 1)).alias("completed"),
        F.count(F.when(~done, 1)).alias("timed_out"))


def session_completion_daily(sessions: DataFrame) -> DataFrame:
    day = utc_date_text("session_start_time").alias("start_date")
    res = sessions.groupBy(day).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("session_end_time").alias("completed"))
    return res.select("start_date", "sessions", "completed",
                      (F.col("completed") / F.col("sessions")).cast("double").alias("completion_rate"))


def session_duration_stats_daily(sessions: DataFrame) -> DataFrame:
    """Completed session durations per start date: count, mean, min, lower median, max.

    The median is exact: ``percentile_disc`` keeps a count per distinct value, and
    completed durations take few distinct values.
    """
    done = sessions.where(F.col("session_end_time").isNotNull())
    day = utc_date_text("session_start_time").alias("start_date")
    d = F.col("session_duration_seconds")
    return done.groupBy(day).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg(d).cast("double").alias("mean_seconds"),
        F.min(d).alias("min_seconds"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY session_duration_seconds)").cast("long")
        .alias("median_seconds"),
        F.max(d).alias("max_seconds"))


def page_dwell_time_daily(events: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Per day and page: how long users stay before their next page view.

    For every page view followed by the same user's next view within
    ``max_gap_seconds`` (views ordered by time, then page), the dwell time is the
    whole seconds until that next view.  Reports views with a next view, mean,
    lower median and maximum dwell.  The median is exact: dwell times take at
    most ``max_gap_seconds + 1`` distinct values per group.
    """
    views = _views(events, "user_id", "event_time", "page_url").select("user_id", "event_time", "page_url",
                                                                        "event_date")
    nxt = with_next_row(views, ["user_id"], ["event_time", "page_url"], "event_time")
    gap = F.unix_micros("next_event_time") - F.unix_micros("event_time")
    dwell = nxt.where(F.col("next_event_time").isNotNull() & (gap <= F.lit(max_gap_seconds * MICROS))).select(
        "event_date", "page_url", F.floor(gap / F.lit(MICROS)).cast("long").alias("dwell"))
    return dwell.groupBy("event_date", "page_url").agg(
        F.count(F.lit(1)).alias("views"), F.avg("dwell").cast("double").alias("mean_dwell_seconds"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY dwell)").cast("long").alias("median_dwell_seconds"),
        F.max("dwell").alias("max_dwell_seconds"))
