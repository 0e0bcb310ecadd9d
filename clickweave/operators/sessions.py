"""Sessions delimited by start and end markers.

Rules, per user, over markers ordered by event time with starts before ends on
ties: each start ``s`` looks at the user's next marker ``n``.

* ``n`` is an end within the timeout: completed ``(s, n, whole seconds n - s)``;
* ``n`` is a start within the timeout: ``s`` is superseded and gives no row;
* otherwise, or with no next marker: timed out ``(s, null, timeout)``.

With ``timeout_seconds=None`` only completed pairs of any length are returned.
Page views and clicks never extend a session.  Gap-based session windows would
give the wrong answer, because sessions are bounded by markers, not idleness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import SESSION_END, SESSION_START, SESSION_TIMEOUT_SECONDS, ensure_checkpoint_dir
from clickweave.functions.times import MICROS, micros_between, seconds_between
from clickweave.operators.ordering import with_next_row

SESSION_COLUMNS = ("user_id", "session_start_time", "session_end_time", "session_duration_seconds")


def user_activity(events: DataFrame, materialize: bool = True) -> DataFrame:
    """The narrow rows that session reports need: (user_id, event_time, event_type) with both set.

    Reports that pair sessions with page views read events twice; writing these
    narrow rows once to the checkpoint folder means the raw payloads are decoded
    once, and the write also cuts the lineage.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", "event_time", "event_type")
    if not materialize:
        return rows
    ensure_checkpoint_dir(events.sparkSession)
    return rows.checkpoint(eager=True)


def session_markers(events: DataFrame, user_col: str = "user_id", time_col: str = "event_time") -> DataFrame:
    """Start and end markers with a user and a time: (user_id, event_time, is_end)."""
    return (events
            .where(F.col("event_type").isin(SESSION_START, SESSION_END)
                   & F.col(user_col).isNotNull() & F.col(time_col).isNotNull())
            .select(F.col(user_col).alias("user_id"), F.col(time_col).alias("event_time"),
                    (F.col("event_type") == SESSION_END).cast("int").alias("is_end")))


def starts_with_next_marker(markers: DataFrame) -> DataFrame:
    """Each start with the time and kind of the same user's next marker."""
    nxt = with_next_row(markers, ["user_id"], ["event_time", "is_end"], "event_time")
    return nxt.where(F.col("is_end") == 0).select(
        "user_id", F.col("event_time").alias("start_time"),
        F.col("next_event_time").alias("next_time"), F.col("next_is_end").alias("next_is_end"))


def sessions_from_starts(starts: DataFrame, timeout_seconds: int | None = SESSION_TIMEOUT_SECONDS) -> DataFrame:
    """Apply the session rules to starts that carry their next marker."""
    gap = micros_between("start_time", "next_time")
    ended = F.col("next_is_end") == 1
    if timeout_seconds is None:
        return starts.where(ended).select(
            "user_id", F.col("start_time").alias("session_start_time"),
            F.col("next_time").alias("session_end_time"),
            seconds_between("start_time", "next_time").alias("session_duration_seconds"))
    within = F.col("next_time").isNotNull() & (gap <= F.lit(timeout_seconds * MICROS))
    completed = ended & within
    superseded = ~ended & within
    return starts.where(~superseded | F.col("next_time").isNull()).select(
        "user_id", F.col("start_time").alias("session_start_time"),
        F.when(completed, F.col("next_time")).cast("timestamp").alias("session_end_time"),
        F.when(completed, seconds_between("start_time", "next_time"))
        .otherwise(F.lit(timeout_seconds)).cast("long").alias("session_duration_seconds"))


def sessionize(events: DataFrame, timeout_seconds: int | None = SESSION_TIMEOUT_SECONDS) -> DataFrame:
    """Sessions of complete (batch) input; see the module rules."""
    return sessions_from_starts(starts_with_next_marker(session_markers(events)), timeout_seconds)


def latest_sessions(sessions: DataFrame) -> DataFrame:
    """Each user's session with the greatest start time (a map-side combined max_by)."""
    latest = sessions.groupBy("user_id").agg(
        F.max_by(F.struct(*SESSION_COLUMNS[1:]), F.col("session_start_time")).alias("s"))
    return latest.select("user_id", *[F.col("s." + c).alias(c) for c in SESSION_COLUMNS[1:]])


def merge_latest_sessions(current: DataFrame, sessions: DataFrame) -> DataFrame:
    """The latest-session table after merging new sessions.

    Users with a new session get their latest one, replacing the whole row; other
    rows stay.  Done as one keyed aggregation over the union (no join), where a
    new row outranks the stored one.
    """
    cols = [F.col(c) for c in SESSION_COLUMNS[1:]]
    stored = current.select("user_id", F.struct(*cols).alias("s"),
                            F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("_start"))
    fresh = sessions.select("user_id", F.struct(*cols).alias("s"),
                            F.lit(1).alias("_src"), F.col("session_start_time").alias("_start"))
    merged = stored.unionByName(fresh).groupBy("user_id").agg(
        F.max_by("s", F.struct("_src", "_start")).alias("s"))
    return merged.select("user_id", *[F.col("s." + c).alias(c) for c in SESSION_COLUMNS[1:]])


def open_sessions(events: DataFrame, timeout_seconds: int = SESSION_TIMEOUT_SECONDS) -> DataFrame:
    """Sessions still open at the end of the input, with their timeout deadline.

    A user's last marker (by time, ends after starts on ties) is a start no older
    than the timeout relative to the latest marker time overall.
    """
    markers = session_markers(events)
    last = markers.groupBy("user_id").agg(F.max(F.struct("event_time", "is_end")).alias("m"))
    # The latest of the users' last markers is the latest of all; both read one aggregate.
    latest_time = last.select(F.max("m.event_time")).scalar()
    return last.where(
        (F.col("m.is_end") == 0)
        & (micros_between(F.col("m.event_time"), latest_time) <= F.lit(timeout_seconds * MICROS))
    ).select("user_id", F.col("m.event_time").alias("session_start_time"),
             (F.col("m.event_time") + F.make_dt_interval(secs=F.lit(timeout_seconds))).alias("deadline"))


def session_timeout_sweep(events: DataFrame, timeouts_minutes=(5, 15, 30, 60, 1440)) -> DataFrame:
    """Completed and timed-out session counts for several timeouts.

    The next marker of each start does not depend on the timeout, so it is found
    once; each start is then classified under every timeout.
    """
    starts = starts_with_next_marker(session_markers(events))
    gap = micros_between("start_time", "next_time")
    per = starts.select(gap.alias("gap"), "next_is_end", "next_time",
                        F.explode(F.array(*[F.lit(m) for m in timeouts_minutes])).alias("timeout_minutes"))
    limit = F.col("timeout_minutes").cast("long") * F.lit(60 * MICROS)
    within = F.col("next_time").isNotNull() & (F.col("gap") <= limit)
    completed = within & (F.col("next_is_end") == 1)
    superseded = within & (F.col("next_is_end") == 0)
    secs = F.when(F.col("gap") >= 0, F.floor(F.col("gap") / F.lit(MICROS)))
    res = per.where(~superseded).groupBy("timeout_minutes").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(completed, 1)).alias("completed"),
        F.count(F.when(~completed, 1)).alias("timed_out"),
        F.avg(F.when(completed, secs)).alias("mean_completed_seconds"))
    return res.select(F.col("timeout_minutes").cast("int"), "sessions", "completed", "timed_out",
                      "mean_completed_seconds")
