"""Pairing of session markers on a watermarked stream, in Spark's own windowed state.

Markers of one user arrive out of order across micro-batches.  Those within the timeout of each other wait
together in a session window, which Spark closes when the watermark has passed the timeout of its last start.
Then no marker can join them any more, and the rules of the batch sessionizer are applied in time order
(starts before ends on ties), so a stream and a batch over the same kept markers give the same sessions.

A very active user always has a marker within the timeout, so one window would never close.  Windows are
therefore kept for each hour in which a session starts.  The markers up to a timeout after the hour take part in it
too, as they can end or supersede its last sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import MICROS

SESSION_SCHEMA = ("user_id string, session_start_time timestamp, session_end_time timestamp, "
                  "session_duration_seconds long")
HOUR = 3600 * MICROS


def pair_markers(markers: DataFrame, timeout_seconds: int) -> DataFrame:
    """Sessions of ``markers`` (user_id, event_time with a watermark, at in microseconds, is_end), each once it is final."""
    limit = F.lit(timeout_seconds * MICROS)
    hour = F.call_function("div", F.col("at") - F.pmod("at", F.lit(HOUR)), F.lit(HOUR))
    first_hour = F.call_function("div", F.col("at") - limit - F.pmod(F.col("at") - limit, F.lit(HOUR)), F.lit(HOUR))
    # A start waits for the next marker until its timeout; all else is there to be found by it.
    wait = (F.when((F.col("is_end") == 0) & (F.col("hour") == hour), f"{timeout_seconds * 1000 + 1} milliseconds")
            .otherwise("1 millisecond"))
    together = (markers.withColumn("hour", F.explode(F.sequence(first_hour, hour)))
                .groupBy("user_id", "hour", F.session_window("event_time", wait))
                .agg(F.sort_array(F.collect_list(F.struct("at", "is_end"))).alias("markers")))

    def with_next(marker: Column, i: Column) -> Column:
        following = F.get("markers", i + 1)
        gap = following["at"] - marker["at"]
        return F.struct(marker["at"].alias("start"), marker["is_end"].alias("is_end"), following["is_end"].alias("next_is_end"),
                        F.when(gap <= limit, gap).alias("gap"))

    starts = together.select("user_id", "hour", F.explode(F.transform("markers", with_next)).alias("s")).select("user_id", "hour", "s.*")
    # A start that another one follows in time is superseded.
    starts = starts.where((F.col("is_end") == 0) & (F.col("start") >= F.col("hour") * HOUR) & (F.col("start") < (F.col("hour") + 1) * HOUR)
                          & (F.col("gap").isNull() | (F.col("next_is_end") == 1)))
    return starts.select(
        "user_id", F.timestamp_micros("start").alias("session_start_time"),
        F.timestamp_micros(F.col("start") + F.col("gap")).alias("session_end_time"),
        F.coalesce(F.call_function("div", F.col("gap"), F.lit(MICROS)), F.lit(timeout_seconds)).cast("long").alias("session_duration_seconds"))
