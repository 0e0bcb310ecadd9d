"""clickweave: clickstream analytics on Spark DataFrames.

Raw activity messages are decoded into typed events, then counted in event-time
windows, paired into sessions, written to a date-partitioned lake and to keyed
serving tables.  Every transformation takes and returns DataFrames, so the same
code serves batch backfills and Structured Streaming jobs.
"""

from clickweave.config import build_session, ensure_utc, work_dir

__all__ = ["build_session", "ensure_utc", "work_dir"]
