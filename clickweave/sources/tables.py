"""Batch readers.

Tables are Parquet: one folder (or file) per table.  The lake is partitioned by
``event_date``; reading it with a declared schema keeps ``event_date`` as text,
and a filter on it prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw messages as a broker delivers them.
MESSAGE_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, broker_time timestamp, "
                  "msg_key binary, msg_value binary")
# Parsed events as the lake stores them.
LAKE_SCHEMA = "event_time timestamp, user_id string, page_url string, event_type string, event_date string"
USER_SESSIONS_SCHEMA = ("user_id string, session_start_time timestamp, session_end_time timestamp, "
                        "session_duration_seconds bigint")
PAGE_VIEW_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, page_url string, view_count bigint"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "activity_messages")


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """The event lake with ``event_date`` as text, partitioned or not."""
    return spark.read.schema(LAKE_SCHEMA).parquet(path)


def read_lake_range(spark: SparkSession, path: str, first_date: str, last_date: str) -> DataFrame:
    """Lake rows whose ``event_date`` lies in [first_date, last_date].

    On a partitioned lake the predicate becomes a partition filter, so only the
    folders in the range are listed and read; on a single file it is pushed into
    the Parquet scan.  Null dates are never in a range.
    """
    lake = read_lake(spark, path)
    return lake.where(F.col("event_date").between(F.lit(first_date), F.lit(last_date)))
