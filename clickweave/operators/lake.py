"""Reports over the date-partitioned event lake, and its upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lake_partition_counts(lake: DataFrame) -> DataFrame:
    """Per event_date (null included): rows, distinct users, first and last event time."""
    return lake.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_id").alias("user_count"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))


def lake_daily_event_mix(lake: DataFrame) -> DataFrame:
    """Rows and distinct users per (event_date, event_type), nulls kept as groups."""
    return lake.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def without_repeats(lake: DataFrame) -> DataFrame:
    """The lake with one row for each event that was written more than once.

    Rows that are equal in all columns are one event.  Those without a time can't be told apart
    and all stay: each gets a number of its own among the columns compared.
    """
    own = F.when(F.col("event_time").isNull(), F.monotonically_increasing_id())
    return lake.withColumn("apart", own).dropDuplicates().drop("apart")
