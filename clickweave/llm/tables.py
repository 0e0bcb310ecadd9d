"""Tables that several steps read, and row numbers that don't need a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import work_dir

# Bits of monotonically_increasing_id that hold the row's place in its partition.
_ROW_BITS = 33


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, for tables that several steps read."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds ``position``, from 0 in each group by ``order``, and ``group_rows``, the group's size.

    Rows are range-partitioned by group and order and counted within their partition; a
    table with one row for each partition and group then gives the offsets.  A group that
    holds a large part of all rows therefore spreads over many tasks.  ``group`` must not be
    null; rows that are equal in ``order`` are numbered in any order.
    """
    place = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "place", F.monotonically_increasing_id())
    # Written before it is counted, so that counts and rows come from the same partitions.
    placed = stored(place, "numbered-rows").withColumn("part", F.shiftright("place", _ROW_BITS))
    counts = placed.groupBy("part", group).agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("n"))
    parts = Window.partitionBy(group)
    earlier = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", group, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_place")).alias("offset"),
                            F.sum("n").over(parts).alias("group_rows"))
    return placed.join(offsets, ["part", group]).withColumn("position", F.col("place") + F.col("offset")).drop(
        "part", "place", "offset")
