"""Per-key ordered operations that stay balanced when one key is very hot.

A window partitioned by user alone sends all of a user's rows to one task; if
one user sends a third of all events, that task holds a third of the data.  The
helpers here partition by (key, time bucket) instead.  Work that crosses a bucket
edge is finished with a small table of one row per (key, bucket), whose size is
bounded by the time span, not by the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import ORDER_BUCKET_SECONDS
from clickweave.functions.times import MICROS

_B = "_order_bucket"


def time_bucket(ts: Column | str, seconds: int = ORDER_BUCKET_SECONDS) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * MICROS))


def with_next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                  prefix: str = "next_", bucket_seconds: int = ORDER_BUCKET_SECONDS) -> DataFrame:
    """Add ``prefix + c`` for each column in ``order``: the values of the row that
    follows in (keys, order) order, or nulls for a key's last row.

    ``order`` must start with ``time_col`` (non-null) and fully determine the
    order up to identical rows.
    """
    keys, order = list(keys), list(order)
    row = F.struct(*[F.col(c) for c in order])
    in_bucket = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in order])
    local = (df.withColumn(_B, time_bucket(time_col, bucket_seconds))
             .withColumn("_next", F.lead(row).over(in_bucket))
             .withColumn("_head", F.first(row).over(in_bucket)))
    # Only the last row of a bucket looks further: to the first row of the key's next bucket.
    # Both branches read the same shuffle, and one row per (key, bucket) is shuffled again.
    last = local.where(F.col("_next").isNull()).withColumn("_next", F.lead("_head").over(Window.partitionBy(*keys).orderBy(_B)))
    rows = local.where(F.col("_next").isNotNull()).unionByName(last)
    return rows.select(*df.columns, *[F.col("_next").getField(c).alias(prefix + c) for c in order])


def with_next_match(df: DataFrame, keys: Sequence[str], time_col: str, matches: Column, name: str,
                    bucket_seconds: int = ORDER_BUCKET_SECONDS) -> DataFrame:
    """Add ``name``: the time of the key's first row at or after this one for which ``matches`` holds, or null."""
    keys = list(keys)
    # Read backwards, the least matching time so far is the nearest one; rows at the same time count as peers.
    in_bucket = Window.partitionBy(*keys, _B).orderBy(F.col(time_col).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn(_B, time_bucket(time_col, bucket_seconds)).withColumn(
        "_match", F.min(F.when(matches, F.col(time_col))).over(in_bucket))
    # One row per (key, bucket): the first match in the buckets after it.
    after = Window.partitionBy(*keys).orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = local.groupBy(*keys, _B).agg(F.min("_match").alias("_first")).select(*keys, _B, F.min("_first").over(after).alias("_later"))
    return local.join(later, [*keys, _B], "left").select(*df.columns, F.coalesce("_match", "_later").alias(name))


def count_in_ranges(points: DataFrame, ranges: DataFrame, keys: Sequence[str], point_time: str,
                    range_ids: Sequence[str], range_start: str, range_end: str,
                    measures: dict[str, Column], bucket_seconds: int = ORDER_BUCKET_SECONDS) -> DataFrame:
    """For each range, sum point measures with range_start <= point_time <= range_end.

    Measures must be non-negative.  ``points`` and ``ranges`` share ``keys``; a point only counts for ranges of
    its own key.  Instead of joining points to ranges (which pairs every point
    with every overlapping range), points and range edges are merged into one
    time-ordered sweep per key with running sums; a range's count is the running
    sum at its end minus the running sum just before its start.  Returns
    ``range_ids`` plus one column per measure.
    """
    keys, range_ids = list(keys), list(range_ids)
    names = list(measures)
    pts = points.select(
        *[F.col(k) for k in keys], F.col(point_time).alias("_t"), F.lit(1).alias("_edge"),
        F.lit(None).cast(ranges.select(F.struct(*range_ids).alias("r")).schema["r"].dataType).alias("_rid"),
        *[measures[n].cast("long").alias(n) for n in names])
    edges = ranges.select(
        *[F.col(k) for k in keys], F.struct(*range_ids).alias("_rid"),
        F.explode(F.array(
            F.struct(F.col(range_start).alias("_t"), F.lit(0).alias("_edge")),
            F.struct(F.col(range_end).alias("_t"), F.lit(2).alias("_edge")))).alias("_e"))
    edges = edges.select(*keys, F.col("_e._t").alias("_t"), F.col("_e._edge").alias("_edge"), "_rid",
                         *[F.lit(0).cast("long").alias(n) for n in names])
    sweep = pts.unionByName(edges).withColumn(_B, time_bucket("_t", bucket_seconds))
    in_bucket = (Window.partitionBy(*keys, _B).orderBy("_t", "_edge")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = sweep.select(*keys, _B, "_t", "_edge", "_rid",
                           *[F.sum(n).over(in_bucket).alias(n) for n in names])
    # Points of a key's earlier buckets, from one row per (key, bucket) holding a point or an
    # edge.  Measures are non-negative, so a bucket's total is its largest running sum; taking
    # it from the windowed rows reuses their partitioning.
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (running.groupBy(*keys, _B)
               .agg(*[F.max(n).alias(n) for n in names])
               .select(*keys, _B, *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias("_off_" + n) for n in names]))
    at_edges = running.where(F.col("_edge") != 1).join(offsets, on=[*keys, _B], how="left")
    signed = {n: (F.col(n) + F.coalesce(F.col("_off_" + n), F.lit(0)))
              * F.when(F.col("_edge") == 2, F.lit(1)).otherwise(F.lit(-1)) for n in names}
    per_range = at_edges.groupBy("_rid").agg(*[F.sum(signed[n]).alias(n) for n in names])
    return per_range.select(*[F.col("_rid").getField(c).alias(c) for c in range_ids], *names)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64, salt_cols: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (a strict total order), with their rank.

    A group with very many rows (a day with millions of distinct pages) is first
    cut to ``k`` rows within each of ``salt_buckets`` hash slices of ``salt_cols``;
    only those survivors are ranked per group, so no task sorts a whole group.
    """
    groups = list(groups)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets)) if salt_cols else F.lit(0)
    sliced = df.withColumn("_slice", salt)
    local = Window.partitionBy(*groups, "_slice").orderBy(*order)
    survivors = sliced.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_slice")
    ranked = survivors.withColumn(rank_col, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))
