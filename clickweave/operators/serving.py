"""Keyed serving tables: upserts, key constraints, audits and repairs.

An upsert replaces the value columns of a key (values are never added) and
inserts unknown keys.  Applied in batch order, the final value of a key is the
row of its last batch, so a sequence of batches reduces to one ``max_by`` per
key over (batch, row order).  A batch delivered twice changes nothing because
its rows are the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import MICROS, floor_time

PAGE_VIEW_KEY = ("window_start", "page_url")
PAGE_VIEW_COLUMNS = ("window_start", "window_end", "page_url", "view_count")


def key_rejection_reason(required: Sequence[str]) -> Column:
    """Name of the first null required column ('null_<column>'), or null when the row is accepted."""
    expr = None
    for c in required:
        cond = F.col(c).isNull()
        expr = F.when(cond, F.lit(f"null_{c}")) if expr is None else expr.when(cond, F.lit(f"null_{c}"))
    return expr


def split_by_key_constraints(rows: DataFrame, required: Sequence[str] = ("window_start", "window_end", "page_url")
                             ) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, rejected rows with ``reason``)."""
    tagged = rows.withColumn("_reason", key_rejection_reason(required))
    accepted = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, rejected


def plain_user_name(user_id: Column) -> Column:
    """A user id without spaces and tabs at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(user_id, F.lit(" \t")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rejected_per_batch(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected_rows"))


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           order_cols: Sequence[str]) -> DataFrame:
    """The table after applying ``updates`` in ``order_cols`` order as keyed upserts.

    The latest update of a key replaces ``update_cols``; other columns of an
    existing row stay; keys without updates keep their rows.  One aggregation
    over the union, combined map-side, so a hot key costs one row per task.
    """
    keys, update_cols = list(keys), list(update_cols)
    other = [c for c in current.columns if c not in keys and c not in update_cols]
    cols = [*update_cols, *other]
    order = F.struct(F.lit(1).alias("_src"), *[F.col(c) for c in order_cols])
    stored = current.select(*keys, F.struct(*cols).alias("v"), F.lit(None).alias("_o").cast(
        updates.select(order.alias("o")).schema["o"].dataType), F.lit(0).alias("_src"))
    fresh = updates.select(*keys, F.struct(*[F.col(c) for c in update_cols],
                                           *[F.lit(None).cast(current.schema[c].dataType).alias(c) for c in other]
                                           ).alias("v"), order.alias("_o"), F.lit(1).alias("_src"))
    both = stored.unionByName(fresh)
    res = both.groupBy(*keys).agg(
        F.max_by("v", F.struct("_src", "_o")).alias("latest"),
        F.max_by("v", F.when(F.col("_src") == 0, F.lit(1))).alias("stored"))
    kept = {c: (F.col("latest." + c) if c in update_cols
                else F.coalesce(F.col("stored." + c), F.col("latest." + c))) for c in cols}
    return res.select(*[F.col(c) if c in keys else kept[c].alias(c) for c in current.columns])


def apply_view_count_batches(table: DataFrame, batches: DataFrame) -> DataFrame:
    """Page-view serving table after applying update batches in batch order.

    Null keys are rejected; in a batch the row with the largest row_seq wins;
    repeated deliveries are harmless because they repeat (batch_id, row_seq).
    """
    accepted, _ = split_by_key_constraints(batches)
    return upsert(table.select(*PAGE_VIEW_COLUMNS), accepted, PAGE_VIEW_KEY, ("window_end", "view_count"),
                  ("batch_id", "row_seq"))


def batch_row_counts(batches: DataFrame) -> DataFrame:
    """Rows per batch id from the first to the last id, empty ids included."""
    per = batches.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_distinct("row_seq").alias("distinct_rows"))
    ids = batches.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("batch_id"))
    res = ids.join(per, "batch_id", "left")
    delivered = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long")
    return res.select("batch_id", delivered.alias("delivered_rows"), distinct.alias("distinct_rows"),
                      (delivered > distinct).alias("redelivered"), (delivered == 0).alias("empty"))


def table_preview(table: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """First ``n`` rows in a fixed key order (a top-n; only n rows leave each task)."""
    return table.orderBy(*order).limit(n)


def recount_page_views(lake: DataFrame, first: str, end_exclusive: str) -> DataFrame:
    """Page views per minute and page from the lake, for windows starting in [first, end)."""
    views = lake.where((F.col("event_type") == "page_view") & F.col("event_time").isNotNull()
                       & F.col("page_url").isNotNull())
    start = floor_time("event_time", 60)
    first, end = F.lit(first).cast("timestamp"), F.lit(end_exclusive).cast("timestamp")
    # The plain bounds on event_time reach the Parquet scan; windows that begin before `first` are cut after.
    views = views.where((F.col("event_time") >= first) & (F.col("event_time") < end + F.expr("INTERVAL 1 MINUTE"))
                        & (start >= first) & (start < end))
    counts = views.groupBy(start.alias("window_start"), "page_url").agg(F.count(F.lit(1)).alias("view_count"))
    return counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                         "page_url", "view_count")


def _in_range(first: str, end_exclusive: str) -> Column:
    ws = F.col("window_start")
    return (ws >= F.lit(first).cast("timestamp")) & (ws < F.lit(end_exclusive).cast("timestamp"))


def repair_page_views(table: DataFrame, lake: DataFrame, first: str, end_exclusive: str) -> DataFrame:
    """Serving table with the windows in [first, end) replaced by the lake recount."""
    outside = table.select(*PAGE_VIEW_COLUMNS).where(~_in_range(first, end_exclusive))
    return outside.unionByName(recount_page_views(lake, first, end_exclusive))


def serving_count_audit(table: DataFrame, lake: DataFrame, first: str, end_exclusive: str) -> DataFrame:
    """Windows and pages in [first, end) whose served count differs from the lake recount."""
    served = table.where(_in_range(first, end_exclusive)).select(
        *PAGE_VIEW_KEY, F.col("view_count").alias("served_count"))
    recount = recount_page_views(lake, first, end_exclusive).select(*PAGE_VIEW_KEY, F.col("view_count").alias("lake_count"))
    both = served.join(recount, list(PAGE_VIEW_KEY), "full_outer")
    lake_count = F.coalesce(F.col("lake_count"), F.lit(0)).cast("long")
    differs = F.col("served_count").isNull() | (F.col("served_count") != lake_count)
    return both.where(differs).select(*PAGE_VIEW_KEY, "served_count", lake_count.alias("lake_count"))


def session_table_audit(table: DataFrame, timeout_seconds: int = 900) -> DataFrame:
    """Rows of the latest-session table that break the session rules, with the first rule broken."""
    s, e, d = F.col("session_start_time"), F.col("session_end_time"), F.col("session_duration_seconds")
    us = F.unix_micros(e) - F.unix_micros(s)
    whole = F.when(us >= 0, F.floor(us / F.lit(MICROS))).otherwise(-F.floor(-us / F.lit(MICROS)))
    rule = (F.when(s.isNull(), "null_start")
            .when(e.isNull() & ~d.eqNullSafe(F.lit(timeout_seconds)), "timeout_duration")
            .when(e.isNotNull() & (e < s), "end_before_start")
            .when(e.isNotNull() & (us > F.lit(timeout_seconds * MICROS)), "over_timeout")
            .when(e.isNotNull() & ~d.eqNullSafe(whole), "wrong_duration"))
    return table.select("user_id", rule.alias("rule"), s, e, d).where(F.col("rule").isNotNull())
