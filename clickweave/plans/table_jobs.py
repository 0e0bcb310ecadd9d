"""Upkeep of the serving tables and the event lake, as versioned tables (see ``sources.versioned``).

Every change is one commit: readers see the table before it or after it.  The tables of
the data folder are taken over into versioned ones in a new folder first, and stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import ensure_utc, work_dir
from clickweave.functions.times import utc_date_text
from clickweave.operators import lake as lake_ops
from clickweave.operators import serving, sketches
from clickweave.operators.parsing import parse_events
from clickweave.sources.tables import (
    LAKE_SCHEMA, PAGE_VIEW_COUNTS_SCHEMA, USER_SESSIONS_SCHEMA, read_lake, read_messages, read_table, table_path)
from clickweave.sources.versioned import REJECTED, VersionedTable

BATCH_ORDER = "batch_id long, row_seq long"
ACTIVE_USERS_SCHEMA = "window_start timestamp, window_end timestamp, active_user_count long"
# Windows that both the page-view table and the lake cover.
OVERLAP_FIRST = "2024-03-02 00:00:00"
OVERLAP_END = "2024-03-04 00:00:00"
# Update batches between two rounds of upkeep.
BATCHES_PER_ROUND = 60
# Parts of the latest-session table; a change of a few users rewrites a few of them.
SESSION_PARTS = 64


class ServingTable:
    """A keyed table of windows, stored by day, to which numbered update batches are applied in order."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], required: Sequence[str]):
        self.keys, self.required = list(keys), list(required)
        self.stored = VersionedTable(spark, path, f"{schema}, window_date string", "window_date", BATCH_ORDER)
        self.columns = [c for c in self.stored.columns if c != "window_date"]

    def load(self, rows: DataFrame) -> None:
        """Commits ``rows``, one for each key, as the whole table."""
        self.stored.replace_partitions(rows.select(*self.columns, utc_date_text("window_start").alias("window_date")))

    def apply(self, batches: DataFrame, last_batch: int) -> None:
        """Commits update batches up to ``last_batch`` at once; batches applied before are left out.

        Rows that lack a required value are set aside with their batch number.
        """
        done = self.stored.current().progress
        fresh = batches.where(F.lit(True) if done is None else F.col("batch_id") > done)
        day = F.when(serving.key_rejection_reason(self.required).isNull(), utc_date_text("window_start")).otherwise(REJECTED)
        self.stored.append(fresh.withColumn("window_date", day), last_batch)

    def newest(self, rows: DataFrame) -> DataFrame:
        """One row for each key: that of its last batch and, in a batch, of the largest ``row_seq``."""
        values = [c for c in self.columns if c not in self.keys]
        age = F.struct(F.coalesce("batch_id", F.lit(-(1 << 63))).alias("batch_id"), "row_seq")
        latest = rows.groupBy("window_date", *self.keys).agg(F.max_by(F.struct(*values), age).alias("latest"))
        return latest.select("window_date", *self.keys, "latest.*")

    def upkeep(self) -> None:
        """Stores one row for each key of the days that batches have changed."""
        self.stored.upkeep(self.newest)

    def read(self) -> DataFrame:
        return self.stored.merged(self.newest).select(*self.columns)

    def rejected_per_batch(self) -> DataFrame:
        """batch_id and rejected_rows of all applied batches with rejected rows."""
        return serving.rejected_per_batch(self.stored.rejected())


def page_view_table(spark: SparkSession, path: str) -> ServingTable:
    return ServingTable(spark, path, PAGE_VIEW_COUNTS_SCHEMA, serving.PAGE_VIEW_KEY, ("window_start", "window_end", "page_url"))


def active_user_table(spark: SparkSession, path: str) -> ServingTable:
    return ServingTable(spark, path, ACTIVE_USERS_SCHEMA, ("window_start",), ("window_start", "window_end"))


def _loaded(spark: SparkSession, data_dir: str, name: str, table: Callable[[SparkSession, str], ServingTable]) -> ServingTable:
    found = table(ensure_utc(spark), work_dir(spark, name))
    found.load(read_table(spark, data_dir, name))
    return found


def _apply_backlog(table: ServingTable, batches: DataFrame) -> DataFrame:
    """Applies all batches in one commit and returns the table; without a batch, nothing is written."""
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is not None:
        table.apply(batches, last)
    return table.read()


def upsert_view_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-view serving table after its update batches, applied in order and each as a whole."""
    return _apply_backlog(_loaded(spark, data_dir, "page_view_counts", page_view_table), read_table(spark, data_dir, "view_count_batches"))


def active_user_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active-user serving table after its update batches, applied in order and each as a whole."""
    return _apply_backlog(_loaded(spark, data_dir, "active_users", active_user_table), read_table(spark, data_dir, "active_user_batches"))


def key_constraint_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the page-view update batches; returns the rows that the table set aside, with the reason."""
    table = _loaded(spark, data_dir, "page_view_counts", page_view_table)
    _apply_backlog(table, read_table(spark, data_dir, "view_count_batches"))
    return table.stored.rejected().select("batch_id", "row_seq", serving.key_rejection_reason(table.required).alias("reason"))


def rejected_rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rows per batch that the page-view table set aside."""
    table = _loaded(spark, data_dir, "page_view_counts", page_view_table)
    _apply_backlog(table, read_table(spark, data_dir, "view_count_batches"))
    return table.rejected_per_batch()


def repair_page_views_from_lake(spark: SparkSession, data_dir: str, first: str = OVERLAP_FIRST, end_exclusive: str = OVERLAP_END
                                ) -> DataFrame:
    """The page-view table with the windows in [first, end) recounted from the lake; other days keep their files."""
    table = _loaded(spark, data_dir, "page_view_counts", page_view_table)
    days = [f for f in table.stored.current().base if first[:10] <= (table.stored.write_and_value(f)[1] or "") <= end_exclusive[:10]]
    lake = read_lake(spark, table_path(data_dir, "lake_events"))
    repaired = serving.repair_page_views(table.stored.read_folders(days), lake, first, end_exclusive)
    table.stored.replace_partitions(repaired.withColumn("window_date", utc_date_text("window_start")), days)
    return table.read()


def page_view_table_upkeep(spark: SparkSession, data_dir: str, batches_per_round: int = BATCHES_PER_ROUND) -> DataFrame:
    """Applies the page-view update batches round by round with upkeep after each; reports the table's size then.

    A round costs as much as the days that its batches touch, however large the table is: a
    day's rows are counted once for each time it was written.
    """
    table = _loaded(spark, data_dir, "page_view_counts", page_view_table)
    batches = read_table(spark, data_dir, "view_count_batches")
    number = F.floor(F.col("batch_id") / batches_per_round)
    rounds = batches.groupBy(number.alias("round")).agg(F.max("batch_id").alias("last")).orderBy("round").collect()
    versions = []
    for round_, last in rounds:
        table.apply(batches.where(F.col("batch_id").between(round_ * batches_per_round, last)), last)
        table.upkeep()
        versions.append((round_, table.stored.current().base))
    folders = table.stored.read_folders(sorted({folder for _, base in versions for folder in base}))
    sizes = folders.groupBy("write", "window_date").agg(F.count(F.lit(1)).alias("table_rows"), F.sum("view_count").alias("views"))
    held = spark.createDataFrame([(round_, *table.stored.write_and_value(f)) for round_, base in versions for f in base],
                                 "round long, write string, window_date string")
    # The left side keeps rounds in which the table was still empty.
    every = spark.createDataFrame([(round_,) for round_, _ in versions], "round long")
    found = every.join(held.join(sizes, ["write", "window_date"]), "round", "left")
    return found.groupBy("round").agg(F.coalesce(F.sum("table_rows"), F.lit(0)).alias("table_rows"),
                                      F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"))


# --- the event lake ------------------------------------------------------------------------------

def event_lake(spark: SparkSession, path: str) -> VersionedTable:
    """A versioned event lake, partitioned by event date."""
    return VersionedTable(spark, path, LAKE_SCHEMA, "event_date")


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event lake rewritten with each date's files merged by size and events that were written twice removed.

    Later appends to the versioned lake are folded in by ``VersionedTable.upkeep`` with the same
    rule, which rewrites only their dates.
    """
    lake = event_lake(ensure_utc(spark), work_dir(spark, "lake"))
    lake.replace_partitions(lake_ops.without_repeats(read_lake(spark, table_path(data_dir, "lake_events"))))
    return lake.read()


def erase_from(table: VersionedTable, users: Sequence[str]) -> DataFrame:
    """Removes all rows of ``users`` and returns, by partition, how many went and how many stay.

    A first pass over user ids finds the partitions with such rows; only those are written anew.
    """
    theirs = F.coalesce(serving.plain_user_name(F.col("user_id")).isin(*users), F.lit(False))
    before = table.current()
    counts = table.read(before).groupBy(table.partition).agg(
        F.count_if(theirs).alias("removed_rows"), F.count_if(~theirs).alias("kept_rows"))
    found = {row[0]: row for row in counts.collect()}
    affected = [folder for folder in before.base if found[table.write_and_value(folder)[1]]["removed_rows"]]
    if affected:
        table.replace_partitions(table.read_folders(affected).where(~theirs), affected)
    return table.spark.createDataFrame(list(found.values()), counts.schema)


def erase_users(spark: SparkSession, data_dir: str, users: Sequence[str] = ("user_3", "user_7")) -> DataFrame:
    """Erases users from the event lake and the latest-session table; reports rows removed and kept by partition."""
    ensure_utc(spark)
    lake = event_lake(spark, work_dir(spark, "lake"))
    lake.replace_partitions(read_lake(spark, table_path(data_dir, "lake_events")))
    sessions = VersionedTable(spark, work_dir(spark, "user_sessions"), f"{USER_SESSIONS_SCHEMA}, part string", "part")
    part = F.pmod(F.xxhash64("user_id"), F.lit(SESSION_PARTS)).cast("string")
    sessions.replace_partitions(read_table(spark, data_dir, "user_sessions").withColumn("part", part))
    return erasure_report(erase_from(lake, users), erase_from(sessions, users))


def erasure_report(lake: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row for each date of the lake, and one for the latest-session table as a whole."""
    whole = sessions.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("removed_rows", "kept_rows")])
    return lake.select(F.lit("lake_events").alias("table_name"), "event_date", "removed_rows", "kept_rows").unionByName(
        whole.select(F.lit("user_sessions").alias("table_name"), F.lit(None).cast("string").alias("event_date"), "removed_rows", "kept_rows"))


# --- stored sketches -----------------------------------------------------------------------------

class UserSketches:
    """A stored table of hourly distinct-user sketches that grows by merging, so that no event is read twice."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = VersionedTable(spark, path, "hour_start timestamp, sketch binary, event_date string", "event_date")

    def add(self, events: DataFrame) -> None:
        """Commits the sketches of further events; only days that these events touch are written."""
        hours = sketches.hourly_user_sketches(events)
        self.stored.append(hours.withColumn("event_date", utc_date_text("hour_start")))
        self.stored.upkeep(lambda rows: rows.groupBy("event_date", "hour_start").agg(F.hll_union_agg("sketch").alias("sketch")))

    def active_users(self) -> DataFrame:
        """Daily and weekly active users, estimated from the stored sketches alone."""
        return sketches.active_users_from_sketches(self.stored.read())


def daily_active_users_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores an hourly distinct-user sketch of the topic; daily and weekly active users merged from those."""
    table = UserSketches(ensure_utc(spark), work_dir(spark, "user-sketches"))
    table.add(parse_events(read_messages(spark, data_dir)))
    return table.active_users()
