"""Streaming sinks: keyed upsert tables, the event lake and the enriched feed.

The upsert table lives in Parquet.  Each micro-batch is reduced to one row per
key and written, as one Spark job, to its own ``batch_id=N`` folder with
overwrite, so a retried batch replaces its own output and changes nothing.  The
current table is the base table plus every batch folder, reduced to the latest
row per key.  Rows with a null key are rejected and counted, never written.
Failures propagate, so Spark retries the batch from its checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.serving import split_by_key_constraints

log = logging.getLogger("clickweave.sinks")


@dataclass
class UpsertTable:
    """A keyed table updated by micro-batches.

    ``order_col`` picks the newest row of a key within one batch; ``required``
    are the columns a row must have to be accepted (the key constraints).
    """

    path: str
    keys: Sequence[str]
    columns: Sequence[str]
    order_col: str | None = None
    required: Sequence[str] = ()
    base: DataFrame | None = None
    rejected: dict = field(default_factory=dict)
    written: dict = field(default_factory=dict)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        required = list(self.required or self.keys)
        # Stored once: counting and writing would otherwise run the stateful query twice.
        batch = batch.persist()
        try:
            lacks_key = F.array_contains(F.array(*[F.col(c).isNull() for c in required]), True)
            rows, rejected = batch.agg(F.count(F.lit(1)), F.count_if(lacks_key)).first()
            self.written[batch_id], self.rejected[batch_id] = rows - rejected, rejected
            if rows > rejected:
                accepted, _ = split_by_key_constraints(batch, required)
                cols = [c for c in self.columns if c not in self.keys]
                order = F.col(self.order_col) if self.order_col else F.lit(0)
                (accepted.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), order).alias("r"))
                 .select(*[F.col(c) if c in self.keys else F.col("r." + c).alias(c) for c in self.columns])
                 .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))
            log.info("batch %s for %s: %s rows accepted, %s rejected", batch_id, self.path, rows - rejected, rejected)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: latest row per key over the base and all batches."""
        schema_cols = list(self.columns)
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*schema_cols).withColumn("batch_id", F.lit(-1)))
        try:
            batches = spark.read.parquet(self.path).select(*schema_cols, F.col("batch_id").cast("int"))
            parts.append(batches)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        if not parts:
            raise ValueError(f"upsert table at {self.path} has neither base rows nor batches")
        allrows = parts[0]
        for p in parts[1:]:
            allrows = allrows.unionByName(p)
        cols = [c for c in schema_cols if c not in self.keys]
        latest = allrows.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
        return latest.select(*self.keys, *[F.col("r." + c).alias(c) for c in cols]).select(*schema_cols)


class StoppedOnce(UpsertTable):
    """Stops its stream once, after a micro-batch was written and before Spark commits it.

    For rehearsing a restart: the stream writes the same micro-batch again.
    """

    stopped = False

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        if batch_id >= 1 and self.written[batch_id] and not self.stopped:
            self.stopped = True
            raise InterruptedError(f"stopped before micro-batch {batch_id} was committed")


def compact_to(spark: SparkSession, table: UpsertTable, new_path: str) -> UpsertTable:
    """Write the current rows of ``table`` once, as the base of a new table at ``new_path``.

    Reading an upsert table merges every batch folder; after many micro-batches,
    point the stream at the compacted table (with a new checkpoint) so reads touch
    one folder again.  The old folders are left in place for the owner to retire.
    """
    table.read(spark).write.mode("overwrite").parquet(f"{new_path}/base")
    base = spark.read.parquet(f"{new_path}/base")
    return UpsertTable(f"{new_path}/batches", table.keys, table.columns, table.order_col, table.required, base)


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams that start inside keep their state in RocksDB, on disk, so open sessions needn't fit in memory."""
    prefix = "spark.sql.streaming.stateStore."
    # Counting the stored rows would look every row up before it is written.
    settings = {prefix + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                prefix + "rocksdb.trackTotalNumberOfRows": "false",
                prefix + "rocksdb.changelogCheckpointing.enabled": "true"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_upsert(stream: DataFrame, table: UpsertTable, checkpoint: str, output_mode: str = "update",
                 trigger: dict | None = None, name: str | None = None):
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(table.write_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_append_table(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append rows (for example every emitted session) to a Parquet history table."""
    return (stream.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(path))


def start_lake(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append parsed events to the lake, partitioned by event_date.

    The file sink records committed files in the table's metadata log, so a
    restart from the checkpoint neither loses nor repeats files.
    """
    return (events.writeStream.format("parquet").partitionBy("event_date")
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start(path))


def start_feed(feed: DataFrame, checkpoint: str, path: str | None = None, servers: str | None = None,
               topic: str = "enriched_activity", trigger: dict | None = None):
    """Publish the ``value`` column to the enriched topic, or to text files standing in for it."""
    writer = feed.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    return writer.format("text").trigger(**(trigger or {"availableNow": True})).start(path)
