"""Jobs that write the event lake and the enriched feed.

``ingest_events`` is the streaming lake writer; ``backfill_lake`` is its batch
counterpart for history, replacing exactly the date partitions it writes so a
rerun never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import ensure_utc, work_dir
from clickweave.operators.parsing import enrich_events, parse_events
from clickweave.sources.streams import read_message_files_stream
from clickweave.sources.tables import read_lake, read_messages, table_path
from clickweave.streaming import jobs
from clickweave.streaming.sinks import start_feed, start_lake


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored activity topic of a data folder, one file or a folder of files, read as a stream."""
    # A pattern, since Spark streams a single file only when a pattern names it.
    return read_message_files_stream(spark, table_path(folder, "[a]ctivity_messages"), max_files_per_trigger)


def write_lake(events: DataFrame, path: str) -> None:
    """Write events to a lake partitioned by event_date, replacing only the dates present.

    Dynamic partition overwrite touches only the partitions in ``events`` (the
    null date included), so writing the same input twice leaves the same lake.
    Rows are brought together by date, and Spark splits a busy date by size into as
    many tasks as it needs.  The write is one Spark job whose output is committed at job end.
    """
    cols = ["event_time", "user_id", "page_url", "event_type", "event_date"]
    (events.select(*cols).hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))


def backfill_lake(messages: DataFrame, lake_path: str) -> None:
    """Parse all messages into the lake at ``lake_path``, replacing the event dates they cover."""
    write_lake(parse_events(messages), lake_path)


def backfill_lake_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event lake after the messages of the topic were backfilled into it, in a copy; other dates stay."""
    path = work_dir(ensure_utc(spark), "lake")
    write_lake(read_lake(spark, table_path(data_dir, "lake_events")), path)
    backfill_lake(read_messages(spark, data_dir), path)
    return read_lake(spark, path)


def ingest_events(spark: SparkSession, messages: DataFrame, lake_path: str, checkpoint: str,
                  trigger: dict | None = None):
    """Start the streaming lake writer: every parsed message appended once, by event date."""
    return start_lake(jobs.define_events(messages), lake_path, checkpoint, trigger)


def ingest_events_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored topic into a fresh lake in two runs, then read the lake back.

    The first half of the topic's time span arrives before the first run; the second run
    resumes from the checkpoint and takes only what arrived since.
    """
    ensure_utc(spark)
    root = work_dir(spark, "ingest")
    messages = read_messages(spark, data_dir)
    middle = messages.agg(F.timestamp_micros(F.expr("(unix_micros(min(broker_time)) + unix_micros(max(broker_time))) div 2"))).first()[0]
    is_later = F.coalesce(F.col("broker_time") >= F.lit(middle), F.lit(False))
    for arrived in (messages.where(~is_later), messages.where(is_later)):
        arrived.write.mode("append").parquet(f"{root}/topic")
        ingest_events(spark, read_message_files_stream(spark, f"{root}/topic"), f"{root}/lake", f"{root}/checkpoint").awaitTermination()
    return read_lake(spark, f"{root}/lake")


def stream_enriched_feed(spark: SparkSession, data_dir: str, processing_time: str = "2024-03-11 00:00:00"
                         ) -> DataFrame:
    """Publish every event of the stored topic as enriched JSON to a feed folder; read the feed back."""
    ensure_utc(spark)
    root = work_dir(spark, "feed")
    feed = enrich_events(jobs.define_events(message_stream(spark, data_dir)), processing_time)
    start_feed(feed, f"{root}/checkpoint", f"{root}/feed").awaitTermination()
    return spark.read.text(f"{root}/feed")


def await_all(spark: SparkSession, queries: list) -> None:
    """Wait until every output has ended; if one fails, stop the others and raise its error."""
    spark.streams.resetTerminated()  # forgets streams that failed before
    try:
        while any(q.isActive for q in queries):
            spark.streams.awaitAnyTermination(1)
            spark.streams.resetTerminated()
            failed = next((q.exception() for q in queries if q.exception()), None)
            if failed:
                raise failed
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five live outputs from one definition of the stored topic; report rows per output."""
    ensure_utc(spark)
    root = work_dir(spark, "outputs")
    base = spark.read.parquet(f"{data_dir.rstrip('/')}/page_view_counts.parquet")
    sessions = spark.read.parquet(f"{data_dir.rstrip('/')}/user_sessions.parquet")
    queries, tables = jobs.start_all(message_stream(spark, data_dir), root, processing_time=F.current_timestamp(),
                                     page_view_base=base, session_base=sessions)
    await_all(spark, queries)
    counts = [("lake", read_lake(spark, f"{root}/lake").count()),
              ("enriched_feed", spark.read.text(f"{root}/feed").count())]
    counts += [(name, t.read(spark).count()) for name, t in tables.items()]
    return spark.createDataFrame(counts, "output string, row_count long")
