"""Jobs that write serving tables and the quarantine.

Each writes its whole result with one Spark job into a new folder, so the
write commits at once (readers of the previous folder are never exposed to a
half-written table) and a rerun over the same input writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.config import SESSION_TIMEOUT_SECONDS, ensure_checkpoint_dir, ensure_utc, work_dir
from clickweave.operators import sessions
from clickweave.operators.parsing import parse_events, split_tagged, tag_messages
from clickweave.sources.tables import read_messages, read_table


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet in one job and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantine_job(spark: SparkSession, data_dir: str, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Route valid messages to parsed events and the rest to a quarantine side table.

    Returns rows per reason, read from the written quarantine.
    """
    ensure_utc(spark)
    ensure_checkpoint_dir(spark)
    # Tagged once and checkpointed (payload text kept only for rejected rows), so both
    # outputs come from one decode of the messages.
    tagged = tag_messages(read_messages(spark, data_dir)).checkpoint(eager=True)
    accepted, bad = split_tagged(tagged)
    accepted.write.mode("overwrite").parquet(accepted_path)
    written = write_table(bad, quarantine_path)
    return written.groupBy("reason").count()


def merge_sessions_job(spark: SparkSession, data_dir: str, out_path: str,
                       timeout_seconds: int = SESSION_TIMEOUT_SECONDS) -> DataFrame:
    """Sessionise all messages and write the latest-session table merged with their latest sessions."""
    ensure_utc(spark)
    current = read_table(spark, data_dir, "user_sessions")
    found = sessions.sessionize(parse_events(read_messages(spark, data_dir)), timeout_seconds)
    return write_table(sessions.merge_latest_sessions(current, found), out_path)


def scratch(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)
