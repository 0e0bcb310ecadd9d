"""Streaming readers for the activity topic.

Production reads the topic from Kafka.  The same message columns can come from
Parquet files of delivered messages (an archived topic or a replay), which is
how the streaming jobs are run without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources.tables import MESSAGE_SCHEMA


def read_kafka_stream(spark: SparkSession, servers: str, topic: str = "user_activity",
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """Subscribe to the activity topic; columns are renamed to the message schema."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_message_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                              file_glob: str | None = None) -> DataFrame:
    """Stream delivered messages from Parquet files as they appear under the folder ``path``.

    ``file_glob`` restricts the stream to matching file names, for a folder that
    also holds other tables.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
