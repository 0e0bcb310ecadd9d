"""Readers for the message topic, the event lake and the serving tables."""

from clickweave.sources.tables import (
    LAKE_SCHEMA,
    MESSAGE_SCHEMA,
    read_lake,
    read_lake_range,
    read_messages,
    read_table,
    table_path,
)
from clickweave.sources.streams import read_kafka_stream, read_message_files_stream

__all__ = [
    "LAKE_SCHEMA", "MESSAGE_SCHEMA", "read_lake", "read_lake_range", "read_messages",
    "read_table", "table_path", "read_kafka_stream", "read_message_files_stream",
]
