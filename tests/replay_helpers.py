"""Helpers that build small message tables and replay them as file streams."""

import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

T0 = pd.Timestamp("2024-01-01 10:00:00", tz="UTC")


def message(broker: str, offset: int, event_time: str | None, user: str | None, etype: str, url: str = "/shop"):
    payload = {"event_time": event_time, "user_id": user, "page_url": url, "event_type": etype}
    return {"topic": "user_activity", "kafka_partition": 0, "kafka_offset": offset,
            "broker_time": pd.Timestamp(broker, tz="UTC"), "msg_key": None,
            "msg_value": json.dumps(payload).encode()}


def to_frame(spark, rows):
    from clickweave.sources.tables import MESSAGE_SCHEMA
    pdf = pd.DataFrame(rows)
    return spark.createDataFrame(pdf, MESSAGE_SCHEMA)


def stage_replay(rows, folder):
    """One Parquet file per broker-time minute, with rising modification times."""
    pdf = pd.DataFrame(rows)
    pdf["minute"] = pdf["broker_time"].dt.floor("min")
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                        ("broker_time", pa.timestamp("us", tz="UTC")), ("msg_key", pa.binary()),
                        ("msg_value", pa.binary())])
    for i, (_, part) in enumerate(sorted(pdf.groupby("minute"), key=lambda kv: kv[0])):
        part = part.sort_values(["broker_time", "kafka_partition", "kafka_offset"]).drop(columns=["minute"])
        path = os.path.join(folder, f"batch-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return folder
