"""Checks on delivered messages: repeats, producer retries and offset gaps.

A message is identified by (topic, kafka_partition, kafka_offset).  Segments
that overlap deliver some messages twice, whole; producer retries send the same
value again at a new offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.payload import decode_utf8
from clickweave.functions.times import utc_date_text

MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity; copies are equal in all columns, so any one is kept."""
    return messages.dropDuplicates(list(MESSAGE_ID))


def duplicate_messages_report(messages: DataFrame) -> DataFrame:
    """Per broker date: delivered rows, distinct messages, repeated rows and retries.

    A retry is a message whose non-null value equals that of an earlier message
    (broker_time, then partition and offset).  Per value only the earliest
    message is not a retry, so retries per day = messages with a value - values
    first seen that day.  Both sides are aggregations; nothing is joined back on
    the (possibly very repeated) value.
    """
    day = utc_date_text("broker_time")
    # Values are compared by their SHA-256 digest and length, computed before any shuffle, so that
    # none carries the payloads.
    digested = messages.select(*MESSAGE_ID, "broker_time", F.sha2("msg_value", 256).alias("_sha"), F.length("msg_value").alias("_len"))
    distinct = dedup_messages(digested)
    delivered = messages.groupBy(day.alias("broker_date")).agg(F.count(F.lit(1)).alias("delivered"))
    per_day = distinct.groupBy(day.alias("broker_date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("_sha").alias("_valued"))
    firsts = (distinct.where(F.col("_sha").isNotNull()).groupBy("_sha", "_len")
              .agg(F.min(F.struct("broker_time", "kafka_partition", "kafka_offset")).alias("first"))
              .groupBy(utc_date_text("first.broker_time").alias("broker_date"))
              .agg(F.count(F.lit(1)).alias("_firsts")))
    res = delivered.join(per_day, "broker_date").join(firsts, "broker_date", "left")
    return res.select(
        "broker_date", "delivered", "messages", (F.col("delivered") - F.col("messages")).alias("repeated_rows"),
        (F.col("_valued") - F.coalesce(F.col("_firsts"), F.lit(0))).cast("long").alias("retries"))


def partition_offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, missing offsets, broker time range."""
    res = messages.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
        F.count_distinct("kafka_offset").alias("messages"),
        F.min("broker_time").alias("first_broker_time"), F.max("broker_time").alias("last_broker_time"))
    return res.select("topic", "kafka_partition", "min_offset", "max_offset", "messages",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
                      "first_broker_time", "last_broker_time")


def partition_lateness_hourly(events: DataFrame, late_seconds: int = 120) -> DataFrame:
    """Per topic partition and broker hour: messages, messages with a time, mean and maximum
    lateness (broker_time - event_time, seconds) and messages later than ``late_seconds``.

    A partition whose lateness jumps points at a lagging producer or consumer.
    """
    late_us = F.unix_micros("broker_time") - F.unix_micros("event_time")
    hour = F.timestamp_micros(F.floor(F.unix_micros("broker_time") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return events.groupBy("kafka_partition", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("event_time").alias("timed_messages"),
        (F.avg(late_us) / F.lit(1_000_000)).cast("double").alias("mean_lateness_seconds"),
        (F.max(late_us) / F.lit(1_000_000)).cast("double").alias("max_lateness_seconds"),
        F.count(F.when(late_us > F.lit(late_seconds * 1_000_000), 1)).alias("late_messages"))


def message_field_profile(decoded: DataFrame) -> DataFrame:
    """Per top-level field and JSON type: messages, first and last broker time.

    ``decoded`` has the message columns and ``is_object``.  Payloads are read as Spark's Variant type, so fields
    that no schema knows are found too.  If a name occurs twice in an object, its last value counts.
    """
    spark = decoded.sparkSession
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    objects = decoded.where("is_object").select("broker_time", F.try_parse_json(decode_utf8("msg_value")).alias("payload"))
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("payload").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = (F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind)).otherwise("number"))
    return fields.groupBy(F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("broker_time").alias("first_broker_time"), F.max("broker_time").alias("last_broker_time"))
