"""Message decoding, validation and enrichment.

``parse_events`` turns each raw message into exactly one typed event row and
never fails on bad input.  ``split_messages`` routes messages that are unusable
as events to a quarantine with a reason.  ``enrich_events`` renders events as
the JSON feed.  All of it is one chain of native projections (no shuffle), so it
runs inside whole-stage code generation on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.config import KNOWN_EVENT_TYPES
from clickweave.functions.payload import EVENT_FIELDS, WIRE_SCHEMA, decode_utf8
from clickweave.functions.times import iso_utc_timestamp, timestamp_text, utc_date_text

EVENT_COLUMNS = ("event_time", "user_id", "page_url", "event_type", "event_date")
ENRICHED_FIELDS = ("event_time", "user_id", "page_url", "event_type", "processing_time")


def _decoded(messages: DataFrame, value_col: str, keep: list) -> DataFrame:
    """Stage 1: decode and parse each payload exactly once.

    The payload is read as the first of two array elements, the second being ``{}``.  Only
    a text that is exactly one strict JSON object gives an array of two with a first element, so the same
    pass tells whether the payload was an object.  The parsed fields
    are released through a one-element ``inline`` generator: filters on event
    fields then stay above it instead of being pushed down with a fresh copy of
    the JSON parse for every column they mention.
    """
    text = decode_utf8(value_col)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<struct<{WIRE_SCHEMA}>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    staged = messages.select(*keep, parsed.alias("_d"))
    d = F.get("_d", F.lit(0))
    fields = F.struct(*[d.getField(n).alias("_f_" + n) for n in EVENT_FIELDS],
                      F.coalesce((F.size("_d") == 2) & d.isNotNull(), F.lit(False)).alias("is_object"))
    return staged.select(*keep, F.inline(F.array(fields)))


def _events_from_decoded(decoded: DataFrame, keep: list) -> DataFrame:
    """Stages 2 and 3: typed fields, then the date of the parsed time."""
    fields = decoded.select(
        *keep, "is_object",
        F.when(F.col("is_object"), iso_utc_timestamp(F.col("_f_event_time"))).alias("event_time"),
        *[F.when(F.col("is_object"), F.col("_f_" + n)).alias(n) for n in ("user_id", "page_url", "event_type")])
    return fields.select(*keep, "is_object", "event_time", "user_id", "page_url", "event_type",
                         utc_date_text("event_time").alias("event_date"))


def parse_events(messages: DataFrame, value_col: str = "msg_value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One parsed event per message: event_time (UTC), user_id, page_url, event_type, event_date.

    ``keep`` names message columns (for example ``broker_time``) to carry along.
    """
    cols = list(keep)
    out = _events_from_decoded(_decoded(messages, value_col, cols), cols)
    return out.select(*cols, *EVENT_COLUMNS)


def with_event_columns(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """All message columns plus the parsed event columns and ``is_object``."""
    cols = list(messages.columns)
    return _events_from_decoded(_decoded(messages, value_col, cols), cols)


def quarantine_reason(value_col: str = "msg_value") -> Column:
    """First reason a decoded message is unusable as an event, or null when it is valid.

    Works on the columns of the shared decode: ``_utf8`` (payload is valid UTF-8),
    ``is_object`` and the raw ``_f_*`` fields.
    """
    value = F.col(value_col)
    not_json = value.isNull() | (F.length(value) == 0) | ~F.col("_utf8") | ~F.col("is_object")
    uid, etype = F.col("_f_user_id"), F.col("_f_event_type")
    return (F.when(not_json, F.lit("not_json"))
            .when(iso_utc_timestamp(F.col("_f_event_time")).isNull(), F.lit("bad_time"))
            .when(uid.isNull() | (uid == F.lit("")), F.lit("no_user"))
            .when(etype.isNull(), F.lit("no_type"))
            .when(~etype.isin(*KNOWN_EVENT_TYPES), F.lit("unknown_type"))
            .when(F.col("_f_page_url").isNull(), F.lit("no_url")))


def tag_messages(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Each message with its event columns, its quarantine ``reason`` (null when valid) and,
    for quarantined ones only, the payload decoded as text (``raw_value``)."""
    cols = list(messages.columns)
    flagged = messages.select("*", F.is_valid_utf8(F.col(value_col).cast("string")).alias("_utf8"))
    tagged = _decoded(flagged, value_col, [*cols, "_utf8"]).select("*", quarantine_reason(value_col).alias("reason"))
    keep = ["kafka_partition", "kafka_offset", "broker_time", "reason"]
    events = _events_from_decoded(tagged, keep + [value_col])
    return events.select(*keep, *EVENT_COLUMNS,
                         F.when(F.col("reason").isNotNull(), decode_utf8(value_col)).alias("raw_value"))


def split_messages(messages: DataFrame, value_col: str = "msg_value") -> tuple[DataFrame, DataFrame]:
    """(accepted parsed events, quarantined messages with reason).

    Both outputs come from one tagged decode, so every input row lands in
    exactly one of them, and the payload is parsed once per row.
    """
    return split_tagged(tag_messages(messages, value_col))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows of ``tag_messages`` into accepted events and quarantined messages."""
    accepted = tagged.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_time", "raw_value", "reason")
    return accepted, quarantined


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per quarantine reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def enrich_events(events: DataFrame, processing_time: Column | str | None = None) -> DataFrame:
    """Render each event as one JSON text with the processing time added.

    Keys come in a fixed order and null fields are left out.  Times are UTC text
    without a zone; ``processing_time`` defaults to the query clock, which Spark
    fixes once per micro-batch, and can be given as a timestamp for replays.
    """
    if processing_time is None:
        ptime = F.current_timestamp()
    elif isinstance(processing_time, str):
        ptime = F.lit(processing_time).cast("timestamp")
    else:
        ptime = processing_time
    body = F.struct(
        timestamp_text("event_time").alias("event_time"),
        F.col("user_id"), F.col("page_url"), F.col("event_type"),
        timestamp_text(ptime).alias("processing_time"),
    )
    return events.select(F.to_json(body).alias("value"))


def read_enriched(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse enriched JSON texts back into typed events with their processing time."""
    schema = ", ".join(f"{n} string" for n in ENRICHED_FIELDS)
    data = F.from_json(F.col(value_col), schema)

    def utc(c: Column) -> Column:
        return F.concat(c, F.lit("Z")).try_cast("timestamp")

    return feed.select(
        utc(data.getField("event_time")).alias("event_time"),
        data.getField("user_id").alias("user_id"),
        data.getField("page_url").alias("page_url"),
        data.getField("event_type").alias("event_type"),
        utc(data.getField("processing_time")).alias("processing_time"),
    )
