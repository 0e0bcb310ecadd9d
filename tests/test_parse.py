"""Decoding, quarantine and enrichment of raw messages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from clickweave.operators.parsing import enrich_events, parse_events, read_enriched, split_messages
from conftest import rows_of

SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, broker_time timestamp, msg_key binary, msg_value binary"
BROKER = dt.datetime(2024, 1, 1, 0, 0, 0)


def messages(spark, values):
    rows = [("user_activity", 0, i, BROKER, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def parse(spark, values):
    return [tuple(r) for r in parse_events(messages(spark, values), keep=("kafka_offset",))
            .orderBy("kafka_offset").drop("kafka_offset").collect()]


def test_time_forms_and_dates(spark):
    got = parse(spark, [b'{"event_time":"2024-01-01T00:00:01.120000Z"}', b'{"event_time":"2024-01-01T00:00:01Z"}',
                        b'{"event_time":"2024-01-01T01:00:01+02:00"}', b'{"event_time":"2024-01-01T00:00:01.5"}',
                        b'{"event_time":"2024-01-01T00:00:01.123"}'])
    assert [(r[0], r[4]) for r in got] == [
        (dt.datetime(2024, 1, 1, 0, 0, 1, 120000), "2024-01-01"), (dt.datetime(2024, 1, 1, 0, 0, 1), "2024-01-01"),
        (dt.datetime(2023, 12, 31, 23, 0, 1), "2023-12-31"), (dt.datetime(2024, 1, 1, 0, 0, 1, 500000), "2024-01-01"),
        (dt.datetime(2024, 1, 1, 0, 0, 1, 123000), "2024-01-01")]


def test_bad_times_give_null_without_failing(spark):
    bad = ["nope", "", "03/04/2024 10:15", "2024-13-45T99:00:00Z", "2024-02-30T00:00:00Z", "2024-01-01 00:00:01Z",
           "2024-01-01T00:00:01.1234567Z", "yesterday", "2024-01-01T00:00:01Z\n", " 2024-01-01T00:00:01Z"]
    values = [json.dumps({"event_time": b, "user_id": "u"}).encode() for b in bad]
    values += [b'{"event_time":1709547322,"user_id":"u"}', b'{"event_time":null,"user_id":"u"}', b'{"user_id":"u"}']
    got = parse(spark, values)
    assert all(r[0] is None and r[4] is None and r[1] == "u" for r in got)


def test_fields_as_text_and_non_objects(spark):
    got = parse(spark, [b'{"user_id":7,"extra":1,"page_url":"/Shop/ ","event_type":true}', b"{oops", b"", None,
                        b"[]", b"null", b'{"event_time":"2024-', b'{"user_id":" user_5\\t"}',
                        b'{"user_id":"\xff\xfeuser_1"}'])
    assert got[0] == (None, "7", "/Shop/ ", "true", None)
    assert all(r == (None,) * 5 for r in got[1:7])
    assert got[7][1] == " user_5\t"
    assert got[8][1] == "��user_1"


def test_quarantine_reasons_and_law(spark):
    values = [None, b"", b"[]", b'{"user_id":"\xff"}',
              b'{"event_time":"nope","user_id":"u","event_type":"click","page_url":"/"}',
              b'{"event_time":"2024-01-01T00:00:00Z","user_id":"","event_type":"click","page_url":"/"}',
              b'{"event_time":"2024-01-01T00:00:00Z","user_id":"u","page_url":"/"}',
              b'{"event_time":"2024-01-01T00:00:00Z","user_id":"u","event_type":"PAGE_VIEW","page_url":"/"}',
              b'{"event_time":"2024-01-01T00:00:00Z","user_id":"u","event_type":"click"}',
              b'{"event_time":"2024-01-01T00:00:00Z","user_id":3,"event_type":"click","page_url":"/"}']
    accepted, bad = split_messages(messages(spark, values))
    reasons = [r.reason for r in bad.orderBy("kafka_offset").collect()]
    assert reasons == ["not_json"] * 4 + ["bad_time", "no_user", "no_type", "unknown_type", "no_url"]
    assert accepted.count() + bad.count() == len(values)
    assert bad.where(F.col("kafka_offset") == 3).first().raw_value == '{"user_id":"�"}'


def test_enriched_text_and_round_trip(spark):
    values = [b'{"event_time":"2024-03-04T00:00:01.120000Z","user_id":"u","page_url":"/a","event_type":"click"}',
              b'{"user_id":"caf\xc3\xa9 \\"q\\""}', b"{oops"]
    ev = parse_events(messages(spark, values))
    feed = enrich_events(ev, "2024-03-11 00:00:00")
    texts = sorted(r.value for r in feed.collect())
    assert '{"event_time":"2024-03-04 00:00:01.12","user_id":"u","page_url":"/a","event_type":"click",' \
           '"processing_time":"2024-03-11 00:00:00"}' in texts
    assert '{"processing_time":"2024-03-11 00:00:00"}' in texts
    back = read_enriched(feed)
    assert rows_of(back.drop("processing_time")) == rows_of(ev.drop("event_date"))
    assert {r.processing_time for r in back.collect()} == {dt.datetime(2024, 3, 11)}


def test_parse_on_odd_tables_keeps_one_row_per_message(spark, data_root):
    from clickweave.sources.tables import read_messages
    m = read_messages(spark, f"{data_root}/odd")
    assert parse_events(m).count() == m.count()
