"""Payloads that are almost JSON objects, far-off times, and plans of reports; all values are made up for these tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from clickweave.functions.times import floor_time, seconds_between, utc_date_text
from clickweave.operators import messages as msg_ops, reports, serving
from clickweave.operators.parsing import parse_events
from clickweave.plans.lake_jobs import write_lake


@pytest.mark.parametrize("payload", [
    "{'user_id':'x'}", '{"user_id":"u"} trailing', '{"user_id":NaN}', '{"user_id":"u"}] x [', '{"user_id":"u"},{"user_id":"v"}',
    '{"user_id":"u"', "[]", "null", "", "1", '[{"user_id":"u"}]', None])
def test_only_one_strict_object_is_an_event(spark, payload):
    row = parse_events(spark.createDataFrame([(None if payload is None else payload.encode(),)], "msg_value binary")).first()
    assert list(row) == [None] * 5


def test_an_object_is_an_event(spark):
    value = b' {"user_id": 7, "page_url": "/a", "event_time": "2400-01-01T23:59:59.999999Z"}\n'
    row = parse_events(spark.createDataFrame([(value,)], "msg_value binary")).first()
    assert (row["user_id"], row["page_url"], row["event_date"]) == ("7", "/a", "2400-01-01")


def test_times_are_exact(spark):
    cases = {"2400-01-01 23:59:59.999999": "2400-01-01", "1969-12-31 23:59:59.999999": "1969-12-31", "1970-01-01 00:00:00": "1970-01-01"}
    times = spark.createDataFrame([(t,) for t in cases], "t string").select("t", F.to_timestamp("t").alias("ts"))
    assert {r["t"]: r["d"] for r in times.select("t", utc_date_text("ts").alias("d")).collect()} == cases
    got = spark.sql("SELECT timestamp'2024-01-01 00:00:00.9' a, timestamp'2024-01-01 00:00:02.1' b").select(
        seconds_between("a", "b"), seconds_between("b", "a"), floor_time("b", 60).cast("string")).first()
    assert tuple(got) == (1, -1, "2024-01-01 00:00:00")


def test_recount_pushes_its_time_range_into_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    lake = spark.read.parquet(f"{data_root}/sf0.001/lake_events.parquet")
    plan = serving.recount_page_views(lake, "2024-03-02", "2024-03-04")._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(event_time" in pushed and "LessThan(event_time" in pushed


def test_plans_of_reports(spark, data_root):
    messages = spark.read.parquet(f"{data_root}/sf0.001/activity_messages.parquet")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan(reports.hot_user_share(parse_events(messages)))
    assert "from_json" not in plan(reports.checkout_funnel_daily(parse_events(messages)))
    shuffled = [line for line in plan(msg_ops.duplicate_messages_report(messages)).split("\n") if "HashAggregate" in line]
    assert shuffled and not any("msg_value" in line for line in shuffled)


def test_a_large_partition_is_written_as_several_files(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        events = spark.range(200_000).select(
            F.lit(None).cast("timestamp").alias("event_time"), F.sha2(F.col("id").cast("string"), 256).alias("user_id"),
            F.lit("/a").alias("page_url"), F.lit("click").alias("event_type"), F.lit(None).cast("string").alias("event_date"))
        for _ in range(2):
            write_lake(events.repartition(16), f"{tmp_path}/lake")
    finally:
        spark.conf.set(size, before)
    lake = spark.read.parquet(f"{tmp_path}/lake")
    assert lake.count() == 200_000 and len(lake.inputFiles()) > 1
