"""Versioned tables: what a commit touches, what readers see, and what a repeat changes."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from clickweave.operators.lake import without_repeats
from clickweave.operators.parsing import parse_events
from clickweave.plans import queries as Q
from clickweave.plans import table_jobs as J
from clickweave.sources.tables import LAKE_SCHEMA, read_messages
from conftest import rows_of

BATCHES = "batch_id long, row_seq long, window_start timestamp, window_end timestamp, page_url string, view_count long"


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


def update(batch, seq, day, page, count):
    start = dt.datetime(2024, 3, day)
    return batch, seq, start, start + dt.timedelta(minutes=1), page, count


def test_upkeep_stores_one_row_per_key_and_touches_only_changed_days(spark):
    table = J.page_view_table(spark, new_folder())
    table.load(spark.createDataFrame([update(0, 0, day, page, 1) for day in (1, 2, 3) for page in "ab"], BATCHES))
    before = table.stored.current()
    table.apply(spark.createDataFrame([update(1, 0, 2, "a", 5), update(1, 1, 2, "a", 4), update(2, 0, 2, "c", None),
                                       (2, 1, None, None, "x", 9)], BATCHES), 2)
    # Readers see the batches at once, and readers of the version before see none of them.
    assert {(r[0].day, r[2]): r[3] for r in table.read().collect()}[2, "a"] == 4
    assert table.stored.read(before).count() == 6
    table.upkeep()
    after = table.stored.current()
    assert len(set(before.base) - set(after.base)) == 1 and not after.changes and after.progress == 2
    assert table.stored.read().count() == 7
    table.upkeep()
    table.apply(spark.createDataFrame([update(2, 0, 2, "c", 100)], BATCHES), 2)  # delivered again
    table.upkeep()
    assert table.stored.current().base == after.base
    assert [tuple(r) for r in table.rejected_per_batch().collect()] == [(2, 1)]
    # A new object reads the state back from the table's commits.
    assert rows_of(J.page_view_table(spark, table.stored.path).read()) == rows_of(table.read())


def test_compacted_lake_is_stable_and_takes_appends(spark):
    time = dt.datetime(2024, 3, 1)
    rows = [(time, "u", "/p", "click", "2024-03-01")] * 3 + [(None, "u", "/p", "click", None)] * 2 + [(time, "v", None, None, "2024-03-02")]
    lake = J.event_lake(spark, new_folder())
    lake.replace_partitions(without_repeats(spark.createDataFrame(rows, LAKE_SCHEMA)))
    assert lake.read().count() == 4
    first = lake.upkeep(without_repeats)
    assert first == lake.current() and first.version == 1
    lake.append(spark.createDataFrame(rows[:1], LAKE_SCHEMA))
    assert len(set(lake.upkeep(without_repeats).base) - set(first.base)) == 1
    assert lake.read().count() == 4


def test_erasing_leaves_other_partitions_and_a_repeat_removes_nothing(spark):
    time = dt.datetime(2024, 3, 1)
    rows = [(time, user, "/p", "click", f"2024-03-0{day}") for user, day in
            [("user_3", 1), (" USER_3\t", 1), ("user_31", 1), (None, 1), ("other", 2), ("other", 2)]] + [(None, "user_7", None, None, None)]
    lake = J.event_lake(spark, new_folder())
    before = lake.replace_partitions(spark.createDataFrame(rows, LAKE_SCHEMA))
    counts = {r[0]: (r[1], r[2]) for r in J.erase_from(lake, ["user_3", "user_7"]).collect()}
    assert counts == {"2024-03-01": (2, 2), "2024-03-02": (0, 2), None: (1, 0)}
    kept = set(before.base) & set(lake.current().base)
    assert [lake.write_and_value(f)[1] for f in kept] == ["2024-03-02"]
    assert {r[1] for r in J.erase_from(lake, ["user_3", "user_7"]).collect()} == {0}
    assert lake.read().count() == 4


def test_a_new_day_adds_only_its_own_sketches(spark, data_root):
    events = parse_events(read_messages(spark, f"{data_root}/sf0.001"))
    table = J.UserSketches(spark, new_folder())
    table.add(events.where("event_date < '2024-03-07'"))
    before = set(table.stored.current().base)
    table.add(events.where("event_date >= '2024-03-07'"))
    assert before < set(table.stored.current().base)
    assert rows_of(table.active_users()) == rows_of(J.daily_active_users_from_sketches(spark, f"{data_root}/sf0.001"))


def test_field_profile_matches_a_strict_parser(spark, data_root):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}

    def refuse(constant):
        raise ValueError(constant)

    want = {}
    for r in read_messages(spark, f"{data_root}/odd").select("msg_value", F.unix_micros("broker_time")).collect():
        try:
            value = json.loads(bytes(r[0] or b"").decode("utf-8", "replace"), parse_constant=refuse)
        except ValueError:
            continue
        for name, field in value.items() if isinstance(value, dict) else ():
            n, first, last = want.get((name, kinds[type(field)]), (0, r[1], r[1]))
            want[name, kinds[type(field)]] = n + 1, min(first, r[1]), max(last, r[1])
    found = Q.message_field_profile(spark, f"{data_root}/odd")
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.select("field", "json_type", "messages", F.unix_micros("first_broker_time"),
                                                             F.unix_micros("last_broker_time")).collect()} == want


def test_last_value_of_a_repeated_name_counts(spark):
    from clickweave.operators.messages import message_field_profile

    rows = [(dt.datetime(2024, 3, 1), b'{"a": 1, "a": "x", "": {"b": 1}}', True), (dt.datetime(2024, 3, 2), b"{}", True),
            (dt.datetime(2024, 3, 3), b"[1]", False)]
    found = message_field_profile(spark.createDataFrame(rows, "broker_time timestamp, msg_value binary, is_object boolean"))
    assert {(r.field, r.json_type, r.messages) for r in found.collect()} == {("a", "string", 1), ("", "object", 1)}
