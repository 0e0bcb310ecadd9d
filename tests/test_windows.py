"""Exact users per sliding window."""

import random

from pyspark.sql import functions as F

from clickweave.operators import windows
from conftest import rows_of


def test_exact_active_users_count_each_user_once_a_window(spark):
    # Made-up events of a few users over five hours around the epoch, some without a user or a time.
    pick = random.Random(5)
    rows = [(pick.choice(["a", "b", " b", None]), pick.choice([None, *range(-9000, 9000, 7)])) for _ in range(300)]
    events = spark.createDataFrame(rows, "user_id string, s long").withColumn("event_time", F.timestamp_seconds("s"))
    users = {}
    for user, second in rows:
        for i in range(5) if second is not None else ():
            users.setdefault((second // 60 - i) * 60, set()).add(user)
    counted = windows.active_users(events, exact=True)
    got = counted.select(F.unix_seconds("window_start"), F.unix_seconds("window_end"), "active_user_count")
    assert rows_of(got) == [(start, start + 300, len(found - {None})) for start, found in sorted(users.items())]
    # Users are told apart before rows are copied into windows.
    assert "count(distinct" not in counted._jdf.queryExecution().toString()
