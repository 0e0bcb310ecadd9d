"""Property test: the bucketed next-row helper equals a plain sort, for any bucket width."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickweave.operators.ordering import with_next_row

T0 = dt.datetime(2024, 1, 1)

def none_safe(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 20_000), st.integers(0, 1)),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bucket=st.sampled_from([1, 7, 60, 3600]))
def test_next_row_matches_sorted_model(spark, rows, bucket):
    data = [(k, T0 + dt.timedelta(seconds=s), e) for k, s, e in rows]
    df = spark.createDataFrame(data, "k string, t timestamp, e int")
    got = sorted(((r.k, r.t, r.e, r.next_t, r.next_e) for r in
                  with_next_row(df, ["k"], ["t", "e"], "t", bucket_seconds=bucket).collect()), key=none_safe)
    want = []
    for key in {k for k, _, _ in data}:
        ordered = sorted((t, e) for k, t, e in data if k == key)
        for i, (t, e) in enumerate(ordered):
            nxt = ordered[i + 1] if i + 1 < len(ordered) else (None, None)
            want.append((key, t, e, nxt[0], nxt[1]))
    assert got == sorted(want, key=none_safe)


points_strategy = st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(0, 5000)), max_size=50)
ranges_strategy = st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(-100, 5000),
                                     st.sampled_from([0, 1, 30, 900, 4000])), min_size=1, max_size=15)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=points_strategy, ranges=ranges_strategy, bucket=st.sampled_from([1, 13, 600]))
def test_range_counts_match_brute_force(spark, points, ranges, bucket):
    from pyspark.sql import functions as F

    from clickweave.operators.ordering import count_in_ranges

    pts = [(k, T0 + dt.timedelta(seconds=s)) for k, s in points]
    rng = [(k, i, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + w)) for i, (k, s, w) in enumerate(ranges)]
    p = spark.createDataFrame(pts, "k string, t timestamp")
    r = spark.createDataFrame(rng, "k string, id int, s timestamp, e timestamp")
    got = sorted(tuple(x) for x in
                 count_in_ranges(p, r, ["k"], "t", ["id"], "s", "e", {"n": F.lit(1)}, bucket_seconds=bucket).collect())
    want = sorted((i, sum(1 for pk, pt in pts if pk == k and s <= pt <= e)) for k, i, s, e in rng)
    assert got == want
