"""Credit of item pages for purchases, and page addresses that mean the same page."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickweave.operators.ordering import with_next_match
from clickweave.operators.pages import canonical_url, purchase_attribution

T0 = dt.datetime(2024, 1, 1)
EVENTS = "user_id string, event_time timestamp, page_url string, event_type string"


def test_credit_is_shared_by_the_items_since_the_last_purchase(spark):
    def view(second, page, user="u", kind="page_view"):
        return user, None if second is None else T0 + dt.timedelta(seconds=second), page, kind

    a, b, paid = "/shop/item/1", "/shop/item/2", "/pay/done"
    rows = [view(0, a), view(0, a), view(4000, b), view(4000, paid), view(4000, paid),  # an item at the same instant counts
            view(4001, a), view(9000, paid), view(9500, paid), view(9600, b),  # no item; no purchase
            view(10, b, "v"), view(20, paid, "v", "click"), view(None, paid, "v"), view(30, b, None), view(40, None, "v")]
    got = {r.page_url: (r.purchases, r.credit) for r in purchase_attribution(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {a: (2, 1.5), b: (1, 0.5)}
    assert purchase_attribution(spark.createDataFrame([], EVENTS)).collect() == []


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(0, 3000), st.booleans()), min_size=1, max_size=50),
       bucket=st.sampled_from([1, 60, 3600]))
def test_next_match_equals_brute_force(spark, rows, bucket):
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s), m) for k, s, m in rows], "k string, t timestamp, m boolean")
    got = with_next_match(df, ["k"], "t", df["m"], "n", bucket_seconds=bucket).collect()
    far = T0 + dt.timedelta(days=1)
    want = [(k, s, m, min((t for key, t, match in rows if key == k and match and t >= s), default=86400)) for k, s, m in rows]
    assert sorted((r.k, r.t, r.m, r.n or far) for r in got) == sorted(
        (k, T0 + dt.timedelta(seconds=s), m, T0 + dt.timedelta(seconds=n)) for k, s, m, n in want)


def test_spellings_of_a_page_have_one_address():
    same = ["/shop", "/Shop/", "/shop?ref=a", "/SHOP//?ref=a&ref=b", "/shop?"]
    assert {canonical_url(url) for url in same} == {"/shop"}
    assert canonical_url("///") == "/" and canonical_url("") == ""
    assert canonical_url("/search/?q=A/&ref=x&b=?") == "/search?q=a/&b=?"
    assert canonical_url("/café") == canonical_url("/CAFÉ") == "/café"


@given(st.text(alphabet="/?&=refAİΣÉéK x", max_size=20))
def test_a_canonical_address_is_its_own(url):
    assert canonical_url(canonical_url(url)) == canonical_url(url)
