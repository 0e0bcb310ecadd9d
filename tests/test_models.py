"""Model laws: k-means fixed point, forecast beats the seasonal naive one, completion beats the base rate."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from clickweave.operators import models
from clickweave.plans import queries as Q


def test_segments_are_a_kmeans_fixed_point(spark, data_root):
    d = f"{data_root}/sf0.01"
    seg = Q.user_segments(spark, d).toPandas()
    feat = models.user_features(Q.events(spark, d)).toPandas().merge(seg, on="user_id")
    x = feat[list(models.SEGMENT_FEATURES)].to_numpy()
    assert sorted(feat.segment.unique()) == [0, 1, 2, 3, 4]
    centres = np.array([x[feat.segment == k].mean(axis=0) for k in range(5)])
    dist = np.sqrt(((x[:, None, :] - centres[None]) ** 2).sum(-1))
    assert (dist.argmin(axis=1) == feat.segment).all()
    assert np.allclose(dist[np.arange(len(feat)), feat.segment], feat.distance, rtol=1e-6)


def test_forecast_beats_seasonal_naive(spark, data_root):
    d = f"{data_root}/sf0.01"
    f = Q.page_view_forecast(spark, d).toPandas()
    series = models.hourly_page_views(Q.lake(spark, d), Q.events(spark, d)).toPandas().set_index("hour_start")["n"]
    naive = np.array([series.get(h - np.timedelta64(1, "D"), 0) for h in f.hour_start])
    assert len(f) == 24 and (f.forecast >= 0).all()
    assert np.mean(np.abs(f.forecast - f.actual)) <= np.mean(np.abs(naive - f.actual))


def test_completion_model_beats_base_rate(spark, data_root):
    d = f"{data_root}/sf0.01"
    scored = Q.session_completion_model(spark, d).toPandas()
    rate = (Q.sessions_with_timeout(spark, d).where(F.col("session_start_time") < "2024-03-09")
            .select(F.avg(F.col("session_end_time").isNotNull().cast("double"))).first()[0])
    p = scored.p_complete.clip(1e-15, 1 - 1e-15)
    y = scored.label
    assert ((scored.p_complete >= 0) & (scored.p_complete <= 1)).all()
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base = -np.mean(y * math.log(rate) + (1 - y) * math.log(1 - rate))
    assert loss <= base


def test_return_model_beats_the_training_share(spark, data_root):
    d = f"{data_root}/sf0.01"
    scored = Q.user_return_model(spark, d).toPandas()
    share = models.return_features(Q.lake(spark, d), "2024-02-26 00:00:00").select(F.avg("label")).first()[0]
    p, y = scored.p_return, scored.label
    assert scored.user_id.is_unique and ((p > 0) & (p < 1)).all()
    assert -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)) <= -np.mean(y * math.log(share) + (1 - y) * math.log(1 - share))


def test_later_events_change_labels_only(spark):
    schema = "event_time timestamp, user_id string, page_url string, event_type string"
    day = lambda n, hour=0: dt.datetime(2024, 3, n, hour)
    early = [(day(1, 5), "a", "/bag", "page_view"), (day(7, 23), "a", None, "session_start"), (day(2), "b", "/p", "page_view"),
             (None, "c", "/p", "page_view"), (day(3), None, "/p", "page_view")]
    later = [(day(8), "a", "/bag", "page_view"), (day(15), "b", "/bag", "page_view"), (day(9), "new", "/p", "click")]
    before, after = ({r.user_id: r.asDict() for r in models.return_features(spark.createDataFrame(rows, schema), "2024-03-08").collect()}
                     for rows in (early, early + later))
    assert {u: r.pop("label") for u, r in before.items()} == {"a": 0, "b": 0}
    assert {u: r.pop("label") for u, r in after.items()} == {"a": 1, "b": 0}
    assert before == after and after["a"]["active_days"] == 2


def test_a_distant_event_adds_no_hours_to_the_forecast(spark):
    rows = [(dt.datetime(year, 3, 9), "page_view") for year in (1, 2024, 9999)]
    views = spark.createDataFrame(rows, "event_time timestamp, event_type string")
    assert models.hourly_page_views(views, views, "2024-03-10 00:00:00").collect() == [(dt.datetime(2024, 3, 9), 2)]
