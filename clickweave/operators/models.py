"""Models fitted on activity: user segments, hourly forecast, session completion.

Features are built with distributed aggregations; fitting runs on Spark ML or
as repeated DataFrame passes whose only driver-side state is a handful of
coefficients (k centres, one score per candidate model).
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import BAG_PAGE, CLICK, PAGE_VIEW, SESSION_END, SESSION_START, ensure_checkpoint_dir
from clickweave.functions.times import MICROS, floor_time
from clickweave.operators.ordering import count_in_ranges

SEGMENT_FEATURES = ("log_events", "page_view_share", "click_share", "log_active_hours", "log_pages")


def user_features(events: DataFrame) -> DataFrame:
    """Per user: log(1+events), page-view and click shares, log(1+active hours), log(1+distinct pages),
    each standardised to mean 0 and (population) standard deviation 1 over users."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    raw = rows.groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1))).alias("log_events"),
        (F.count(F.when(F.col("event_type") == PAGE_VIEW, 1)) / F.count(F.lit(1))).alias("page_view_share"),
        (F.count(F.when(F.col("event_type") == CLICK, 1)) / F.count(F.lit(1))).alias("click_share"),
        F.log1p(F.count_distinct(floor_time("event_time", 3600))).alias("log_active_hours"),
        F.log1p(F.count_distinct("page_url")).alias("log_pages"))
    # The global mean and deviation are one aggregate row (ten numbers), applied as constants.
    stats = raw.agg(*[F.avg(c).alias("m_" + c) for c in SEGMENT_FEATURES],
                    *[F.stddev_pop(c).alias("s_" + c) for c in SEGMENT_FEATURES]).first()

    def scaled(c):
        mean, dev = stats["m_" + c], stats["s_" + c]
        if mean is None or not dev:
            return F.lit(0.0).alias(c)
        return ((F.col(c) - F.lit(mean)) / F.lit(dev)).alias(c)

    return raw.select("user_id", *[scaled(c) for c in SEGMENT_FEATURES])


def _sq_dist(center) -> Column:
    return sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(SEGMENT_FEATURES, center))


def _nearest(centers) -> Column:
    """Index of the nearest centre; ties go to the smaller index."""
    best = F.struct(_sq_dist(centers[0]).alias("d"), F.lit(0).alias("k"))
    for k, c in enumerate(centers[1:], start=1):
        cand = F.struct(_sq_dist(c).alias("d"), F.lit(k).alias("k"))
        best = F.when(cand.getField("d") < best.getField("d"), cand).otherwise(best)
    return best.getField("k")


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign users to ``k`` segments at a fixed point of k-means.

    Spark ML's k-means|| gives starting centres; exact Lloyd rounds then repeat
    until no user changes segment, so every centre is the mean of its users and
    every user sits with its nearest centre (ties to the smaller segment).
    """
    ensure_checkpoint_dir(features.sparkSession)
    # Written once to the shared checkpoint folder: every round rereads it instead of
    # recomputing the features, and a lost executor costs nothing.
    feats = features.checkpoint(eager=True)
    vec = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_v").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=20).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = feats.withColumn("segment", _nearest(centers))
        means = {r["segment"]: [r[c] for c in SEGMENT_FEATURES] for r in
                 assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).collect()}
        new_centers = []
        for i in range(k):
            if i in means:
                new_centers.append(means[i])
            else:
                # An empty segment restarts at the user farthest from its centre.
                far = (assigned.withColumn("_d", F.least(*[_sq_dist(c) for c in centers]))
                       .orderBy(F.col("_d").desc(), "user_id").first())
                new_centers.append([far[c] for c in SEGMENT_FEATURES])
        changed = feats.where(_nearest(centers) != _nearest(new_centers)).limit(1).count()
        centers = new_centers
        if changed == 0 and len(means) == k:
            break
    final = feats.withColumn("segment", _nearest(centers))
    dist = F.sqrt(F.element_at(F.array(*[_sq_dist(c) for c in centers]), F.col("segment") + 1))
    return final.select("user_id", F.col("segment").cast("int"), dist.alias("distance"))


# Days before a forecast that its candidates and their backtest look at.
FORECAST_HISTORY_DAYS = 14


def hourly_page_views(lake: DataFrame, stream: DataFrame, around: str | None = None) -> DataFrame:
    """Dense hourly page-view counts over lake and stream together (missing hours are 0).

    ``around`` limits them to the hours that a forecast from that time uses, so that one event
    with a time centuries away doesn't add an hour for each one between.
    """
    cols = ["event_time", "event_type"]
    views = (lake.select(*cols).unionByName(stream.select(*cols))
             .where((F.col("event_type") == PAGE_VIEW) & F.col("event_time").isNotNull()))
    if around:
        start = F.lit(around).cast("timestamp")
        views = views.where(F.col("event_time").between(start - F.make_dt_interval(F.lit(FORECAST_HISTORY_DAYS)),
                                                        start + F.make_dt_interval(F.lit(2))))
    counts = views.groupBy(floor_time("event_time", 3600).alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return hours.join(counts, "hour_start", "left").select("hour_start", F.coalesce("n", F.lit(0)).alias("n"))


def forecast_hourly(series: DataFrame, test_start: str, horizon_hours: int = 24, backtest_days: int = 5) -> DataFrame:
    """Forecast ``horizon_hours`` from ``test_start`` with the seasonal model that backtests best.

    Candidates: the same hour one day or one week earlier; the mean of the same
    hour over the previous 3 or 7 days; and a daily profile (the hour's mean
    share of its day over the previous 3 or 7 days) times the mean daily total of
    the previous 1 or 3 days, which follows shifts in volume while averaging out
    hourly noise.  Each is scored by mean absolute error over the last
    ``backtest_days`` days before the test period and the best one is used.
    All inputs of an hour come from earlier days.  Rows are one per hour or day.
    """
    t0 = F.lit(test_start).cast("timestamp")
    day_us = F.lit(86_400 * MICROS)
    hours = series.select("hour_start", "n", F.floor(F.unix_micros("hour_start") / day_us).alias("day"),
                          F.hour("hour_start").alias("hod"))
    days = hours.groupBy("day").agg(F.sum("n").alias("total"))
    by_day = Window.orderBy("day")
    levels = days.select("day", *[(sum(F.lag("total", i).over(by_day) for i in range(1, j + 1)) / F.lit(float(j)))
                                  .alias(f"level{j}") for j in (1, 3)])
    hours = hours.join(days, "day").join(levels, "day").withColumn(
        "share", F.when(F.col("total") > 0, F.col("n") / F.col("total")).otherwise(F.lit(0.0)))
    same_hour = Window.partitionBy("hod").orderBy("day")

    def lag_days(col, d):
        return F.lag(col, d).over(same_hour)

    def mean_days(col, k):
        return sum(lag_days(col, d) for d in range(1, k + 1)) / F.lit(float(k))

    cands = {"day": lag_days("n", 1).cast("double"), "week": lag_days("n", 7).cast("double"),
             "mean3": mean_days("n", 3), "mean7": mean_days("n", 7)}
    for k in (3, 7):
        for j in (1, 3):
            cands[f"profile{k}_level{j}"] = mean_days("share", k) * F.col(f"level{j}")
    with_c = hours.select("hour_start", "n", *[v.alias(k) for k, v in cands.items()])
    back_lo = F.timestamp_micros(F.unix_micros(t0) - F.lit(backtest_days * 86_400 * MICROS))
    back = with_c.where((F.col("hour_start") >= back_lo) & (F.col("hour_start") < t0))
    scores = back.agg(*[F.avg(F.abs(F.col(k) - F.col("n"))).alias(k) for k in cands]).first()
    valid = {k: v for k, v in scores.asDict().items() if v is not None and not math.isnan(v)}
    best = min(valid, key=lambda k: (valid[k], k)) if valid else "day"
    end = F.timestamp_micros(F.unix_micros(t0) + F.lit(horizon_hours * 3600 * MICROS))
    test = with_c.where((F.col("hour_start") >= t0) & (F.col("hour_start") < end))
    return test.select("hour_start", F.greatest(F.coalesce(F.col(best), F.lit(0.0)), F.lit(0.0)).alias("forecast"),
                       F.col("n").cast("long").alias("actual"))


def completion_features(sessions: DataFrame, events: DataFrame, horizon_seconds: int = 120) -> DataFrame:
    """Per session: activity counts in [start, start + horizon] and the start hour."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    ranges = sessions.select(
        "user_id", "session_start_time", F.col("session_end_time").isNotNull().cast("int").alias("label"),
        (F.col("session_start_time") + F.make_dt_interval(secs=F.lit(horizon_seconds))).alias("_end"))
    t = F.col("event_type")
    measures = {"n_events": F.lit(1), "n_views": (t == PAGE_VIEW).cast("int"),
                "n_clicks": (t == CLICK).cast("int"), "n_starts": (t == SESSION_START).cast("int"),
                "n_ends": (t == SESSION_END).cast("int")}
    counts = count_in_ranges(rows, ranges, ["user_id"], "event_time", ["user_id", "session_start_time", "label"],
                             "session_start_time", "_end", measures)
    hour = F.hour(F.col("session_start_time")) * 2 * math.pi / 24
    return counts.select("*", (F.col("n_ends") > 0).cast("double").alias("has_end"),
                         F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"))


COMPLETION_INPUTS = ("n_events", "n_views", "n_clicks", "n_starts", "n_ends", "has_end", "hour_sin", "hour_cos")


def completion_model(features: DataFrame, split_time: str) -> DataFrame:
    """Logistic regression on sessions starting before ``split_time``; scores the rest."""
    cut = F.lit(split_time).cast("timestamp")
    ensure_checkpoint_dir(features.sparkSession)
    features = features.checkpoint(eager=True)
    data = VectorAssembler(inputCols=list(COMPLETION_INPUTS), outputCol="_x").transform(
        features.select("user_id", "session_start_time", "label", *[F.col(c).cast("double") for c in COMPLETION_INPUTS]))
    train = data.where(F.col("session_start_time") < cut)
    test = data.where(F.col("session_start_time") >= cut)
    model = LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01, maxIter=100).fit(
        train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(test)
    return scored.select("user_id", "session_start_time",
                         vector_to_array("probability")[1].alias("p_complete"), F.col("label").cast("int"))


# Days before the cut-off over which a user's events are counted.
RETURN_SPANS = (1, 3, 7, 14)
RETURN_INPUTS = (*[f"last_{days}" for days in RETURN_SPANS], "active_days", "active_days_last_week", "days_since_last", "visits", "bag_views")


def return_features(events: DataFrame, cut: str, days_ahead: int = 7) -> DataFrame:
    """Per user with an event before ``cut``: inputs from the two weeks before it, and ``label``, 1 if the user comes back after it.

    Inputs use events before ``cut`` only.  All are sums, maxima or sets of days as bits, so a very
    active user costs one row for each task.
    """
    cut = F.lit(cut).cast("timestamp")
    # Whole days before the cut-off, from 0; negative for events after it.
    age = F.floor((F.unix_micros(cut) - F.unix_micros("event_time") - 1) / F.lit(86_400 * MICROS))
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", age.alias("age"), F.col("event_type"), F.col("page_url"))
    before, recent = F.col("age") >= 0, F.col("age").between(0, RETURN_SPANS[-1] - 1)
    count = lambda condition: F.log1p(F.count_if(condition))
    # An event in [cut, cut + days_ahead) has an age from -days_ahead to -1.
    users = rows.groupBy("user_id").agg(
        F.max(before).alias("known"), F.max(F.col("age").between(-days_ahead, -1).cast("int")).alias("label"),
        *[count(F.col("age").between(0, days - 1)).alias(f"last_{days}") for days in RETURN_SPANS],
        F.coalesce(F.bit_or(F.when(recent, F.expr("shiftleft(1, int(age))"))), F.lit(0)).alias("days"),
        F.log1p(F.least(F.min(F.when(before, F.col("age"))), F.lit(RETURN_SPANS[-1]))).alias("days_since_last"),
        count(recent & (F.col("event_type") == SESSION_START)).alias("visits"),
        count(recent & (F.col("page_url") == BAG_PAGE)).alias("bag_views"))
    return users.where("known").select("user_id", "label", F.bit_count("days").alias("active_days"),
                                       F.bit_count(F.col("days").bitwiseAND(127)).alias("active_days_last_week"),
                                       *[c for c in RETURN_INPUTS if not c.startswith("active")])


def return_model(events: DataFrame, training_cut: str, cut: str) -> DataFrame:
    """Chance that each user known at ``cut`` comes back in the week after it, learned from the week after ``training_cut``."""
    assembler = VectorAssembler(inputCols=list(RETURN_INPUTS), outputCol="inputs")
    training = assembler.transform(return_features(events, training_cut)).select("inputs", F.col("label").cast("double"))
    model = LogisticRegression(featuresCol="inputs", labelCol="label", regParam=0.01, maxIter=100).fit(training)
    scored = model.transform(assembler.transform(return_features(events, cut)))
    chance = vector_to_array("probability")[1]
    return scored.select("user_id", F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6)).alias("p_return"), "label")
