"""Alerts on bags that users left: a bag view with no bag or confirmation view in the 30 minutes after it.

Of a user's bag views in one half hour only the last can be abandoned.  So the views around it wait in
a session window for each user and half hour: the bag and confirmation views of that half hour and the next one,
and the item views of that half hour and the one before.  Spark closes the window when the watermark has
passed the bag view by 30 minutes, however long the user goes on viewing other pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import ITEM_PAGES, PAID_PAGE, WATERMARK_DELAY_SECONDS
from clickweave.functions.times import MICROS
from clickweave.operators.lateness import output_rows
from clickweave.streaming.jobs import single_watermark

WAIT_MICROS = 1800 * MICROS


def abandoned_bag_stream(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS, in_time: bool = False) -> DataFrame:
    """One alert for each abandoned bag view: user_id, bag_time, item_url (the item viewed last before it).

    ``in_time`` says that ``events`` holds no late views any more.  Start it inside ``sinks.rocksdb_state``.
    """
    single_watermark(events.sparkSession)
    views = (output_rows(events, "bags").where("event_time is not null")
             .select("user_id", "event_time", F.unix_micros("event_time").alias("at"), "page_url")
             .withWatermark("event_time", f"{delay_seconds} seconds"))
    if not in_time:
        # This drops views at or before the watermark; a window alone would still take them while it is open.
        views = views.dropDuplicates(["user_id", "event_time", "page_url"])
    at, wait = F.col("at"), F.lit(WAIT_MICROS)
    own = at - F.pmod(at, wait)
    is_item, here = F.col("page_url").startswith(ITEM_PAGES), F.col("half_hour") == own
    # A bag view waits for the next one, and an item view for the bag views of the half hour; all else is there to be found.
    waits = (F.when(is_item & here, own + wait - at)
             .when(is_item | here & (F.col("page_url") != PAID_PAGE), wait + 1000)
             .otherwise(1000))
    around = (views.withColumn("half_hour", F.explode(F.array(own, F.when(is_item, own + wait).otherwise(own - wait))))
              .groupBy("user_id", "half_hour", F.session_window("event_time", F.concat(waits.cast("string"), F.lit(" microseconds"))))
              # A confirmation at the same instant comes after the bag.
              .agg(F.max(F.when(~is_item & here, F.struct("at", (F.col("page_url") == PAID_PAGE).alias("paid")))).alias("last"),
                   F.min(F.when(~is_item & ~here, at)).alias("next"),
                   F.collect_list(F.when(is_item, F.struct("at", "page_url"))).alias("items")))
    bag = F.col("last.at")
    left = around.where(~F.col("last.paid") & (F.col("next").isNull() | (F.col("next") > bag + wait)))
    before = F.filter("items", lambda item: item["at"].between(bag - wait, bag))
    return left.select("user_id", F.timestamp_micros(bag).alias("bag_time"), F.array_max(before)["page_url"].alias("item_url"))
