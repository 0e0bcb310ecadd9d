"""Reports on the shop's pages: which item pages bring purchases, and which addresses mean the same page."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import ITEM_PAGES, PAGE_VIEW, PAID_PAGE, ensure_checkpoint_dir, ship_package
from clickweave.operators.ordering import with_next_match

REFERRER = "ref="


def purchase_attribution(events: DataFrame) -> DataFrame:
    """Purchases that each item page led to, and its credit for them: (page_url, purchases, credit).

    A purchase is a view of the payment confirmation.  The distinct item pages that its user viewed since the
    purchase before share one credit equally, so all credits add up to the purchases with items.
    """
    page = F.col("page_url")
    views = events.where((F.col("event_type") == PAGE_VIEW) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
                         & ((page == PAID_PAGE) | page.startswith(ITEM_PAGES))).select("user_id", "event_time", "page_url")
    # Read along several branches, so these narrow rows are stored and the messages decoded once.
    ensure_checkpoint_dir(events.sparkSession)
    led_to = with_next_match(views.checkpoint(eager=True), ["user_id"], "event_time", page == PAID_PAGE, "purchase_time")
    items = led_to.where((page != PAID_PAGE) & F.col("purchase_time").isNotNull()).select("user_id", "purchase_time", "page_url").distinct()
    sizes = items.groupBy("user_id", "purchase_time").agg(F.count(F.lit(1)).alias("items"))
    # Counted by number of items first, so that few fractions are added up.
    shares = items.join(sizes, ["user_id", "purchase_time"]).groupBy("page_url", "items").agg(F.count(F.lit(1)).alias("purchases"))
    return shares.groupBy("page_url").agg(F.sum("purchases").alias("purchases"), F.sum(F.col("purchases") / F.col("items")).alias("credit"))


def canonical_url(url: str) -> str:
    """The address that all spellings of a page share.

    Letters become lower case in Unicode form NFC; referrer parts of the query, an empty query and
    slashes at the end of the path go.
    """
    path, _, query = unicodedata.normalize("NFC", url.lower()).partition("?")
    query = "&".join(part for part in query.split("&") if not part.startswith(REFERRER))
    path = path.rstrip("/") or path[:1]
    return f"{path}?{query}" if query else path


def _with_canonical_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        urls = pa.array([canonical_url(url) for url in batch.column("page_url").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_url"), urls, batch.column("views")], names=["page_url", "canonical_url", "views"])


def page_url_catalogue(events: DataFrame) -> DataFrame:
    """Each page address seen, the page it means and its views: (page_url, canonical_url, views).

    Spark has no function for Unicode normal forms, so addresses pass through Python, each distinct one once.
    """
    ship_package(events.sparkSession)
    views = events.where((F.col("event_type") == PAGE_VIEW) & F.col("page_url").isNotNull())
    counts = views.groupBy("page_url").agg(F.count(F.lit(1)).alias("views"))
    return counts.mapInArrow(_with_canonical_urls, "page_url string, canonical_url string, views long")
