"""Exact deduplication that stays balanced when one text fills a third of the corpus.

Copies are combined in three steps, and each compares the full text, with the
digest only in front of it to make comparisons cheap: within each input partition
(the map-side half of the first aggregation), then within salted digest groups, then
across the salts.  However many copies a text has, a reducer of the first step gets
one row from each input partition, and one of the second a row from each salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.texts import whole_text

SALTS = 16


def _digest():
    return F.unhex(F.sha2(whole_text(F.col("text")), 256))


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row for each distinct text: digest, text, keep_id (largest doc_id), group_size.

    A null text equals an empty one.  Null ids count in group_size and never win over
    other ids.
    """
    rows = docs.select("doc_id", _digest().alias("digest"), whole_text(F.col("text")).alias("text"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))
    salted = rows.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    return salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))


def copy_report(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row for each document, dropped ones too: doc_id, keep_id, group_size, kept, text_sha256.

    Texts without copies need no partner.  The others meet their group by digest; each
    group is repeated for every salt, so that the rows of a very common text spread over
    that many tasks.  Repeated rows of the same id and text are one document and share
    its result.  An empty table gives an empty one.
    """
    groups = (copy_groups(docs, salts).where("group_size > 1")
              .select("digest", "keep_id", "group_size", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    rows = docs.select("doc_id", _digest().alias("digest"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, ["digest", "salt"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that stay: for each distinct text, one row with the largest doc_id.

    All columns are kept.  Repeated ids are told apart by their other columns, so a
    rerun keeps the same row.
    """
    others = [c for c in docs.columns if c != "text"]
    comparable = [c for c, kind in docs.dtypes if c != "text" and "map<" not in kind and "variant" not in kind]
    order = F.struct(F.col("doc_id"), F.xxhash64(*[F.col(f"`{c}`") for c in comparable]))
    rows = docs.select(
        _digest().alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
        whole_text(F.col("text")).alias("text"), order.alias("order"),
        F.struct(F.col("text").isNull().alias("no_text"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")).alias("rest"))
    for keys in (["digest", "salt", "text"], ["digest", "text"]):
        rows = rows.groupBy(*keys).agg(F.max_by("rest", "order").alias("rest"), F.max("order").alias("order"))
    found = {c: F.col("rest.row").getField(c) for c in others} | {"text": F.when(~F.col("rest.no_text"), F.col("text"))}
    return rows.select(*[found[c].alias(c) for c in docs.columns])
