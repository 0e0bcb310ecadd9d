"""Mixing sources to target weights by systematic sampling.

The documents of a source are lined up by size.  Each adds its expected number of
copies (the same for the whole source) to a running total that starts at one random
offset, and is emitted once for each integer the total crosses.  Because the line is
sorted by size, every stretch of it gives its share, and the words taken come close
to the target.

The running total of a source is not computed in one task: documents are range-partitioned
by source and size, numbered within their partition, and moved on by what the partitions before
hold (see ``tables.numbered``).

Of a source with few documents, a single long one can decide how near the words taken come to
the target.  The random offset is therefore chosen among ``OFFSETS`` evenly spaced ones, as the one
that misses the target least.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.tables import numbered, stored

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row for each source: source_key, source, source_size.  Sources in
    code point order, null last, take the weights in turn and share the sum of all
    sizes.  No target exceeds ``most_copies`` times the source's size: what it can't
    take is shared again among the others by weight.

    With sources sorted by size per weight, the full ones come first.  If ``i`` sources
    are full, the others get (total - their limits) / (weights left) for each unit of
    weight; the first source that can take this share, and all after it, are not full.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    total = Window.partitionBy()
    by_limit = Window.orderBy("limit_by_weight", "source_key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    chosen = F.array(*[F.lit(float(w)) for w in weights])
    placed = (sizes.withColumn("weight", F.get(chosen, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
              .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
              .withColumn("limit_by_weight", F.col("limit") / F.col("weight")))
    shares = placed.withColumn("share", (
        F.sum("source_size").over(total) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / (F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    level = F.min(F.when(F.col("share") <= F.col("limit_by_weight"), F.struct("limit_by_weight", "source_key", "share"))).over(total)
    return shares.withColumn("level", level["share"]).select(
        "source_key", F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("limit")), F.col("limit")).alias("target"))


def plan_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES,
                seed: int = 17) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to documents with ``source`` and ``size``.

    A null source is a source of its own, and a null size counts as 0.  Sources whose documents are
    all empty have target 0 and are left out of the mix.  The same input gives the same copies: the
    offsets of a source come from a hash of its name and ``seed``, and ties in size are lined up
    by doc_id.  Repeated rows are documents of their own.  Columns of the input with the added
    names give way; all others stay, whatever their names.  An empty table gives an empty one.
    """
    added = ("source_size", "target", "copies")
    own = [c for c in docs.columns if c not in added]
    # The input's own columns travel in one struct, so none can clash with those made here.
    line = numbered(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        F.coalesce("size", F.lit(0)).alias("size"), "doc_id", F.struct(*[F.col(f"`{c}`") for c in own]).alias("own")),
        "source_key", ["size", "doc_id"])
    sizes = line.groupBy("source_key").agg(F.first("own.source").alias("source"), F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_copies)))).otherwise(0.0)
    rates = sizes.drop("source").join(source_targets(sizes, weights, most_copies), "source_key").withColumns({
        "rate": rate, "random": F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 30)) / float(OFFSETS << 30)})
    rates = stored(rates, "source-rates")

    def copies(offset):
        return F.floor(F.col("rate") * (F.col("position") + 1) + offset) - F.floor(F.col("rate") * F.col("position") + offset)

    offsets = [F.col("random") + i / OFFSETS for i in range(OFFSETS)]
    taken = line.select("source_key", "position", "size").join(rates, "source_key").groupBy("source_key", "random", "target").agg(
        *[F.sum(copies(offset) * F.col("size")).alias(f"taken_{i}") for i, offset in enumerate(offsets)])
    nearest = F.least(*[F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")), offset.alias("offset")) for i, offset in enumerate(offsets)])
    chosen = rates.join(taken.select("source_key", nearest["offset"].alias("offset")), "source_key")
    return line.select("source_key", "position", "own").join(chosen, "source_key").select(
        *[F.col("own").getField(c).alias(c) for c in own], "source_size", "target", copies(F.col("offset")).cast("int").alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document of ``docs`` repeated as often as the mix takes it, with all its columns."""
    rows = docs.select("doc_id", "source", "size", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    planned = plan_copies(rows, **options).where("copies > 0")
    repeated = planned.select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return repeated.select("document.*")
