"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces links so that every document points at a smaller one, until each
points at the smallest of its component.  Nothing is gathered per component: a step is
an aggregation and a join over links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import work_dir


def _stored(links: DataFrame, folder: str, step: int) -> DataFrame:
    path = f"{folder}/step={step}"
    links.where("a > b").distinct().write.parquet(path)
    return links.sparkSession.read.parquet(path)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node that has a link; component is its smallest reachable node.

    ``links`` has two bigint columns ``a`` and ``b``, in any order; loops and repeats do
    no harm.  Intermediate links go to the cluster's shared folder, which also cuts the
    lineage.
    """
    folder = work_dir(links.sparkSession, "links")
    current = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), folder, 0)
    before, step = _fingerprint(current), 0
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        step += 1
        current = _stored(small.select("link.*"), folder, step)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
