"""Merkle manifest of a dataset: digests that prove which rows it holds and that none has changed.

Each row becomes a leaf.  In each group (a source, say) leaves stand in key order, and runs of
16 neighbours become their parent until one node is left, the group's subroot; the subroots,
ordered by group, give the root in the same way.

A level is one pass of window functions.  Columns lagged and led by 1 to 15 rows hold a node's
siblings, masked where its slot or the length of its run says that the row belongs to
another run, and the first row of a run hashes the parent.  Windows cover blocks of
neighbouring runs and never a whole group, so a group that holds a third of all rows spreads over
many tasks.

Null values have an encoding of their own, so null and empty texts differ.  Rows with equal
keys are ordered by their digest and each is a leaf.  Columns that aren't named are ignored, and an empty table
has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.tables import numbered, stored

RUN = 16
# Runs in a window partition.
BLOCK = 256


@dataclass
class Manifest:
    """``leaves``: key, tree (encoded group), position, size (of the tree), digest.  ``runs``: for
    each run of leaves, its tree and run number, subroot, root and path, the siblings of its parent and of
    all nodes above, as structs (left, right) of hex digests.  ``columns`` are the hashed ones, the key first.
    """

    leaves: DataFrame
    runs: DataFrame
    columns: tuple[str, ...]


def encoded(value: Column) -> Column:
    """``-`` for null, else the value as text behind its number of UTF-8 bytes and a colon."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: Sequence[str]) -> Column:
    """Digest of a row's values, as bytes."""
    return F.unhex(F.sha2(F.concat(*[encoded(F.col(f"`{c}`")) for c in columns]), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _neighbours() -> tuple[list[Column], list[Column]]:
    """The siblings before and after a node, nearest last and nearest first; null where there is none."""
    block = Window.partitionBy("tree", F.floor(F.col("position") / (RUN * BLOCK))).orderBy("position")
    slot = F.col("position") % RUN
    run_rows = F.least(F.lit(RUN), F.col("size") - F.col("position") + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(block)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < run_rows, F.lead("digest", k).over(block)) for k in range(1, RUN)]
    return before, after


def _joined(digests: Sequence[Column]) -> Column:
    return F.concat_ws("", *[hex_text(d) for d in digests])


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above; the last node of a tree stays as it is."""
    _, after = _neighbours()
    hashed = nodes.select("tree", "position", "size", "digest", _joined(after).alias("others")).where(F.col("position") % RUN == 0)
    parent = F.unhex(F.sha2(F.concat(hex_text(F.col("digest")), F.col("others")), 256))
    return hashed.select("tree", F.floor(F.col("position") / RUN).alias("position"), F.ceil(F.col("size") / RUN).alias("size"),
                         F.when(F.col("size") == 1, F.col("digest")).otherwise(parent).alias("digest"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels above ``nodes``, the last with one node for each tree."""
    largest = nodes.agg(F.max("size")).first()[0] or 1
    levels = []
    while True:
        nodes = stored(_parents(nodes), "merkle-level")
        levels.append(nodes)
        largest = -(-largest // RUN)
        if largest == 1:
            return levels


def _with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Adds to nodes their siblings up to the root; ``above`` has those of their parents, by tree and run."""
    before, after = _neighbours()
    sided = nodes.withColumns({"run": F.floor(F.col("position") / RUN), "left": _joined(before), "right": _joined(after)})
    own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
    return sided.join(above, ["tree", "run"]).withColumn("path", F.concat(own, "path")).drop("run", "left", "right")


def _down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Paths of all nodes of the lowest level, by tree and run; ``tops`` has those of each tree's last node."""
    above = tops.withColumn("run", F.lit(0).cast("long"))
    for nodes in reversed(levels):
        above = _with_paths(nodes, above).withColumnRenamed("position", "run").drop("size", "digest")
    return above


def build_manifest(rows: DataFrame, key: str, group: str, columns: Sequence[str]) -> Manifest:
    """The manifest of ``rows`` over the given columns, which name the key first."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))  # a null group comes first
    leaves = rows.select(F.col(f"`{key}`").alias("key"), tree.alias("tree"), row_digest(columns).alias("digest"))
    leaves = stored(numbered(leaves, "tree", ["key", "digest"]).withColumnRenamed("group_rows", "size"), "merkle-leaves")
    levels = _levels(leaves)
    subroots = levels[-1].select(F.lit("").alias("all"), F.col("tree").alias("group"), "digest")
    subroots = stored(numbered(subroots, "all", ["group"]).withColumnsRenamed({"group_rows": "size", "all": "tree"}), "merkle-subroots")
    above = _levels(subroots)
    none = F.array().cast("array<struct<left:string,right:string>>")
    root = above[-1].select("tree", F.col("digest").alias("root"), none.alias("path"))
    paths = _with_paths(subroots, _down(above, root))
    tops = paths.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return Manifest(leaves, stored(_down(levels, tops), "merkle-runs"), tuple(columns))


def verify_rows(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Checks rows against the manifest: for each of its leaves, the root that the row now leads to.

    Returns the key, leaf, subroot, root, path, folded_root (recomputed from the row as it is now and
    the leaf's path) and verified.  A leaf whose row is missing has no folded_root and fails.
    Rows that the manifest doesn't know are not reported.  Where a key is repeated, each of its rows is
    checked against each of its leaves.
    """
    key = manifest.columns[0]
    now = rows.select(F.col(f"`{key}`").alias("now_key"), row_digest(manifest.columns).alias("now"))
    leaves = manifest.leaves.join(now, F.col("key").eqNullSafe(F.col("now_key")), "left").drop("now_key")
    paths = _with_paths(leaves, manifest.runs)
    folded = F.aggregate("path", hex_text(F.col("now")), lambda h, side: F.sha2(F.concat(side["left"], h, side["right"]), 256))
    return paths.select(F.col("key").alias(key), hex_text(F.col("digest")).alias("leaf"), hex_text(F.col("subroot")).alias("subroot"),
                        hex_text(F.col("root")).alias("root"), "path", folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf's up, each level from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda side: F.concat(side["left"], side["right"]))), 256)
