"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct five-word shingles.  Its sketch keeps, for each
of many hash functions, the smallest exponential value of any shingle, truncated to a
fine exponential scale: two sets agree in a register with about their Jaccard
similarity, and registers of a union are the maxima of the registers.

1. Documents with equal sets become one class, so exact copies cost one row each.
2. Registers are banded.  Classes that share a band fall into one candidate cluster.
3. Clusters are compared in cells of bounded size.  In a cell the registers give a joint
   likelihood estimate of the similarity of each pair; pairs that could reach the
   threshold are confirmed on the full sets, most similar first, and pairs already
   connected are skipped.  What leaves a cell is a forest of confirmed links, never all
   pairs.
4. Links become components.

A pair at a similarity of 0.80 shares no band with a probability of about 1 in 100,000, and a
more similar one with less.
A cluster larger than a cell is dealt out as pairs of blocks, so that all of its pairs are
still compared; that work grows with the square of the number of different texts in one
cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import ship_package, work_dir
from clickweave.llm.components import connected_components
from clickweave.llm.text_arrays import mixed, text_slices, words_in

SHINGLE_WORDS = 5
BANDS = 29
ROWS = 5
SCALE = 1.001
RATE = 20.0
TOP_REGISTER = 65535
# Shingles of one block; a cell holds one or two blocks.
CELL_SHINGLES = 1 << 20
# How far below the threshold an estimate may lie: over four standard errors of 145 registers at 0.80.
MARGIN = 0.16

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BAND_VALUES = _random.integers(1, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles (A-Z lower-cased).

    A text with fewer than five words has its whole word sequence as one shingle, and a
    text without words none.
    """
    for row, end, data, offsets in text_slices(column):
        words = words_in(data, offsets, lower=True)
        runs = words.run_hashes(SHINGLE_WORDS)
        for first, last in zip(words.first[:-1], words.first[1:]):
            if last - first >= SHINGLE_WORDS:
                yield np.unique(runs[first:last - SHINGLE_WORDS + 1])
            elif last > first:
                whole = np.uint64(last - first)
                for h in words.hashes[first:last]:
                    whole = mixed(np.array([whole], np.uint64) * np.uint64(3) + h)[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        least = np.minimum(least, (short[i:i + 1024, None] * _FACTORS + _SHIFTS).min(axis=0))
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(SCALE)), 0, TOP_REGISTER).astype(np.uint16)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            if len(shingles):
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                folded = (registers(shingles).reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * _BAND_VALUES
                bands.append(mixed(folded.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            else:
                digests.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_digest", "bands"])


def estimate_similarity(above: np.ndarray, below: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Joint maximum-likelihood estimate of the Jaccard similarity of sets of known sizes.

    ``above`` and ``below`` count the registers in which the first set's is larger or
    smaller.  With u and v the sets' shares of the summed sizes, a register is larger with
    probability p(u - v j), smaller with p(v - u j) and equal otherwise.  The likelihood has
    one maximum in j; its slope is bisected.
    """
    m = BANDS * ROWS
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    log_scale = np.log(SCALE)
    p = lambda x: -np.log1p(-x * (SCALE - 1) / SCALE) / log_scale
    slope_of = lambda x: (SCALE - 1) / SCALE / (1 - x * (SCALE - 1) / SCALE) / log_scale
    for _ in range(20):
        j = (low + high) / 2
        x, y = np.maximum(u - v * j, 1e-12), np.maximum(v - u * j, 1e-12)
        dx, dy = -v * slope_of(x), -u * slope_of(y)
        slope = above * dx / p(x) + below * dy / p(y) - (m - above - below) * (dx + dy) / np.maximum(1 - p(x) - p(y), 1e-12)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def _links_in_cell(threshold: int):
    def compare(key, table):
        table = table.sort_by("doc_id").combine_chunks()
        column = table.column("text").combine_chunks()
        ids, block = table.column("doc_id").to_numpy(), table.column("block").to_numpy()
        sets = list(shingle_sets(column if isinstance(column, pa.Array) else column.chunk(0)))
        sizes = np.array([len(s) for s in sets], np.float64)
        sketches = np.array([registers(s) for s in sets])
        across = key[1].as_py() != key[2].as_py()
        parent = np.arange(len(ids))

        def root(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        pairs = []
        for i in range(len(ids) - 1):
            others = np.arange(i + 1, len(ids))
            # Sizes alone rule a pair out when the smaller set can't fill the union.
            fits = 100 * np.minimum(sizes[i], sizes[others]) >= threshold * np.maximum(sizes[i], sizes[others])
            if across:
                fits &= block[others] != block[i]
            others = others[fits]
            if len(others):
                above, below = (sketches[i] > sketches[others]).sum(axis=1), (sketches[i] < sketches[others]).sum(axis=1)
                similar = estimate_similarity(above, below, np.full(len(others), sizes[i]), sizes[others])
                near = similar >= threshold / 100 - MARGIN
                pairs.append(np.stack([np.full(near.sum(), i, np.float64), others[near], similar[near]]))
        found = []
        if pairs:
            pairs = np.concatenate(pairs, axis=1)
            for i, j in pairs[:2, np.argsort(-pairs[2], kind="stable")].T.astype(np.int64):
                a, b = root(i), root(j)
                if a != b:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= threshold * (len(sets[i]) + len(sets[j]) - common):
                        parent[max(a, b)] = min(a, b)
                        found.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare


def near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id, kept.

    Documents are linked when 100 * |intersection| >= threshold * |union| of their shingle
    sets.  ``component_id`` is the smallest doc_id reachable over links, and that document is
    kept.  Texts that are null or without words link with nothing.  Rows without a doc_id
    can't be named in a link: they stay alone with a null component_id and are kept.  Rows with the same
    doc_id count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.mapInArrow(_sketch_batches, "doc_id long, n_shingles long, set_digest binary, bands array<long>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    named = sketches.where("doc_id is not null and set_digest is not null")
    classes = named.groupBy("set_digest").agg(F.min("doc_id").alias("class_id"))
    leaders = named.groupBy("set_digest").agg(F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("x")).select("x.*")
    banded = leaders.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "b")
    clusters = connected_components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), "b"))

    members = clusters.join(leaders.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("blocks"))
    members = members.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    leading = docs.join(members, "doc_id")
    cells = leading.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "text", "block", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = cells.groupBy("cluster", "low", "high").applyInArrow(_links_in_cell(threshold), "a long, b long")
    # Documents that appear in several classes (repeated ids) tie those classes together.
    components = connected_components(links)
    placed = (sketches.join(classes, "set_digest", "left")
              .join(components.withColumnRenamed("node", "class_id"), "class_id", "left"))
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id"))
    return placed.select("doc_id", "n_shingles", component_id.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """The rows of ``docs`` whose document is kept: of each component, the one with the smallest doc_id.

    Repeated rows of a kept doc_id all stay, as do rows without a doc_id.
    """
    dropped = near_duplicates(docs, threshold).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
