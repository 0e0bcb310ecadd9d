"""Quality scores from logistic regression over hashed word n-grams.

Tokens are runs of letters and digits, and runs of other signs.  Features are single tokens,
pairs of neighbours, and triples of token shapes (case, digits, a repeat of the token before, or
the signs themselves), so that junk is known by its form where its words are new.  All are hashed into
one weight table, and a text's score is a sparse dot product: the mean weight of its features.

Weights are learned by follow-the-regularised-leader updates, one text after the other.  Each
partition of the labelled texts learns on its own from the state that all share, and the
states are averaged after every pass, so all labelled texts take part and the driver gets one table.

Null and empty texts have no features and get the score that the bias gives.  Repeated rows count
as often as they occur, also with contradictory labels; rows without a label teach nothing.
Without labelled texts every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import ship_package
from clickweave.llm.tables import stored
from clickweave.llm.text_arrays import mixed, text_slices, words_in

# Weights in the table, a power of two; the last one is the bias.
BUCKETS = 1 << 18
# Scores are means over a text's features, so the step is large.
SCALE = 20.0

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass
class QualityModel:
    weights: np.ndarray


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight indexes of all features of a stretch of texts, and where each text's begin (with the end)."""
    letters = words_in(data, offsets, separators=~_LETTERS)
    signs = words_in(data, offsets, separators=_LETTERS | _SPACE)
    start = np.concatenate([letters.start, signs.start])
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.concatenate([letters.end, signs.end])[order]
    hashes = np.concatenate([letters.hashes, signs.hashes])[order]
    first = np.searchsorted(start, offsets)
    if not len(start):
        return np.zeros(0, np.int64), first
    # Shapes: how many capitals and digits a word has, or the hash of signs.
    count = lambda low, high: np.diff(np.append(0, np.cumsum((data >= low) & (data <= high)))[np.stack([start, end])], axis=0)[0]
    capitals, digits, length = count(65, 90), count(48, 57), end - start
    shape = (np.minimum(capitals, 2) + 3 * (capitals == length) + 6 * (digits > 0) + 12 * (length > 20)).astype(np.uint64)
    shape[1:] += np.uint64(24) * (hashes[1:] == hashes[:-1]).astype(np.uint64)
    shape = np.where(_LETTERS[data[start]], shape, hashes)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found, owner = [mixed(hashes * _SALTS[0])], [text]
    inside = text[1:] == text[:-1]
    found.append(mixed(hashes[:-1] * _SALTS[0] + hashes[1:] * _SALTS[1])[inside])
    owner.append(text[1:][inside])
    inside = text[2:] == text[:-2]
    found.append(mixed(mixed(shape[:-2]) * _SALTS[0] + mixed(shape[1:-1]) * _SALTS[1] + mixed(shape[2:]) * _SALTS[2])[inside])
    owner.append(text[2:][inside])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(found)[order] % np.uint64(BUCKETS - 1)).astype(np.int64)
    return buckets, np.searchsorted(owner[order], np.arange(len(offsets)))


def _counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct weight indexes and their share of its features."""
    for _, _, data, offsets in text_slices(column):
        buckets, first = _features(data, offsets)
        for a, b in zip(first[:-1], first[1:]):
            index, n = np.unique(buckets[a:b], return_counts=True)
            yield index, n / max(b - a, 1)


class _Learner:
    """Follow-the-regularised-leader state: summed gradients less what the weights explain, and squared gradients."""

    def __init__(self, z: np.ndarray, n: np.ndarray, rate: float, l1: float, l2: float):
        self.z, self.n, self.rate, self.l1, self.l2 = z, n, rate, l1, l2

    def weights(self, index=slice(None)) -> np.ndarray:
        z = self.z[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.n[index])) / self.rate + self.l2)

    def learn(self, index: np.ndarray, value: np.ndarray, label: float, weight: float) -> None:
        w = self.weights(index)
        score = 1 / (1 + np.exp(-np.clip(w @ value, -30, 30)))
        gradient = weight * (score - label) * value
        squared = self.n[index] + gradient ** 2
        self.z[index] += gradient - (np.sqrt(squared) - np.sqrt(self.n[index])) / self.rate * w
        self.n[index] = squared


def _with_bias(index: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.append(index, BUCKETS - 1), np.append(share * SCALE, 1.0)


def learn_quality(labelled: DataFrame, passes: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.5) -> QualityModel:
    """Trains on all rows of ``labelled`` (text, quality 0/1)."""
    spark = labelled.sparkSession
    ship_package(spark)

    # Written once, since every pass reads them.
    texts = stored(labelled.where("quality is not null").select(F.col("quality").cast("int").alias("quality"), "text"), "quality-texts")
    good, total = texts.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count(F.lit(1))).first()
    # Both labels weigh the same, however rare one is.
    balance = {1: total / 2 / max(good, 1), 0: total / 2 / max(total - good, 1)}
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for _ in range(passes if total else 0):
        shared = spark.sparkContext.broadcast((z, n))

        def learn(batches):
            learner = _Learner(*[x.copy() for x in shared.value], rate, l1, l2)
            seen = 0
            for batch in batches:
                seen += batch.num_rows
                for label, (index, share) in zip(batch.column("quality").to_pylist(), _counts(batch.column("text"))):
                    learner.learn(*_with_bias(index, share), label, balance[label])
            if seen:
                used = np.flatnonzero(learner.n)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(learner.z[used]), pa.array(learner.n[used]),
                                                  pa.array(np.full(len(used), seen))], names=["bucket", "z", "n", "texts"])

        states = texts.mapInArrow(learn, "bucket long, z double, n double, texts long")
        mean = states.groupBy("bucket").agg(*[(F.sum(F.col(c) * F.col("texts")) / total).alias(c) for c in ("z", "n")]).toArrow()
        z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
        index = mean.column("bucket").to_numpy()
        z[index], n[index] = mean.column("z").to_numpy(), mean.column("n").to_numpy()
        shared.unpersist()
    return QualityModel(_Learner(z, n, rate, l1, l2).weights())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Replaces ``text`` by ``score``, the probability of label 1; only ``text`` is looked at.

    A column ``score`` of the input gives way; all others stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    others = [c for c in docs.columns if c not in ("text", "score")]
    table = spark.sparkContext.broadcast(model.weights)

    def score(batches):
        weights = table.value
        for batch in batches:
            scores = []
            for _, _, data, offsets in text_slices(batch.column("text")):
                buckets, first = _features(data, offsets)
                summed = np.append(0, np.cumsum(weights[buckets]))
                means = (summed[first[1:]] - summed[first[:-1]]) / np.maximum(np.diff(first), 1)
                scores.append(1 / (1 + np.exp(-np.clip(SCALE * means + weights[-1], -30, 30))))
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], column], names=[*others, "score"])

    chosen = docs.select(*[F.col(f"`{c}`") for c in others], "text")
    return chosen.mapInArrow(score, chosen.drop("text").schema.add("score", "double"))
