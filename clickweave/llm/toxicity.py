"""Toxicity scores from a linear classifier that must not react to identity terms.

A text is the set of its words.  Logistic regression with an L1 penalty learns which words
mark toxic texts.  In addition, each training text that mentions an identity term has a
counterfactual: the same text with the term swapped for another of its kind.  The squared
change of the score between the two is part of the loss.  Mentioning a group
therefore can't raise the score by itself, however often the training texts that mention
it are toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import ship_package
from clickweave.llm.tables import stored
from clickweave.llm.text_arrays import text_slices, words_in

# Labelled texts used for training, at most about, and their distinct words in total; chosen by a hash of the id.
TRAINING_TEXTS = 12_000
TRAINING_WORDS = 20_000_000
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "hispanic", "african", "european"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("immigrant", "refugee", "foreigner", "citizen"), ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind"), ("old", "young"),
)

# Words are runs of letters, digits and apostrophes; bytes outside ASCII count as letters.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), 39, *range(128, 256)]] = False


@dataclass
class ToxicityModel:
    """Weights by sorted word hash."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def word_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the hashes of its distinct lower-cased words."""
    for _, _, data, offsets in text_slices(column):
        words = words_in(data, offsets, lower=True, separators=_SEPARATORS)
        for first, last in zip(words.first[:-1], words.first[1:]):
            yield np.unique(words.hashes[first:last])


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return np.array([s[0] for s in word_sets(pa.array(words, pa.string()))], np.uint64)


def fit(texts: Sequence[np.ndarray], toxic: np.ndarray, identity_terms=IDENTITY_TERMS, swap_penalty: float = 1.0,
        sparsity: float = 3e-4, evidence: float = 0.6, steps: int = 600) -> ToxicityModel:
    """Trains on word sets and 0/1 labels by accelerated proximal gradient steps.

    ``sparsity`` is the least L1 penalty and ``swap_penalty`` the weight of score changes under swaps.
    """
    toxic = np.asarray(toxic, np.float64)
    if not len(texts):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, column = np.unique(np.concatenate(texts), return_inverse=True)
    share = toxic.mean()
    # Both labels weigh the same, however rare one is.
    weight = np.where(toxic > 0, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    groups = [_hash_words(group) for group in identity_terms]
    # A word that few texts have can follow their label by chance, so its penalty is at least ``evidence``
    # standard errors of its gradient.
    penalty = np.maximum(sparsity, evidence * np.sqrt(np.bincount(column, weights=weight[row] ** 2, minlength=len(words))) / len(texts))
    # The gradient is at most the summed weight of the word's texts.  Where that is below the
    # penalty, the word's weight is zero in every step, so leaving the word out changes nothing.
    reach = np.bincount(column, weights=weight[row], minlength=len(words)) / len(texts)
    kept = np.flatnonzero((reach > penalty) | np.isin(words, np.concatenate(groups) if groups else []))
    new = np.full(len(words), -1)
    new[kept] = np.arange(len(kept))
    words, column = words[kept], new[column]
    row, column = row[column >= 0], column[column >= 0]
    # Swaps: in each text, every identity term present is replaced by the next of its group.
    swap_row, swap_column, swap_sign = [], [], []
    for group in groups:
        at = np.searchsorted(words, group)
        known = (at < len(words)) & (words[np.minimum(at, len(words) - 1)] == group)
        for i, place in enumerate(at):
            if known[i]:
                mentions = row[column == place]
                swap_row.append(mentions), swap_column.append(np.full(len(mentions), place)), swap_sign.append(np.ones(len(mentions)))
                j = (i + 1) % len(group)
                # A term that no text uses has weight 0, so only known ones enter.
                if known[j]:
                    swap_row.append(mentions), swap_column.append(np.full(len(mentions), at[j])), swap_sign.append(-np.ones(len(mentions)))
    swap_row, swap_column, swap_sign = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (swap_row, swap_column, swap_sign))
    size, count = len(words), len(texts)

    def slope_of(scores, changes, row, column):
        """Gradient by weight for given slopes by text and, for the swaps, score changes."""
        slope = np.bincount(column, weights=scores[row], minlength=size)
        if len(swap_row):
            slope += 2 * swap_penalty * np.bincount(swap_column, weights=swap_sign * changes[swap_row], minlength=size)
        return slope / count

    def descend(w, bias, row, column, penalty, ridge):
        """Accelerated proximal gradient steps over the words in ``column``."""
        free = np.bincount(column, minlength=size) > 0
        change_of = lambda v: np.bincount(swap_row, weights=swap_sign * v[swap_column], minlength=count)
        # Step size from the largest curvature, found by power iteration.
        v, curvature = np.ones(size + 1), 1.0
        for _ in range(30):
            v /= np.linalg.norm(v)
            score = weight * (np.bincount(row, weights=v[column], minlength=count) + v[-1]) / 4
            v = np.append(slope_of(score, change_of(v), row, column), score.mean())
            curvature = np.linalg.norm(v)
        step = 0.9 / (curvature + ridge)
        ahead, bias_ahead = w, bias
        for k in range(steps):
            score = np.bincount(row, weights=ahead[column], minlength=count) + bias_ahead
            error = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic)
            moved = ahead - step * (slope_of(error, change_of(ahead), row, column) + ridge * ahead)
            moved = np.where(free, np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0), 0)
            bias_moved = bias_ahead - step * error.mean()
            momentum = k / (k + 3)
            ahead, bias_ahead = moved + momentum * (moved - w), bias_moved + momentum * (bias_moved - bias)
            w, bias = moved, bias_moved
        return w, bias

    # First the penalty picks the words; then their weights are fitted without it.
    w, bias = descend(np.zeros(size), 0.0, row, column, penalty[kept], 0.0)
    picked = w[column] != 0
    w, bias = descend(w, bias, row[picked], column[picked], 0.0, 1e-6)
    used = w != 0
    return ToxicityModel(words[used], w[used], float(bias))


def learn_toxicity(labelled: DataFrame, training_texts: int = TRAINING_TEXTS, training_words: int = TRAINING_WORDS,
                   **options) -> ToxicityModel:
    """Trains on ``labelled`` (doc_id, text, toxic); rows without a label teach nothing.

    About ``training_texts`` rows are used, or fewer where these have more than ``training_words``
    distinct words in total.  Their word hashes are made on the executors and only those reach the driver.
    Repeated rows count as often as they occur, also with contradictory labels.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("toxic is not null")
    share = min(1.0, training_texts / max(labelled.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = labelled.where(place < F.lit(int(share * (1 << 30)))).select(F.col("toxic").cast("int").alias("toxic"), place.alias("place"), "text")

    def features(batches):
        for batch in batches:
            sets = pa.array([s.view(np.int64) for s in word_sets(batch.column("text"))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("place"), sets], names=["toxic", "place", "words"])

    found = stored(chosen.mapInArrow(features, "toxic int, place long, words array<long>"), "toxicity-words")
    total = found.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    share = min(share, share * training_words / max(total, 1))
    rows = found.where(F.col("place") < F.lit(int(share * (1 << 30)))).select("toxic", "words").toArrow()
    if not rows.num_rows:
        return fit([], np.zeros(0))
    rows = rows.combine_chunks()
    words = rows.column("words").chunk(0)
    flat, ends = words.flatten().to_numpy().view(np.uint64), words.offsets.to_numpy() - words.offsets[0].as_py()
    return fit([flat[a:b] for a, b in zip(ends[:-1], ends[1:])], rows.column("toxic").to_numpy(), **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replaces ``text`` by ``score``, the probability of label 1; only ``text`` is looked at.

    Null and empty texts have no words and get the score of the model's bias.
    """
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("text", "score")]

    def score(batches):
        for batch in batches:
            scores = []
            for words in word_sets(batch.column("text")):
                at = np.searchsorted(words, model.words)
                found = np.zeros(len(at), bool)
                inside = at < len(words)
                found[inside] = words[at[inside]] == model.words[inside]
                scores.append(1 / (1 + np.exp(-np.clip(model.bias + model.weights[found].sum(), -30, 30))))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(scores, pa.float64())], names=[*others, "score"])

    chosen = docs.select(*[F.col(f"`{c}`") for c in others], "text")
    return chosen.mapInArrow(score, chosen.drop("text").schema.add("score", "double"))
