"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  A letter trigram is bound into one vector:
the product of its letters' vectors, rotated by two, one and no places, so that order
counts.  A text's profile is the sum of its trigram vectors, and a language's prototype
the sum of the unit profiles of its training texts.  A text gets the language whose
prototype has the highest cosine with its profile.  Before comparing, the mean of all
prototypes is taken out of both, because it holds what the languages share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import ship_package
from clickweave.llm.bpe import LETTER, character_classes

DIMENSIONS = 1024
UNDETERMINED = "und"
# Training texts of one language, at most about; chosen by a hash of id and text.
SAMPLE_PER_LANGUAGE = 2000
# Trigram vectors that a task remembers.
REMEMBERED_TRIGRAMS = 1 << 14


@lru_cache(1 << 14)
def letter_vector(point: int) -> np.ndarray:
    return np.random.default_rng((97, point)).integers(0, 2, DIMENSIONS, dtype=np.int8) * np.int8(2) - np.int8(1)


class Profiler:
    """Turns texts into profiles, remembering trigram vectors."""

    def __init__(self):
        self.forget()

    def forget(self):
        self.known = np.zeros(0, np.int64)
        self.rows = np.zeros(0, np.int64)
        self.vectors = np.zeros((1 << 10, DIMENSIONS), np.float32)

    def rows_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Places of the sorted ``trigrams`` in ``vectors``, binding new ones first."""
        at = np.searchsorted(self.known, trigrams)
        new = np.append(self.known, -1)[at] != trigrams
        if new.any():
            bound = np.array([np.roll(letter_vector(t >> 42), 2) * np.roll(letter_vector((t >> 21) & 0x1FFFFF), 1)
                              * letter_vector(t & 0x1FFFFF) for t in trigrams[new].tolist()], np.float32)
            filled, needed = len(self.known), len(self.known) + len(bound)
            if needed > len(self.vectors):
                grown = np.zeros((max(needed, 2 * len(self.vectors)), DIMENSIONS), np.float32)
                grown[:filled] = self.vectors[:filled]
                self.vectors = grown
            self.vectors[filled:needed] = bound
            rows = np.append(self.rows, np.arange(filled, needed))
            known = np.append(self.known, trigrams[new])
            order = np.argsort(known)
            self.known, self.rows = known[order], rows[order]
            at = np.searchsorted(self.known, trigrams)
        return self.rows[at]

    def profile(self, text: str | None) -> np.ndarray | None:
        """Profile of length 1, or None for a text without letters."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32).astype(np.int64)
        letter = character_classes()[points] == LETTER
        if not letter.any():
            return None
        # Everything between letters counts as one border.
        points = np.where(letter, points, 0)
        points = points[letter | np.append(False, letter[:-1])]
        points = np.concatenate([[0], points, [0]])
        trigrams, counts = np.unique((points[:-2] << 42) | (points[1:-1] << 21) | points[2:], return_counts=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for i in range(0, len(trigrams), 4096):
            if len(self.known) > REMEMBERED_TRIGRAMS:
                self.forget()
            rows = self.rows_of(trigrams[i:i + 4096])
            total += counts[i:i + 4096].astype(np.float32) @ self.vectors[rows]
        length = np.linalg.norm(total)
        return total / length if length else None


@lru_cache(1)
def _profiler() -> Profiler:
    return Profiler()


def _sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            profile = _profiler().profile(text.as_py())
            if profile is not None:
                sums[lang] = sums.get(lang, 0) + profile.astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                     names=["lang", "profile"])


def learn_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Prototype of each language in ``labelled`` (text, lang, and doc_id for choosing the sample).

    Rows without text or language teach nothing.  One number for each language and
    dimension reaches the driver.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[x for lang, n in sorted(counts.items()) for x in (F.lit(lang), F.lit(min(1.0, sample_per_language / n)))])
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sums = (labelled.where(chance < share[F.col("lang")]).select(F.make_valid_utf8("text").alias("text"), "lang")
            .mapInArrow(_sum_profiles, "lang string, profile array<double>")
            .select("lang", F.posexplode("profile").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas())
    prototypes = {}
    for lang, rows in sums.groupby("lang"):
        vector = np.zeros(DIMENSIONS)
        vector[rows["at"]] = rows["value"]
        prototypes[lang] = vector / np.linalg.norm(vector)
    return prototypes


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Replaces ``text`` by ``lang_pred`` and ``score`` (cosine, 0 to 1); only ``text`` is looked at.

    Texts that are null or have no letter get ``und`` with score 0, as does everything when
    no language was learned.  Bytes that aren't UTF-8 are read as U+FFFD.  Columns ``lang_pred`` and
    ``score`` of the input give way, and repeated rows get equal results.
    """
    ship_package(docs.sparkSession)
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names]).reshape(-1, DIMENSIONS)
    shared = matrix.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    matrix = matrix - shared
    matrix = (matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)).astype(np.float32)
    shared = shared.astype(np.float32)
    others = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def identify(batches):
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text"):
                profile = _profiler().profile(text.as_py()) if names else None
                if profile is None:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                own = profile - shared
                cosines = matrix @ own / max(float(np.linalg.norm(own)), 1e-12)
                best = int(cosines.argmax())
                found.append(names[best])
                scores.append(float(min(max(cosines[best], 0.0), 1.0)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*others, "lang_pred", "score"])

    chosen = docs.select(*[F.col(f"`{c}`") for c in others], F.make_valid_utf8("text").alias("text"))
    schema = chosen.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return chosen.mapInArrow(identify, schema)
