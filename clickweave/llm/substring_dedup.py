"""Removing passages that repeat across documents.

1. Anchors: in each stretch of 13 words, the five-word run with the smallest hash is the anchor.
   Equal stretches have equal anchors, and neighbouring ones mostly share theirs, so a
   document has far fewer anchors than words.  Anchors are joined across documents.
2. Stretches: those whose anchor several documents share are hashed whole and grouped by hash.
   A stretch of 13 words counts as matched when its first document is an
   earlier one; that is settled by stretch, never by pairs of documents, so a passage
   that a third of all documents share costs each of them one row per stretch.
3. Matched stretches that overlap join into maximal repeats, which are removed.

Whole copies of an earlier text need no search: all their stretches are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import ship_package
from clickweave.llm.text_arrays import Words, text_slices, words_in
from clickweave.llm.texts import whole_text

REPEAT_WORDS = 13
ANCHOR_WORDS = 5
LAST_DOCUMENT = (1 << 63) - 1


def _anchors(words: Words, repeat_words: int) -> np.ndarray:
    """For each word, the anchor of the stretch that starts there (valid within one text)."""
    runs = words.run_hashes(ANCHOR_WORDS)
    choices = repeat_words - ANCHOR_WORDS + 1
    n = len(runs) - choices + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    least = runs[:n].copy()
    for i in range(1, choices):
        np.minimum(least, runs[i:i + n], out=least)
    return least


def _find_anchors(repeat_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for row, end, data, offsets in text_slices(batch.column("text")):
                words = words_in(data, offsets)
                anchors = _anchors(words, repeat_words)
                found = [np.unique(anchors[a:max(a, b - repeat_words + 1)]) for a, b in zip(words.first[:-1], words.first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(ids[row:end], [len(f) for f in found]))],
                    names=["anchor", "doc"])

    return find


def _find_stretches(repeat_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            shared = batch.column("anchors")
            ends, shared = shared.offsets.to_numpy() - shared.offsets[0].as_py(), shared.flatten().to_numpy().view(np.uint64)
            for row, end, data, offsets in text_slices(batch.column("text")):
                words = words_in(data, offsets)
                anchors, stretches = _anchors(words, repeat_words), words.run_hashes(repeat_words)
                found = []
                for i, a, b in zip(range(row, end), words.first[:-1], words.first[1:]):
                    b = max(a, b - repeat_words + 1)
                    found.append(np.unique(stretches[a:b][np.isin(anchors[a:b], shared[ends[i]:ends[i + 1]])]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(ids[row:end], [len(f) for f in found]))],
                    names=["stretch", "doc"])

    return find


def _covered_words(texts: pa.Array, repeats: pa.Array, repeat_words: int) -> Iterator[np.ndarray]:
    """For each text, which of its words lie in one of the stretches listed for it."""
    for row, end, data, offsets in text_slices(texts):
        words = words_in(data, offsets)
        stretches = words.run_hashes(repeat_words)
        for i, a, b in zip(range(row, end), words.first[:-1], words.first[1:]):
            begins = np.isin(stretches[a:max(a, b - repeat_words + 1)], repeats[i].values.to_numpy().view(np.uint64))
            # +1 where a stretch begins and -1 behind its end: words with a positive sum are covered.
            steps = np.zeros(b - a + 1, np.int64)
            steps[:len(begins)] += begins
            steps[repeat_words:repeat_words + len(begins)] -= begins
            yield np.cumsum(steps[:-1]) > 0


def _remove(repeat_words: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, texts = [], [], []
            searched = batch.filter(batch.column("repeats").is_valid())
            covered = _covered_words(searched.column("text"), searched.column("repeats"), repeat_words)
            for text, is_copy, repeats in zip(*map(batch.column, ("text", "is_copy", "repeats"))):
                # On bytes, split() cuts at exactly the white space that separates words here.
                words = text.as_buffer().to_pybytes().split()
                kept = list(compress(words, ~next(covered))) if repeats.is_valid else words
                if is_copy.as_py() and len(words) >= repeat_words:
                    kept = []
                totals.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    return remove


def remove_repeats(docs: DataFrame, repeat_words: int = REPEAT_WORDS) -> DataFrame:
    """One row for each document: doc_id, n_words, n_removed, text (kept words joined by one space).

    A word goes if it lies in a stretch of ``repeat_words`` words that also occurs in a
    document with a smaller doc_id; stretches are judged on the whole input.  Documents
    without a doc_id come after all others.  Rows with the same doc_id count as one document, so they
    don't remove each other's words.  Null and empty texts have no words,
    and bytes that aren't UTF-8 are read as U+FFFD.
    """
    ship_package(docs.sparkSession)
    # All joins of texts use exactly these columns and this key, so Spark shuffles the texts once.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_DOCUMENT)).alias("doc"),
                        F.make_valid_utf8(whole_text(F.col("text"))).alias("text"))
    digests = texts.select("doc", F.xxhash64("text").alias("version"), F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copied = digests.join(first, "digest").where("doc > first").groupBy("doc").agg(F.collect_set("version").alias("copied"))

    is_copy = F.coalesce(F.array_contains("copied", F.xxhash64("text")), F.lit(False))
    originals = texts.join(copied, "doc", "left").where(~is_copy).select("doc", "text")
    anchors = originals.mapInArrow(_find_anchors(repeat_words), "anchor long, doc long")
    shared = anchors.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    # At most one entry for each word of the document.
    by_document = anchors.join(shared.select("anchor"), "anchor").groupBy("doc").agg(F.collect_list("anchor").alias("anchors"))

    searched = (texts.join(by_document.join(copied, "doc", "left"), "doc").where(~is_copy)
                .select("doc", "text", "anchors"))
    # Hashes alone are shuffled; their places are found again in the text that they are removed from.
    stretches = searched.mapInArrow(_find_stretches(repeat_words), "stretch long, doc long")
    owners = stretches.groupBy("stretch").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    repeats = (stretches.join(owners, "stretch").where("doc > first").groupBy("doc")
               .agg(F.collect_list("stretch").alias("repeats")))

    judged = texts.join(repeats.join(copied, "doc", "full"), "doc", "left")
    return judged.select(
        F.when(F.col("doc") != LAST_DOCUMENT, F.col("doc")).alias("doc_id"), "text",
        is_copy.alias("is_copy"), "repeats").mapInArrow(_remove(repeat_words), "doc_id long, n_words long, n_removed long, text string")
