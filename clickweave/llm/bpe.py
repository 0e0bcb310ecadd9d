"""Byte-level BPE encoding and decoding in numpy.

Texts are cut into words by the usual byte-level pattern (contractions, letters, digits
and other signs, each with a space in front, and white space), all on flat arrays of
character classes.  Words are looked up by hash in a table of words seen before.  New
ones are merged together: their symbols lie in one flat array; each round finds the
ranks of all neighbouring pairs by binary search over the sorted pair keys, and merges
the lowest-ranked pair of every word, until no pair has a rank.

Token ids are carried as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import pre_tokenizers

from clickweave.config import ship_package
from clickweave.llm.text_arrays import mixed, text_slices

TOKENS = np.dtype("<u4")
# Words whose tokens a task remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 3 << 18
# Bytes of text encoded at a time; the arrays for them take about 100 times as much.
SLICE_BYTES = 1 << 19
ROWS_AT_ONCE = 500

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")

_random = np.random.default_rng(11)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_VALUES = _random.integers(1, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of each code point: letter, number, white space or other.

    Where two Unicode versions disagree, on recently added characters, the tokenizers
    library decides, so that words are cut as it cuts them.
    """
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    classes[[c for c in range(0x3001) if regex.match(r"\s", chr(c))]] = SPACE
    library = pre_tokenizers.ByteLevel(add_prefix_space=False)
    unassigned = regex.compile(r"[\p{L}\p{N}]")
    for c in range(0x110000):
        if not classes[c] and not 0xD800 <= c < 0xE000 and category(chr(c)) == "Cn" and unassigned.match(chr(c)):
            for before, kind in (("a", LETTER), ("1", NUMBER)):
                if len(library.pre_tokenize_str(before + chr(c))) == 1:
                    classes[c] = kind
    return classes


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merges, token bytes and special tokens of a byte-level BPE file in the ``tokenizers`` format."""

    def __init__(self, content: str):
        parsed = json.loads(content)
        model, symbols = parsed["model"], byte_symbols()
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for token, i in ids.items():
            pieces[i] = bytes(symbols[c] for c in token)
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.piece_lengths = np.array([len(p) for p in pieces], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_data = np.frombuffer(b"".join(pieces), np.uint8)
        self.first_ids = np.zeros(256, np.int64)
        for c, b in symbols.items():
            self.first_ids[b] = ids[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged_ids = np.array([ids[a + b] for a, b in merges], np.int64)


def merge_words(vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words given as joined bytes and lengths; returns joined ids and their number for each word."""
    ids = vocabulary.first_ids[data]
    word = np.repeat(np.arange(len(lengths)), lengths)
    done_ids, done_words = [], []
    none = len(vocabulary.merged_ids)

    def ranks_at(places):
        """Rank of the symbols at ``places`` with their right neighbours; the last one of a word has none."""
        right = np.minimum(places + 1, len(ids) - 1)
        keys = (ids[places] << 32) | ids[right]
        at = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), len(vocabulary.pair_keys) - 1)
        return np.where((vocabulary.pair_keys[at] == keys) & (word[places] == word[right]) & (right > places), vocabulary.pair_ranks[at], none)

    ranks = ranks_at(np.arange(len(ids)))
    while len(ids):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(first, len(ids)))
        best = np.repeat(np.minimum.reduceat(ranks, first), sizes)
        finished = best == none
        if finished.any():
            done_ids.append(ids[finished])
            done_words.append(word[finished])
            ids, word, ranks, best = ids[~finished], word[~finished], ranks[~finished], best[~finished]
            if not len(ids):
                break
        chosen = ranks == best
        places = np.flatnonzero(chosen)
        # In a run such as a-a-a every other pair merges, from the left.
        follows = np.append(False, places[1:] == places[:-1] + 1)
        if follows.any():
            order = np.arange(len(places))
            since = order - np.maximum.accumulate(np.where(follows, 0, order))
            places = places[since % 2 == 0]
        ids[places] = vocabulary.merged_ids[ranks[places]]
        left = np.ones(len(ids), bool)
        left[places + 1] = False
        places -= np.arange(len(places))
        ids, word, ranks = ids[left], word[left], ranks[left]
        changed = np.concatenate([places, places[places > 0] - 1])
        ranks[changed] = ranks_at(changed)
    if not done_ids:
        return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
    joined, words = np.concatenate(done_ids), np.concatenate(done_words)
    order = np.argsort(words, kind="stable")
    return joined[order], np.bincount(words, minlength=len(lengths))


def word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words begin in the joined code points of texts that begin at ``text_starts``."""
    n = len(points)
    kind = character_classes()[points]
    new_text = np.zeros(n + 1, bool)
    new_text[text_starts] = True
    new_text[n] = True
    same = np.append(False, kind[1:] == kind[:-1])
    start = ~same | new_text[:-1]
    space = kind == SPACE
    # The last white-space character before other text: a plain space belongs to the next word,
    # anything else is a word of its own.
    before_text = space & ~new_text[1:] & ~np.append(space[1:], False)
    start[before_text] = True
    joins = np.flatnonzero(before_text & (points == 0x20))
    start[joins + 1] = False
    # Contractions count only where a word begins with the apostrophe; they may follow each other.
    marks = np.flatnonzero((points == 0x27) & start[:n])
    marks = marks[marks + 1 < n]
    if len(marks):
        reach = 0
        for i in np.flatnonzero((points == 0x27)):
            if (start[i] or i == reach) and i + 1 < n and not new_text[i + 1]:
                end = i + 1
                while end < min(i + 3, n) and not new_text[end]:
                    end += 1
                tail = "".join(map(chr, points[i + 1:end]))
                length = next((len(c) for c in _CONTRACTIONS if tail.startswith(c)), 0)
                if length:
                    start[i] = True
                    reach = i + 1 + length
                    start[i + 1:reach] = False
                    if reach < n:
                        if not (space[reach] and start[reach]):
                            start[reach] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes batches of texts, remembering the tokens of words seen before.

    ``encode_words`` turns new words (joined bytes, lengths) into joined ids and their
    number for each word.
    """

    def __init__(self, encode_words: Callable, special: dict[str, int]):
        self.encode_words = encode_words
        self.special = special
        self.forget()

    def forget(self):
        self.known = np.zeros(0, np.uint64)
        self.known_start = np.zeros(0, np.int64)
        self.known_count = np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.uint32)

    def _remember(self, hashes, data, start, lengths):
        """Adds words with new hashes, in ascending order, given by place in ``data``."""
        spans = np.repeat(start - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        ids, counts = self.encode_words(data[spans], lengths)
        # Both hash lists are sorted, so the new words are put in their places.
        at = np.searchsorted(self.known, hashes)
        self.known_start = np.insert(self.known_start, at, len(self.tokens) + np.cumsum(counts) - counts)
        self.known_count = np.insert(self.known_count, at, counts)
        self.known = np.insert(self.known, at, hashes)
        self.tokens = np.concatenate([self.tokens, ids.astype(np.uint32)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Joined token ids of texts in UTF-8, and their number for each text."""
        if not len(data):
            return np.zeros(0, TOKENS), np.zeros(len(offsets) - 1, np.int64)
        lead = (data & 0xC0) != 0x80
        char_at = np.flatnonzero(lead)
        points = data if len(char_at) == len(data) else np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        text_chars = np.searchsorted(char_at, offsets)
        start = char_at[word_starts(points, text_chars[:-1][offsets[:-1] < offsets[1:]])]
        lengths = np.diff(np.append(start, len(data)))
        place = np.arange(len(data)) - np.repeat(start, lengths)
        values = _BYTE_VALUES[data] * (_PLACE_VALUES[place & 0xFFFF] + ((place >> 16) << 1).astype(np.uint64))
        hashes = mixed(np.add.reduceat(values, start) + lengths.astype(np.uint64))
        distinct, sample, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        if len(self.known) + new.sum() > REMEMBERED_WORDS:
            self.forget()
            new[:] = True
        if new.any():
            self._remember(distinct[new], data, start[sample[new]], lengths[sample[new]])
        at = np.searchsorted(self.known, distinct)
        counts = self.known_count[at][back]
        ends = np.cumsum(counts)
        ids = self.tokens[np.repeat(self.known_start[at][back] - (ends - counts), counts) + np.arange(ends[-1])]
        total = np.append(0, ends)
        return ids.astype(TOKENS, copy=False), np.diff(total[np.searchsorted(start, offsets)])

    def encode_column(self, column: pa.Array) -> Iterator[bytes]:
        """Token ids of each text as bytes; strings of special tokens in a text become their ids."""
        for row, end, data, offsets in text_slices(column, SLICE_BYTES):
            raw = data.tobytes()
            if any(s.encode() in raw for s in self.special):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    yield self._encode_with_special(raw[a:b])
                continue
            ids, counts = self.encode(data, offsets)
            packed, ends = ids.tobytes(), np.cumsum(counts) * 4
            for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
                yield packed[a:b]

    def _encode_with_special(self, text: bytes) -> bytes:
        names = sorted(self.special, key=len, reverse=True)
        parts = regex.split("(" + "|".join(map(regex.escape, names)) + ")", text.decode())
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], TOKENS).tobytes())
            elif part:
                data = np.frombuffer(part.encode(), np.uint8)
                out.append(self.encode(data, np.array([0, len(data)]))[0].tobytes())
        return b"".join(out)


def decode_tokens(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    """The bytes that the tokens stand for."""
    lengths = vocabulary.piece_lengths[ids]
    ends = np.cumsum(lengths)
    if not len(ids):
        return b""
    return vocabulary.piece_data[np.repeat(vocabulary.piece_starts[ids] - (ends - lengths), lengths) + np.arange(ends[-1])].tobytes()


def read_vocabulary(path: str) -> str:
    """Content of a vocabulary file, read on the driver; tasks get it with the function they run."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(2)
def _parsed(content: str) -> Vocabulary:
    return Vocabulary(content)


@lru_cache(1)
def _encoder(content: str) -> Encoder:
    """One encoder for each Python worker, so that its table of words serves all its tasks."""
    vocabulary = _parsed(content)
    return Encoder(lambda data, lengths: merge_words(vocabulary, data, lengths), vocabulary.special)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few enough at a time that results never add up to a whole Arrow batch of long texts."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Replaces ``text`` by ``token_ids`` (binary); other columns stay.

    Null and empty texts give no ids, and bytes that aren't UTF-8 are read as U+FFFD.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    others = [f for f in docs.schema.fields if f.name not in ("text", "token_ids")]

    def encode(batches):
        encoder = _encoder(content.value)
        for batch in small_batches(batches):
            ids = pa.array(encoder.encode_column(batch.column("text")), pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in others], ids], names=[*[f.name for f in others], "token_ids"])

    chosen = docs.select(*[F.col(f"`{f.name}`") for f in others], F.make_valid_utf8("text").alias("text"))
    return chosen.mapInArrow(encode, StructType([*others, StructField("token_ids", BinaryType())]))


def decode_texts(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Adds ``text``, decoded from ``token_ids``; bytes that are not UTF-8 become U+FFFD."""
    spark = encoded.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    fields = [f for f in encoded.schema.fields if f.name != "text"]

    def decode(batches):
        vocabulary = _parsed(content.value)
        for batch in small_batches(batches):
            texts = (decode_tokens(vocabulary, np.frombuffer(x.as_buffer(), TOKENS)).decode("utf-8", "replace") if x.is_valid else ""
                     for x in batch.column("token_ids"))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in fields], pa.array(texts, pa.string())],
                                             names=[*[f.name for f in fields], "text"])

    return encoded.select(*[F.col(f"`{f.name}`") for f in fields]).mapInArrow(decode, StructType([*fields, StructField("text", StringType())]))
