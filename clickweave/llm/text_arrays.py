"""Words of many texts as flat numpy arrays, for operators that run on Arrow batches.

Texts stay UTF-8 bytes: an Arrow string column is viewed in place and split into
slices of a few megabytes, so memory depends on the slice size and the longest text,
not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[_IS_SPACE] = 0
_PLACE_VALUES = _random.integers(1, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RUN_VALUES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, text offsets) for stretches of a string or binary column; null counts as empty.

    A stretch has at most ``limit`` bytes, or is a single text.
    """
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """The words of a stretch of texts.

    ``start`` and ``end`` are byte positions, ``hashes`` 64-bit hashes, and the words of
    text ``i`` are ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on, across text borders too; callers mask those."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(length):
            total += self.hashes[i:i + n] * _RUN_VALUES[i]
        return mixed(total)


def words_in(data: np.ndarray, offsets: np.ndarray, lower: bool = False, separators: np.ndarray = _IS_SPACE) -> Words:
    """Words between white space, or other bytes marked in ``separators``; ``lower`` turns A-Z into a-z first."""
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    space = separators[data]
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = space[:-1]
    border[offsets] = True
    start = np.flatnonzero(border[:-1] & ~space)
    border[:-1] = space
    border[-1] = True
    border[offsets[1:]] = True
    end = np.flatnonzero(border[1:] & ~space) + 1
    if not len(start):
        return Words(data, start, end, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    place = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(data)]])))
    values = np.where(space, np.uint64(0), _BYTE_VALUES[data]) * (_PLACE_VALUES[place & 0xFFFF] + ((place >> 16) << 1).astype(np.uint64))
    hashes = mixed(np.add.reduceat(values, start) + (end - start).astype(np.uint64))
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))
