"""Token ids in compact files: canonical length-limited Huffman codes with block checkpoints.

The codes come from the counts of all ids of the corpus, so common ids take few bits. A
document's bits start at a byte and fall into blocks of ``BLOCK`` ids; the position of
each block's first bit is stored beside them. Blocks can therefore be decoded on their
own, and the reader decodes many at once with one table lookup for each id.

Layout of a folder:

- ``codes``: token_id, bits. Code lengths are enough, since the codes are canonical.
- ``documents``: Parquet files in folders ``slice=N``. Documents ascend by doc_id over the
  slices and within each. Columns: doc_id, n_tokens, start_in_slice, payload,
  block_bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.config import ship_package, work_dir
from clickweave.llm.bpe import TOKENS
from clickweave.llm.text_arrays import text_slices

MOST_BITS = 16
BLOCK = 256
TOKENS_IN_SLICE = 1 << 26


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Bits of the best prefix code with no code over ``most_bits`` (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    most_bits = max(most_bits, int(np.ceil(np.log2(len(used)))))
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    level, levels = weights, []
    own = np.ones(len(weights), bool)
    for _ in range(most_bits - 1):
        levels.append(own)
        packages = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, packages])
        place = np.argsort(merged, kind="stable")
        level, own = merged[place], place < len(weights)
    levels.append(own)
    taken = 2 * len(weights) - 2
    for own in reversed(levels):
        singles = int(own[:taken].sum())
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code of each id, ids in code order): codes ascend by length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widest = int(lengths.max(initial=1))
    spans = np.left_shift(1, widest - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(spans) - spans) >> (widest - lengths[order])
    return codes, order


def pack(ids: np.ndarray, ends: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Bits of documents whose joined ids end at ``ends``.

    Returns the bytes, the byte each document ends at, and each id's first bit, counted from
    its document's first.
    """
    bits = lengths[ids]
    total = np.append(0, np.cumsum(bits))
    starts = np.append(0, ends[:-1])
    sizes = (total[ends] - total[starts] + 7) // 8
    byte_ends = np.cumsum(sizes)
    counts = ends - starts
    in_document = total[:-1] - np.repeat(total[starts], counts)
    at = in_document + np.repeat((byte_ends - sizes) * 8, counts)
    word = at >> 5
    shifted = codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
    packed = np.zeros((int(byte_ends[-1]) if len(byte_ends) else 0) // 4 + 3, np.uint32)
    if len(first):
        both = np.add.reduceat(shifted, first)
        packed[word[first]] |= (both >> np.uint64(32)).astype(np.uint32)
        packed[word[first] + 1] |= (both & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return packed.astype(">u4").tobytes(), byte_ends, in_document


class Decoder:
    """Table-driven decoding of many blocks side by side."""

    def __init__(self, lengths: np.ndarray):
        self.width = int(lengths.max(initial=1))
        _, order = canonical_codes(lengths)
        self.ids = np.repeat(order, np.left_shift(1, self.width - lengths[order])).astype(np.uint32)
        self.bits = np.repeat(lengths[order], np.left_shift(1, self.width - lengths[order]))
        spare = (1 << self.width) - len(self.ids)
        self.ids, self.bits = np.append(self.ids, np.zeros(spare, np.uint32)), np.append(self.bits, np.ones(spare, np.int64))

    def decode(self, payload: np.ndarray, first_bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Joined ids of blocks given by their first bit in ``payload`` and their number of ids."""
        padded = np.zeros(len(payload) // 4 * 4 + 12, np.uint8)
        padded[:len(payload)] = payload
        words = padded.view(">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        out = np.zeros(int(counts.sum()), TOKENS)
        order = np.argsort(-counts, kind="stable")
        at, to = first_bits[order].copy(), (np.cumsum(counts) - counts)[order]
        alive = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), "left")
        mask = np.uint64((1 << self.width) - 1)
        for step, n in enumerate(alive):
            here = at[:n]
            window = (pairs[here >> 5] >> (64 - self.width - (here & 31)).astype(np.uint64)) & mask
            out[to[:n] + step] = self.ids[window]
            here += self.bits[window]
        return out


def _count_ids(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for _, _, data, _ in text_slices(batch.column("token_ids")):
            found = np.bincount(np.frombuffer(data.tobytes(), TOKENS))
            if len(found) > len(total):
                found, total = total, found
            total[:len(found)] += found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], names=["token_id", "n"])


def write_token_files(encoded: DataFrame, path: str, tokens_in_slice: int = TOKENS_IN_SLICE) -> None:
    """Writes documents (doc_id, token_ids) to a new folder ``path``; other columns are left out.

    ``encoded`` is read several times, so it should be a stored table. Documents without a
    doc_id come first. A null token_ids counts as no ids.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    encoded = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("token_ids", F.lit(b"")).alias("token_ids"))
    # At most one row for each id of the vocabulary reaches the driver.
    counted = (encoded.select("token_ids").mapInArrow(_count_ids, "token_id long, n long")
               .groupBy("token_id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(counted["token_id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["token_id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    codes, order = canonical_codes(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in order], "token_id int, bits int").coalesce(1).write.parquet(f"{path}/codes")

    slices = int(counts.sum() // tokens_in_slice) + 1
    steps = [i / slices for i in range(1, slices)]
    cuts = encoded.select("doc_id").approxQuantile("doc_id", steps, 0.1 / slices) if steps else []
    cuts = np.array(cuts, np.float64)

    def compress(batches):
        for batch in batches:
            ids_of = batch.column("token_ids")
            documents = batch.column("doc_id")
            slice_of = np.searchsorted(cuts, documents.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False).astype(np.float64), "right")
            for row, end, data, offsets in text_slices(ids_of):
                ids = np.frombuffer(data.tobytes(), TOKENS).astype(np.int64)
                ends = offsets[1:] // 4
                packed, byte_ends, first_bit = pack(ids, ends, lengths, codes)
                starts = np.append(0, ends[:-1])
                blocks = [first_bit[a:b:BLOCK] for a, b in zip(starts, ends)]
                byte_starts = np.append(0, byte_ends[:-1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(slice_of[row:end], pa.int32()), documents.slice(row, end - row), pa.array(ends - starts, pa.int64()),
                    pa.array([packed[a:b] for a, b in zip(byte_starts.tolist(), byte_ends.tolist())], pa.binary()),
                    pa.array(blocks, pa.list_(pa.int64()))], names=["slice", "doc_id", "n_tokens", "payload", "block_bits"])

    packed = encoded.mapInArrow(compress, "slice int, doc_id long, n_tokens long, payload binary, block_bits array<long>")
    before = Window.partitionBy("slice").orderBy("doc_id", "n_tokens", "payload").rowsBetween(Window.unboundedPreceding, -1)
    (packed.repartition(slices, "slice")
     .withColumn("start_in_slice", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.partitionBy("slice").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, token_ids of a folder's documents."""
    ship_package(spark)
    # One row for each id of the vocabulary.
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["token_id"].max()) + 1 if len(codes) else 1, np.int64)
    lengths[codes["token_id"].to_numpy(np.int64)] = codes["bits"]

    def expand(batches):
        decoder = Decoder(lengths)
        for batch in batches:
            n_tokens = batch.column("n_tokens").to_numpy()
            blocks = batch.column("block_bits")
            block_ends = blocks.offsets.to_numpy() - blocks.offsets[0].as_py()
            block_bits = blocks.flatten().to_numpy()
            for row, end, data, offsets in text_slices(batch.column("payload")):
                own = np.diff(block_ends[row:end + 1])
                first = block_bits[block_ends[row]:block_ends[end]] + np.repeat(offsets[:-1] * 8, own)
                counts = np.full(len(first), BLOCK)
                last = np.cumsum(own)[own > 0] - 1
                counts[last] = (n_tokens[row:end][own > 0] - 1) % BLOCK + 1
                ids = decoder.decode(data, first, counts).tobytes()
                ends = (np.cumsum(n_tokens[row:end]) * 4).tolist()
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(c).slice(row, end - row) for c in ("slice", "doc_id", "start_in_slice", "n_tokens")],
                    pa.array([ids[a:b] for a, b in zip([0, *ends[:-1]], ends)], pa.binary())],
                    names=["slice", "doc_id", "start_in_slice", "n_tokens", "token_ids"])

    files = spark.read.schema("doc_id long, n_tokens long, start_in_slice long, payload binary, block_bits array<long>, slice int").parquet(f"{path}/documents")
    # One row for each slice.
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = files.groupBy("slice").agg(F.sum("n_tokens").alias("n")).select(
        "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slice_start"))
    ids = files.select("slice", "doc_id", "start_in_slice", "n_tokens", "payload", "block_bits").mapInArrow(
        expand, "slice int, doc_id long, start_in_slice long, n_tokens long, token_ids binary")
    digested = ids.join(F.broadcast(slices), "slice")
    return digested.select("doc_id", (F.col("slice_start") + F.col("start_in_slice")).alias("start"), "n_tokens", "token_ids")
