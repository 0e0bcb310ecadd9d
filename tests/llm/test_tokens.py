"""BPE and token files: equal to the tokenizers library, and exact round trips, on texts made up for these tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickweave.llm import bpe, token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    signs = [*"aab  \n\t'''srevdlmt.,!1 2é中\U0001F600ñ -THe", "'s", "'re", " '", "hello world", "aaaa", "  \n", "\u3000", "Ᲊ"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(500)] + [
        None, "", "<|endoftext|>", "a<|endoftext|> b", "x" * 3000, "the cat " * 4000, "'s's't", "''s"]


def test_ids_and_texts_equal_the_library(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode_texts(docs, VOCABULARY)
    library = Tokenizer.from_file(VOCABULARY)
    ids = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = {r["doc_id"]: np.frombuffer(r["token_ids"], "<u4").tolist() for r in encoded.collect()}
    assert got == dict(enumerate(ids))
    assert {r["doc_id"]: r["text"] for r in bpe.decode_texts(encoded, VOCABULARY).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_token_files_round_trip(spark, tmp_path):
    rng = random.Random(1)
    documents = {i * 3: np.array([int(rng.paretovariate(0.5)) % 50000 for _ in range(rng.choice([0, 1, 255, 256, 257, 3000]))], "<u4") for i in range(60)}
    rows = [(i, bytearray(x.tobytes())) for i, x in documents.items()]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, token_ids binary").write.parquet(f"{tmp_path}/in")
    token_files.write_token_files(spark.read.parquet(f"{tmp_path}/in"), f"{tmp_path}/out", tokens_in_slice=10_000)
    start = 0
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{tmp_path}/out").collect()}
    assert got.keys() == documents.keys()
    for i, ids in sorted(documents.items()):
        assert (got[i]["start"], got[i]["n_tokens"], zlib.crc32(got[i]["token_ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_code_lengths_are_complete_and_limited():
    counts = np.array([2 ** i for i in range(40)] + [0])
    lengths = token_files.code_lengths(counts, most_bits=10)
    assert lengths.max() == 10 and lengths[-1] == 0
    assert sum(2.0 ** -lengths[lengths > 0]) == 1


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    encoded = bpe.encode_texts(empty, VOCABULARY)
    assert bpe.decode_texts(encoded, VOCABULARY).count() == 0
    token_files.write_token_files(encoded, f"{tmp_path}/out")
    assert token_files.read_token_files(spark, f"{tmp_path}/out").count() == 0


def test_long_texts_are_encoded_a_few_rows_at_a_time():
    import pyarrow as pa

    from clickweave.llm import bpe

    batch = pa.RecordBatch.from_pydict({"n": list(range(1201))})
    parts = list(bpe.small_batches([batch]))
    assert [p.num_rows for p in parts] == [500, 500, 201]
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
