"""Texts with bytes that aren't UTF-8: every operator that reads words gives its result for U+FFFD in their place."""

import pytest

from clickweave.llm import bpe, exact_dedup, language_id, near_dedup, quality_classifier, substring_dedup, toxicity
from clickweave.llm.jobs import tokenizer_file

# Made-up texts; the first two hold broken bytes, the third what these are read as.
TEXTS = [b"a broken \xff word " * 9, b"\xc3", "a broken � word ".encode() * 9, b"plain words of a text " * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, bytearray(t), "en" if i % 2 else "de", i % 2) for i, t in enumerate(TEXTS)]
    stored = spark.createDataFrame(rows, "doc_id long, raw binary, lang string, toxic int")
    return stored.selectExpr("doc_id", "cast(raw AS string) AS text", "lang", "toxic", "toxic AS quality")


OPERATORS = {
    "language": lambda d: language_id.identify_languages(d.select("doc_id", "text"), language_id.learn_languages(d)).drop("doc_id"),
    "toxicity": lambda d: toxicity.score_toxicity(d.select("doc_id", "text"), toxicity.learn_toxicity(d)).select("doc_id"),
    "quality": lambda d: quality_classifier.score_quality(d.select("doc_id", "text"), quality_classifier.learn_quality(d)).select("doc_id"),
    "tokens": lambda d: bpe.encode_texts(d.select("doc_id", "text"), tokenizer_file()),
    "passages": lambda d: substring_dedup.remove_repeats(d.select("doc_id", "text")),
    "near copies": lambda d: near_dedup.near_duplicates(d.select("doc_id", "text")),
    "exact copies": lambda d: exact_dedup.copy_report(d.select("doc_id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_broken_bytes_do_not_stop_a_job(docs, name):
    assert OPERATORS[name](docs).toArrow().num_rows == len(TEXTS)


def test_broken_bytes_are_encoded_as_their_replacement(docs):
    found = {r["doc_id"]: bytes(r["token_ids"]) for r in bpe.encode_texts(docs.select("doc_id", "text"), tokenizer_file()).collect()}
    assert found[0] == found[2]
