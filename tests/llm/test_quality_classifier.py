"""The quality classifier on made-up texts: held-out accuracy, odd rows, and its score against a plain dot product."""

import random

import numpy as np
import pyarrow as pa
import pytest

from clickweave.llm.quality_classifier import SCALE, _counts, learn_quality, score_quality

SCHEMA = "doc_id long, text string, quality int, score string, words int"


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 60))]
    # Junk here means shouted words with signs behind them; the words themselves are random.
    return " ".join(words) + "." if good else " ".join(w.upper() + rng.choice(["!!", "***"]) for w in words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 4 > 0), int(i % 4 > 0), "x", 1) for i in range(400)]
    return learn_quality(spark.createDataFrame(rows + [(9, "no label", None, "x", 1), (9, None, 1, "x", 1)], SCHEMA))


def test_held_out_texts_are_told_apart(spark, model):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 2 > 0), i % 2, "x", 1) for i in range(200)]
    scored = score_quality(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert np.mean([(r["score"] >= 0.7) == r["quality"] for r in scored]) > 0.98


def test_scores_are_sparse_dot_products_of_whole_texts(spark, model):
    rng = random.Random(3)
    texts = [made_up(rng, True), None, "", " \n", "é", "a", "a b", made_up(rng, False) * 3000, "x" * 100_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, None, "old", i) for i, t in enumerate(texts)], SCHEMA)
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "quality", "words", "score"]
    found = {r["doc_id"]: r["score"] for r in scored.collect()}
    for i, (index, share) in enumerate(_counts(pa.array(texts, pa.string()))):
        assert found[i] == pytest.approx(1 / (1 + np.exp(-(SCALE * model.weights[index] @ share + model.weights[-1]))))
    assert found[1] == found[2] == found[3] and found[9] == found[10]


def test_no_labels_and_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = learn_quality(none)
    assert score_quality(none, model).collect() == []
    assert score_quality(spark.createDataFrame([(1, "text", 1, "x", 1)], SCHEMA), model).first()["score"] == 0.5
