"""The corpus pipeline on the smallest tables."""

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    result = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert set(result.columns) == set(documents.columns) - {"text"} | {"token_ids"}
    assert 0 < result.select("doc_id").distinct().count() < documents.count()
    assert result.where("token_ids IS NULL OR octet_length(token_ids) = 0").count() == 0


def test_near_copies_go_from_a_similarity_of_four_fifths_on(spark):
    # Made-up texts of 94 words have 90 shingles; with the last 10 words changed, 80 of 100 are shared.
    words = [f"w{i}" for i in range(94)]
    texts = [words, words[:-10] + [f"x{i}" for i in range(10)], words[:-11] + [f"y{i}" for i in range(11)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]
