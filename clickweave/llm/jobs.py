"""Corpus jobs over a folder of Parquet tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import work_dir
from clickweave.llm import (
    bpe, exact_dedup, language_id, near_dedup, quality_classifier, quality_rules, source_mix, substring_dedup, token_files,
    toxicity, url_filter)
from clickweave.llm.tables import stored
from clickweave.llm.texts import word_count
from clickweave.sources.tables import read_table

# Editorial host and path rules; they also label the URLs that the URL model learns from.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict and the counts behind it for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = stored(quality_rules.with_text_statistics(docs).drop("text"), "text-statistics")
    labelled = quality_rules.label_quality(counted, read_table(spark, data_dir, "labels"))
    judged = quality_rules.judge(counted, quality_rules.certify_cutoffs(labelled))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def report_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts, surviving document and digest for every document."""
    return exact_dedup.copy_report(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources to target weights takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    planned = source_mix.plan_copies(docs)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicate texts, and the one that stays, for every document."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, tokenizer_file()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode_texts(encoded, tokenizer_file()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def write_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from token files."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    end_id = F.lit(bytes(4))
    encoded = bpe.encode_texts(docs, tokenizer_file()).select("doc_id", F.concat("token_ids", end_id).alias("token_ids"))
    folder = work_dir(spark, "tokens")
    encoded.write.option("compression", "zstd").parquet(f"{folder}/encoded")
    token_files.write_token_files(spark.read.parquet(f"{folder}/encoded"), f"{folder}/files")
    ids = token_files.read_token_files(spark, f"{folder}/files")
    return ids.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def _remainder(modulus: int):
    """crc32 of the id as text, modulo ``modulus``: splits documents into training and held-out ones."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(modulus))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = language_id.learn_languages(docs.where(_remainder(5) != 0).select("doc_id", "text", "lang"))
    return language_id.identify_languages(docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), "text"), prototypes)


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_remainder(3) != 1).select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_remainder(4) != 2).select("doc_id", "quality")
    model = quality_classifier.learn_quality(docs.join(labels, "doc_id").select("text", "quality"))
    scored = quality_classifier.score_quality(docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many lie in passages of earlier documents, and the digest of the rest."""
    cleaned = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    ruled = url_filter.with_host_and_path(pages).withColumn("matched", url_filter.matching_rule(URL_RULES)).where("matched is not null")
    model = url_filter.learn_urls(ruled.withColumn("blocked", F.col("matched.verdict") == url_filter.BLOCK))
    return url_filter.filter_urls(pages, URL_RULES, model)
