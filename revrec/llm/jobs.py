"""Corpus jobs over a tables folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrec.llm import (
    byte_bpe, decontamination, language_id, language_model, personal_data, quality, secret_scan, simhash, token_counts,
    toxicity, vector_search, whitening,
)
from revrec.llm.documents import DOCUMENT_COLUMNS, id_remainder, read_documents
from revrec.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents is held out of training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(False))
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens and mark those over a context of 4096."""
    return token_counts.count_tokens(read_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the personal data in every document."""
    return personal_data.find_personal_data(read_documents(spark, tables_dir))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets in every document."""
    return secret_scan.find_secrets(read_documents(spark, tables_dir))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again; digests of both."""
    return byte_bpe.code_texts(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"),
                               digests_only=True)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and group those within two bits of each other."""
    return simhash.group_near_duplicates(read_documents(spark, tables_dir), shingle_words=3, max_bits=2)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the documents that hold benchmark items."""
    return decontamination.find_benchmark_passages(
        read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest of all embeddings for every hundredth one."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from nine tenths of them."""
    held_out = F.coalesce(id_remainder(10) == 0, F.lit(False))
    return language_model.score_documents(read_documents(spark, tables_dir), held_out)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; a third of the documents is held out of training."""
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    scored = quality.classify_quality(read_documents(spark, tables_dir),
                                      read_table(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten every embedding to its sixteen strongest components."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), 16)
