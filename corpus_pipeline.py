"""Cleans and encodes a text corpus in five stages, each stored before the next one reads it.

Every stage takes the session, the documents its predecessor kept and the tables
folder. All but the last return the columns of ``documents``. Null texts count as
empty, and empty ones are kept but for copies; of rows with one doc_id one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrec.llm import byte_bpe, decontamination, personal_data, simhash, toxicity
from revrec.llm.documents import DOCUMENT_COLUMNS, read_documents, stored
from revrec.llm.jobs import tokenizer_file
from revrec.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on all labels calls toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, keep=DOCUMENT_COLUMNS)
    return scored.where("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once."""
    groups = stored(simhash.group_near_duplicates(docs, shingle_words=3, max_bits=2), "near-duplicates")
    others = stored(groups.where("doc_id != component_id").select("doc_id"), "near-duplicate-ids")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.select(*DOCUMENT_COLUMNS).join(others, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, "doc_id", "left_anti")
            .union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    found = stored(found.select("doc_id").distinct(), "contaminated")
    return docs.select(*DOCUMENT_COLUMNS).join(found, "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.redact_personal_data(docs, DOCUMENT_COLUMNS)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids, and check that these decode to the text."""
    coded = byte_bpe.code_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep=("doc_id", "lang", "source", "text"))
    intact = F.coalesce("text", F.lit("")) == F.col("decoded_text")
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", "ids_sha256", intact.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
