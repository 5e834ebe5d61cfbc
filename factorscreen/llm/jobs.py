"""Corpus jobs: each applies one operator to a whole table of a data folder.

Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.llm import (
    byte_bpe,
    exact_dedup,
    importance,
    license_scan,
    mixing,
    passages,
    quality,
    rank_bpe,
    simhash,
    source_terms,
    token_counts,
    toxicity,
    url_filter,
)
from factorscreen.llm.checkpoints import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with earlier documents."""
    return passages.shared_passages(_table(spark, data_dir, "documents"))


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays, for every document."""
    return exact_dedup.find_copies(_table(spark, data_dir, "documents")).drop("row_tag")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).drop("kept", "row_tag")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen for a mix of forms and languages, with the epochs in which they come."""
    levels = mixing.document_levels()
    docs = _table(spark, data_dir, "documents").withColumns(levels)
    counted = stored(byte_bpe.count_tokens(docs, ["doc_id", *levels]))
    chosen = mixing.mix(counted, {name: F.col(name) for name in levels}, mixing.TARGETS, F.col("n_tokens"))
    return chosen.select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE encoding and of its decoding."""
    return byte_bpe.encode_documents(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that aren't held out."""
    return toxicity.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def rank_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's encoding by a multilingual rank file, and of its decoding."""
    return rank_bpe.encode_documents(_table(spark, data_dir, "documents"))


def source_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their terms."""
    return source_terms.audit(_table(spark, data_dir, "documents"))
