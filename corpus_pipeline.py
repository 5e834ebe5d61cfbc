"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes what the one before it kept.  Null and empty texts fail the
quality rules; a document without an id, language or source is treated like any
other, and of repeated rows one stays.  Columns besides those of a documents table
are carried along, whatever their names.  An empty table gives an empty result.

``run`` writes every stage's
result as a Parquet table below ``spark.checkpoint.dir``, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.llm import byte_bpe, exact_dedup, mixing, quality, simhash
from factorscreen.llm.checkpoints import shared_folder, written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target mix; one that comes in two epochs has two rows."""
    names = {column: f"column_{i}" for i, column in enumerate(docs.columns)}
    plain = docs.toDF(*names.values())
    levels = mixing.document_levels(names["text"], names["lang"], names["source"])
    counted = written(byte_bpe.count_tokens(plain, plain.columns, names["text"]))
    mixed = mixing.mix(counted, levels, mixing.TARGETS, F.col("n_tokens"), names["doc_id"])
    return mixed.select(*plain.columns).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mix, with digests of them and of their decoding.

    All columns but the text are carried along; one that is named like a new
    column gets underscores behind its name.
    """
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    plain = docs.toDF(*names.values())
    encoded = byte_bpe.token_ids(plain, [c for name, c in names.items() if name != "text"], names["text"])
    new = [name for name in encoded.columns if name not in plain.columns]
    taken, kept = {name.lower() for name in new}, []
    for name, column in names.items():
        if name != "text":
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
            kept.append(encoded[column].alias(name))
    return encoded.select(*kept, *new)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
