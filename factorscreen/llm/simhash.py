"""Near duplicates by 64-bit fingerprints of word shingles.

Fingerprints are dealt to shards by a vantage-point tree.  A fingerprint just
outside a border also goes inside, so every pair within the link distance meets
in some shard, and a second tree within the shard finds it without comparing
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from factorscreen.llm.batches import map_texts
from factorscreen.llm.checkpoints import stored
from factorscreen.llm.components import connected_components
from factorscreen.llm.hamming_tree import build, route, spanning_links
from factorscreen.llm.row_names import without

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Distinct fingerprints that one shard should hold, and the fingerprints per
#: shard that the tree of shards is fitted on: 8 bytes each, so 100 MB on the
#: driver for ten billion fingerprints.
SHARD_POINTS, SAMPLE_POINTS = 50_000, 64
CHUNK = 1 << 16


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """A bit is set if more than half of the shingles' XXH64 (seed 42) set it.

    A-Z count as lower case and words are separated by ASCII white space.  A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    hashes = map(partial(xxh64_intdigest, seed=42), shingles)
    total = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        some = np.fromiter(hashes, "<u8", min(CHUNK, total - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``keys`` and ``fingerprint`` (long, the 64 bits) of every row."""

    def make():
        return lambda texts: {
            "fingerprint": pa.array(np.array([fingerprint(x, size) for x in texts], np.uint64).view(np.int64))
        }

    return map_texts(docs, keys, text_col, "fingerprint long", make)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that connect every two of the ``distinct`` fingerprints
    that differ in ``max_bits`` bits or fewer, at most one per fingerprint and shard."""
    spark = distinct.sparkSession
    count = distinct.count()
    shards = -(-count // SHARD_POINTS)
    wanted = shards * SAMPLE_POINTS
    sample = distinct.sample(min(1.0, 2 * wanted / max(count, 1)), seed=1).limit(wanted).toPandas()["fingerprint"]
    tree, _ = build(np.unique(sample.to_numpy(np.int64).view(np.uint64)), SAMPLE_POINTS, reach=max_bits)
    shared = spark.sparkContext.broadcast(tree)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            dealt = list(route(shared.value, points, max_bits, inward=True))
            if dealt:
                shard = np.repeat([leaf for leaf, _ in dealt], [len(index) for _, index in dealt]).astype(np.int32)
                found = points[np.concatenate([index for _, index in dealt])].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(found)], names=["shard", "fingerprint"])

    def link(shard: pa.Table) -> pa.Table:
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        a, b = spanning_links(points, max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard int, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    row_col: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id, kept, row_tag``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the smallest id reachable over links.  A null
    text counts as empty, and all texts without words share fingerprint 0.
    One row of each component is ``kept``: of those with its smallest id, the
    first.  ``row_tag`` is the column ``row_col``, which must differ in every
    row, or else a number.
    """
    tag = F.col(row_col) if row_col else F.monotonically_increasing_id()
    tagged = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), tag.alias("row_tag"))
    marked = stored(fingerprints(tagged, ["doc_id", "row_tag"], "text", size))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_tag")).alias("first")
    distinct = stored(marked.groupBy("fingerprint").agg(first))
    groups = connected_components(near_links(distinct, max_bits))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    heads = named.groupBy("component").agg(F.min("first").alias("head"))
    return marked.join(named.join(heads, "component").select("fingerprint", "head"), "fingerprint").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"),
        (F.col("row_tag") == F.col("head.row_tag")).alias("kept"),
        "row_tag",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, all columns as they are.

    ``docs`` must be a Parquet table as read; an empty one stays empty.
    """
    return without(
        docs, lambda named, row: near_duplicates(named, id_col, text_col, row_col=row).where("not kept").select("row_tag")
    )
