"""Exact duplicates found by comparing lists of content-defined chunks.

A text is cut where its bytes say so, not at fixed offsets, so equal passages
give equal chunks wherever they stand.  A chunk is named by a digest; the
bytes behind each digest are compared once, with copies combined before they
are shuffled.  After that documents are compared by their short, ordered list
of chunk names and no document's text moves again.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorscreen.llm.batches import map_texts
from factorscreen.llm.checkpoints import stored
from factorscreen.llm.row_names import without

SPACES = re.compile(rb"[\x20\x09-\x0D]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIN_CHUNK, MAX_CHUNK = 1 << 10, 1 << 16
#: A cut every 4,096 bytes on average.
CUT_BITS = 12


def normalise(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space replaced by one space."""
    return SPACES.sub(b" ", text)


def cut_points(text: bytes) -> list[int]:
    """Ends of the chunks of ``text``: where a hash of the last eight bytes
    begins with zeros, at least MIN_CHUNK and at most MAX_CHUNK apart."""
    ends, last, n = [], 0, len(text)
    for base in range(0, max(0, n - 7), 1 << 20):
        piece = np.frombuffer(text, np.uint8, min((1 << 20) + 7, n - base), base)
        windows = np.ndarray(len(piece) - 7, "<u8", piece.data, strides=(1,))
        for at in np.flatnonzero(windows * MULTIPLIER >> np.uint64(64 - CUT_BITS) == 0).tolist():
            at += base + 8
            while at - last > MAX_CHUNK:
                last += MAX_CHUNK
                ends.append(last)
            if at - last >= MIN_CHUNK:
                ends.append(last := at)
    while n - last > MAX_CHUNK:
        ends.append(last := last + MAX_CHUNK)
    if n > last or not n:
        ends.append(n)
    return ends


def _recipes():
    def score(texts: list[bytes]) -> dict[str, list]:
        sha, names, chunks = [], [], []
        for text in map(normalise, texts):
            ends = cut_points(text)
            parts = [text[a:b] for a, b in zip([0, *ends], ends)]
            sha.append(hashlib.sha256(text).hexdigest())
            names.append([hashlib.blake2b(x, digest_size=16).digest() for x in parts])
            chunks.append(parts)
        return {"text_sha256": sha, "recipe": names, "chunks": chunks}

    return score


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256, row_tag``.

    Texts are equal when identical after each run of ASCII white space is
    replaced by one space; a null text counts as empty.  Of equal texts the
    row with the smallest id stays (rows without an id come last); of repeated
    rows with that id only one is ``kept``.  ``row_tag`` is the column ``row_col``,
    which must differ in every row, or else a number.  An empty table gives an
    empty result; other columns are not read.
    """
    tag = F.col(row_col) if row_col else F.monotonically_increasing_id()
    tagged = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), tag.alias("row_tag"))
    schema = "text_sha256 string, recipe array<binary>, chunks array<binary>"
    cut = map_texts(tagged, ["doc_id", "row_tag"], "text", schema, _recipes)
    recipes = stored(cut.select("doc_id", "row_tag", "text_sha256", "recipe"))

    # Names shared by different chunks: none, unless the digest collides.
    chunks = cut.select(F.explode(F.arrays_zip("recipe", "chunks")).alias("c")).select("c.recipe", "c.chunks")
    shared = (
        chunks.groupBy("recipe")
        .agg(F.min("chunks").alias("low"), F.max("chunks").alias("high"))
        .where("low <> high")
        .select("recipe")
    )
    if not shared.isEmpty():
        # Such texts are named by their stronger digest as well.
        odd = (
            recipes.select("row_tag", F.explode("recipe").alias("recipe")).join(shared, "recipe").select("row_tag").distinct()
        )
        recipes = recipes.join(odd.withColumn("odd", F.lit(True)), "row_tag", "left").withColumn(
            "recipe",
            F.when(F.col("odd"), F.concat("recipe", F.array(F.col("text_sha256").cast("binary")))).otherwise(F.col("recipe")),
        )
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_tag")
    groups = recipes.groupBy("recipe").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_tag") == F.col("first.row_tag")).alias("kept"),
        "text_sha256",
        "row_tag",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`find_copies` keeps, all columns as they are.

    ``docs`` must be a Parquet table as read; an empty one stays empty.
    """
    return without(docs, lambda named, row: find_copies(named, id_col, text_col, row).where("not kept").select("row_tag"))
