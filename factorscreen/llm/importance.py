"""Importance resampling: draw documents as if they came from a target collection.

Words and short runs of words are hashed into a fixed number of buckets.  A
bucket's gain is the log of how much more often the target uses it than the
documents do; a document weighs the mean gain of its runs.  Adding Gumbel noise
to the weights and keeping the highest sums draws without replacement, in
proportion to the exponential of the weight.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorscreen.llm.batches import blocks, map_texts
from factorscreen.llm.checkpoints import stored
from factorscreen.llm.word_lists import kept_bytes, word_lists

#: Buckets for hashed runs of words: what is counted and sent to every task has this size.
BUCKETS = 10_000
LONGEST_RUN = 2
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Gains, weights and noise are kept in thousandths.
SCALE = 1000
SEED = 7

#: ASCII letters and digits make words, with all characters beyond ASCII.
ALPHANUMERIC = kept_bytes(str.isalnum)


def run_buckets(text: bytes, longest: int = LONGEST_RUN) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text its number of words, and the buckets of all runs of one to ``longest`` words that end in it.

    A run's CRC-32 goes on from that of the run without its last word.
    """
    before: list[bytes] = []
    for fresh in word_lists(text, ALPHANUMERIC):
        words, known = before + fresh, len(before)
        hashes = list(map(crc32, words))
        found = hashes[known:]
        joined = [b" " + word for word in words]
        for size in range(2, longest + 1):
            hashes = list(map(crc32, joined[size - 1 :], hashes))
            found += hashes[max(known - size + 1, 0) :]
        yield len(fresh), np.array(found, np.uint32) % BUCKETS
        before = words[max(len(words) - longest + 1, 0) :]


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often runs of words fall into each bucket, over all rows of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for _, block in blocks(batch, 0):
                for text in block:
                    for _, buckets in run_buckets(text):
                        found.update(buckets.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], ["bucket", "n"])

    per_task = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket int, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log odds that a run comes from the target, with one more of each bucket on both sides."""
    all_source, all_target = float(source.sum()) + len(source), float(target.sum()) + len(target)
    odds = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([floor(SCALE * log(x)) for x in odds], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row of ``docs``."""

    def make():
        def score(texts: list[bytes]) -> dict[str, list]:
            found = {"n_words": [], "n_features": [], "weight": []}
            for text in texts:
                n_words = n_features = gain = 0
                for count, buckets in run_buckets(text):
                    n_words += count
                    n_features += len(buckets)
                    gain += int(gains[buckets].sum())
                found["n_words"].append(n_words)
                found["n_features"].append(n_features)
                found["weight"].append(gain // n_features if n_features else 0)
            return found

        return score

    return map_texts(docs, ["doc_id"], text_col, "n_words long, n_features long, weight long", make)


def noise(id_col: str, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise that depend on the seed and the row's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place (1, 2, 3 ...) in ``order`` as column ``place``.

    Sorted ranges are counted one by one and shifted by the sizes of those
    before them, so no task ever holds more than its own range.
    """
    row = F.monotonically_increasing_id()
    in_range = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", row))
    part = F.shiftright("__row", 33).alias("__part")
    before, starts = 0, []
    for number, size in sorted(in_range.groupBy(part).count().collect()):
        starts.append((number, before))
        before += size
    # One row for each partition of the shuffle.
    starts = rows.sparkSession.createDataFrame(starts, "__part long, __before long")
    place = F.col("__row").bitwiseAND((1 << 33) - 1) + F.col("__before") + 1
    return in_range.withColumn("__part", part).join(F.broadcast(starts), "__part").select(*rows.columns, place.alias("place"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    ``percent`` of the documents with at least MIN_WORDS words are drawn; they
    have ranks from 1 on, by falling score and then by rising id (rows without
    an id last), all others have none.  A null text has no words; texts without
    words weigh 0.  Repeated rows are drawn each for itself.  An empty target
    counts as one that uses all buckets alike.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target, text_col))
    weighed = weigh(docs, gains).withColumn("score", F.col("weight") + noise("doc_id", seed))
    eligible = F.col("n_words") >= MIN_WORDS
    placed = numbered(weighed, eligible.desc(), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = placed.where(eligible).count() * percent // 100
    rank = F.when(eligible & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
