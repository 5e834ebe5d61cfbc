"""Toxicity scores from character n-gram embeddings.

A word is the mean of the vectors of its character n-grams, a text the mean of
its words (one that comes n times weighs the root of n), and a linear softmax reads the class from it.  Vectors and softmax
are trained together.  A misspelt or inflected word that no labelled text holds
still shares most n-grams with those that were seen.

Each of a few models leaves out a part of the labelled texts, on which its odds
are scaled; so a score means the same with few labels, which a model knows by
heart, as with many.  The mean of their odds is the score's.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorscreen.llm.batches import map_texts
from factorscreen.llm.merges import MAX_KEPT

BUCKETS, SIZE = 1 << 17, 4
LENGTHS = (3, 4, 5)
#: Multiplies the mean of a text, in which a few telling words count little.
SHARPNESS = 100.0
STEPS, RATE, DECAY = 60, 0.1, 1e-7
#: Keeps n-grams with small slopes, which few texts hold, from moving as fast as telling ones.
DAMPING = 1e-3
#: Words in fewer labelled texts don't train.
MIN_TEXTS = 2
#: Words without a meaning that each text is taken to have besides; they hold back the odds of short texts.
NEUTRAL = 100.0
#: Labelled texts of each class that the model is fitted on, at most.
SAMPLE = 3000
#: Parts of the labelled texts; each is left out by one model.
PARTS = 2
THRESHOLD = 0.7

#: A-Z as lower case; ASCII signs and control characters as spaces.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def grams(word: bytes) -> list[int]:
    """Buckets of the n-grams of ``word`` between marks, and of the whole word."""
    word = b"<" + word + b">"
    return [crc32(word[i : i + n]) % BUCKETS for n in LENGTHS for i in range(len(word) - n + 1)] + [crc32(word) % BUCKETS]


class Sparse:
    """A sparse matrix that multiplies dense ones, also transposed."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.forward = self._sorted(rows, columns, values, shape[0])
        self.backward = self._sorted(columns, rows, values, shape[1])

    @staticmethod
    def _sorted(to, of, values, size):
        order = np.argsort(to, kind="stable")
        filled, starts = np.unique(to[order], return_index=True)
        return filled, starts, of[order], values[order, None].astype(np.float32), size

    @staticmethod
    def _times(part, dense: np.ndarray) -> np.ndarray:
        filled, starts, of, values, size = part
        out = np.zeros((size, dense.shape[1]), np.float32)
        if len(of):
            out[filled] = np.add.reduceat(values * dense[of], starts)
        return out

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return self._times(self.forward, dense)

    def transposed_dot(self, dense: np.ndarray) -> np.ndarray:
        return self._times(self.backward, dense)


def _mean_rows(rows: list[tuple[np.ndarray, np.ndarray]], width: int, neutral: np.ndarray | float = 0.0) -> Sparse:
    """Rows that average the given columns by their weights, and zeros of weight ``neutral``."""
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(columns) for columns, _ in rows])
    columns, weights = (np.concatenate([x[i] for x in rows]) for i in range(2))
    totals = np.bincount(row, weights, len(rows)) + neutral
    return Sparse(row, columns, weights / totals[row], (len(rows), width))


@dataclass
class Model:
    """What each n-gram adds to a text's log-odds of being toxic."""

    weights: np.ndarray
    bias: float


def train_one(texts: list[bytes], toxic: np.ndarray, seed: int = 0) -> Model:
    """Fit embeddings and softmax to labelled texts by Adam over all of them."""
    if not len(texts) or toxic.all() or not toxic.any():
        return Model(np.zeros(BUCKETS, np.float32), 20.0 if len(texts) and toxic.all() else -20.0)
    seen: dict[bytes, int] = {}
    bags = []
    for text in texts:
        bag = Counter(words_of(text))
        ids = np.fromiter((seen.setdefault(w, len(seen)) for w in bag), np.int32, len(bag))
        bags.append((ids, np.sqrt(np.fromiter(bag.values(), np.float32, len(bag)))))
    # Rare words tell the classes apart by chance.
    spread = np.bincount(np.concatenate([ids for ids, _ in bags]), minlength=len(seen)) >= MIN_TEXTS
    number = np.cumsum(spread, dtype=np.int32) - 1
    words = [w for w, known in zip(seen, spread) if known]
    # Words left out still count in the mean, as they do when texts are scored.
    silent = np.array([NEUTRAL + weights[~spread[ids]].sum() for ids, weights in bags])
    bags = [(number[ids[spread[ids]]], weights[spread[ids]]) for ids, weights in bags]
    in_texts = _mean_rows(bags, len(words), silent)
    found = [np.array(grams(w), np.int32) for w in words]
    in_words = _mean_rows([(x, np.ones(len(x), np.float32)) for x in found], BUCKETS)
    del seen, words, found, bags
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (SIZE + 1, 2)).astype(np.float32)
    target = np.stack([~toxic, toxic], 1) / np.where(toxic, 2 * toxic.sum(), 2 * (~toxic).sum())[:, None]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax)]
    for step in range(1, STEPS + 1):
        text = np.hstack([SHARPNESS * in_texts.dot(in_words.dot(vectors)), np.ones((len(texts), 1), np.float32)])
        odds = text @ softmax
        share = np.exp(odds - odds.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        error = (share * target.sum(1, keepdims=True) - target).astype(np.float32)
        back = SHARPNESS * in_words.transposed_dot(in_texts.transposed_dot(error @ softmax[:-1].T))
        for value, slope, (mean, square) in zip((vectors, softmax), (back, text.T @ error), moments):
            slope += DECAY * value
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + DAMPING)
    apart = softmax[:, 1] - softmax[:, 0]
    return Model(SHARPNESS * vectors @ apart[:-1], float(apart[-1]))


class Scorer:
    def __init__(self, model: Model):
        self.weights, self.bias = model.weights.tolist(), model.bias
        self.known: dict[bytes, float] = {}

    def odds(self, texts: list[bytes]) -> np.ndarray:
        """Log-odds of each text being toxic."""
        bags = [Counter(words_of(text)) for text in texts]
        new = set(chain.from_iterable(bags)).difference(self.known)
        if len(self.known) + len(new) > MAX_KEPT:
            self.known.clear()
            new = set(chain.from_iterable(bags))
        for word in new:
            found = grams(word)
            self.known[word] = sum(map(self.weights.__getitem__, found)) / len(found)
        odds = []
        for bag in bags:
            weights = np.sqrt(np.fromiter(bag.values(), np.float64, len(bag)))
            values = np.fromiter(map(self.known.__getitem__, bag), np.float64, len(bag))
            odds.append(self.bias + weights @ values / (weights.sum() + NEUTRAL))
        return np.array(odds)

    def __call__(self, texts: list[bytes]) -> list[float]:
        return (1 / (1 + np.exp(-np.clip(self.odds(texts), -50, 50)))).tolist()


def scale(odds: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Factor and summand that make log-odds of texts fit their classes, both of which weigh the same.

    The classes count as one text short of certain, so the factor stays finite
    where the odds tell them apart without fault.
    """
    size = np.where(toxic, toxic.sum(), (~toxic).sum())
    wanted = np.where(toxic, size + 1, 1) / (size + 2)
    mean, spread = odds.mean(), odds.std() + 1e-9
    inputs = np.stack([(odds - mean) / spread, np.ones(len(odds))], 1)
    found = np.array([1.0, 0.0])
    for _ in range(100):
        share = 1 / (1 + np.exp(-inputs @ found))
        slope = inputs.T @ ((share - wanted) / size)
        bend = (inputs.T * (share * (1 - share) / size)) @ inputs + 1e-6 * np.eye(2)
        # Newton's steps overshoot where shares are near 0 or 1.
        found -= np.clip(np.linalg.solve(bend, slope), -1, 1)
    factor = max(found[0], 0) / spread
    return float(factor), float(found[1] - factor * mean)


def train(texts: list[bytes], toxic: np.ndarray) -> Model:
    """The mean of PARTS models, each scaled on the texts that it hasn't seen."""
    if min(toxic.sum(), (~toxic).sum()) < PARTS:
        return train_one(texts, toxic)
    part = np.zeros(len(texts), int)
    for of_class in (toxic, ~toxic):
        part[of_class] = np.arange(of_class.sum()) % PARTS
    weights, bias = np.zeros(BUCKETS), 0.0
    for left_out in range(PARTS):
        model = train_one([text for text, x in zip(texts, part) if x != left_out], toxic[part != left_out])
        odds = Scorer(model).odds([text for text, x in zip(texts, part) if x == left_out])
        factor, summand = scale(odds, toxic[part == left_out])
        weights += factor * model.weights / PARTS
        bias += (factor * model.bias + summand) / PARTS
    return Model(weights, bias)


def held_out(id_col: str) -> Column:
    """A third of the documents, by id, whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Train on at most SAMPLE labelled documents of each class that aren't held out.

    The sample goes by a hash of the id; of repeated labels the larger counts.
    """
    known = (
        labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max("toxic").alias("toxic"))
    )
    some = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for c in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("id", "toxic", "text")
    sample = rows.toPandas().sort_values(["id", "text"])
    texts = [(text or "").encode() for text in sample["text"]]
    return train(texts, sample["toxic"].to_numpy(np.int64) == 1)


def score_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Only the text enters a score.  A null text counts as empty; texts without
    words get the score of the model's bias.  With no labels of one class
    every score is near that of the other.  Rows without an id aren't held out.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id_col, text_col))

    def make():
        score = Scorer(model.value)
        return lambda texts: {"score": score(texts)}

    scored = map_texts(docs.withColumnRenamed(id_col, "doc_id"), ["doc_id"], text_col, "score double", make)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
