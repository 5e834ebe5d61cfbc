"""Passages that documents share, with small differences allowed.

Seeds are hashes of five words; of every eight neighbouring ones the smallest
stands for the others, so any shared run of twelve words shares a seed.  Pairs
of neighbouring seeds and runs of RUN_WORDS words each name the first document
that holds them; that only says which two documents to compare.  All seeds that
the two share are then chained in order, and chains that match well enough are
passages.  Documents linked so form classes.  Two documents of different classes
are then compared wherever they share enough neighbouring seeds for a passage,
whoever holds these first, so no passage is left between two classes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorscreen.llm.batches import blocks
from factorscreen.llm.checkpoints import stored, written
from factorscreen.llm.components import connected_components
from factorscreen.llm.shingles import BASE, mixed, shingle_hashes, word_hashes

SEED_WORDS, WINDOW = 5, 8
MIN_WORDS, SIMILARITY = 50, 0.8
#: Every MIN_WORDS words hold a run of so many that begins at a seed, and such a
#: run alone is long enough to be found again as a passage.
RUN_WORDS = MIN_WORDS - WINDOW + 1
#: What a chain loses for each word that it skips in either text; a seed gains 1.
GAP_COST = 0.06
#: Words that a passage may skip between two seeds.
MAX_GAP = 32
PLACE = 1 << 32
#: Words from the start of a passage's first seed to the start of its last one, at
#: least: the outermost seeds may lie up to a window inside of the passage.
REACH = MIN_WORDS - 2 * (WINDOW - 1) - SEED_WORDS


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of a text's word hashes in order, and the word at which each begins."""
    found = shingle_hashes(words, SEED_WORDS)
    if not len(found):
        return found, np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(found, min(WINDOW, len(found)))
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return found[at], at


def pair_names(seeds: np.ndarray) -> np.ndarray:
    """Even names of the pairs of neighbouring seeds, from half of each seed's hash."""
    half = seeds.astype(np.uint32).astype(np.uint64)
    return (half[:-1] << np.uint64(32) | half[1:]) & ~np.uint64(1)


def names(text: bytes) -> np.ndarray:
    """Distinct names of a text's pairs of neighbouring seeds (even) and of its runs of RUN_WORDS words (odd)."""
    run = word_hashes(text)
    found, at = seeds(run)
    size = 1
    while 2 * size <= RUN_WORDS:
        run = run[:-size] * np.uint64(BASE + 2 * size) + run[size:]
        size *= 2
    # Two overlapping runs of ``size`` words make one of RUN_WORDS.
    rest = RUN_WORDS - size
    at = at[at + rest < len(run)]
    runs = mixed(run[at] * np.uint64(BASE) + run[at + rest]) | np.uint64(1)
    return np.unique(np.concatenate([pair_names(found), runs]))


def _least_pairs(longest: int = 64) -> np.ndarray:
    """Pairs of neighbouring seeds that two texts share at least in a passage of so many seeds or more.

    Of ``n`` seeds ``m`` match, the other text has up to ``m / SIMILARITY``,
    and each seed without a match parts at most one pair of matches.
    """
    n = np.arange(longest)
    m = np.ceil(SIMILARITY * n - 1e-9)
    least = 3 * m - 1 - n - np.floor(m / SIMILARITY + 1e-9)
    return np.maximum(np.minimum.accumulate(least[::-1])[::-1], 1).astype(np.int64)


LEAST_PAIRS = _least_pairs()


def dense(at: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, int]:
    """Which ``held`` pairs of neighbouring seeds lie where enough are held for a passage, and how many one takes.

    ``at`` is the word at which each seed begins.  Of a passage's ``n`` seeds
    at least ``0.4 * n - 1`` pairs are shared (see :func:`_least_pairs`).
    """
    share = 3 * SIMILARITY - 2
    run = np.concatenate([[0], np.cumsum(held)]) - share * np.arange(len(at))
    # The last seed up to which a stretch from each seed on holds enough pairs.
    end = len(at) - 1 - np.searchsorted(np.maximum.accumulate(run[::-1]), run + share - 1 - 1e-6)
    nearest = np.searchsorted(at, at + REACH)
    start = np.flatnonzero((end >= nearest) & (nearest < len(at)))
    if not len(start):
        return np.zeros(len(held), bool), 1
    inside = np.cumsum(np.bincount(start, minlength=len(at)) - np.bincount(end[start], minlength=len(at)))[:-1] > 0
    return held & inside, int(LEAST_PAIRS[(nearest - np.arange(len(at)) + 1)[start].min()])


def may_share(seeds: np.ndarray, at: np.ndarray, others: np.ndarray, others_at: np.ndarray) -> bool:
    """Whether two texts share enough pairs of neighbouring seeds close together for a passage."""
    names, other = pair_names(seeds), pair_names(others)
    return bool(dense(at, np.isin(names, other))[0].any() and dense(others_at, np.isin(other, names))[0].any())


def common(seeds: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the seeds that two texts share stand in each.

    Every place in the first text counts.  Of a seed's places in the other text
    it gets the one that goes on from the match before, and the first one that
    begins the longest run of seeds, so their number stays linear.
    """
    once = np.intersect1d(seeds, others, return_indices=True)[1:]
    shared, known = np.flatnonzero(np.isin(seeds, others)), np.flatnonzero(np.isin(others, seeds))
    if len(once[0]) == len(shared) == len(known):
        return once
    start, size = np.zeros(len(seeds), np.int64), 1
    run, other = seeds.astype(np.uint64), others.astype(np.uint64)
    while len(run) and len(other):
        runs, first = np.unique(other, return_index=True)
        near = np.minimum(np.searchsorted(runs, run), len(runs) - 1)
        held = np.flatnonzero(runs[near] == run)
        if not len(held):
            break
        start[held] = first[near[held]]
        run, other = (mixed(x[:-size] * np.uint64(BASE) + x[size:]) for x in (run, other))
        size *= 2
    places: dict[int, list[int]] = {}
    for place in known.tolist():
        places.setdefault(int(others[place]), []).append(place)
    found, last = [], len(others)
    for here, seed, there in zip(shared.tolist(), seeds[shared].tolist(), start[shared].tolist()):
        found.append((here, there))
        after = bisect_right(places[seed], last)
        if after < len(places[seed]) and places[seed][after] - last <= WINDOW:
            last = places[seed][after]
            if last != there:
                found.append((here, last))
        else:
            last = there
    return tuple(np.array(found, np.int64).reshape(-1, 2).T)


class PrefixMax:
    """Fenwick tree for the largest value at or before an index."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)

    def raise_to(self, index: int, value: tuple[float, int]) -> None:
        index += 1
        while index < len(self.best):
            if self.best[index] < value:
                self.best[index] = value
            index += index & -index

    def upto(self, index: int) -> tuple[float, int]:
        found = self.best[0]
        while index > 0:
            if self.best[index] > found:
                found = self.best[index]
            index -= index & -index
        return found


def chains(a: np.ndarray, b: np.ndarray) -> list[list[int]]:
    """Matches ``(a[i], b[i])``, sorted by ``a`` and falling ``b``, as chains that ascend in both texts.

    A chain's score is its number of matches less GAP_COST for each word
    between them; the best chain is taken first, then the best of the rest.
    """
    order = np.argsort(np.lexsort((-a, b))).tolist()
    tree, score, before = PrefixMax(len(a)), [], []
    for i, (x, y, rank) in enumerate(zip(a.tolist(), b.tolist(), order)):
        gain, last = tree.upto(rank)
        gain -= GAP_COST * (x + y)
        score.append(1 + max(gain, 0))
        before.append(last if gain > 0 else -1)
        tree.raise_to(rank, (score[-1] + GAP_COST * (x + y), i))
    free, found = [True] * len(a), []
    for end in sorted(range(len(a)), key=lambda i: -score[i]):
        chain = []
        while end >= 0 and free[end]:
            free[end] = False
            chain.append(end)
            end = before[end]
        if chain:
            found.append(chain[::-1])
    return found


def align(places: np.ndarray, others: np.ndarray) -> list[tuple[int, int, int, int, int, float]]:
    """Passages from matched places (word times PLACE plus the seed's number) of two texts:
    first word and word behind in each, matched seeds, and their share of the seeds in between."""
    order = np.lexsort((-others, places))
    places, others = places[order], others[order]
    a, b = places // PLACE, others // PLACE
    found = []
    for chain in chains(a, b):
        chain = np.array(chain)
        gap = np.maximum(np.diff(a[chain]), np.diff(b[chain])) > MAX_GAP + SEED_WORDS
        waiting = np.split(chain, np.flatnonzero(gap) + 1)
        while waiting:
            part = waiting.pop()
            first, last = part[0], part[-1]
            words = min(a[last] - a[first], b[last] - b[first]) + SEED_WORDS
            if words - SEED_WORDS < REACH:
                continue
            skipped = np.maximum(np.diff(places[part] % PLACE), np.diff(others[part] % PLACE))
            between = int(max(np.ptp(places[part] % PLACE), np.ptp(others[part] % PLACE))) + 1
            if len(part) >= SIMILARITY * between:
                span = (a[first], a[last] + SEED_WORDS, b[first], b[last] + SEED_WORDS)
                found.append((*map(int, span), len(part), len(part) / between))
            else:  # better stretches may lie on either side of the largest difference
                waiting += np.split(part, [int(skipped.argmax()) + 1])
    return found


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that documents share with earlier ones, and the classes that they link.

    Columns: ``doc_id, source_id, start_word, end_word, source_start,
    source_end, n_seeds, similarity, class_id``.  Words are separated by ASCII white
    space and compared without ASCII case.  Passages have about MIN_WORDS words
    or more and match in at least 80 % of their seeds; the ends may lie a few
    words inside of what is shared.  Any two documents that share a passage have
    the same ``class_id``, the smallest id that passages link to them.  Within a class not
    each pair has a row, as a passage in many documents would give one for every
    two of them: each document is compared with the first that holds a run of RUN_WORDS
    of its words or two of its neighbouring seeds.  A document that holds a
    passage twice gives rows for both places.  Null and empty texts have no passages; rows
    without an id are left out, as nothing could refer to them; repeated rows
    of one id count as one document.
    """

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    kind = docs.schema[id_col].dataType.simpleString()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, 1):
                found = [names(text) for text in texts]
                row = np.repeat(np.arange(len(texts)), [len(x) for x in found])
                key = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(key), part.column(0).take(pa.array(row))], names=["name", "doc_id"])

    # The documents of a name pass in order of their ids behind its first one, without being held together.
    by_name = Window.partitionBy("name").orderBy("doc_id")
    shared = written(
        named.mapInArrow(name, f"name long, doc_id {kind}")
        .withColumns({"source_id": F.min("doc_id").over(by_name), "next_id": F.lead("doc_id").over(by_name)})
        .where("doc_id > source_id or next_id > source_id")
        .drop("next_id")
    )
    pairs = stored(shared.where("doc_id > source_id").select("doc_id", "source_id").distinct())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, 1):
                found = [seeds(word_hashes(text)) for text in texts]
                # Half of a hash tells the seeds of two texts apart; neighbours are at most WINDOW words apart.
                seed = [s.astype(np.uint32).tobytes() for s, _ in found]
                step = [np.diff(at, prepend=0).astype(np.uint8).tobytes() for _, at in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(seed, pa.binary()), pa.array(step, pa.binary())], names=["doc_id", "seeds", "steps"])

    held = stored(named.mapInArrow(read, f"doc_id {kind}, seeds binary, steps binary").repartition("doc_id").distinct())

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, texts in enumerate(zip(*(batch.column(c) for c in range(2, 6)))):
                seed, step, source_seed, source_step = (x.as_buffer() for x in texts)
                at, source_at = (np.cumsum(np.frombuffer(x, np.uint8), dtype=np.int64) for x in (step, source_step))
                seed, source_seed = np.frombuffer(seed, np.uint32), np.frombuffer(source_seed, np.uint32)
                if not may_share(seed, at, source_seed, source_at):
                    continue
                here, there = common(seed, source_seed)
                rows += [(i, *x) for x in align(at[here] * PLACE + here, source_at[there] * PLACE + there)]
            if rows:
                row, *columns = map(list, zip(*rows))
                part = batch.take(pa.array(row, pa.int64()))
                names = ["start_word", "end_word", "source_start", "source_end", "n_seeds", "similarity"]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *map(pa.array, columns)], names=["doc_id", "source_id", *names]
                )

    schema = f"doc_id {kind}, source_id {kind}, start_word long, end_word long, source_start long, source_end long, n_seeds long, similarity double"

    def compare(pairs: DataFrame) -> DataFrame:
        texts = pairs.join(held, "doc_id").join(held.toDF("source_id", "source_seeds", "source_steps"), "source_id")
        return stored(texts.select("doc_id", "source_id", "seeds", "steps", "source_seeds", "source_steps").mapInArrow(link, schema))

    found = compare(pairs)
    classes = stored(_classes(found))
    found = found.union(compare(_pairs_between_classes(shared, pairs, held, classes, kind)))
    return _with_class(found, _classes(found), "doc_id", "class_id")


def _classes(found: DataFrame) -> DataFrame:
    return connected_components(found.select(F.col("doc_id").alias("a"), F.col("source_id").alias("b")))


def _with_class(rows: DataFrame, classes: DataFrame, id_col: str, name: str) -> DataFrame:
    """``rows`` with the class of ``id_col``; a document without links is its own."""
    joined = rows.join(classes.toDF(id_col, name), id_col, "left")
    return joined.select(*rows.columns, F.coalesce(name, id_col).alias(name))


def _pairs_between_classes(shared: DataFrame, pairs: DataFrame, held: DataFrame, classes: DataFrame, kind: str) -> DataFrame:
    """Documents of different classes that share enough pairs of neighbouring seeds for a passage."""
    apart = _with_class(_with_class(pairs, classes, "doc_id", "class_id"), classes, "source_id", "source_class")
    apart = apart.where("class_id <> source_class").select("doc_id", "source_id")
    shared = shared.where("name % 2 = 0")
    between = shared.join(apart, ["doc_id", "source_id"], "left_semi").select("name").distinct()
    texts = (
        shared.join(between, "name", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("name").alias("names"))
        .join(held, "doc_id")
        .groupBy("seeds", "steps")  # one document stands for its copies
        .agg(F.min("doc_id").alias("doc_id"), F.first("names").alias("names"))
        .select("doc_id", "seeds", "steps", "names")
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for seed, step, names in zip(*(batch.column(c) for c in (1, 2, 3))):
                seed = np.frombuffer(seed.as_buffer(), np.uint32)
                name = pair_names(seed).view(np.int64)
                at = np.cumsum(np.frombuffer(step.as_buffer(), np.uint8), dtype=np.int64)
                inside, least = dense(at, np.isin(name, names.values.to_numpy()))
                # Where one word is repeated, and where that goes on for a whole passage.
                edge = np.flatnonzero(np.diff(inside & (seed[1:] == seed[:-1]), prepend=False, append=False))
                filled = name[edge[::2][edge[1::2] - edge[::2] >= MIN_WORDS]]
                name, places = np.unique(name[inside], return_counts=True)
                found.append((name, places, np.full(len(name), 1 if len(edge) else least), np.isin(name, filled)))
            if found:
                rows = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found])))
                columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays([rows, *columns], names=["doc_id", "name", "places", "least", "filled"])

    kept = texts.mapInArrow(keep, f"doc_id {kind}, name long, places long, least long, filled boolean")
    kept = stored(_with_class(kept, classes, "doc_id", "class_id"))
    # A text filled with one word matches all in which this word makes up a passage, so these need only be compared with it.
    filled = kept.where("filled").groupBy("name").agg(F.min("doc_id").alias("filled_id"))
    kept = kept.drop("filled").join(filled, "name", "left")
    others = kept.drop("filled_id").toDF("name", "source_id", "source_places", "source_least", "source_class")
    return (
        kept.join(others, "name")
        .where("doc_id > source_id and class_id <> source_class")
        .where("filled_id is null or filled_id in (doc_id, source_id)")
        .groupBy("doc_id", "source_id")
        .agg(F.sum("places").alias("places"), F.sum("source_places").alias("source_places"), F.max("least").alias("least"), F.max("source_least").alias("source_least"))
        .where("places >= least and source_places >= source_least")
        .select("doc_id", "source_id")
    )
