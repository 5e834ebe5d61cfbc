"""How far the sources of a language differ in the terms that they use.

Only terms in many documents count.  They are found by their beginnings: a
first pass counts, for every short prefix, the documents with a term that starts
with it.  A term can't be frequent if its prefix isn't, so the last pass counts
documents and uses of the terms under frequent prefixes only.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorscreen.llm.batches import blocks
from factorscreen.llm.checkpoints import stored
from factorscreen.llm.merges import MAX_KEPT
from factorscreen.llm.word_lists import kept_bytes, word_lists

#: Documents of a language that a kept term comes in.
MIN_DOCS = 30
#: Bytes of the prefixes in the passes before the last one, which takes whole terms.
PREFIXES = (6,)
#: Added to every count, so that no kept term has a share of 0.
SMOOTHING = 5
#: Shares are whole numbers of this part.
PARTS = 1_000_000_000
#: Terms listed for each source.
TOP_TERMS = 50

#: Frequent prefixes are marked in a bitmap of this many bits, the same at any size
#: of input.  Two prefixes may share a bit: then a rare one is counted in vain.
BITS = 1 << 26
#: A task hands on its counts after this many bytes of text, or MAX_KEPT of them.
TEXT_BYTES = 1 << 26
#: Counts of kept terms compared in one group, about.
GROUP_ROWS = 50_000
#: Numbers in a table of terms and sources that is compared at once.
CELLS = 1 << 21

LETTERS = kept_bytes(str.isalpha)


class Prefixes(dict):
    """Maps a word to its first ``end`` bytes, or to None if its first ``start`` ones aren't frequent."""

    def __init__(self, start: int | None, end: int, frequent: Callable[[bytes], bool]):
        self.start, self.end, self.frequent = start, end, frequent

    def __missing__(self, word: bytes) -> bytes | None:
        found = self[word] = word[: self.end] if self.frequent(word[: self.start]) else None
        return found


def marked(bitmap: bytes | None, lang: str) -> Callable[[bytes], bool]:
    """Whether ``bitmap`` marks a prefix of a language as frequent; None marks all."""
    seed = crc32(lang.encode() + b"\0")
    return lambda prefix: bitmap is None or bool(bitmap[(bit := crc32(prefix, seed) % BITS) >> 3] >> (bit & 7) & 1)


def count_prefixes(docs: DataFrame, start: int | None, end: int, bitmap: bytes | None) -> DataFrame:
    """``lang, prefix, n``: how many documents have a term with the prefix, in parts to be summed.

    The arguments are those of :class:`Prefixes`, ``bitmap`` marks the frequent ones.
    """

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(None, None)
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, size = {}, defaultdict(Counter), 0
        for batch in batches:
            for part, texts in blocks(batch, 1):
                for lang, text in zip(part.column(0).to_pylist(), texts):
                    if lang not in known:
                        known[lang] = Prefixes(start, end, marked(bitmap, lang))
                    held = set()
                    for words in word_lists(text, LETTERS):
                        held.update(map(known[lang].__getitem__, set(words)))
                    counts[lang].update(held)
                    size += len(text)
                if size > TEXT_BYTES or sum(map(len, known.values())) + sum(map(len, counts.values())) > MAX_KEPT:
                    yield from rows(counts)
                    known, counts, size = {}, defaultdict(Counter), 0
        yield from rows(counts)

    return docs.select("lang", "text").mapInArrow(run, "lang string, prefix binary, n long")


def count_terms(docs: DataFrame, start: int | None, bitmap: bytes | None) -> DataFrame:
    """``lang, source, term, n, uses``: documents with a term and its uses, in parts to be summed,
    for the terms whose first ``start`` bytes ``bitmap`` marks."""

    def rows(counts: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (held, uses) in counts.items():
            frequent = marked(bitmap, lang)
            terms = [term for term in uses if frequent(term[:start])]
            numbers = [pa.array(map(count.__getitem__, terms), pa.int64()) for count in (held, uses)]
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns + numbers, ["lang", "source", "term", "n", "uses"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for part, texts in blocks(batch, 2):
                for lang, source, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), texts):
                    held, uses = counts[lang, source]
                    found = set()
                    for words in word_lists(text, LETTERS):
                        found.update(words)
                        uses.update(words)
                    held.update(found)
                    size += len(text)
                if size > TEXT_BYTES or sum(len(uses) for _, uses in counts.values()) > MAX_KEPT:
                    yield from rows(counts)
                    counts.clear()
                    size = 0
        yield from rows(counts)

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term binary, n long, uses long")


def marks(prefixes: DataFrame) -> bytes:
    """Bitmap of the hashes of ``lang, prefix``: as many bytes for any number of rows."""
    key = F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), F.col("prefix"))
    bit = prefixes.select((F.crc32(key) % BITS).alias("bit"))
    mark = F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))")
    words = np.zeros(BITS // 64, "<i8")
    table = bit.groupBy(F.expr("bit div 64").alias("at")).agg(mark.alias("mark")).toArrow()
    words[table["at"].to_numpy()] = table["mark"].to_numpy()
    return words.tobytes()


def frequent_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, source, term, uses`` of the terms in at least ``min_docs`` documents of a language.

    ``docs`` has the columns ``lang, source, text`` without nulls.
    """
    start = bitmap = None
    for end in PREFIXES:
        held = count_prefixes(docs, start, end, bitmap).groupBy("lang", "prefix").agg(F.sum("n").alias("n"))
        start, bitmap = end, marks(held.where(F.col("n") >= min_docs))
    # All sources of a term come together, so they are summed and filtered after one shuffle.
    counted = count_terms(docs, start, bitmap).repartition("lang", "term")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    in_lang = F.sum("n").over(Window.partitionBy("lang", "term"))
    kept = by_source.withColumn("n", in_lang).where(F.col("n") >= min_docs)
    return stored(kept.select("lang", "source", F.col("term").cast("string").alias("term"), "uses"))


def share(uses: Column | str, total: str, terms: str) -> Column:
    """Smoothed share of a term among all uses of kept terms, exact for counts of any size."""
    smoothed = (F.col(uses) if isinstance(uses, str) else uses).cast("decimal(20,0)") + SMOOTHING
    of = F.col(total).cast("decimal(20,0)") + F.col(terms) * SMOOTHING
    return F.call_function("div", smoothed * F.lit(PARTS).cast("decimal(10,0)"), of) + 1


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: summed differences of all shares between two sources of a language.

    ``terms`` has ``lang, source, term, p`` for the terms that a source uses,
    ``groups`` has ``lang, source, rest``: the share of every other kept term.
    Terms are compared in groups of bounded size; each gets all sources.
    """
    n_groups = terms.count() // GROUP_ROWS + 1

    def compare(table: pa.Table) -> pa.Table:
        lang, frame = table["lang"][0].as_py(), table.to_pandas()
        sources = frame[frame["term"].isna()]
        names, rest = sources["source"].to_numpy(), sources["p"].to_numpy()
        used = frame[frame["term"].notna()]
        row, column = used["term"].factorize()[0], used["source"].map(dict(zip(names, range(len(names))))).to_numpy(int)
        order = np.argsort(row, kind="stable")
        row, column, p = row[order], column[order], used["p"].to_numpy()[order]
        total, height = np.zeros((len(names), len(names)), np.int64), max(CELLS // len(names), 1)
        for first in range(0, int(row[-1]) + 1 if len(row) else 0, height):
            a, b = np.searchsorted(row, [first, first + height])
            shares = np.tile(rest, (min(height, int(row[-1]) + 1 - first), 1))
            shares[row[a:b] - first, column[a:b]] = p[a:b]
            for i in range(len(names)):
                total[i] += np.abs(shares - shares[:, i : i + 1]).sum(0)
        left, right = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array([lang] * len(left), pa.string()), "source": pa.array(names[left], pa.string()), "item": pa.array(names[right], pa.string()), "value": total[left, right]})

    used = terms.select("lang", "source", "term", "p", (F.crc32(F.col("term").cast("binary")) % n_groups).alias("group"))
    everywhere = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("rest").alias("p"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))).alias("group"))
    parts = used.unionByName(everywhere).groupBy("lang", "group").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(
    docs: DataFrame, min_docs: int = MIN_DOCS, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs``.

    Part ``pair`` ranks the language's other sources by how much their use of
    terms differs; part ``term`` lists the terms that a source uses more than
    its language does.  Ranks follow falling values, then rising items.  A null
    text, language or source counts as empty; each row is a document of its
    own, also a repeated one.  Sources without kept terms are compared too, and
    an empty table gives an empty one.
    """
    text = lambda name, to: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(to)
    docs = docs.select(text(lang_col, "lang"), text(source_col, "source"), text(text_col, "text"))
    terms = frequent_terms(docs, min_docs)

    by_lang = terms.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("uses").alias("lang_total"))
    by_source = terms.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sizes = docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
    # One row for each source of a language.
    sizes = stored(sizes.fillna(0))
    in_lang = F.sum("uses").over(Window.partitionBy("lang", "term"))
    shares = stored(
        terms.withColumn("lang_uses", in_lang)
        .join(sizes, ["lang", "source"])
        .select("lang", "source", "term", share("uses", "total", "terms").alias("p"), share("lang_uses", "lang_total", "terms").alias("q"))
    )
    rest = F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")).otherwise(0)
    pairs = source_distances(shares, sizes.select("lang", "source", rest.alias("rest")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(by_value).alias("rank")
    above = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    top = above.select("*", rank).where(F.col("rank") <= TOP_TERMS)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank).unionByName(top)


#: The same rows as :func:`audit` with its defaults, from a table ``documents`` (DuckDB).
AUDIT_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_uses FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), uses AS (
    SELECT lang, source, term, count(*) AS uses FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), counts AS (
    SELECT g.lang, g.source, k.term, k.lang_uses, coalesce(u.uses, 0) AS uses
    FROM groups g JOIN kept k USING (lang) LEFT JOIN uses u ON (u.lang, u.source, u.term) = (g.lang, g.source, k.term)
), shares AS (
    SELECT lang, source, term, uses,
           1 + 1000000000::HUGEINT * (uses + 5) // (sum(uses) OVER s + 5 * count(*) OVER s) AS p,
           1 + 1000000000::HUGEINT * (lang_uses + 5) // (sum(lang_uses) OVER s + 5 * count(*) OVER s) AS q
    FROM counts WINDOW s AS (PARTITION BY lang, source)
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON (d.lang, d.source, d.item) = (a.lang, a.source, b.source)
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
