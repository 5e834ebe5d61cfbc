"""Verdicts on web addresses: listed rules first, then the words in their names.

Host names often run words together.  The most likely split by word
frequencies (Viterbi over unigrams) gives the words, and a multinomial naive
Bayes model judges them together with the words of the path.  Frequencies come
from the text of all pages.  The model learns from all hosts: unwanted ones
hold a word of :data:`UNWANTED_WORDS` in their name, or several in the text of
most of their pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from math import inf, log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorscreen.llm.batches import map_texts
from factorscreen.llm.checkpoints import stored
from factorscreen.llm.word_lists import kept_bytes, word_lists

#: Rules are host and path; they cover subdomains and longer paths.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

#: Words that by themselves speak for an unwanted site: adult, gambling, medicine and loan offers, advertising, malware.
UNWANTED_WORDS = frozenset(
    "adult bdsm camgirls erotic erotica escort escorts fetish hentai hardcore milf naked nude nudes nudity porn porno "
    "sex sexy stripper webcams xxx "
    "baccarat bet bets betting bingo blackjack bookmaker casino casinos gambling jackpot lottery lotto poker roulette slots "
    "cialis pharma pill pills steroids viagra "
    "bailout forex loan loans payday "
    "ads adserver adware affiliate banners clickbait doubleclick popads popunder spam telemetry tracker "
    "botnet crack cracked exploit keygen malware phishing ransomware scam spyware torrent torrents trojan warez".split()
)
#: A page is unwanted if it holds this many different ones, and they are at least this share of its words.
DIFFERENT_WORDS = 3
SHARE_OF_WORDS = 0.02
#: Chance that a word belongs to an unwanted host before any host is seen, and the same for an unwanted word.
PRIOR, PRIOR_UNWANTED_WORD = 0.1, 0.95
#: That chance weighs as much as this many hosts.
PRIOR_HOSTS = 5
#: Runs of letters such as "com" are in most addresses; their rows are spread over this many tasks.
SALTS = 32
#: Rows of one batch of word candidates.
BATCH = 1 << 16

TAGS = re.compile(b"<[^>]*>")
LETTERS = kept_bytes(str.isalpha)
SEEDS = frozenset(word.encode() for word in UNWANTED_WORDS)


def is_unwanted(html: bytes) -> bool:
    """Whether unwanted words make up much of a page's text."""
    total, found = 0, []
    for words in word_lists(TAGS.sub(b" ", html), LETTERS):
        total += len(words)
        found += filter(SEEDS.__contains__, words)
    return len(set(found)) >= DIFFERENT_WORDS and len(found) >= SHARE_OF_WORDS * total


def word_counts(pages: DataFrame, text_col: str) -> DataFrame:
    """``word, n``: how often each word of two or more letters stands in the text of all pages; unwanted words once more."""

    def count(texts: list[bytes]) -> dict[str, list]:
        counts: Counter = Counter()
        for text in texts:
            for words in word_lists(TAGS.sub(b" ", text), LETTERS):
                counts.update(words)
        kept = [(word.decode(), n) for word, n in counts.items() if len(word) > 1 and word.isalpha()]
        return {"word": [word for word, _ in kept], "n": [n for _, n in kept]}

    counted = map_texts(pages, [], text_col, "word string, n long", lambda: count)
    unwanted = pages.sparkSession.createDataFrame([(word, 1) for word in sorted(UNWANTED_WORDS)], "word string, n long")
    return counted.union(unwanted).groupBy("word").agg(F.sum("n").alias("n"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Most likely words of a run of letters.

    A word costs minus the logarithm of its share of all ``total`` words.
    Unknown words are the less likely the longer they are."""
    lengths = sorted({len(word) for word in counts})
    best: list[tuple[float, int]] = [(0.0, 0)]
    unknown = (inf, 0)
    for end in range(1, len(name) + 1):
        unknown = min(unknown, (best[end - 1][0] - 2.3 * (end - 1), end - 1))
        found = (unknown[0] + log(total) + 2.3 * end, unknown[1])
        for start in (end - length for length in lengths if length <= end):
            if n := counts.get(name[start:end]):
                found = min(found, (best[start][0] + log(total) - log(n), start))
        best.append(found)
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """``run, words`` for each row of ``runs``.

    Each part of a run that is as long as some counted word looks up its count in a join, so that no task holds the
    whole vocabulary, and no word is too rare or too long to be known."""
    longest = runs.agg(F.max(F.length("run"))).first()[0] or 0
    lengths = sorted(r[0] for r in counts.select(F.length("word")).distinct().where(F.length("word") <= longest).collect())
    total = counts.agg(F.sum("n")).first()[0]

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows: list[tuple[str, str]] = []
            for run in frame["run"]:
                for length in lengths:
                    rows += [(run, part) for part in {run[i : i + length] for i in range(len(run) - length + 1)}]
                    if len(rows) >= BATCH:
                        yield pd.DataFrame(rows, columns=["run", "word"])
                        rows = []
            yield pd.DataFrame(rows, columns=["run", "word"])

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known = [
                {} if words is None else dict(zip(words, map(int, numbers)))
                for words, numbers in zip(frame["known"], frame["numbers"])
            ]
            words = [split_name(run, counts, total) for run, counts in zip(frame["run"], known)]
            yield pd.DataFrame({"run": frame["run"], "words": words})

    known = (
        runs.mapInPandas(parts, "run string, word string")
        .join(counts, "word")
        .groupBy("run")
        .agg(F.collect_list(F.struct("word", "n")).alias("found"))
        .select("run", F.col("found.word").alias("known"), F.col("found.n").alias("numbers"))
    )
    return runs.join(known, "run", "left").mapInPandas(split, "run string, words array<string>")


def join_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``runs`` has for their run; the rows of a frequent run are spread over tasks."""
    salt = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "run"]), F.lit(SALTS)).cast("int")
    copies = runs.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", salt).join(copies, ["run", "salt"]).drop("salt")


def word_points(hosts: DataFrame, words: DataFrame) -> tuple[DataFrame, float]:
    """``word, points``: how much each word raises the log-odds of a host being unwanted, in thousandths; and the
    log-odds without any word.

    ``hosts`` has one row per host and says whether its pages are ``unwanted``, so a large site counts once."""
    named = join_runs(hosts.withColumn("run", F.explode(letter_runs(F.col("host")))), words)
    labelled = named.groupBy("host").agg(
        F.max(F.col("unwanted") | F.exists("words", lambda w: w.isin(*UNWANTED_WORDS))).alias("unwanted"),
        F.flatten(F.collect_list("words")).alias("words"),
    )
    seeds = hosts.sparkSession.createDataFrame([(w, 0, 0) for w in sorted(UNWANTED_WORDS)], "word string, bad long, good long")
    counts = stored(
        labelled.select(F.explode("words").alias("word"), F.col("unwanted").cast("long").alias("bad"))
        .withColumn("good", 1 - F.col("bad"))
        .union(seeds)
        .groupBy("word")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    )
    bad, good = counts.agg(F.sum("bad"), F.sum("good")).first()
    share = (bad + PRIOR_HOSTS * PRIOR) / (bad + good + PRIOR_HOSTS)
    prior = F.when(F.col("word").isin(*UNWANTED_WORDS), PRIOR_UNWANTED_WORD).otherwise(share)
    odds = F.log((F.col("bad") + PRIOR_HOSTS * prior) / (F.col("good") + PRIOR_HOSTS * (1 - prior)))
    start = log(share / (1 - share))
    return counts.select("word", F.round(1000 * (odds - start)).cast("long").alias("points")), start


def letter_runs(address: Column) -> Column:
    return F.regexp_extract_all(F.lower(address), F.lit("([a-z]+)"))


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    text_col: str = "html",
    rules: Sequence[tuple[str, str]] = RULES,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    The host goes from the first ``://`` to the next ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; the path from there to ``?``, ``#`` or the end.  Both
    are empty for a null url or one without ``://``.  The longest rule that fits
    decides; without one, ``rule`` is null and the words decide: ``score`` is the
    log-odds that the address is unwanted, and above 0 it is blocked (no words:
    0, so it is allowed).  Repeated rows are judged alike, each in a row of its own; an empty
    table gives an empty result.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    chosen = pages.select(
        F.col(id_col).alias("page_id"),
        F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"),
        F.col(text_col).cast("string").alias("html"),
    )
    flagged = map_texts(
        chosen, ["page_id", "url"], "html", "unwanted boolean", lambda: lambda texts: {"unwanted": list(map(is_unwanted, texts))}
    )
    # Stored, so that the row numbers stay the same when a task is repeated.
    addresses = stored(
        flagged.select(
            F.monotonically_increasing_id().alias("row"),
            "page_id",
            F.translate(F.regexp_extract("url", parts, 1), upper, upper.lower()).alias("host"),
            F.regexp_extract("url", parts, 2).alias("path"),
            "unwanted",
        )
    )
    names = addresses.select("row", F.explode(letter_runs(F.concat("host", "path"))).alias("run"))
    words = stored(split_names(names.select("run").distinct(), stored(word_counts(chosen, "html"))))
    hosts = addresses.groupBy("host").agg((F.avg(F.col("unwanted").cast("int")) > 0.5).alias("unwanted"))
    learnt, start = word_points(hosts, words)
    points = (
        words.select("run", F.explode("words").alias("word"))
        .join(learnt, "word", "left")
        .groupBy("run")
        .agg(F.coalesce(F.sum("points"), F.lit(0)).alias("points"))
    )
    totals = join_runs(names, points).groupBy("row").agg(F.sum("points").alias("points"))
    scored = addresses.join(totals, "row", "left").withColumn("score", F.coalesce(F.col("points") / 1000 + start, F.lit(0.0)))
    fitting = F.lit(None).cast("string")
    verdict = F.when(F.col("score") > 0, "block").otherwise("allow")
    for rule, said in sorted(rules, key=lambda x: len(x[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        fitting, verdict = F.when(fits, rule).otherwise(fitting), F.when(fits, said).otherwise(verdict)
    return scored.select("page_id", "host", "path", fitting.alias("rule"), verdict.alias("verdict"), "score")
