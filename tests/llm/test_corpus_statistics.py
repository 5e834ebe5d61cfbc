"""Importance resampling, rank-file encoding and the source audit against brute force.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from math import floor, log
from zlib import crc32

import duckdb
import pytest

from factorscreen.llm import importance, rank_bpe, source_terms, word_lists

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, rank string"


LETTERS = random.Random(2)
VOCABULARY = ["".join(LETTERS.choice("abcdeé日") for _ in range(LETTERS.randint(1, 9))) for _ in range(60)]


def made_up(rng, n):
    return " ".join(rng.choice(VOCABULARY[: rng.randint(1, 60)]).title() + rng.choice(["", ",", "\n", " 12x"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = [made_up(rng, rng.randint(0, 60)) for _ in range(240)] + [None, "", " \n", "a", "The " * 3000, "x" * 200_000]
    texts += texts[:5]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None, ""]), "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_resampling_equals_brute_force(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(word_lists, "PIECE", 50)  # of texts read on the driver; tasks keep theirs
    target = [rows[i][1] for i in range(20)] + [None]

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [crc32(run.encode()) % 10_000 for run in runs]

    for _, text, *_ in rows[:50]:
        assert sorted(buckets(text)[1]) == sorted(b for _, x in importance.run_buckets((text or "").encode()) for b in x.tolist())
    s, t = (Counter(b for text in texts for b in buckets(text)[1]) for texts in ([r[1] for r in rows], target))
    gain = lambda b: floor(1000 * log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    wanted, long_enough = {}, []
    for i, text, *_ in rows:
        n, found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        wanted[i] = [i, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None]
        long_enough += [i] * (n >= 20)
    long_enough.sort(key=lambda i: (-wanted[i][3], i))
    for rank, i in enumerate(long_enough[: len(long_enough) // 4], 1):
        wanted[i][4] = rank
    found = importance.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert {r["doc_id"]: list(r) for r in found.collect()} == wanted
    assert importance.resample(docs.limit(0), docs.select("text").limit(0)).count() == 0


def test_repeated_rows_and_rows_without_id_are_ranked(spark):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    docs = spark.createDataFrame([(1, text)] * 4 + [(None, text)] * 4, "doc_id long, text string")
    ranks = [r["rank"] for r in importance.resample(docs, docs, percent=50).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4] and len(ranks) == 8


def test_cut_texts_encode_as_whole_ones(docs, rows, monkeypatch):
    library, digest = rank_bpe.load(rank_file()), lambda x: hashlib.sha256(x).hexdigest()
    found = {r["doc_id"]: tuple(r) for r in rank_bpe.encode_documents(docs).collect()}
    for i, text, *_ in rows:
        ids = library.words.encode_ordinary(text or "")
        assert found[i] == (i, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode()))
    assert rank_bpe.encode_documents(docs.limit(0)).count() == 0
    monkeypatch.setattr(rank_bpe, "PART", 5)
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "é", " ", "\n", "'s", "1", "日", "\x1c", "　", "!"]) for _ in range(40))
        assert [i for ids in library.encode(text) for i in ids] == library.words.encode_ordinary(text)


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_long_white_space_is_one_match():
    library = rank_bpe.load(rank_file())
    text = "a" + " " * 1_200_000 + "b"
    assert library.round_trip(text)[2] == hashlib.sha256(text.encode()).hexdigest()
    assert [one for _, one in rank_bpe.parts(text)] == [False, True, False]


@pytest.mark.parametrize("prefixes", [(6,), (1, 2, 4), (30,)])
def test_source_terms_equal_sql(docs, rows, monkeypatch, prefixes):
    monkeypatch.setattr(source_terms, "PREFIXES", prefixes)
    documents = docs.select("text", "lang", "source").toPandas()
    connection = duckdb.connect()
    connection.register("documents", documents)
    wanted = connection.execute(source_terms.AUDIT_SQL).fetchall()
    assert sorted(map(tuple, source_terms.audit(docs).collect())) == sorted(wanted) and any(r[2] == "term" for r in wanted)


def test_frequent_terms_count_documents(docs, rows):
    held = defaultdict(set)
    for i, text, lang, *_ in rows:
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            held[lang or "", term].add(i)
    table = docs.fillna("", ["lang", "source", "text"])
    found = {(r["lang"], r["term"]) for r in source_terms.frequent_terms(table, 12).collect()}
    assert found == {key for key, ids in held.items() if len(ids) >= 12} and found
    assert source_terms.audit(docs.limit(0)).count() == 0


def test_one_reading_counts_documents_and_uses_by_source(spark):
    texts = [("en", "a", "The the cat"), ("en", "a", "the"), ("en", "b", "cat, the"), ("de", "a", "the")]
    counted = source_terms.count_terms(spark.createDataFrame(texts, "lang string, source string, text string"), None, None)
    totals = counted.groupBy("lang", "source", "term").sum("n", "uses").collect()
    assert {(r[0], r[1], bytes(r[2])): (r[3], r[4]) for r in totals} == {
        ("en", "a", b"the"): (2, 3), ("en", "a", b"cat"): (1, 1), ("en", "b", b"the"): (1, 1), ("en", "b", b"cat"): (1, 1), ("de", "a", b"the"): (1, 1)
    }
