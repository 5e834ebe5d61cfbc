"""Corpus operators against brute force, exact round trips and held-out texts.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from factorscreen.llm import (
    byte_bpe,
    exact_dedup,
    jobs,
    license_scan,
    mixing,
    passages,
    quality,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from factorscreen.llm.components import connected_components
from factorscreen.llm.hamming_tree import build, route, spanning_links

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, 120) for _ in range(12)]
    changed = base[0].split()
    changed[60] = "changed"
    odd = [None, "", " \n\t ", "a", "x" * 300_000, "é　ü <|endoftext|> 1234 '​'", base[0], base[0].replace(" ", "\n ")]
    return base + [" ".join(changed)] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", "clash") for i, t in enumerate(texts)] + [(3, texts[3], "en", None, None), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_encoding_equals_the_tokenizers_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(1)
    cases = [t or "" for t in texts] + ["".join(rng.choice("ab é\n'st 12-_") for _ in range(40)) for _ in range(500)]
    for text, got in zip(cases, byte_bpe.load(path).round_trips(cases)):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), decoded)]
        assert got == (len(ids), *sha)


def test_token_counts_equal_sentencepiece_however_texts_are_cut(texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rng = SentencePieceProcessor(model_file=path), random.Random(2)
    cases = [t or "" for t in texts] + ["".join(rng.choice("the ing  ñ\n▁日1") for _ in range(50)) for _ in range(500)]
    wanted = [len(ids) for ids in library.encode(cases)]
    assert [token_counts.load(path).tokens(t) for t in cases] == wanted
    monkeypatch.setattr(token_counts, "STRETCH", 7)
    assert [token_counts.load(path).tokens(t) for t in cases if len(t) < 5000] == [n for t, n in zip(cases, wanted) if len(t) < 5000]


def test_exact_copies_equal_brute_force(docs):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    source = docs.select("doc_id", "text").collect()
    for row in exact_dedup.find_copies(docs).collect():
        texts = [plain(r["text"]) for r in source if r["doc_id"] == row["doc_id"]]
        same = [r["doc_id"] for r in source if plain(r["text"]) == texts[0]]
        assert row["group_size"] == len(same)
        assert row["keep_id"] == min((i for i in same if i is not None), default=None)
        assert row["text_sha256"] == hashlib.sha256(texts[0].encode()).hexdigest()
    groups = {plain(r["text"]) for r in source}
    assert exact_dedup.find_copies(docs).where("kept").count() == len(groups)
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_near_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    flipped = centres[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64))
    points = np.unique(np.concatenate([centres, flipped, flipped ^ np.uint64(3)]))
    a, b = spanning_links(points, 2, leaf_size=16)
    label = {p: p for p in points.tolist()} | dict(zip(a.tolist(), b.tolist()))
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    lowest = np.arange(len(points))
    while True:
        lower = np.array([lowest[row].min() for row in close])
        if (lower == lowest).all():
            break
        lowest = lower
    assert [label[p] for p in points.tolist()] == points[lowest].tolist()


def test_near_fingerprints_meet_in_a_shard():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    one, two = (np.uint64(1) << rng.integers(0, 64, 4000, dtype=np.uint64) for _ in range(2))
    tree, leaves = build(np.unique(points[:1000]), 16, reach=2)
    shards = [[set() for _ in points] for _ in range(2)]
    for found, side in zip(shards, (points, points ^ one ^ two)):
        for leaf, index in route(tree, side, 2, inward=True):
            for i in index:
                found[i].add(leaf)
    assert leaves > 60 and all(a & b for a, b in zip(*shards))


def test_near_links_over_many_shards_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 50)
    rng = np.random.default_rng(4)
    centres = rng.integers(-(1 << 63), 1 << 63, 500, dtype=np.int64)
    points = np.unique(np.concatenate([centres, centres[:250] ^ 5, centres[:100] ^ 65]))
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in points], "fingerprint long")).collect()
    group = {int(p): {int(p)} for p in points}
    for a, b in links:
        assert (a ^ b) & (2**64 - 1)
        if group[a] is not group[b]:
            group[a] |= group[b]
            for p in group[b]:
                group[p] = group[a]
    bits = points.view(np.uint64)
    close = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2
    assert all(int(points[j]) in group[int(points[i])] for i, j in np.argwhere(close))
    assert len({id(g) for g in group.values()}) == 500


def test_near_duplicates(docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert found[19]["component_id"] == 0 and found[13]["fingerprint"] == "0" * 16
    assert found[14]["component_id"] == found[15]["component_id"] == 13
    assert simhash.near_duplicates(docs).count() == docs.count()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges)
    assert found.count() == 51 and found.where("component <> 0").count() == 0


def test_licenses_are_found_at_their_words(spark):
    rng = random.Random(3)
    notice = "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, f"{words(rng, 40)} {notice} {words(rng, 40)}"), (2, words(rng, 90)), (3, None), (4, notice.upper())]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["start_word"], r["end_word"]) for r in found) == [(1, "GPL-3.0", 40, 52), (4, "GPL-3.0", 0, 12)]


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("Licensed under the MIT License", "MIT"),
        ("/* SPDX-License-Identifier: MIT */", "MIT"),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
        (license_scan.TEMPLATES["ISC"][0], "ISC"),
        (license_scan.TEMPLATES["GPL-3.0"][0].replace(" ", "\n# "), "GPL-3.0"),
        (license_scan.TEMPLATES["GPL-3.0"][0].replace("version 3", "version 2"), "GPL-2.0"),
        (license_scan.TEMPLATES["GPL-3.0"][0].replace("version 3", "version 9"), "GPL"),
        (license_scan.TEMPLATES["LGPL-2.1"][0], "LGPL-2.1"),
        ("The museum was granted a license in 2001 under the terms of the city", None),
    ],
)
def test_licenses_and_their_versions(text, license):
    found = license_scan.Templates(license_scan.TEMPLATES).search([text.encode()])
    assert [x[1] for x in found] == ([license] if license else [])


def test_altered_notices_equal_brute_force():
    rng = random.Random(9)
    notices = [(name, re.findall("[a-z0-9]+", x.lower())) for name, found in license_scan.TEMPLATES.items() for x in found]
    cut = lambda x, size: [tuple(x[i : i + size]) for i in range(len(x) - size + 1)]

    def brute(text):
        best = (0, None)
        for name, notice in notices:
            size = min(5, len(notice))
            own, held = cut(notice, size), set(cut(text, size))
            shared = sum(x in held for x in own)
            if shared >= 0.8 * len(own) and {x for x in notice if re.search("[0-9]", x)} <= set(text):
                best = max(best, (shared + size, name), key=lambda x: x[0])
        return best[1]

    index, texts = license_scan.Templates(license_scan.TEMPLATES), []
    for _, notice in notices:
        altered = list(notice)
        for _ in range(rng.randint(0, len(notice) // 12)):
            altered[rng.randrange(len(altered))] = "altered"
        texts.append([*words(rng, 20).split(), *altered, *words(rng, 20).split()])
    found = dict.fromkeys(range(len(texts))) | {x[0]: x[1] for x in index.search([" ".join(x).encode() for x in texts])}
    wanted = [brute(x) for x in texts]
    assert sum(x is not None for x in wanted) > 400
    assert [found[i] for i in range(len(texts))] == wanted


def test_licenses_in_odd_tables(spark):
    notice = "Released under the MIT License."
    long = f"{'word ' * 300_000}{notice}{' word' * 300_000}"
    rows = [(None, notice, "x"), (1, notice, "x"), (1, notice, "x"), (2, "", None), (3, long, None), (4, f"{notice} {notice}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = [(r["doc_id"], r["start_word"]) for r in license_scan.find_licenses(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 0), (1, 0), (1, 0), (3, 300_000), (4, 0), (4, 5)], key=str)
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


def test_shared_passages_with_differences(spark):
    rng = random.Random(4)
    passage = words(rng, 90).split()
    other = passage[:45] + ["different"] + passage[46:]
    rows = [(1, f"{words(rng, 200)} {' '.join(passage)}"), (2, f"{' '.join(other)} {words(rng, 150)}"), (3, words(rng, 200)), (4, None), (None, " ".join(passage))]
    (found,) = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (found["doc_id"], found["source_id"]) == (2, 1)
    assert found["start_word"] < 8 and 82 < found["end_word"] <= 90 and 200 <= found["source_start"] < 208


def test_a_passage_is_found_though_earlier_documents_hold_its_parts(spark):
    rng = random.Random(7)
    passage = words(rng, 90).split()
    parts = [" ".join(passage[i : i + 30]) for i in (0, 30, 60)]
    texts = [f"{words(rng, 80)} {x} {words(rng, 80)}" for x in [*parts, " ".join(passage), " ".join(passage)]]
    (found,) = passages.shared_passages(spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")).collect()
    assert (found["doc_id"], found["source_id"]) == (5, 4)
    assert 80 <= found["start_word"] < 88 and 162 < found["end_word"] <= 170


def test_an_edited_passage_is_found_though_earlier_documents_hold_all_its_parts(spark):
    rng = random.Random(9)
    passage = words(rng, 90).split()
    edited = [f"edit{i}" if i in (30, 60) else word for i, word in enumerate(passage)]
    parts = [" ".join(passage[i : i + 32]) for i in range(0, 75, 15)]
    texts = [f"{words(rng, 80)} {x} {words(rng, 80)}" for x in [*parts, " ".join(passage), " ".join(edited), " ".join(edited)]]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["source_id"]) for r in found} >= {(7, 6), (8, 7)}
    assert {r["class_id"] for r in found} == {6}


def test_every_place_of_a_passage_is_found(spark):
    rng = random.Random(8)
    passage = words(rng, 90)
    phrases = " ".join(f"{' '.join(passage.split()[i : i + 14])} {words(rng, 9)}" for i in (60, 30, 0))
    rows = [(1, f"{words(rng, 50)} {passage} {words(rng, 50)}"), (2, f"{passage} {words(rng, 60)} {passage}"), (3, f"{phrases} {words(rng, 31)} {passage}")]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("source_id = 1").collect()
    # The ends may lie a few words inside of the passage.
    places = sorted((r["doc_id"], r["start_word"] // 10 * 10, -(-r["end_word"] // 10) * 10) for r in found)
    assert places == [(2, 0, 90), (2, 150, 240), (3, 100, 190)]
    periodic = np.tile(np.arange(10, dtype=np.uint32), 50)
    assert {(i, i) for i in range(500)} <= set(zip(*(x.tolist() for x in passages.common(periodic, periodic))))


def test_quality_counts_and_verdicts(docs):
    found = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert found[0]["kept"] and found[0]["n_words"] == 120 and not found[0]["base_failed"]
    assert found[13]["base_failed"] and not found[13]["kept"] and found[13]["n_words"] == 0
    text = b"a b c x a b c\n\nq\nq\n"
    assert quality.repeated_words(text.split()) == 6 and quality.repeated_lines(text) == 1
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.where("n_words = 'clash'").count() > 0


def test_budgets_pass_to_siblings_before_ancestors():
    supply = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 100.0}
    weights = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}
    assert mixing.allot(supply, weights, 100) == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50})
    assert mixing.allot(supply, weights, 210) == pytest.approx(supply)


def test_a_large_source_gets_no_more_than_the_others():
    supply = {(form, "en", source): size for form in ("short", "long") for source, size in (("big", 900.0), ("a", 300.0), ("b", 300.0))}
    budgets = mixing.allot(supply, mixing.TARGETS, 1000)
    assert budgets == pytest.approx({leaf: 200 if leaf[0] == "short" else 400 / 3 for leaf in supply})


def test_other_and_missing_languages_have_a_share():
    supply = {(form, lang, "s"): 1000.0 for form in ("short", "long") for lang in ("en", "de", "fr", "es", "it", "")}
    budgets = mixing.allot(supply, mixing.TARGETS, 1000)
    assert [budgets["short", lang, "s"] for lang in ("en", "it", "")] == pytest.approx([285, 15, 15])
    assert budgets["long", "", "s"] == pytest.approx(10)


def test_mix_keeps_budgets_and_whole_epochs(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1500, "en").otherwise("de").alias("lang"))
    mixed = mixing.mix(docs, {"level": F.col("lang")}, {("en",): 0.6, ("de",): 0.4}, tokens=F.lit(10), total=20000)
    count = {(r["lang"], r["epoch"]): r["count"] for r in mixed.groupBy("lang", "epoch").count().collect()}
    assert count[("de", 0)] == 500 and 295 <= count[("de", 1)] <= 300 and 1195 <= count[("en", 0)] <= 1200
    assert mixing.mix(docs.limit(0), {"level": F.col("lang")}, {}, tokens=F.lit(1)).count() == 0


def test_mixed_sources_are_measured_in_tokens(spark, docs, tmp_path):
    docs.where("doc_id is not null").write.parquet(f"{tmp_path}/documents.parquet")
    sizes = {r["doc_id"]: r["n_tokens"] for r in byte_bpe.encode_documents(docs).collect()}
    mixed = jobs.mixed_sources(spark, str(tmp_path)).collect()
    assert mixed and all(r["n_tokens"] == sizes[r["doc_id"]] for r in mixed)
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.mix_sources(spark, table, str(tmp_path))
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in mixed)


def test_url_rules_and_words(spark):
    urls = [
        ("http://WWW.Example.com/en/1?q", "www.example.com/en/", "allow"),
        ("https://a.example.com/en/x", "example.com/en/", "block"),
        ("https://example.com/de", "com/", "allow"),
        ("https://freebets.org/page", None, "block"),
        ("https://gardens.org/page", None, "allow"),
        ("no scheme", None, "allow"),
        (None, None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u, "<p>garden path</p>") for i, (u, _, _) in enumerate(urls)], "page_id long, url string, html string")
    found = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in found] == [(rule, verdict) for _, rule, verdict in urls]
    assert (found[0]["host"], found[0]["path"]) == ("www.example.com", "/en/1")


def test_url_words_are_learnt_from_page_texts(spark):
    rng = random.Random(8)
    plain = lambda: f"<p>{words(rng, 60)}</p>"
    # Made up for the test: "zorbel" is a word of gambling sites that no list holds.
    gambling = "<p>zorbel casino tonight, poker and roulette, zorbel bets</p>"
    sites = [(f"http://{a}zorbel.org/x", gambling) for a in "my best top go all our big new hot win fun one".split()]
    sites += [(f"http://{words(rng, 1)}.org/x", plain()) for _ in range(60)] + [("http://spam-farm.org/", plain())] * 30
    asked = {
        "http://megazorbel.org/": "block",
        "http://roulettelottery.org/": "block",
        "http://nudeerotic.org/": "block",
        "http://a.org/casino": "block",
        "http://farm.org/": "allow",
        "http://freenews.org/tracks": "allow",
        "http://" + "ab" * 20_000 + ".org": "allow",
        "http://": "allow",
    }
    rows = [(None, url, text) for url, text in sites] + [(1, url, None) for url in asked] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("row", F.lit("clash"))
    found = url_filter.judge_urls(pages).where("page_id = 1").collect()
    urls = {url.split("://")[1]: verdict for url, verdict in asked.items()}
    assert sorted((r["host"] + r["path"], r["verdict"]) for r in found) == sorted([*urls.items()] * 2)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_names_split_as_the_best_of_all_splits():
    counts = {"ab": 9, "abc": 2, "cab": 4, "b": 3, "ca": 1, "bcabc": 1}

    def splits(name):
        return [[name[:i], *rest] for i in range(1, len(name) + 1) for rest in splits(name[i:])] if name else [[]]

    cost = lambda w: np.log(20) - np.log(counts[w]) if w in counts else np.log(20) + 2.3 * len(w)
    rng = random.Random(3)
    for _ in range(60):
        name = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 9)))
        total = lambda parts: sum(map(cost, parts))
        assert total(url_filter.split_name(name, counts, 20)) == pytest.approx(min(map(total, splits(name))))


def test_toxicity_on_unseen_misspellings():
    rng = random.Random(6)
    insult = lambda ends: " ".join(rng.choice(["grumblefoot", "snorkwit"]) + rng.choice(ends) + rng.choice(ends) for _ in range(6))
    texts = [f"{words(rng, 100)} {insult('abcdefgh')}".encode() for _ in range(150)] + [words(rng, 106).encode() for _ in range(150)]
    score = toxicity.Scorer(toxicity.train(texts, np.arange(300) < 150))
    made = lambda ends: score([f"{words(rng, 100)} {insult(ends)}".encode() for _ in range(50)])
    good = score([words(rng, 106).encode() for _ in range(50)] + [b""])
    assert np.mean(np.array(made("abcdefgh")) >= 0.7) > 0.9 and np.mean(np.array(good) < 0.7) > 0.95
    # Endings that no labelled text holds.
    assert np.mean(np.array(made("klmnopqr"))[:, None] > np.array(good)) > 0.9


def test_line_breaks_are_no_byte_fallback():
    measures = quality._measures(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert [share > 0 for share in measures([b"one\ntwo\n\tthree\n", "one \U0001fae0 two".encode(), b""])["byte_share"]] == [False, True, False]


def test_the_same_copies_are_dropped_however_files_are_split(spark, texts, tmp_path):
    rows = [(i % 30, texts[i % len(texts)], "en", "s", str(i)) for i in range(120)]
    schema = "doc_id long, text string, lang string, row_name string, `n.w` string"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{tmp_path}/docs.parquet")
    docs = spark.read.parquet(f"{tmp_path}/docs.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for drop, groups in (
        (exact_dedup.drop_copies, exact_dedup.find_copies(docs).where("kept").count()),
        (simhash.drop_near_duplicates, simhash.near_duplicates(docs).where("kept").count()),
    ):
        kept = drop(docs)
        try:
            # The second read has other tasks than the one that found the copies.
            spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
            found = kept.collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert kept.columns == docs.columns and len(found) == groups
        assert len({exact_dedup.normalise((r["text"] or "").encode()) for r in found}) == groups
        assert drop(docs.limit(0)).count() == 0


def test_pipeline_with_odd_rows_and_clashing_columns(spark, tmp_path):
    rng = random.Random(10)
    prose = [" ".join(rng.choice("the of and to in is that for was with as on be at by this had from they which".split()) + rng.choice(["", "se", "n"]) for _ in range(150)) for _ in range(40)]
    rows = [(i, x, "en", "s", 77, 1.5, "a") for i, x in enumerate(prose)]
    rows += [rows[0], (None, prose[1], None, None, None, None, None), (50, None, "en", "s", 1, 1.0, "b"), (51, "", None, "s", 1, 1.0, "b")]
    schema = "doc_id long, text string, lang string, source string, epoch int, n_tokens double, column_0 string"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    table = spark.read.parquet(f"{tmp_path}/some/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, table, "")
    assert mixed.columns == docs.columns and {r["epoch"] for r in mixed.where("doc_id < 40").collect()} == {77}
    found = corpus_pipeline.run(spark, f"{tmp_path}/some")
    ids = {r["doc_id"] for r in found.collect()}
    assert len(ids) > 20 and ids <= set(range(40))
    # The tokens themselves come out, beside what the table says about each document.
    row = found.where("doc_id is not null").first()
    bpe = byte_bpe.load(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert b"".join(bpe.bytes[i] for i in row["ids"]).decode() == prose[row["doc_id"]]
    assert row["n_tokens"] == len(row["ids"]) and (row["lang"], row["epoch"], row["n_tokens_"]) == ("en", 77, 1.5)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
