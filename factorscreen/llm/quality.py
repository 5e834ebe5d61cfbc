"""Rules that keep or reject whole documents.

Fixed rules look at length and repeated words.  The others measure how a
public vocabulary takes the text apart: garbled text, shouting or symbols need
more tokens for the same characters, fall back to bytes more often, or use few
tokens over and over.  What is usual differs between languages, so each
language's own quartiles set the bands.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from factorscreen.llm.batches import map_texts
from factorscreen.llm.checkpoints import stored, written

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: A text is rejected beyond so many interquartile ranges outside the quartiles of its language.
RANGES = 3.0
#: Least range assumed for each measure, and the sides on which it rejects.
BANDS = {
    "chars_per_token": (0.05, "both"),
    "byte_share": (0.005, "high"),
    "token_entropy": (0.02, "low"),
}
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, byte_share double, token_entropy double"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has twice or more."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-2] * len(seen) + ids[1:-1], return_inverse=True)[1]
    _, window, count = np.unique(pairs * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i : len(words) - 2 + i] |= again
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    return sum(n - 1 for line, n in Counter(text.split(b"\n")).items() if n > 1 and line.split())


@cache
def _model(path: str) -> tuple[SentencePieceProcessor, np.ndarray]:
    model = SentencePieceProcessor(model_file=path)
    # Line breaks and tabs have byte tokens too, but are no sign of odd characters.
    odd = [model.is_byte(i) and int(model.id_to_piece(i)[3:5], 16) not in b" \t\n\v\f\r" for i in range(model.vocab_size())]
    return model, np.array(odd)


def _measures(path: str):
    model, is_byte = _model(path)

    def score(texts: list[bytes]) -> dict[str, list]:
        rows = []
        for raw in texts:
            text, words = raw.decode("utf-8", "replace"), raw.split()
            ids = np.array(model.encode(text), np.int64)
            share = np.bincount(ids) / max(1, len(ids))
            share = share[share > 0]
            rows.append(
                (
                    len(words),
                    len(text) - sum(map(text.count, " \t\n\v\f\r")),
                    sum(map(text.count, SYMBOLS)),
                    repeated_lines(raw),
                    repeated_words(words),
                    len(text) / max(1, len(ids)),
                    float(is_byte[ids].mean()) if len(ids) else 0.0,
                    float(-(share * np.log2(share)).sum() / np.log2(len(ids) + 1)) if len(ids) else 0.0,
                )
            )
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        return dict(zip(names, map(list, zip(*rows))))

    return score


def measure(docs: DataFrame, keys: list[str], text_col: str, path: str | None = None) -> DataFrame:
    """``keys`` and the measures of every row's whole text (null counts as empty).

    ``path`` is a sentencepiece model that the workers can read; it defaults
    to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    ``token_entropy`` is that of the text's tokens as a share of the most that
    so many tokens could have.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return map_texts(docs, keys, text_col, SCHEMA, lambda: _measures(path))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def language(column: str) -> Column:
    """Language codes of two or three letters; all else is one group, so groups stay few."""
    code = F.lower(F.trim(column))
    return F.when(code.rlike("^[a-z]{2,3}$"), code).otherwise("other")


def usual(measured: DataFrame, lang_col: str) -> Column:
    """Condition that a row's measures lie within the bands of its language.

    Quartiles come from all rows that pass the fixed rules.  Only three
    quartile pairs per language reach the driver.
    """
    quartiles = (
        measured.where(~base_failed())
        .groupBy(language(lang_col).alias("lang"))
        .agg(*[F.percentile_approx(name, [0.25, 0.75], 1000).alias(name) for name in BANDS])
        .collect()
    )
    within = F.lit(True)
    for name, (least, side) in BANDS.items():
        low = high = F.lit(None).cast("double")
        limits = {}
        for row in quartiles:
            a, b = row[name]
            room = RANGES * max(least, b - a)
            limits[row["lang"]] = (a - room, b + room)
        if limits:
            table = F.create_map(*[F.lit(x) for lang, pair in limits.items() for x in (lang, F.array(*map(F.lit, pair)))])
            low, high = table[language(lang_col)][0], table[language(lang_col)][1]
        if side != "high":
            within &= F.coalesce(F.col(name) >= low, F.lit(True))
        if side != "low":
            within &= F.coalesce(F.col(name) <= high, F.lit(True))
    return within


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, all measures, ``base_failed`` and ``kept``.

    A text fails the fixed rules with fewer than MIN_WORDS words or with more
    than half of its words in repeated three-word windows; a null or empty
    text therefore always fails.  Others are kept if their measures are usual
    for their language; rows with an unknown or missing language share bands.
    """
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    measured = stored(measure(keyed, ["doc_id", "lang"], "text"))
    kept = ~base_failed() & usual(measured, "lang")
    return measured.select("*", base_failed().alias("base_failed"), kept.alias("kept")).drop("lang")


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, all columns as they are.

    The rows are written once with their measures, as the bands must be known
    before any row can be judged; no text is shuffled.
    """
    names = [f"column_{i}" for i in range(len(docs.columns))]
    text, lang = names[docs.columns.index(text_col)], names[docs.columns.index(lang_col)]
    measured = written(measure(docs.toDF(*names), names, text).where(~base_failed()))
    return measured.where(usual(measured, lang)).select(*names).toDF(*docs.columns)
