"""Byte-level BPE encoding and decoding of whole texts.

The distinct words of a batch are walked as a trie: in sorted order each word
continues from the prefix it shares with the word before, whose last tokens
are known.  So the encoding of a shared prefix is found once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorscreen.llm.batches import map_texts
from factorscreen.llm.merges import MAX_KEPT, Borders



#: Characters beyond the basic plane, rare in most texts.
HIGH = re.compile("[\U00010000-\U0010ffff]")


def character_class(kind: str, end: int) -> str:
    """Inside of a regular expression's set: the characters below ``end`` whose Unicode category begins with ``kind``."""
    member = [unicodedata.category(chr(i))[0] == kind for i in range(end)] + [False]
    edges = [i for i, (a, b) in enumerate(zip([False, *member], member)) if a != b]
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]))


def split_words(text: str) -> list[str]:
    return word_pattern(*() if HIGH.search(text) else (0x10000,)).findall(text)


@cache
def word_pattern(end: int = sys.maxunicode + 1) -> re.Pattern:
    """How a byte-level tokenizer splits text into words: short endings, then
    letters, numbers or other signs with the space before them, then spaces.

    For characters below ``end``; smaller sets are searched faster."""
    letter, number = character_class("L", end), character_class("N", end)
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable bytes
    stand for themselves, the others follow from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in tokenizer JSON."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items() if token[0] in letters}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token in self.special:
            self.ids.pop(token.encode(), None)
        self.bytes = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.borders = Borders(lambda a, b: ranks.get((a, b)))
        self.begun = {token[:i] for token in self.ids for i in range(1, len(token) + 1)}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        #: Token ids of each word met, as comma-joined text.
        self.known: dict[str, str] = {}
        #: Words that decode to something else than themselves.
        self.changed: dict[str, bytes] = {}

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word, in sorted order, with its token ids."""
        ids, begun, fits = self.ids, self.begun, self.borders.fits
        before = b""
        # For each prefix of the word at hand: its last token, and where the
        # longest beginning of a token that ends there starts.
        last, reach = [b""], [0]
        for word in sorted(words):
            shared = min(len(before), len(word))
            if before[:shared] != word[:shared]:
                shared = next(i for i, (a, b) in enumerate(zip(before, word)) if a != b)
            del last[shared + 1 :], reach[shared + 1 :]
            start = reach[-1]
            for end in range(shared + 1, len(word) + 1):
                while (token := word[start:end]) not in begun:
                    start += 1
                reach.append(start)
                at = start
                while token not in ids or at and not fits(last[at], token):
                    at += 1
                    token = word[at:end]
                last.append(token)
            end, tokens = len(word), []
            while end:
                token = last[end]
                tokens.append(ids[token])
                end -= len(token)
            tokens.reverse()
            yield word, tokens
            before = word

    def learn(self, words: set[str]) -> None:
        """Encode the words that aren't known yet, and decode them again."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > MAX_KEPT:
            self.known.clear()
            new = words
        for raw, ids in self.encode_words(word.encode() for word in new):
            word = raw.decode()
            self.known[word] = ",".join(map(str, ids))
            decoded = b"".join([self.bytes[i] for i in ids])
            if decoded != raw:
                self.changed[word] = decoded

    def _split(self, texts: list[str]) -> tuple[list[list[list[str]]], dict[str, str]]:
        """The words of each part of each text, and the ids of all of them."""
        parts = [[x for x in self.split.split(text) if x] if self.split else [text] for text in texts]
        words = [[[x] if x in self.special else split_words(x) for x in part] for part in parts]
        self.learn({w for text in words for part in text for w in part}.difference(self.special))
        return words, self.known | {t: str(i) for t, i in self.special.items()} if any(len(x) > 1 or x[:1] and x[0] in self.special for x in parts) else self.known

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        words, known = self._split(texts)
        return [sum(",".join(map(known.__getitem__, part)).count(",") + 1 for part in text if part) for text in words]

    def encodings(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """For each text its comma-joined token ids, and the text that they decode to."""
        words, known = self._split(texts)
        for text, split in zip(texts, words):
            ids = ",".join([",".join(map(known.__getitem__, part)) for part in split])
            decoded = text.encode()
            if self.changed:
                decoded = b"".join(self.changed.get(w) or w.encode() for part in split for w in part)
                decoded = decoded.decode("utf-8", "replace").encode()
            yield ids, decoded

    def round_trips(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text its token count, the SHA-256 of its comma-joined ids
        and the SHA-256 of the text that they decode to."""
        return [digests(ids, decoded) for ids, decoded in self.encodings(texts)]


def digests(ids: str, decoded: bytes) -> tuple[int, str, str]:
    count = ids.count(",") + 1 if ids else 0
    return count, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()


@cache
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def count_tokens(docs: DataFrame, keys: list[str], text_col: str = "text", path: str | None = None) -> DataFrame:
    """The columns ``keys`` of every row of ``docs``, and ``n_tokens``, as :func:`encode_documents` counts them."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def make():
        bpe = load(path)
        return lambda texts: {"n_tokens": bpe.counts([text.decode("utf-8", "replace") for text in texts])}

    return map_texts(docs, keys, text_col, "n_tokens long", make)


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None
) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``.

    ``path`` is a tokenizer JSON that the workers can read; it defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.  Texts are
    encoded whole, without begin or end tokens; special tokens written out in
    a text count as such.  A null text counts as empty: no tokens.  Repeated
    rows and rows without an id are encoded like any other.
    """
    return _encoded(docs.withColumnRenamed(id_col, "doc_id"), ["doc_id"], text_col, path)


def token_ids(docs: DataFrame, keys: list[str], text_col: str = "text", path: str | None = None) -> DataFrame:
    """The columns ``keys`` of every row of ``docs``, those of :func:`encode_documents`,
    and ``ids``: all token ids of the text in order."""
    return _encoded(docs, keys, text_col, path, with_ids=True)


def _encoded(docs: DataFrame, keys: list[str], text_col: str, path: str | None, with_ids: bool = False) -> DataFrame:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def make():
        bpe = load(path)

        def score(texts: list[bytes]) -> dict[str, list | pa.Array]:
            rows, ids = [], []
            for joined, decoded in bpe.encodings([text.decode("utf-8", "replace") for text in texts]):
                rows.append(digests(joined, decoded))
                if with_ids:
                    ids.append(np.fromstring(joined, np.int32, sep=",") if joined else np.zeros(0, np.int32))
            columns = dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), map(list, zip(*rows))))
            if with_ids:
                ends = np.cumsum([0, *columns["n_tokens"]], dtype=np.int32)
                columns["ids"] = pa.ListArray.from_arrays(ends, np.concatenate(ids))
            return columns

        return score

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_texts(docs, keys, text_col, schema, make)
