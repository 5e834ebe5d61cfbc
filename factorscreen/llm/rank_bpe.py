"""Byte-level BPE by a file of token ranks, with the tiktoken library.

The library splits a text by a pattern and merges bytes within each match.  Long
texts are handed to it in parts, cut where a match ends in any case, so that
memory stays small and its pattern search can't run out of stack.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import tiktoken
from pyspark.sql import DataFrame

from factorscreen.llm.batches import map_texts

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as PATTERN understands it; Python's own includes four control characters more.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Longer texts are cut after about this many characters.
PART = 1 << 18

#: Every match ends before white space that follows something else.
WORD_END = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
#: White space is one match, less its last character if something else follows.
LONG_SPACE = re.compile(f"([{SPACE}]{{{PART},}}(?=[{SPACE}][^{SPACE}])|[{SPACE}]{{{PART},}}\\Z)")


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` whose tokens together are those of the whole, and whether the part is a single match."""
    if len(text) <= PART:
        yield text, False
        return
    for number, stretch in enumerate(LONG_SPACE.split(text)):
        if number % 2:
            yield stretch, True
            continue
        start = 0
        while start < len(stretch):
            cut = WORD_END.search(stretch, start + PART)
            end = cut.start() if cut else len(stretch)
            yield stretch[start:end], False
            start = end


class RankBpe:
    """Encoder and decoder for a file with one base64 token and its rank a line."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.single = tiktoken.Encoding("single", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.decimal = {rank: str(rank) for rank in ranks.values()}

    def encode(self, text: str) -> Iterator[list[int]]:
        """Token ids of ``text``, one list for each of its parts."""
        for part, one_match in parts(text):
            yield (self.single if one_match else self.words).encode_ordinary(part)

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, SHA-256 of the comma-joined ids, and SHA-256 of the bytes that they decode to."""
        count, joined, decoded = 0, hashlib.sha256(), hashlib.sha256()
        for ids in self.encode(text):
            if ids:
                joined.update(("," * (count > 0) + ",".join(map(self.decimal.__getitem__, ids))).encode())
                decoded.update(self.words.decode_bytes(ids))
                count += len(ids)
        return count, joined.hexdigest(), decoded.hexdigest()


@cache
def load(path: str) -> RankBpe:
    return RankBpe(path)


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``.

    ``path`` is a rank file that the workers can read; it defaults to
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    Texts are encoded whole, without special tokens.  A null text counts as
    empty: no tokens.  Repeated rows and rows without an id are encoded like
    any other, and an empty table gives an empty one.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def make():
        bpe = load(path)

        def score(texts: list[bytes]) -> dict[str, list]:
            rows = [bpe.round_trip(text.decode("utf-8", "replace")) for text in texts]
            return dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), map(list, zip(*rows))))

        return score

    named = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return map_texts(named, ["doc_id"], "text", "n_tokens long, ids_sha256 string, decoded_sha256 string", make)
