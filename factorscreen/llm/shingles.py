"""Hashes of words and of word shingles, computed over whole texts at once."""

from __future__ import annotations

from functools import cache

import numpy as np
from xxhash import xxh64_intdigest

BASE, MIX = 0x9E3779B97F4A7C15 | 1, np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at once; a longer word is hashed alone.
PIECE = 1 << 18
#: White space as spaces, A-Z as lower case.
PLAIN = bytes(32 if 9 <= b <= 13 else b for b in range(256)).lower()
#: Other ASCII signs and control characters as spaces too.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    both = []
    for factor in (BASE, inverse):
        row = np.full(PIECE + 1, factor, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes, table: bytes = PLAIN) -> np.ndarray:
    """64-bit hash of each word of ``text`` after translation by ``table``; words stand between spaces."""
    text = text.translate(table)
    power, inverse = _powers()
    found, start = [], 0
    while start < len(text):
        end = start + PIECE
        if end < len(text):
            cut = text.rfind(b" ", start, end)
            if cut < 0:  # a very long word
                cut = text.find(b" ", end)
                end = len(text) if cut < 0 else cut
                found.append(np.array([xxh64_intdigest(text[start:end])], np.uint64))
                start = end
                continue
            end = cut + 1
        piece = np.frombuffer(text, np.uint8, min(end, len(text)) - start, start)
        edge = np.diff((piece != 32).view(np.int8), prepend=np.int8(0), append=np.int8(0))
        first, behind = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * power[: len(piece)])])
        found.append(mixed((sums[behind] - sums[first]) * inverse[first]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i : len(words) - size + 1 + i]
    return mixed(total)
