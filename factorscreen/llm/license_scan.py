"""Licence notices in texts: MinHash bands find candidates, shared shingles decide.

Texts and licence templates are both cut into overlapping windows of the same
size, one starting at every shingle.  Windows whose signatures agree in a band
name a template and where it would begin; there the share of the template's
shingles that the text really holds is counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorscreen.llm.batches import ROW, map_texts
from factorscreen.llm.shingles import LETTERS, shingle_hashes, word_hashes

#: Ways in which texts name their licence, besides the notices written out in full.
PHRASES = (
    "under {}",
    "licensed under {}",
    "released under {}",
    "distributed under {}",
    "terms of {}",
    "This work is licensed under {}",
)


def read_notices(text: str) -> dict[str, list[str]]:
    """Notices of each licence from ``text``.

    A paragraph describes a licence: its SPDX identifier in brackets and its
    names, separated by semicolons, then one notice a line.
    """
    found = {}
    for paragraph in text.strip().split("\n\n"):
        head, *notices = paragraph.splitlines()
        license, names = head[1:].split("]")
        named = [phrase.format(name.strip()) for name in names.split(";") if name.strip() for phrase in PHRASES]
        found[license] = [*notices, f"SPDX-License-Identifier: {license}", *named]
    return found


TEMPLATES = read_notices(Path(__file__).with_name("license_notices.txt").read_text("utf-8"))
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two windows with 80 % of their shingles in common (two thirds of those in
#: either) agree in one of eight bands of two hashes with probability
#: 1 - (1 - 0.44) ** 8 = 0.99.  A notice has many windows, of half its length or
#: less and of at most MAX_WINDOW shingles; one that agrees is enough.
BANDS, ROWS = 8, 2
MAX_WINDOW = 16
LOW_BITS = np.uint64((1 << 18) - 1)
ODD = np.uint64(0xD6E8FEB86659FD93)
#: Words by which a match may be shifted inside of a text.
SLACK = 4


def signatures(shingles: np.ndarray, windows: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(band, window, keys)``: the band's key of the window of so many shingles
    that starts at each place; ``windows`` are ascending powers of two.

    Single shingles agree in all bands or in none, so only the first has them."""
    for band in range(BANDS):
        windows = [w for w in windows if w > 1 or not band]
        if not windows:
            break
        keys = {w: np.zeros(max(0, len(shingles) - w + 1), np.uint64) for w in windows}
        for row in range(ROWS):
            salt = np.uint64(0x9E3779B97F4A7C15 * (1 + band * ROWS + row) % (1 << 64))
            low, size = (shingles ^ salt) * ODD, 1
            low ^= low >> np.uint64(31)
            for window in windows:
                while size < window:
                    low = np.minimum(low[:-size], low[size:])
                    size *= 2
                keys[window] = keys[window] * np.uint64(31) + low
        for window in windows:
            yield band, window, keys[window]


class Templates:
    """Index of the notices of each licence by the band keys of their windows."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.names: list[str] = []
        self.shingles: list[np.ndarray] = []
        #: Hashes of a notice's numbers, which tell versions of a licence apart.
        self.numbers: list[np.ndarray] = []
        #: By words in a shingle: window sizes.
        self.windows: dict[int, list[int]] = {}
        held: dict[tuple[int, int, int], dict[int, list[tuple[int, int]]]] = {}
        for name, notice in ((name, notice.encode()) for name, notices in templates.items() for notice in notices):
            words = word_hashes(notice, LETTERS)
            if not len(words):
                continue
            size = min(len(words), SHINGLE_WORDS)
            own = shingle_hashes(words, size)
            window = min(MAX_WINDOW, 1 << max(0, (len(own) // 2).bit_length() - 1))
            self.windows[size] = sorted({window, *self.windows.get(size, [])})
            for band, _, keys in signatures(own, [window]):
                for at, key in enumerate(keys.tolist()):
                    held.setdefault((size, window, band), {}).setdefault(key, []).append((len(self.names), at))
            self.names.append(name)
            self.shingles.append(own)
            self.numbers.append(word_hashes(b" ".join(re.findall(rb"[a-z]*[0-9][a-z0-9]*", notice.lower())), LETTERS))
        #: By shingle, window and band: the windows of notices that have each key,
        #: and which low bits these keys have.
        self.index: dict[tuple[int, int, int], tuple[np.ndarray, dict[int, list[tuple[int, int]]]]] = {}
        for place, keys in held.items():
            bits = np.zeros(int(LOW_BITS) + 1, bool)
            bits[np.array(list(keys), np.uint64) & LOW_BITS] = True
            self.index[place] = bits, keys

    def _candidates(self, shingles: np.ndarray, size: int) -> set[tuple[int, int]]:
        """``(notice, place)``: where a notice would begin by a window that agrees in a band."""
        starts: set[tuple[int, int]] = set()
        for band, window, found in signatures(shingles, self.windows[size]):
            bits, held = self.index[size, window, band]
            places = np.flatnonzero(bits[found & LOW_BITS])
            for place, key in zip(places.tolist(), found[places].tolist()):
                starts.update((i, place - offset) for i, offset in held.get(key, ()))
        return starts

    def search(self, texts: list[bytes]) -> list[tuple[int, str, int, int, float]]:
        """``(text, licence, first word, word behind, containment)`` of each notice found.

        All texts are searched as one row of shingles; matches are then
        verified within their own text.  Of notices found at the same words
        the one that matches most of them counts.
        """
        words = [word_hashes(text, LETTERS) for text in texts]
        matches: dict[int, list[tuple[int, float, int, int, int]]] = {}
        for size in self.windows:
            parts = [shingle_hashes(x, size) for x in words]
            bounds = np.cumsum([0, *map(len, parts)])
            shingles = np.concatenate(parts)
            for i, start in self._candidates(shingles, size):
                own = self.shingles[i]
                # The middle of a notice lies in the text that holds it.
                text = int(np.searchsorted(bounds, min(max(start + len(own) // 2, 0), len(shingles) - 1), side="right")) - 1
                low, high = bounds[text : text + 2].tolist()
                near = max(low, start - SLACK)
                around = shingles[near : min(high, start + len(own) + SLACK)]
                shared = np.isin(own, around)
                if shared.mean() < SIMILARITY:
                    continue
                hit = int(np.isin(around, own).argmax())
                start = near - low + hit - int((own == around[hit]).argmax())
                first, behind = max(0, start), min(len(words[text]), start + len(own) + size - 1)
                if np.isin(self.numbers[i], words[text][first : behind + SLACK]).all():
                    match = (-int(shared.sum()) - size, -float(shared.mean()), i, first, behind)
                    matches.setdefault(text, []).append(match)
        found = []
        for text, candidates in matches.items():
            taken = np.zeros(len(words[text]), bool)
            for _, share, i, first, behind in sorted(candidates):
                if taken[first:behind].mean() < 0.5:
                    taken[first:behind] = True
                    found.append((text, self.names[i], first, behind, -share))
        return sorted(found, key=lambda x: (x[0], x[2]))


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> DataFrame:
    """``doc_id, license, start_word, end_word, containment`` for each notice in each text.

    Words are runs of letters and digits, compared without case.  A notice
    counts if the text holds at least 80 % of its five-word shingles around one
    place, and all of its numbers; a notice of fewer words must stand there whole.
    ``templates`` gives the notices of each licence.  Null and empty texts have
    none, and an empty table gives an empty one; a repeated row gives its
    notices again.
    """
    templates = dict(templates)

    def make():
        index = Templates(templates)

        def score(texts: list[bytes]) -> dict[str, list]:
            rows = index.search(texts)
            row, name, first, behind, share = map(list, zip(*rows)) if rows else ([], [], [], [], [])
            return {
                ROW: row,
                "license": pa.array(name, pa.string()),
                "start_word": pa.array(first, pa.int64()),
                "end_word": pa.array(behind, pa.int64()),
                "containment": pa.array(share, pa.float64()),
            }

        return score

    schema = "license string, start_word long, end_word long, containment double"
    return map_texts(docs.withColumnRenamed(id_col, "doc_id"), ["doc_id"], text_col, schema, make)
