"""Token counts by a finite-state transducer compiled from a piece vocabulary.

A state remembers, for each place where a later token can still begin, which
token stands in front of it and how many tokens lead there.  Reading a
character moves to the next state and emits how far the count changes.
States are compiled when a text first needs them.

A stretch of text maps the state in front of it to a count and a state
behind it.  As words can't share a token, everything behind a stretch's first
word is the same for all states in front, so the map is kept as its open first
word, a count, and its open last word.  Such maps compose associatively: long
texts are cut anywhere and the maps combined pairwise.
"""

from __future__ import annotations

import os
import re
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from factorscreen.llm.batches import map_texts
from factorscreen.llm.merges import MAX_KEPT, Borders

SPACE = "▁"
#: Characters of text mapped at once.
STRETCH = 1 << 16


class Stretch(NamedTuple):
    """State map of a stretch of text; ``last`` is None if it is one open word."""

    first: str
    count: int
    last: str | None


class Transducer:
    def __init__(self, pieces: dict[str, int]):
        """``pieces``: the merged order of each piece, smaller first."""
        self.pieces = pieces
        self.starts = {piece[:i] for piece in pieces for i in range(1, len(piece))}
        self.borders = Borders(lambda a, b: pieces.get(a + b))
        #: Each state: ``(characters since, token in front, tokens up to there less those up to now)``.
        self.states: list[tuple] = [(("", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[tuple[int, str], tuple[int, int]] = {}
        self.fronts: dict[tuple[str, str], str | None] = {}
        inner = any("\n" in piece for piece in pieces)
        #: Words: no piece holds a space behind another character.
        self.words = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+" if inner else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.known: dict[str, int] = {}

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        begun, pieces, fits = self.states[state], self.pieces, self.borders.fits
        for since, before, count in begun:
            token = since + char
            if (token in pieces or not since) and (before is None or fits(before, token)):
                # A character without a piece becomes one token for each of its bytes.
                count += 1 if token in pieces else len(char.encode())
                break
        key = [
            (text, before and self._front(before, text), at - count)
            for since, before, at in begun
            if (text := since + char) in self.starts
        ]
        key.append(("", self._front(token, ""), 0))
        key = tuple(key)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
        return number, count

    def _front(self, before: str, since: str) -> str | None:
        """``before``, or None if no merge can cross from it into a token that begins with ``since``."""
        key = before, since
        if key not in self.fronts:
            self.fronts[key] = before if any(
                part + since in self.starts
                or part + since in self.pieces
                or any(part + since[:i] in self.pieces for i in range(1, len(since)))
                for part, _, _ in self.borders.edges(before)[1]
            ) else None
        return self.fronts[key]

    def count_word(self, word: str) -> int:
        total = state = 0
        moves = self.moves
        for char in word:
            move = moves.get((state, char))
            if move is None:
                if len(moves) >= 4 * MAX_KEPT:
                    moves.clear()
                    self.fronts.clear()
                    del self.states[1:]
                    self.numbers = {self.states[0]: 0}
                    return self.count_word(word)
                move = moves[state, char] = self._compile(state, char)
            state, count = move
            total += count
        return total

    def count(self, words: list[str]) -> int:
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            new = set(words).difference(known)
            if len(known) + len(new) > MAX_KEPT:
                known.clear()
                new = set(words)
            for word in new:
                known[word] = self.count_word(word)
            return sum(map(known.__getitem__, words))

    def stretch(self, text: str) -> Stretch:
        words = self.words.findall(text)
        if len(words) == 1:
            return Stretch(text, 0, None)
        return Stretch(words[0], self.count(words[1:-1]), words[-1])

    def compose(self, a: Stretch, b: Stretch) -> Stretch:
        """The map of ``a``'s text followed by ``b``'s."""
        seam = self.words.findall((a.first if a.last is None else a.last) + b.first)
        if a.last is None:
            first, inner = seam[0], seam[1:]
        else:
            first, inner = a.first, seam
        if b.last is None:
            last, inner = (inner[-1], inner[:-1]) if inner else (None, [])
        else:
            last = b.last
        return Stretch(first, a.count + self.count(inner) + b.count, last)

    def tokens(self, text: str) -> int:
        """Number of tokens of a whole text."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        maps = [self.stretch(text[i : i + STRETCH]) for i in range(0, len(text), STRETCH)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.count(self.words.findall(maps[0].first)) + maps[0].count + self.count([maps[0].last] if maps[0].last else [])


@cache
def load(path: str) -> Transducer:
    """Transducer for a sentencepiece BPE model with byte fallback."""
    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
    return Transducer({model.id_to_piece(i): scores[model.get_score(i)] for i in plain})


def count_tokens(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path: str | None = None,
    max_tokens: int = 4096,
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``path`` is a sentencepiece BPE model that the workers can read; it
    defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR
    names.  Counts are those of the whole text without begin or end tokens;
    ``over_limit`` marks texts of more than ``max_tokens``.  A null text counts
    as empty: no bytes, no tokens.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def make():
        counter = load(path)

        def score(texts: list[bytes]) -> dict[str, list]:
            counts = [counter.tokens(text.decode("utf-8", "replace")) for text in texts]
            return {"n_bytes": [len(x) for x in texts], "n_tokens": counts, "over_limit": [n > max_tokens for n in counts]}

        return score

    schema = "n_bytes long, n_tokens long, over_limit boolean"
    return map_texts(docs.withColumnRenamed(id_col, "doc_id"), ["doc_id"], text_col, schema, make)
