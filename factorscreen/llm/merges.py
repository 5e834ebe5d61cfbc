"""What byte-pair merges do at the border of two tokens.

An encoding is the one that repeated merging gives exactly when no merge
crosses the border between any two neighbouring tokens.  So the encoding of a
text's first n symbols is fixed by its last token: of the tokens that end
there, the one that can follow the encoding in front of it.
"""

from __future__ import annotations

from collections.abc import Callable
from math import inf

#: Remembered pairs and words are forgotten together beyond this many.
MAX_KEPT = 1_000_000


class Borders:
    """Answers whether one token can stand right after another.

    ``rank(left, right)`` is the order of the merge of two parts (smaller
    merges earlier, ties from the left) or None where there is none.  Tokens
    and parts are ``bytes`` or ``str``.
    """

    def __init__(self, rank: Callable):
        self.rank = rank
        self._edges: dict = {}
        self._fits: dict = {}

    def edges(self, token) -> tuple[list, list]:
        """Parts that stand at the left and right edge of ``token`` while it is
        merged, each as ``(part, since, until)`` in merge order."""
        found = self._edges.get(token)
        if found is None:
            parts, now = [token[i : i + 1] for i in range(len(token))], -1
            since = [now, now]
            left, right = [], []
            while len(parts) > 1:
                ranked = [(r, i) for i in range(len(parts) - 1) if (r := self.rank(parts[i], parts[i + 1])) is not None]
                if not ranked:
                    break
                rank, i = min(ranked)
                now = max(now, rank)
                if i == 0:
                    left.append((parts[0], since[0], now))
                    since[0] = now
                if i == len(parts) - 2:
                    right.append((parts[-1], since[1], now))
                    since[1] = now
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            left.append((parts[0], since[0], inf))
            right.append((parts[-1], since[1], inf))
            found = self._edges[token] = left, right
        return found

    def fits(self, before, after) -> bool:
        """Whether merging keeps the border between ``before`` and ``after``."""
        key = before, after
        found = self._fits.get(key)
        if found is None:
            if len(self._fits) >= MAX_KEPT:
                self._fits.clear()
            found = self._fits[key] = not any(
                (rank := self.rank(x, y)) is not None
                and max(rank, x_since, y_since) < x_until
                and max(rank, x_since, y_since) <= y_until
                for x, x_since, x_until in self.edges(before)[1]
                for y, y_since, y_until in self.edges(after)[0]
            )
        return found
