"""Words of whole UTF-8 texts, in lists of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

#: A longer text is split in lists of about this many bytes.
PIECE = 1 << 22


def kept_bytes(kept) -> bytes:
    """Translation table for :func:`word_lists`: A-Z become a-z, and every other
    ASCII byte for which ``kept`` is false a space.  Bytes of other characters stay."""
    return bytes(b if b >= 128 or kept(chr(b).lower()) else 32 for b in range(256)).lower()


def word_lists(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words between spaces of ``text`` after translation by ``table``, in order."""
    text = text.translate(table)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
