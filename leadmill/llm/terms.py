"""Terms of whole texts: runs of letters, with or without digits, read from the UTF-8 bytes.

Every character outside ASCII belongs to a term, and only A to Z are lower-cased, so a text
is folded with one pass over its bytes and no Unicode tables.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa

# A longer text is split in pieces of about this many bytes, so its terms are never all in memory.
PIECE_BYTES = 1 << 20


def _folding(kept: str) -> bytes:
    """A byte table that lower-cases A to Z and blanks all ASCII characters but ``kept``."""
    table = bytearray(range(256))
    for b in range(128):
        table[b] = ord(chr(b).lower()) if chr(b) in kept else ord(" ")
    return bytes(table)


LETTERS = _folding(string.ascii_letters)
LETTERS_AND_DIGITS = _folding(string.ascii_letters + string.digits)


def pieces(text: bytes, folding: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in one list for each piece of it."""
    folded = text.translate(folding)
    start = 0
    while start < len(folded):
        stop = folded.find(b" ", start + PIECE_BYTES)
        stop = len(folded) if stop < 0 else stop
        yield folded[start:stop].split()
        start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()
