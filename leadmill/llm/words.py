"""Words and word hashes of whole Arrow columns, computed with numpy over the UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes (one longer text is a slice of
# its own), so temporary arrays stay small whatever the size of an Arrow batch.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)
_RUN_BASE = 0xD6E8FEB86659FD93
_RUN_INVERSE = pow(_RUN_BASE, -1, 1 << 64)
# One random 64-bit value per byte; white space adds nothing to a word's hash.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[_SPACE] = 0
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, from a table that grows as needed."""
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES * 2), base & ((1 << 64) - 1), dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= SLICE_BYTES * 2:
            _POWERS[base] = table
    return table[:n]


def forget_powers() -> None:
    """Free the tables of powers; they are made again when needed."""
    _POWERS.clear()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any bits of the result can be used."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)


@dataclass
class Words:
    """The words of consecutive texts: word ``i`` is ``data[start[i]:end[i]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray  # byte offset of each text, and the end of the last
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of the first word of each text, and the number of words

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for equal words wherever they stand."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        sums = np.add.reduceat(_BYTE_VALUES[self.data] * powers(_BASE, len(self.data)), self.start)
        return mix(sums * powers(_INVERSE, len(self.data))[self.start])


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """Split a string column into runs of texts with their words located."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=n + 1 + texts.offset)[texts.offset:]
    everything = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    lengths = np.diff(offsets)
    if texts.null_count:  # the bytes behind a null are undefined
        texts = texts.fill_null("")
        yield from slices(texts)
        return
    ends = np.cumsum(lengths)
    row = 0
    while row < n:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        data = everything[offsets[row]:offsets[stop]]
        own = offsets[row:stop + 1] - offsets[row]
        inside = ~_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = own[:-1][own[:-1] < len(data)]
        begins[firsts] = inside[firsts]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        lasts = own[1:][own[1:] > 0] - 1
        closes[lasts] = inside[lasts]
        start = np.flatnonzero(begins)
        yield Words(row, data, own, start, np.flatnonzero(closes) + 1, np.searchsorted(start, own))
        row = stop


def spans(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash of the values from ``low`` up to ``high`` for each pair of places."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(_RUN_BASE, len(hashes)), out=sums[1:])
    return mix((sums[high] - sums[low]) * powers(_RUN_INVERSE, len(hashes) + 1)[low])


def runs_of(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive values; entry ``i`` covers ``i`` to ``i + k - 1``."""
    low = np.arange(max(0, len(hashes) - k + 1))
    return spans(hashes, low, low + k)
