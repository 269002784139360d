"""Words, lines and shingles of many texts at once, as NumPy arrays.

Operators that need more than column expressions receive Arrow batches and look
at the UTF-8 bytes of a slice of texts together.  White space and A-Z are single
bytes in UTF-8, so words can be found and lower-cased without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text looked at together; a longer single text makes a slice of its own.
SLICE_BYTES = 2 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of SplitMix64)."""
    out = values.astype(np.uint64)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1), modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each span; equal bytes give equal hashes."""
    if not len(start):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(data) + 1)[start])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of values[offsets[i]:offsets[i + 1]] for each i; empty segments give 0."""
    sums = np.zeros(len(values) + 1, values.dtype if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


@dataclass
class Texts:
    """Some consecutive texts: row ``i`` of the slice has ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)

    def words(self) -> Spans:
        """Runs of anything but ASCII white space."""
        inside = ~SPACES[self.data]
        first = np.zeros(len(inside) + 1, bool)
        first[self.offsets] = True
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1] | first[1:-1]
        end[:-1] &= ~inside[1:] | first[1:-1]
        return self._spans(np.flatnonzero(start), np.flatnonzero(end) + 1)

    def lines(self) -> Spans:
        """Pieces between line feeds; every text, an empty one too, has at least one."""
        breaks = np.flatnonzero(self.data == 0x0A)
        start = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        end = np.sort(np.concatenate([breaks, self.offsets[1:]]), kind="stable")
        of = np.searchsorted(breaks, self.offsets) + np.arange(len(self.offsets))
        return Spans(self.data, start, end, of)

    def _spans(self, start: np.ndarray, end: np.ndarray) -> Spans:
        return Spans(self.data, start, end, np.searchsorted(start, self.offsets))


@dataclass
class Spans:
    """Spans of bytes; those of text ``i`` are ``start[of[i]:of[i + 1]]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    of: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.of)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def text_slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Slices of a string column with the row each begins at; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, Texts(data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def ngram_hashes(hashes: np.ndarray, of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words within one text, and where each text's begin.

    A text with fewer than n words, but at least one, has its whole sequence as the only one.
    """
    counts = np.diff(of)
    factors = mix(np.arange(1, n + 1, dtype=np.uint64))
    sums = np.zeros(len(hashes), np.uint64)
    for i in range(n):
        sums[: len(hashes) - i] += hashes[i:] * (factors[i] | np.uint64(1))
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = sums[np.repeat(of[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        own = hashes[of[i] : of[i + 1]]
        out[offsets[i]] = (own * (factors[: len(own)] | np.uint64(1))).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), offsets


def distinct_by_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and where each text's begin."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[offsets]
