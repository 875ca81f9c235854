"""Whole columns of text as byte arrays: slices, words and rolling hashes without a Python loop per character.

Texts are UTF-8 bytes laid end to end, with one offset more than there are texts.
A null text is empty. Hashes are 64-bit polynomials over the bytes; any byte range's
hash follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that make words once A-Z are lower-case: digits, a-z and everything outside ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        grown = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(grown)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class Texts:
    """Some texts of a column: their bytes, the offsets between them and the first one's row."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, row: int = 0):
        self.data, self.offsets, self.row = data, offsets, row

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """Sums from which :meth:`range_hashes` gives the hash of any byte range."""
        data = self.data if data is None else data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
        return sums

    def range_hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and the number of words before each text (one more at the end)."""
        inside = _IN_WORD[_LOWER[self.data]]
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        # A word starts where the byte before is outside or belongs to another text.
        cut = np.zeros(len(inside) + 1, bool)
        cut[edges] = True
        starts = np.flatnonzero(after & (~before | cut))
        ends = np.flatnonzero(before & (~after | cut))
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.range_hashes(self.prefix_hashes(_LOWER[self.data]), starts, ends)


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Runs of whole texts of at most ``most`` bytes together, or one longer text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)
        first = last


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """0 repeated counts[0] times, 1 repeated counts[1] times, and so on."""
    return np.repeat(np.arange(len(counts)), counts)
