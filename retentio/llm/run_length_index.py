"""A run-length Burrows-Wheeler index over short texts that knows where each long string occurs first."""

from __future__ import annotations

import numpy as np


class RunLengthIndex:
    """Index of byte strings that streams them back and tells where each ``length``-byte string starts first.

    ``places`` gives each text's place in the corpus; a string that starts ``i`` bytes into a text
    lies at its place plus ``i``. Of the transform only its runs are kept, each with the row that its
    first letter maps to. Rows whose suffixes share ``length`` bytes form a class; per class the
    earliest place is kept. ``length`` is seven or more.
    """

    def __init__(self, texts: list[bytes], places: np.ndarray, length: int):
        self.length, self.places = length, places
        self.sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(self.sizes + 1) - 1
        letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
        letters[ends] = 0
        left = np.repeat(ends, self.sizes + 1) - np.arange(len(letters))
        rows, same = _sort_suffixes(letters, left, length)
        suffixes = np.empty(len(rows), np.int64)
        suffixes[rows] = np.arange(len(rows))
        self.starts = rows[ends]

        # The letter before each suffix, in rows; equal neighbours make runs.
        before = np.where(left[suffixes - 1] > 0, letters[suffixes - 1], 0)
        self.runs = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        kinds, counts = before[self.runs], np.diff(np.append(self.runs, len(rows)))
        order = np.argsort(kinds, kind="stable")
        smaller = np.searchsorted(np.sort(letters), kinds[order])
        earlier = np.cumsum(counts[order]) - counts[order]
        first = np.searchsorted(kinds[order], kinds[order])
        self.maps = np.empty(len(kinds), np.int64)
        self.maps[order] = smaller + earlier - earlier[first]

        long = left[suffixes] >= length
        fresh = np.ones(len(rows), bool)
        fresh[1:] = ~(long[1:] & long[:-1] & same(suffixes[1:], suffixes[:-1]))
        self.classes = np.flatnonzero(fresh)
        place = np.repeat(places + self.sizes, self.sizes + 1) - left
        self.earliest = np.minimum.reduceat(place[suffixes], self.classes)

    def stream(self) -> list[np.ndarray]:
        """For each text, the starts of ``length``-byte strings that also lie earlier in the corpus."""
        order = np.argsort(-self.sizes, kind="stable")
        sizes, rows, places = self.sizes[order], self.starts[order], self.places[order]
        found_text, found_start = [], []
        for step in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
            active = int(np.searchsorted(-sizes, -step, side="right"))
            rows = rows[:active]
            run = np.searchsorted(self.runs, rows, side="right") - 1
            rows = self.maps[run] + rows - self.runs[run]
            if step >= self.length:
                known = self.earliest[np.searchsorted(self.classes, rows, side="right") - 1]
                repeated = np.flatnonzero(known < places[:active] + sizes[:active] - step)
                found_text.append(order[repeated])
                found_start.append(sizes[repeated] - step)
        text = np.concatenate(found_text or [np.zeros(0, np.int64)])
        start = np.concatenate(found_start or [np.zeros(0, np.int64)])
        by_text = np.lexsort((start, text))
        return np.split(start[by_text], np.searchsorted(text[by_text], np.arange(1, len(self.sizes))))


def _sort_suffixes(letters: np.ndarray, left: np.ndarray, length: int):
    """Row of each suffix in sorted order, and a test whether suffixes share ``length`` letters.

    Suffixes are sorted by seven letters first. Each further pass doubles that by sorting what is
    still tied by the rows of the rest. ``left`` counts the letters up to a text's end; texts that
    end alike are told apart by their order.
    """
    size = len(letters)
    ahead = lambda values, by: np.concatenate([values[by:], np.zeros(min(by, size), values.dtype)])[:size]
    pair = letters << 9 | np.where(left >= 1, ahead(letters, 1), 0)
    four = pair << 18 | np.where(left >= 2, ahead(pair, 2), 0)
    key = four << 27 | np.where(left >= 4, ahead(four, 4) >> 9, 0)
    tied = np.argsort(key)
    rows = np.zeros(size, np.int64)
    depth, key, base = 7, key[tied], np.zeros(size, np.int64)
    shared, at = None, 0
    while True:
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        place = base + np.arange(len(tied)) - np.maximum.accumulate(np.where(np.concatenate([[True], base[1:] != base[:-1]]), np.arange(len(tied)), 0))
        rows[tied] = np.maximum.accumulate(np.where(fresh, place, 0))
        if depth <= length:
            shared, at = rows.copy(), length - depth
        alone = fresh & np.append(fresh[1:], True)
        tied = tied[~alone]
        if not len(tied):
            break
        rest = np.where(left[tied] >= depth, rows[np.minimum(tied + depth, size - 1)], tied)
        key = rows[tied] << 32 | rest
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        base = rows[tied]
        depth *= 2

    # Sharing ``length`` letters is sharing as many as the last pass up to there, from both ends.
    within = lambda i: np.minimum(i + at, size - 1)
    return rows, lambda a, b: (shared[a] == shared[b]) & (shared[within(a)] == shared[within(b)])
