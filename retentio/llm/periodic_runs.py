"""Stretches of a text that repeat a few words over and over, found by enumerating maximal pairs.

A pair of equal word sequences is maximal if the words to their left differ and those to their
right differ too. Where the two lie so close that they overlap by far, the stretch from the
first one's start to the second one's end is periodic, and no neighbouring word continues it.
The tree of common prefixes (LCP intervals of the suffix array) is walked from its leaves up.
Every node lists where its sequence starts, each place with the class of its left word; pairs
come up when two children join.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm import textarrays as ta

#: A run has this many words at least, and so many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _words(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words before each text (one more at the end)."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~_SPACE[texts.data]
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def _numbered(texts: ta.Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal words get equal numbers."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    letters = texts.data[~_SPACE[texts.data]].tobytes()
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _doubled(ranks: np.ndarray, size: int) -> np.ndarray:
    """Order of all sequences of ``2 * size`` words from that of ``size`` words."""
    after = np.zeros(len(ranks), np.int64)
    after[:-size] = ranks[size:] + 1
    return np.unique(ranks * (len(ranks) + 1) + after, return_inverse=True)[1]


def _pairs(order: list[int], common: list[int], left: list[int], shallowest: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and distance of maximal pairs that make runs; ``common[i]`` words open both ``order[i]`` and the next."""
    waiting: list[tuple[int, list[int]]] = []
    for start, depth in zip(order, common, strict=True):
        node = [start]
        while waiting and waiting[-1][0] >= depth:
            shared, large = waiting.pop()
            if len(large) < len(node):
                large, node = node, large
            # Equal sequences this close share a period, so a run's first two periods start side by side.
            nearest, farthest = max(LEAST_WORDS - shared, 1), shared // (LEAST_PERIODS - 1)
            places = [bisect_left(large, x) for x in node]
            for x, at in zip(node, places, strict=True):
                for y in large[max(at - 1, 0) : at + 1]:
                    if nearest <= abs(x - y) <= farthest and left[x] != left[y]:
                        yield min(x, y), shared, abs(x - y)
            for grown, (x, at) in enumerate(zip(node, places, strict=True)):
                large.insert(at + grown, x)
            node = large
        if depth >= shallowest:
            waiting.append((depth, node))


def _runs(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Rows of start, length and period, by start and period; words are counted through all texts."""
    texts = len(before) - 1
    if not len(words):
        return np.zeros((0, 3), np.int64)
    # Each text ends in a mark of its own, and equal words of two texts differ: nothing matches across texts.
    owner = ta.segment_ids(np.diff(before))
    keys = np.empty(len(words) + texts, np.int64)
    is_word = np.ones(len(keys), bool)
    is_word[before[1:] + np.arange(texts)] = False
    kinds = int(words.max()) + 2
    keys[is_word], keys[~is_word] = owner * kinds + words, np.arange(texts) * kinds + kinds - 1
    shallowest = min(max(LEAST_WORDS - q, (LEAST_PERIODS - 1) * q) for q in range(1, LEAST_WORDS + 1))

    # Texts in which no few words in a row come twice have no run.
    ranks, size = np.unique(keys, return_inverse=True)[1], 1
    while size * 2 <= shallowest and size < len(ranks):
        ranks, size = _doubled(ranks, size), size * 2
    text_of = np.cumsum(~is_word) - ~is_word
    twice = np.bincount(ranks)[ranks] > 1
    chosen = np.isin(text_of, np.unique(text_of[twice]))
    if not chosen.any():
        return np.zeros((0, 3), np.int64)
    original = np.flatnonzero(chosen)
    levels = [np.unique(keys[chosen], return_inverse=True)[1]]
    while levels[-1].max() + 1 < len(original):
        levels.append(_doubled(levels[-1], 1 << (len(levels) - 1)))
    order = np.empty(len(original), np.int64)
    order[levels[-1]] = np.arange(len(original))
    common = np.zeros(len(order) - 1, np.int64)
    for power in range(len(levels) - 1, -1, -1):
        a, b = order[:-1] + common, order[1:] + common
        common += (levels[power][a] == levels[power][b]).astype(np.int64) << power
    left = np.append(-1, levels[0][:-1])
    deep = np.append(common >= shallowest, False)
    used = deep | np.append(False, deep[:-1])
    pairs = np.array(list(_pairs(order[used].tolist(), np.append(common, 0)[used].tolist(), left.tolist(), shallowest)), np.int64).reshape(-1, 3)
    start, length, period = pairs[:, 0], pairs[:, 1] + pairs[:, 2], pairs[:, 2]
    # Multiples of the smallest period give the same stretch again.
    by_stretch = np.lexsort((period, length, start))
    start, length, period = start[by_stretch], length[by_stretch], period[by_stretch]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = original[start[first]], length[first], period[first]
    found = np.stack([start - text_of[start], length, period], axis=1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in ta.slices(batch.column("text")):
            starts, ends, before = _words(texts)
            runs = _runs(_numbered(texts, starts, ends), before)
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            # One space after each kept word but a text's last.
            lengths, kept_before = (ends - starts)[kept], np.searchsorted(kept, before)
            room = lengths + 1
            room[kept_before[1:][np.diff(kept_before) > 0] - 1] -= 1
            at = np.zeros(len(kept) + 1, np.int64)
            np.cumsum(room, out=at[1:])
            inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            out = np.full(at[-1], ord(" "), np.uint8)
            out[np.repeat(at[:-1], lengths) + inside] = texts.data[np.repeat(starts[kept], lengths) + inside]
            collapsed = pa.Array.from_buffers(pa.large_utf8(), len(texts), [None, pa.py_buffer(at[kept_before].tobytes()), pa.py_buffer(out.tobytes())])
            offsets = np.searchsorted(runs[:, 0], before).astype(np.int32)
            columns = [runs[:, 0] - np.repeat(before[:-1], np.diff(offsets)), runs[:, 1], runs[:, 2]]
            listed = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
            rows = batch.column("doc_id").slice(texts.row, len(texts))
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(np.diff(before), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), listed), collapsed.cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of each text, and the text with each run cut back to its first period.

    Words are what white space separates. A run repeats its ``period`` words at least
    ``LEAST_PERIODS`` times, has ``LEAST_WORDS`` words or more and can't be extended. Returns one
    row per input row: ``doc_id``, ``n_words``, ``runs`` (``start`` counts words from 0; by start,
    then period) and ``collapsed``, the remaining words joined by single spaces. Null and empty
    texts have no words; repeated ids and rows each count for themselves.
    """
    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(_collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its most repetitive one, and digests of all runs and of what remains."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    # Different fractions of numbers below 2**26 are different as doubles too.
    top = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    found = collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), text.alias("listed"), "collapsed")
    exponent = F.expr("1000 * top.length div top.period").alias("exponent_milli")
    return found.select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period", exponent, F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    )
