"""Find and remove benchmark passages in training documents.

The test items are normalised to words and indexed by a suffix automaton. Each document's
words stream through it; the automaton always knows the longest run of words, ending at the
current one, that some item contains. A run of ``window`` words (or a whole item, if the item
is shorter) is a leak.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import textarrays as ta

#: Consecutive words that count as a leaked passage.
WINDOW = 10
#: Item words held by one automaton; more items take more passes over the documents.
WORDS_PER_AUTOMATON = 400_000
#: Share of leaked words from which a document is dropped rather than cut.
MAX_COVERAGE = 0.5

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(text: str | bytes | None) -> list[bytes]:
    data = text.encode() if isinstance(text, str) else text or b""
    return _WORD.findall(data.lower())


class PassageAutomaton:
    """Suffix automaton of the items' words that reports which windows end at a word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = min((min(len(words), window) for _, words in items if words), default=0)
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        own: dict[int, set[tuple[int, str]]] = {}
        for item, words in items:
            size = min(len(words), window)
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if size and i + 1 >= size:
                    own.setdefault(self._holder(state, size), set()).add((size, item))
        # A state also ends every window of the shorter runs that it links to.
        self.ending: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            inherited = self.ending[self.link[state]]
            self.ending[state] = (*sorted(own[state]), *inherited) if state in own else inherited

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        state = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[state] = target if self.length[target] == self.length[at] + 1 else self._split(at, target, word)
        return state

    def _split(self, at: int, target: int, word: bytes) -> int:
        """A copy of ``target`` for the runs no longer than the one through ``at``."""
        copy = self._state(dict(self.next[target]), self.length[at] + 1, self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _holder(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a longer run."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """First word, last word and item of each window in ``words``."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
                for size, item in self.ending[state]:
                    if size <= length:
                        yield i - size + 1, i, item


def _merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _scanner(shared: Any, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the findings for some broadcast items to those that the rows already carry."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        automaton = PassageAutomaton(items, window)
        vocabulary = b" ".join({word for _, words in items for word in words})
        known = np.zeros(1 << 22, bool)
        for texts in ta.slices(pa.array([vocabulary.decode("utf-8", "replace")]), len(vocabulary) + 1):
            starts, ends, _ = texts.words()
            known[texts.word_hashes(starts, ends) >> np.uint64(42)] = True
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            hits, found = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for texts in ta.slices(batch.column("text")):
                starts, ends, before = texts.words()
                counts[texts.row : texts.row + len(texts)] = np.diff(before)
                # Only runs of item words can hold a window; the automaton reads just those.
                inside = np.zeros(len(starts) + 1, bool)
                inside[:-1] = known[texts.word_hashes(starts, ends) >> np.uint64(42)]
                edge = np.ones(len(starts) + 1, bool)
                edge[1:] = inside[1:] != inside[:-1]
                edge[before] = True
                edges = np.flatnonzero(edge)
                long = inside[edges[:-1]] & (np.diff(edges) >= max(automaton.shortest, 1))
                firsts, lasts = edges[:-1][long], edges[1:][long]
                owners = np.searchsorted(before, firsts, side="right") - 1
                for first, last, owner in zip(firsts.tolist(), lasts.tolist(), owners.tolist(), strict=True):
                    offset = first - int(before[owner])
                    for a, b, item in automaton.scan(_words(texts.data[starts[first] : ends[last - 1]].tobytes())):
                        hits[texts.row + owner].append({"first": a + offset, "last": b + offset})
                        found[texts.row + owner].append(item)
            for i, ranges in enumerate(hits):
                if ranges:
                    hits[i] = [{"first": a, "last": b} for a, b in _merge([(r["first"], r["last"]) for r in ranges])]
                    found[i] = sorted(set(found[i]))
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["n_words"] = pa.array(counts)
            columns["hits"] = pa.array(hits, batch.schema.field("hits").type)
            columns["items"] = pa.array(found, batch.schema.field("items").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return scan


def mark_passages(texts: DataFrame, items: DataFrame, item_id: str, item_text: str, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, the leaked word ranges ``hits`` and the leaking ``items`` to rows with a ``text``.

    Items are read in groups of at most ``WORDS_PER_AUTOMATON`` words (or one longer item),
    so each broadcast is bounded; every group takes one more pass. A null text has no words,
    an item without words has no windows, and an item without an id counts under the empty id.
    """
    spark = texts.sparkSession
    marked = texts.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "hits": F.array().cast("array<struct<first:int,last:int>>"),
            "items": F.array().cast("array<string>"),
        }
    )
    schema = marked.schema
    group: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), item_text).toLocalIterator()
    for name, text in rows:
        words = _words(text)
        if group and size + len(words) > WORDS_PER_AUTOMATON:
            marked = marked.mapInArrow(_scanner(spark.sparkContext.broadcast(group), window), schema)
            group, size = [], 0
        group.append((name, words))
        size += len(words)
    return marked.mapInArrow(_scanner(spark.sparkContext.broadcast(group), window), schema)


def _n_hit() -> Column:
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"] + 1)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """One row per document: words, leaked words, and the items whose passages it holds.

    Repeated document rows are reported each; other columns are ignored. ``items_sha256`` is the
    digest of the item ids, sorted as text and joined by commas.
    """
    marked = mark_passages(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), items, item_id, item_text, window)
    return marked.select(
        "doc_id",
        "n_words",
        _n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "items",
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        changed, out = np.zeros(batch.num_rows, bool), []
        hits = batch.column("hits")
        for texts in ta.slices(batch.column("text")):
            starts, ends, before = texts.words()
            for i in range(len(texts)):
                ranges = hits[texts.row + i].as_py()
                if ranges:
                    at, kept = int(texts.offsets[i]), []
                    for r in ranges:
                        kept.append(texts.data[at : starts[before[i] + r["first"]]].tobytes())
                        at = int(ends[before[i] + r["last"]])
                    kept.append(texts.data[at : texts.offsets[i + 1]].tobytes())
                    changed[texts.row + i] = True
                    out.append(b"".join(kept).decode())
        text = pc.replace_with_mask(batch.column("text"), pa.array(changed), pa.array(out, pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), text], names=["doc", "text"])


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    max_coverage: float = MAX_COVERAGE,
) -> DataFrame:
    """The documents with leaked passages cut out of their text; the columns stay as they are.

    A document whose leaked share of words exceeds ``max_coverage`` is dropped. Documents
    without a leak, null and empty texts included, are returned unchanged.
    """
    marked = mark_passages(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), items, item_id, item_text, window)
    kept = marked.where(_n_hit() <= F.col("n_words") * F.lit(max_coverage)).select("doc", "text", "hits")
    cut = kept.mapInArrow(_cut, kept.select("doc", "text").schema)
    return cut.select(*(F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark items, and how many of their words."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
