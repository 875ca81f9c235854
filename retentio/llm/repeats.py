"""Remove long byte strings that already occur earlier in the corpus, across and within documents.

Every window of ``LENGTH`` bytes belongs to its smallest hashed gram, so equal windows share it
wherever they lie. Texts are cut into pieces, runs of windows that belong to one place of a gram.
A piece whose gram occurs nowhere else holds nothing repeated. Of pieces that occur several times as a whole, all but the
first are repeated. Different pieces with the same gram repeat each other only in part: these
are indexed by run-length Burrows-Wheeler transforms, which find each window's first place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import textarrays as ta
from retentio.llm.run_length_index import RunLengthIndex
from retentio.llm.stored import stored

#: Bytes that a repeated string has at least, and those of the grams that pieces share.
LENGTH, GRAM = 100, 32
#: Bytes of text in one index.
INDEX_BYTES = 2 << 20
#: Different pieces of one gram that go to one index; the windows of more are matched by their hashes.
MOST_PIECES = 20_000

_PLACE = np.uint64(0xFFFFFFFF)
_PIECE = "key long, digest long, doc long, start int, windows int"


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        hashes = np.minimum(hashes[:-reach], hashes[reach:])
        reach *= 2
    return np.minimum(hashes[: len(hashes) - width + reach], hashes[width - reach :]) if reach < width else hashes


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        for texts in ta.slices(batch.column("text")):
            size = len(texts.data)
            if size < LENGTH:
                continue
            sums = texts.prefix_hashes()
            grams = np.arange(size - GRAM + 1)
            hashes = texts.range_hashes(sums, grams, grams + GRAM)
            # Half of the hash decides, then the place, so that equal windows choose alike.
            least = _smallest(hashes & ~_PLACE | grams.astype(np.uint64), LENGTH - GRAM + 1) & _PLACE
            # Windows that cross into the next text don't count.
            owner = ta.segment_ids(np.diff(texts.offsets))[: len(least)]
            whole = np.arange(len(least)) + LENGTH <= texts.offsets[owner + 1]
            change = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
            first = np.flatnonzero(np.concatenate([[True], change]))
            last = np.append(first[1:], len(least))
            first, last = first[whole[first]], last[whole[first]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[least[first]].view(np.int64)),
                    pa.array(texts.range_hashes(sums, first, last + LENGTH - 1).view(np.int64)),
                    pa.array(docs[texts.row + owner[first]]),
                    pa.array((first - texts.offsets[owner[first]]).astype(np.int32)),
                    pa.array((last - first).astype(np.int32)),
                ],
                names=["key", "digest", "doc", "start", "windows"],
            )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed pieces of each text."""
    for batch in batches:
        for doc, text, pieces in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("pieces"), strict=True):
            data, listed = (text.as_py() or "").encode(), pieces.as_py()
            cut = [data[p["start"] : p["start"] + p["windows"] + LENGTH - 1] for p in listed]
            columns = [pa.array([p["key"] for p in listed], pa.int64()), pa.array([doc] * len(cut), pa.int64()), pa.array([p["start"] for p in listed], pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cut, pa.binary())], names=["key", "doc", "start", "bytes"])


def _ranges(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Byte ranges that windows at sorted places cover."""
    cut = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])) if len(doc) else np.zeros(0, np.int64)
    last = np.append(cut[1:], len(doc)) - 1 if len(doc) else cut
    return pa.RecordBatch.from_arrays([pa.array(doc[cut], pa.int64()), pa.array(start[cut], pa.int32()), pa.array(start[last] + LENGTH, pa.int32())], names=["doc", "start", "end"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the pieces of each group of grams and report what lies earlier in another piece."""

    def report(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        rows.sort()
        docs, starts = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        _, order = np.unique(docs, return_inverse=True)
        repeated = RunLengthIndex([r[2] for r in rows], (order << 32) + starts, LENGTH).stream()
        owner = ta.segment_ids(np.array([len(r) for r in repeated]))
        return _ranges(docs[owner], starts[owner] + np.concatenate(repeated))

    # Rows come sorted by gram; an index ends between two grams once it is large enough.
    rows: list[tuple[int, int, bytes]] = []
    size, latest = 0, None
    for batch in batches:
        for key, doc, start, piece in zip(*(batch.column(c).to_pylist() for c in ("key", "doc", "start", "bytes")), strict=True):
            if key != latest and size >= INDEX_BYTES:
                yield report(rows)
                rows, size = [], 0
            rows.append((doc, start, piece))
            size, latest = size + len(piece), key
    if rows:
        yield report(rows)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and place of every window of the pieces."""
    for batch in batches:
        for doc, start, piece in zip(*(batch.column(c).to_pylist() for c in ("doc", "start", "bytes")), strict=True):
            count = len(piece) - LENGTH + 1
            digests = [hashlib.blake2b(piece[i : i + LENGTH], digest_size=16).digest() for i in range(count)]
            columns = [pa.array(digests, pa.binary()), pa.array([doc] * count, pa.int64()), pa.array(range(start, start + count), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["window", "doc", "start"])


def find_repeats(texts: DataFrame) -> DataFrame:
    """Byte ranges (``doc``, ``start``, ``end``; they may overlap) of ``text`` that occur earlier."""
    pieces = texts.mapInArrow(_pieces, _PIECE)
    shared = pieces.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    pieces = stored(pieces.join(shared, "key", "left_semi"))
    place = F.struct("doc", "start")
    firsts = stored(pieces.groupBy("key", "digest").agg(F.min(place).alias("first"), F.min("windows").alias("windows"), F.count("*").alias("n")))
    later = pieces.join(firsts.where("n > 1").select("key", "digest", "first"), ["key", "digest"]).where(place != F.col("first"))
    whole = later.select("doc", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))

    kinds = firsts.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    mixed = firsts.join(kinds, "key").select("first.*", "key", "windows", "kinds")
    listed = mixed.groupBy("doc").agg(F.collect_list(F.struct("key", "start", "windows")).alias("pieces"))
    cut = stored(texts.join(listed, "doc").select("doc", "text", "pieces").mapInArrow(_cut_out, "key long, doc long, start int, bytes binary"))
    crowded = kinds.where(F.col("kinds") > MOST_PIECES).select("key")
    usual = cut.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key")
    partly = usual.mapInArrow(_search, "doc long, start int, end int")
    windows = cut.join(crowded, "key", "left_semi").mapInArrow(_windows, "window binary, doc long, start int")
    earliest = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    single = windows.join(earliest, "window").where(place != F.col("first")).select("doc", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.union(partly).union(single)


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple[int, int, int, bytes]] = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
            data = (text.as_py() or "").encode()
            kept, at, removed, runs = [], 0, 0, 0
            for r in sorted(ranges.as_py() or [], key=lambda r: r["start"]):
                start, end = min(r["start"], len(data)), min(r["end"], len(data))
                if end <= at and runs:
                    continue
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs += end > start
                removed += end - max(start, at)
                at = end
            kept.append(data[at:])
            out.append((len(data), removed, runs, b"".join(kept)))
        sizes, removed, runs, kept = zip(*out, strict=True) if out else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text once every repeated string of ``LENGTH`` bytes is gone.

    A string is repeated if it also starts earlier: in a document with a smaller id, or before in
    the same one. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (bytes; a cut may split a character). Null texts are empty. Rows without an id come
    after all others. Rows that share an id lie over each other: what is repeated in one of them
    is removed from all.
    """
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(last)).alias("doc"), F.col(text).alias("text"))
    ranges = find_repeats(texts).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    left = texts.join(ranges, "doc", "left").mapInArrow(_keep_rest, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.select(F.nullif("doc", F.lit(last)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document already occur earlier, and a digest of what remains."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
