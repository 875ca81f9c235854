"""Join documents whose word n-grams overlap, measured by Jaccard similarity.

MinHash bands find candidates: similar documents share a band with the recall asked for. Pairs
are verified on their full n-gram sets, in blocks, and leave their task only as link counts and
a spanning forest, so a large group of near copies never becomes a table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm import textarrays as ta
from retentio.llm.components import components
from retentio.llm.stored import stored

#: Words in an n-gram and the similarity from which documents are linked.
WORDS, SIMILARITY = 5, 0.8
#: Share of pairs at exactly that similarity that become candidates, and hash functions to spend on it.
RECALL, MOST_HASHES = 0.9999, 128
#: Documents, and n-grams of all of them, in a block whose pairs are compared at once.
BLOCK_DOCUMENTS, BLOCK_GRAMS = 2048, 4_000_000
#: Documents of a block from which on an n-gram counts as common, common n-grams multiplied and pairs counted at once.
MANY, COLUMNS, PAIRS = 200, 1024, 1 << 20


def choose_bands(similarity: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: as many rows (few false candidates) as the number of hashes allows."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, 17):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most:
            best = (bands, rows)
    return best


def gram_sets(texts: ta.Texts, words: int) -> list[np.ndarray]:
    """The distinct hashed word n-grams of each text; a shorter text with words is one n-gram."""
    starts, ends, before = texts.words()
    hashes = texts.word_hashes(starts, ends)
    grams = np.zeros(len(hashes), np.uint64)
    for step in range(words):
        grams[: len(hashes) - step] += hashes[step:] * np.uint64(pow(0x9E3779B97F4A7C15, step + 1, 1 << 64))
    grams = ta.mix(grams)
    # A short text's first value sums its words and those after it; its own words are summed alone.
    out = []
    for first, last in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
        if last - first >= words:
            out.append(np.unique(grams[first : last - words + 1]))
        else:
            factors = np.array([pow(0x9E3779B97F4A7C15, step + 1, 1 << 64) for step in range(last - first)], np.uint64)
            out.append(ta.mix((hashes[first:last] * factors).sum(keepdims=True, dtype=np.uint64)) if last > first else grams[:0])
    return out


def _signer(words: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    draw = np.random.default_rng(7)
    masks = draw.integers(0, 1 << 32, bands * rows, np.uint32)
    factors = draw.integers(0, 1 << 31, bands * rows, np.uint32) * 2 + 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.slices(batch.column("text")):
                sets = gram_sets(texts, words)
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(sizes)
                values = np.zeros((len(sets), bands), np.uint64)
                sums = np.zeros((len(sets), 2), np.int64)
                if len(some):
                    grams = np.concatenate(sets)
                    edges = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
                    sums[some, 0] = np.add.reduceat(grams, edges).view(np.int64)
                    sums[some, 1] = np.add.reduceat(ta.mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)), edges).view(np.int64)
                    short = (grams >> np.uint64(32)).astype(np.uint32)
                    for k, (mask, factor) in enumerate(zip(masks, factors, strict=True)):
                        least = np.minimum.reduceat((short ^ mask) * factor, edges)
                        values[some, k // rows] = ta.mix(values[some, k // rows] + least)
                ids = batch.column("id").slice(texts.row, len(texts))
                flat = pa.array(values.reshape(-1).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), lists], names=["id", "size", "sum1", "sum2", "bands"]
                )

    return sign


def _gatherer(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace texts by their n-gram sets."""
        for batch in batches:
            for texts in ta.slices(batch.column("text")):
                part = batch.slice(texts.row, len(texts))
                grams = pa.array([s.tobytes() for s in gram_sets(texts, words)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("copies"), part.column("tiles"), grams], names=["id", "copies", "tiles", "grams"])

    return gather


def _shared(sets: list[np.ndarray], split: int) -> np.ndarray:
    """How many n-grams each set before ``split`` shares with each from there on (or with all, if 0).

    N-grams of few sets are counted pair by pair, those of many by a matrix product.
    """
    owners = ta.segment_ids(np.array([len(s) for s in sets]))
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    owners, grams = owners[order], grams[order]
    edges = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]]))
    holders, edges = np.diff(edges), edges[:-1]
    total = np.zeros((split or len(sets), len(sets) - split), np.float32)
    for n in np.unique(holders[(holders > 1) & (holders < MANY)]).tolist():
        columns = edges[holders == n]
        step = max(PAIRS // (n * n), 1)
        for first in range(0, len(columns), step):
            members = owners[columns[first : first + step, None] + np.arange(n)]
            rows, others = np.repeat(members, n, axis=1).ravel(), np.tile(members, n).ravel()
            if split:
                across = (rows < split) & (others >= split)
                rows, others = rows[across], others[across] - split
            np.add.at(total.reshape(-1), rows * total.shape[1] + others, np.float32(1))
    common = np.flatnonzero(holders >= MANY)
    for first in range(0, len(common), COLUMNS):
        part = common[first : first + COLUMNS]
        held = np.zeros((len(sets), len(part)), np.float32)
        for column, gram in enumerate(part.tolist()):
            held[owners[edges[gram] : edges[gram] + holders[gram]], column] = 1
        total += held[: split or len(sets)] @ held[split:].T
    return total


def _forest(linked: np.ndarray, split: int) -> np.ndarray:
    """For each set, the first one that a chain of links within the tile leads to."""
    first = np.arange(linked.shape[1] + split, dtype=np.int32)
    none = np.int32(len(first))
    while True:
        near = first.copy()
        rows = np.minimum(np.where(linked, first[split:], none).min(axis=1), first[: len(linked)])
        near[: len(linked)] = rows
        if split:
            near[split:] = np.minimum(np.where(linked, first[:split, None], none).min(axis=0), first[split:])
        near = near[near]
        if (near == first).all():
            return first
        first = near


def _linker(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare all pairs of each tile: weighted links of each set, and a set that it is connected to."""
        columns = ("tile", "side", "id", "copies", "grams")
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
        for tile, group in groupby(rows, key=lambda row: row[0]):
            _, sides, ids, copies, held = zip(*group, strict=True)
            alone = (tile["size"], tile["block"]) == (tile["other_size"], tile["other_block"])
            # Rows come sorted by side. A block compared with itself has one side.
            split = 0 if alone else sum(side == 0 for side in sides)
            if len(ids) < 2 or (not alone and split in (0, len(ids))):
                continue
            sets = [np.frombuffer(h, np.uint64) for h in held]
            sizes = np.array([len(s) for s in sets], np.float32)
            linked = _shared(sets, split) * (1 + similarity) >= similarity * (sizes[: split or len(sets), None] + sizes[split:]) - 1e-2
            weights = np.array(copies, np.int64)
            if alone:
                np.fill_diagonal(linked, False)
                links = linked @ weights
            else:
                links = np.concatenate([linked @ weights[split:], weights[:split] @ linked])
            first, found = _forest(linked, split), np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in found], pa.int64()), pa.array([ids[first[i]] for i in found], pa.int64()), pa.array(links[found])], names=["a", "b", "links"]
            )

    return link


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every document row with an id.

    Documents are linked if the Jaccard similarity of their distinct word n-grams reaches
    ``similarity``; ``n_links`` counts a document's links and ``class_id`` is the smallest id that
    links lead to. Words are runs of letters and digits, regardless of the case of A-Z; a text of
    fewer words than an n-gram has is one n-gram. Texts without words are linked to nothing, and
    rows without an id are left out. Repeated rows are documents of their own.
    """
    bands, rows = choose_bands(similarity, recall)
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = stored(source.mapInArrow(_signer(words, bands, rows), "id long, size long, sum1 long, sum2 long, bands array<long>"))
    same = ["size", "sum1", "sum2"]
    # Documents with the same n-grams are compared once, through the smallest id.
    sets = signed.where("size > 0").groupBy(*same).agg(F.min("id").alias("set"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    sets = stored(sets)
    keys = sets.select("set", F.posexplode("bands").alias("band", "value"))
    centres = keys.groupBy("band", "value").agg(F.min("set").alias("a"), F.max("set").alias("other")).where("a != other")
    groups = components(keys.join(centres, ["band", "value"]).select("a", F.col("set").alias("b")))
    tiled = _tiles(sets.join(groups, F.col("set") == F.col("node")), similarity)
    held = source.join(tiled, "id").select("id", "copies", "tiles", "text").mapInArrow(_gatherer(words), f"id long, copies long, tiles {_TILES}, grams binary")
    pairs = held.select(F.inline("tiles"), "id", "copies", "grams").repartition("tile").sortWithinPartitions("tile", "side", "id")
    links = stored(pairs.mapInArrow(_linker(similarity), "a long, b long, links long"))
    classes = components(links.select("a", "b")).withColumnRenamed("node", "set")
    counts = links.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("links"))
    found = sets.select(*same, "set", "copies").join(classes, "set", "left").join(counts, "set", "left")
    return signed.select("id", *same).join(found, same, "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("component", "set", "id").alias("class_id"),
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
    )


_TILES = "array<struct<tile:struct<component:long,size:int,block:int,other_size:int,other_block:int>,side:int>>"


def _tiles(members: DataFrame, similarity: float) -> DataFrame:
    """The tiles in which each set is compared: with its own size class and the two next to it.

    Sets whose sizes are more than a class apart can't be similar enough. A class of a component
    is cut into blocks of bounded size.
    """
    step = math.log(1 / similarity) + 1e-9
    members = members.withColumn("class", F.floor(F.log("size") / step).cast("int"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_GRAMS)).cast("int")
    classes = members.groupBy("component", "class").agg(blocks.alias("blocks"), F.count("*").alias("n"))
    by_class = Window.partitionBy("component").orderBy("class")
    for name, shift, step_to in (("smaller", F.lag, -1), ("larger", F.lead, 1)):
        near = shift("class").over(by_class) == F.col("class") + step_to
        classes = classes.withColumn(name, F.when(near, shift("blocks").over(by_class)).otherwise(0))
    classes = classes.where("n > 1 or smaller > 0 or larger > 0")
    rows = members.join(classes, ["component", "class"]).withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    own, block = F.col("class"), F.col("block")

    def tile(size: Column, first: Column, other_size: Column, other: Column, side: Column) -> Column:
        names = ("component", "size", "block", "other_size", "other_block")
        values = (F.col("component"), size, first, other_size, other)
        return F.struct(F.struct(*(v.cast("long" if n == "component" else "int").alias(n) for n, v in zip(names, values, strict=True))).alias("tile"), side.cast("int").alias("side"))

    upto = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    inside = F.transform(upto("blocks"), lambda x: tile(own, F.least(block, x), own, F.greatest(block, x), x < block))
    above = F.transform(upto("larger"), lambda x: tile(own, block, own + 1, x, F.lit(0)))
    below = F.transform(upto("smaller"), lambda x: tile(own - 1, x, own, block, F.lit(1)))
    return rows.select(F.col("set").alias("id"), "copies", F.concat(inside, above, below).cast(_TILES).alias("tiles"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each class, that with the smallest id stays.

    Rows without an id stay; of rows repeated under the smallest id, all stay.
    """
    classes = link_documents(docs, doc_id, text).where("doc_id != class_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(classes, F.col(doc_id) == F.col("_copy"), "left_anti")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document is in, and its number of links."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
