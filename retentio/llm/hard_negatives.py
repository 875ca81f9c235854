"""Hard negatives for contrastive training, by joins with falling score thresholds.

Around each anchor, positives are its best rows of the same label; hard negatives are the best
rows of other labels within a band below each positive's score. All are found by inner product
in blocks. A block's rows are indexed by dimension, strongest first, only as far as the
norm of what is left could still lift a score over the threshold. Partial scores from the index
plus the product of the remaining norms then rule out most pairs; the rest are completed. The
threshold falls until every band has its rows or is searched down to its lower end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm.stored import stored

#: Components are rounded down to multiples of one over this, so that scores are whole numbers.
GRAIN = 256
#: Rows of an anchor block and of a block of other rows; anchors searched at once; dimensions indexed together.
ANCHOR_BLOCK, ROW_BLOCK, STRIPE, STEP = 16_384, 8_192, 256, 8
#: Each search lowers the threshold to this share, and after so many searches to the bottom.
FALL, SEARCHES = 0.7, 5
#: Pairs completed at once.
PAIRS = 1 << 16


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, in whole grains."""
    for batch in batches:
        grains = [np.floor(v.values.to_numpy(zero_copy_only=False).astype(np.float64) * GRAIN) for v in batch.column("vector")]
        sizes, packed = pa.array([len(g) for g in grains], pa.int32()), pa.array([g.tobytes() for g in grains], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), sizes, packed], names=["id", "label", "dims", "vector"])


class _Block:
    """Rows of one block, sorted by how many dimensions a threshold needs of them."""

    def __init__(self, rows: pd.DataFrame, dims: int):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), dims)
        self.dimensions = np.argsort(-(self.vectors**2).sum(axis=0), kind="stable")
        self.vectors = self.vectors[:, self.dimensions]
        self.steps = np.append(np.arange(0, dims, STEP), dims)
        self.left = self.norms_left(self.vectors)

    def norms_left(self, vectors: np.ndarray) -> np.ndarray:
        """Norm of each vector without its first dimensions, for every step; a little too large rather than too small."""
        return np.stack([np.sqrt((vectors[:, s:] ** 2).sum(axis=1)) for s in self.steps], axis=1) * (1 + 1e-12)

    def above(self, vectors: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of vector and row that score ``floor`` or more, and their scores."""
        own_left = self.norms_left(vectors)
        longest = own_left.max(axis=0)
        # Rows leave the index where their remaining norm can't reach the lowest threshold any more.
        needed = (self.left * longest >= floor.min()).sum(axis=1).clip(0, len(self.steps) - 1)
        order = np.argsort(-needed, kind="stable")
        needed = needed[order]
        partial = np.zeros((len(vectors), len(order)))
        for i in range(len(self.steps) - 1):
            indexed, part = order[: np.searchsorted(-needed, -i)], slice(self.steps[i], self.steps[i + 1])
            partial[:, : len(indexed)] += vectors[:, part] @ self.vectors[indexed, part].T
        bound = partial + own_left[:, needed] * self.left[order, needed]
        a, b = np.nonzero(bound >= floor[:, None])
        scores, rest = partial[a, b], np.flatnonzero(needed[b] < len(self.steps) - 1)
        b = order[b]
        for i in range(0, len(rest), PAIRS):
            some = rest[i : i + PAIRS]
            scores[some] = (vectors[a[some]] * self.vectors[b[some]]).sum(axis=1)
        enough = scores >= floor[a]
        return a[enough], b[enough], scores[enough]


def _search(most: int, same_label: bool, low: int, high: int):
    """The best ``most`` rows of each anchor's bands; a band lies between two percentages of a positive's score."""

    def tile(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": np.zeros(0, np.int64), "band": np.zeros(0, np.int32), "other_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})]
        if len(anchors) and len(rows):
            dims = int(rows["dims"].iloc[0])
            block = _Block(rows, dims)
            for first in range(0, len(anchors), STRIPE):
                found += stripe(anchors.iloc[first : first + STRIPE], block, dims)
        return pd.concat(found)

    def stripe(anchors: pd.DataFrame, block: _Block, dims: int) -> list[pd.DataFrame]:
        ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        vectors = np.frombuffer(b"".join(anchors["vector"]), np.float64).reshape(len(anchors), dims)[:, block.dimensions]
        bands = max(map(len, anchors["positives"]))
        lows, highs = np.full((len(ids), bands), np.inf), np.full((len(ids), bands), -np.inf)
        for i, scores in enumerate(anchors["positives"]):
            if same_label:
                lows[i], highs[i] = -np.inf, np.inf
            else:
                scores = np.asarray(scores, np.int64)
                lows[i, : len(scores)], highs[i, : len(scores)] = -(-scores * low // 100), scores * high // 100
        bottom = lows.min(axis=1)
        threshold = np.minimum(highs.max(axis=1), block.left[:, 0].max() * np.sqrt((vectors**2).sum(axis=1))) * FALL
        out, open_ones = [], np.flatnonzero((lows <= highs).any(axis=1))
        for search in range(SEARCHES):
            floor = np.maximum(threshold * FALL**search if search < SEARCHES - 1 else bottom, bottom)[open_ones]
            a, b, scores = block.above(vectors[open_ones], floor)
            a = open_ones[a]
            fits = (block.ids[b] != ids[a]) & ((block.labels[b] == labels[a]) == same_label)
            a, b, scores = a[fits], b[fits], scores[fits]
            best = np.lexsort((block.ids[b], -scores, a))
            a, b, scores = a[best], b[best], scores[best]
            full, parts = np.ones(len(ids), bool), []
            for band in range(bands):
                inside = np.flatnonzero((scores >= lows[a, band]) & (scores <= highs[a, band]))
                own = a[inside]
                top = inside[np.arange(len(own)) - np.searchsorted(own, own) < most]
                full &= (np.bincount(own, minlength=len(ids)) >= most) | (lows[:, band] > highs[:, band])
                parts.append((top, band))
            full[open_ones[floor <= bottom[open_ones]]] = True
            done = np.zeros(len(ids), bool)
            done[open_ones] = full[open_ones]
            for top, band in parts:
                top = top[done[a[top]]]
                columns = {"anchor_id": ids[a[top]], "band": np.full(len(top), band, np.int32), "other_id": block.ids[b[top]], "score": scores[top].astype(np.int64)}
                out.append(pd.DataFrame(columns))
            open_ones = open_ones[~full[open_ones]]
            if not len(open_ones):
                break
        return out

    return tile


def _best(anchors: DataFrame, rows: DataFrame, most: int, same_label: bool, low: int = 0, high: int = 0) -> DataFrame:
    """Search every block of anchors in every block of rows and rank what they found."""
    anchor_blocks, row_blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1, -(-rows.count() // ROW_BLOCK) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("q", spread(anchor_blocks)).withColumn("c", every(row_blocks)).groupBy("dims", "q", "c")
    right = rows.withColumn("c", spread(row_blocks)).withColumn("q", every(anchor_blocks)).groupBy("dims", "q", "c")
    found = left.cogroup(right).applyInPandas(_search(most, same_label, low, high), "anchor_id long, band int, other_id long, score long")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its ``positives`` best rows of the same label.

    A negative has another label, and its score lies between ``low`` and ``high`` percent of the
    positive's. Scores are inner products in grains, exact below 2**53; ties go to the smaller id.
    ``is_anchor`` is a condition on the column ``id``. Rows without id, label or vector, or
    with null or non-finite components, take no part. A row repeated under one id counts once
    (smallest label, then vector); vectors of different lengths are never compared.
    """
    values = F.col(vector).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), values.alias("vector"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite))
    once = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    packed = stored(once.mapInArrow(_pack, "id long, label long, dims int, vector binary"))
    anchors = packed.where(is_anchor)
    near = stored(_best(anchors.withColumn("positives", F.array(F.lit(0).cast("long"))), packed, positives, True))
    bands = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("near"))
    banded = stored(anchors.join(bands, anchors["id"] == bands["anchor_id"]).select("id", "label", "dims", "vector", F.col("near.score").alias("positives")))
    hard = _best(banded, packed, negatives, False, low, high)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    columns = ["anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    return hard.join(pairs, ["anchor_id", "band"]).select(*columns)


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding."""
    return mine(embeddings, F.col("id") % 100 == 0)
