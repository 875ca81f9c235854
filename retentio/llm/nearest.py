"""Nearest neighbours by inner product as a join of matrix blocks.

Vectors are rounded to one byte per component. A tile multiplies a block of queries with a
block of candidates; the rounding errors give each product a lower and an upper bound. Pairs
whose upper bound reaches the k-th best lower bound are computed again in double precision,
and heaps merge the tiles' short lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.stored import stored

#: Rows of a query block and of a candidate block.
QUERY_BLOCK, CANDIDATE_BLOCK = 16_384, 8_192
#: Queries multiplied at once, and pairs computed again at once.
STRIPE, PAIRS = 512, 1 << 16

_PACKED = "id long, dims int, scale double, rounded_norm double, error_norm double, rounded binary, vector binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as bytes: the original in doubles, and rounded to a multiple of its scale."""
    for batch in batches:
        out: dict[str, list] = {name.split()[0]: [] for name in _PACKED.split(", ")}
        for key, values in zip(batch.column("id").to_pylist(), batch.column("vector"), strict=True):
            vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            scale = np.abs(vector).max() / 127
            rounded = np.rint(vector / scale).clip(-127, 127)
            row = (key, len(vector), scale, scale * np.linalg.norm(rounded), np.linalg.norm(vector - scale * rounded), rounded.astype(np.int8).tobytes(), vector.tobytes())
            for column, value in zip(out.values(), row, strict=True):
                column.append(value)
        types = [pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types, strict=True)], names=list(out))


def _tile(k: int):
    def nearest(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        """The k best candidates of this block for each query of this block."""
        parts = []
        if len(queries) and len(candidates):
            dims = int(queries["dims"].iloc[0])
            # Products of bytes are whole numbers, exact in single precision up to 2**24.
            exact = np.float32 if dims * 127 * 127 < 1 << 24 else np.float64
            matrix = lambda frame, name, kind: np.frombuffer(b"".join(frame[name]), kind).reshape(len(frame), dims)
            small = matrix(candidates, "rounded", np.int8).astype(exact)
            vectors = matrix(candidates, "vector", np.float64)
            ids, scale, norm, error = (candidates[c].to_numpy() for c in ("id", "scale", "rounded_norm", "error_norm"))
            for first in range(0, len(queries), STRIPE):
                part = queries.iloc[first : first + STRIPE]
                own, own_scale, own_norm, own_error = (part[c].to_numpy()[:, None] for c in ("id", "scale", "rounded_norm", "error_norm"))
                own_vectors = matrix(part, "vector", np.float64)
                about = (matrix(part, "rounded", np.int8).astype(exact) @ small.T) * own_scale * scale
                # |xy - x'y'| <= |x'||y - y'| + |x - x'||y'| + |x - x'||y - y'|, and some room for rounding.
                slack = (own_norm * error + own_error * norm + own_error * error) * (1 + 1e-9) + 1e-12 * (own_norm + own_error) * (norm + error)
                about[own == ids] = -np.inf
                floor = np.full((len(part), 1), -np.inf)
                if len(ids) > k:
                    floor = np.partition(about - slack, len(ids) - k, axis=1)[:, len(ids) - k, None]
                rows, columns = np.nonzero((about + slack >= floor) & (own != ids))
                scores = np.concatenate(
                    [(own_vectors[rows[i : i + PAIRS]] * vectors[columns[i : i + PAIRS]]).sum(axis=1) for i in range(0, len(rows), PAIRS)] or [np.zeros(0)]
                )
                order = np.lexsort((ids[columns], -scores, rows))
                rows, columns, scores = rows[order], columns[order], scores[order]
                best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
                parts.append(pd.DataFrame({"query_id": own[rows[best], 0], "vec_id": ids[columns[best]], "score": scores[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})

    return nearest


def _merge(k: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's k best over all tiles; a heap holds at most k of them."""
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, other, score in zip(*(batch.column(c).to_pylist() for c in ("query_id", "vec_id", "score")), strict=True):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -other))
                else:
                    heapq.heappushpop(heap, (score, -other))
        rows = [(query, rank, -other, score) for query, heap in heaps.items() for rank, (score, other) in enumerate(sorted(heap, reverse=True), 1)]
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "rank", "vec_id", "score"])

    return merge


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, nearest first.

    ``is_query`` is a condition on the packed rows' ``id``. Ties go to the smaller id. Rows take no part if their id
    or vector is null, or the vector is all zero or has null or non-finite components. A row
    repeated under one id counts once (the smallest vector); vectors of different lengths are
    never compared.
    """
    values = F.col(vector).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), values.alias("vector")).where(F.col("id").isNotNull() & usable)
    packed = stored(rows.groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(_pack, _PACKED))
    queries = packed.where(is_query)
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    blocks = -(-packed.count() // CANDIDATE_BLOCK) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", spread(query_blocks)).withColumn("c", every(blocks))
    right = packed.withColumn("c", spread(blocks)).withColumn("q", every(query_blocks))
    schema = "query_id long, vec_id long, score double"
    tiles = left.groupBy("dims", "q", "c").cogroup(right.groupBy("dims", "q", "c")).applyInPandas(_tile(k), schema)
    return tiles.repartition("query_id").mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("id") % 20 == 0)
