"""Exact order statistics of numeric columns without gathering a column in one place.

Spark's exact ``percentile``/``median`` aggregates keep every value of a group in
one buffer, which for a whole-table median means one task holding the column.
Here each pass is an ordinary aggregation: a 1,024-bin histogram per column and
wanted rank over the current candidate values. The bin holding the rank
becomes the candidate set of the next pass, until it holds a single value or few
different ones: at most ``gather_limit`` rows, or a range so narrow that it has room for no
more than about a thousand doubles. These are counted per value, and only the counts are read.

A bin is ``floor((v - lo) / w)`` clamped to the bin range. That function never
decreases as ``v`` grows, so every value in a lower bin is at most every value
in a higher one, and counting the values in lower bins gives exact ranks. The
candidate set of a pass is the conjunction of the bins chosen so far, evaluated
with the very same expressions, so membership is consistent from pass to pass.
Each pass narrows the value range about a thousandfold.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1024


def _value(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def _bin(v: Column, lo: float, width: float) -> Column:
    return F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(BINS - 1)).cast("int")


def column_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[int, float | None, float | None]]:
    """(count, min, max) of the non-null, non-NaN values of each column, in one pass."""
    row = df.agg(
        *[F.count(_value(c)).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.min(_value(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(_value(c)).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def exact_ranks(
    df: DataFrame,
    targets: dict[str, list[int]],
    gather_limit: int = 100_000,
    stats: dict[str, tuple[int, float | None, float | None]] | None = None,
) -> dict[tuple[str, int], float]:
    """Value of each 0-based rank among the non-null, non-NaN values of each column.

    ``targets`` maps a column to the ranks wanted; ranks must be below the
    column's count of values. Returns ``{(column, rank): value}``.
    """
    stats = stats or column_stats(df, list(targets))
    # Per target: chosen (lo, width, bin) levels, next (lo, width), values below the candidates.
    state: dict[tuple[str, int], dict] = {}
    result: dict[tuple[str, int], float] = {}
    for c, ranks in targets.items():
        n, lo, hi = stats[c]
        for r in ranks:
            if not 0 <= r < (n or 0):
                raise ValueError(f"rank {r} out of range for column {c!r}")
            if lo == hi:
                result[(c, r)] = lo
            else:
                state[(c, r)] = {"chain": [], "lo": lo, "width": hi / BINS - lo / BINS, "below": 0}

    def member(c: str, chain) -> Column:
        v = _value(c)
        cond = v.isNotNull()
        for lo, width, b in chain:
            cond = cond & (_bin(v, lo, width) == F.lit(b))
        return cond

    while state:
        active = list(state.items())
        exprs = []
        for t_id, ((c, _), st) in enumerate(active):
            v = _value(c)
            exprs.append(
                F.when(member(c, st["chain"]), F.struct(F.lit(t_id).alias("t"), _bin(v, st["lo"], st["width"]).alias("b"), v.alias("v")))
            )
        hist = (
            df.select(F.explode(F.array(*exprs)).alias("e"))
            .where(F.col("e").isNotNull())
            .groupBy("e.t", "e.b")
            .agg(F.count(F.lit(1)).alias("n"), F.min("e.v").alias("vmin"), F.max("e.v").alias("vmax"))
            .collect()
        )
        by_target: dict[int, list] = {}
        for row in hist:
            by_target.setdefault(row["t"], []).append(row)
        gather = []
        for t_id, (key, st) in enumerate(active):
            need = key[1] - st["below"]
            acc, chosen = 0, None
            for row in sorted(by_target.get(t_id, []), key=lambda r: r["b"]):
                if acc + row["n"] > need:
                    chosen = row
                    break
                acc += row["n"]
            if chosen is None:
                raise ValueError(f"rank {key[1]} not found for column {key[0]!r}")
            st["below"] += acc
            st["chain"].append((st["lo"], st["width"], chosen["b"]))
            if chosen["vmin"] == chosen["vmax"]:
                result[key] = chosen["vmin"]
                del state[key]
                continue
            width = chosen["vmax"] / BINS - chosen["vmin"] / BINS
            if chosen["n"] <= gather_limit or width <= 0 or chosen["vmin"] + width == chosen["vmin"]:
                gather.append(key)
            else:
                st["lo"], st["width"] = chosen["vmin"], width
        for key in gather:
            st = state.pop(key)
            v = _value(key[0])
            counts = df.select(v.alias("v")).where(member(key[0], st["chain"])).groupBy("v").count().orderBy("v").collect()
            ends = accumulate(r["count"] for r in counts)
            result[key] = next(r["v"] for r, end in zip(counts, ends, strict=True) if end > key[1] - st["below"])
    return result


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Median of the non-null values of each column (mean of the middle two for even counts).

    A column with no value gets ``None``.
    """
    stats = column_stats(df, cols)
    targets = {c: sorted({(n - 1) // 2, n // 2}) for c, (n, _, _) in stats.items() if n}
    values = exact_ranks(df, targets, stats=stats) if targets else {}
    out: dict[str, float | None] = {}
    for c in cols:
        n = stats[c][0]
        out[c] = None if not n else (values[(c, (n - 1) // 2)] + values[(c, n // 2)]) / 2.0
    return out


def exact_quantile(df: DataFrame, col: str, q: float) -> float:
    """The q-quantile of a column with linear interpolation between neighbouring ranks."""
    n = column_stats(df, [col])[col][0]
    pos = (n - 1) * q
    lo, hi = int(math.floor(pos)), int(math.ceil(pos))
    vals = exact_ranks(df, {col: sorted({lo, hi})})
    return vals[(col, lo)] + (vals[(col, hi)] - vals[(col, lo)]) * (pos - lo)


def approx_medians(df: DataFrame, cols: list[str], relative_error: float = 1e-4) -> dict[str, float | None]:
    """One-pass approximate medians (rank error at most ``relative_error * n``)."""
    accuracy = int(math.ceil(1.0 / relative_error))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}
