"""Seeded, exact-size splits and folds that do not depend on partitioning or row order.

Every row gets a seeded 128-bit hash of its content. Rows are ranked by that
hash within their stratum, and a row's rank decides its split or fold. Ranking
never sorts a whole stratum in one task:

* identical rows are first collapsed into one (hash, count) entry, so a group of
  copies holding a large share of the table is one entry;
* entries are spread over 65,536 hash buckets; a bounded table of bucket counts
  gives each bucket its starting rank, and entries are ranked inside buckets;
* copies inside one entry take consecutive ranks through per-partition counts,
  so a hot group of copies is numbered by many tasks in parallel.

Which of several identical rows gets which rank is arbitrary, but identical
rows are interchangeable, so the output as a multiset is fixed by the seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16
# Largest number of strata whose counts may be gathered on the driver.
MAX_STRATA = 10_000


def _row_hashes(df: DataFrame, seed: int, key_cols: list[str]) -> list[Column]:
    """Two 64-bit hashes of the key columns and two of the whole row.

    Fractions count to the sixth decimal only: the last bits of an average depend on the
    order of summing. The offset keeps short decimals away from the steps' edges.
    """
    fractions = {c for c, kind in df.dtypes if kind in ("double", "float")}
    steady = lambda c: F.floor(F.col(c) * 1e6 + 0.37791).alias(c) if c in fractions else F.col(c)
    key_json = F.to_json(F.struct(*map(steady, key_cols)))
    row_json = F.to_json(F.struct(*map(steady, df.columns)))
    return [
        F.xxhash64(F.lit(seed), F.lit(1), key_json).alias("_k1"),
        F.xxhash64(F.lit(seed), F.lit(2), key_json).alias("_k2"),
        F.xxhash64(F.lit(seed), F.lit(3), row_json).alias("_r1"),
        F.xxhash64(F.lit(seed), F.lit(4), row_json).alias("_r2"),
    ]


_ORDER = ["_k1", "_k2", "_r1", "_r2"]


def ranked(df: DataFrame, seed: int, stratum: str | None = None, key_cols: list[str] | None = None) -> DataFrame:
    """Add ``_rank`` (0-based rank within the stratum in seeded hash order) and ``_stratum``.

    ``key_cols`` are the columns whose values decide the order (default: all);
    the remaining columns only break ties between rows equal on the key.
    """
    key_cols = key_cols or list(df.columns)
    s = F.col(stratum) if stratum else F.lit(0)
    hashed = df.select(
        "*",
        s.alias("_stratum"),
        *_row_hashes(df, seed, key_cols),
    )
    entry_key = ["_stratum", *_ORDER]
    entries = hashed.groupBy(*entry_key).agg(F.count(F.lit(1)).alias("_copies"))
    entries = entries.withColumn("_bucket", F.shiftright("_k1", 64 - BUCKET_BITS))

    bucket_counts = entries.groupBy("_stratum", "_bucket").agg(F.sum("_copies").alias("_bucket_rows"))
    by_stratum = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    bucket_start = bucket_counts.select(
        "_stratum", "_bucket", (F.sum("_bucket_rows").over(by_stratum) - F.col("_bucket_rows")).alias("_bucket_start")
    )
    in_bucket = Window.partitionBy("_stratum", "_bucket").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    starts = (
        entries.join(bucket_start, ["_stratum", "_bucket"])
        .select(
            *entry_key,
            "_copies",
            (F.col("_bucket_start") + F.sum("_copies").over(in_bucket) - F.col("_copies")).alias("_start"),
        )
    )

    joined = hashed.join(starts, entry_key)
    singles = joined.where(F.col("_copies") == 1).withColumn("_rank", F.col("_start"))

    # Groups of copies: number them by partition, then within each partition. The
    # copies are stored first, so partition ids come from a deterministic scan and a
    # re-run task numbers the same rows.
    copies = (
        joined.where(F.col("_copies") > 1)
        .checkpoint(eager=True)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    )
    per_part = copies.groupBy(*entry_key, "_pid").agg(F.count(F.lit(1)).alias("_in_part"))
    by_entry = Window.partitionBy(*entry_key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    part_start = per_part.select(
        *entry_key, "_pid", (F.sum("_in_part").over(by_entry) - F.col("_in_part")).alias("_part_start")
    )
    within = Window.partitionBy(*entry_key, "_pid").orderBy("_mid")
    numbered = copies.join(part_start, [*entry_key, "_pid"]).withColumn(
        "_rank", F.col("_start") + F.col("_part_start") + F.row_number().over(within) - 1
    )
    out_cols = [*df.columns, "_stratum", "_rank"]
    return singles.select(*out_cols).unionByName(numbered.select(*out_cols))


def largest_remainder_quotas(counts: dict, total: int) -> dict:
    """Share ``total`` among strata in proportion to ``counts``.

    Each stratum gets the floor of its exact share; the rows still missing go one
    each to the strata with the largest fractional parts, ties to the lower stratum.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: total * c / n for k, c in counts.items()}
    quota = {k: int(math.floor(v)) for k, v in exact.items()}
    missing = total - sum(quota.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - quota[k]), _sort_key(k)))
    for k in order[:missing]:
        quota[k] += 1
    return quota


def _stratum_counts(df: DataFrame, stratum: str | None) -> dict:
    s = F.col(stratum) if stratum else F.lit(0)
    rows = df.groupBy(s.alias("s")).count().limit(MAX_STRATA + 1).collect()
    if len(rows) > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} strata in {stratum!r}")
    return {r["s"]: r["count"] for r in rows}


def _sort_key(k):
    return (k is None, k)


def holdout_split(
    df: DataFrame,
    label_col: str | None = "target",
    test_fraction: float = 0.2,
    seed: int = 42,
    key_cols: list[str] | None = None,
    split_col: str = "split",
) -> DataFrame:
    """Mark exactly ceil(test_fraction * n) rows 'test' and the rest 'train'.

    With ``label_col`` the test rows are shared among classes by largest
    remainder; with ``label_col=None`` the split ignores classes (and the label
    should be left out of ``key_cols``).
    """
    counts = _stratum_counts(df, label_col)
    n = sum(counts.values())
    total = int(math.ceil(round(test_fraction * n, 9)))
    quotas = largest_remainder_quotas({k: counts[k] for k in sorted(counts, key=_sort_key)}, total)
    r = ranked(df, seed, label_col, key_cols)
    quota_col = F.lit(None).cast("long")
    for k, q in quotas.items():
        cond = F.col("_stratum").isNull() if k is None else (F.col("_stratum") == F.lit(k))
        quota_col = F.when(cond, F.lit(q)).otherwise(quota_col)
    if label_col is None:
        quota_col = F.lit(total)
    return r.select(
        *df.columns, F.when(F.col("_rank") < quota_col, "test").otherwise("train").alias(split_col)
    )


def stratified_folds(
    df: DataFrame, label_col: str = "target", k: int = 3, seed: int = 4242, fold_col: str = "fold"
) -> DataFrame:
    """Assign k folds so that within each class the fold sizes differ by at most one."""
    r = ranked(df, seed, label_col)
    return r.select(*df.columns, (F.col("_rank") % k).cast("int").alias(fold_col))
