"""Mix documents to target weights over a tree such as domain, language and source.

A budget of tokens flows from the root to the leaves. Siblings share their parent's budget by
weight; what one can't fill, its siblings take over, and only what all of them can't fill was
never given to their parent. A leaf that gets more than it holds is read in several epochs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Times that a document may be repeated.
MAX_EPOCHS = 4
#: Ranges of the shuffled order whose token sums are taken before single documents are looked at.
ORDER_RANGES = 4096
#: Weight of a name that its level's weights don't list.
OTHER_WEIGHT = 0.05

#: Sources by domain for a corpus that only names sources.
DOMAINS = {"crawl": ["src0"], "news": [f"src{n}" for n in range(1, 10)], "reference": [f"src{n}" for n in range(10, 20)]}
TARGETS = {"domain": {"crawl": 0.4, "news": 0.3, "reference": 0.3}, "lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}}


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    listed = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
    return F.coalesce(F.try_element_at(listed, F.col(level)), F.lit(OTHER_WEIGHT))


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column, epochs: int) -> DataFrame:
    """Give each leaf (one row, with its ``tokens``) a token ``budget``."""
    nodes = leaves.withColumn("room", F.col("tokens") * epochs)
    for level in levels:  # a name of weight 0 has no room, for its ancestors either
        nodes = nodes.withColumn(f"{level}_weight", _weight(level, weights.get(level, {})))
        nodes = nodes.withColumn("room", F.when(F.col(f"{level}_weight") > 0, F.col("room")).otherwise(0))
    nodes = nodes.withColumn("budget", F.least(budget, F.sum("room").over(Window.partitionBy(F.lit(1)))).cast("double"))
    for depth, level in enumerate(levels):
        siblings, own = list(levels[:depth]), list(levels[: depth + 1])
        node = nodes.groupBy(*own).agg(F.sum("room").alias("room"), F.first(f"{level}_weight").alias("weight"), F.first("budget").alias("given"))
        by_fill = Window.partitionBy(*(siblings or [F.lit(1)])).orderBy(F.col("room") / F.col("weight"), level)
        earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
        later = by_fill.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("given") - F.coalesce(F.sum("room").over(earlier), F.lit(0))
        # Siblings that fill up first come first; the fill level that fits all is the highest of these.
        node = node.where("weight > 0").withColumn("level", left / F.sum("weight").over(later))
        level_of_all = F.max("level").over(Window.partitionBy(*(siblings or [F.lit(1)])))
        node = node.select(*own, F.least("room", F.col("weight") * level_of_all).alias("granted"))
        nodes = nodes.join(node, own, "left").withColumn("budget", F.coalesce("granted", F.lit(0.0))).drop("granted")
    return nodes.select(*levels, "tokens", F.round("budget").cast("long").alias("budget"))


def mix(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    doc_id: str = "doc_id",
    text: str = "text",
    tokens: int | None = None,
    epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, how often to read each document, and keep those read at least once.

    ``tokens`` is the size of the mixture in words; by default as many as the input has. Every
    epoch of a leaf reads its documents once; the last one reads only the first documents of a
    seeded order that fit the rest of the budget. Null names are a group of their own (the empty
    name); texts without words cost nothing. Repeated rows are taken or left together.
    A column named ``copies`` is replaced.
    """
    names = [F.coalesce(F.col(level).cast("string"), F.lit("")).alias(level) for level in levels]
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    order = F.struct(F.xxhash64(key, F.lit(seed)).alias("hash"), key.alias("id"))
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")
    rows = docs.select(*names, order.alias("order"), size.alias("size"))
    span = (1 << 64) // ORDER_RANGES
    rows = rows.withColumn("range", F.floor(F.col("order.hash") / span))
    ranges = rows.groupBy(*levels, "range").agg(F.sum("size").alias("size"))
    leaves = ranges.groupBy(*levels).agg(F.sum("size").alias("tokens"))
    total = F.lit(tokens) if tokens is not None else F.sum("tokens").over(Window.partitionBy(F.lit(1)))
    plan = share_budget(leaves, levels, weights, total, epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1)
    plan = plan.select(*levels, whole.cast("int").alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest"))
    before = F.sum("size").over(Window.partitionBy(*levels).orderBy("range")) - F.col("size")
    # Only the range in which a leaf's budget ends is looked at document by document.
    ends = ranges.withColumn("before", before).join(plan, list(levels)).where("before <= rest and rest < before + size")
    within = F.sum("size").over(Window.partitionBy(*levels).orderBy("order"))
    fits = rows.join(ends.select(*levels, "range", "before", "rest"), [*levels, "range"]).withColumn("sum", F.col("before") + within)
    last = fits.where("sum <= rest").groupBy(*levels).agg(F.max("order").alias("last"))
    cut = plan.join(ends.select(*levels, "range"), list(levels), "left").join(last, list(levels), "left")
    cut = cut.select(F.struct(*levels).alias("leaf"), "whole", "range", "last")
    own_range = F.floor(F.col("order.hash") / span)
    partly = (own_range < F.col("range")) | F.coalesce((own_range == F.col("range")) & (F.col("order") <= F.col("last")), F.lit(False))
    picked = docs.select(F.struct("*").alias("doc"), F.struct(*names).alias("leaf"), order.alias("order")).join(cut, "leaf")
    copies = F.col("whole") + F.coalesce(partly, F.lit(False)).cast("int")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "copies"]
    return picked.withColumn("copies", copies).where("copies > 0").select(*kept, "copies")


def source_domain(source: str = "source") -> Column:
    """The domain of a source; sources in no list are ``other``."""
    known = F.create_map(*(F.lit(x) for domain, sources in DOMAINS.items() for s in sources for x in (s, domain)))
    return F.coalesce(F.try_element_at(known, F.col(source)), F.lit("other"))


def balanced_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to read, and how often, for the target shares of domains and languages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("domain", source_domain())
    return mix(docs, ["domain", "lang", "source"], TARGETS).select("doc_id", "domain", "lang", "source", "copies")
