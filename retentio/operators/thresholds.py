"""Counts at every alert threshold, for any number of thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recall_curve(scores: DataFrame, model: str = "model", probability: str = "probability", target: str = "target") -> DataFrame:
    """Per model and distinct probability: rows scored that high or higher, those of class 1 among them, precision and recall.

    Equal probabilities are counted together first. The rest are dealt out by range of model
    and probability; each range starts from the totals of the ranges before it, so no
    task has to hold a whole model. Rows without a probability take no part. Recall is null for a
    model without rows of class 1.
    """
    rows = scores.select(F.col(model).alias("model"), F.col(probability).cast("double").alias("threshold"), F.col(target).alias("target"))
    counts = rows.where("threshold is not null").groupBy("model", "threshold").agg(F.count("*").alias("rows"), F.count_if(F.col("target") == 1).alias("ones"))
    # Stored, as the ranges must be the same for the totals and for the rows.
    ranged = counts.repartitionByRange("model", F.desc("threshold")).withColumn("range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("model", "range").agg(F.sum("rows").alias("rows_before"), F.sum("ones").alias("ones_before"))
    every, earlier = Window.partitionBy("model"), Window.partitionBy("model").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c)
    # One row per model and range: as small as the number of partitions.
    starts = totals.select("model", "range", before("rows_before"), before("ones_before"), F.sum("ones_before").over(every).alias("all_ones"))
    falling = Window.partitionBy("model", "range").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranged.join(F.broadcast(starts), ["model", "range"]).select(
        "model",
        "threshold",
        (F.col("rows_before") + F.sum("rows").over(falling)).alias("flagged"),
        (F.col("ones_before") + F.sum("ones").over(falling)).alias("found"),
        "all_ones",
    )
    recall = F.when(F.col("all_ones") > 0, F.col("found") / F.col("all_ones"))
    return counted.select("model", "threshold", "flagged", "found", (F.col("found") / F.col("flagged")).alias("precision"), recall.alias("recall"))
