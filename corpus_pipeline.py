"""Prepare a document table for training: one stage after another, each stored before the next.

Every stage takes the documents that the one before kept and returns the same columns; the last
one adds how often each document is to be read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import decontamination, language, mixing, near_duplicates, secret_scan
from retentio.session import work_dir

#: Share of the evidence that the predicted language needs.
LEAST_SCORE = 0.5


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language; fill in missing language labels."""
    model = language.train(docs)
    found = language.identify(docs.select(F.struct("*").alias("doc"), F.col("text")), model)
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    value = lambda c: F.coalesce(F.col("doc")[c], F.col("lang_pred")) if c == "lang" else F.col("doc")[c]
    return kept.select(*(value(c).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that are mostly made of them."""
    return _with_length(decontamination.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets by a mark."""
    return _with_length(secret_scan.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents, and how often to read each, for the target shares of domains and languages."""
    return mixing.mix(docs.withColumn("domain", mixing.source_domain()), ["domain", "lang", "source"], mixing.TARGETS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
