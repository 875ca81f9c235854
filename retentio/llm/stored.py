"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retentio.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once and read back.

    What follows depends on the written files alone: lost executors don't repeat earlier steps,
    and plans of repeated joins don't grow.
    """
    path = work_dir(df.sparkSession, "stored") + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
