"""Stored tables: write DataFrames as Parquet and read them back with the same schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.session import work_dir


def store_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each table to ``out_dir/<name>`` and return the tables read back.

    The read uses the written schema, so names, order and types survive, nulls
    stay null and doubles are stored bit for bit.
    """
    out = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    return out


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in stored order (a preview or a fixed training slice)."""
    return df.limit(n)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared working folder and read back.

    Loops that build on earlier rounds stay cheap to plan, and lost executors don't repeat the rounds before.
    """
    path = work_dir(df.sparkSession, "rounds") + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
