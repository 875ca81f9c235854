"""CSV exports and stored tables: exact round trips with awkward text."""

import glob
import math

from pyspark.sql import functions as F
from retentio.sources.storage import store_tables

# Made-up grade rows with commas, quotes, line breaks, padding and missing tokens.
ROWS = [
    ("1.0", "10.0", "Quiz, final", 1.0, ' 5.0 ', 10.0, '2021-03-02'),
    ("2.0", "10.0", 'say "hi"', None, "N/A", None, "line\nbreak"),
    (None, "", "NaN", 2.0, "nan", 20.0, "#N/A"),
    ("3.0", "11.0", "\ttab", 3.0, "null", float("nan"), "None"),
]


def test_store_tables_is_exact(spark, scratch):
    df = spark.createDataFrame([(1, 0.1 + 0.2, None), (1, 0.1 + 0.2, None), (2, None, "x")], "id long, v double, s string")
    back = store_tables(spark, {"t": df}, scratch)["t"]
    assert back.schema == df.schema
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert back.where(F.col("v") == 0.30000000000000004).count() == 2
