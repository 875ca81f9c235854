"""Feature encoding: exact medians, population scaling, sorted vocabularies, unseen categories."""

import numpy as np
from pyspark.sql import functions as F

from retentio.operators.encoding import FeatureEncoder, FeatureEncoderModel
from retentio.operators.quantiles import approx_medians, exact_medians, exact_ranks


def test_known_answer(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (4.0, None), (9.0, "b")], "x double, c string")
    m = FeatureEncoder(numericCols=["x"], categoricalCols=["c"]).fit(df)
    st = m.numeric_stats(spark).first()
    assert st["median"] == 3.0 and st["mean"] == 4.0 and abs(st["scale"] - 3.082207) < 1e-6
    cats = [(r["category"], r["position"]) for r in m.category_table(spark).orderBy("position").collect()]
    assert cats == [("a", 0), ("b", 1), ("missing", 2)]
    new = spark.createDataFrame([(None, "a"), (1.0, None), (1.0, "z")], "x double, c string")
    got = [r["features"] for r in m.transform(new).collect()]
    assert [g[1:] for g in got] == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]
    assert abs(got[0][0] - (3.0 - 4.0) / 3.0822070014844883) < 1e-12


def test_exact_median_matches_numpy_on_heavy_ties(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=5000), np.full(3000, 0.25), rng.integers(0, 3, 2000).astype(float)])
    for n in (len(vals), len(vals) - 1):
        df = spark.createDataFrame([(float(v),) for v in vals[:n]] + [(None,)], "x double").repartition(5)
        assert exact_medians(df, ["x"])["x"] == float(np.median(vals[:n]))


def test_exact_ranks_of_values_that_differ_in_the_last_bit(spark):
    near = [0.7, np.nextafter(0.7, 1), np.nextafter(np.nextafter(0.7, 1), 1)]
    column = F.element_at(F.array(*map(F.lit, map(float, near))), (F.col("id") % 3 + 1).cast("int"))
    df = spark.range(20_000).select(column.alias("x")).union(spark.createDataFrame([(-1.7e308,), (1.7e308,)], "x double"))
    ranks = [0, 1, 6667, 6668, 13_334, 13_335, 20_000, 20_001]
    expected = np.sort([near[i % 3] for i in range(20_000)] + [-1.7e308, 1.7e308])
    found = exact_ranks(df, {"x": ranks}, gather_limit=50)
    assert [found["x", r] for r in ranks] == [expected[r] for r in ranks]


def test_approx_median_rank_error(spark):
    vals = np.arange(10001, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    med = approx_medians(df, ["x"])["x"]
    assert abs(med - 5000) <= 0.001 * len(vals)


def test_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, None)], "k double, e double")
    m = FeatureEncoder(numericCols=["k", "e"]).fit(df)
    assert m.getOrDefault("numericCols") == ["k"] and m.getOrDefault("scales") == [1.0]


def test_save_and_load(spark, scratch):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a")], "x double, c string")
    m = FeatureEncoder(numericCols=["x"], categoricalCols=["c"]).fit(df)
    m.write().overwrite().save(f"{scratch}/enc")
    again = FeatureEncoderModel.load(f"{scratch}/enc")
    assert [r["features"] for r in again.transform(df).collect()] == [r["features"] for r in m.transform(df).collect()]
