"""Monthly series, threshold counts and early warning, on small made-up rows and against reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from retentio.operators.thresholds import recall_curve
from retentio.plans import jobs
from tests.conftest import tables_dir

GRADES = "grade_id string, enrollment_id string, grade string, date string"
CLASSES = "attendance_id string, enrollment_id string, date string, attendance_status string"


def day(year, month):
    return dt.date(year, month, 1)


@pytest.mark.parametrize("partitions", [1, 8])
def test_recall_curve_matches_brute_force(spark, partitions):
    rows = [("a", (i * 37 % 101) / 101, int(i % 7 == 0)) for i in range(300)] + [("b", 0.5, 0), ("b", 0.5, 0), ("b", 1.0, 0), ("b", None, 1)]
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {tuple(r) for r in recall_curve(spark.createDataFrame(rows, "model string, probability double, target int")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = set()
    for model, threshold in {r[:2] for r in rows if r[1] is not None}:
        own = [r for r in rows if r[0] == model and r[1] is not None]
        flagged = [r[2] for r in own if r[1] >= threshold]
        ones = sum(r[2] for r in own)
        expected.add((model, threshold, len(flagged), sum(flagged), sum(flagged) / len(flagged), sum(flagged) / ones if ones else None))
    assert got == expected


def test_recall_curves_cover_the_test_part(spark):
    folder = tables_dir("sf0.001")
    rows = jobs.recall_curves(spark, folder).collect()
    test = jobs.holdout_split(spark, folder).where("split = 'test'").agg(F.count("*"), F.sum("target")).first()
    for model in ("random_forest", "boosted_trees", "logistic_regression", "svm_calibration", "knn_classify"):
        curve = sorted((-r.threshold, r.flagged, r.found) for r in rows if r.model == model)
        assert curve[-1][1:] == tuple(test)
        assert all(a[1] < b[1] and a[2] <= b[2] for a, b in zip(curve, curve[1:], strict=False))
