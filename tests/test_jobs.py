"""Whole jobs on the smallest tables: the laws their outputs must obey."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from retentio.plans import jobs
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def small():
    return tables_dir("sf0.001")


def test_holdout_split_quotas(spark, small):
    rows = jobs.holdout_split(spark, small).collect()
    n = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    by_class = Counter(r["target"] for r in rows)
    want = {c: math.floor(len(test) * k / n) for c, k in by_class.items()}
    got = Counter(r["target"] for r in test)
    assert all(got[c] - want[c] in (0, 1) for c in by_class)


def test_classifier_outputs_follow_their_laws(spark, small):
    for name in ("random_forest", "boosted_trees", "logistic_regression"):
        for r in jobs.__dict__[name](spark, small).collect():
            assert 0.0 <= r["probability"] <= 1.0
            assert r["prediction"] == (1 if r["probability"] > 0.5 else 0)
    for r in jobs.kernel_svm(spark, small).collect():
        assert r["prediction"] == (1 if r["decision"] > 0 else 0)
    for r in jobs.knn_classify(spark, small).collect():
        assert 0 <= r["votes"] <= 5 and r["prediction"] == (1 if r["votes"] >= 3 else 0)
    cal = jobs.svm_calibration(spark, small).orderBy("decision").collect()
    probs = [r["probability"] for r in cal]
    assert all(0.0 < p < 1.0 for p in probs)
    assert probs == sorted(probs) or probs == sorted(probs, reverse=True)


def test_isolation_forest_flags_a_tenth_of_training_rows(spark, small):
    rows = jobs.isolation_forest(spark, small).where("split = 'train'").collect()
    flagged = sum(r["label"] == -1 for r in rows) / len(rows)
    assert 0.09 <= flagged <= 0.11 or len({r["score"] for r in rows}) < len(rows)


def test_gaussian_mixture_and_kmeans_laws(spark, small):
    for r in jobs.gaussian_mixture(spark, small).collect():
        assert 1 / 3 - 1e-9 <= r["probability"] <= 1 + 1e-9 and r["component"] in (0, 1, 2)
    assert jobs.kmeans(spark, small).select(F.count_distinct("cluster")).first()[0] <= 3


def test_model_roundtrip_predictions_agree(spark, small):
    rows = jobs.model_roundtrip(spark, small).collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)
    assert Counter(r["model"] for r in rows).most_common()[-1][1] == Counter(r["model"] for r in rows).most_common()[0][1]


def test_end_to_end_resumes_from_stored_steps(spark, small):
    import time

    from retentio.plans.prepared import prepare, prepared_for

    p = prepared_for(spark, small)
    jobs.classifier_leaderboard(spark, small)
    jobs.cluster_leaderboard(spark, small)
    jobs.policy_leaderboard(spark, small)
    start = time.time()
    again = prepare(spark, small, p.root)
    rows = jobs.retention_end_to_end(spark, small).collect()
    assert time.time() - start < 60
    assert again.split().count() == p.split().count()
    tables = Counter(r["metric_table"] for r in rows)
    assert tables == {"classifier_metrics": 24, "cluster_metrics": 10, "policy_metrics": 8}


def test_cluster_profile_adds_up(spark, small):
    features = jobs.prepared_for(spark, small).features()
    students, dropouts = features.agg(F.count("*"), F.sum("target")).first()
    rows = jobs.cluster_dropout_profile(spark, small).collect()
    for model in ("kmeans", "dbscan", "agglomerative_ward", "gaussian_mixture", "isolation_forest"):
        own = [r for r in rows if r["model"] == model]
        assert sum(r["students"] for r in own) == students and sum(r["dropouts"] for r in own) == dropouts
        assert all(r["dropout_share"] == r["dropouts"] / r["students"] for r in own)
        assert len({r["label"] for r in own}) == len(own)
