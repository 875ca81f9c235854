"""Exact-size seeded splits and folds: sizes, quotas, stability, groups of copies."""

import math
from collections import Counter
from copy import copy

from retentio.operators.splits import holdout_split, largest_remainder_quotas, stratified_folds
from retentio.plans.features import student_features
from retentio.sources.tables import RawTables


def rows(n_pos=37, n_neg=311, copies=60):
    out = [(i, 1 if i < n_pos else 0, float(i % 7)) for i in range(n_pos + n_neg)]
    # A large group of identical rows, as a hot group of copies would be.
    out += [(9999, 0, 1.0)] * copies
    return out


def frame(spark, data, parts=4):
    return spark.createDataFrame(data, "student_id long, target int, x double").repartition(parts)


def test_sizes_and_class_quotas(spark):
    data = rows()
    out = holdout_split(frame(spark, data)).collect()
    n = len(data)
    test = [r for r in out if r["split"] == "test"]
    assert len(out) == n and len(test) == math.ceil(0.2 * n)
    counts = Counter(r[1] for r in data)
    quotas = largest_remainder_quotas(dict(sorted(counts.items())), math.ceil(0.2 * n))
    got = Counter(r["target"] for r in test)
    assert got == Counter(quotas)


def test_same_rows_whatever_the_partitioning(spark):
    data = rows()
    a = holdout_split(frame(spark, data, 2)).where("split = 'test'").collect()
    b = holdout_split(frame(spark, list(reversed(data)), 7)).where("split = 'test'").collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_seed_changes_membership(spark):
    df = frame(spark, rows())
    a = Counter(map(tuple, holdout_split(df, seed=1).where("split = 'test'").collect()))
    b = Counter(map(tuple, holdout_split(df, seed=2).where("split = 'test'").collect()))
    assert a != b


def test_unstratified_split_size(spark):
    df = frame(spark, rows())
    out = holdout_split(df, label_col=None, key_cols=["student_id", "x"]).collect()
    assert sum(r["split"] == "test" for r in out) == math.ceil(0.2 * len(out))


def test_folds_balanced_per_class(spark):
    out = stratified_folds(frame(spark, rows()), "target", 3, seed=7).collect()
    per = Counter((r["target"], r["fold"]) for r in out)
    for cls in (0, 1):
        sizes = [per[(cls, f)] for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_largest_remainder_ties_to_lower_class():
    assert largest_remainder_quotas({0: 1, 1: 1}, 1) == {0: 1, 1: 0}
    # 14 * 63 / 70 = 12.6 and 14 * 7 / 70 = 1.4: floors 12 and 1, the spare row goes to class 0.
    assert largest_remainder_quotas({0: 63, 1: 7}, 14) == {0: 13, 1: 1}


def test_split_survives_other_partitions_of_the_raw_grades(spark, sf0001):
    raw = RawTables.read(spark, sf0001)
    other = copy(raw)
    other.grades = raw.grades.repartition(23, "grade_id")
    splits = [Counter(holdout_split(student_features(t)).select("student_id", "target", "split").collect()) for t in (raw, other)]
    assert splits[0] == splits[1]
