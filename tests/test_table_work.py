"""Cleaning, roll-ups and feature tables against their reference SQL."""

import pytest

from retentio.operators import aggregates as A
from retentio.operators import labels as L
from retentio.operators import profile as PR
from retentio.plans import features as FT
from retentio.sources.tables import RawTables
from tests.oracle import assert_same, duck

CASES = [
    ("cast_ids", lambda t: L.cast_ids(t.grades, t.attendance), L.CAST_IDS_SQL),
    ("coerce_grades", lambda t: L.coerce_grades(t.grades), L.COERCE_GRADES_SQL),
    ("dropout_labels", lambda t: L.dropout_labels(t.students), L.DROPOUT_LABELS_SQL),
    ("presence_flags", lambda t: L.presence_flags(t.attendance), L.PRESENCE_FLAGS_SQL),
    ("grade_stats", lambda t: A.grade_stats(t.grades), A.GRADE_STATS_SQL),
    ("attendance_stats", lambda t: A.attendance_stats(t.attendance), A.ATTENDANCE_STATS_SQL),
    (
        "enrollment_measures",
        lambda t: A.enrollment_measures(t.enrollments, t.grades, t.attendance),
        A.ENROLLMENT_MEASURES_SQL,
    ),
    (
        "student_rollup",
        lambda t: A.student_rollup(A.enrollment_measures(t.enrollments, t.grades, t.attendance)),
        A.STUDENT_ROLLUP_SQL,
    ),
    ("course_count", lambda t: A.course_count(t.enrollments), A.COURSE_COUNT_SQL),
    (
        "fact_student_join",
        lambda t: A.fact_student_join(t.enrollments, t.grades, t.attendance),
        A.FACT_STUDENT_JOIN_SQL,
    ),
    ("pooled_grade_stats", lambda t: A.pooled_grade_stats(t.enrollments, t.grades), A.POOLED_GRADE_STATS_SQL),
    (
        "pooled_attendance_rate",
        lambda t: A.pooled_attendance_rate(t.enrollments, t.attendance),
        A.POOLED_ATTENDANCE_RATE_SQL,
    ),
    ("student_features", FT.student_features, FT.STUDENT_FEATURES_SQL),
    ("student_features_pooled", FT.student_features_pooled, FT.STUDENT_FEATURES_POOLED_SQL),
    ("dropout_rates", lambda t: FT.dropout_rates(FT.student_features(t)), FT.DROPOUT_RATES_SQL),
    ("numeric_model_input", lambda t: FT.numeric_input(FT.student_features(t)), FT.NUMERIC_MODEL_INPUT_SQL),
    ("raw_quality_profile", PR.raw_quality_profile, PR.RAW_QUALITY_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, build, sql):
    from tests.conftest import tables_dir

    d = tables_dir(scale)
    assert_same(build(RawTables.read(spark, d)), duck(d), sql)


def test_orphans_are_counted_before_they_meet_their_parents(spark, capsys):
    refs = spark.createDataFrame([(1,)] * 30 + [(2,)] * 3 + [(None,)], "_ref long")
    found = PR._orphans("grades", refs, spark.createDataFrame([(1,), (5,)], "_pk long"))
    assert found.first()["bad_rows"] == 3
    found.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan[plan.index("LeftAnti") :]
