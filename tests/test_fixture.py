"""The hand-sized fixture: every null and repeat rule of both feature definitions."""

from retentio.plans.features import student_features, student_features_pooled
from retentio.operators.aggregates import pooled_grade_stats
from retentio.sources.tables import ENROLLMENTS_SCHEMA, GRADES_SCHEMA, ATTENDANCE_SCHEMA, STUDENTS_SCHEMA, RawTables


def fixture(spark) -> RawTables:
    """Made-up rows for the test, covering every null, repeat and spelling rule."""
    students = spark.createDataFrame(
        [(i, None, None, None, st, None, None, None)
         for i, st in [(1, "Regular"), (2, "  desertor "), (3, None), (4, "Retirado"), (None, "Desertor")]],
        STUDENTS_SCHEMA,
    )
    enrollments = spark.createDataFrame(
        [(10, 1, "A"), (11, 1, None), (12, 2, "A"), (13, 3, "B"), (None, 3, "C"), (14, 99, "A")], ENROLLMENTS_SCHEMA
    )
    g = [("1", "10", "4.0"), ("1", "10", "4.0"), ("2", "10", "7.0"), (None, "11", "2.0"), ("3", "11", "$4.6"),
         ("4", "12", "~1.9"), ("5", None, "6.0"), ("6", "14", "190.0")]
    grades = spark.createDataFrame([(a, b, None, None, c, None, None) for a, b, c in g], GRADES_SCHEMA)
    a = [("10", "Presente"), ("10", "  JUSTIFICADO "), ("10", "Tardanza"), ("10", None), ("11", "presente"),
         ("12", "Ausente"), (None, "Presente")]
    attendance = spark.createDataFrame([(None, e, None, s, None) for e, s in a], ATTENDANCE_SCHEMA)
    return RawTables(students, enrollments, grades, attendance)


COLS = ["student_id", "course_count", "grade_mean", "attendance_rate", "evaluation_count", "target"]


def rows(df):
    return sorted((tuple(r) for r in df.select(*COLS).collect()), key=lambda r: (r[0] is None, r[0] or 0))


def test_student_features_fixture(spark):
    got = rows(student_features(fixture(spark)))
    assert got == [
        (1, 2, 3.5, 0.75, 4, 0),
        (2, 1, None, 0.0, 0, 1),
        (3, 1, None, None, 0, 0),
        (4, None, None, None, None, 0),
    ]


def test_student_features_pooled_fixture(spark):
    got = rows(student_features_pooled(fixture(spark)))
    assert got == [
        (1, 1, 4.25, 0.2, 4, 0),
        (2, 1, None, 0.0, 1, 0),
        (3, 2, None, None, None, 0),
        (4, None, None, None, None, 1),
        (None, None, None, None, None, 0),
    ]


def test_pooled_counts_a_fact_once_per_matching_enrollment_row(spark):
    t = fixture(spark)
    doubled = t.enrollments.unionByName(spark.createDataFrame([(10, 1, "A")], ENROLLMENTS_SCHEMA))
    got = {r["student_id"]: (r["grade_mean"], r["evaluation_count"]) for r in pooled_grade_stats(doubled, t.grades).collect()}
    # Student 1: enrollment 10 now matches twice, so its three grade rows count twice.
    assert got[1][1] == 2 * 3 + 1
    assert abs(got[1][0] - (2 * (4 + 4 + 7) + 2.0) / 7) < 1e-12


def test_pooled_with_null_keys_matching(spark):
    got = rows(student_features_pooled(fixture(spark), match_null_keys=True))
    assert (3, 2, 6.0, 1.0, 1, 0) in got
    assert (1, 1, 4.25, 0.2, 4, 0) in got and (2, 1, None, 0.0, 1, 0) in got
