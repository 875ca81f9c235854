"""Per-enrollment and per-student roll-ups of the fact tables.

Every aggregate filters null group keys first and relies on Spark's partial
(map-side) aggregation, so a hot key such as enrollment 1, which holds about a
tenth of all grade rows, is reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.cleaning import cast_id, parse_decimal
from retentio.operators.labels import present_lenient, present_strict
from retentio.operators.sqltext import cast_id_sql, lenient_present_sql, parse_decimal_sql


def grade_stats(grades: DataFrame) -> DataFrame:
    """Mean and count of parsable grades per enrollment id."""
    return (
        grades.select(cast_id("enrollment_id").alias("enrollment_id"), parse_decimal("grade").alias("grade"))
        .where(F.col("enrollment_id").isNotNull())
        .groupBy("enrollment_id")
        .agg(F.avg("grade").alias("grade_mean"), F.count("grade").alias("grade_count"))
    )


GRADE_STATS_SQL = f"""
SELECT enrollment_id, avg(grade) AS grade_mean, count(grade) AS grade_count
FROM (SELECT {cast_id_sql('enrollment_id')} AS enrollment_id, {parse_decimal_sql('grade')} AS grade FROM grades)
WHERE enrollment_id IS NOT NULL
GROUP BY enrollment_id
"""


def attendance_stats(attendance: DataFrame) -> DataFrame:
    """Share of sessions present or excused, and sessions recorded, per enrollment id."""
    return (
        attendance.select(
            cast_id("enrollment_id").alias("enrollment_id"),
            present_lenient("attendance_status").alias("present"),
        )
        .where(F.col("enrollment_id").isNotNull())
        .groupBy("enrollment_id")
        .agg(F.avg("present").alias("attendance_rate"), F.count(F.lit(1)).alias("class_count"))
    )


ATTENDANCE_STATS_SQL = f"""
SELECT enrollment_id, avg(present) AS attendance_rate, count(*) AS class_count
FROM (SELECT {cast_id_sql('enrollment_id')} AS enrollment_id,
             {lenient_present_sql('attendance_status')} AS present FROM attendance)
WHERE enrollment_id IS NOT NULL
GROUP BY enrollment_id
"""


def enrollment_measures(enrollments: DataFrame, grades: DataFrame, attendance: DataFrame) -> DataFrame:
    """Every enrollment row with its grade and attendance summaries attached.

    Both summaries have one row per key, so left joins neither add nor lose rows.
    Enrollments without an id match nothing; they bypass the joins, where they
    would all meet in one task.
    """
    rows = enrollments.select("enrollment_id", "student_id", "course_code")
    matched = (
        rows.where(F.col("enrollment_id").isNotNull())
        .join(grade_stats(grades), "enrollment_id", "left")
        .join(attendance_stats(attendance), "enrollment_id", "left")
        .select(
            "enrollment_id",
            "student_id",
            "course_code",
            "grade_mean",
            "grade_count",
            "attendance_rate",
            "class_count",
        )
    )
    return matched.unionByName(rows.where(F.col("enrollment_id").isNull()), allowMissingColumns=True)


ENROLLMENT_MEASURES_SQL = f"""
SELECT e.enrollment_id, e.student_id, e.course_code, g.grade_mean, g.grade_count,
       a.attendance_rate, a.class_count
FROM enrollments e
LEFT JOIN ({GRADE_STATS_SQL}) g ON e.enrollment_id = g.enrollment_id
LEFT JOIN ({ATTENDANCE_STATS_SQL}) a ON e.enrollment_id = a.enrollment_id
"""


def student_rollup(measures: DataFrame) -> DataFrame:
    """One row per student: courses, mean of enrollment grade means, mean rate, evaluations.

    ``evaluation_count`` sums grade counts with null as 0, so a student whose
    enrollments have no parsable grade gets 0 rather than null.
    """
    return (
        measures.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.count("enrollment_id").alias("course_count"),
            F.avg("grade_mean").alias("grade_mean"),
            F.avg("attendance_rate").alias("attendance_rate"),
            F.coalesce(F.sum("grade_count"), F.lit(0).cast("long")).alias("evaluation_count"),
        )
    )


STUDENT_ROLLUP_SQL = f"""
SELECT student_id, count(enrollment_id) AS course_count, avg(grade_mean) AS grade_mean,
       avg(attendance_rate) AS attendance_rate,
       CAST(coalesce(sum(grade_count), 0) AS BIGINT) AS evaluation_count
FROM ({ENROLLMENT_MEASURES_SQL})
WHERE student_id IS NOT NULL
GROUP BY student_id
"""


def course_count(enrollments: DataFrame) -> DataFrame:
    """Enrollment rows that carry a course code, per student; codes are not made distinct."""
    return (
        enrollments.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.count("course_code").alias("course_count"))
    )


COURSE_COUNT_SQL = """
SELECT student_id, count(course_code) AS course_count
FROM enrollments WHERE student_id IS NOT NULL GROUP BY student_id
"""


def fact_student_join(enrollments: DataFrame, grades: DataFrame, attendance: DataFrame) -> DataFrame:
    """Every grade and attendance row paired with each enrollment row of equal, non-null id.

    A fact with no match gives no row; one matching two enrollment rows gives two.
    Skew on a hot enrollment is split at run time by adaptive skew-join handling.
    """
    facts = grades.select(
        F.lit("grade").alias("fact"),
        cast_id("enrollment_id").alias("enrollment_id"),
        F.col("grade_id").alias("fact_text"),
        F.col("grade").alias("value_text"),
    ).unionByName(
        attendance.select(
            F.lit("attendance").alias("fact"),
            cast_id("enrollment_id").alias("enrollment_id"),
            F.col("attendance_id").alias("fact_text"),
            F.col("attendance_status").alias("value_text"),
        )
    )
    owners = enrollments.select("enrollment_id", "student_id").where(F.col("enrollment_id").isNotNull())
    return facts.where(F.col("enrollment_id").isNotNull()).join(owners, "enrollment_id", "inner").select(
        "fact", "enrollment_id", "student_id", "fact_text", "value_text"
    )


FACT_STUDENT_JOIN_SQL = f"""
SELECT f.fact, f.enrollment_id, e.student_id, f.fact_text, f.value_text
FROM (
  SELECT 'grade' AS fact, {cast_id_sql('enrollment_id')} AS enrollment_id, grade_id AS fact_text,
         grade AS value_text FROM grades
  UNION ALL
  SELECT 'attendance', {cast_id_sql('enrollment_id')}, attendance_id, attendance_status FROM attendance
) f JOIN enrollments e ON f.enrollment_id = e.enrollment_id
"""


def _enrollment_owners(enrollments: DataFrame, match_null_keys: bool = False) -> DataFrame:
    """(enrollment_id, student_id, multiplicity) for rows with a student (and an enrollment id,
    unless null keys are to match each other)."""
    keep = F.col("student_id").isNotNull()
    if not match_null_keys:
        keep = keep & F.col("enrollment_id").isNotNull()
    return enrollments.where(keep).groupBy("enrollment_id", "student_id").agg(F.count(F.lit(1)).alias("multiplicity"))


def _join_owned(owners: DataFrame, per_enrollment: DataFrame, match_null_keys: bool) -> DataFrame:
    if not match_null_keys:
        return owners.join(per_enrollment, "enrollment_id", "inner")
    right = per_enrollment.withColumnRenamed("enrollment_id", "_eid")
    return owners.join(right, owners["enrollment_id"].eqNullSafe(right["_eid"]), "inner").drop("_eid")


def pooled_grade_stats(enrollments: DataFrame, grades: DataFrame, match_null_keys: bool = False) -> DataFrame:
    """Per student, the mean over all matched grade rows and the count of rows with a grade id.

    Equivalent to aggregating the grade rows of :func:`fact_student_join`, but the
    grade rows are first reduced per enrollment id and then weighted by how many
    enrollment rows carry that id, so the join never fans out fact rows.
    ``match_null_keys`` pairs facts without an enrollment id with enrollment rows
    without one, as a dataframe merge that treats null as a value would.
    """
    per_enrollment = (
        grades.select(
            cast_id("enrollment_id").alias("enrollment_id"),
            parse_decimal("grade").alias("grade"),
            F.col("grade_id"),
        )
        .where(F.col("enrollment_id").isNotNull() | F.lit(match_null_keys))
        .groupBy("enrollment_id")
        .agg(
            F.sum("grade").alias("grade_sum"),
            F.count("grade").alias("grade_n"),
            F.count("grade_id").alias("id_n"),
        )
    )
    m = F.col("multiplicity")
    return (
        _join_owned(_enrollment_owners(enrollments, match_null_keys), per_enrollment, match_null_keys)
        .groupBy("student_id")
        .agg(
            (F.sum(F.col("grade_sum") * m) / F.sum(F.col("grade_n") * m)).alias("grade_mean"),
            F.sum(F.col("id_n") * m).alias("evaluation_count"),
        )
        .select(
            "student_id",
            F.when(F.col("grade_mean").isNotNull() & ~F.isnan("grade_mean"), F.col("grade_mean")).alias(
                "grade_mean"
            ),
            F.col("evaluation_count").cast("long").alias("evaluation_count"),
        )
    )


POOLED_GRADE_STATS_SQL = f"""
SELECT student_id, avg({parse_decimal_sql('value_text')}) AS grade_mean, count(fact_text) AS evaluation_count
FROM ({FACT_STUDENT_JOIN_SQL}) WHERE fact = 'grade' AND student_id IS NOT NULL
GROUP BY student_id
"""


def pooled_attendance_rate(enrollments: DataFrame, attendance: DataFrame, match_null_keys: bool = False) -> DataFrame:
    """Per student, the share of matched attendance rows whose status is exactly ``Presente``."""
    per_enrollment = (
        attendance.select(
            cast_id("enrollment_id").alias("enrollment_id"),
            present_strict("attendance_status").alias("present"),
        )
        .where(F.col("enrollment_id").isNotNull() | F.lit(match_null_keys))
        .groupBy("enrollment_id")
        .agg(F.sum("present").alias("present_n"), F.count(F.lit(1)).alias("rows_n"))
    )
    m = F.col("multiplicity")
    return (
        _join_owned(_enrollment_owners(enrollments, match_null_keys), per_enrollment, match_null_keys)
        .groupBy("student_id")
        .agg((F.sum(F.col("present_n") * m) / F.sum(F.col("rows_n") * m)).alias("attendance_rate"))
    )


POOLED_ATTENDANCE_RATE_SQL = f"""
SELECT student_id, avg(CASE WHEN value_text = 'Presente' THEN 1.0 ELSE 0.0 END) AS attendance_rate
FROM ({FACT_STUDENT_JOIN_SQL}) WHERE fact = 'attendance' AND student_id IS NOT NULL
GROUP BY student_id
"""
