"""Row-level cleaning: typed ids, parsed grades, presence flags and dropout labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.cleaning import cast_id, normalize_lower, normalize_upper, parse_decimal
from retentio.operators.sqltext import cast_id_sql, lenient_present_sql, parse_decimal_sql, trim_sql

# Status texts that mark a dropout (after normalization) and an exact-text withdrawal.
DROPOUT_STATUS = "DESERTOR"
WITHDRAWN_STATUS = "Retirado"
# Attendance statuses counted as present under the lenient rule (after normalization),
# and the one exact text counted under the strict rule.
LENIENT_PRESENT = ("presente", "justificado")
STRICT_PRESENT = "Presente"


def present_lenient(status: Column | str) -> Column:
    """1 when the normalized status is present or excused; 0 otherwise, null included."""
    return F.when(normalize_lower(status).isin(*LENIENT_PRESENT), 1).otherwise(0)


def present_strict(status: Column | str) -> Column:
    """1 only for the exact stored text ``Presente``."""
    c = F.col(status) if isinstance(status, str) else status
    return F.when(c.eqNullSafe(F.lit(STRICT_PRESENT)), 1).otherwise(0)


def dropout_target(status_normalized: Column | str) -> Column:
    c = F.col(status_normalized) if isinstance(status_normalized, str) else status_normalized
    return F.when(c.eqNullSafe(F.lit(DROPOUT_STATUS)), 1).otherwise(0)


def withdrawn_target(status: Column | str) -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return F.when(c.eqNullSafe(F.lit(WITHDRAWN_STATUS)), 1).otherwise(0)


def cast_ids(grades: DataFrame, attendance: DataFrame) -> DataFrame:
    """Typed record and enrollment ids for every grade and attendance row."""
    g = grades.select(
        F.lit("grades").alias("source"),
        F.col("grade_id").alias("record_text"),
        F.col("enrollment_id").alias("enrollment_text"),
    )
    a = attendance.select(
        F.lit("attendance").alias("source"),
        F.col("attendance_id").alias("record_text"),
        F.col("enrollment_id").alias("enrollment_text"),
    )
    return g.unionByName(a).select(
        "source",
        "record_text",
        cast_id("record_text").alias("record_id"),
        "enrollment_text",
        cast_id("enrollment_text").alias("enrollment_id"),
    )


CAST_IDS_SQL = f"""
SELECT source, record_text, {cast_id_sql('record_text')} AS record_id,
       enrollment_text, {cast_id_sql('enrollment_text')} AS enrollment_id
FROM (
  SELECT 'grades' AS source, grade_id AS record_text, enrollment_id AS enrollment_text FROM grades
  UNION ALL
  SELECT 'attendance', attendance_id, enrollment_id FROM attendance
)
"""


def coerce_grades(grades: DataFrame) -> DataFrame:
    """Each grade text beside its parsed value (null unless a finite plain decimal)."""
    return grades.select(F.col("grade").alias("grade_text"), parse_decimal("grade").alias("grade"))


COERCE_GRADES_SQL = f"SELECT grade AS grade_text, {parse_decimal_sql('grade')} AS grade FROM grades"


def dropout_labels(students: DataFrame) -> DataFrame:
    """Normalized status with the dropout label, and the exact-text withdrawal label."""
    s = students.where(F.col("student_id").isNotNull())
    norm = normalize_upper("status")
    return s.select(
        "student_id",
        "status",
        norm.alias("status_normalized"),
        dropout_target(norm).alias("target"),
        withdrawn_target("status").alias("target_exact"),
    )


DROPOUT_LABELS_SQL = f"""
SELECT student_id, status, upper({trim_sql('status')}) AS status_normalized,
       CASE WHEN upper({trim_sql('status')}) = 'DESERTOR' THEN 1 ELSE 0 END AS target,
       CASE WHEN status = 'Retirado' THEN 1 ELSE 0 END AS target_exact
FROM students WHERE student_id IS NOT NULL
"""


def presence_flags(attendance: DataFrame) -> DataFrame:
    """Lenient (present or excused, any spelling) and strict (exact text) presence flags."""
    return attendance.select(
        "attendance_status",
        present_lenient("attendance_status").alias("present_lenient"),
        present_strict("attendance_status").alias("present_strict"),
    )


PRESENCE_FLAGS_SQL = f"""
SELECT attendance_status, {lenient_present_sql('attendance_status')} AS present_lenient,
       CASE WHEN attendance_status = 'Presente' THEN 1 ELSE 0 END AS present_strict
FROM attendance
"""
