"""Data-quality profile of the raw tables, before any cleaning.

For every table: rows, duplicate rows (rows minus distinct rows, null equal to
null), null or unparsable keys, and repeated keys. Child tables also count
orphan references; grades also count unparsable and out-of-range grades. Each
count is one aggregate or one anti-join against distinct keys, so the profile
is a few passes regardless of table size or skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.cleaning import cast_id, parse_decimal
from retentio.operators.sqltext import cast_id_sql, parse_decimal_sql
from retentio.sources.tables import RawTables

KEYS = {"students": "student_id", "enrollments": "enrollment_id", "grades": "grade_id", "attendance": "attendance_id"}
GRADE_MIN, GRADE_MAX = 1.0, 7.0


def _key(df: DataFrame, name: str):
    c = F.col(KEYS[name])
    return cast_id(c) if dict(df.dtypes)[KEYS[name]] == "string" else c.cast("long")


def _rows(table: str, pairs: list[tuple[str, F.Column]], df: DataFrame) -> DataFrame:
    agg = df.agg(*[c.cast("long").alias(n) for n, c in pairs])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("check"), F.col(n).alias("bad_rows")) for n, _ in pairs])).alias("r")
    ).select("r.*")


def _basic(table: str, df: DataFrame) -> DataFrame:
    keyed = df.withColumn("_key", _key(df, table))
    dup = (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_rows"))
    )
    keys = (
        keyed.where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_key"))
    )
    base = _rows(
        table,
        [
            ("rows", F.count(F.lit(1))),
            ("null_key", F.count(F.when(F.col("_key").isNull(), 1))),
        ],
        keyed,
    )
    extra = [
        dup.select(F.lit(table).alias("table_name"), F.lit("duplicate_rows").alias("check"), F.col("duplicate_rows").cast("long").alias("bad_rows")),
        keys.select(F.lit(table).alias("table_name"), F.lit("repeated_key").alias("check"), F.col("repeated_key").cast("long").alias("bad_rows")),
    ]
    return reduce(DataFrame.unionByName, [base, *extra])


def _orphans(table: str, refs, parent_keys: DataFrame) -> DataFrame:
    # Counted first, so that the many rows of a busy reference don't meet in one task.
    counted = refs.where(F.col("_ref").isNotNull()).groupBy("_ref").agg(F.count(F.lit(1)).alias("_n"))
    missing = counted.join(parent_keys, F.col("_ref") == F.col("_pk"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("bad_rows")).select(
        F.lit(table).alias("table_name"), F.lit("orphan_ref").alias("check"), "bad_rows"
    )


def raw_quality_profile(tables: RawTables) -> DataFrame:
    """One row per (table_name, check) with the number of rows breaking the rule."""
    parts = [_basic(n, df) for n, df in tables.as_dict().items()]
    students = tables.students.select(F.col("student_id").alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    enrollments = tables.enrollments.select(F.col("enrollment_id").alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    parts.append(_orphans("enrollments", tables.enrollments.select(F.col("student_id").alias("_ref")), students))
    parts.append(_orphans("grades", tables.grades.select(cast_id("enrollment_id").alias("_ref")), enrollments))
    parts.append(_orphans("attendance", tables.attendance.select(cast_id("enrollment_id").alias("_ref")), enrollments))
    g = parse_decimal("grade")
    parts.append(
        _rows(
            "grades",
            [
                ("unparsable_grade", F.count(F.when(F.col("grade").isNotNull() & g.isNull(), 1))),
                ("out_of_range_grade", F.count(F.when((g < GRADE_MIN) | (g > GRADE_MAX), 1))),
            ],
            tables.grades,
        )
    )
    return reduce(DataFrame.unionByName, parts)


def _basic_sql(table: str, key_expr: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'rows' AS "check", count(*)::BIGINT AS bad_rows FROM {table}
UNION ALL SELECT '{table}', 'duplicate_rows', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT FROM {table}
UNION ALL SELECT '{table}', 'null_key', count(*) FILTER (WHERE {key_expr} IS NULL)::BIGINT FROM {table}
UNION ALL SELECT '{table}', 'repeated_key', (count({key_expr}) - count(DISTINCT {key_expr}))::BIGINT FROM {table}
"""


RAW_QUALITY_PROFILE_SQL = f"""
{_basic_sql('students', 'student_id')}
UNION ALL {_basic_sql('enrollments', 'enrollment_id')}
UNION ALL {_basic_sql('grades', cast_id_sql('grade_id'))}
UNION ALL {_basic_sql('attendance', cast_id_sql('attendance_id'))}
UNION ALL SELECT 'enrollments', 'orphan_ref', count(*)::BIGINT FROM enrollments e
  WHERE e.student_id IS NOT NULL AND e.student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)
UNION ALL SELECT 'grades', 'orphan_ref', count(*)::BIGINT FROM grades g
  WHERE {cast_id_sql('g.enrollment_id')} IS NOT NULL
    AND {cast_id_sql('g.enrollment_id')} NOT IN (SELECT enrollment_id FROM enrollments WHERE enrollment_id IS NOT NULL)
UNION ALL SELECT 'attendance', 'orphan_ref', count(*)::BIGINT FROM attendance a
  WHERE {cast_id_sql('a.enrollment_id')} IS NOT NULL
    AND {cast_id_sql('a.enrollment_id')} NOT IN (SELECT enrollment_id FROM enrollments WHERE enrollment_id IS NOT NULL)
UNION ALL SELECT 'grades', 'unparsable_grade', count(*) FILTER (WHERE grade IS NOT NULL AND {parse_decimal_sql('grade')} IS NULL)::BIGINT FROM grades
UNION ALL SELECT 'grades', 'out_of_range_grade',
  count(*) FILTER (WHERE {parse_decimal_sql('grade')} < 1 OR {parse_decimal_sql('grade')} > 7)::BIGINT FROM grades
"""

__all__ = ["RAW_QUALITY_PROFILE_SQL", "raw_quality_profile"]
