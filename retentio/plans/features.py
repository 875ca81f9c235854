"""Per-student feature tables built from the four raw tables.

Two definitions are kept. :func:`student_features` is the one the models use:
grades and attendance are reduced per enrollment first, then rolled up per
student, with a normalized dropout label. :func:`student_features_pooled` is the
exploratory definition: measures pool all of a student's fact rows, presence
and the label use exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.cleaning import cast_id, normalize_upper, parse_decimal
from retentio.operators.aggregates import (
    COURSE_COUNT_SQL,
    POOLED_ATTENDANCE_RATE_SQL,
    POOLED_GRADE_STATS_SQL,
    STUDENT_ROLLUP_SQL,
    enrollment_measures,
    student_rollup,
)
from retentio.operators.labels import dropout_target, present_strict, withdrawn_target
from retentio.operators.sqltext import trim_sql
from retentio.sources.tables import RawTables

STUDENT_COLUMNS = ["student_id", "name", "national_id", "email", "status", "entry_year", "program", "campus"]
MEASURE_COLUMNS = ["course_count", "grade_mean", "attendance_rate", "evaluation_count"]
FEATURE_COLUMNS = STUDENT_COLUMNS + MEASURE_COLUMNS + ["target"]
NUMERIC_FEATURES = ["entry_year", "course_count", "grade_mean", "attendance_rate", "evaluation_count"]
CATEGORICAL_FEATURES = ["program", "campus"]


def student_features(tables: RawTables) -> DataFrame:
    """One row per student record with an id: the four measures and the dropout label.

    Plan: grades and attendance are aggregated per enrollment (partial
    aggregation absorbs hot enrollments), joined to the enrollment rows on the
    enrollment key, rolled up per student and joined to the students on the
    student key. A student with no enrollment row gets nulls in all measures.
    """
    students = tables.students.where(F.col("student_id").isNotNull()).withColumn(
        "status", normalize_upper("status")
    )
    rollup = student_rollup(enrollment_measures(tables.enrollments, tables.grades, tables.attendance))
    return students.join(rollup, "student_id", "left").select(
        *STUDENT_COLUMNS,
        *MEASURE_COLUMNS,
        dropout_target("status").alias("target"),
    )


STUDENT_FEATURES_SQL = f"""
SELECT s.student_id, s.name, s.national_id, s.email, upper({trim_sql('s.status')}) AS status,
       s.entry_year, s.program, s.campus, r.course_count, r.grade_mean, r.attendance_rate,
       r.evaluation_count,
       CASE WHEN upper({trim_sql('s.status')}) = 'DESERTOR' THEN 1 ELSE 0 END AS target
FROM students s LEFT JOIN ({STUDENT_ROLLUP_SQL}) r ON s.student_id = r.student_id
WHERE s.student_id IS NOT NULL
"""


def student_features_pooled(tables: RawTables, match_null_keys: bool = False) -> DataFrame:
    """One row per student record, null ids and repeats included, with pooled measures.

    A measure is null when the student has no rows of its kind; the label is 1
    when the stored status is exactly ``Retirado``. ``match_null_keys`` lets
    facts and enrollments without an enrollment id match each other.

    One plan: enrollment rows are grouped once per (enrollment, student) with
    their multiplicity and course-code count; grade and attendance rows are
    reduced per enrollment and joined to each other; a single per-student
    aggregate weights the per-enrollment sums by multiplicity. Fact rows are
    never fanned out, and hot enrollments are absorbed by partial aggregation.
    """
    keep = F.lit(True) if match_null_keys else F.col("enrollment_id").isNotNull()
    owners = (
        tables.enrollments.where(F.col("student_id").isNotNull())
        .groupBy("enrollment_id", "student_id")
        .agg(F.count(F.lit(1)).alias("m"), F.count("course_code").alias("codes"))
    )
    g = parse_decimal("grade")
    grades = (
        tables.grades.select(cast_id("enrollment_id").alias("enrollment_id"), g.alias("g"), "grade_id")
        .where(keep)
        .groupBy("enrollment_id")
        .agg(
            F.sum("g").alias("g_sum"),
            F.count("g").alias("g_n"),
            F.count("grade_id").alias("g_ids"),
            F.count(F.lit(1)).alias("g_rows"),
        )
    )
    attendance = (
        tables.attendance.select(
            cast_id("enrollment_id").alias("enrollment_id"), present_strict("attendance_status").alias("p")
        )
        .where(keep)
        .groupBy("enrollment_id")
        .agg(F.sum("p").alias("a_present"), F.count(F.lit(1)).alias("a_rows"))
    )
    if match_null_keys:
        facts = grades.join(attendance, grades["enrollment_id"].eqNullSafe(attendance["enrollment_id"]), "full")
        facts = facts.select(
            F.coalesce(grades["enrollment_id"], attendance["enrollment_id"]).alias("_eid"),
            F.coalesce(grades["enrollment_id"].isNull() & attendance["enrollment_id"].isNull(), F.lit(False)).alias("_null"),
            "g_sum", "g_n", "g_ids", "g_rows", "a_present", "a_rows",
        )
        cond = owners["enrollment_id"].eqNullSafe(facts["_eid"])
    else:
        facts = grades.join(attendance, "enrollment_id", "full").withColumnRenamed("enrollment_id", "_eid")
        cond = owners["enrollment_id"] == facts["_eid"]
    m = F.col("m")
    per_student = (
        owners.join(facts, cond, "left")
        .groupBy("student_id")
        .agg(
            F.sum("codes").alias("course_count"),
            F.sum(F.col("g_sum") * m).alias("_g_sum"),
            F.sum(F.col("g_n") * m).alias("_g_n"),
            F.sum(F.col("g_ids") * m).alias("_g_ids"),
            F.sum(F.col("g_rows") * m).alias("_g_rows"),
            F.sum(F.col("a_present") * m).alias("_a_present"),
            F.sum(F.col("a_rows") * m).alias("_a_rows"),
        )
        .select(
            "student_id",
            F.col("course_count").cast("long").alias("course_count"),
            F.when(F.col("_g_n") > 0, F.col("_g_sum") / F.col("_g_n")).alias("grade_mean"),
            F.when(F.col("_a_rows") > 0, F.col("_a_present") / F.col("_a_rows")).alias("attendance_rate"),
            F.when(F.col("_g_rows") > 0, F.col("_g_ids")).cast("long").alias("evaluation_count"),
        )
    )
    return tables.students.join(per_student, "student_id", "left").select(
        *STUDENT_COLUMNS, *MEASURE_COLUMNS, withdrawn_target("status").alias("target")
    )


STUDENT_FEATURES_POOLED_SQL = f"""
SELECT s.student_id, s.name, s.national_id, s.email, s.status, s.entry_year, s.program, s.campus,
       c.course_count, g.grade_mean, a.attendance_rate, g.evaluation_count,
       CASE WHEN s.status = 'Retirado' THEN 1 ELSE 0 END AS target
FROM students s
LEFT JOIN ({COURSE_COUNT_SQL}) c ON s.student_id = c.student_id
LEFT JOIN ({POOLED_GRADE_STATS_SQL}) g ON s.student_id = g.student_id
LEFT JOIN ({POOLED_ATTENDANCE_RATE_SQL}) a ON s.student_id = a.student_id
"""


def columns_of_type(df: DataFrame, kind: str, exclude=()) -> list[str]:
    """Names of the numeric (``kind="numeric"``) or text (``kind="text"``) columns, in table order."""
    wanted = T.NumericType if kind == "numeric" else T.StringType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted) and f.name not in exclude]


def numeric_input(features: DataFrame) -> DataFrame:
    """student_id, the numeric measures as doubles with null as 0 (unscaled), and target."""
    numeric = columns_of_type(features, "numeric", exclude=("student_id", "target"))
    return features.select(
        "student_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        "target",
    )


NUMERIC_MODEL_INPUT_SQL = f"""
SELECT student_id, {", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in NUMERIC_FEATURES)}, target
FROM ({STUDENT_FEATURES_SQL})
"""


#: Base rates per programme, campus and entry year over the feature table.
DROPOUT_RATES_SQL = f"""
WITH features AS ({STUDENT_FEATURES_SQL})
SELECT CASE GROUPING(program, campus, entry_year)
         WHEN 7 THEN 'all' WHEN 3 THEN 'program' WHEN 5 THEN 'campus' WHEN 6 THEN 'entry_year' ELSE 'program_campus_year' END AS grouping,
       program, campus, entry_year, COUNT(*) AS students, CAST(SUM(target) AS BIGINT) AS dropouts, SUM(target) / COUNT(*) AS dropout_share
FROM features
GROUP BY GROUPING SETS ((), (program), (campus), (entry_year), (program, campus, entry_year))
"""


def dropout_rates(features: DataFrame) -> DataFrame:
    """Students, dropouts and dropout share: in all, per programme, campus and entry year, and per combination.

    ``grouping`` says what a row covers; columns that it doesn't use are null.
    """
    program, campus, year = (F.col(c) for c in ("program", "campus", "entry_year"))
    sets = [[], [program], [campus], [year], [program, campus, year]]
    names = {7: "all", 3: "program", 5: "campus", 6: "entry_year", 0: "program_campus_year"}
    table = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    students, dropouts = F.count("*"), F.sum("target").cast("long")
    grouped = features.groupingSets(sets, program, campus, year).agg(
        F.grouping_id().cast("int").alias("id"), students.alias("students"), dropouts.alias("dropouts")
    )
    return grouped.select(
        table[F.col("id")].alias("grouping"), "program", "campus", "entry_year", "students", "dropouts", (F.col("dropouts") / F.col("students")).alias("dropout_share")
    )
