"""Raw tables with declared schemas.

Keys of the fact tables stay text (they are exported as ``94.0``); they are
converted with :func:`retentio.functions.cast_id` where they are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STUDENTS_SCHEMA = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("national_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("entry_year", T.IntegerType()),
        T.StructField("program", T.StringType()),
        T.StructField("campus", T.StringType()),
    ]
)

ENROLLMENTS_SCHEMA = T.StructType(
    [
        T.StructField("enrollment_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("course_code", T.StringType()),
    ]
)

GRADES_SCHEMA = T.StructType(
    [
        T.StructField("grade_id", T.StringType()),
        T.StructField("enrollment_id", T.StringType()),
        T.StructField("evaluation_type", T.StringType()),
        T.StructField("evaluation_number", T.DoubleType()),
        T.StructField("grade", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("date", T.StringType()),
    ]
)

ATTENDANCE_SCHEMA = T.StructType(
    [
        T.StructField("attendance_id", T.StringType()),
        T.StructField("enrollment_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("attendance_status", T.StringType()),
        T.StructField("class_type", T.StringType()),
    ]
)

SCHEMAS = {
    "students": STUDENTS_SCHEMA,
    "enrollments": ENROLLMENTS_SCHEMA,
    "grades": GRADES_SCHEMA,
    "attendance": ATTENDANCE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class RawTables:
    """The four raw tables of one data set, read lazily with declared schemas."""

    def __init__(self, students: DataFrame, enrollments: DataFrame, grades: DataFrame, attendance: DataFrame):
        self.students = students
        self.enrollments = enrollments
        self.grades = grades
        self.attendance = attendance

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "RawTables":
        return cls(*(read_table(spark, tables_dir, n) for n in ("students", "enrollments", "grades", "attendance")))

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "students": self.students,
            "enrollments": self.enrollments,
            "grades": self.grades,
            "attendance": self.attendance,
        }
