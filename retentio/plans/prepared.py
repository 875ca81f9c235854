"""The stored inputs every model job starts from.

Feature table, then a stratified seeded 80/20 split, then an encoding fitted on
the training part only. Each step is written as a table under one folder, so a
stopped job resumes from what is stored, lineage stays short, and every model
reads the encoded rows from Parquet instead of recomputing them.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators.encoding import FeatureEncoder, FeatureEncoderModel
from retentio.operators.splits import holdout_split
from retentio.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, student_features
from retentio.session import work_dir
from retentio.sources.tables import RawTables

DEFAULT_SEED = 42
ROWS_PER_FILE = 250_000


def _exists(spark: SparkSession, path: str) -> bool:
    """True when a stored step is complete: its success marker is written last."""
    fs, marker = _file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as Hadoop takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def save_stage(spark: SparkSession, stage, path: str) -> None:
    """Save an ML stage and then its success marker, so that a save cut short doesn't count as complete."""
    stage.write().overwrite().save(path)
    fs, marker = _file_system(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def table_versions(spark: SparkSession, tables_dir: str) -> tuple:
    """Names, sizes and times of the raw tables' files, which change when a table is rewritten."""
    found = []
    for name in ("students", "enrollments", "grades", "attendance"):
        fs, path = _file_system(spark, f"{tables_dir}/{name}.parquet")
        found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return tuple(sorted(found))


class Prepared:
    """Stored feature table, split parts, fitted encoder and encoded rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def features_path(self) -> str:
        return f"{self.root}/features"

    @property
    def split_path(self) -> str:
        return f"{self.root}/split"

    @property
    def encoder_path(self) -> str:
        return f"{self.root}/encoder"

    @property
    def encoded_path(self) -> str:
        return f"{self.root}/encoded"

    def features(self) -> DataFrame:
        return self.spark.read.parquet(self.features_path)

    def split(self) -> DataFrame:
        """All feature rows with their 'split' column ('train' or 'test')."""
        return self.spark.read.parquet(self.split_path)

    def part(self, name: str) -> DataFrame:
        return self.split().where(F.col("split") == name)

    def encoder(self) -> FeatureEncoderModel:
        return FeatureEncoderModel.load(self.encoder_path)

    def encoded(self, vector_col: str | None = "vec") -> DataFrame:
        """student_id, split, target, features (array) and, optionally, an ML vector column."""
        df = self.spark.read.parquet(self.encoded_path)
        if vector_col:
            df = df.withColumn(vector_col, array_to_vector("features"))
        return df


def prepare(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = DEFAULT_SEED
) -> Prepared:
    """Build (or resume) the stored feature table, split, encoder and encoded rows."""
    root = out_dir or work_dir(spark, "prepared")
    p = Prepared(spark, root)
    if not _exists(spark, p.features_path):
        student_features(RawTables.read(spark, tables_dir)).write.mode("overwrite").parquet(p.features_path)
    if not _exists(spark, p.split_path):
        holdout_split(p.features(), "target", 0.2, seed).write.mode("overwrite").partitionBy("split").parquet(
            p.split_path
        )
    if not _exists(spark, p.encoder_path):
        encoder = FeatureEncoder(numericCols=NUMERIC_FEATURES, categoricalCols=CATEGORICAL_FEATURES)
        save_stage(spark, encoder.fit(p.part("train")), p.encoder_path)
    if not _exists(spark, p.encoded_path):
        rows = p.encoder().transform(p.split()).select("student_id", "split", "target", "features")
        # Tree learners draw rows by position, so the stored order must not depend on earlier steps.
        parts = max(8, math.ceil(p.split().count() / ROWS_PER_FILE))
        rows.repartition(parts, "student_id").sortWithinPartitions("student_id", "target", "features").write.mode(
            "overwrite"
        ).parquet(p.encoded_path)
    return p


_PREPARED: dict[tuple, Prepared] = {}


def prepared_for(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> Prepared:
    """The prepared inputs for a table folder, built once per application and reused until a table changes."""
    key = (spark.sparkContext.applicationId, table_versions(spark, tables_dir), seed)
    if key not in _PREPARED:
        _PREPARED[key] = prepare(spark, tables_dir, seed=seed)
    return _PREPARED[key]
