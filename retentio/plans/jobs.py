"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

Jobs that must store results write under a fresh folder inside the cluster's
shared checkpoint folder (see :func:`retentio.session.work_dir`) unless an
output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import aggregates as A
from retentio.operators import labels as L
from retentio.operators import monthly as MO
from retentio.operators import profile as PR
from retentio.operators import splits as S
from retentio.operators.quantiles import approx_medians
from retentio.plans import early_warning as EW
from retentio.plans import end_to_end as E2E
from retentio.plans import features as FT
from retentio.plans import models as M
from retentio.plans import policies as P
from retentio.plans import tuning as TU
from retentio.plans import unsupervised as U
from retentio.plans.features import NUMERIC_FEATURES, numeric_input
from retentio.plans.prepared import prepared_for
from retentio.session import work_dir
from retentio.sources.storage import first_rows, store_tables
from retentio.sources.tables import RawTables


FOLD_SEED = 4242


def _tables(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables.read(spark, tables_dir)


def cast_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return L.cast_ids(t.grades, t.attendance)


def coerce_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.coerce_grades(_tables(spark, tables_dir).grades)


def dropout_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.dropout_labels(_tables(spark, tables_dir).students)


def presence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.presence_flags(_tables(spark, tables_dir).attendance)


def grade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.grade_stats(_tables(spark, tables_dir).grades)


def attendance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.attendance_stats(_tables(spark, tables_dir).attendance)


def enrollment_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return A.enrollment_measures(t.enrollments, t.grades, t.attendance)


def student_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return A.student_rollup(A.enrollment_measures(t.enrollments, t.grades, t.attendance))


def course_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.course_count(_tables(spark, tables_dir).enrollments)


def fact_student_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return A.fact_student_join(t.enrollments, t.grades, t.attendance)


def pooled_grade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return A.pooled_grade_stats(t.enrollments, t.grades)


def pooled_attendance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return A.pooled_attendance_rate(t.enrollments, t.attendance)


def monthly_student_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free monthly grades and attendance of each student."""
    t = _tables(spark, tables_dir)
    return MO.monthly_student_series(t.enrollments, t.grades, t.attendance)


def student_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table, store it as Parquet and return the stored table."""
    out = out_dir or work_dir(spark, "student_features")
    path = f"{out}/student_features.parquet"
    FT.student_features(_tables(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dropout_rates_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropout share by programme, campus and entry year, to read model scores against."""
    return FT.dropout_rates(FT.student_features(_tables(spark, tables_dir)))


def student_features_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.student_features_pooled(_tables(spark, tables_dir))


# ---------------------------------------------------------------------------
# Splits, encoding and stored tables
# ---------------------------------------------------------------------------


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stratified seeded 80/20 split of the feature table; both parts are stored."""
    return prepared_for(spark, tables_dir).split().select("student_id", "target", "split")


def numeric_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric measures as doubles with missing values as 0, beside the label."""
    return numeric_input(prepared_for(spark, tables_dir).features())


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the tuning input that ignores classes."""
    df = numeric_input(prepared_for(spark, tables_dir).features())
    keys = [c for c in df.columns if c != "target"]
    return S.holdout_split(df, label_col=None, seed=42, key_cols=keys).select("student_id", "target", "split")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three stratified folds over the training part, with a seed other than the split's."""
    train = prepared_for(spark, tables_dir).part("train").drop("split")
    return S.stratified_folds(train, "target", 3, seed=FOLD_SEED).select("student_id", "target", "fold")


def numeric_fit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepared_for(spark, tables_dir)
    return p.encoder().numeric_stats(spark)


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepared_for(spark, tables_dir)
    return p.encoder().category_table(spark)


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_for(spark, tables_dir).encoded(None).select("student_id", "split", "features")


def median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass approximate training medians of the numeric features."""
    train = prepared_for(spark, tables_dir).part("train")
    meds = approx_medians(train, NUMERIC_FEATURES)
    rows = [(c, float(v)) for c, v in meds.items() if v is not None]
    return spark.createDataFrame(rows, "column_name string, median double")


def table_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the feature table and both split parts as Parquet and read them back."""
    p = prepared_for(spark, tables_dir)
    out = out_dir or work_dir(spark, "table_roundtrip")
    stored = store_tables(
        spark,
        {"features": p.features(), "train": p.part("train").drop("split"), "test": p.part("test").drop("split")},
        out,
    )
    return stored["features"]


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first n feature rows in stored order, as used for previews and a training slice."""
    return first_rows(prepared_for(spark, tables_dir).features(), n)


# ---------------------------------------------------------------------------
# Classifiers and model search
# ---------------------------------------------------------------------------


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree forest fitted on the training part; dropout probability for test rows."""
    return M.random_forest(prepared_for(spark, tables_dir))


def boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 rounds of log-loss boosting (depth 6, rate 0.3); dropout probability for test rows."""
    return M.boosted_trees(prepared_for(spark, tables_dir))


def kernel_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian-kernel SVM (C = 1) through random Fourier features; margins for test rows."""
    return M.kernel_svm(prepared_for(spark, tables_dir))


def svm_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel SVM margins turned into probabilities by a curve fitted on out-of-fold margins."""
    return M.svm_calibration(prepared_for(spark, tables_dir))


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1); dropout probability for test rows."""
    return M.logistic_regression(prepared_for(spark, tables_dir))


def knn_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority vote of the 5 nearest training rows, searched exactly."""
    return M.knn_classify(prepared_for(spark, tables_dir))


def knn_classify_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority vote of 5 neighbours found by probing the nearest k-means cells."""
    return M.knn_classify_approx(prepared_for(spark, tables_dir))


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropout-risk table for every student from the saved encoding and forest."""
    return M.batch_predict(prepared_for(spark, tables_dir))


def classifier_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy and macro metrics of six classifiers, written as one CSV file."""
    return M.classifier_leaderboard(prepared_for(spark, tables_dir))


def recall_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropouts found and false alarms of each classifier at every alert threshold."""
    return M.recall_curves(prepared_for(spark, tables_dir))


def early_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of dropout predictions from the first 1, 3, 6 and 12 months of each student's records."""
    return EW.early_warning(_tables(spark, tables_dir), prepared_for(spark, tables_dir))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of each saved-and-reloaded classifier beside those of the original."""
    return M.model_roundtrip(spark, prepared_for(spark, tables_dir), work_dir(spark, "model_roundtrip"))


def forest_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight forest settings cross-validated by macro F1 on the numeric features; best refitted."""
    return TU.forest_grid_search(prepared_for(spark, tables_dir))


def automl_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded search over encoding-plus-classifier pipelines; the best is refitted and saved."""
    return TU.automl_search(prepared_for(spark, tables_dir))


# ---------------------------------------------------------------------------
# Clustering and anomalies
# ---------------------------------------------------------------------------


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three k-means centres fitted on the training part; every row labelled with its distance."""
    return U.kmeans(prepared_for(spark, tables_dir))


def dbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density clusters (radius 0.5, five points) over all encoded rows; noise is -1."""
    return U.dbscan(prepared_for(spark, tables_dir))


def agglomerative_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward clustering of all encoded rows into three clusters."""
    return U.agglomerative_ward(prepared_for(spark, tables_dir))


def gaussian_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three full-covariance Gaussian components fitted on the training part; every row assigned."""
    return U.gaussian_mixture(prepared_for(spark, tables_dir))


def isolation_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolation scores for every row; the most isolated tenth of training rows marks anomalies."""
    return U.isolation_forest(prepared_for(spark, tables_dir))


def cluster_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label count and test-part silhouette for five clustering and anomaly models; one CSV file."""
    return U.cluster_leaderboard(prepared_for(spark, tables_dir))


def cluster_dropout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, dropout share and mean measures of every cluster and anomaly group."""
    return U.cluster_dropout_profile(prepared_for(spark, tables_dir))


def exploratory_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled exploratory table encoded on all rows, clustered three ways, anomalies counted."""
    return U.exploratory_clustering(FT.student_features_pooled(_tables(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Intervention policies
# ---------------------------------------------------------------------------


def softmax_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax intervention policy learned from match rewards, plain and ratio-clipped updates."""
    return P.softmax_policy(prepared_for(spark, tables_dir))


def action_value_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected match reward of each action per test student, acting greedily."""
    return P.action_value_policy(prepared_for(spark, tables_dir))


def continuous_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded real-valued intervention level maximizing the squared-error reward."""
    return P.continuous_policy(prepared_for(spark, tables_dir))


def policy_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean test reward of each learned policy; written as one CSV file."""
    return P.policy_leaderboard(prepared_for(spark, tables_dir))


# ---------------------------------------------------------------------------
# Data quality and the whole job
# ---------------------------------------------------------------------------


def raw_quality_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows breaking each basic data rule per raw table, stored as a table."""
    out = (out_dir or work_dir(spark, "raw_quality_profile")) + "/profile"
    PR.raw_quality_profile(_tables(spark, tables_dir)).coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def retention_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw tables to the three stored metric tables; long-form metrics.

    Steps found in ``out_dir`` are not repeated, so a run that was stopped goes on when started
    again with the same folder. Without one, the steps stored by this application are used.
    """
    return E2E.metrics_long(E2E.run(spark, tables_dir, out_dir or prepared_for(spark, tables_dir).root))


def model_comparison(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three stored metric tables as one ranking of comparable models."""
    return E2E.model_comparison(E2E.run(spark, tables_dir, out_dir or prepared_for(spark, tables_dir).root))
