"""Feature encoding fitted on training rows and applied unchanged to any rows.

Numeric columns: fill gaps with the training median, then subtract the mean and
divide by the population standard deviation of the filled values (1 when that is
0). Categorical columns: a null becomes a fixed token, and each training category,
in ascending code-point order, gets one 0/1 slot; an unseen category gives zeros.

The fitted state is a few numbers per column and one vocabulary per categorical
column. :class:`FeatureEncoder` is a Spark ML ``Estimator``; its model is
saved and loaded like any other ML stage and evaluates as plain column
arithmetic, so encoding stays inside code generation.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.quantiles import approx_medians, exact_medians

MISSING_TOKEN = "missing"
# Largest vocabulary a categorical column may have; the vocabulary is model state.
MAX_CATEGORIES = 100_000


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns", TypeConverters.toListString)
    missingToken = Param(Params._dummy(), "missingToken", "text standing for a null category", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "array<double> output column", TypeConverters.toString)
    vectorCol = Param(Params._dummy(), "vectorCol", "optional ML vector output column", TypeConverters.toString)
    medianMode = Param(Params._dummy(), "medianMode", "'exact' or 'approx'", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(
            numericCols=[],
            categoricalCols=[],
            missingToken=MISSING_TOKEN,
            outputCol="features",
            vectorCol="",
            medianMode="exact",
        )


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Median-impute and standardize numeric columns, one-hot encode categorical ones."""

    @keyword_only
    def __init__(
        self,
        *,
        numericCols=None,
        categoricalCols=None,
        missingToken=MISSING_TOKEN,
        outputCol="features",
        vectorCol="",
        medianMode="exact",
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "FeatureEncoderModel":
        numeric = [c for c in self.getOrDefault("numericCols") if c in df.columns]
        categorical = [c for c in self.getOrDefault("categoricalCols") if c in df.columns]
        token = self.getOrDefault("missingToken")
        mode = self.getOrDefault("medianMode")
        medians = (exact_medians if mode == "exact" else approx_medians)(df, numeric) if numeric else {}
        kept = [c for c in numeric if medians.get(c) is not None]
        means, scales = [], []
        if kept:
            filled = [F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c]))) for c in kept]
            row = df.agg(
                *[F.avg(x).alias(f"m{i}") for i, x in enumerate(filled)],
                *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)],
            ).first()
            means = [float(row[f"m{i}"]) for i in range(len(kept))]
            scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(kept))]
        vocab = [[] for _ in categorical]
        if categorical:
            pairs = df.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(i).alias("i"), F.coalesce(F.col(c).cast("string"), F.lit(token)).alias("v"))
                            for i, c in enumerate(categorical)
                        ]
                    )
                ).alias("p")
            ).select("p.i", "p.v")
            values = pairs.distinct().limit(MAX_CATEGORIES * len(categorical) + 1).collect()
            if len(values) > MAX_CATEGORIES * len(categorical):
                raise ValueError(f"more than {MAX_CATEGORIES} categories in a column of {categorical}")
            for r in values:
                vocab[r["i"]].append(r["v"])
            vocab = [sorted(v) for v in vocab]
            for c, v in zip(categorical, vocab):
                if len(v) > MAX_CATEGORIES:
                    raise ValueError(f"column {c!r} has more than {MAX_CATEGORIES} categories")
        model = FeatureEncoderModel(
            numericCols=kept,
            medians=[float(medians[c]) for c in kept],
            means=means,
            scales=scales,
            categoricalCols=categorical,
            categories=vocab,
            missingToken=token,
            outputCol=self.getOrDefault("outputCol"),
            vectorCol=self.getOrDefault("vectorCol"),
        )
        return model


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted encoding: medians, means and scales per numeric column, vocabularies per categorical one."""

    medians = Param(Params._dummy(), "medians", "training medians", TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "means after filling", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "population deviations after filling", TypeConverters.toListFloat)
    categories = Param(Params._dummy(), "categories", "sorted vocabulary per categorical column", TypeConverters.identity)

    @keyword_only
    def __init__(
        self,
        *,
        numericCols=None,
        medians=None,
        means=None,
        scales=None,
        categoricalCols=None,
        categories=None,
        missingToken=MISSING_TOKEN,
        outputCol="features",
        vectorCol="",
    ):
        super().__init__()
        self._setDefault(medians=[], means=[], scales=[], categories=[])
        self._set(**self._input_kwargs)

    def slot_names(self) -> list[str]:
        names = list(self.getOrDefault("numericCols"))
        for c, vocab in zip(self.getOrDefault("categoricalCols"), self.getOrDefault("categories")):
            names += [f"{c}={v}" for v in vocab]
        return names

    def feature_exprs(self):
        token = self.getOrDefault("missingToken")
        slots = []
        for c, med, mean, scale in zip(
            self.getOrDefault("numericCols"),
            self.getOrDefault("medians"),
            self.getOrDefault("means"),
            self.getOrDefault("scales"),
        ):
            x = F.coalesce(F.col(c).cast("double"), F.lit(med))
            slots.append((x - F.lit(mean)) / F.lit(scale))
        for c, vocab in zip(self.getOrDefault("categoricalCols"), self.getOrDefault("categories")):
            v = F.coalesce(F.col(c).cast("string"), F.lit(token))
            slots += [F.when(v == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0)) for cat in vocab]
        return slots

    def _transform(self, df: DataFrame) -> DataFrame:
        out = df.withColumn(self.getOrDefault("outputCol"), F.array(*self.feature_exprs()).cast("array<double>"))
        vec = self.getOrDefault("vectorCol")
        if vec:
            out = out.withColumn(vec, array_to_vector(F.col(self.getOrDefault("outputCol"))))
        return out

    def numeric_stats(self, spark) -> DataFrame:
        """One row per kept numeric column: column_name, median, mean, scale."""
        rows = list(
            zip(
                self.getOrDefault("numericCols"),
                self.getOrDefault("medians"),
                self.getOrDefault("means"),
                self.getOrDefault("scales"),
            )
        )
        return spark.createDataFrame(rows, "column_name string, median double, mean double, scale double")

    def category_table(self, spark) -> DataFrame:
        """One row per categorical column and category with its 0-based position."""
        rows = [
            (c, v, i)
            for c, vocab in zip(self.getOrDefault("categoricalCols"), self.getOrDefault("categories"))
            for i, v in enumerate(vocab)
        ]
        return spark.createDataFrame(rows, "column_name string, category string, position int")
