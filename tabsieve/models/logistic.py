"""Distributed logistic regression, fitted with MLlib's L-BFGS.

Scoring uses column expressions, which stay in generated code and avoid the per-row vector allocations of
MLlib's ``transform``.
"""

import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabsieve.functions.scores import (
    DECISION_THRESHOLD,
    decision,
    linear_margin,
    logistic_score,
    softmax,
)
from tabsieve.models.base import Model
from tabsieve.operators.features import FEATURE_COUNT, FeatureLayout
from tabsieve.operators.frames import create_literal_df
from tabsieve.sources.results import write_parquet
from tabsieve.sources.tables import read_saved_models

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
TOLERANCE = 1e-6
PENALTY = 0.01

# A single extreme outlier would overflow a feature's variance and corrupt the fit, so such features are scaled down
# to this magnitude. All models here are invariant to feature scale.
_FEATURE_LIMIT = 1e100


def _compute_feature_ranges(records: DataFrame, layout: FeatureLayout) -> np.ndarray:
    """Return one (min, max) row per feature, with NaN values if there are no records."""
    range_exprs = [f"array(min({name}), max({name}))" for name in layout.features]
    return np.array(records.selectExpr(*range_exprs).first(), float)


def _fit_pipeline(
    records: DataFrame, layout: FeatureLayout, ranges: np.ndarray, **params: object
) -> PipelineModel:
    """Fit a pipeline that assembles the feature columns and trains a logistic regression with ``params``."""
    max_abs = np.abs(ranges).max(axis=1)
    if np.isnan(max_abs).all():
        # MLlib cannot fit an empty dataset, so use a single all-zero placeholder record.
        log.warning(
            "There is no usable training line; the model will score all lines alike."
        )
        records = create_literal_df(
            records.sparkSession, [dict.fromkeys(layout.numbers, 0.0)]
        )

    stages = [VectorAssembler(inputCols=layout.features, outputCol="features")]
    if (max_abs > _FEATURE_LIMIT).any():
        scales = _FEATURE_LIMIT / np.maximum(max_abs, _FEATURE_LIMIT)
        stages.append(
            ElementwiseProduct(
                scalingVec=scales, inputCol="features", outputCol="scaled_features"
            )
        )
    features_col = stages[-1].getOutputCol()
    estimator = LogisticRegression(
        featuresCol=features_col, maxIter=MAX_ITERATIONS, tol=TOLERANCE, **params
    )

    pipeline = Pipeline(stages=[*stages, estimator]).fit(records)
    if pipeline.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        log.warning("The fit has not converged within %d iterations.", MAX_ITERATIONS)
    return pipeline


def _extract_weights(pipeline: PipelineModel) -> list[list[float]]:
    """Return the weights on the original feature scale: one list for a binomial model, otherwise one per class."""
    _, *scalers, classifier = pipeline.stages
    scales = math.prod(scaler.getScalingVec().toArray() for scaler in scalers)
    return (classifier.coefficientMatrix.toArray() * scales).tolist()


def build_weight_table(spark: SparkSession, terms: dict[str, float]) -> DataFrame:
    """Convert a model's ``terms`` to a DataFrame with ``term`` and ``weight`` columns."""
    return create_literal_df(
        spark, ({"term": term, "weight": weight} for term, weight in terms.items())
    )


@dataclass(frozen=True)
class PlainLogistic(Model):
    """Logistic regression with no intercept, regularisation or decision threshold.

    Input lines must have exactly the expected field count. The model is saved as one row that matches the
    ``saved_models`` schema and can be appended to that table.
    """

    weights: tuple[float, ...]

    name = "logistic_plain"
    outputs = ("score",)
    score_column = "score"
    label_rule = "truncated"

    @classmethod
    def layout_for(cls, feature_count: int = FEATURE_COUNT) -> FeatureLayout:
        return FeatureLayout(feature_count, allow_extra_fields=False, classes=(0, 1))

    @classmethod
    def fit_records(cls, records: DataFrame, layout: FeatureLayout) -> Self:
        # MLlib ignores constant features, but in a model without an intercept one acts as the bias term.
        # Fit an intercept in its place, then convert it to that feature's weight.
        ranges = _compute_feature_ranges(records, layout)
        bias_index = next(
            (index for index, (low, high) in enumerate(ranges) if low == high != 0),
            None,
        )
        pipeline = _fit_pipeline(
            records, layout, ranges, regParam=0.0, fitIntercept=bias_index is not None
        )
        (weights,), intercept = (
            _extract_weights(pipeline),
            pipeline.stages[-1].intercept,
        )
        if bias_index is not None and math.isfinite(intercept):
            weights[bias_index] = intercept / float(ranges[bias_index, 0])
        return cls(tuple(weights))

    @property
    def feature_count(self) -> int:
        return len(self.weights)

    @property
    def terms(self) -> dict[str, float]:
        return dict(zip(self.layout.features, self.weights))

    def predict(self, records: DataFrame) -> DataFrame:
        score = logistic_score(self.layout.features, lit(list(self.weights)), lit(0.0))
        return records.withColumn("score", score)

    def save(self, spark: SparkSession, path: str) -> None:
        row = {
            "model_id": time.time_ns(),
            "weights": list(self.weights),
            "intercept": 0.0,
            "threshold": lit(None).cast("double"),
            "kind": self.name,
        }
        write_parquet(create_literal_df(spark, [row]), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        rows = read_saved_models(spark, path).take(2)
        if len(rows) != 1 or rows[0].intercept != 0:
            raise ValueError(f"{path} does not hold a single model without intercept.")
        return cls(tuple(rows[0].weights))


@dataclass(frozen=True)
class _PipelineBackedModel(Model):
    """A model backed by an MLlib pipeline that includes feature assembly, so any Spark application can load it."""

    pipeline: PipelineModel

    @property
    def learner(self) -> LogisticRegressionModel:
        return self.pipeline.stages[-1]

    @property
    def feature_count(self) -> int:
        return self.learner.numFeatures

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().overwrite().save(path)


@dataclass(frozen=True)
class RidgeLogistic(_PipelineBackedModel):
    """Logistic regression with an intercept and an L2 penalty on the weights of the standardised features."""

    name = "logistic_ridge"
    outputs = ("prediction", "probability")
    score_column = "probability"

    @classmethod
    def layout_for(cls, feature_count: int = FEATURE_COUNT) -> FeatureLayout:
        return FeatureLayout(feature_count, classes=(0, 1))

    @classmethod
    def fit_records(
        cls, records: DataFrame, layout: FeatureLayout, penalty: float = PENALTY
    ) -> Self:
        return cls.fitter(records, layout)(penalty)

    @classmethod
    def fitter(
        cls, records: DataFrame, layout: FeatureLayout
    ) -> Callable[[float], Self]:
        """Return a function that fits a model for a given penalty. Feature ranges are computed once and reused."""
        ranges = _compute_feature_ranges(records, layout)
        return lambda penalty: cls(
            _fit_pipeline(records, layout, ranges, regParam=penalty, family="binomial")
        )

    @property
    def terms(self) -> dict[str, float]:
        """The intercept and weights on the original feature scale."""
        (weights,) = _extract_weights(self.pipeline)
        return {
            "intercept": self.learner.intercept,
            **dict(zip(self.layout.features, weights)),
        }

    def predict(self, records: DataFrame) -> DataFrame:
        intercept, *weights = self.terms.values()
        probability = logistic_score(self.layout.features, lit(weights), lit(intercept))
        prediction = decision(probability, lit(DECISION_THRESHOLD))
        return records.withColumns(
            {"prediction": prediction, "probability": probability}
        )


@dataclass(frozen=True)
class ThreeClassLogistic(_PipelineBackedModel):
    """L2-regularised multinomial logistic regression over no response (0), response (1) and hired (2)."""

    name = "logistic_three_class"
    outputs = ("p0", "p1", "p2", "prediction")
    score_column = "p1"

    @classmethod
    def layout_for(cls, feature_count: int = FEATURE_COUNT) -> FeatureLayout:
        return FeatureLayout(feature_count, classes=(0, 1, 2))

    @classmethod
    def fit_records(
        cls, records: DataFrame, layout: FeatureLayout, penalty: float = PENALTY
    ) -> Self:
        return cls(
            _fit_pipeline(
                records,
                layout,
                _compute_feature_ranges(records, layout),
                regParam=penalty,
                family="multinomial",
            )
        )

    def predict(self, records: DataFrame) -> DataFrame:
        class_coefficients = zip(
            _extract_weights(self.pipeline), self.learner.interceptVector.toArray()
        )
        # MLlib only fits classes up to the largest training label; higher classes get zero probability.
        margins = {f"margin{label}": lit(-math.inf) for label in self.layout.classes}
        for name, (weights, intercept) in zip(margins, class_coefficients):
            margins[name] = linear_margin(
                self.layout.features, lit(weights), lit(intercept)
            )
        p0, p1, p2 = map(col, ("p0", "p1", "p2"))
        return (
            records.withColumns(margins)
            .withColumns(
                dict(zip(("p0", "p1", "p2"), softmax([col(name) for name in margins])))
            )
            .withColumn(
                "prediction",
                when((p0 >= p1) & (p0 >= p2), 0.0).when(p1 >= p2, 1.0).otherwise(2.0),
            )
            .drop(*margins)
        )
