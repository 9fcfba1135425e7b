"""Gradient-boosted tree models for regression and binary classification."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit, sqrt, try_divide, when

from tabsieve.functions.scores import DECISION_THRESHOLD, decision, sigmoid
from tabsieve.models.base import Model
from tabsieve.models.boosting import BoostingParams, fit_forest, fit_forests
from tabsieve.models.forest import Forest
from tabsieve.models.trees import log_loss_derivatives, squared_error_derivatives
from tabsieve.operators.features import FEATURE_COUNT, FeatureLayout
from tabsieve.operators.frames import create_literal_df
from tabsieve.sources.results import write_parquet
from tabsieve.sources.scratch import checkpoint_eagerly

DEFAULT_BOOSTING_PARAMS = BoostingParams()

# Sums of squares of labels below this power of two cannot overflow.
_SAFE_EXPONENT = 400


def _compute_label_scale(max_abs_label: float | None) -> float:
    """Return a label scale factor that avoids underflow and overflow. It is a power of two, so division is exact."""
    exponent = math.frexp(max_abs_label or 1.0)[1]
    return math.ldexp(1.0, exponent - min(max(exponent, 1), _SAFE_EXPONENT))


@dataclass(frozen=True)
class _BoostedModelBase(Model):
    """Base class for boosted models, saved as one row per node with the model's ``kind`` and ``feature_count``."""

    forest: Forest

    @property
    def feature_count(self) -> int:
        return len(self.forest.features)

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {"kind": lit(self.name), "feature_count": lit(self.feature_count)}
        write_parquet(self.forest.nodes(spark).withColumns(metadata).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. The node count is bounded by the hyperparameters, not the data size."""
        nodes = spark.read.parquet(path).toArrow().to_pylist()
        return cls(
            Forest.from_nodes(cls.layout_for(nodes[0]["feature_count"]).features, nodes)
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank features by total split gain, measured as the error reduction on each tree's training rows."""
        split_counts = Counter()
        gains = dict.fromkeys(self.forest.features, 0.0)
        for split in self.forest.splits():
            feature = self.forest.features[split.feature]
            split_counts[feature] += 1
            gains[feature] += split.gain
        ranked = (
            {
                "place": rank,
                "feature": feature,
                "splits": split_counts[feature],
                "error_reduction": gains[feature],
            }
            for rank, feature in enumerate(
                sorted(gains, key=gains.get, reverse=True), start=1
            )
        )
        gain_fraction = try_divide("error_reduction", lit(sum(gains.values())))
        unscaled_gain = col("error_reduction") * self.forest.unit * self.forest.unit
        return (
            create_literal_df(spark, ranked)
            .withColumn("share", gain_fraction)
            .withColumn("error_reduction", unscaled_gain)
        )


@dataclass(frozen=True)
class BoostedTrees(_BoostedModelBase):
    """Squared-error regression on arbitrary labels. Predictions are not restricted to [0, 1]."""

    name = "boosted_trees"
    outputs = ("prediction",)
    score_column = "prediction"

    @classmethod
    def layout_for(cls, feature_count: int = FEATURE_COUNT) -> FeatureLayout:
        return FeatureLayout(feature_count)

    @classmethod
    def fit_records(
        cls,
        records: DataFrame,
        layout: FeatureLayout,
        boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    ) -> Self:
        return cls.fit_rates(records, layout, boosting, [boosting.learning_rate])[0]

    @classmethod
    def fit_rates(
        cls,
        records: DataFrame,
        layout: FeatureLayout,
        boosting: BoostingParams,
        learning_rates: Sequence[float],
    ) -> list[Self]:
        """Fit one model per learning rate, using the same number of passes as a single ``fit_records`` call."""
        train_df = records.filter(~boosting.is_held_out())
        label_scale = _compute_label_scale(*train_df.agg(F.max(F.abs("label"))).first())
        scaled_df = train_df.withColumn("label", col("label") / label_scale)
        mean = scaled_df.agg(avg("label")).first()[0] or 0.0
        forests = fit_forests(
            scaled_df,
            layout.features,
            mean,
            squared_error_derivatives,
            boosting,
            learning_rates,
        )
        return [cls(forest.scaled(label_scale)) for forest in forests]

    def predict(self, records: DataFrame) -> DataFrame:
        return records.withColumn("prediction", self.forest.margin())

    def learning_curve(
        self, records: DataFrame, boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS
    ) -> DataFrame:
        """RMSE after each number of ``trees``, on the fitted and on the held-out training records.

        It is computed now, in one pass, so that it can outlive the cache of a ``training_set``.
        """
        is_held_out = boosting.is_held_out()
        abs_label = F.abs("label")
        scales = [
            _compute_label_scale(max_abs)
            for max_abs in records.agg(
                F.max(when(~is_held_out, abs_label)), F.max(abs_label)
            ).first()
        ]

        def rmse(condition: str, scale: float) -> Column:
            mse_expr = f"try_divide(sum(squared_error) FILTER (WHERE {condition}), sum(lines) FILTER (WHERE {condition}))"
            return sqrt(expr(mse_expr)) * scale

        return checkpoint_eagerly(
            self.forest.squared_errors(records, is_held_out, scales)
            .groupBy("trees")
            .agg(
                F.sum("lines").alias("line_count"),
                expr("sum(lines) FILTER (WHERE held_out)").alias("holdout_count"),
                rmse("NOT held_out", scales[0]).alias("fit_rmse"),
                rmse("held_out", scales[1]).alias("holdout_rmse"),
            )
        )


@dataclass(frozen=True)
class BoostedClassifier(_BoostedModelBase):
    """Gradient-boosted trees fitted with log loss on labels 0 and 1 to predict a probability."""

    name = "boosted_classifier"
    outputs = ("probability", "prediction")
    score_column = "probability"

    @classmethod
    def layout_for(cls, feature_count: int = FEATURE_COUNT) -> FeatureLayout:
        return FeatureLayout(feature_count, classes=(0, 1))

    @classmethod
    def fit_records(
        cls,
        records: DataFrame,
        layout: FeatureLayout,
        boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    ) -> Self:
        train_df = records.filter(~boosting.is_held_out())
        negatives, positives = train_df.agg(
            *(count_if(col("label") == c) for c in layout.classes)
        ).first()
        # Add-one smoothing keeps the log odds finite when a class is empty.
        log_odds = math.log((positives + 1) / (negatives + 1))
        return cls(
            fit_forest(
                train_df, layout.features, log_odds, log_loss_derivatives, boosting
            )
        )

    def predict(self, records: DataFrame) -> DataFrame:
        scored = records.withColumn("probability", sigmoid(self.forest.margin()))
        return scored.withColumn(
            "prediction", decision(col("probability"), lit(DECISION_THRESHOLD))
        )
