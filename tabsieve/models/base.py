"""The common model interface used by the jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from tabsieve.models.training import training_set
from tabsieve.operators.features import FEATURE_COUNT, FeatureLayout, feature_records
from tabsieve.operators.thresholds import sweep_thresholds


class Model(ABC):
    """Base class for fitted models. Each model defines its input layout and how its scores are evaluated."""

    name: ClassVar[str]
    outputs: ClassVar[tuple[str, ...]]
    score_column: ClassVar[str]
    label_rule: ClassVar[str] = "exact"

    @classmethod
    @abstractmethod
    def layout_for(cls, feature_count: int = FEATURE_COUNT) -> FeatureLayout:
        """Return the layout of the training lines that this model type accepts."""

    @classmethod
    @abstractmethod
    def fit_records(cls, records: DataFrame, layout: FeatureLayout) -> Self:
        """Fit on a ``training_set``. Subclasses may accept hyperparameters as additional arguments."""

    @property
    @abstractmethod
    def feature_count(self) -> int:
        """The number of features the model was fitted on."""

    @abstractmethod
    def predict(self, records: DataFrame) -> DataFrame:
        """Add the ``outputs`` columns to parsed records."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save everything needed for scoring, overwriting any existing model."""

    @classmethod
    def fit(
        cls, lines: DataFrame, feature_count: int = FEATURE_COUNT, **params: object
    ) -> Self:
        """Fit on raw training lines."""
        layout = cls.layout_for(feature_count)
        with training_set(lines, layout) as records:
            return cls.fit_records(records, layout, **params)

    @property
    def layout(self) -> FeatureLayout:
        return self.layout_for(self.feature_count)

    def score(self, lines: DataFrame) -> DataFrame:
        """Parse raw lines and score every well-formed record, regardless of its label."""
        return self.predict(feature_records(lines, self.layout.for_scoring()))

    def report(self, predictions: DataFrame) -> DataFrame:
        """Evaluate this model's predictions at ten thresholds."""
        return sweep_thresholds(predictions, self.score_column, self.label_rule).drop(
            "lines"
        )
