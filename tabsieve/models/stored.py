"""Scoring with the logistic models in a ``saved_models`` table."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lit,
    sequence,
    size,
    struct,
)
from pyspark.sql.types import ArrayType

from tabsieve.functions.chance import stable_random
from tabsieve.functions.scores import decision, logistic_score
from tabsieve.operators.features import DEFAULT_LAYOUT, FeatureLayout, feature_records

# Up to this many models are inlined in the query as literals to avoid a shuffle during scoring.
MAX_INLINE_MODELS = 100


def _matches_layout(layout: FeatureLayout) -> Column:
    return size("weights") == layout.feature_count


def get_latest_compatible_model(
    saved_models: DataFrame, layout: FeatureLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the row with the highest ``model_id`` among models with one weight per feature, if any."""
    return (
        saved_models.filter(_matches_layout(layout)).orderBy(desc("model_id")).limit(1)
    )


class StoredModels:
    """The compatible models in a ``saved_models`` table: those with one weight per feature in the layout."""

    def __init__(
        self, saved_models: DataFrame, layout: FeatureLayout = DEFAULT_LAYOUT
    ) -> None:
        self.layout = layout
        self._rows = saved_models.filter(_matches_layout(layout))
        self._inlined = None
        model_rows = self._rows.take(MAX_INLINE_MODELS + 1)
        if len(model_rows) <= MAX_INLINE_MODELS:
            model_literals = array(
                [struct([lit(value) for value in model]) for model in model_rows]
            )
            self._inlined = inline(model_literals.cast(ArrayType(saved_models.schema)))
            self._rows = saved_models.sparkSession.range(1, numPartitions=1).select(
                self._inlined
            )

    @classmethod
    def newest(
        cls, saved_models: DataFrame, layout: FeatureLayout = DEFAULT_LAYOUT
    ) -> Self:
        """Return a snapshot of the compatible model with the highest ``model_id``, if any."""
        return cls(get_latest_compatible_model(saved_models, layout), layout)

    @property
    def ids(self) -> DataFrame:
        return self._rows.select("model_id")

    def signatures(self) -> list[str]:
        """Return each model's ID and content hash, so a later run can check that the model is unchanged."""
        return [
            row[0]
            for row in self._rows.selectExpr(
                "model_id || '-' || hex(xxhash64(*))"
            ).collect()
        ]

    def score(self, lines: DataFrame) -> DataFrame:
        """Return one scored row per model and valid line. Each line is parsed once, regardless of the model count."""
        score = logistic_score(self.layout.features, col("weights"), col("intercept"))
        return (
            self._with_each_model(feature_records(lines, self.layout))
            .withColumn("score", score)
            .withColumn("prediction", decision(col("score"), col("threshold")))
            .select("model_id", "line_id", "uid", "label", "score", "prediction")
        )

    def _with_each_model(self, records: DataFrame) -> DataFrame:
        if self._inlined is not None:
            return records.select("*", self._inlined)
        # Too many models to collect, so use a salted join: hash records into blocks and replicate the models to each.
        num_blocks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_df = records.withColumn(
            "block", (stable_random(col("line_id"), "block") * num_blocks).cast("int")
        )
        replicated_models_df = self._rows.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        return salted_df.join(replicated_models_df.hint("merge"), "block")
