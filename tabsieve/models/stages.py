"""Spark ML pipeline stages for boosted regression trees.

They compose with the built-in stages, support hyperparameter tuning, and are saved and loaded with their
``Pipeline`` or ``PipelineModel``. Loading requires this package.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, fields

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tabsieve.models.boosted import DEFAULT_BOOSTING_PARAMS, BoostedTrees
from tabsieve.models.boosting import BoostingParams
from tabsieve.models.forest import Forest


class _BoostedStageBase(
    HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    def _features(self, num_features: int) -> dict[str, Column]:
        """Map each feature name used by the trees to its element of the feature vector."""
        feature_array = vector_to_array(col(self.getFeaturesCol()))
        return {
            name: feature_array[index]
            for index, name in enumerate(BoostedTrees.layout_for(num_features).features)
        }


class BoostedTreesModel(Model, _BoostedStageBase):
    """Fitted boosted trees that compute ``predictionCol`` from the vector in ``featuresCol``."""

    feature_count = Param(
        Params._dummy(),
        "feature_count",
        "the size of the feature vector",
        TypeConverters.toInt,
    )
    nodes = Param(Params._dummy(), "nodes", "the nodes of all trees")

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    @property
    def trees(self) -> BoostedTrees:
        """The equivalent ``BoostedTrees`` model, as used by the jobs."""
        features = BoostedTrees.layout_for(self.getOrDefault("feature_count")).features
        return BoostedTrees(Forest.from_nodes(features, self.getOrDefault("nodes")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self._features(self.getOrDefault("feature_count"))
        return dataset.withColumn(
            self.getPredictionCol(), self.trees.forest.margin(list(features.values()))
        )


class BoostedTreesLearner(Estimator, _BoostedStageBase, HasLabelCol):
    """Estimator for ``BoostedTreesModel``. Each ``BoostingParams`` field is exposed as a param of the same name."""

    idCol = Param(
        Params._dummy(),
        "idCol",
        "the column by which rows are held out and drawn; if the rows lack it, by their features and label",
        TypeConverters.toString,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(idCol="line_id", **asdict(DEFAULT_BOOSTING_PARAMS))
        self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, BoostedTreesModel]]:
        """Fit one model per param map, sharing passes over the data if the maps set only the learning rate."""
        if {param for params in paramMaps for param in params} != {self.learning_rate}:
            return super().fitMultiple(dataset, paramMaps)
        learning_rates = [
            self.copy(params).getOrDefault("learning_rate") for params in paramMaps
        ]
        return enumerate(self._fit_rates(dataset, learning_rates))

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        return self._fit_rates(dataset, [self.getOrDefault("learning_rate")])[0]

    def _fit_rates(
        self, dataset: DataFrame, learning_rates: Sequence[float]
    ) -> list[BoostedTreesModel]:
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        id_col = self.getOrDefault("idCol")
        num_attrs = (
            dataset.schema[features_col].metadata.get("ml_attr", {}).get("num_attrs")
        )
        num_features = num_attrs or max(
            (row[0].size for row in dataset.select(features_col).take(1)), default=1
        )
        records = dataset.select(
            (
                col(id_col)
                if id_col in dataset.columns
                else xxhash64(features_col, label_col)
            ).alias("line_id"),
            col(label_col).cast("double").alias("label"),
            *(
                column.alias(name)
                for name, column in self._features(num_features).items()
            ),
        )
        params = BoostingParams(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(BoostingParams)
            }
        )
        fitted = BoostedTrees.fit_rates(
            records, BoostedTrees.layout_for(num_features), params, learning_rates
        )
        models = (
            BoostedTreesModel(
                feature_count=num_features, nodes=list(trees.forest.node_rows())
            )
            for trees in fitted
        )
        return [self._copyValues(model) for model in models]


for _setting in fields(BoostingParams):
    _converter = (
        TypeConverters.toInt if _setting.type is int else TypeConverters.toFloat
    )
    setattr(
        BoostedTreesLearner,
        _setting.name,
        Param(Params._dummy(), _setting.name, "see Boosting", _converter),
    )


class SearchPipeline(Pipeline):
    """A pipeline that passes the whole parameter grid to its last stage, so that stage can share work across fits."""

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, PipelineModel]]:
        """Fit one model per param map. Upstream stages are fitted once, unless the maps also set their params."""
        *upstream_stages, last = self.getStages()
        if not isinstance(last, Estimator) or any(
            param.parent != last.uid for params in paramMaps for param in params
        ):
            return super().fitMultiple(dataset, paramMaps)
        upstream_model = Pipeline(stages=upstream_stages).fit(dataset)
        models = last.fit(upstream_model.transform(dataset), list(paramMaps))
        return enumerate(
            [PipelineModel([*upstream_model.stages, model]) for model in models]
        )
