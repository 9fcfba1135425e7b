"""Model type registry, and a loader that detects the type of a saved model."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.mllib import classification as rdd_classification
from pyspark.sql import SparkSession

from tabsieve.models.base import Model
from tabsieve.models.boosted import BoostedClassifier, BoostedTrees
from tabsieve.models.logistic import PlainLogistic, RidgeLogistic, ThreeClassLogistic
from tabsieve.models.stages import BoostedTreesModel
from tabsieve.sources.files import glob_paths

# The models of the three main training jobs, covered by model comparison and quarantine.
JOB_MODELS: tuple[type[Model], ...] = (PlainLogistic, RidgeLogistic, BoostedTrees)

# Maps each model type's output columns to its score column.
SCORE_COLUMNS = {
    kind.outputs: kind.score_column
    for kind in (*JOB_MODELS, ThreeClassLogistic, BoostedClassifier)
}

# Models saved as a Parquet table with a ``kind`` column. The others are saved as MLlib pipelines.
_TABLE_BACKED_MODELS = {
    kind.name: kind for kind in (PlainLogistic, BoostedTrees, BoostedClassifier)
}


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``Model.save``, including its feature layout.

    Also supports binary logistic models without an intercept that were saved externally with ``pyspark.mllib``.
    """
    if glob_paths(spark, f"{path}/stages"):
        return _load_pipeline_model(path)
    if glob_paths(spark, f"{path}/metadata"):
        return _load_rdd_model(spark, path)
    (kind,) = spark.read.parquet(path).select("kind").first()
    return _TABLE_BACKED_MODELS[kind].load(spark, path)


def _load_rdd_model(spark: SparkSession, path: str) -> Model:
    model = rdd_classification.LogisticRegressionModel.load(spark.sparkContext, path)
    if model.intercept != 0 or model.numClasses != 2:
        raise ValueError(
            f"{path} holds a model with an intercept or more than two classes."
        )
    return PlainLogistic(tuple(model.weights.toArray().tolist()))


def _load_pipeline_model(path: str) -> Model:
    pipeline = PipelineModel.load(path)
    last_stage = pipeline.stages[-1]
    if isinstance(last_stage, BoostedTreesModel):
        model, (assembler, *remaining_stages) = last_stage.trees, pipeline.stages
        if (
            len(remaining_stages) != 1
            or assembler.getInputCols() != model.layout.features
        ):
            raise ValueError(
                f"{path} was fitted on other features than those of the feature lines."
            )
        return model
    if not isinstance(last_stage, LogisticRegressionModel):
        raise ValueError(
            f"{path} holds a {type(last_stage).__name__}, which none of the jobs fits."
        )
    is_softmax = last_stage.getFamily() == "multinomial" or last_stage.numClasses > 2
    model = ThreeClassLogistic(pipeline) if is_softmax else RidgeLogistic(pipeline)
    if pipeline.stages[
        0
    ].getInputCols() != model.layout.features or last_stage.numClasses > len(
        model.layout.classes
    ):
        raise ValueError(
            f"{path} was fitted on other features or classes than those of the feature lines."
        )
    return model
