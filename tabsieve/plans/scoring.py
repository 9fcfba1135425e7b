"""Plans for scoring the test set with saved logistic models and evaluating the results."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tabsieve.functions.scores import LABEL_RULES
from tabsieve.models.stored import StoredModels
from tabsieve.operators import quality, thresholds
from tabsieve.operators.frames import pad_groups
from tabsieve.operators.running import select_top_fraction
from tabsieve.operators.sketches import estimate_percentiles
from tabsieve.operators.users import get_latest_scores
from tabsieve.plans.sql_parts import (
    UNNEST_THRESHOLDS,
    REPORT_COUNTS,
    WITH_PARSED_INPUTS,
)
from tabsieve.sources.tables import DataFolder

TOP_USER_FRACTION = Fraction(1, 100)


def _get_scores_and_model_ids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    models = StoredModels(data.saved_models())
    return models.score(data.lines("test_lines")), models.ids


def _score_with_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return StoredModels.newest(data.saved_models()).score(data.lines("test_lines"))


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test line with each saved model that is compatible with the feature schema.

    Returns one row per model and well-formed line, regardless of label. ``prediction`` is 1 above the model's
    threshold and 0 otherwise, or the raw ``score`` if the model has no threshold.
    """
    return _get_scores_and_model_ids(spark, data_dir)[0]


SCORES_SQL = f"{WITH_PARSED_INPUTS} SELECT * FROM scores"


def saved_model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten-threshold report for every usable saved model under both label rules.

    Compares models from earlier runs on the current test set in a single pass. Returns one row per ``model_id``,
    ``label_rule`` and ``threshold``.
    """
    scored_df, model_ids_df = _get_scores_and_model_ids(spark, data_dir)
    groups_df = model_ids_df.withColumn("label_rule", explode(lit(list(LABEL_RULES))))
    histogram_df = thresholds.build_score_histogram(
        thresholds.explode_label_rules(scored_df), groups_df.columns
    )
    report_df = thresholds.build_threshold_report(
        pad_groups(histogram_df, groups_df), groups_df.columns
    )
    return report_df.select(*groups_df.columns, *thresholds.REPORT_COLUMNS)


REPORT_BY_MODEL_SQL = f"""{WITH_PARSED_INPUTS}
SELECT model_id, label_rule, threshold, {REPORT_COUNTS}
FROM (
    SELECT model_id, label_rule, score, if(label_rule = 'exact', label, trunc(label)) AS label,
           {UNNEST_THRESHOLDS}
    FROM (SELECT model_id, unnest(['exact', 'truncated']) AS label_rule FROM usable_models)
    LEFT JOIN scores USING (model_id)
)
GROUP BY model_id, label_rule, threshold
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 for each usable saved model, in steps of 0.001.

    Returns one row per model, with ``tp``, ``fp``, ``fn`` and ``f1`` at that threshold. Ties are broken by the
    lowest threshold.
    """
    return thresholds.find_best_f1_threshold(
        *_get_scores_and_model_ids(spark, data_dir)
    )


BEST_THRESHOLD_SQL = f"""{WITH_PARSED_INPUTS}
SELECT model_id, threshold, tp, fp, fn, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT model_id, threshold, {REPORT_COUNTS}
    FROM (SELECT model_id, unnest(range(1000))::DOUBLE / 1000 AS threshold FROM usable_models)
    LEFT JOIN scores USING (model_id)
    GROUP BY model_id, threshold
)
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold) = 1
"""


def saved_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics for each usable saved model: exact ROC AUC, RMSE and log loss.

    Returns one row per model, computed over lines labelled 0 or 1. ``auc`` depends only on how the scores rank,
    while ``rmse`` and ``log_loss`` also depend on their magnitude.
    """
    return quality.compute_model_metrics(*_get_scores_and_model_ids(spark, data_dir))


MODEL_QUALITY_SQL = f"""{WITH_PARSED_INPUTS}
SELECT model_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc,
       sqrt(avg((score - label) ** 2)) AS rmse,
       avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss
FROM usable_models
LEFT JOIN (
    SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS clipped,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scores WHERE label IN (0, 1)
    WINDOW by_score AS (PARTITION BY model_id ORDER BY score)
) USING (model_id)
GROUP BY model_id
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each usable saved model's scores with the observed positive rate in ten calibration bins.

    Scores can be interpreted as probabilities only where ``mean_score`` is close to ``positive_rate``. Returns one
    row per model and ``band`` that has lines labelled 0 or 1.
    """
    return quality.compute_calibration(
        score_saved_models(spark, data_dir), ["model_id"]
    )


CALIBRATION_SQL = f"""{WITH_PARSED_INPUTS}
SELECT model_id, len([k FOR k IN range(1, 10) IF score > k::DOUBLE / 10])::INT AS band,
       count(*) AS line_count, count(*) FILTER (label = 1) AS positives,
       avg(score) AS mean_score, positives / line_count AS positive_rate
FROM scores WHERE label IN (0, 1)
GROUP BY model_id, band
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for the latest usable model.

    Returns one row per ``score_level`` (the score in millionths, rounded down), with ``tp``, ``fp``, precision and
    recall when all lines at or above that level are predicted positive.
    """
    return quality.compute_precision_recall_curve(
        _score_with_latest_model(spark, data_dir)
    )


PRECISION_RECALL_SQL = f"""{WITH_PARSED_INPUTS}
SELECT score_level, tp, fp, tp / (tp + fp) AS "precision", tp / nullif(max(tp) OVER (), 0) AS recall
FROM (
    SELECT DISTINCT score_level, count(*) FILTER (label = 1) OVER downward AS tp,
                    count(*) FILTER (label = 0) OVER downward AS fp
    FROM (SELECT label, floor(score * 1000000)::INT AS score_level FROM newest_scores WHERE label IN (0, 1))
    WINDOW downward AS (ORDER BY score_level DESC)
)
"""


def top_scored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1% of users, ranked by their latest score from the latest usable model.

    These are the users to prioritise for outreach. ``place`` is a consecutive 1-based rank, with ties broken by
    ``uid``.
    """
    user_scores_df = get_latest_scores(_score_with_latest_model(spark, data_dir))
    return select_top_fraction(
        user_scores_df, "score", "uid", TOP_USER_FRACTION
    ).select("place", "uid", "score")


TOP_USERS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT row_number() OVER (ORDER BY score DESC, uid) AS place, uid, score
FROM user_scores
QUALIFY place <= (count(*) OVER () + 99) // 100
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest usable model's score percentiles to help set a threshold for a target selection rate.

    Returns one row per ``percentile`` from 1 to 99, computed over all well-formed lines. Each ``cutoff`` is an
    observed score whose rank error is typically below 0.02% of ``line_count``.
    """
    return estimate_percentiles(
        _score_with_latest_model(spark, data_dir), "score"
    ).withColumnRenamed("row_count", "line_count")
