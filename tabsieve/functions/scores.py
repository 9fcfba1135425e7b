"""Column expressions for scoring, thresholding, label rules and loss functions."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    when,
)

# Clip probabilities away from 0 and 1 so that one confident misprediction cannot make the loss infinite.
PROBABILITY_CLIP = 1e-15

# A fitted classifier predicts class 1 above this probability.
DECISION_THRESHOLD = 0.5


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def softmax(margins: Sequence[Column]) -> list[Column]:
    """Convert two or more margins to class probabilities. Infinite margins are supported."""
    max_margin = greatest(*margins)
    exp_margins = [
        when(margin == max_margin, 1.0).otherwise(exp(margin - max_margin))
        for margin in margins
    ]
    return [
        exp_margin / reduce(operator.add, exp_margins) for exp_margin in exp_margins
    ]


def linear_margin(
    feature_cols: Sequence[str], weights: Column, intercept: Column
) -> Column:
    """Compute the intercept plus the weighted sum of features. ``weights`` is an array in ``feature_cols`` order."""
    terms = (weights[index] * col(name) for index, name in enumerate(feature_cols))
    return intercept + reduce(operator.add, terms)


def logistic_score(
    feature_cols: Sequence[str], weights: Column, intercept: Column
) -> Column:
    """Compute a logistic regression model's predicted probability from the feature columns."""
    return sigmoid(linear_margin(feature_cols, weights, intercept))


def decision(score: Column, threshold: Column) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0. A null threshold returns the raw score."""
    return when(threshold.isNull(), score).otherwise((score > threshold).cast("double"))


def exact_label(label: Column) -> Column:
    """Return the label unchanged, so only exactly 1 is positive and only exactly 0 is negative."""
    return label


def truncated_label(label: Column) -> Column:
    """Truncate the label toward zero, so 1.7 is in the positive class and 0.5 and -0.5 are in the negative class."""
    return label - label % 1


LABEL_RULES: dict[str, Callable[[Column], Column]] = {
    "exact": exact_label,
    "truncated": truncated_label,
}


def count_thresholds_exceeded(score: Column, num_thresholds: int) -> Column:
    """Count the thresholds k/num_thresholds, for 0 <= k < num_thresholds, that the score strictly exceeds.

    Multiplying by ``num_thresholds`` may round across a threshold, so the product is used only to find
    the nearest threshold, which is then compared directly with the score.
    """
    nearest_index = least(
        greatest(rint(score * num_thresholds), lit(0.0)), lit(num_thresholds - 1.0)
    )
    return nearest_index.cast("int") + (score > nearest_index / num_thresholds).cast(
        "int"
    )


def log_loss(
    probability: Column, positive_count: Column, negative_count: Column
) -> Column:
    """Compute the total log loss (natural log) for positive and negative examples with the same probability."""
    clipped = least(
        greatest(probability, lit(PROBABILITY_CLIP)), lit(1 - PROBABILITY_CLIP)
    )
    return -(positive_count * log(clipped) + negative_count * log(1.0 - clipped))


def total(counts: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(counts), lit(0))
