"""Naive Python and NumPy reference implementations for results that cannot be expressed in SQL."""

import re
from dataclasses import dataclass

import numpy as np

from tests.helpers import read_table_rows

_DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


@dataclass
class Records:
    line_ids: list[int]
    uids: list[str]
    labels: np.ndarray
    features: np.ndarray


def load_records(data_dir, table, exact_width=False, classes=None):
    """Load a table's valid feature lines, ordered by ``line_id``."""
    line_ids, uids, matrix = [], [], []
    for row in sorted(read_table_rows(data_dir, table), key=lambda row: row["line_id"]):
        uid, *fields = row["line"].split("\t")
        values = [
            float(field) if _DECIMAL_PATTERN.fullmatch(field) else 0.0
            for field in fields[:10]
        ]
        has_valid_width = len(fields) == 10 if exact_width else len(fields) >= 10
        if (
            has_valid_width
            and np.isfinite(values).all()
            and (classes is None or values[0] in classes)
        ):
            line_ids.append(row["line_id"])
            uids.append(uid)
            matrix.append(values)
    matrix = np.array(matrix)
    return Records(line_ids, uids, matrix[:, 0], matrix[:, 1:])


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def fit_reference_logistic(train, l2_penalty=0.0, intercept=False):
    """Fit logistic regression with Newton's method and return the intercept and weights."""
    design = np.column_stack([np.ones(len(train.labels)), train.features])
    ridge = l2_penalty * design.var(axis=0, ddof=1)
    first_col = 0 if intercept else 1
    design = design[:, first_col:]
    ridge = ridge[first_col:]
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        scores = sigmoid(design @ weights)
        gradient = design.T @ (scores - train.labels) / len(scores) + ridge * weights
        hessian = (design.T * scores * (1 - scores)) @ design / len(scores) + np.diag(
            ridge
        )
        weights -= np.linalg.solve(hessian, gradient)
    return (weights[0], weights[1:]) if intercept else (0.0, weights)


def predict_reference_softmax(train, features, l2_penalty):
    """Fit three-class softmax regression with gradient descent and return the probabilities for ``features``."""

    def build_design_matrix(x):
        standardised = (x - train.features.mean(axis=0)) / train.features.std(
            axis=0, ddof=1
        )
        return np.column_stack([np.ones(len(x)), standardised])

    def predict_proba(design, weights):
        exp_logits = np.exp(design @ weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    design = build_design_matrix(train.features)
    targets = np.eye(3)[train.labels.astype(int)]
    ridge = np.array([[0.0]] + [[l2_penalty]] * 9)
    weights = np.zeros((10, 3))
    for _ in range(5000):
        weights -= (
            design.T @ (predict_proba(design, weights) - targets) / len(design)
            + ridge * weights
        )
    return predict_proba(build_design_matrix(features), weights)


def auc(labels, scores):
    negatives = scores[labels == 0]
    return np.mean(
        [
            np.mean(score > negatives) + np.mean(score == negatives) / 2
            for score in scores[labels == 1]
        ]
    )


def rmse(labels, scores):
    return np.sqrt(np.mean((labels - scores) ** 2))


def log_loss(labels, scores):
    return -np.mean(
        np.log(np.clip(np.where(labels == 1, scores, 1 - scores), 1e-15, 1 - 1e-15))
    )


def report(labels, scores):
    """Return the ten rows of a threshold report, including the class totals."""
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    rows = []
    for threshold in (k / 10 for k in range(10)):
        tp = int((positives > threshold).sum())
        fp = int((negatives > threshold).sum())
        precision = tp / (tp + fp) if tp + fp else None
        recall = tp / len(positives) if len(positives) else None
        counts = (tp, len(positives) - tp, fp, len(negatives) - fp)
        rows.append(
            (threshold, *counts, precision, recall, len(positives), len(negatives))
        )
    return rows


def find_leaf_nodes(nodes, features):
    """Return the exported leaf node that each sample reaches in each tree, in tree order."""
    nodes_by_id = {(node.tree, node.node): node for node in nodes}

    def find_leaf(tree_id, sample):
        node = nodes_by_id[tree_id, 1]
        while node.leaf_value is None:
            value = sample[node.feature - 1]
            goes_left = node.zero_goes_left if value == 0 else value <= node.split_value
            node = nodes_by_id[tree_id, 2 * node.node + (not goes_left)]
        return node

    tree_ids = sorted({node.tree for node in nodes})
    return [
        [find_leaf(tree_id, sample) for tree_id in tree_ids]
        for sample in features.tolist()
    ]


def staged_predictions(nodes, features):
    """Return each sample's cumulative prediction after 1, 2, ... trees."""
    return np.cumsum(
        [
            [leaf.leaf_value for leaf in leaves]
            for leaves in find_leaf_nodes(nodes, features)
        ],
        axis=1,
    )


def predict_greedy_tree(features, targets, depth):
    """Fit an exact greedy regression tree and return each sample's leaf mean.

    Each node tries every split value and both default directions for zeros.
    """
    left_masks = [
        np.where(column == 0, zero_goes_left, column <= value)
        for column in features.T
        for value in np.unique(column)
        for zero_goes_left in (True, False)
    ]
    left_masks = [left for left in left_masks if 0 < left.sum() < len(left)]
    predictions = np.full(len(targets), targets.mean())
    if depth and left_masks:
        best_split = min(
            left_masks,
            key=lambda left: sum(
                targets[mask].var() * mask.sum() for mask in (left, ~left)
            ),
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = predict_greedy_tree(
                features[mask], targets[mask], depth - 1
            )
    return predictions
