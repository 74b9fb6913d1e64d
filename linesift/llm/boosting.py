"""Gradient-boosted trees trained on a small table of aggregated counts and scored in SQL.

Each training row is a distinct feature vector with its example count and positive count. The
fitted model is a sum of CASE expressions, so scoring needs only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """Tree node: take `low` if the feature is at most `limit`, else `high`. Leaves are floats."""

    feature: int
    limit: float
    low: "Split | float"
    high: "Split | float"


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def _tree_to_sql(tree: Split | float, feature_exprs: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low_sql = _tree_to_sql(tree.low, feature_exprs)
    high_sql = _tree_to_sql(tree.high, feature_exprs)
    return f"CASE WHEN {feature_exprs[tree.feature]} <= {tree.limit!r}D THEN {low_sql} ELSE {high_sql} END"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose outputs sum to the log odds."""

    trees: tuple[Split | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of features."""
        return sum(_predict(tree, features) for tree in self.trees)

    def as_sql(self, feature_exprs: Sequence[str]) -> str:
        """Build a SQL expression for the log odds, given a SQL expression for each feature."""
        return " + ".join(_tree_to_sql(tree, feature_exprs) for tree in self.trees)


def fit_trees(
    features: np.ndarray,
    example_counts: np.ndarray,
    positive_counts: np.ndarray,
    num_rounds: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Minimise the logistic loss by Newton boosting, evaluating every split of every feature."""
    splits = [
        (feature, float(threshold))
        for feature, values in enumerate(map(np.unique, features.T))
        for threshold in (values[:-1] + values[1:]) / 2
    ]
    low_mask = np.array(
        [features[:, feature] <= threshold for feature, threshold in splits], float
    ).T

    def grow_tree(
        rows: np.ndarray, derivatives: np.ndarray, remaining_depth: int
    ) -> Split | float:
        node_sums = derivatives[:, rows].sum(axis=1, keepdims=True)
        if remaining_depth and splits:
            low_sums = derivatives[:, rows] @ low_mask[rows]
            node_score, low_scores, high_scores = (
                g * g / (h + _L2_PENALTY)
                for g, h in (node_sums, low_sums, node_sums - low_sums)
            )
            best_split = np.argmax((low_scores + high_scores).round(6))
            if (
                low_scores[best_split] + high_scores[best_split] - node_score[0]
                > _MIN_GAIN
            ):
                child_rows = (
                    rows[low_mask[rows, best_split] == side] for side in (1, 0)
                )
                children = (
                    grow_tree(subset, derivatives, remaining_depth - 1)
                    for subset in child_rows
                )
                return Split(*splits[best_split], *children)
        return round(
            float(-learning_rate * node_sums[0, 0] / (node_sums[1, 0] + _L2_PENALTY)), 6
        )

    trees, margins = [], np.zeros(len(features))
    for _ in range(num_rounds):
        probs = sigmoid(margins)
        derivatives = np.array(
            [
                example_counts * probs - positive_counts,
                example_counts * probs * (1 - probs),
            ]
        )
        trees.append(grow_tree(np.arange(len(features)), derivatives, max_depth))
        margins += _predict(trees[-1], features)
    return BoostedTrees(tuple(trees))


def fit_calibration(
    margins: np.ndarray, example_counts: np.ndarray, positive_counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that calibrate held-out margins as log odds."""
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    while True:
        probs = sigmoid(design @ weights)
        gradient = (
            design.T @ (example_counts * probs - positive_counts)
            + _L2_PENALTY * weights
        )
        hessian = design.T * (
            example_counts * probs * (1 - probs)
        ) @ design + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            return round(float(weights[0]), 6), round(float(weights[1]), 6)
