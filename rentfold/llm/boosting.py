"""Gradient-boosted trees over binary features that compile to a SQL expression for scoring.

Each row's features are packed into an integer bitmask. Rows with the same bitmask are indistinguishable to the trees,
so fitting needs only the positive and negative row counts per bitmask, which Spark aggregates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """A tree node that splits on one feature bit. Each branch is a subtree or a leaf value."""

    bit: int
    if_set: Split | float
    if_clear: Split | float


def _predict(tree: Split | float, bitmasks: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(bitmasks), tree)
    return np.where(
        bitmasks >> tree.bit & 1,
        _predict(tree.if_set, bitmasks),
        _predict(tree.if_clear, bitmasks),
    )


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = f"{_tree_to_sql(tree.if_set, features)}, {_tree_to_sql(tree.if_clear, features)}"
    return f"if(({features} & {1 << tree.bit}L) != 0L, {branches})"


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class BoostedTrees(NamedTuple):
    """A tree ensemble whose leaf values sum to the predicted log odds."""

    trees: tuple[Split | float, ...]

    def probabilities(self, bitmasks: np.ndarray) -> np.ndarray:
        return _sigmoid(sum(_predict(tree, bitmasks) for tree in self.trees))

    def probability_sql(self, features: str) -> str:
        leaves = ", ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return f"1D / (1D + exp(-aggregate(array({leaves}), 0D, (margin, leaf) -> margin + leaf)))"


def _grow_tree(
    bits: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    """Greedily grow a tree for one Newton step, with an L2 penalty of 1 on each leaf."""
    grad_sum, hess_sum = grad.sum(), hess.sum()
    if max_depth:
        grad_if_set = grad @ bits
        hess_if_set = hess @ bits
        gains = grad_if_set**2 / (hess_if_set + 1) + (grad_sum - grad_if_set) ** 2 / (
            hess_sum - hess_if_set + 1
        )
        bit = int(gains.argmax())
        if gains[bit] > grad_sum**2 / (hess_sum + 1) + 1e-6:
            masks = (bits[:, bit], ~bits[:, bit])
            return Split(
                bit,
                *(
                    _grow_tree(bits[m], grad[m], hess[m], max_depth - 1, learning_rate)
                    for m in masks
                ),
            )
    return float(-learning_rate * grad_sum / (hess_sum + 1))


def fit_trees(
    bitmasks: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit `num_trees` trees to minimize log loss. With no training rows, the model always predicts 0.5."""
    bits = (bitmasks[:, None] >> np.arange(63) & 1).astype(bool)
    trees = []
    margins = np.zeros(len(bitmasks))
    counts = positives + negatives
    for _ in range(num_trees):
        probs = _sigmoid(margins)
        trees.append(
            _grow_tree(
                bits,
                probs * counts - positives,
                probs * (1 - probs) * counts,
                max_depth,
                learning_rate,
            )
        )
        margins += _predict(trees[-1], bitmasks)
    return BoostedTrees(tuple(trees))


def find_threshold_for_precision(
    precision: float, scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> float:
    """Return the score threshold that maximizes recall while meeting `precision`, or 1 if none does.

    The threshold is midway between the lowest accepted score and the next lower one, leaving a margin on both sides.
    """
    negated_scores, score_indices = np.unique(-scores, return_inverse=True)
    true_pos, false_pos = (
        np.cumsum(np.bincount(score_indices, counts))
        for counts in (positives, negatives)
    )
    feasible_true_pos = np.where(
        true_pos >= precision * (true_pos + false_pos), true_pos, 0
    )
    if not feasible_true_pos.any():
        return 1.0
    best_index = int(feasible_true_pos.argmax())
    return float(-np.append(negated_scores, 0)[best_index : best_index + 2].mean())
