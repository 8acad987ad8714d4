"""Gradient-boosted oblivious trees with calibrated output, fitted on a bounded sample.

All nodes at the same level of an oblivious tree share one split, so scoring a batch inside a task
takes a few array operations. See Friedman, "Greedy Function Approximation" (2001), and Platt,
"Probabilistic Outputs for Support Vector Machines" (1999).
"""

from dataclasses import asdict, dataclass, replace

import numpy as np

N_TREES = 60
TREE_DEPTH = 5
LEARNING_RATE = 0.3
L2_REGULARIZATION = 1.0

# Features are integer bin indices in [0, N_BINS).
N_BINS = 32

_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble. At depth ``d``, tree ``t`` tests feature ``columns[t, d]`` > ``cuts[t, d]``."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def as_lists(self) -> dict[str, list | float]:
        """Return the fields as JSON-serializable numbers and lists."""
        return {
            name: np.asarray(value).tolist() for name, value in asdict(self).items()
        }

    @classmethod
    def from_lists(cls, fields: dict[str, list | float]) -> "BoostedTrees":
        """Rebuild a model from the output of ``as_lists``."""
        arrays = {
            name: np.array(fields[name]) for name in ("columns", "cuts", "leaves")
        }
        return cls(**fields | arrays)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw score: the sum of its leaf values across all trees."""
        bit_weights = 1 << np.arange(self.cuts.shape[1])[::-1]
        total = np.zeros(len(features))
        for columns, thresholds, leaves in zip(
            self.columns, self.cuts, self.leaves, strict=True
        ):
            total += leaves[(features[:, columns] > thresholds) @ bit_weights]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy of the model calibrated on held-out rows with Platt scaling."""
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([self.margins(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(_CALIBRATION_STEPS):
            probs = _sigmoid(design @ coefficients)
            hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
            coefficients -= np.linalg.solve(hessian, design.T @ (probs - targets))
        return replace(self, slope=coefficients[0], intercept=coefficients[1])


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = N_TREES,
    depth: int = TREE_DEPTH,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. Ties in gain go to the first split."""
    splits = np.zeros((n_trees, depth, 2), int)
    leaves = np.zeros((n_trees, 2**depth))
    margins = np.zeros(len(labels))
    feature_columns = np.ascontiguousarray(features.T)
    for tree in range(n_trees):
        probs = _sigmoid(margins)
        derivatives = (labels - probs, probs * (1 - probs))
        nodes = np.zeros(len(labels), int)
        for level in range(depth):
            gains = np.array(
                [
                    _compute_split_gains(values, nodes, 2**level, derivatives)
                    for values in feature_columns
                ]
            )
            column, threshold = splits[tree, level] = divmod(gains.argmax(), N_BINS)
            nodes = 2 * nodes + (feature_columns[column] > threshold)
        residual_sum, hessian_sum = (
            np.bincount(nodes, derivative, 2**depth) for derivative in derivatives
        )
        leaves[tree] = LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION)
        margins += leaves[tree, nodes]
    return BoostedTrees(splits[..., 0], splits[..., 1], leaves)


def _compute_split_gains(
    values: np.ndarray, nodes: np.ndarray, n_nodes: int, derivatives: tuple
) -> np.ndarray:
    """Return the split gain for each threshold of one feature, summed over all nodes."""
    histogram_indices = nodes * N_BINS + values
    residual_sum, hessian_sum = (
        np.bincount(histogram_indices, derivative, n_nodes * N_BINS)
        .reshape(n_nodes, -1)
        .cumsum(axis=1)
        for derivative in derivatives
    )
    left_gain = residual_sum**2 / (hessian_sum + L2_REGULARIZATION)
    right_gain = (residual_sum[:, -1:] - residual_sum) ** 2 / (
        hessian_sum[:, -1:] - hessian_sum + L2_REGULARIZATION
    )
    return (left_gain + right_gain).sum(axis=0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
