"""A sparse RuleFit ensemble (Friedman and Popescu, 2008), fitted on a sample and evaluated as a Spark column.

Shallow gradient-boosted trees generate candidate rules: every path from a root is a conjunction of threshold
conditions. L1-regularised (lasso) logistic regression then selects a small subset of them.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

NUM_BINS = 128
LEARNING_RATE = 0.3
MIN_LEAF_ROWS = 2
L2_PENALTY = 1.0
TOLERANCE = 1e-6


class Condition(NamedTuple):
    """A threshold predicate: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a dict of arrays keyed by feature name."""
        return (operator.gt if self.above else operator.le)(
            features[self.feature], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(operator.and_, [condition.holds(features) for condition in rule])


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a column expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class _GradientBooster:
    """Histogram-based gradient tree boosting with logistic loss."""

    def __init__(
        self, features: dict[str, np.ndarray], labels: np.ndarray, prior: float
    ):
        self.features, self.labels = features, labels
        self.log_odds = np.full(len(labels), prior)
        levels = np.arange(1, NUM_BINS) / NUM_BINS
        self.bins = {
            name: np.searchsorted(np.quantile(values, levels), values)
            for name, values in features.items()
        }

    def _best_split(
        self, rows: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> Condition | None:
        """Return the `<=` condition of the highest-gain split, if any, with its threshold midway between the sides."""
        best_gain = gradient.sum() ** 2 / (hessian.sum() + L2_PENALTY) + TOLERANCE
        best_split = None
        for name, all_bins in self.bins.items():
            bins = all_bins[rows]
            n, g, h = (
                np.cumsum(np.bincount(bins, weights, NUM_BINS))
                for weights in (None, gradient, hessian)
            )
            gains = g**2 / (h + L2_PENALTY) + (g[-1] - g) ** 2 / (
                h[-1] - h + L2_PENALTY
            )
            gains[np.minimum(n, n[-1] - n) < MIN_LEAF_ROWS] = 0
            if gains.max() > best_gain:
                values = self.features[name][rows]
                is_left = bins <= gains.argmax()
                threshold = float(values[is_left].max() + values[~is_left].min()) / 2
                best_gain = gains.max()
                best_split = Condition(name, False, threshold)
        return best_split

    def grow(self, rows: np.ndarray, depth: int, path: Rule = ()) -> Iterator[Rule]:
        """Fit a tree on `rows` and add it to the model, yielding the decision path to each node."""
        predicted = _sigmoid(self.log_odds[rows])
        gradient = self.labels[rows] - predicted
        hessian = predicted * (1 - predicted)
        left_condition = self._best_split(rows, gradient, hessian) if depth else None
        if left_condition is None:
            self.log_odds[rows] += (
                LEARNING_RATE * gradient.sum() / (hessian.sum() + L2_PENALTY)
            )
            return
        for condition in (left_condition, left_condition._replace(above=True)):
            yield (*path, condition)
            yield from self.grow(
                rows[condition.holds(self.features)[rows]],
                depth - 1,
                (*path, condition),
            )


def _deduplicate_rules(
    rules: Sequence[Rule], features: dict[str, np.ndarray]
) -> list[Rule]:
    """Keep the shortest rule from each set of rules that split the sample identically."""
    rules_by_split: dict[bytes, Rule] = {}
    for rule in sorted(rules, key=len):
        mask = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(rules_by_split.values())


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus `penalty` times the L1 norm of the weights.

    Duplicate rows of the boolean `design` matrix are aggregated, then accelerated proximal gradient descent (FISTA)
    runs until convergence.
    """
    _, unique_rows, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    row_freq = np.bincount(inverse) / len(labels)
    positive_freq = np.bincount(inverse, labels) / len(labels)
    means = design.mean(axis=0)
    matrix = np.column_stack([np.ones(len(unique_rows)), design[unique_rows] - means])
    step_size = 4 / np.linalg.eigvalsh(matrix.T @ (matrix * row_freq[:, None]))[-1]
    shrinkage = step_size * penalty * (np.arange(matrix.shape[1]) > 0)

    weights = lookahead = np.zeros(matrix.shape[1])
    momentum_steps = 0
    while True:
        unshrunk = lookahead - step_size * (
            (row_freq * _sigmoid(matrix @ lookahead) - positive_freq) @ matrix
        )
        updated = np.sign(unshrunk) * np.maximum(np.abs(unshrunk) - shrinkage, 0)
        if np.abs(updated - lookahead).max() < step_size * TOLERANCE:
            return float(updated[0] - means @ updated[1:]), updated[1:]
        # Adaptive restart: reset the momentum whenever it opposes the descent direction.
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int = 24,
    depth: int = 3,
    sparsity: float = 0.1,
) -> RuleEnsemble:
    """Fit a rule ensemble on finite features and 0/1 labels.

    With no rows or a single class, the model predicts the smoothed base rate. The lasso penalty is `sparsity`
    divided by the square root of the row count, so it decreases at the same rate as sampling noise.
    """
    prior = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    booster = _GradientBooster(features, labels, prior)
    # Cycle through tree depths so that the candidates include both short and long rules.
    paths = [
        rule
        for tree in range(trees)
        for rule in booster.grow(np.arange(len(labels)), depth - tree % depth)
    ]
    if not (rules := _deduplicate_rules(paths, features)):
        return RuleEnsemble(prior, {})
    design = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
    intercept, weights = fit_lasso_logistic(
        design, labels, sparsity / math.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept,
        {
            rule: float(weight)
            for rule, weight in zip(rules, weights, strict=True)
            if weight
        },
    )
