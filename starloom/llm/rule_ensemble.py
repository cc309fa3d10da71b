"""A sparse, interpretable rule ensemble (RuleFit; Friedman and Popescu, 2008), evaluated as one Spark expression.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
Logistic regression with a lasso penalty then selects and weights a few of them. Fitting uses a bounded sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_SPLITS_PER_FEATURE = 128
_MIN_LEAF_ROWS = 3
_LEARNING_RATE = 0.3
_LASSO_STEPS = 600


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds for label 1 are the ``intercept`` plus the ``weights`` of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a struct of features."""
        log_odds = lit(self.intercept)
        for rule, weight in self.weights.items():
            matches = reduce(
                and_,
                (condition.holds(features[condition.statistic]) for condition in rule),
            )
            log_odds += when(matches, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        by_weight = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_weight
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.1,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 ``labels``. ``features`` has one row per label and one column per name.

    The L1 strength is ``penalty / sqrt(n_rows)``. Unless both classes are present, the model has no rules and
    predicts the positive rate with add-one smoothing.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if labels.sum() in (0, len(labels)):
        return RuleEnsemble(prior, {})
    # Rules that match identical or complementary rows are equivalent. Deduplicate them, keeping the shortest.
    unique_rules = {}
    for rule in sorted(
        set(_TreeBooster(names, features).paths(labels, prior, n_trees, max_depth)),
        key=lambda r: (len(r), r),
    ):
        matches = np.logical_and.reduce(
            [cond.holds(features[:, names.index(cond.statistic)]) for cond in rule]
        )
        unique_rules.setdefault(
            np.packbits(matches ^ matches[0]).tobytes(), (rule, matches)
        )
    if not unique_rules:
        return RuleEnsemble(prior, {})
    rules, columns = zip(*unique_rules.values())
    intercept, weights = lasso_logistic(
        np.column_stack(columns), labels, penalty / math.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, l1_strength: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus ``l1_strength`` times the weights' L1 norm.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) on standardised columns.
    """
    means = rule_matrix.mean(axis=0, dtype=np.float32)
    scales = np.sqrt(np.maximum(means * (1 - means), 1e-6))
    design = np.column_stack(
        [np.ones(len(rule_matrix), np.float32), (rule_matrix - means) / scales]
    )
    step_size = 4 * len(design) / float(np.linalg.eigvalsh(design.T @ design)[-1])
    shrinkage = step_size * l1_strength * np.append(0, 1 / scales)
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        errors = _sigmoid(design @ lookahead.astype(np.float32)) - labels.astype(
            np.float32
        )
        raw_weights = lookahead - step_size * (errors @ design) / len(design)
        new_weights = np.sign(raw_weights) * np.maximum(
            np.abs(raw_weights) - shrinkage, 0
        )
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return float(weights[0] - (weights[1:] / scales) @ means), weights[1:] / scales


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _TreeBooster:
    """Fits gradient-boosted trees on quantile-binned features."""

    def __init__(self, names: Sequence[str], features: np.ndarray):
        self._names, self._values = names, features
        levels = np.linspace(0, 1, _SPLITS_PER_FEATURE)
        self._bins = np.column_stack(
            [
                np.searchsorted(np.quantile(column, levels), column)
                for column in features.T
            ]
        )
        self._random = np.random.default_rng(0)

    def paths(
        self, labels: np.ndarray, prior: float, n_trees: int, max_depth: int
    ) -> Iterator[Rule]:
        """Yield the path to every non-root node of every tree. Each tree fits the residuals of the previous ones."""
        log_odds = np.full(len(labels), prior)
        for _ in range(n_trees):
            probabilities = _sigmoid(log_odds)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            nodes = [((), np.arange(len(labels)))]
            while nodes:
                path, rows = nodes.pop()
                split = (
                    self._best_split(rows, residuals[rows])
                    if len(path) < max_depth
                    else None
                )
                if split is None:
                    log_odds[rows] += (
                        _LEARNING_RATE
                        * residuals[rows].sum()
                        / (hessians[rows].sum() + 1)
                    )
                    continue
                column, threshold = split
                for above in (False, True):
                    condition = Condition(self._names[column], above, threshold)
                    # Drop any earlier condition with the same feature and direction, since the new one is tighter.
                    others = (
                        cond
                        for cond in path
                        if (cond.statistic, cond.above) != (condition.statistic, above)
                    )
                    rule = tuple(sorted([*others, condition]))
                    nodes.append(
                        (rule, rows[condition.holds(self._values[rows, column])])
                    )
                    yield rule

    def _best_split(
        self, rows: np.ndarray, residuals: np.ndarray
    ) -> tuple[int, float] | None:
        """Find the split that most reduces residual variance, searching a random half of the features."""
        best_gain, best_split = 1e-9, None
        for column in self._random.permutation(len(self._names))[
            : math.ceil(len(self._names) / 2)
        ]:
            bins = self._bins[rows, column]
            n_left = np.cumsum(np.bincount(bins))
            left_sum = np.cumsum(np.bincount(bins, residuals - residuals.mean()))
            n_right = len(rows) - n_left
            gains = (
                (np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS)
                * left_sum**2
                * len(rows)
                / np.maximum(n_left * n_right, 1)
            )
            if gains.max() > best_gain:
                values = self._values[rows, column]
                is_left = bins <= gains.argmax()
                best_gain = gains.max()
                best_split = (
                    column,
                    float(values[is_left].max() + values[~is_left].min()) / 2,
                )
        return best_split
