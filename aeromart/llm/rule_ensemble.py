"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate candidate rules: the path to each node is a conjunction of
threshold conditions. A lasso logistic regression then selects and weights a small subset. Training
runs on a bounded in-memory sample; the fitted model is a single column expression.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_NEWTON_STEPS = 60
_NEW_RULES_PER_STEP = 10
_SWEEPS_PER_STEP = 30
_TOLERANCE = 1e-3


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Sample = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    @property
    def statistics(self) -> list[str]:
        """Names of the features used by the rules. Only these need to be computed."""
        return sorted(
            {condition.statistic for rule, _ in self.rules for condition in rule}
        )

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as an expression over a struct of features."""
        log_odds = lit(self.intercept)
        for rule, weight in self.rules:
            log_odds += when(_evaluate_rule(rule, features), weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


@dataclass(frozen=True)
class RuleFitConfig:
    """Training hyperparameters. ``penalty`` is the L1 penalty per condition in a rule."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 4
    penalty: float = 1e-4
    seed: int = 0

    def fit(self, sample: Sample, labels: np.ndarray) -> RuleEnsemble:
        """Fit to labels in [0, 1]. If no label is below 1, the model always predicts 1."""
        if np.all(labels == 1) or np.all(labels == 0):
            return RuleEnsemble(math.inf if np.all(labels == 1) else -math.inf)

        # Deduplicate rules that match the same rows, keeping the shortest.
        rules_by_mask = {}
        for rule in sorted(
            set(self._propose_rules(sample, labels)), key=lambda r: (len(r), r)
        ):
            rules_by_mask.setdefault(
                np.packbits(_evaluate_rule(rule, sample)).tobytes(), rule
            )
        rules = list(rules_by_mask.values())
        terms = np.array(
            [
                np.ones(len(labels), bool),
                *(_evaluate_rule(rule, sample) for rule in rules),
            ]
        )

        penalties = self.penalty * np.array([0, *map(len, rules)])
        intercept, *weights = fit_lasso_logistic(terms, labels, penalties).tolist()
        selected = [(rule, weight) for rule, weight in zip(rules, weights) if weight]
        return RuleEnsemble(
            intercept, tuple(sorted(selected, key=lambda pair: -abs(pair[1])))
        )

    def _propose_rules(self, sample: Sample, labels: np.ndarray) -> Iterator[Rule]:
        """Generate rules by gradient boosting, subsampling rows and features for tree diversity."""
        rng = np.random.default_rng(self.seed)
        log_odds = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))
        for _ in range(self.trees):
            predicted = _sigmoid(log_odds)
            residuals = labels - predicted
            hessians = predicted * (1 - predicted)
            rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
            features = rng.permutation(sorted(sample))[
                : math.ceil(len(sample) / 2)
            ].tolist()
            for path, is_leaf in self._grow((), rows, sample, features, residuals):
                yield path
                if is_leaf:
                    leaf_mask = _evaluate_rule(path, sample)
                    newton_step = residuals[leaf_mask].sum() / (
                        hessians[leaf_mask].sum() + 1
                    )
                    log_odds[leaf_mask] += self.learning_rate * newton_step

    def _grow(
        self,
        path: Rule,
        rows: np.ndarray,
        sample: Sample,
        features: Sequence[str],
        residuals: np.ndarray,
    ) -> Iterator[tuple[Rule, bool]]:
        """Grow a subtree and yield ``(path, is_leaf)`` for each node except the tree's root."""
        gain, threshold, feature = 0.0, 0.0, ""
        if len(path) < self.depth and len(rows) >= 2 * self.min_leaf_rows:
            splits = (
                (*self._best_split(sample[f][rows], residuals[rows]), f)
                for f in features
            )
            gain, threshold, feature = max(splits, key=lambda split: split[0])
        is_leaf = gain < 1e-9
        if path:
            yield path, is_leaf
        if not is_leaf:
            for above in (False, True):
                condition = Condition(feature, above, threshold)
                # A new bound on the same feature and direction is tighter, so drop the old one.
                other_conditions = [
                    c for c in path if (c.statistic, c.above) != (feature, above)
                ]
                child_rows = rows[condition.holds(sample[feature][rows])]
                child_path = tuple(sorted([*other_conditions, condition]))
                yield from self._grow(
                    child_path, child_rows, sample, features, residuals
                )

    def _best_split(
        self, values: np.ndarray, residuals: np.ndarray
    ) -> tuple[float, float]:
        """Return the largest squared-error reduction and its midpoint split threshold."""
        order = np.argsort(values, kind="stable")
        values = values[order]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        n_left = np.arange(1, len(values))
        n_right = len(values) - n_left
        is_valid = (values[1:] > values[:-1]) & (
            np.minimum(n_left, n_right) >= self.min_leaf_rows
        )
        gains = np.where(is_valid, left_sums**2 * (1 / n_left + 1 / n_right), 0)
        best_index = gains.argmax()
        return (
            float(gains[best_index]),
            float(values[best_index] + values[best_index + 1]) / 2,
        )


def fit_lasso_logistic(
    terms: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the mean log loss with a per-weight L1 penalty.

    ``terms`` has one boolean row per weight. Each Newton step adds the terms with the steepest
    gradients to the active set, then solves the quadratic approximation by coordinate descent.
    """
    weights = np.zeros(len(terms))
    log_odds = np.zeros(len(labels))
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(log_odds)
        gradient = np.array([term @ (predicted - labels) for term in terms]) / len(
            labels
        )
        kkt_violations = np.where(weights == 0, np.abs(gradient) - penalties, -np.inf)
        newly_active = np.argsort(-kkt_violations, kind="stable")[:_NEW_RULES_PER_STEP]
        active = np.union1d(
            newly_active, np.flatnonzero((weights != 0) | (penalties == 0))
        )

        design = terms[active].astype(float)
        hessian = (
            (design * (predicted * (1 - predicted) + 1e-6)) @ design.T / len(labels)
        )
        step = _coordinate_descent(
            weights[active], gradient[active], hessian, penalties[active]
        )
        # Limit the step size because the quadratic approximation is only valid locally.
        step /= max(1, np.abs(step @ design).max() / 2)
        weights[active] += step
        log_odds += step @ design
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    for _ in range(_SWEEPS_PER_STEP):
        for j in np.flatnonzero(hessian.diagonal()):
            target = weights[j] * hessian[j, j] - current_gradient[j]
            new_weight = (
                math.copysign(max(abs(target) - penalties[j], 0), target)
                / hessian[j, j]
            )
            current_gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights - initial_weights


def _evaluate_rule(rule: Rule, features: Column | Sample) -> Column | np.ndarray:
    return reduce(operator.and_, (c.holds(features[c.statistic]) for c in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
