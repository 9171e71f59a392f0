"""A sparse rule ensemble (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Logistic regression with a lasso penalty then fits the rule weights, shrinking most to
zero. The remaining rules are few enough to interpret and compile into one Spark column expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

Features = Mapping[str, np.ndarray]

_MIN_LEAF_ROWS = 2
_SHRINKAGE = 0.3
_MAX_PRIOR = 0.999
_NEWTON_STEPS = 25
_MAX_SWEEPS = 50
_TOLERANCE = 1e-4


class Condition(NamedTuple):
    """A predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    """Evaluate a rule for each row of a mapping of NumPy arrays or a Spark struct column."""
    predicates = (
        features[f] > threshold if above else features[f] <= threshold
        for f, above, threshold in rule
    )
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a column expression over a struct of features."""
        terms = (
            when(evaluate_rule(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{w:+.3f} if {' and '.join(map(str, r))}" for r, w in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_rule_ensemble(
    features: Features, labels: np.ndarray, trees: int, depth: int, penalty: float
) -> RuleEnsemble:
    """Fit to labels in [0, 1]. Constant labels yield no rules; empty input counts as all ones."""
    prior = np.clip(labels.mean() if len(labels) else 1, 1 - _MAX_PRIOR, _MAX_PRIOR)
    intercept = float(np.log(prior / (1 - prior)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(intercept, {})
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_boosted_rules(features, labels, intercept, trees, depth), key=len
    ):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    columns = [
        np.ones(len(labels), bool),
        *(evaluate_rule(rule, features) for rule in rules),
    ]
    intercept, *weights = _fit_lasso_logistic(
        np.stack(columns, 1), labels, intercept, penalty
    ).tolist()
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules, weights) if abs(w) > _TOLERANCE}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_rules(
    features: Features, labels: np.ndarray, intercept: float, trees: int, depth: int
) -> Iterator[Rule]:
    """Yield boosted tree paths as rules. Each tree samples half the features for rule diversity."""
    rng = np.random.default_rng(0)
    feature_names = sorted(features)
    sort_orders = {
        name: np.argsort(features[name], kind="stable") for name in feature_names
    }
    log_odds = np.full(len(labels), intercept)
    for _ in range(trees):
        sampled_orders = {
            name: sort_orders[name]
            for name in rng.permutation(feature_names)[::2].tolist()
        }
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, row_mask = nodes.pop()
            split = (
                _find_best_split(features, sampled_orders, row_mask, residuals)
                if len(path) < depth
                else None
            )
            if split is None:
                log_odds[row_mask] += (
                    _SHRINKAGE
                    * residuals[row_mask].sum()
                    / (hessians[row_mask].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=False)):
                nodes.append(
                    (
                        (*path, condition),
                        row_mask & evaluate_rule((condition,), features),
                    )
                )
                yield nodes[-1][0]


def _find_best_split(
    features: Features,
    sort_orders: Features,
    row_mask: np.ndarray,
    residuals: np.ndarray,
) -> Condition | None:
    """Return the midpoint split that most reduces squared error, or None if no split qualifies."""
    best_split = None
    best_gain = _TOLERANCE * np.square(residuals[row_mask]).sum()
    for name, order in sort_orders.items():
        order = order[row_mask[order]]
        values = features[name][order]
        n_left = np.arange(1, len(order))
        n_right = n_left[::-1]
        centered_cumsum = np.cumsum(residuals[order] - residuals[order].mean())[:-1]
        is_valid = (values[1:] > values[:-1]) & (
            np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS
        )
        gains = np.square(centered_cumsum) * (1 / n_left + 1 / n_right) * is_valid
        if gains.max(initial=0) > best_gain:
            split_idx, best_gain = gains.argmax(), gains.max()
            best_split = Condition(
                name, True, float(values[split_idx : split_idx + 2].mean())
            )
    return best_split


def _fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, intercept: float, penalty: float
) -> np.ndarray:
    """Fit weights with Newton steps solved by coordinate descent. Column 0 is not penalized."""
    design_matrix = design_matrix.astype(np.float32)
    penalties = np.append(0, np.full(design_matrix.shape[1] - 1, penalty))
    weights = np.append(intercept, np.zeros(design_matrix.shape[1] - 1))

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = design_matrix @ candidate.astype(np.float32)
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(candidate)

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ weights.astype(np.float32))
        gradient = (probs - labels).astype(np.float32) @ design_matrix / len(labels)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties))
        scaled = (
            design_matrix[:, active]
            * np.sqrt(probs * (1 - probs) + _TOLERANCE)[:, None]
        )
        hessian = (scaled.T @ scaled).astype(np.float64) / len(labels)
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            weights[active], gradient[active], hessian, penalties[active]
        )
        candidates = (weights + step / 2**n_backtracks for n_backtracks in range(8))
        target_loss = (1 - _TOLERANCE) * compute_loss(weights)
        new_weights = next(
            (c for c in candidates if compute_loss(c) < target_loss), None
        )
        if new_weights is None:
            break
        weights = new_weights
    return weights


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step from ``initial_weights`` that minimizes a lasso-penalized quadratic."""
    weights = initial_weights.copy()
    gradient = gradient.astype(np.float64)
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for i, curvature in enumerate(hessian.diagonal()):
            rho = weights[i] * curvature - gradient[i]
            new_weight = (rho - max(-penalties[i], min(rho, penalties[i]))) / curvature
            if new_weight != weights[i]:
                gradient += (new_weight - weights[i]) * hessian[i]
                weights[i] = new_weight
        if np.abs(weights - prev_weights).max(initial=0) < _TOLERANCE:
            break
    return weights - initial_weights
