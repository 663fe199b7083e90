"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow gradient-boosted trees generate candidate rules, one per path from the root to a node.
L1-regularized (lasso) logistic regression then selects a small subset. The resulting model is
interpretable and compiles to a single Spark expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rules are evaluated on NumPy arrays during training and on Spark columns during scoring.
Values = TypeVar("Values", np.ndarray, Column)

_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0
_NUM_PENALTIES = 12
_MIN_PENALTY_RATIO = 0.002
_MAX_NEWTON_STEPS = 12
_MAX_SWEEPS = 60
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A predicate on one feature: `> threshold` if `is_above`, otherwise `<= threshold`."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Return whether each row satisfies the condition."""
        value = features[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: Mapping[str, Values]) -> Values:
    """Return whether each row satisfies all conditions of the rule."""
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Classifier whose log-odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the probability of label 1. Features that no rule uses are never computed."""
        contributions = [
            F.when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(contributions, F.lit(self.intercept))))

    def objections(self, features: Mapping[str, Column]) -> Column:
        """Return the matching rules with negative weights as strings, most negative first."""
        negative_rules = sorted((w, rule) for rule, w in self.weights.items() if w < 0)
        descriptions = [
            F.when(evaluate_rule(rule, features), _format_rule(rule))
            for _, rule in negative_rules
        ]
        return F.array_compact(F.array(*descriptions).cast("array<string>"))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [f"{weight:+.3f} if {_format_rule(rule)}" for rule, weight in rules]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    *,
    n_trees: int = 40,
    max_depth: int = 3,
    min_leaf_rows: int = 2,
) -> RuleEnsemble:
    """Fit a rule ensemble to labels between 0 and 1. The rows must be in random order.

    Every fourth row is held out from tree training and used to select the L1 penalty; the weights
    are then refitted on all rows. The model has no rules unless both classes are present, and
    predicts 0.5 if there are no training rows.
    """
    prior = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    is_train = np.arange(len(labels)) % 4 != 3
    train_features = {name: values[is_train] for name, values in features.items()}
    candidates = _generate_boosted_rules(
        train_features, labels[is_train], prior, n_trees, max_depth, min_leaf_rows
    )

    # Deduplicate rules that match the same rows, keeping the shortest.
    longest_first = sorted(candidates, key=len, reverse=True)
    rules_by_mask = {
        np.packbits(evaluate_rule(rule, features)).tobytes(): rule
        for rule in longest_first
    }
    if not (rules := list(rules_by_mask.values())):
        return RuleEnsemble(prior, {})
    rule_matrix = np.stack(
        [np.ones(len(labels), bool), *[evaluate_rule(rule, features) for rule in rules]]
    )

    max_penalty = np.abs(rule_matrix @ (labels - labels.mean())).max() / len(labels)
    penalties = max_penalty * np.geomspace(1, _MIN_PENALTY_RATIO, _NUM_PENALTIES)
    weight_path = _lasso_path(
        rule_matrix[:, is_train], labels[is_train], penalties, prior
    )
    losses = [
        _log_loss(weights @ rule_matrix[:, ~is_train], labels[~is_train])
        for weights in weight_path
    ]
    refit_penalties = penalties[: np.argmin(losses) + 1]
    *_, (intercept, *weights) = _lasso_path(rule_matrix, labels, refit_penalties, prior)
    rule_weights = {
        rule: float(weight)
        for rule, weight in zip(rules, weights, strict=True)
        if weight
    }
    return RuleEnsemble(float(intercept), rule_weights)


def fit_lasso_logistic(
    rule_matrix: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimize the mean log loss plus an L1 `penalty` on all weights but the first (the intercept).

    `rule_matrix` has one row per weight. Each Newton step solves a weighted lasso by coordinate
    descent over the active set: rules with a nonzero weight or a gradient that reaches the penalty.
    """

    def objective(weights: np.ndarray) -> float:
        nonzero = np.flatnonzero(weights)
        loss = _log_loss(weights[nonzero] @ rule_matrix[nonzero], labels) / len(labels)
        return loss + l1_penalties @ np.abs(weights)

    weights, l1_penalties = initial_weights.copy(), np.append(
        0, np.full(len(initial_weights) - 1, penalty)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        nonzero = np.flatnonzero(weights)
        probs = _sigmoid(weights[nonzero] @ rule_matrix[nonzero])
        gradient = np.einsum("ij,j->i", rule_matrix, probs - labels) / len(labels)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= l1_penalties))
        scaled = rule_matrix[active] * np.sqrt(
            np.maximum(probs * (1 - probs), 1e-5) / len(labels)
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            scaled @ scaled.T, gradient[active], weights[active], l1_penalties[active]
        )

        current_objective = objective(weights)
        while (
            np.abs(step).max() > _TOLERANCE
            and objective(weights + step) > current_objective
        ):
            step /= 2
        weights += step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Return the step from `initial_weights` that minimizes an L1-penalized quadratic."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    hessian_diag = np.diag(hessian) + 1e-12
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for i in np.flatnonzero((weights != 0) | (np.abs(gradient) > l1_penalties)):
            rho = weights[i] * hessian_diag[i] - gradient[i]
            new_weight = (
                np.copysign(max(abs(rho) - l1_penalties[i], 0), rho) / hessian_diag[i]
            )
            gradient += hessian[i] * (new_weight - weights[i])
            weights[i] = new_weight
        if np.abs(weights - previous_weights).max() <= _TOLERANCE / 10:
            break
    return weights - initial_weights


def _lasso_path(
    rule_matrix: np.ndarray, labels: np.ndarray, penalties: np.ndarray, prior: float
) -> Iterator[np.ndarray]:
    """Yield the weights for each decreasing penalty, warm-starting each fit from the previous one."""
    weights = np.append(prior, np.zeros(len(rule_matrix) - 1))
    for penalty in penalties:
        weights = fit_lasso_logistic(rule_matrix, labels, penalty, weights)
        yield weights


def _generate_boosted_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    min_leaf_rows: int,
) -> Iterator[Rule]:
    """Grow boosted trees, each on a random half of the features, and yield the path to every node."""
    rng = np.random.default_rng(0)
    names = sorted(features)
    logits = np.full(len(labels), prior)
    sort_indices = {name: np.argsort(features[name], kind="stable") for name in names}
    for _ in range(n_trees):
        probs = _sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_subset = rng.permutation(names)[: (len(names) + 1) // 2].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            splits = []
            for name in feature_subset if len(path) < max_depth else []:
                rows = sort_indices[name][node_mask[sort_indices[name]]]
                split = _find_best_split(
                    features[name][rows], residuals[rows], hessians[rows], min_leaf_rows
                )
                splits.append((*split, name))
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain <= 0:
                leaf_value = residuals[node_mask].sum() / (
                    hessians[node_mask].sum() + _L2_PENALTY
                )
                logits[node_mask] += _LEARNING_RATE * leaf_value
                continue
            for is_above in (False, True):
                condition = Condition(name, is_above, threshold)
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                yield _simplify_rule((*path, condition))


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, min_leaf_rows: int
) -> tuple[float, float]:
    """Return the gain and threshold of the best split. `values` must be sorted in ascending order."""
    splits = np.flatnonzero(values[:-1] < values[1:])
    splits = splits[
        (splits + 1 >= min_leaf_rows) & (splits + 1 <= len(values) - min_leaf_rows)
    ]
    if not len(splits):
        return 0.0, 0.0
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    left_residual = np.cumsum(residuals)[splits]
    left_hessian = np.cumsum(hessians)[splits]
    gains = left_residual**2 / (left_hessian + _L2_PENALTY) - total_residual**2 / (
        total_hessian + _L2_PENALTY
    )
    gains += (total_residual - left_residual) ** 2 / (
        total_hessian - left_hessian + _L2_PENALTY
    )
    best_split = splits[gains.argmax()]
    return float(gains.max()), float(values[best_split : best_split + 2].mean())


def _simplify_rule(path: Rule) -> Rule:
    """Keep only the last condition per feature and direction, which is always the tightest."""
    return tuple(sorted({condition[:2]: condition for condition in path}.values()))


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float((np.logaddexp(0, logits) - labels * logits).sum())
