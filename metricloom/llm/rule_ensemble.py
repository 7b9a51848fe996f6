"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees are fitted to the statistics of labelled texts, and the path to each node becomes a
candidate rule. Lasso logistic regression selects and weights a few rules. The model compiles to one Spark expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

from metricloom.llm.text_statistics import STATISTICS, text_statistics
from metricloom.llm.training import sample_labelled_docs, prior_log_odds, sigmoid

TRAINING_ROWS = 20_000
ROWS_PER_TREE = 4_000
PENALTY = 0.002

_TREES, _DEPTH, _SHRINKAGE = 40, 3, 0.3
_MIN_ROWS_PER_NODE = 2
_MOST_NEWTON_STEPS = 25
_MOST_SWEEPS = 100
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A split predicate: ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(
    rule: Rule, statistics: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of the positive class as ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Build a Spark expression that computes the positive-class probability from a struct of statistics."""
        terms = [
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def _best_split(
    statistics: dict[str, np.ndarray], residuals: np.ndarray, rows: np.ndarray
) -> tuple[str, float] | None:
    """Return the statistic and midpoint threshold that most reduce the residual variance of ``rows``, if any."""
    best_split, best_gain = None, 1e-9
    n_left = np.arange(1, len(rows))
    has_min_rows = np.minimum(n_left, n_left[::-1]) >= _MIN_ROWS_PER_NODE
    for name, column in statistics.items() if has_min_rows.any() else ():
        sorted_rows = rows[np.argsort(column[rows], kind="stable")]
        values = column[sorted_rows]
        sums = np.cumsum(residuals[sorted_rows] - residuals[rows].mean())[:-1]
        gains = np.where(
            has_min_rows & (values[1:] > values[:-1]),
            sums**2 * len(rows) / (n_left * n_left[::-1]),
            0,
        )
        if gains[idx := gains.argmax()] > best_gain:
            best_split = (name, float(values[idx : idx + 2].mean()))
            best_gain = gains[idx]
    return best_split


def _leaves(
    statistics: dict[str, np.ndarray],
    residuals: np.ndarray,
    rows: np.ndarray,
    path: Rule = (),
) -> Iterator[Rule]:
    """Fit a regression tree to the residuals and yield the decision path to each leaf."""
    split = _best_split(statistics, residuals, rows) if len(path) < _DEPTH else None
    if split is None:
        yield path
        return
    for condition in (Condition(split[0], above, split[1]) for above in (False, True)):
        yield from _leaves(
            statistics,
            residuals,
            rows[condition.holds(statistics)[rows]],
            (*path, condition),
        )


def _candidate_rules(
    statistics: dict[str, np.ndarray], labels: np.ndarray, rows_per_tree: int, seed: int
) -> list[Rule]:
    """Extract candidate rules from boosted trees fitted with row and feature subsampling.

    Rules that match the same rows are deduplicated, keeping the shortest.
    """
    rng = np.random.default_rng(seed)
    margins = np.full(len(labels), prior_log_odds(labels))
    paths = []
    for _ in range(_TREES):
        probs = sigmoid(margins)
        rows = rng.permutation(len(labels))[
            : min(rows_per_tree, len(labels) - len(labels) // 4)
        ]
        feature_names = rng.permutation([*statistics])[
            : len(statistics) // 2 + 1
        ].tolist()
        for leaf in filter(
            None,
            _leaves(
                {name: statistics[name] for name in feature_names}, labels - probs, rows
            ),
        ):
            in_leaf = _evaluate_rule(leaf, statistics)
            margins[in_leaf] += (
                _SHRINKAGE
                * (labels - probs)[in_leaf].sum()
                / (1 + (probs - probs**2)[in_leaf].sum())
            )
            paths += [leaf[: depth + 1] for depth in range(len(leaf))]
    unique_rules = {}
    for path in sorted(paths, key=len):
        unique_rules.setdefault(
            np.packbits(_evaluate_rule(path, statistics)).tobytes(), path
        )
    return [*unique_rules.values()]


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log-loss plus ``penalty`` times the weights' L1 norm.

    Each Newton step solves a penalised quadratic approximation by coordinate descent, then backtracks by step halving.
    """
    design = np.column_stack([np.ones(len(labels), np.float32), design])
    penalties = np.r_[0.0, np.full(design.shape[1] - 1, penalty)]
    weights = np.r_[prior_log_odds(labels), np.zeros(design.shape[1] - 1)]

    def objective(candidate: np.ndarray) -> float:
        margins = design @ candidate.astype(design.dtype)
        return np.mean(
            np.logaddexp(0, margins) - labels * margins
        ) + penalties @ np.abs(candidate)

    for _ in range(_MOST_NEWTON_STEPS):
        probs = sigmoid(design @ weights.astype(design.dtype))
        gradient = ((probs - labels).astype(design.dtype) @ design).astype(float) / len(
            labels
        )
        hessian = (design.T * np.maximum(probs - probs**2, 1e-5) @ design).astype(
            float
        ) / len(labels)
        candidate, diagonal = weights.copy(), hessian.diagonal() + 1e-12
        for _ in range(_MOST_SWEEPS):
            previous = candidate.copy()
            for idx in np.flatnonzero(
                (candidate != 0) | (np.abs(gradient) > penalties)
            ):
                unpenalised = candidate[idx] - gradient[idx] / diagonal[idx]
                soft_thresholded = np.sign(unpenalised) * max(
                    abs(unpenalised) - penalties[idx] / diagonal[idx], 0
                )
                gradient += hessian[idx] * (soft_thresholded - candidate[idx])
                candidate[idx] = soft_thresholded
            if np.abs(candidate - previous).max() < _TOLERANCE:
                break
        while (
            objective(candidate) > objective(weights)
            and np.abs(candidate - weights).max() >= _TOLERANCE
        ):
            candidate = (candidate + weights) / 2
        max_delta = np.abs(candidate - weights).max()
        weights = candidate
        if max_delta < _TOLERANCE:
            break
    return float(weights[0]), weights[1:]


def fit_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    penalty: float,
    seed: int = 0,
    rows_per_tree: int = ROWS_PER_TREE,
) -> RuleEnsemble:
    """Fit a rule ensemble to columns of statistics. The model is intercept-only unless both classes are present."""
    rules = (
        _candidate_rules(statistics, labels, rows_per_tree, seed)
        if len(set(labels)) == 2
        else []
    )
    if not rules:
        return RuleEnsemble(prior_log_odds(labels), {})
    intercept, weights = lasso_logistic(
        np.column_stack([_evaluate_rule(rule, statistics) for rule in rules]),
        labels,
        penalty,
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def train_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    statistics: Sequence[str] = STATISTICS,
    penalty: float = PENALTY,
    training_rows: int = TRAINING_ROWS,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = 0,
) -> RuleEnsemble:
    """Train on the text statistics of a random sample of at most ``training_rows`` labelled documents.

    Each tree is fitted to 75% of the sample, capped at ``rows_per_tree``; the lasso uses the full sample. A higher
    ``penalty`` selects fewer rules. Null and conflicting labels are skipped, and rows are deduplicated. With only one
    class, the model predicts the smoothed positive rate for every text; with no examples, 0.5.
    """
    sample = sample_labelled_docs(docs, labels, label, training_rows, key, text, seed)
    features = sample.select("draw", "label", text_statistics().alias("all")).select(
        "draw", "label", "all.*"
    )
    table = (
        features.dropDuplicates(["draw"]).orderBy("draw").limit(training_rows).toArrow()
    )
    columns = {name: table[name].to_numpy() for name in statistics}
    return fit_rules(
        columns, table["label"].to_numpy().astype(float), penalty, seed, rows_per_tree
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, *, text: str = "text"
) -> DataFrame:
    """Add or overwrite ``quality_score``, the positive-class probability computed on the full text.

    Texts that match the same rules get the same score. Null or empty text is scored with all statistics set to 0.
    All rows are preserved, including duplicates, and other columns pass through. Empty input produces empty output,
    and no shuffle is required.
    """
    return docs.withColumn("quality_score", model.probability(text_statistics(text)))
