"""An interpretable, rule-based quality classifier over text statistics.

Candidate rules are extracted from the paths of boosted trees, and a lasso selects a sparse subset
(Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). The selected rules compile
to one column expression, so scoring is a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

from tierlake.llm.columns import evaluate_once, apply_text_udf
from tierlake.llm.labelled import sample_labelled_docs, collect_training_arrays
from tierlake.llm.text_statistics import TextStatistics, text_statistics
from tierlake.llm.trees import Tree, fit_boosted_trees, prior_margin, sigmoid

_LASSO_MAX_ITERATIONS = 5000
_LASSO_TOLERANCE = 1e-6


class Condition(NamedTuple):
    """A threshold test (`>` or `<=`) on one text statistic."""

    feature: int
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate on an array column of statistics, or on a matrix with one row per statistic."""
        value = statistics[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        name = TextStatistics._fields[self.feature]
        return f"{name} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of high quality as `intercept` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""

        def compute_margin(statistics: Column) -> Column:
            terms = (
                when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
                for rule, weight in self.weights.items()
            )
            return reduce(add, terms, lit(self.intercept))

        return 1 / (1 + exp(-evaluate_once(_statistics_column(text), compute_margin)))

    def __str__(self) -> str:
        rules = (
            f"{w:+.3f} if {' and '.join(map(str, rule))}"
            for rule, w in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 20_000,
    trees: int = 40,
    rule_length: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `sample_rows` documents labelled 0 or 1 in `labels`.

    A larger `penalty` selects fewer rules. Rows with a null id or label are excluded, and ids are
    deduplicated. With a single class or no labels, every text is scored with the smoothed positive
    rate. Only `doc_id`, `text` and the label column are read.
    """
    sample = sample_labelled_docs(docs, labels, label, sample_rows)
    x, y = collect_training_arrays(
        sample, _statistics_column("text"), len(TextStatistics._fields), "label"
    )
    candidates = {
        rule
        for tree in fit_boosted_trees(x, y, trees, rule_length, 0.5)
        for rule in _extract_rules(tree, ())
    }
    # Deduplicate rules that match the same rows, keeping the shortest.
    longest_first = sorted(candidates, key=lambda rule: (-len(rule), rule))
    rules = list(
        {_evaluate_rule(rule, x.T).tobytes(): rule for rule in longest_first}.values()
    )
    if not rules:
        return RuleEnsemble(prior_margin(y), {})
    intercept, *weights = fit_lasso_logistic(
        np.stack([_evaluate_rule(r, x.T) for r in rules], 1), y, penalty
    )
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules, weights, strict=True) if w}
    )


def fit_lasso_logistic(
    rule_matrix: np.ndarray, y: np.ndarray, penalty: float
) -> list[float]:
    """Fit an L1-regularized logistic regression and return the intercept followed by the weights.

    Minimizes mean logistic loss plus `penalty` times the L1 norm of the weights, using accelerated
    proximal gradient descent. Identical rows of `rule_matrix` are aggregated into one weighted row.
    """
    _, unique_idx, inverse_idx = np.unique(
        np.packbits(rule_matrix, 1), axis=0, return_index=True, return_inverse=True
    )
    row_freq = np.bincount(inverse_idx) / len(y)
    positive_freq = np.bincount(inverse_idx, y) / len(y)
    mean = rule_matrix.mean(axis=0)
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    design = np.column_stack(
        [np.ones(len(unique_idx)), (rule_matrix[unique_idx] - mean) / std]
    )
    step = 4 / np.linalg.eigvalsh(design.T @ (design * row_freq[:, None]))[-1]
    shrinkage = step * penalty * np.concatenate([[0], 1 / std])
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_MAX_ITERATIONS):
        updated = (
            lookahead
            - step * (row_freq * sigmoid(design @ lookahead) - positive_freq) @ design
        )
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
        if np.abs(weights - previous).max() < _LASSO_TOLERANCE:
            break
    unscaled_weights = weights[1:] / std
    return [float(weights[0] - unscaled_weights @ mean), *unscaled_weights.tolist()]


def _statistics_column(text: Column | str) -> Column:
    return apply_text_udf(text_statistics, "array<double>", text)


def _evaluate_rule(rule: Rule, statistics):
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _extract_rules(tree: Tree, path: Rule) -> Iterator[Rule]:
    """Yield a rule per non-root node, keeping the tightest condition per feature and direction."""
    if tree.feature is None:
        return
    for above, child in ((False, tree.low), (True, tree.high)):
        inherited = (
            cond for cond in path if (cond.feature, cond.above) != (tree.feature, above)
        )
        rule = tuple(
            sorted([*inherited, Condition(tree.feature, above, tree.threshold)])
        )
        yield rule
        yield from _extract_rules(child, rule)
