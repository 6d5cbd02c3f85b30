"""Decision lists of threshold rules, learned by sequential covering.

As in Cohen's "Fast Effective Rule Induction" (1995), a rule is grown on two thirds of the examples
by information gain and pruned on the other third. The examples it covers are then removed, and the
next rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]

_PRUNING_SET_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping) -> np.ndarray | Column:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.75,
) -> list[Rule]:
    """Learn an ordered list of rules that cover positive examples. Feature values must be finite.

    A rule is accepted if it covers at least ``min_support`` remaining positives and reaches
    ``min_precision`` on both the remaining examples and the pruning set. Learning stops when none
    of the three grow/prune splits yields such a rule.
    """
    rules, failures = [], 0
    while failures < _PRUNING_SET_STRIDE and labels.sum() >= max(min_support, 1):
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        prune_mask = rank_in_class % _PRUNING_SET_STRIDE == failures
        failures += 1
        conditions = _grow_rule(
            _select_examples(examples, ~prune_mask), labels[~prune_mask]
        )
        if not conditions:
            continue
        rule = _prune_rule(
            conditions, _select_examples(examples, prune_mask), labels[prune_mask]
        )
        covered = rule.holds(examples)
        subsets = (labels[covered], labels[covered & prune_mask])
        is_precise = all(
            subset.sum() >= min_precision * len(subset) for subset in subsets
        )
        if is_precise and subsets[0].sum() >= min_support:
            rules.append(rule)
            examples = _select_examples(examples, ~covered)
            labels = labels[~covered]
            failures = 0
    return rules


def _grow_rule(examples: Examples, labels: np.ndarray) -> list[Condition]:
    """Greedily add conditions until only positives are covered or no split has positive gain."""
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(name, examples[name], labels)
        ]
        if not splits:
            break
        _, condition = max(splits, key=lambda split: split[0])
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, labels = _select_examples(examples, covered), labels[covered]
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Find a feature's best lower and upper bounds, scored by gain with margin as a tiebreaker."""
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    n_below, n_pos_below = (
        np.bincount(level_indices, w).cumsum()[:-1] for w in (None, labels)
    )
    sides = {
        False: (n_pos_below, n_below),
        True: (labels.sum() - n_pos_below, len(labels) - n_below),
    }
    splits = []
    for above, (n_pos, n_covered) in sides.items():
        gain = n_pos * np.log(np.maximum(n_pos, 1) / n_covered / labels.mean())
        best = gain.argmax()
        low, high = levels[best : best + 2]
        if gain[best] > 0:
            # The midpoint of two adjacent doubles may round up to the higher one.
            threshold = min((low + high) / 2, np.nextafter(high, low))
            score = gain[best], (high - low) / values.std()
            splits.append((score, Condition(feature, above, float(threshold))))
    return splits


def _prune_rule(
    conditions: list[Condition], examples: Examples, labels: np.ndarray
) -> Rule:
    """Keep the shortest prefix of conditions with the best smoothed precision on held-out data."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[rule.holds(examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    def build_prefix_rule(n: int) -> Rule:
        # Keep only the last bound per feature and direction, since it is the tightest.
        return Rule(tuple({(c.feature, c.above): c for c in conditions[:n]}.values()))

    return max(
        map(build_prefix_rule, range(1, len(conditions) + 1)), key=smoothed_precision
    )


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}
