"""Decision lists over numeric features, learned by sequential covering and applied as CASE WHEN."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of stratified folds. A rule is grown on all but one and pruned on the held-out fold.
_FOLDS = 3

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def holds[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that classifies matching rows as positive."""

    conditions: tuple[Condition, ...]

    def holds[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Features, labels: np.ndarray, min_support: int = 3
) -> list[Rule]:
    """Learn rules for the positive class of boolean `labels`, each on the rows not yet covered.

    A rule is accepted if it covers at least `min_support` positives, and more positives than
    negatives both overall and on the validation fold. Learning stops when no fold yields such a
    rule. No rules are learned unless both classes are present. Ties between candidate conditions
    are broken by the widest relative gap between the values on either side of the threshold.
    """
    rules = []
    while rule := _learn_next_rule(features, labels, min_support):
        rules.append(rule)
        features, labels = _select_rows(features, labels, ~rule.holds(features))
    return rules


def _learn_next_rule(
    features: Features, labels: np.ndarray, min_support: int
) -> Rule | None:
    fold_ids = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _FOLDS
    for fold in range(_FOLDS):
        validation_set = _select_rows(features, labels, fold_ids == fold)
        conditions = _grow_rule(*_select_rows(features, labels, fold_ids != fold))
        if not conditions:
            continue
        candidates = (
            Rule(conditions[:length]) for length in range(1, len(conditions) + 1)
        )
        rule = max(
            candidates, key=lambda candidate: _net_coverage(candidate, *validation_set)
        )
        if (
            min(
                _net_coverage(rule, *validation_set),
                _net_coverage(rule, features, labels),
            )
            > 0
            and labels[rule.holds(features)].sum() >= min_support
        ):
            return rule
    return None


def _grow_rule(features: Features, labels: np.ndarray) -> tuple[Condition, ...]:
    """Add the highest-gain condition until only positives are covered or no split has any gain."""
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, features[name], labels)
        ]
        if not splits:
            break
        _, condition = max(splits, key=lambda split: split[0])
        conditions.append(condition)
        features, labels = _select_rows(features, labels, condition.holds(features))
    return tuple(conditions)


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return a feature's best positive-gain split in each direction, with its (FOIL gain, gap)."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, labels))[:-1]
    counts_by_direction = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(labels) - rows_below),
    }
    splits = []
    for above, (positives, covered) in counts_by_direction.items():
        gains = positives * np.log2(np.maximum(positives, 1) / covered / labels.mean())
        best = gains.argmax()
        if gains[best] > 0:
            low, high = unique_values[best : best + 2]
            gap = (high - low) / (abs(high) + abs(low))
            splits.append(
                ((gains[best], gap), Condition(feature, above, float(low + high) / 2))
            )
    return splits


def _net_coverage(rule: Rule, features: Features, labels: np.ndarray) -> int:
    """Return the rule's true positive count minus its false positive count."""
    covered_labels = labels[rule.holds(features)]
    return 2 * int(covered_labels.sum()) - len(covered_labels)


def _select_rows(
    features: Features, labels: np.ndarray, mask: np.ndarray
) -> tuple[Features, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}, labels[mask]
