"""Learn an ordered list of threshold rules by sequential covering (Cohen, 1995).

Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the
other third. The list is applied as one ``CASE WHEN`` expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

type Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds[T: (np.ndarray, Column)](self, values: T) -> T:
        """Test the feature's values, given as an array or as a column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """Conditions that must all hold, and how many examples it newly covered, rightly or wrongly."""

    conditions: tuple[Condition, ...]
    right: int
    wrong: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that a row's feature columns meet; null if they meet none."""
    case = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        tests = (
            condition.holds(F.col(condition.feature)) for condition in rule.conditions
        )
        case = case.when(reduce(and_, tests), str(rule))
    return case


def learn_rules(
    features: Features, targets: np.ndarray, min_precision: float = 0.7
) -> list[Rule]:
    """Rules that cover the examples marked in ``targets``. The examples' order doesn't matter.

    Learning ends with the first rule whose smoothed precision on the pruning examples is below
    ``min_precision``.
    """
    order = np.lexsort([*features.values(), targets])
    features, targets = {
        name: values[order] for name, values in features.items()
    }, targets[order]
    # Sorted by class, every third example gives both parts the same balance.
    pruning = np.arange(len(targets)) % 3 == 2
    left, rules = np.ones(len(targets), bool), []
    while conditions := _grow_rule(features, targets, left & ~pruning):
        conditions = _prune_rule(conditions, features, targets, left & pruning)
        hit = left & _matches_conditions(conditions, features)
        if _smoothed_precision(hit & pruning, targets) < min_precision:
            break
        rules.append(Rule(tuple(conditions), *_count_coverage(hit, targets)))
        left &= ~hit
    return rules


def _grow_rule(
    features: Features, targets: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    """Add the condition with the highest FOIL gain until the rule covers only targets."""
    conditions = []
    while all(_count_coverage(rows, targets)):
        splits = (
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[rows], targets[rows])
        )
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        rows = rows & condition.holds(features[condition.feature])
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, targets: np.ndarray
) -> list[tuple]:
    """The (gain, condition) of a feature's best upper bound and of its best lower bound."""
    levels, places = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    right, covered = (
        np.cumsum(np.bincount(places, each))[:-1] for each in (targets, None)
    )
    sides = {
        False: (right, covered),
        True: (targets.sum() - right, len(targets) - covered),
    }
    splits = []
    for above, (right, covered) in sides.items():
        gains = right * np.log2(np.maximum(right, 1) / covered / targets.mean())
        cut = int(gains.argmax())
        splits.append(
            (gains[cut], Condition(name, above, _round_between(*levels[cut : cut + 2])))
        )
    return splits


def _round_between(low: float, high: float) -> float:
    """A number with few digits near the middle of a gap, so that rules are easy to read."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 17))
    near = (
        x for x in rounded if abs(x - middle) <= (high - low) / 4 and low <= x < high
    )
    return next(near, float(low))


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    targets: np.ndarray,
    rows: np.ndarray,
) -> list[Condition]:
    """The shortest start of a rule with the best smoothed precision on the pruning examples."""

    def worth(length: int) -> float:
        return _smoothed_precision(
            rows & _matches_conditions(conditions[:length], features), targets
        )

    return conditions[: max(range(1, len(conditions) + 1), key=worth)]


def _matches_conditions(conditions: list[Condition], features: Features) -> np.ndarray:
    return reduce(and_, (each.holds(features[each.feature]) for each in conditions))


def _smoothed_precision(rows: np.ndarray, targets: np.ndarray) -> float:
    """The share of targets among the rows by Laplace's rule, so that a few rows prove little."""
    right, wrong = _count_coverage(rows, targets)
    return (right + 1) / (right + wrong + 2)


def _count_coverage(rows: np.ndarray, targets: np.ndarray) -> tuple[int, int]:
    return int((rows & targets).sum()), int((rows & ~targets).sum())
