"""Decision lists of threshold rules, learned by sequential covering (Cohen, 1995).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the
held-out third. The examples it covers are then removed, and the next rule is learned on the rest.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

Features = Mapping[str, np.ndarray]

MAX_RULES = 16
MAX_CONDITIONS = 4
MIN_SUPPORT = 2
MIN_PRECISION = 0.8


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    """A conjunction of conditions, with total and bad counts of the examples it matched first."""

    conditions: tuple[Condition, ...]
    covered: int
    bad: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Rows that match no rule are kept."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Return a SQL ``CASE`` expression that yields a row's first matching rule, or null."""
        branches = "".join(f"\n  WHEN {rule} THEN '{rule}'" for rule in self.rules)
        return f"CASE{branches}\nEND" if self.rules else "CAST(NULL AS STRING)"

    def first_match(self) -> Column:
        return expr(self.sql())


def learn_decision_list(
    features: Features,
    is_bad: np.ndarray,
    min_support: int = MIN_SUPPORT,
    min_precision: float = MIN_PRECISION,
) -> DecisionList:
    """Learn rules that match bad examples, stopping when support or precision is too low."""
    rules, remaining = [], np.ones(len(is_bad), bool)
    while len(rules) < MAX_RULES and is_bad[remaining].any():
        held_out = _holdout_mask(remaining & is_bad) | _holdout_mask(
            remaining & ~is_bad
        )
        unpruned = _grow_rule(features, is_bad, remaining & ~held_out)
        conditions = _prune_rule(unpruned, features, is_bad, held_out)
        covered = _coverage_mask(conditions, features, remaining)
        rule = Rule(conditions, int(covered.sum()), int(is_bad[covered].sum()))
        if not conditions or rule.bad < max(min_support, min_precision * rule.covered):
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _holdout_mask(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 0)


def _coverage_mask(
    conditions: tuple[Condition, ...], features: Features, mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(features) for condition in conditions)]
    )


def _grow_rule(
    features: Features, is_bad: np.ndarray, mask: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers no good examples."""
    conditions = ()
    while len(conditions) < MAX_CONDITIONS and not is_bad[mask].all():
        splits = (
            _find_best_split(name, values[mask], is_bad[mask], above)
            for name, values in features.items()
            for above in (True, False)
        )
        gain, _, condition = max(filter(None, splits), default=(0, 0, None))
        if gain <= 0:
            break
        conditions += (condition,)
        mask = mask & condition.holds(features)
    return conditions


def _find_best_split(
    feature: str, values: np.ndarray, is_bad: np.ndarray, above: bool
) -> tuple[float, float, Condition] | None:
    """Return ``(gain, margin, condition)`` for the split with the highest information gain.

    The threshold lies between two adjacent values. The margin is their distance in standard
    deviations, and breaks ties in favor of the more robust split.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return None
    n_covered, n_bad = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, is_bad)
    )
    if above:
        n_covered = len(values) - n_covered
        n_bad = is_bad.sum() - n_bad
    gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
    best_index = int(np.argmax(gains))
    low, high = unique_values[best_index : best_index + 2].tolist()
    condition = Condition(feature, above, _round_between(low, high))
    return float(gains[best_index]), (high - low) / float(values.std()), condition


def _round_between(low: float, high: float) -> float:
    """Return a value near the midpoint with the fewest significant digits, for readability."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 8), low
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Features,
    is_bad: np.ndarray,
    held_out: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``conditions`` that minimizes errors on the holdout set."""

    def score_prefix(prefix: tuple[Condition, ...]) -> int:
        covered_labels = is_bad[_coverage_mask(prefix, features, held_out)]
        return 2 * int(covered_labels.sum()) - len(covered_labels)

    prefixes = (conditions[:length] for length in range(1, len(conditions) + 1))
    return max(prefixes, key=score_prefix, default=())
