"""Learn a decision list of threshold rules by sequential covering (Cohen, 1995).

Each rule is grown one condition at a time on two thirds of the examples not covered by an earlier
rule, then pruned on the remaining third. The examples it covers are excluded from later iterations.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, gt, le

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Features = Mapping[str, np.ndarray]

MAX_RULES = 24
MAX_CONDITIONS = 4
MIN_SUPPORT = 2
MIN_PRECISION = 0.8

_GROW_SET_FRACTION = 2 / 3
_MAX_FAILED_SPLITS = 8

_CONDITION_PATTERN = re.compile(r"(\w+)\s*(>|<=)\s*(-?\d*\.?\d+(?:e[-+]?\d+)?)")


@dataclass(frozen=True)
class Condition:
    """A predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on an array or column of feature values."""
        return (gt if self.above else le)(value, self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions whose string form is a valid SQL expression."""

    conditions: tuple[Condition, ...]

    @classmethod
    def parse(cls, text: str, features: Collection[str]) -> "Rule":
        """Parse a rule from its string form. Conditions may only reference the given features."""
        conditions = []
        for clause in text.split(" AND "):
            match = _CONDITION_PATTERN.fullmatch(clause.strip())
            if not match or match[1] not in features:
                raise ValueError(
                    f"{clause!r} does not compare one of {features} by > or <="
                )
            conditions.append(Condition(match[1], match[2] == ">", float(match[3])))
        return cls(tuple(conditions))

    def covers(self, features: Features) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy all conditions."""
        return reduce(
            and_, (cond.holds(features[cond.feature]) for cond in self.conditions)
        )

    def column(self) -> Column:
        """Return the rule as a boolean expression over the feature columns."""
        return reduce(and_, (cond.holds(col(cond.feature)) for cond in self.conditions))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none match."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.column(), str(rule))
    return case_expr


def learn_rules(
    features: Features,
    labels: np.ndarray,
    min_precision: float = MIN_PRECISION,
    min_support: int = MIN_SUPPORT,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that cover the examples where the boolean ``labels`` are true.

    A rule is accepted if it covers at least ``min_support`` positives and reaches ``min_precision``
    on both the remaining uncovered examples and the held-out pruning set. No rules are returned
    unless both classes are present.
    """
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    uncovered = np.ones(len(labels), bool)

    def meets_thresholds(covered: np.ndarray, min_positives: int) -> bool:
        return labels[covered].sum() >= max(
            min_positives, min_precision * covered.sum()
        )

    while (
        len(rules) < MAX_RULES
        and failures < _MAX_FAILED_SPLITS
        and labels[uncovered].any()
    ):
        grow_mask = uncovered & (rng.random(len(labels)) < _GROW_SET_FRACTION)
        prune_mask = uncovered & ~grow_mask
        if conditions := _grow_rule(features, labels, grow_mask):
            rule = _prune_rule(conditions, features, labels, prune_mask)
            covered = uncovered & rule.covers(features)
            if meets_thresholds(covered, min_support) and meets_thresholds(
                covered & prune_mask, 1
            ):
                rules.append(rule)
                uncovered, failures = uncovered & ~covered, 0
                continue
        failures += 1
    return rules


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until no negative examples are covered."""
    conditions = []
    while (
        len(conditions) < MAX_CONDITIONS and 0 < labels[covered].sum() < covered.sum()
    ):
        splits = [
            _find_best_threshold(name, values[covered], labels[covered], above)
            for name, values in features.items()
            if np.ptp(values[covered])
            for above in (True, False)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features[condition.feature])
    return conditions


def _find_best_threshold(
    feature: str, values: np.ndarray, labels: np.ndarray, above: bool
) -> tuple[float, float, Condition]:
    """Return the FOIL gain, relative gap width and condition of a feature's best split."""
    unique_values, codes = np.unique(values, return_inverse=True)
    true_positives = np.cumsum(np.bincount(codes, labels))[:-1]
    num_covered = np.cumsum(np.bincount(codes))[:-1]
    if above:
        true_positives = labels.sum() - true_positives
        num_covered = len(values) - num_covered
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / num_covered / labels.mean()
    )
    best_index = gains.argmax()
    low = float(unique_values[best_index])
    high = float(unique_values[best_index + 1])
    condition = Condition(feature, above, _round_midpoint(low, high))
    return gains[best_index], (high - low) / np.ptp(unique_values), condition


def _round_midpoint(low: float, high: float) -> float:
    """Round an interval's midpoint to the fewest decimals that keep it near the middle."""
    midpoint = (low + high) / 2
    rounded = (round(midpoint, digits) for digits in range(17))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix with the highest smoothed precision on the pruning set."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[prune_mask & rule.covers(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return max(prefixes, key=smoothed_precision)
