"""Decision lists of threshold rules, learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from platewatch.functions.choices import all_of, first_match

# One in this many rows is held out of the growing set and used to prune the rule.
PRUNE_SET_DIVISOR = 3


class Condition(NamedTuple):
    """A threshold test on one statistic: `>` if `is_above`, otherwise `<=`."""

    statistic: str
    is_above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](
        self, statistics: Mapping[str, Values]
    ) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = statistics[self.statistic]
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    """A rule that rejects rows matching all of its conditions.

    `right` and `wrong` count its true and false positives among the training rows not covered by earlier rules.
    """

    conditions: tuple[Condition, ...]
    right: int = 0
    wrong: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is rejected by the first matching rule and accepted if none match."""

    rules: tuple[Rule, ...] = ()

    def rejecting_rule(self, statistics: Mapping[str, Column]) -> Column:
        """Build a single CASE expression that returns the text of the first matching rule, or null."""
        cases = (
            (
                all_of(condition.holds(statistics) for condition in rule.conditions),
                str(rule),
            )
            for rule in self.rules
        )
        return first_match(cases).cast("string")


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick a threshold with few significant digits near the midpoint, to keep rules readable and margins wide."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _find_best_condition(
    statistics: Mapping[str, np.ndarray], is_bad: np.ndarray, indices: np.ndarray
) -> Condition | None:
    """Find the condition with the highest FOIL gain (bad rows covered times the gain in log precision) on `indices`."""
    best = None
    best_gain = 1e-9
    n_bad = is_bad[indices].sum()
    for name, values in statistics.items():
        order = indices[np.argsort(values[indices])]
        sorted_values = values[order]
        split_points = np.flatnonzero(np.diff(sorted_values) > 0)
        if not len(split_points):
            continue
        n_below = split_points + 1
        n_bad_below = np.cumsum(is_bad[order])[split_points]
        for is_above, n_covered, n_bad_covered in (
            (True, len(indices) - n_below, n_bad - n_bad_below),
            (False, n_below, n_bad_below),
        ):
            gains = n_bad_covered * np.log(
                np.maximum(n_bad_covered, 1) / n_covered * len(indices) / n_bad
            )
            if gains.max() > best_gain:
                low, high = sorted_values[split_points[gains.argmax()] :][:2].tolist()
                best = Condition(name, is_above, _pick_round_threshold(low, high))
                best_gain = gains.max()
    return best


def _grow_rule(
    statistics: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    indices: np.ndarray,
    max_conditions: int,
) -> list[Condition]:
    conditions: list[Condition] = []
    while (
        len(conditions) < max_conditions
        and is_bad[indices].any()
        and (best := _find_best_condition(statistics, is_bad, indices))
    ):
        conditions.append(best)
        indices = indices[best.holds(statistics)[indices]]
    return conditions


def learn_decision_list(
    statistics: Mapping[str, np.ndarray],
    is_bad: Sequence[bool],
    max_rules: int = 16,
    max_conditions: int = 4,
    min_coverage: int = 3,
    min_precision: float = 0.8,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that reject bad rows, fitting each rule on the rows not covered by earlier rules.

    Each rule is grown on two thirds of those rows and pruned to the prefix of conditions that scores best on the
    held-out third, preferring the shortest on ties. It is accepted if its held-out score is positive, it covers at
    least `min_coverage` bad rows and it reaches `min_precision`. Training stops once three consecutive splits yield
    no accepted rule. Single-class input produces no rules.
    """
    is_bad = np.asarray(is_bad, bool)
    rng = np.random.default_rng(seed)
    remaining = np.arange(len(is_bad))
    rules = []
    failures = 0
    while (
        len(rules) < max_rules
        and failures < PRUNE_SET_DIVISOR
        and is_bad[remaining].sum() >= min_coverage
    ):
        shuffled = rng.permutation(remaining)
        sorted_by_class = shuffled[np.argsort(is_bad[shuffled], kind="stable")]
        prune_set = sorted_by_class[::PRUNE_SET_DIVISOR]
        failures += 1
        if not (
            conditions := _grow_rule(
                statistics, is_bad, np.setdiff1d(remaining, prune_set), max_conditions
            )
        ):
            continue
        prefix_masks = np.logical_and.accumulate(
            [condition.holds(statistics) for condition in conditions]
        )
        prune_scores = prefix_masks[:, prune_set] @ np.where(is_bad[prune_set], 1, -1)
        best_index = int(prune_scores.argmax())
        covered_labels = is_bad[remaining[prefix_masks[best_index, remaining]]]
        if (
            prune_scores[best_index] > 0
            and covered_labels.sum() >= min_coverage
            and covered_labels.mean() >= min_precision
        ):
            rules.append(
                Rule(
                    tuple(conditions[: best_index + 1]),
                    int(covered_labels.sum()),
                    int((~covered_labels).sum()),
                )
            )
            remaining = remaining[~prefix_masks[best_index, remaining]]
            failures = 0
    return DecisionList(tuple(rules))
