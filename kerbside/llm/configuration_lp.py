"""Bin packing on a histogram of lengths, using the configuration linear programme (Gilmore and Gomory, 1961).

A configuration is a way to fill one bin. The LP chooses how often to use each, so that the demand for every length is
covered with the fewest bins; its dual assigns each length a weight such that no configuration's total exceeds one.

The LP is solved by multiplicative weights. Each pass covers the demand with the highest-weight configurations from a
knapsack pricing subproblem. A length's weight is then increased if it was packed in bins of total weight below one,
and decreased if above, so that hard-to-place lengths are placed earlier in the next pass. A cover whose bins all have
equal weight is optimal, and any weights give a lower bound (Farley, 1990), which is used for early stopping. The
fractional solution is rounded, and the small residual problem is solved again.

The running time depends on the capacity and is almost independent of the number of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np

# The (length, copies) pairs in one bin, longest first.
Configuration = tuple[tuple[int, int], ...]

# Initial weights are the lengths raised to this power, because long items are harder to place.
_PRIOR = 1.15
_LEARNING_RATE = 0.4
_MAX_PASSES = 8
# Stop once a cover is within this relative tolerance of the lower bound.
_TOLERANCE = 1e-5
# Each pricing step returns all configurations with at least this fraction of the maximum weight.
_ACCEPTANCE_RATIO = 0.97


def plan_bins(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of bins per configuration. Together the bins hold exactly the items in the histogram."""
    demand, plan = +Counter(histogram), Counter()

    def allocate_bins(configuration: Configuration, num_bins: int) -> None:
        num_bins = min(
            num_bins, *(demand[length] // copies for length, copies in configuration)
        )
        demand.subtract({length: num_bins * copies for length, copies in configuration})
        plan[configuration] += num_bins

    while demand := +demand:
        usage = solve_fractional(demand, capacity)
        for configuration, num_bins in usage.items():
            allocate_bins(configuration, math.floor(num_bins + 1e-9))
        # Rounding up the fullest configurations wastes the least space and guarantees progress.
        max_used = max(map(_used_capacity, usage))
        for configuration in (
            configuration
            for configuration in usage
            if _used_capacity(configuration) == max_used
        ):
            allocate_bins(configuration, 1)
    return +plan


def solve_fractional(
    demand: dict[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return fractional bin counts that cover the demand exactly, taken from the best pass."""
    weights = {length: (length / capacity) ** _PRIOR for length in sorted(demand)}
    lower_bound = sum(length * count for length, count in demand.items()) / capacity
    covers = []
    for _ in range(_MAX_PASSES):
        covers.append(usage := _cover_demand(demand, weights, capacity))
        max_weight = _total_weight(next(iter(usage)), weights)
        lower_bound = max(
            lower_bound,
            sum(weights[length] * count for length, count in demand.items())
            / max_weight,
        )
        if sum(usage.values()) <= math.ceil(lower_bound) * (1 + _TOLERANCE):
            break
        multipliers = Counter()
        for configuration, num_bins in usage.items():
            for length, copies in configuration:
                multipliers[length] += (
                    num_bins
                    * copies
                    / demand[length]
                    / _total_weight(configuration, weights)
                )
        weights = {
            length: weight * multipliers[length] ** _LEARNING_RATE
            for length, weight in weights.items()
        }
    return min(covers, key=lambda usage: sum(usage.values()))


def _cover_demand(
    demand: dict[int, int], weights: dict[int, float], capacity: int
) -> dict[Configuration, float]:
    """Greedily use each highest-weight configuration until one of its lengths is covered, then reprice the rest."""
    uncovered = {length: float(demand[length]) for length in weights}
    usage = {}
    while uncovered:
        available = {length: math.ceil(count) for length, count in uncovered.items()}
        for configuration in _find_max_weight_configurations(
            available, weights, capacity
        ):
            if all(length in uncovered for length, _ in configuration):
                usage[configuration] = num_bins = min(
                    uncovered[length] / copies for length, copies in configuration
                )
                for length, copies in configuration:
                    uncovered[length] -= num_bins * copies
                    if uncovered[length] <= 1e-12 * demand[length]:
                        del uncovered[length]
    return usage


def _find_max_weight_configurations(
    available: dict[int, int], weights: dict[int, float], capacity: int
) -> Iterator[Configuration]:
    """Solve a bounded knapsack over the lengths, shortest first, splitting copies into bundles of 1, 2, 4, ...

    For every bundle, this finds the maximum-weight configuration with no longer item. Those that meet the acceptance
    ratio are yielded in descending order of weight.
    """
    bundles = []
    for length, count in available.items():
        remaining = min(count, capacity // length)
        copies = 1
        while remaining > 0:
            bundles.append((length, min(copies, remaining)))
            remaining, copies = remaining - copies, 2 * copies

    # DP tables by capacity: the maximum weight that fits, and the last bundle chosen at each step, for backtracking.
    best = np.zeros(capacity + 1)
    backpointers = np.full((len(bundles) + 1, capacity + 1), -1, np.int16)
    scores = np.zeros(len(bundles))
    for bundle, (length, copies) in enumerate(bundles):
        size = length * copies
        with_bundle = best[: capacity + 1 - size] + weights[length] * copies
        scores[bundle], backpointers[bundle + 1] = with_bundle[-1], backpointers[bundle]
        backpointers[bundle + 1, size:][with_bundle >= best[size:]] = bundle
        np.maximum(best[size:], with_bundle, out=best[size:])

    for bundle in np.argsort(-scores, kind="stable")[
        : np.count_nonzero(scores >= _ACCEPTANCE_RATIO * scores.max())
    ].tolist():
        free_capacity, configuration = capacity, Counter()
        while bundle >= 0:
            length, copies = bundles[bundle]
            configuration[length] += copies
            free_capacity -= length * copies
            bundle = backpointers.item(bundle, free_capacity)
        yield tuple(configuration.items())


def _total_weight(configuration: Configuration, weights: dict[int, float]) -> float:
    return sum(weights[length] * copies for length, copies in configuration)


def _used_capacity(configuration: Configuration) -> int:
    return sum(length * copies for length, copies in configuration)
