"""Plan a bin packing from the length histogram alone, whose size is bounded by the sequence length.

A configuration is a multiset of lengths that fit in one sequence. The configuration linear program
covers the histogram with as few of them as possible. It is solved by multiplicative weights: each
length has a price that falls as its demand is covered, and a knapsack solver finds the
highest-value configurations.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Configuration = tuple[int, ...]

_NUM_PASSES = 6
# Initial prices are the length raised to this power, since long items are harder to place.
_INITIAL_PRICE_EXPONENT = 1.02
# Within a pass, a price is scaled by the uncovered fraction of its demand raised to this power.
_DISCOUNT_EXPONENT = 0.002
# Each step covers this fraction of the remaining demand for the configuration's scarcest length.
_STEP_SIZE = 0.3
# Each knapsack solve yields the configurations worth at least this fraction of the best value.
_ACCEPTANCE_THRESHOLD = 0.995
_EPSILON = 1e-6


def plan_packing(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences to fill with each configuration, using every item once.

    The fractional solution is rounded down, and the few remaining items are packed best-fit
    decreasing. Running time grows with the capacity but only logarithmically with the counts.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    plan: Counter[Configuration] = Counter()
    remaining = Counter(histogram)
    for configuration, amount in solve_relaxation(histogram, capacity).items():
        length_counts = Counter(configuration)
        if n_sequences := min(
            int(amount),
            *(remaining[length] // n for length, n in length_counts.items()),
        ):
            plan[configuration] = n_sequences
            remaining.subtract(
                {length: n_sequences * n for length, n in length_counts.items()}
            )
    plan.update(_pack_best_fit(sorted(remaining.elements(), reverse=True), capacity))
    return dict(plan)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation, returning a fractional amount per configuration.

    After each pass, the price of a length is scaled up by the wasted space in the configurations
    that covered it, so the next pass places it while complementary lengths are still available.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    prices = np.where(
        demand > 0, np.arange(capacity + 1) ** _INITIAL_PRICE_EXPONENT, 0.0
    )
    solutions = []
    for _ in range(_NUM_PASSES):
        solutions.append(_cover_demand(demand.tolist(), prices.tolist()))
        cost = np.zeros(capacity + 1)
        for configuration, amount in solutions[-1].items():
            np.add.at(cost, list(configuration), amount * capacity / sum(configuration))
        prices *= np.sqrt(cost / np.maximum(demand, 1))
    return min(solutions, key=lambda solution: sum(solution.values()))


def _cover_demand(
    demand: list[float], initial_prices: list[float]
) -> dict[Configuration, float]:
    remaining = list(demand)
    prices = list(initial_prices)
    amounts: Counter[Configuration] = Counter()
    while any(prices):
        for configuration in _iter_best_configurations(prices):
            length_counts = Counter(configuration)
            max_amount = min(
                remaining[length] / n for length, n in length_counts.items()
            )
            if max_amount == 0:
                continue
            amount = min(max_amount, max(1, int(max_amount * _STEP_SIZE)))
            amounts[configuration] += amount
            for length, n in length_counts.items():
                residual = remaining[length] - amount * n
                remaining[length] = residual if residual > _EPSILON else 0
                discount = (remaining[length] / demand[length]) ** _DISCOUNT_EXPONENT
                prices[length] = initial_prices[length] * discount
    return dict(amounts)


def _iter_best_configurations(prices: list[float]) -> Iterator[Configuration]:
    """Yield the highest-value configuration for each length if it meets the acceptance threshold.

    The caller updates ``prices`` between yields, so each one is rechecked at the current prices.
    """
    price_snapshot = np.array(prices)
    capacity = len(price_snapshot) - 1
    values, choices = _solve_knapsack(price_snapshot)
    min_value = _ACCEPTANCE_THRESHOLD * values[capacity]
    for length in np.flatnonzero(
        (price_snapshot > 0) & (price_snapshot + values[::-1] >= min_value)
    )[::-1].tolist():
        items, free_space = [length], capacity - length
        while values[free_space] > 0:
            if price_snapshot[choices[free_space]] > 0:
                items.append(choices[free_space])
            free_space -= choices[free_space]
        if sum(prices[item] for item in items) >= min_value:
            yield tuple(sorted(items, reverse=True))


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each capacity's optimal unbounded knapsack value and one item of that solution."""
    values, choices = np.zeros(len(prices)), [0]
    for capacity in range(1, len(prices)):
        totals = prices[capacity:0:-1] + values[:capacity]
        best_remainder = int(totals.argmax())
        values[capacity] = totals[best_remainder]
        choices.append(capacity - best_remainder)
    return values, choices


def _pack_best_fit(lengths: list[int], capacity: int) -> list[Configuration]:
    sorted_bins: list[tuple[int, Configuration]] = []
    for length in lengths:
        best_idx = bisect.bisect_left(sorted_bins, (length, ()))
        free_space, items = (
            sorted_bins.pop(best_idx) if best_idx < len(sorted_bins) else (capacity, ())
        )
        bisect.insort(sorted_bins, (free_space - length, (*items, length)))
    return [items for _, items in sorted_bins]
