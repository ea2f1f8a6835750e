"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

The input is a histogram: ``demand[i]`` items have size ``i + 1``, and the bin capacity is
``len(demand)``. A *pattern* counts the items of each size in one bin. Runtime depends only on the
number of sizes, not on the number of items.
"""

from collections.abc import Iterator

import numpy as np

TOLERANCE = 1e-9

# Stop once the solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4


def price_patterns(prices: np.ndarray) -> np.ndarray:
    """Return the highest-value pattern containing each size by solving an unbounded knapsack."""
    capacity = len(prices)
    values = np.zeros(capacity)
    patterns = np.zeros((capacity, capacity))
    for space in range(1, capacity):
        candidate_values = prices[:space] + values[space - 1 :: -1]
        item = int(candidate_values.argmax())
        if candidate_values[item] > values[space - 1] + TOLERANCE:
            values[space], patterns[space] = (
                candidate_values[item],
                patterns[space - 1 - item],
            )
            patterns[space, item] += 1
        else:
            values[space], patterns[space] = values[space - 1], patterns[space - 1]
    return patterns[::-1] + np.eye(capacity)


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build greedy patterns that each exhaust one size, which makes them linearly independent."""
    basis = np.zeros((len(sizes), len(sizes)))
    remaining = demand.copy()
    for pattern in basis:
        space = capacity
        while (feasible := np.flatnonzero((remaining > 0) & (sizes <= space))).size:
            pattern[feasible[-1]], space = divmod(space, sizes[feasible[-1]])
        used = np.flatnonzero(pattern)
        bottleneck = used[(remaining[used] / pattern[used]).argmin()]
        remaining -= pattern * remaining[bottleneck] / pattern[bottleneck]
        remaining[bottleneck] = 0
    return basis


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for patterns and fractional bin counts that use the fewest bins.

    Uses the revised simplex method. The knapsack subproblem generates columns at the current dual
    prices, and they enter the basis while the value of any of them exceeds the cost of one bin.
    """
    capacity = len(demand)
    active = np.flatnonzero(demand)
    sizes = active + 1
    # Perturb the demand slightly to avoid degenerate pivots, so the method cannot cycle.
    perturbed_demand = demand[active] * (
        1 + 1e-6 * np.random.default_rng(0).random(len(active))
    )
    basis = _build_initial_basis(sizes, perturbed_demand, capacity)
    lower_bound = perturbed_demand @ sizes / capacity
    while True:
        inverse = np.linalg.inv(basis.T)
        bins = inverse @ perturbed_demand
        prices = np.zeros(capacity)
        prices[active] = inverse.sum(axis=0)
        columns = price_patterns(prices)[np.ix_(active, active)]
        best_value = (columns @ prices[active]).max()
        lower_bound = max(lower_bound, bins.sum() / best_value)
        if bins.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            patterns = np.zeros((len(active), capacity), dtype=np.int64)
            patterns[:, active] = basis
            return patterns, np.maximum(inverse @ demand[active], 0)
        while (values := columns @ inverse.sum(axis=0)).max() - 1 > (
            best_value - 1
        ) / 8:
            entering = columns[values.argmax()]
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            eligible = np.flatnonzero(direction > 1e-7)
            leaving = eligible[(bins[eligible] / direction[eligible]).argmin()]
            step = bins[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            bins -= step * direction
            changed = np.flatnonzero(abs(direction) > TOLERANCE)
            inverse[changed] -= np.outer(direction[changed], pivot_row)
            basis[leaving], bins[leaving], inverse[leaving] = entering, step, pivot_row


def _first_fit_decreasing(demand: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    remaining = demand.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        space = len(remaining)
        while (feasible := np.flatnonzero((remaining - pattern)[:space])).size:
            item = feasible[-1]
            pattern[item] = min(remaining[item], space // (item + 1))
            space -= pattern[item] * (item + 1)
        repeats = _max_pattern_repeats(pattern, remaining)
        remaining -= repeats * pattern
        yield pattern, repeats


def _max_pattern_repeats(pattern: np.ndarray, demand: np.ndarray) -> int:
    return int((demand[pattern > 0] // pattern[pattern > 0]).min())


def solve_cutting_stock(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer bin counts that meet the demand exactly.

    The LP solution is rounded down, then rounded up in order of largest fractional part while
    enough items remain to fill a pattern. The few remaining items are packed greedily.
    """
    if not demand.any():
        return []
    patterns, bins = solve_relaxation(demand)
    repeats = np.zeros(len(bins), dtype=np.int64)
    remaining = demand.copy()
    for rounded in (np.floor(bins + 1e-6), np.ceil(bins - 1e-6)):
        for index in np.argsort(repeats - bins, kind="stable"):
            increment = min(
                int(rounded[index]) - repeats[index],
                _max_pattern_repeats(patterns[index], remaining),
            )
            repeats[index] += increment
            remaining -= increment * patterns[index]
    plan = [(pattern, int(count)) for pattern, count in zip(patterns, repeats) if count]
    return plan + list(_first_fit_decreasing(remaining))
