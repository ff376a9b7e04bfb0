"""Cutting-stock solver based on column generation (Gilmore and Gomory, 1961).

The input is a histogram of item sizes, so the runtime depends on the bin capacity rather than the number of items.
"""

import numpy as np

_EPSILON = 1e-9
_MAX_STALLED_ITERATIONS = 10


def bucket_item_sizes(demand: np.ndarray, exact_up_to: int, step: int) -> np.ndarray:
    """Reduce the number of distinct sizes by rounding each item up to the largest size present in its bucket.

    Sizes up to `exact_up_to` get their own bucket. Above that, the bucket width doubles with the size, up to `step`.
    """
    sizes = np.flatnonzero(demand)
    bucket_widths = np.clip(2 ** np.ceil(np.log2(sizes / exact_up_to)), 1, step)
    rounded_sizes = sizes[
        np.searchsorted(sizes, np.ceil(sizes / bucket_widths) * bucket_widths, "right")
        - 1
    ]
    bucketed_demand = np.zeros_like(demand)
    np.add.at(bucketed_demand, rounded_sizes, demand[sizes])
    return bucketed_demand


def plan_bins(demand: np.ndarray, gap: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Pack `demand[s]` items of each size s >= 1 into a near-minimal number of bins of capacity `len(demand) - 1`.

    Returns the patterns (one row of item counts by size per pattern) and the number of bins that use each. The plan
    covers every item exactly once. The LP solution is rounded down, and the remaining items are packed greedily,
    largest first.
    """
    remaining, plan = demand.copy(), []

    def apply_pattern(pattern: np.ndarray, num_bins: int) -> None:
        num_bins = min(num_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        if num_bins > 0:
            plan.append((pattern, num_bins))
            remaining[:] -= num_bins * pattern

    if demand.any():
        for pattern, bin_count in zip(*solve_lp_relaxation(demand, gap)):
            apply_pattern(pattern, int(bin_count + 1e-3))
    while remaining.any():
        apply_pattern(_build_greedy_pattern(remaining), remaining.max())
    patterns = np.array([pattern for pattern, _ in plan], np.int64).reshape(
        -1, len(demand)
    )
    return patterns, np.array([num_bins for _, num_bins in plan], np.int64)


def solve_lp_relaxation(
    demand: np.ndarray, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts whose total is provably within a relative `gap` of the optimum.

    Uses the revised simplex method. The dual values price each size, and a knapsack subproblem finds patterns whose
    value exceeds their cost of one bin. Convergence is slow near the optimum, so the solver also stops, without the
    guarantee, once `_MAX_STALLED_ITERATIONS` consecutive pricing rounds yield a total relative gain below `gap`.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    # Perturb the demand to break the ties that could make the simplex method cycle.
    perturbed_demand = demand[sizes] + np.random.default_rng(0).uniform(
        1e-6, 2e-6, len(sizes)
    )
    basis, inverse, bin_counts = _build_initial_basis(sizes, perturbed_demand, capacity)
    lower_bound = sizes @ perturbed_demand / capacity
    objective_history = [np.inf] * _MAX_STALLED_ITERATIONS
    while True:
        prices = inverse.sum(axis=0)
        columns = find_best_patterns(sizes, prices, capacity)
        column_values = columns @ prices
        lower_bound = max(lower_bound, bin_counts.sum() / column_values.max())
        stalled = (
            abs(objective_history[-_MAX_STALLED_ITERATIONS] - bin_counts.sum())
            < gap * bin_counts.sum()
        )
        objective_history.append(bin_counts.sum())
        if stalled or bin_counts.sum() <= lower_bound * (1 + gap + 2 * _EPSILON):
            patterns = np.zeros((len(sizes), len(demand)), np.int64)
            patterns[:, sizes] = basis
            return patterns, bin_counts
        while column_values.max() > 1 + _EPSILON:
            entering = columns[column_values.argmax()]
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            candidate_rows = np.flatnonzero(direction > 1e-7)
            leaving = candidate_rows[
                np.argmin(bin_counts[candidate_rows] / direction[candidate_rows])
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step_size = bin_counts[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-13)
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - step_size * direction, 0)
            basis[leaving], inverse[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                step_size,
            )
            column_values -= (column_values.max() - 1) * (columns @ pivot_row)


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each of the ascending `sizes`, using one unbounded knapsack pass."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes[0], capacity + 1):
        num_fitting = np.searchsorted(sizes, subcapacity, "right")
        candidate_values = (
            best_values[subcapacity - sizes[:num_fitting]] + prices[:num_fitting]
        )
        # Break ties in favor of the largest item, because small items are needed to fill gaps.
        item = np.flatnonzero(candidate_values >= candidate_values.max() - 1e-12)[-1]
        if candidate_values[item] > 0:
            best_values[subcapacity], best_patterns[subcapacity] = (
                candidate_values[item],
                best_patterns[subcapacity - sizes[item]],
            )
            best_patterns[subcapacity, item] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an initial basis of greedy patterns, its inverse, and the bin count for each pattern.

    Each pattern is used until one of its sizes is exhausted. This makes the matrix triangular, so the inverse can be
    built incrementally. Avoid `numpy.linalg.inv`: with a threaded OpenBLAS it hangs in a process that has forked a JVM.
    """
    remaining = demand.copy()
    supply = np.bincount(sizes, minlength=capacity + 1) * capacity
    basis, inverse = np.zeros((2, len(sizes), len(sizes)))
    bin_counts = np.zeros(len(sizes))
    remaining_per_demand = np.eye(len(sizes))
    for row in range(len(sizes)):
        basis[row] = pattern = _build_greedy_pattern(supply)[sizes]
        used_indices = np.flatnonzero(pattern)
        limiting_index = used_indices[
            np.argmin(remaining[used_indices] / pattern[used_indices])
        ]
        bin_counts[row], supply[sizes[limiting_index]] = (
            max(remaining[limiting_index], 0) / pattern[limiting_index],
            0,
        )
        inverse[row] = remaining_per_demand[limiting_index] / pattern[limiting_index]
        remaining -= bin_counts[row] * pattern
        remaining_per_demand[used_indices] -= np.outer(
            pattern[used_indices], inverse[row]
        )
    return basis, inverse, bin_counts


def _build_greedy_pattern(remaining: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_capacity = len(remaining) - 1
    for size in np.flatnonzero(remaining)[::-1].tolist():
        if size <= free_capacity:
            pattern[size] = count = min(int(remaining[size]), free_capacity // size)
            free_capacity -= count * size
    return pattern
