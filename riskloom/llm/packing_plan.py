"""Compute a bin-packing plan for sequences using only the histogram of piece lengths.

A pattern lists the piece lengths packed into one sequence. The configuration linear program chooses how often
to use each pattern so that every length is covered with the fewest sequences. There are too many patterns to
enumerate, so it is solved by column generation:

- Multiplicative weight updates raise the dual price of each under-covered length, and the usage of each pattern
  whose total price exceeds its cost of one sequence.
- The pricing step then solves a knapsack problem at the current prices to find the best pattern for each length.

The solution is rounded down, and best-fit decreasing packs the remaining pieces. The running time depends
only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain

import numpy as np

Pattern = tuple[int, ...]

_PRICING_ROUNDS = 12
_UPDATES_PER_PRICING = 60
_STEP_SIZE = 30.0
_ENTERING_FRACTION = 0.1
# Scale factors to try on the fractional solution before rounding. Smaller values leave more pieces for best fit.
_ROUNDING_FRACTIONS = (1.0, 0.999, 0.99, 0.95, 0.8, 0.5)


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, covering exactly the pieces in the histogram."""
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    if not histogram:
        return Counter()
    solution = solve_configurations(histogram, capacity)
    return min(
        (
            _round_solution(solution, fraction, histogram, capacity)
            for fraction in _ROUNDING_FRACTIONS
        ),
        key=Counter.total,
    )


def solve_configurations(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Return near-optimal fractional pattern counts, starting from the patterns of a greedy packing."""
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    solution: dict[Pattern, float] = dict(best_fit_decreasing(histogram, capacity))
    for _ in range(_PRICING_ROUNDS):
        solution, prices = _apply_multiplicative_updates(
            dict.fromkeys(solve_pricing_problem(prices), 0.0) | solution, prices, demand
        )
    return solution


def solve_pricing_problem(prices: np.ndarray) -> list[Pattern]:
    """For each length with a nonzero price, find the highest-value pattern containing it, by unbounded knapsack."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_patterns = [()]
    for size in range(1, capacity + 1):
        candidate_values = best_values[:size] + prices[size:0:-1]
        length = size - int(
            (candidate_values >= candidate_values.max() - 1e-12).argmax()
        )
        best_values[size] = candidate_values[size - length]
        best_patterns.append(
            best_patterns[size - length] + (length,) * bool(prices[length])
        )
    lengths = np.flatnonzero(prices).tolist()
    return [
        tuple(sorted((length, *best_patterns[capacity - length]), reverse=True))
        for length in lengths
    ]


def best_fit_decreasing(
    histogram: Mapping[int, int],
    capacity: int,
    initial_plan: Mapping[Pattern, int] | None = None,
) -> Counter[Pattern]:
    """Pack each piece, longest first, into the fullest sequence it fits. Identical sequences are filled in bulk."""
    groups = sorted(
        (capacity - sum(pattern), pattern, n_sequences)
        for pattern, n_sequences in (initial_plan or {}).items()
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(groups, (length,))
            fits_existing = best_idx < len(groups)
            free_space, pattern, n_sequences = (
                groups.pop(best_idx) if fits_existing else (capacity, (), remaining)
            )
            pieces_per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // pieces_per_sequence)
            insort(
                groups,
                (
                    free_space - pieces_per_sequence * length,
                    pattern + (length,) * pieces_per_sequence,
                    n_filled,
                ),
            )
            if fits_existing and n_filled < n_sequences:
                insort(groups, (free_space, pattern, n_sequences - n_filled))
            remaining -= pieces_per_sequence * n_filled

    plan: Counter[Pattern] = Counter()
    for _, pattern, n_sequences in groups:
        plan[pattern] += n_sequences
    return plan


def _apply_multiplicative_updates(
    solution: dict[Pattern, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Pattern, float], np.ndarray]:
    """Run optimistic multiplicative updates. Updating usage from extrapolated prices makes both converge.

    Unused patterns start with a usage low enough that together they cover only a small fraction of any length's demand.
    """
    length_counts = [Counter(pattern) for pattern in solution]
    sizes = np.array(list(map(len, length_counts)))
    pattern_idx = np.repeat(np.arange(len(solution)), sizes)
    offsets = sizes.cumsum() - sizes
    lengths, counts = np.array(
        list(chain.from_iterable(map(Counter.items, length_counts)))
    ).T.copy()

    def compute_demand_ratio(usage: np.ndarray) -> np.ndarray:
        return demand / np.maximum(
            np.bincount(lengths, usage[pattern_idx] * counts, len(demand)), 1e-12
        )

    usage = np.array(list(solution.values()), float)
    initial_usage = _ENTERING_FRACTION * np.minimum.reduceat(
        compute_demand_ratio(usage == 0)[lengths], offsets
    )
    usage, max_usage = np.where(usage == 0, initial_usage, usage), np.minimum.reduceat(
        demand[lengths] / counts, offsets
    )
    for _ in range(_UPDATES_PER_PRICING):
        previous_prices = prices
        prices = prices * compute_demand_ratio(usage) ** (0.9 / _STEP_SIZE)
        pattern_values = np.bincount(
            pattern_idx, (2 * prices - previous_prices)[lengths] * counts
        )
        usage = np.clip(
            usage * np.exp(np.minimum(_STEP_SIZE * (pattern_values - 1), _STEP_SIZE)),
            1e-6 * max_usage,
            2 * max_usage,
        )
    return dict(zip(solution, usage.tolist(), strict=True)), prices


def _round_solution(
    solution: dict[Pattern, float],
    fraction: float,
    histogram: Mapping[int, int],
    capacity: int,
) -> Counter[Pattern]:
    remaining, initial_plan = dict(histogram), {}
    for pattern in sorted(
        (pattern for pattern in solution if solution[pattern] >= 0.5),
        key=solution.get,
        reverse=True,
    ):
        length_counts = Counter(pattern).items()
        if n_sequences := min(
            int(fraction * solution[pattern] + 0.01),
            *(remaining[length] // n for length, n in length_counts),
        ):
            initial_plan[pattern] = n_sequences
            for length, n in length_counts:
                remaining[length] -= n_sequences * n
    return best_fit_decreasing(remaining, capacity, initial_plan)
