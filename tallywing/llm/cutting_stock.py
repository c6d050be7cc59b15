"""A cutting-stock solver based on column generation (Gilmore and Gomory, 1961).

The input is a histogram of lengths, so the cost depends on the capacity and not on the corpus size.
A *pattern* specifies how many items of each length are packed into one sequence.
"""

from collections import Counter, deque
from collections.abc import Iterator

import numpy as np

Pattern = tuple[tuple[int, int], ...]

_EPSILON = 1e-9
_SMOOTHING = 0.9
_COLUMNS_PER_PRICING = 16
_PRICINGS_PER_LENGTH = 20
_MAX_STALLED_ITERATIONS = 20
_ROW_BLOCK_SIZE = 32


def plan_patterns(
    histogram: dict[int, int], capacity: int, gap: float = 5e-4
) -> dict[Pattern, int]:
    """Return usage counts for patterns of ``(length, copies)`` that pack every item exactly once.

    The LP relaxation is rounded down, then rounded up where enough items remain. The residual
    demand, less than one sequence per pattern, is packed greedily.
    """
    if not histogram:
        return {}
    lengths, remaining = np.array(sorted(histogram.items())).T
    columns, usage = solve_relaxation(lengths, remaining, capacity, gap)
    plan: Counter[Pattern] = Counter()

    def add_pattern(column: np.ndarray, max_count: int) -> None:
        nonzero = np.flatnonzero(column)
        if count := min(max_count, int((remaining[nonzero] // column[nonzero]).min())):
            remaining[nonzero] -= count * column[nonzero]
            plan[
                tuple(zip(lengths[nonzero].tolist(), column[nonzero].tolist()))[::-1]
            ] += count

    for column, count in zip(columns, usage):
        add_pattern(column, int(count + _EPSILON))
    for index in np.argsort(-(usage % 1), kind="stable"):
        add_pattern(columns[index], int(usage[index] % 1 >= 0.5))
    for _, column, count in _generate_greedy_columns(
        lengths, remaining.copy(), capacity
    ):
        add_pattern(column, int(count))
    return dict(plan)


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional usage counts that nearly minimize the number of sequences.

    Runs the revised simplex method from a greedy basis. Dual prices are smoothed toward the best
    feasible duals so far (Wentges, 1997) and passed to a knapsack subproblem, whose best solutions
    become the new columns. Every iterate is feasible. Stops when the objective is within a relative
    ``gap`` of the lower bound, or improves by less than that over ``_MAX_STALLED_ITERATIONS``
    consecutive pricing rounds.
    """
    # Perturb the demands so that degenerate pivots do not stall the simplex method.
    demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(lengths))
    columns = np.zeros((len(lengths), len(lengths)), np.int64)
    usage = np.zeros(len(lengths))
    for exhausted, column, count in _generate_greedy_columns(
        lengths, demand.copy(), capacity
    ):
        columns[exhausted], usage[exhausted] = column, count
    basis_inverse = np.linalg.inv(columns.T)

    # Duals proportional to length are always feasible and usually near-optimal.
    best_duals = lengths / capacity
    smoothing = _SMOOTHING
    history = deque([np.inf] * _MAX_STALLED_ITERATIONS)
    for _ in range(_PRICINGS_PER_LENGTH * len(lengths)):
        history.append(objective := usage.sum())
        if objective <= (best_duals @ demand) * (
            1 + gap + _EPSILON
        ) or history.popleft() < objective * (1 + gap):
            break
        duals = basis_inverse.sum(axis=0)
        smoothed_duals = smoothing * best_duals + (1 - smoothing) * duals
        knapsack = _Knapsack(lengths, smoothed_duals, capacity)
        if (
            feasible_duals := smoothed_duals / knapsack.worth.max()
        ) @ demand > best_duals @ demand:
            best_duals = feasible_duals
        smoothing = 0.0
        for item in np.argsort(-knapsack.worth, kind="stable")[:_COLUMNS_PER_PRICING]:
            column = knapsack.best_with(item)
            if (gain := duals @ column - 1) > _EPSILON:
                leaving = _pivot(basis_inverse, usage, column)
                columns[leaving] = column
                duals = duals - gain * basis_inverse[leaving]
                smoothing = _SMOOTHING
    return columns, usage


class _Knapsack:
    """An unbounded knapsack, solved by dynamic programming for every size up to the capacity."""

    def __init__(self, lengths: np.ndarray, prices: np.ndarray, capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._choice = np.full(capacity + 1, -1)
        best_values = np.zeros(capacity + 1)
        n_fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
        for size in range(lengths[0], capacity + 1):
            values = (
                prices[: n_fitting[size]]
                + best_values[size - lengths[: n_fitting[size]]]
            )
            if values[choice := values.argmax()] > 0:
                best_values[size], self._choice[size] = values[choice], choice
        self.worth = prices + best_values[capacity - lengths]

    def best_with(self, item: int) -> np.ndarray:
        """Return the best pattern that contains ``item``; its value is ``worth[item]``."""
        column = np.zeros(len(self._lengths), np.int64)
        free_capacity = self._capacity
        while item >= 0:
            column[item] += 1
            free_capacity -= self._lengths[item]
            item = self._choice[free_capacity]
        return column


def _pivot(basis_inverse: np.ndarray, usage: np.ndarray, column: np.ndarray) -> int:
    """Pivot ``column`` into the basis in place and return the index of the leaving column."""
    nonzero = np.flatnonzero(column)
    direction = basis_inverse[:, nonzero] @ column[nonzero]
    candidates = np.flatnonzero(direction > 1e-7)
    leaving = candidates[(usage[candidates] / direction[candidates]).argmin()]
    step = usage[leaving] / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    affected = np.flatnonzero(np.abs(direction) > 1e-12)
    usage[affected] = np.maximum(usage[affected] - step * direction[affected], 0)
    for rows in np.array_split(affected, 1 + len(affected) // _ROW_BLOCK_SIZE):
        basis_inverse[rows] -= direction[rows, None] * pivot_row
    usage[leaving], basis_inverse[leaving] = step, pivot_row
    return leaving


def _generate_greedy_columns(
    lengths: np.ndarray, remaining: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Build patterns from the longest items that fit, using each until one length is exhausted.

    Yields the index of that length, the pattern and its usage count, which is fractional if
    ``remaining`` has a float dtype.
    """
    is_integer = remaining.dtype.kind == "i"
    has_demand = remaining > 0
    while has_demand.any():
        column = np.zeros(len(lengths), np.int64)
        free_capacity = capacity
        index = len(lengths)
        while len(
            candidates := np.flatnonzero(
                has_demand[:index] & (lengths[:index] <= free_capacity)
            )
        ):
            index = candidates[-1]
            column[index] = min(
                free_capacity // lengths[index], max(1, int(remaining[index]))
            )
            free_capacity -= column[index] * lengths[index]
        nonzero = np.flatnonzero(column)
        ratios = (
            remaining[nonzero] // column[nonzero]
            if is_integer
            else remaining[nonzero] / column[nonzero]
        )
        exhausted = nonzero[ratios.argmin()]
        count = max(ratios.min(), 0)
        remaining[nonzero] -= count * column[nonzero]
        has_demand[nonzero] = (
            remaining[nonzero] > 0 if is_integer else nonzero != exhausted
        )
        yield exhausted, column, count
