"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

A plan gives the repeat count of each combination of lengths. Lengths are measured in bins, from 1
to the sequence `capacity`. Runtime depends only on the capacity, not on the number of pieces.
"""

from collections import Counter

import numpy as np

# Maximum number of distinct lengths in an exact-fit combination.
DEPTH = 3

Plan = list[tuple[Counter, int]]


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Return combinations (length to piece count) and repeats that use each piece exactly once.

    `histogram[n]` counts the pieces of length n, up to the capacity. Repeat counts for exact-fit
    combinations are solved for and rounded, and the remaining pieces are packed greedily.
    """
    lengths, counts = find_exact_fit_combinations(histogram > 0)
    repeats = solve_repeats(lengths, counts, histogram)
    remaining, plan = histogram.copy(), []

    def add_to_plan(combination: Counter, limit: int) -> None:
        n_repeats = int(
            min(limit, *(remaining[length] // n for length, n in combination.items()))
        )
        if n_repeats:
            plan.append((combination, n_repeats))
            remaining[list(combination)] -= n_repeats * np.array(
                list(combination.values())
            )

    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        add_to_plan(
            Counter(np.repeat(lengths[row], counts[row]).tolist()), round(repeats[row])
        )
    while remaining.any():
        add_to_plan(_pack_longest_first(remaining), remaining.sum())
    return plan


def overpadded_fractions(plan: Plan, capacity: int, max_padding: float) -> np.ndarray:
    """Return, per length, the fraction of pieces in sequences whose padding exceeds `max_padding`.

    All fractions are 0 if the plan's overall padding is within `max_padding`, allowing for a
    partial last sequence.
    """
    total_counts, overpadded_counts = np.zeros((2, capacity + 1))
    min_fill = (1 - max_padding) * capacity
    for combination, repeats in plan:
        lengths, per_sequence = np.array(list(combination.items())).T
        total_counts[lengths] += repeats * per_sequence
        if lengths @ per_sequence < min_fill:
            overpadded_counts[lengths] += repeats * per_sequence
    n_sequences = sum(repeats for _, repeats in plan)
    exceeds_max_padding = (
        total_counts @ np.arange(capacity + 1) < (n_sequences - 1) * min_fill
    )
    return exceeds_max_padding * overpadded_counts / np.maximum(total_counts, 1)


def find_exact_fit_combinations(
    is_present: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return lengths and piece counts, one row per combination that fills a sequence exactly.

    Only lengths marked in `is_present` are used. A combination is any three pieces, or any number
    of pieces of at most two lengths. Without the latter, pieces shorter than a third of a sequence
    could not fill one on their own.
    """
    capacity = len(is_present) - 1
    lengths = np.flatnonzero(is_present).tolist()
    divisors = [
        [n for n in lengths if remaining % n == 0] for remaining in range(capacity + 1)
    ]
    rows = [(a, 0, 0, capacity // a, 0, 0) for a in divisors[capacity]]
    for a in lengths:
        for remaining in range(capacity - a, 0, -a):
            n_a = (capacity - remaining) // a
            rows += [
                (a, b, 0, n_a, remaining // b, 0) for b in divisors[remaining] if b > a
            ]
        complements = ((b, capacity - a - b) for b in lengths)
        rows += [
            (a, b, c, 1, 1, 1) for b, c in complements if a < b < c and is_present[c]
        ]
    table = np.array(rows, np.int64).reshape(-1, 2 * DEPTH)
    return table[:, :DEPTH], table[:, DEPTH:]


def solve_repeats(
    lengths: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Fit repeat counts to the histogram by non-negative least squares (Lawson and Hanson).

    Residuals are weighted by length, because longer pieces are harder to pack.
    """
    if not len(lengths):
        return np.empty(0)
    target = histogram * np.arange(len(histogram), dtype=float)
    norms = np.linalg.norm(counts * lengths, axis=1)
    entries = counts * lengths / norms[:, None]
    active, coefs, gram_inv = np.empty(0, np.int64), np.empty(0), np.empty((0, 0))

    def combine_rows(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        weighted = entries[rows] * weights[:, None]
        return np.bincount(lengths[rows].ravel(), weighted.ravel(), len(target))

    def dot_rows(rows: np.ndarray | slice, vector: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", entries[rows], vector[lengths[rows]])

    def solve_active(vector: np.ndarray) -> np.ndarray:
        """Return the least-squares coefficients of the active combinations for `vector`."""
        return np.einsum("ij,j->i", gram_inv, dot_rows(active, vector))

    # The inverse Gram matrix gets a rank-one update as a combination enters or leaves the active set.
    # Each step fits the current residual, so rounding errors do not accumulate in the coefficients.
    for _ in range(3 * len(target)):
        correlations = dot_rows(slice(None), target - combine_rows(active, coefs))
        entering = correlations.argmax(keepdims=True)
        column = combine_rows(entering, np.ones(1))
        projection_coefs = solve_active(column)
        schur_complement = np.sum(
            (column - combine_rows(active, projection_coefs)) ** 2
        )
        if correlations.max() <= 1e-6 * target.max() or schur_complement < 1e-12:
            break
        direction = np.append(-projection_coefs, 1)
        gram_inv = np.pad(gram_inv, (0, 1))
        gram_inv += np.outer(direction, direction / schur_complement)
        active, coefs = np.append(active, entering), np.append(coefs, 0.0)
        while (
            solution := coefs + solve_active(target - combine_rows(active, coefs))
        ).min() < 0:
            infeasible = np.flatnonzero(solution < 0)
            step_sizes = coefs[infeasible] / (coefs[infeasible] - solution[infeasible])
            coefs += step_sizes.min() * (solution - coefs)
            leaving = infeasible[step_sizes.argmin()]
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
            active, coefs = np.delete(active, leaving), np.delete(coefs, leaving).clip(
                0
            )
        coefs = solution
    return np.bincount(active, coefs / norms[active], len(lengths))


def _pack_longest_first(histogram: np.ndarray) -> Counter:
    remaining_capacity = len(histogram) - 1
    combination = Counter()
    for length in np.flatnonzero(histogram)[::-1].tolist():
        if length <= remaining_capacity:
            combination[length] = min(
                int(histogram[length]), remaining_capacity // length
            )
            remaining_capacity -= length * combination[length]
    return combination
