"""Plan sequence packing from a length histogram, as length patterns with repeat counts.

Implements non-negative least squares histogram packing (Krell et al., 2021). The cost depends on
the window size rather than on the number of chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]
Plan = list[tuple[Pattern, int]]


def plan_packs(histogram: np.ndarray, depth: int) -> Plan:
    """Return size patterns and repeat counts that cover ``histogram`` exactly.

    ``histogram[size]`` is the number of chunks of each size from 1 to the pack capacity. Full
    patterns of up to ``depth`` chunks are fitted to it, their repeat counts are rounded and capped
    by the available chunks, and the remainder is packed greedily.
    """
    capacity = len(histogram) - 1
    patterns = [
        p
        for p in enumerate_full_patterns(capacity, depth, capacity)
        if all(histogram[s] for s in p)
    ]
    columns = np.array([p + (0,) * (depth - len(p)) for p in patterns], int).reshape(
        -1, depth
    )
    repeats = nonnegative_least_squares(columns, histogram)
    remaining, plan = histogram.copy(), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        size_counts = Counter(patterns[index])
        count = min(
            round(repeats[index]),
            *(int(remaining[size]) // n for size, n in size_counts.items()),
        )
        if count:
            plan.append((patterns[index], count))
            np.subtract.at(remaining, list(patterns[index]), count)
    return plan + best_fit_decreasing(remaining)


def dissolve_underfilled_packs(
    plan: Plan, capacity: int, tolerance: float
) -> tuple[Plan, Counter[int]]:
    """Return the packs to keep and the per-size counts of chunks to concatenate instead.

    Packs whose unused fraction exceeds ``tolerance`` are dissolved, provided that this reduces the
    total pack count by more than the same fraction.
    """
    retained_packs = []
    concat_counts = Counter()
    n_underfilled = 0
    for pattern, repeats in plan:
        if capacity - sum(pattern) <= tolerance * capacity:
            retained_packs.append((pattern, repeats))
        else:
            n_underfilled += repeats
            for size in pattern:
                concat_counts[size] += repeats
    n_needed = -(
        -sum(size * count for size, count in concat_counts.items()) // capacity
    )
    if n_underfilled - n_needed > tolerance * sum(repeats for _, repeats in plan):
        return retained_packs, concat_counts
    return plan, Counter()


def enumerate_full_patterns(
    capacity: int, depth: int, max_size: int
) -> Iterator[Pattern]:
    """Yield every pattern of up to ``depth`` sizes, each at most ``max_size``, summing to ``capacity``."""
    if not capacity:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
            yield from (
                (size, *rest)
                for rest in enumerate_full_patterns(capacity - size, depth - 1, size)
            )


def nonnegative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the non-negative column weights whose weighted sum is closest to ``target``.

    Each sparse column lists the row indices to which it adds one, with index 0 used as padding.
    Uses the Lawson-Hanson active-set method, which yields no more positive weights than there are
    rows. The inverse Gram matrix is updated as columns enter and leave the active set.
    """

    def weighted_sum(column_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        rows = columns[column_indices].ravel()
        return np.bincount(
            rows, np.repeat(weights, columns.shape[1]) * (rows > 0), len(target)
        )

    target = np.append(0.0, target[1:])
    active, weights, inverse = np.zeros(0, int), np.zeros(0), np.zeros((0, 0))
    tolerance = 1e-7 * max(target.max(), 1)
    for _ in range(3 * len(columns)):
        gains = (target - weighted_sum(active, weights))[columns.T].sum(axis=0)
        if gains.max() <= tolerance:
            break
        entering = gains.argmax(keepdims=True)
        column = weighted_sum(entering, np.ones(1))
        dot_products = column[columns[active]].sum(axis=1)
        direction = np.append(-inverse @ dot_products, 1)
        inverse = np.pad(inverse, (0, 1))
        inverse += np.outer(
            direction, direction / (column @ column + dot_products @ direction[:-1])
        )
        active, weights = np.append(active, entering), np.append(weights, 0)
        while (
            unconstrained := inverse @ target[columns[active]].sum(axis=1)
        ).min() < 0:
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = weights[negative] / (
                weights[negative] - unconstrained[negative]
            )
            leaving = negative[step_sizes.argmin()]
            weights = np.delete(
                weights + step_sizes.min() * (unconstrained - weights), leaving
            ).clip(0)
            inverse -= np.outer(
                inverse[leaving], inverse[leaving] / inverse[leaving, leaving]
            )
            inverse = np.delete(np.delete(inverse, leaving, axis=0), leaving, axis=1)
            active = np.delete(active, leaving)
        weights = unconstrained
    return np.bincount(active, weights, len(columns))


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Pack chunks in decreasing size order, placing each in the fullest pack that can hold it."""
    capacity = len(histogram) - 1
    packs_by_space: dict[int, Plan] = defaultdict(list)
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            space = next(
                (space for space in range(size, capacity) if packs_by_space[space]),
                capacity,
            )
            pattern, count = (
                packs_by_space[space].pop() if space < capacity else ((), remaining)
            )
            chunks_per_pack = min(space // size, remaining)
            packs_used = min(count, remaining // chunks_per_pack)
            packs_by_space[space - chunks_per_pack * size].append(
                (pattern + (size,) * chunks_per_pack, packs_used)
            )
            if pattern and packs_used < count:
                packs_by_space[space].append((pattern, count - packs_used))
            remaining -= packs_used * chunks_per_pack
    return [
        packs for space in sorted(packs_by_space) for packs in packs_by_space[space]
    ]
