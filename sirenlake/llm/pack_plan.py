"""Plan which piece lengths are packed into the same sequence, using only the length histogram.

Implements non-negative least squares histogram packing (Krell, Kosec, Perez and Fitzgibbon,
"Efficient sequence packing without cross-contamination", 2021). The cost depends on the context
window size, not the data volume.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pack = tuple[int, ...]


def plan_packs(histogram: dict[int, int], capacity: int, depth: int) -> Counter[Pack]:
    """Return a repeat count per combination of lengths, so every piece is assigned exactly once.

    Combinations of at most `depth` lengths that fill `capacity` exactly are fitted to the
    histogram. Their repeat counts are rounded and capped by the available pieces, and the
    remaining pieces are packed greedily with no depth limit.
    """
    packs = list(enumerate_exact_packs(capacity, depth))
    packing_matrix = np.stack(
        [np.bincount(pack, minlength=capacity + 1) for pack in packs], axis=1
    )
    target_counts = np.array(
        [histogram.get(length, 0) for length in range(capacity + 1)], dtype=float
    )
    repeats = np.rint(
        nonnegative_least_squares(packing_matrix.astype(float), target_counts)
    )

    remaining, plan = Counter(histogram), Counter()

    def add_pack(pack: Pack, max_repeats: float) -> None:
        length_counts = Counter(pack)
        num_repeats = int(
            min(
                max_repeats,
                *(remaining[length] // count for length, count in length_counts.items())
            )
        )
        remaining.subtract(
            {length: count * num_repeats for length, count in length_counts.items()}
        )
        plan[pack] += num_repeats

    for pack_index in sorted(
        np.flatnonzero(repeats), key=lambda column: -repeats[column]
    ):
        add_pack(packs[pack_index], repeats[pack_index])
    while remaining.total():
        add_pack(_fill_longest_first(remaining, capacity), np.inf)
    return +plan


def enumerate_exact_packs(
    capacity: int, depth: int, max_length: int | None = None
) -> Iterator[Pack]:
    """Yield every descending combination of at most `depth` lengths that sum to `capacity`."""
    if capacity == 0:
        yield ()
    elif depth:
        for first in range(
            min(capacity, max_length or capacity), -(-capacity // depth) - 1, -1
        ):
            for rest in enumerate_exact_packs(capacity - first, depth - 1, first):
                yield (first, *rest)


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimizes the norm of `matrix @ x - target` (Lawson-Hanson method).

    The solution has no more nonzero entries than `matrix` has rows, so rounding adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], dtype=bool)
    tolerance = 1e-9 * np.abs(target).max()
    for _ in range(10 * len(target)):
        gradient = np.where(
            active, 0, (target - matrix[:, active] @ solution[active]) @ matrix
        )
        if gradient.max() <= tolerance:
            break
        active[gradient.argmax()] = True
        while True:
            columns = matrix[:, active]
            unconstrained = np.zeros_like(solution)
            unconstrained[active] = np.linalg.solve(
                columns.T @ columns, target @ columns
            )
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                solution = unconstrained
                break
            step_sizes = solution[negative] / (
                solution[negative] - unconstrained[negative]
            )
            solution = np.maximum(
                solution + step_sizes.min() * (unconstrained - solution), 0
            )
            active[negative[step_sizes.argmin()]] = False
    return solution


def _fill_longest_first(remaining: Counter[int], capacity: int) -> Pack:
    pack: list[int] = []
    for length in sorted(remaining, reverse=True):
        count = min(remaining[length], capacity // length)
        pack += [length] * count
        capacity -= length * count
    return tuple(pack)
