"""Compute a bin packing plan from a histogram of chunk lengths.

A pattern is a multiset of lengths that fits in one sequence. The configuration linear program (LP) chooses how often
to use each pattern so that the fewest sequences cover all chunks. It is solved with multiplicative weights: a knapsack
dynamic program finds the highest-priced patterns, their usage is increased by a small step, and the prices of the
lengths they cover are reduced. The fractional solution is then rounded. Runtime depends on the capacity, not on the
number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Lengths in descending order.
Pattern = tuple[int, ...]

# Maximum fraction of any length's demand that a pattern covers in one step.
STEP = 0.25
# Total decrease in a length's log price once its demand is fully covered.
LEARNING_RATE = 0.01
# Increase in a length's log price between passes, scaled by the unused fraction of the sequences that contain it.
WASTE_RATE = 0.5
# Stop early once the solution is within this factor of the lower bound.
TOLERANCE = 1.0002


class Knapsack:
    """Unbounded knapsack solutions for every capacity, where a chunk of length `n` has value `prices[n]`.

    A solution for up to 1.5 times the largest solved capacity splits into a solved subproblem plus either another
    solved subproblem or a single chunk. The table therefore grows by 50% in each vectorized step.
    """

    def __init__(self, prices: np.ndarray):
        capacity = len(prices) - 1
        self.value = np.maximum.accumulate(prices)
        self.single = np.maximum.accumulate(
            np.arange(capacity + 1) * ((prices == self.value) & (prices > 0))
        ).tolist()
        split = np.zeros(capacity + 1, np.int64)
        max_solved = 1
        while max_solved < capacity:
            upper = min(capacity, max(max_solved + 1, max_solved * 3 // 2))
            capacities = np.arange(max_solved + 1, upper + 1)
            half = upper // 2
            larger_parts = sliding_window_view(self.value, half)[
                max_solved + 1 - half : upper + 1 - half
            ]
            split_values = larger_parts + self.value[half:0:-1].copy()
            best_idx = split_values.argmax(axis=1)
            best = split_values[np.arange(len(capacities)), best_idx]
            improved = best > self.value[capacities]
            self.value[capacities[improved]], split[capacities[improved]] = (
                best[improved],
                half - best_idx[improved],
            )
            max_solved = upper
        self.split = split.tolist()

    def filling(self, capacity: int) -> list[int]:
        lengths, stack = [], [capacity]
        while stack:
            capacity = stack.pop()
            if split_point := self.split[capacity]:
                stack += split_point, capacity - split_point
            elif self.single[capacity]:
                lengths.append(self.single[capacity])
        return lengths


def _solve_fractional_cover(
    demand: np.ndarray, weights: np.ndarray, patterns_per_pricing: int = 48
) -> dict[Pattern, float]:
    """Run one multiplicative weights pass and return fractional pattern counts that cover the demand exactly."""
    capacity = len(demand) - 1
    lengths = np.arange(len(demand))
    solution = defaultdict(float)
    uncovered = demand.astype(np.float64)
    weights = weights.copy()
    while (active_lengths := np.flatnonzero(uncovered)).size:
        prices = np.where(uncovered > 0, lengths * weights, 0).astype(np.float32)
        knapsack = Knapsack(prices)
        pattern_values = (
            prices[active_lengths] + knapsack.value[capacity - active_lengths]
        )
        repriced = set()
        # Patterns with disjoint lengths do not affect each other's price, so they can reuse the same knapsack table.
        for length in active_lengths[
            np.argsort(-pattern_values, kind="stable")[:patterns_per_pricing]
        ].tolist():
            pattern = (length, *knapsack.filling(capacity - length))
            if repriced.isdisjoint(pattern):
                repriced.update(pattern)
                copies = Counter(pattern)
                amount = min(
                    min(uncovered[n], max(STEP * demand[n], 1)) / count
                    for n, count in copies.items()
                )
                solution[tuple(sorted(pattern, reverse=True))] += amount
                for n, count in copies.items():
                    remaining = uncovered[n] - amount * count
                    uncovered[n] = remaining if remaining > 1e-12 * demand[n] else 0
                    weights[n] *= np.exp(-LEARNING_RATE * amount * count / demand[n])
    return solution


def solve_configurations(
    demand: np.ndarray, max_passes: int = 4
) -> dict[Pattern, float]:
    """Return fractional pattern counts that cover `demand[n]` chunks of each length `n`.

    Long chunks start with slightly higher weights because they are harder to place. After each pass, lengths in
    patterns with unused capacity are upweighted so that the next pass covers them earlier.
    """
    capacity = len(demand) - 1
    lengths = np.arange(len(demand))
    weights = np.exp(LEARNING_RATE * lengths / capacity)
    best = None
    for _ in range(max_passes):
        solution = _solve_fractional_cover(demand, weights)
        if best is None or sum(solution.values()) < sum(best.values()):
            best = solution
        if sum(best.values()) <= TOLERANCE * sequence_count_lower_bound(demand) + 1:
            break
        waste = np.zeros(len(demand))
        for pattern, amount in solution.items():
            np.add.at(waste, list(pattern), amount * (1 - sum(pattern) / capacity))
        weights = weights * np.exp(WASTE_RATE * waste / np.maximum(demand, 1))
    return best


def sequence_count_lower_bound(demand: np.ndarray) -> float:
    """Return a lower bound on the number of sequences required.

    Each chunk longer than half the capacity needs its own sequence. For any minimum length, the shorter chunks of at
    least that length must either fit alongside the long ones or overflow into additional sequences.
    """
    capacity = len(demand) - 1
    lengths = np.arange(len(demand))
    short_lengths = lengths[: capacity // 2 + 1]
    long_counts = np.where(
        2 * short_lengths < capacity, demand[capacity - short_lengths], 0
    )
    overflow = np.cumsum(
        (short_lengths * (demand[short_lengths] - long_counts).astype(np.float64))[::-1]
    )
    return float(long_counts.sum() + max(overflow.max(), 0) / capacity)


class _SequencePool:
    """Sequences indexed by remaining capacity. Identical sequences are stored as (pattern, count) pairs."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms = []
        self.by_room = {}

    def add(self, pattern: Pattern, count: int) -> None:
        free_space = self.capacity - sum(pattern)
        if count and pattern:
            if free_space not in self.by_room:
                insort(self.rooms, free_space)
            self.by_room.setdefault(free_space, []).append((pattern, count))

    def best_fit(self, length: int, num_chunks: int) -> None:
        """Assign each chunk to the fullest sequence that fits it, opening a new sequence if none does."""
        while num_chunks:
            index = bisect_left(self.rooms, length)
            pattern, count = (
                self._take(index) if index < len(self.rooms) else ((), num_chunks)
            )
            copies = min((self.capacity - sum(pattern)) // length, num_chunks)
            num_filled = min(count, num_chunks // copies)
            self.add(pattern, count - num_filled)
            self.add(pattern + (length,) * copies, num_filled)
            num_chunks -= num_filled * copies

    def _take(self, index: int) -> tuple[Pattern, int]:
        bucket = self.by_room[self.rooms[index]]
        if len(bucket) == 1:
            del self.by_room[self.rooms.pop(index)]
        return bucket.pop()

    def counts(self) -> Counter[Pattern]:
        counts = Counter()
        for bucket in self.by_room.values():
            for pattern, count in bucket:
                counts[tuple(sorted(pattern, reverse=True))] += count
        return counts


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern needed to hold exactly the chunks in the histogram.

    Fractional pattern counts are rounded down, and the remaining chunks are packed with best-fit decreasing.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    sequences = _SequencePool(capacity)
    for pattern, amount in solve_configurations(remaining).items():
        count = int(
            min(
                amount + 1e-6,
                *(
                    remaining[length] // copies
                    for length, copies in Counter(pattern).items()
                ),
            )
        )
        sequences.add(pattern, count)
        np.subtract.at(remaining, list(pattern), count)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        sequences.best_fit(length, int(remaining[length]))
    return sequences.counts()
