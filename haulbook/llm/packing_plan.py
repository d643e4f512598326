"""Plan how to bin-pack chunks into sequences from a histogram of chunk lengths.

Runtime depends only on the capacity: each pattern is applied in bulk, as often as the counts allow.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np

Pattern = tuple[int, ...]


def plan_sequences(length_counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences to build for each length pattern, covering every chunk.

    Chunks are processed longest first and combined with up to three others that fill the sequence
    exactly. Chunks with no exact complement are then packed with best-fit decreasing.
    """
    inventory = _LengthInventory(length_counts, capacity)
    plan = Counter()
    unmatched_counts = {}
    for length in sorted(length_counts, reverse=True):
        while inventory.counts[length]:
            patterns = (
                (length, *complement)
                for complement in inventory.complements(capacity - length)
            )
            pattern = next(filter(inventory.times_available, patterns), None)
            if pattern:
                plan[pattern] += inventory.take(pattern)
            else:
                unmatched_counts[length] = inventory.take((length,))
    return plan + _pack_best_fit_decreasing(unmatched_counts, capacity)


class _LengthInventory:
    """Remaining chunk counts by length, with an index of pairwise sums of available lengths."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(length_counts)] = list(length_counts.values())
        self.singles = (self.counts > 0).astype(np.int32)
        self.pair_sums = np.convolve(self.singles, self.singles)

    def complements(self, gap: int) -> Iterator[Pattern]:
        """Yield combinations of available lengths that sum to ``gap``.

        Combinations with the fewest chunks come first, then the most balanced. Balanced splits
        conserve short chunks, which are the only ones that can fill small gaps.
        """
        if not gap:
            yield ()
        if self.singles[gap]:
            yield (gap,)
        yield from self._pairs(gap, 1)
        third_lengths = np.arange(gap // 3, 0, -1)
        for third_length in third_lengths[
            self.singles[third_lengths] * self.pair_sums[gap - third_lengths] > 0
        ].tolist():
            yield from (
                (*pair, third_length)
                for pair in self._pairs(gap - third_length, third_length)
            )

    def _pairs(self, total: int, min_length: int) -> Iterator[Pattern]:
        if self.pair_sums[total]:
            shorter_lengths = np.arange(total // 2, min_length - 1, -1)
            for length in shorter_lengths[
                self.singles[shorter_lengths] * self.singles[total - shorter_lengths]
                > 0
            ].tolist():
                yield total - length, length

    def times_available(self, pattern: Pattern) -> int:
        """Return how many sequences of ``pattern`` the remaining chunks can fill."""
        return min(
            int(self.counts[length]) // pattern.count(length) for length in pattern
        )

    def take(self, pattern: Pattern) -> int:
        """Consume chunks for as many sequences of ``pattern`` as possible and return that count."""
        n_sequences = self.times_available(pattern)
        for length in pattern:
            self.counts[length] -= n_sequences
            if not self.counts[length]:
                self.singles[length] = 0
                self.pair_sums[length : length + len(self.singles)] -= 2 * self.singles
                self.pair_sums[2 * length] -= 1
        return n_sequences


def _pack_best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Place each chunk, longest first, into the fullest sequence that has room for it."""
    patterns_by_gap: dict[int, Counter[Pattern]] = defaultdict(Counter)
    patterns_by_gap[capacity][()] = sum(length_counts.values())
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            gap = min(gap for gap in patterns_by_gap if gap >= length)
            pattern, n_sequences = patterns_by_gap[gap].popitem()
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            patterns_by_gap[gap - per_sequence * length][
                pattern + (length,) * per_sequence
            ] += n_filled
            remaining -= n_filled * per_sequence
            if n_filled < n_sequences:
                patterns_by_gap[gap][pattern] = n_sequences - n_filled
            elif not patterns_by_gap[gap]:
                del patterns_by_gap[gap]
    patterns_by_gap.pop(capacity, None)
    return Counter(
        dict(
            chain.from_iterable(
                patterns.items() for patterns in patterns_by_gap.values()
            )
        )
    )
