"""Shingling, similarity sketching and exact Jaccard verification for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from haulbook.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    make_hash_seeds,
    segment_sums,
)
from haulbook.llm.words import split_lowercase_words

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word shingles, and the per-text offsets.

    A text with fewer than ``shingle_size`` words yields one shingle containing all of them. A text
    with no words yields none.
    """
    words = split_lowercase_words(texts)
    hashes = np.pad(words.hashes(), (0, shingle_size))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    n_words = np.repeat(words.counts, counts)
    shingles = hashes[starts]
    for position in range(1, shingle_size):
        shingles = mix64(shingles) + hashes[starts + position] * (position < n_words)

    offsets = sizes_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_sketches(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a sketch of ``n_bins`` values for each shingle set.

    Two sketches match in any given bin with probability equal to their sets' Jaccard similarity.

    Implements Dahlgaard, Knudsen and Thorup's "Fast similarity sketching" (2017). Shingles are
    hashed into bins over multiple rounds, and each bin keeps the minimum value from the earliest
    round that hit it. The first ``n_bins`` rounds assign bins by hash. Each of the next ``n_bins``
    assigns all shingles to a single bin, so no bin stays empty. A set is skipped once all of its
    bins are filled.
    """
    bins = np.full((len(offsets) - 1, n_bins), _EMPTY_BIN)
    set_ids = sizes_to_parent_indices(np.diff(offsets))
    seeds = make_hash_seeds(2 * n_bins)
    next_round = 0
    while len(shingles):
        rounds = np.arange(
            next_round,
            min(2 * n_bins, next_round + 1 + next_round // 3),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(shingles ^ seeds[rounds])
        bin_ids = np.where(
            rounds < n_bins, (hashes >> 32) * n_bins >> 32, rounds - n_bins
        )
        values = rounds << 32 | hashes & 0xFFFFFFFF
        np.minimum.at(
            bins.ravel(),
            (set_ids * n_bins + bin_ids.view(np.int64)).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero((bins.max(axis=1) == _EMPTY_BIN)[set_ids])
        shingles = shingles[active]
        set_ids = set_ids[active]
        next_round = next_round + len(rounds)
    return bins


def compute_band_hashes(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch. Different bands share a hash only by collision."""
    n_rows, n_bins = sketches.shape
    return (
        mix64(sketches ^ make_hash_seeds(n_bins))
        .reshape(n_rows, n_bands, n_bins // n_bands)
        .sum(axis=2)
    )


def find_spanning_links(
    shingles: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that connect all sets with a Jaccard similarity of at least ``threshold``.

    Sets with the same component label are already connected and are not compared, so exact
    duplicates take linear time.
    """
    sizes, labels = np.diff(offsets), labels.copy()
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    shingle_ids = shingle_ids[shared_indices]
    offsets = np.searchsorted(shared_indices, offsets)
    shared_counts = np.diff(offsets)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    candidates = np.flatnonzero(
        meets_threshold(shared_counts, sizes + shared_counts) & (sizes > 0)
    )
    pivot_mask = np.zeros(len(doc_freqs), np.int64)
    for next_index, pivot in enumerate(candidates[:-1], start=1):
        others = candidates[next_index:][
            labels[candidates[next_index:]] != labels[pivot]
        ]
        max_overlap = np.minimum(shared_counts[others], shared_counts[pivot])
        others = others[meets_threshold(max_overlap, sizes[others] + sizes[pivot])]
        if not len(others):
            continue
        pivot_shingles = shingle_ids[offsets[pivot] : offsets[pivot + 1]]
        counts = shared_counts[others]
        pivot_mask[pivot_shingles] = 1
        overlap = segment_sums(
            pivot_mask[shingle_ids[concat_ranges(offsets[others], counts)]],
            sizes_to_offsets(counts),
        )
        pivot_mask[pivot_shingles] = 0
        matched_labels = np.unique(
            labels[others[meets_threshold(overlap, sizes[others] + sizes[pivot])]]
        )
        yield from ((label, int(labels[pivot])) for label in matched_labels.tolist())
        labels[np.isin(labels, matched_labels)] = labels[pivot]
