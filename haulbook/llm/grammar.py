"""Re-Pair (Larsson and Moffat, "Off-line dictionary-based compression", 2000) for a shard of token ids.

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol. This implementation
replaces frequent pairs in batches, resolving overlaps in favour of the more frequent pair, until no
frequent pairs remain. No later rule can span an infrequent pair, so later passes skip it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from haulbook.llm.arrays import sizes_to_offsets, mix64, lookup_indices

# A rule costs three integers to store and saves one per occurrence.
MIN_PAIR_FREQUENCY = 4

# Maximum number of distinct pairs replaced per pass, so more frequent pairs are replaced first.
PAIRS_PER_PASS = 1 << 13


@dataclass(frozen=True)
class Grammar:
    """A token id sequence compressed into ``symbols``. Values below ``len(alphabet)`` are terminals.

    Each terminal maps to one id. Higher values refer to rules: ``lefts`` and ``rights`` hold each
    rule's two child symbols, and ``lengths`` holds the number of ids it expands to.
    """

    alphabet: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(num_terminals, np.int64), self.lengths])
        offsets = sizes_to_offsets(lengths.take(self.symbols))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)
        symbols = self.symbols[first:end]
        positions = offsets[first:end] - offsets[first]
        leaves = np.empty(offsets[end] - offsets[first], np.uint32)
        while len(symbols):
            leaves[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= num_terminals)
            rule_ids = symbols.take(nonterminals).astype(np.int64) - num_terminals
            positions = positions.take(nonterminals)
            lefts = self.lefts.take(rule_ids)
            symbols = np.concatenate([lefts, self.rights.take(rule_ids)])
            positions = np.concatenate([positions, positions + lengths.take(lefts)])
        selected = leaves[start - offsets[first] : stop - offsets[first]]
        return self.alphabet.astype(np.uint32).take(selected)


def compress(ids: np.ndarray) -> Grammar:
    """Compress token ids into a grammar, replacing pairs until none occurs ``MIN_PAIR_FREQUENCY`` times."""
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    symbols = (np.cumsum(is_used, dtype=np.uint32) - 1).take(ids)
    lefts = rights = np.empty(0, np.uint32)
    lengths = np.ones(len(alphabet), np.uint32)
    keep_mask = np.ones(len(symbols), bool)
    # Positions of the left and right symbols of each pair that is still a replacement candidate.
    left_pos = np.arange(len(symbols) - 1)
    right_pos = np.arange(1, len(symbols))
    while len(left_pos):
        vocab_size, overlaps_next = len(lengths), right_pos[:-1] == left_pos[1:]
        keys = symbols.take(left_pos).astype(
            np.uint32 if vocab_size <= 1 << 16 else np.uint64, copy=False
        )
        keys *= vocab_size
        keys += symbols.take(right_pos)
        pairs, positions, rule_ids, is_candidate = _choose_pairs(keys, overlaps_next)

        left, right = (part.astype(np.uint32) for part in np.divmod(pairs, vocab_size))
        lefts = np.append(lefts, left)
        rights = np.append(rights, right)
        lengths = np.append(lengths, lengths[left] + lengths[right])
        symbols[left_pos.take(positions)] = vocab_size + rule_ids
        keep_mask[right_pos.take(positions)] = False
        with_successor = positions.compress(
            np.append(overlaps_next, False).take(positions)
        )
        left_pos[with_successor + 1] = left_pos.take(with_successor)
        candidates = np.flatnonzero(is_candidate)
        left_pos = left_pos.take(candidates)
        right_pos = right_pos.take(candidates)
    return Grammar(
        alphabet, lefts, rights, lengths[len(alphabet) :], symbols.compress(keep_mask)
    )


def _choose_pairs(
    keys: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one pass's pairs to replace, their positions and rule ids, and a mask of remaining candidates.

    The most frequent pair always takes priority, so each pass creates a rule or leaves no candidates.
    """
    self_overlaps = _find_overlapping_pairs(keys, overlaps_next)
    pairs, counts = np.unique(np.delete(keys, self_overlaps), return_counts=True)
    frequent = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    # Break ties by hash. In id order, each pair in a passage could be blocked by the previous one.
    order = np.lexsort((mix64(pairs[frequent].astype(np.uint64)), -counts[frequent]))
    pairs = pairs[frequent[order]]

    priority = lookup_indices(pairs, keys).astype(np.int32)
    is_candidate = priority < len(pairs)
    priority[self_overlaps] = len(pairs)
    is_selected = priority < min(len(pairs), PAIRS_PER_PASS)
    is_selected[1:] &= (priority[1:] < priority[:-1]) | ~overlaps_next
    is_selected[:-1] &= (priority[:-1] < priority[1:]) | ~overlaps_next
    positions = np.flatnonzero(is_selected)
    ranks = priority.take(positions)
    meets_threshold = np.bincount(ranks, minlength=len(pairs)) >= MIN_PAIR_FREQUENCY
    accepted = np.flatnonzero(meets_threshold.take(ranks))
    positions = positions.take(accepted)
    ranks = ranks.take(accepted)
    is_candidate[positions] = False
    return (
        pairs[meets_threshold],
        positions,
        (np.cumsum(meets_threshold, dtype=np.uint32) - 1).take(ranks),
        is_candidate,
    )


def _find_overlapping_pairs(keys: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return every second position in a run of one symbol, where a pair overlaps its identical predecessor."""
    positions = np.flatnonzero(overlaps_next & (keys[1:] == keys[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-1) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
