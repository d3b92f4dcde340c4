"""Exact Jaccard similarity join within one task, sharing computation between similar sets.

The method is from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017).
Thresholds are exact fractions, so rounding errors cannot affect borderline pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)


def ceil_multiply(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-values * factor.numerator // factor.denominator)


def _meets_jaccard_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


class SetBlock:
    """Non-empty sets in a flat array, each sorted ascending. Tokens are mapped to order-preserving ids from 0."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        vocab, self.tokens = np.unique(tokens, return_inverse=True)
        self.sizes = sizes.astype(np.int64)
        self.offsets = lengths_to_offsets(sizes)
        self._places = np.full(len(vocab), -1)

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    def against(
        self, pivot: int, set_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token in the given sets, return its set's index in `set_ids`, its id, and its pivot position or -1."""
        tokens = self.tokens[concat_ranges(self.offsets[set_ids], self.sizes[set_ids])]
        self._places[self[pivot]] = np.arange(self.sizes[pivot])
        positions = self._places[tokens]
        self._places[self[pivot]] = -1
        return lengths_to_run_ids(self.sizes[set_ids]), tokens, positions


class SkippingIndex:
    """Inverted index of prefix tokens. Posting lists are split into blocks by set size, each sorted by token position."""

    def __init__(self, sets: SetBlock, threshold: Fraction):
        self.sets, self.threshold = sets, threshold
        # Prefix filter: two sets that meet the threshold must share a token within prefixes of these lengths.
        self.prefixes = sets.sizes - ceil_multiply(sets.sizes, threshold) + 1
        self.radix = int(sets.sizes.max()) + 1
        set_ids = lengths_to_run_ids(self.prefixes)
        positions = concat_ranges(0, self.prefixes)
        keys = (
            sets.tokens[sets.offsets[set_ids] + positions] * self.radix
            + sets.sizes[set_ids]
        )
        order = np.lexsort((positions, keys))
        is_block_start = run_start_mask(keys[order])
        self.owners = set_ids[order]
        self.block_starts = np.flatnonzero(is_block_start)
        self.block_keys = keys[order][is_block_start]
        self.entry_keys = (np.cumsum(is_block_start) - 1) * self.radix + positions[
            order
        ]

    def candidates(self, probe: int) -> np.ndarray:
        """Return the ids of sets that pass the length, prefix and position filters for the probe set.

        Blocks outside the size bounds are skipped. Within a block, the first entry whose token position
        is too high to reach the required overlap is pruned, along with all later entries.
        """
        size = int(self.sets.sizes[probe])
        threshold = self.threshold
        base_keys = self.sets[probe][: self.prefixes[probe]] * self.radix
        lo = np.searchsorted(
            self.block_keys, base_keys + ceil_multiply(size, threshold)
        )
        hi = np.searchsorted(
            self.block_keys, base_keys + min(size // threshold, self.radix - 1), "right"
        )
        blocks = concat_ranges(lo, hi - lo)
        sizes = self.block_keys[blocks] % self.radix
        min_overlaps = ceil_multiply(size + sizes, threshold / (1 + threshold))
        can_match = size - lengths_to_run_ids(hi - lo) >= min_overlaps
        blocks = blocks[can_match]
        max_positions = (sizes - min_overlaps)[can_match]
        starts = self.block_starts[blocks]
        stops = np.searchsorted(
            self.entry_keys, blocks * self.radix + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self.owners[concat_ranges(starts, stops - starts)])
        )


def find_similar_sets(
    sets: SetBlock, probes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with all sets, including itself, whose Jaccard similarity to it meets the threshold.

    Only pivots query the index and are verified token by token. By the triangle inequality for Jaccard
    distance, a pivot's matches at a relaxed threshold include the matches of all its close neighbours.
    """
    neighbour_threshold = max(threshold, 1 - threshold / 2)
    relaxed_threshold = threshold + neighbour_threshold - 1
    index = SkippingIndex(sets, relaxed_threshold)
    is_pending = np.zeros(len(sets), bool)
    is_pending[probes] = True
    # Sets with frequent tokens are likely to have many neighbours, so use them as pivots first.
    mean_token_freq = (
        np.add.reduceat(np.bincount(sets.tokens)[sets.tokens], sets.offsets[:-1])
        / sets.sizes
    )
    for pivot in probes[np.argsort(-mean_token_freq[probes])]:
        if not is_pending[pivot]:
            continue
        candidates = index.candidates(pivot)
        candidate_indices, _, positions = sets.against(pivot, candidates)
        overlaps = np.bincount(
            candidate_indices[positions >= 0], minlength=len(candidates)
        )
        size_sums = sets.sizes[pivot] + sets.sizes[candidates]
        is_match = _meets_jaccard_threshold(overlaps, size_sums, relaxed_threshold)
        is_neighbour = (
            _meets_jaccard_threshold(overlaps, size_sums, neighbour_threshold)
            & is_pending[candidates]
        )
        is_pending[candidates[is_neighbour]] = False
        matches = candidates[is_match]
        for neighbour, derived_overlaps in _derive_overlaps(
            sets, pivot, matches, overlaps[is_match], is_neighbour[is_match]
        ):
            yield neighbour, matches[
                _meets_jaccard_threshold(
                    derived_overlaps,
                    sets.sizes[neighbour] + sets.sizes[matches],
                    threshold,
                )
            ]


def _derive_overlaps(
    sets: SetBlock,
    pivot: int,
    matches: np.ndarray,
    overlaps: np.ndarray,
    is_neighbour: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each neighbour's overlaps with the pivot's matches, using only the pivot's overlaps and set differences.

    For pivot p, neighbour n and match m: |n & m| = |p & m| - |p - n| + |(n ^ p) & (m ^ p)|.
    """
    match_indices, tokens, positions = sets.against(pivot, matches)
    is_added = positions < 0
    is_missing = np.ones((len(matches), sets.sizes[pivot]), bool)
    is_missing[match_indices[~is_added], positions[~is_added]] = False
    missing_rows, missing_positions = np.nonzero(is_missing)
    match_indices = np.concatenate([match_indices[is_added], missing_rows])
    diff_tokens = np.concatenate([tokens[is_added], sets[pivot][missing_positions]])
    order = np.argsort(diff_tokens)
    match_indices = match_indices[order]
    diff_tokens = diff_tokens[order]
    for neighbour in np.flatnonzero(is_neighbour):
        neighbour_diff = diff_tokens[match_indices == neighbour]
        lo = np.searchsorted(diff_tokens, neighbour_diff)
        hi = np.searchsorted(diff_tokens, neighbour_diff, "right")
        diff_overlaps = np.bincount(
            match_indices[concat_ranges(lo, hi - lo)], minlength=len(matches)
        )
        yield matches[neighbour], overlaps - (
            sets.sizes[pivot] - overlaps[neighbour]
        ) + diff_overlaps
