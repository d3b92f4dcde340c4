"""An FM-index over one shard's symbols (Ferragina and Manzini 2000), with vectorized phrase search."""

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the lexicographically sorted suffixes. The input must end with a unique 0."""
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits
        keys[: size - shift] |= symbols[shift:]
    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied_rows):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied_rows] = suffix_array[tied_rows][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied_rows, 0))
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied_rows = tied_rows[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet matrix level, a stable partition with zeros before ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self.zeros + n_ones, positions - n_ones)


class FmIndex:
    """Stores the Burrows-Wheeler transform in a wavelet tree and samples suffix positions divisible by `sample_rate`.

    The tree is stored level by level, least significant bit first, as a wavelet matrix. Its leaves are
    therefore sorted, so one traversal gives a symbol's rank plus the count of all smaller symbols (LF mapping).
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_rate == 0
        self.size = len(symbols)
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffix_array[is_sampled]
        bwt, self.levels = symbols[suffix_array - 1], []
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) > 0
            self.levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the half-open suffix array range of each pattern `symbols[start:start + length]` by backward search.

        A negative symbol represents one that does not occur in the indexed text.
        """
        ranges = np.repeat([[0], [self.size]], len(starts), axis=1)
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (ranges[0, active] < ranges[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - 1 - step]
            ranges[:, active[next_symbols < 0]] = 0
            active = active[next_symbols >= 0]
            next_symbols = next_symbols[next_symbols >= 0]
            active_ranges = ranges[:, active]
            for level, bit_vector in enumerate(self.levels):
                active_ranges = bit_vector.descend(
                    active_ranges, next_symbols >> level & 1
                )
            ranges[:, active] = active_ranges
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by applying the LF mapping until it reaches a sample."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.get(rows)
            positions[active[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            active = active[~is_sampled]
            steps = steps + 1
            for bit_vector in self.levels:
                rows = bit_vector.descend(rows, bit_vector.get(rows))
        return positions
