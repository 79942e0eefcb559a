"""An FM-index over the integer symbols of one shard, with batched phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and
Claude and Navarro, "The wavelet matrix" (2012), for the level-wise layout of the wavelet tree.
"""

import numpy as np

from offblock.llm import arrays


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    order, tied = np.arange(size), np.arange(size)
    ranks = symbols.astype(np.int64)
    radix = max(size, int(symbols.max()) + 1)
    prefix_len = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * radix + ranks.take(suffixes + prefix_len, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_boundary = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_len = 2 * prefix_len
    return order


class _BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = arrays.sizes_to_offsets(np.bitwise_count(self._blocks))
        self.n_clear = len(bits) - self._before[-1]

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        block = positions >> 6
        return self._before[block] + np.bitwise_count(self._blocks[block] & low_mask)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level of the wavelet tree, branching on the given bits."""
        n_set = self.rank(positions)
        return np.where(bits, self.n_clear + n_set, positions - n_set)


class FMIndex:
    """A phrase search index over a sequence of non-negative symbols. The last must be unique.

    Stores a wavelet tree of the Burrows-Wheeler transform and every ``sample_rate``-th suffix
    position. The tree branches on the least significant bit first, so its last level is the sorted
    first column, and descending by a symbol gives that symbol's start offset plus its rank.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        order = suffix_array(symbols)
        is_sampled = order % sample_rate == 0
        self._size = len(symbols)
        self._sampled = _BitVector(is_sampled)
        self._samples = order[is_sampled]
        self._levels = []
        column = symbols[order - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = column & (1 << level) != 0
            self._levels.append(_BitVector(bits))
            column = np.concatenate([column.compress(~bits), column.compress(bits)])

    def find(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match.

        Phrase ``i`` is the first ``lengths[i]`` symbols of row ``i``. A negative value represents
        a symbol that does not occur in the sequence.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((low < high) & (column < lengths))
            symbols = phrases[active, column]
            rows = np.stack([low[active], high[active]])
            for level, bits in enumerate(self._levels):
                rows = bits.descend(rows, symbols >> level & 1)
            low[active], high[active] = rows * (symbols >> len(self._levels) == 0)
        phrase_ids = arrays.parent_indices(high - low)
        positions = self._locate(arrays.expand_ranges(low, high - low))
        # The transform is cyclic, so drop matches that wrap around the end of the sequence.
        in_bounds = positions + lengths[phrase_ids] <= self._size
        return phrase_ids[in_bounds], positions[in_bounds]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.is_set(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits.is_set(rows))
        return positions
