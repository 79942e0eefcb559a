"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally consistent sampling and the
Jaccard index of probability distributions" (2018). When no shingle repeats within a text,
probability Jaccard equals ordinary Jaccard similarity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from offblock.llm import arrays
from offblock.llm.words import Words

# Pack the text index and shingle hash into one 64-bit key, so a single sort counts all shingles.
_TEXT_BITS = 10
_HASH_BITS = np.uint64(64 - _TEXT_BITS)


class ShingleBags(NamedTuple):
    """Flattened, count-weighted distinct ``shingles`` of a batch of texts, with ``sizes`` per text."""

    sizes: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def shares(self) -> np.ndarray:
        """Return each shingle's weight as a fraction of its text's total weight."""
        bag_indices = arrays.parent_indices(self.sizes)
        return self.weights / np.bincount(bag_indices, self.weights)[bag_indices]


def shingle_bags(texts: pa.Array, shingle_words: int) -> Iterator[ShingleBags]:
    """Yield shingle bags for each shard of texts. A text under ``shingle_words`` words is one shingle."""
    for shard in arrays.iter_shards(texts, most_rows=2**_TEXT_BITS):
        words = Words(texts[shard])
        starts, lengths = words.windows(shingle_words)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(shingle_words):
            hashes *= arrays.HASH_INCREMENT
            hashes += words.hashes.take(starts + offset, mode="clip") * (
                offset < lengths
            )
        hashes = arrays.hash_uint64(hashes) >> np.uint64(_TEXT_BITS)
        text_indices = words.owners[starts].astype(np.uint64) << _HASH_BITS
        keys, counts = np.unique(text_indices | hashes, return_counts=True)
        text_indices = keys >> _HASH_BITS
        sizes = np.bincount(text_indices.astype(np.int64), minlength=len(words.counts))
        yield ShingleBags(
            sizes, keys ^ (text_indices << _HASH_BITS), counts.astype(float)
        )


def compute_signatures(bags: ShingleBags, n_registers: int) -> np.ndarray:
    """Compute one ProbMinHash signature row per bag.

    Two signatures agree in a register with probability equal to their bags' probability Jaccard.
    Each shingle seeds a Poisson process with its weight as the rate. Each arrival goes to a random
    register, which keeps the shingle that arrived first. A shingle stops once its arrival time
    exceeds that of every register in its bag, usually after one or two arrivals.
    """
    min_arrivals = np.full(len(bags.sizes) * n_registers, np.inf)
    signatures = np.zeros(len(min_arrivals), np.uint64)
    bag_indices = arrays.parent_indices(bags.sizes)
    shingles = bags.shingles
    weights = bags.weights
    last_arrivals = np.zeros(len(shingles))
    n_drawn = 0
    while len(shingles):
        draws = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)
        bits = arrays.hash_uint64(
            shingles + draws[:, None] * arrays.HASH_INCREMENT
        ).view(np.int64)
        intervals = -np.log(((bits & 0xFFFFFFFF) + 0.5) / 2**32)
        arrivals = last_arrivals + np.cumsum(intervals, axis=0) / weights
        registers = bag_indices * n_registers + (
            (bits >> 32 & 0xFFFFFFFF) * n_registers >> 32
        )
        np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
        min_indices = np.flatnonzero(arrivals == min_arrivals[registers])
        signatures[registers.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]

        stop_times = min_arrivals.reshape(-1, n_registers).max(axis=1)
        active = np.flatnonzero(arrivals[-1] < stop_times[bag_indices])
        bag_indices = bag_indices[active]
        shingles = shingles[active]
        weights = weights[active]
        last_arrivals = arrivals[-1][active]
        n_drawn = n_drawn + len(draws)
    return signatures.reshape(-1, n_registers)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the similarity of two distributions, given their shared elements' probabilities."""
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    left_suffix_mass = 1 - (np.cumsum(left) - left)
    right_prefix_mass = 1 - right.sum() + (np.cumsum(right) - right)
    return float(np.sum(1 / (left_suffix_mass / left + right_prefix_mass / right)))


def merge_similar(
    bags: ShingleBags, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge clusters connected by a similar pair under the smaller label, and return the labels.

    Bags in the same cluster are never compared, and the largest cluster needs only one pass. A
    group of near duplicates therefore costs one pass, plus one per outlier. Bags must be non-empty.
    """
    threshold -= 1e-9
    starts = arrays.sizes_to_offsets(bags.sizes)[:-1]
    shares = bags.shares()
    _, codes, doc_freqs = np.unique(
        bags.shingles, return_inverse=True, return_counts=True
    )
    # Similarity is at most the fraction of a bag's weight on shingles that occur in any other bag.
    is_candidate = np.add.reduceat(shares * (doc_freqs[codes] > 1), starts) >= threshold
    labels = labels.copy()
    probe = np.zeros(len(doc_freqs))
    probe_order = np.argsort(-np.bincount(labels)[labels], kind="stable")
    probe_order = probe_order[is_candidate[probe_order]]

    for bag in probe_order:
        if bag != probe_order[0] and labels[bag] == labels[probe_order[0]]:
            continue
        is_candidate[bag] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[bag]))
        bag_slice = slice(starts[bag], starts[bag] + bags.sizes[bag])
        entries = arrays.expand_ranges(starts[candidates], bags.sizes[candidates])
        offsets = arrays.sizes_to_offsets(bags.sizes[candidates])
        probe[codes[bag_slice]] = shares[bag_slice]
        left = probe[codes[entries]]
        probe[codes[bag_slice]] = 0
        right = shares[entries] * (left > 0)

        # With shared masses p and q, the similarity is at most pq / (p + q - pq).
        p = np.add.reduceat(left, offsets[:-1])
        q = np.add.reduceat(right, offsets[:-1])
        for i in np.flatnonzero(p * q > threshold * (p + q - p * q)):
            pair = labels[bag], labels[candidates[i]]
            if pair[0] != pair[1]:
                shared = offsets[i] + np.flatnonzero(left[offsets[i] : offsets[i + 1]])
                if probability_jaccard(left[shared], right[shared]) >= threshold:
                    labels[labels == max(pair)] = min(pair)
    return labels
