"""Word shingles and their one-permutation MinHash signatures with optimal densification (Shrivastava, ICML 2017).

Each shingle is hashed once. The hash space is split into bins, and a signature holds the minimum hash of each bin. An
empty bin copies the first non-empty bin in its own random probe sequence, which is the same for all texts. Two
signatures then match in any given bin with a probability equal to the Jaccard similarity of their shingle sets.
"""

import itertools

import numpy as np
import pyarrow as pa

from skyledger.llm.words import (
    HASH_MULTIPLIER,
    WordSpans,
    mix64,
    run_starts,
    to_utf8_bytes,
)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased ``width``-word shingles. A shorter text yields one, or none if it has no words."""
    words = text.lower().split()
    return set(zip(*[words[offset:] for offset in range(min(width, len(words)))]))


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's :func:`shingle_set`, concatenated, and the size of each set."""
    words = WordSpans([text.lower() for text in to_utf8_bytes(texts)])
    window_hashes, is_full_window = words.windows(words.hashes(), width)
    is_shingle = is_full_window | run_starts(words.owner)
    hashes = window_hashes[is_shingle]
    text_indices = words.owner[is_shingle]
    for start, stop in itertools.pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ):
        hashes[start:stop].sort()
    is_distinct = run_starts(hashes) | run_starts(text_indices)
    return hashes[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


class MinHasher:
    def __init__(self, bands: int, band_rows: int, seed: int = 0):
        self.bands = bands
        self.band_rows = band_rows
        self.bins = bands * band_rows
        self._donors = (
            np.random.default_rng(seed)
            .random((self.bins, self.bins))
            .argsort(axis=0)
            .astype(np.int16)
        )

    def signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a row of ``bins`` hashes for each set from :func:`hashed_shingles`, or zeros for an empty set."""
        flat_bins = np.repeat(np.arange(len(sizes)) * self.bins, sizes) + (
            (hashes >> 32) * self.bins >> 32
        ).view(np.int64)
        is_bin_min = run_starts(flat_bins)
        signatures = np.zeros(len(sizes) * self.bins, np.uint64)
        is_filled = np.zeros(len(sizes) * self.bins, bool)
        signatures[flat_bins[is_bin_min]], is_filled[flat_bins[is_bin_min]] = (
            hashes[is_bin_min],
            True,
        )

        empty_indices = np.flatnonzero(~is_filled & np.repeat(sizes > 0, self.bins))
        empty_bins = empty_indices % self.bins
        for probe_bins in self._donors:
            if not len(empty_indices):
                break
            probe_indices = empty_indices - empty_bins + probe_bins[empty_bins]
            is_hit = is_filled[probe_indices]
            signatures[empty_indices[is_hit]] = signatures[probe_indices[is_hit]]
            empty_indices = empty_indices[~is_hit]
            empty_bins = empty_bins[~is_hit]
        return signatures.reshape(len(sizes), self.bins)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band of each signature. Different bands never share a bucket."""
        buckets = np.arange(self.bands, dtype=np.uint64)
        for band_row in np.split(signatures, self.band_rows, axis=1):
            buckets = mix64(buckets * HASH_MULTIPLIER + band_row)
        return buckets.view(np.int64)
