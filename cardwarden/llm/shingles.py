"""Weighted word shingles, with ProbMinHash signatures and exact probability Jaccard similarity.

Probability Jaccard (Moulton and Jiang, 2018) is the collision probability of two bags under
maximally consistent weighted sampling. Without repeats it equals standard Jaccard similarity.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from cardwarden.llm.arrays import (
    GOLDEN_GAMMA,
    element_indices,
    mix64,
    lengths_to_offsets,
)
from cardwarden.llm.texts import (
    TextBatch,
    is_visible,
    make_char_normalizer,
    hash_ngrams,
)

# The shingle hash and its text index are packed into one 64-bit sort key.
_SHINGLE_HASH_BITS = 46
_PARITY_BITS_PER_SHINGLE = 8
# Allow for floating-point error: a similarity this close to the threshold counts as meeting it.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Bags:
    """Weighted bags of shingles. Text ``i`` has sorted ``shingles[offsets[i]:offsets[i + 1]]``."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, ngram_size: int) -> "Bags":
        """Build bags of lowercased word n-grams. A too-short text, even if empty, is one shingle.

        A shingle that occurs ``n`` times has weight ``1 + ln(n)``. With raw counts, unrelated texts
        that repeat the same phrase many times would look like duplicates.
        """
        words = texts.words(texts.coded(make_char_normalizer(is_visible)))
        lengths = np.diff(words.offsets)
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], ngram_size), 0)
        text_indices, positions = element_indices(
            np.maximum(lengths - ngram_size + 1, 1)
        )
        hashes = mix64(
            hash_ngrams(padded, ngram_size)[
                words.offsets[text_indices] + text_indices * ngram_size + positions
            ]
        )
        keys = text_indices.astype(np.uint64) << _SHINGLE_HASH_BITS | hashes >> (
            64 - _SHINGLE_HASH_BITS
        )
        keys, counts = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(
            keys, np.arange(len(texts) + 1, dtype=np.uint64) << _SHINGLE_HASH_BITS
        )
        return cls(keys & (2**_SHINGLE_HASH_BITS - 1), 1 + np.log(counts), offsets)

    @classmethod
    def joined(cls, batches: Iterable["Bags"]) -> "Bags":
        columns = zip(
            *((batch.shingles, batch.weights, batch.sizes) for batch in batches)
        )
        shingles, weights, sizes = map(np.concatenate, columns)
        return cls(shingles, weights, lengths_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text index of each shingle."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-shingle ``values`` for each text."""
        return np.add.reduceat(values, self.offsets[:-1])

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each bag's shingles and counts."""
        counts = np.rint(np.exp(self.weights - 1)).astype(np.uint64)
        return self.totals(mix64(mix64(self.shingles + seed) + counts))

    def signatures(self, length: int) -> np.ndarray:
        """Compute ProbMinHash signatures (Ertl, 2020), one row per text.

        The chance that two rows match in a slot equals their probability Jaccard similarity.
        Each shingle is a Poisson process with its weight as the rate, and each arrival lands in a
        random slot; a slot keeps its earliest arrival. A shingle stops once its arrival time passes
        the maximum over its text's slots, which in a long text takes a single arrival.
        """
        min_times = np.full((len(self.sizes), length), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        text_indices = self.owners
        shingles = self.shingles
        rates = self.weights
        last_times, num_draws = np.zeros(len(shingles)), 0
        while len(shingles):
            draw_indices = np.arange(
                num_draws,
                num_draws := max(num_draws + 1, num_draws * 3 // 2),
                dtype=np.uint64,
            )
            bits = mix64(shingles + GOLDEN_GAMMA * (draw_indices[:, None] + 1))
            times = (
                last_times - np.log(((bits >> 32) + 0.5) / 2**32).cumsum(axis=0) / rates
            )
            slots = text_indices * length + ((bits & 0xFFFFFFFF) * length >> 32).view(
                np.int64
            )
            np.minimum.at(min_times.ravel(), slots.ravel(), times.ravel())
            min_indices = np.flatnonzero(min_times.ravel()[slots] == times)
            signatures.ravel()[slots.ravel()[min_indices]] = shingles[
                min_indices % len(shingles)
            ]
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_indices])
            text_indices = text_indices[active]
            shingles = shingles[active]
            rates = rates[active]
            last_times = times[-1, active]
        return signatures

    def buckets(self, num_bands: int, band_length: int) -> np.ndarray:
        """Return each text's LSH buckets, one hash per signature band."""
        slots = self.signatures(num_bands * band_length).reshape(
            -1, band_length, num_bands
        )
        buckets = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
        for i in range(band_length):
            buckets = mix64(buckets + slots[:, i])
        return buckets

    def similarity(self, left_index: int, right_index: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts."""
        left, right = (
            slice(*self.offsets[i : i + 2]) for i in (left_index, right_index)
        )
        positions = np.searchsorted(self.shingles[right][:-1], self.shingles[left])
        is_common = self.shingles[right][positions] == self.shingles[left]
        x = self.weights[left][is_common]
        y = self.weights[right][positions[is_common]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # In each shingle's denominator, shingles with a higher x / y ratio use x; the rest use y.
        x_sums = self.weights[left].sum() - x.cumsum()
        y_sums = self.weights[right].sum() - y.sum() + y.cumsum()
        return float((1 / (x_sums / x + y_sums / y)).sum())


class SimilarityUpperBounds:
    """Upper bounds on similarity that cost a few machine-word operations per pair.

    Shingles are XORed into a short bitmap (Sandes, Teodoro and Melo, 2020), so the Hamming distance
    is a lower bound on the number of differing shingles. If shared shingles make up fractions
    ``p`` and ``q`` of two texts' weights, their similarity is at most ``1 / (1/p + 1/q - 1)``.
    """

    def __init__(self, bags: Bags):
        self._sizes = bags.sizes
        self._weights = bags.totals(bags.weights)
        bitmap_words = int(self._sizes.mean()) * _PARITY_BITS_PER_SHINGLE // 64 + 1
        self._bitmaps = np.zeros((len(self._sizes), bitmap_words), np.uint64)
        word_indices = (
            bags.owners * bitmap_words
            + (bags.shingles >> 6).view(np.int64) % bitmap_words
        )
        np.bitwise_xor.at(
            self._bitmaps.ravel(), word_indices, 1 << (bags.shingles & 63)
        )

    def between(self, index: int, candidates: np.ndarray) -> np.ndarray:
        size_diff = self._sizes[index] - self._sizes[candidates]
        differing_bits = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[index]
        )
        min_distance = np.maximum(
            differing_bits.sum(axis=1, dtype=np.int64), abs(size_diff)
        )
        p = 1 - (min_distance + size_diff) / (2 * self._weights[index])
        q = 1 - (min_distance - size_diff) / (2 * self._weights[candidates])
        return p * q / np.maximum(p + q - p * q, TOLERANCE)
