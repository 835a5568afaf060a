"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for batches of short byte strings."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cardwarden.llm.arrays import lengths_to_offsets


class SuffixArray:
    """Generalized suffix array over the rows of ``strings``, zero-padded beyond their ``lengths``.

    Suffixes shorter than ``min_length`` bytes are omitted, except the few needed to induce others.
    ``rows`` and ``starts`` give each suffix's row and start offset, in sorted order.
    """

    def __init__(self, strings: np.ndarray, lengths: np.ndarray, min_length: int = 1):
        width = strings.shape[1]
        # Pad so that every suffix can be read as a fixed-width key.
        padded = np.pad(strings, ((0, 0), (0, width)))
        is_s_type, is_l_type = _classify_suffixes(padded, lengths, min_length)
        self._text = padded.ravel()
        self._stride = 2 * width
        self._lengths = lengths
        self._keys = sliding_window_view(self._text, width)
        self._order = self._induce(self._sort(np.flatnonzero(is_s_type)), is_l_type)
        self.rows, self.starts = np.divmod(self._order, self._stride)

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: prefix bytes shared with the previous suffix; 0 for the first."""
        keys = self._keys[self._order]
        suffix_lengths = self._remaining(self._order)
        is_mismatch = np.ones((len(keys), keys.shape[1] + 1), bool)
        np.not_equal(keys[1:], keys[:-1], out=is_mismatch[1:, :-1])
        return np.minimum(
            is_mismatch.argmax(axis=1),
            np.minimum(suffix_lengths, np.roll(suffix_lengths, 1)),
        )

    def _remaining(self, positions: np.ndarray) -> np.ndarray:
        rows, starts = np.divmod(positions, self._stride)
        return self._lengths[rows] - starts

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Stage one: sort suffixes as strings, shorter first when their padded keys are equal."""
        positions = positions[np.argsort(self._remaining(positions))]
        keys = self._keys[positions].view(f"S{self._keys.shape[1]}").ravel()
        return positions[np.argsort(keys, kind="stable")]

    def _induce(self, s_positions: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
        """Stage two: scan the buckets, inserting each L-type suffix when its successor is reached.

        Within each first-byte bucket, L-type suffixes precede the already sorted S-type suffixes.
        """
        text = self._text
        l_counts = np.bincount(text[is_l_type], minlength=256)
        bucket_offsets = lengths_to_offsets(
            l_counts + np.bincount(text[s_positions], minlength=256)
        )
        order = np.empty(bucket_offsets[-1], np.int64)
        bucket_heads = bucket_offsets[:-1].copy()
        order[l_counts.cumsum()[text[s_positions]] + np.arange(len(s_positions))] = (
            s_positions
        )

        def insert_predecessors(successors: np.ndarray) -> None:
            l_positions = successors[is_l_type[successors - 1]] - 1
            l_positions = l_positions[np.argsort(text[l_positions], kind="stable")]
            counts = np.bincount(text[l_positions], minlength=256)
            order[
                (bucket_heads - lengths_to_offsets(counts)[:-1])[text[l_positions]]
                + np.arange(len(l_positions))
            ] = l_positions
            bucket_heads[:] += counts

        insert_predecessors(
            np.arange(len(self._lengths)) * self._stride + self._lengths
        )
        for byte in np.flatnonzero(np.diff(bucket_offsets)):
            cursor = bucket_offsets[byte]
            while cursor < (head := bucket_heads[byte]):
                insert_predecessors(order[cursor:head])
                cursor = head
            insert_predecessors(order[cursor : bucket_offsets[byte + 1]])
        return order


def _classify_suffixes(
    padded: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat masks of the required S-type and L-type suffixes.

    An S-type suffix is smaller than its successor, and an L-type suffix is larger.
    """
    width = padded.shape[1] // 2
    columns = np.ascontiguousarray(padded[:, : width + 1].T)
    suffix_lengths = (
        lengths.astype(np.int32) - np.arange(width, dtype=np.int32)[:, None]
    )
    is_s_type = (columns[:-1] < columns[1:]) & (suffix_lengths > 1)
    for i in reversed(range(width - 1)):
        is_s_type[i] |= (columns[i] == columns[i + 1]) & is_s_type[i + 1]
    is_required = suffix_lengths >= min_length
    for i in range(1, width):
        is_required[i] |= (
            is_required[i - 1] & ~is_s_type[i - 1] & (suffix_lengths[i] > 0)
        )
    masks = (is_required & is_s_type, is_required & ~is_s_type)
    return tuple(np.pad(mask.T, ((0, 0), (0, width))).ravel() for mask in masks)
