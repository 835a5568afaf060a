"""Split texts into overlapping fragments so that identical windows can be co-located in one task.

A *window* is a fixed-length byte sequence. Its *anchor* is a substring selected from the window's
content alone (mod-minimizers; Groot Koerkamp and Pibiri, 2024), so identical windows have identical
anchors. Consecutive windows usually share an anchor, and those that do form one *fragment*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cardwarden.llm.arrays import (
    GOLDEN_GAMMA,
    element_indices,
    mix64,
    lengths_to_offsets,
    is_run_start,
)

MIN_WINDOW = 16
# Type of the bitmask that flags which windows of a fragment are duplicates.
MASK_DTYPE = np.dtype(np.uint32)
# Anchors are selected for this many windows at a time, so that a position fits in 16 bits.
_CHUNK_SIZE = 1 << 15


class Fragments(NamedTuple):
    """Per-fragment arrays of document index, start offset, window count and partitioning hash."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    hashes: np.ndarray

    def take(self, selection: np.ndarray) -> "Fragments":
        return Fragments(*(column[selection] for column in self))


class DocumentBlock:
    """Documents concatenated into one byte buffer. A null ``doc_id`` ranks last."""

    def __init__(self, docs: pa.Table, window_size: int):
        texts = docs["text"].to_pylist()
        self.window = window_size
        self._reach = _reach(window_size)
        self.offsets = lengths_to_offsets([len(text) for text in texts])
        self.data = np.frombuffer(b"".join([*texts, bytes(2 * window_size)]), np.uint8)
        doc_ids = docs["doc_id"].fill_null(2**63 - 1).to_numpy()
        self.ranks = doc_ids.view(np.uint64) ^ np.uint64(2**63)
        self._octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

    def fragments(self) -> Fragments:
        """Return all fragments in text order, each with the hash of its anchor."""
        lengths = np.diff(self.offsets)
        window_counts = np.maximum(lengths - self.window + 1, 0)
        run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
        is_start = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
        anchor_offsets = self._anchor_shifts()
        is_start[1:] &= ~(
            is_start[:-1] & (anchor_offsets[1:] + 1 == anchor_offsets[:-1])
        )
        starts = np.flatnonzero(is_start)
        doc_idx = np.repeat(
            np.arange(len(lengths)), np.diff(np.searchsorted(starts, self.offsets))
        )
        stops = (self.offsets[:-1] + window_counts)[doc_idx]
        stops[:-1] = np.minimum(stops[:-1], starts[1:])
        anchor_hashes = self._hashes(
            starts + anchor_offsets[starts], self.window - self._reach + 1
        )
        return Fragments(doc_idx, starts, stops - starts, anchor_hashes)

    def fingerprints(self, fragments: Fragments) -> np.ndarray:
        """Hash each fragment using its first and last windows, which cover all of its bytes."""
        first = fragments.starts
        last = fragments.starts + fragments.windows - 1
        return self._hashes(first, self.window) * GOLDEN_GAMMA + self._hashes(
            last, self.window
        )

    def split(
        self, fragments: Fragments, should_split: np.ndarray
    ) -> tuple[Fragments, np.ndarray, np.ndarray]:
        """Split the selected fragments into single windows, each partitioned by its own hash.

        Also returns each output fragment's parent index and its window offset within that parent.
        """
        parent_idx, window_offsets = element_indices(
            np.where(should_split, fragments.windows, 1)
        )
        doc_idx, starts, window_counts, hashes = fragments.take(parent_idx)
        starts = starts + window_offsets
        is_split = should_split[parent_idx]
        window_counts[is_split], hashes[is_split] = 1, self._hashes(
            starts[is_split], self.window
        )
        return (
            Fragments(doc_idx, starts, window_counts, hashes),
            parent_idx,
            window_offsets,
        )

    def records(self, fragments: Fragments) -> np.ndarray:
        """Serialize the fragments and their bytes into fixed-width records for the shuffle."""
        records = np.empty(len(fragments.starts), fragment_dtype(self.window))
        content = records["bytes"]
        content[:] = sliding_window_view(self.data, content.shape[1])[fragments.starts]
        content[:, self.window :] *= (
            np.arange(1, self._reach) < fragments.windows[:, None]
        )
        records["route"], records["windows"] = fragments.hashes >> 32, fragments.windows
        records["rank"] = self.ranks[fragments.owners]
        return records

    def _anchor_shifts(self) -> np.ndarray:
        """Return each window's anchor offset: its 8-byte minimizer's position modulo ``_reach``."""
        anchor_offsets = np.empty(self.offsets[-1], np.uint8)
        span = 2 * self._reach
        positions = np.arange(_CHUNK_SIZE + span, dtype=np.uint32)
        for start in range(0, len(anchor_offsets), _CHUNK_SIZE):
            chunk = anchor_offsets[start : start + _CHUNK_SIZE]
            ngrams = self._octets[start : start + len(chunk) + span - 1]
            minima = (ngrams * GOLDEN_GAMMA >> 48).astype(np.uint32) << 16
            covered = 1
            minima |= positions[: len(minima)]
            while step := min(covered, span - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            chunk[:] = minima - positions[: len(chunk)]
            np.minimum(chunk, chunk - np.uint8(self._reach), out=chunk)
        return anchor_offsets

    def _hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, length - 8, 8), length - 8):
            hashes = mix64(hashes + self._octets[starts + offset])
        return hashes


class DistinctFragments:
    """Deduplicated ``records``, sorted by ``route``, keeping the earliest document's copy."""

    def __init__(self, records: np.ndarray):
        record_size = records.itemsize
        order = np.argsort(records.view(f"S{record_size}"), kind="stable")
        contents = records.view([("content", f"S{record_size - 8}"), ("rank", ">u8")])[
            "content"
        ]
        is_first = is_run_start(contents[order])
        self.firsts = order[is_first]
        self._sets = np.empty(len(order), np.int64)
        self._sets[order] = is_first.cumsum() - 1
        is_later = records["rank"] > records["rank"][self.firsts][self._sets]
        self._known = ((1 << records["windows"].astype(np.int64)) - 1).astype(
            MASK_DTYPE
        ) * is_later

    def masks(self, distinct_masks: np.ndarray) -> np.ndarray:
        """Expand the duplicate-window masks of the distinct records to all records.

        Copies in later documents have every window flagged; the rest inherit the first copy's mask.
        """
        return distinct_masks[self._sets] | self._known


def fragment_dtype(window_size: int) -> np.dtype:
    """Return a record dtype whose raw bytes sort by ``route``, then content, then document rank."""
    width = window_size + _reach(window_size) - 1
    return np.dtype(
        [("route", ">u4"), ("bytes", "u1", width), ("windows", "u1"), ("rank", ">u8")]
    )


def _reach(window_size: int) -> int:
    """Return the maximum number of windows that can share one anchor."""
    return min((window_size - 7) // 2, 8 * MASK_DTYPE.itemsize)
