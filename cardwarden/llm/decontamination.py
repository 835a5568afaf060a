"""Detect benchmark contamination in documents using word-level approximate matching.

An item allowed ``k`` edits is split into ``k + 1`` pieces. By the pigeonhole principle, every match
contains one piece exactly. Only the regions around these hits are verified, using Myers' (1999)
bit-parallel edit distance. There are no false negatives, and the corpus is never shuffled.

A *common* piece, such as an instruction that prefixes every question, would force each text
containing it to be verified against all those items. But a match must also preserve one of the
item's ``k + 1`` rarest words, so such a hit counts only for items with one of those words nearby.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.arrays import element_indices, lengths_to_offsets, is_run_start
from cardwarden.llm.columns import wrap_rows
from cardwarden.llm.texts import (
    TextBatch,
    HashedWords,
    make_char_normalizer,
    apply_text_udf,
    iter_text_batches,
    hash_ngrams,
)
from cardwarden.sources.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, edits: long, start: long, stop: long>>"
_PREFILTER_BITS = 22
# A piece is common if it occurs more than this many times across the items.
_COMMON_THRESHOLD = 8
_HITS_AT_ONCE = 1 << 18


def find_leaks(
    docs_df: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Add a ``leaks`` column listing each text's matches of ``items`` (``item_id``, ``text``).

    Words are lowercased alphanumeric runs, so case, spacing and punctuation are ignored. An item of
    ``n`` words matches with up to ``error_rate * n`` word insertions, deletions or substitutions.
    Each leak has ``item_id``, ``edits`` and a span in code points, with ``stop`` exclusive. When
    matches of one item overlap, the first with the fewest edits is reported.

    Items that are null or shorter than ``min_words`` words are skipped, as they would match by
    chance; duplicate items count once. A null or empty text has no leaks. Each row is checked
    independently and keeps its columns, except that an existing ``leaks`` column is replaced.
    Empty input gives empty output.

    Each task holds an index of about ``block_bytes`` of items. A larger benchmark is processed in
    multiple passes over the corpus, with the same result.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_words at least 1"
        )
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    num_bytes = (
        items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 1
    )
    num_blocks = ceil(num_bytes / block_bytes)
    for block in range(num_blocks):
        block_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index = _PieceIndex(block_df.distinct().toArrow(), error_rate, min_words)
        leaks = apply_text_udf(index.search, _LEAKS_SCHEMA)
        if block:
            docs_df = materialize(docs_df)
            leaks = F.concat("leaks", leaks)
        docs_df = docs_df.withColumn("leaks", F.sort_array(leaks))
    return docs_df


def drop_contaminated(
    docs_df: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags with these ``options``; keep the rest unchanged."""
    annotated_df = find_leaks(wrap_rows(docs_df, text=F.col("text")), items, **options)
    return annotated_df.filter(F.size("leaks") == 0).select("row.*")


def find_closest_match(
    pattern: Sequence, text: Sequence, threshold: int = 0
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    One column of the edit matrix is stored as two bit vectors: its positive and negative vertical
    deltas (``vp``, ``vn``). ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks zero
    diagonal deltas. After a match with at most ``threshold`` edits, the search stops as soon as no
    later match could overlap it.
    """
    symbol_masks = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, edits = full_mask, 0, len(pattern)
    best = (edits, 0)
    for end, symbol in enumerate(text, 1):
        x = symbol_masks.get(symbol, 0) | vn
        d0 = (((x & vp) + vp) ^ vp) | x
        hp, hn = vn | ~(d0 | vp), vp & d0
        edits += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        if edits < best[0]:
            best = (edits, end)
        elif best[0] <= threshold and end - best[1] >= len(pattern) + threshold:
            break
    return best


def find_approximate_matches(
    pattern: Sequence, text: Sequence, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(edits, start, stop)`` for non-overlapping matches within ``max_edits`` edits."""
    pending_ranges = [(0, len(text))]
    while pending_ranges:
        lo, hi = pending_ranges.pop()
        if hi - lo < len(pattern) - max_edits:
            continue
        edits, end = find_closest_match(pattern, text[lo:hi], max_edits)
        if edits <= max_edits:
            stop = lo + end
            start = (
                stop - find_closest_match(pattern[::-1], text[lo:stop][::-1], edits)[1]
            )
            yield edits, start, stop
            pending_ranges += [(lo, start), (stop, hi)]


class _PieceIndex:
    """An inverted index of item pieces sorted by hash, with a prefilter to reject most misses."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        batches = [
            _words(batch)[0]
            for batch in (TextBatch([]), *iter_text_batches(items["text"]))
        ]
        self._ids = items["item_id"].to_pylist()
        self._words = np.concatenate([batch.hashes for batch in batches])
        self._sizes = np.concatenate([np.diff(batch.offsets) for batch in batches])
        self._offsets = lengths_to_offsets(self._sizes)
        self._budgets = np.floor(np.round(self._sizes * error_rate, 9)).astype(np.int64)
        self._reaches = self._sizes + self._budgets

        piece_counts = np.where(self._sizes >= min_words, self._budgets + 1, 0)
        hashes, item_idx, self._lengths = self._pieces(piece_counts)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> (64 - _PREFILTER_BITS)] = True

        is_common = _count_occurrences(hashes) > _COMMON_THRESHOLD
        has_common = np.bincount(item_idx[is_common], minlength=len(piece_counts)) > 0
        self._common = np.unique(hashes[is_common])
        self._common_reach = self._reaches[has_common].max(initial=0)
        rare_words, rare_item_idx = self._rarest_words(piece_counts * has_common)
        keys = np.r_[hashes[~is_common], rare_words]
        item_idx = np.r_[item_idx[~is_common], rare_item_idx]
        order = np.lexsort((item_idx, keys))
        distinct_idx = order[is_run_start(keys[order], item_idx[order])]
        self._keys = keys[distinct_idx]
        self._owners = item_idx[distinct_idx]

    def search(self, texts: TextBatch) -> pa.Array:
        words, codes = _words(texts)
        leaks = [[] for _ in range(len(texts))]
        for doc, item, lo, hi in self._surroundings(words):
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            region = memoryview(words.hashes[lo:hi])
            max_edits = int(self._budgets[item])
            if sum(map(set(region).__contains__, pattern)) < len(pattern) - max_edits:
                continue
            for edits, start, stop in find_approximate_matches(
                pattern, region, max_edits
            ):
                span = (
                    _slice_word_span(words, codes, lo + start, lo + stop)
                    - texts.offsets[doc]
                )
                leaks[doc].append((self._ids[item], edits, *span))
        leak_type = pa.struct(
            [(f, pa.int64()) for f in ("item_id", "edits", "start", "stop")]
        )
        return pa.array(leaks, pa.list_(leak_type))

    def _pieces(
        self, piece_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Split items evenly; return the piece hashes, item indices and distinct piece lengths."""
        item_idx, piece_idx = element_indices(piece_counts)
        starts = piece_idx * self._sizes[item_idx] // piece_counts[item_idx]
        lengths = (piece_idx + 1) * self._sizes[item_idx] // piece_counts[
            item_idx
        ] - starts
        hashes = np.zeros(len(item_idx), np.uint64)
        offsets = self._offsets[item_idx] + starts
        distinct_lengths = np.unique(lengths).tolist()
        for length in distinct_lengths:
            hashes[lengths == length] = hash_ngrams(self._words, length)[
                offsets[lengths == length]
            ]
        return hashes, item_idx, distinct_lengths

    def _rarest_words(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's ``counts`` rarest words across the index, with their item indices."""
        item_idx, ranks = element_indices(self._sizes)
        rarest = np.lexsort((_count_occurrences(self._words), item_idx))[
            ranks < counts[item_idx]
        ]
        return self._words[rarest], item_idx[rarest]

    def _probes(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and positions of prefiltered n-grams and of words near a common piece."""
        keys = np.empty(0, np.uint64)
        positions = np.empty(0, np.int64)
        for length in self._lengths:
            ngrams = hash_ngrams(words.hashes, length)
            passed = np.flatnonzero(
                self._sieve[(ngrams >> (64 - _PREFILTER_BITS)).view(np.int64)]
            )
            keys = np.r_[keys, ngrams[passed]]
            positions = np.r_[positions, passed]
        common_pos = np.sort(positions[_find_equal_pairs(keys, self._common)[0]])
        if not len(common_pos):
            return keys, positions
        idx = np.arange(len(words.hashes))
        radius = self._common_reach
        nearby = idx[
            common_pos.searchsorted(idx - radius)
            < common_pos.searchsorted(idx + radius)
        ]
        return np.r_[keys, words.hashes[nearby]], np.r_[positions, nearby]

    def _hits(self, words: HashedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hit item indices and positions, sorted by both and batched to limit memory."""
        keys, positions = self._probes(words)
        positions = positions[np.argsort(keys)]
        keys, counts = np.unique(keys, return_counts=True)
        key_idx, entry_idx = _find_equal_pairs(keys, self._keys)
        postings = np.array(
            [
                self._owners[entry_idx],
                lengths_to_offsets(counts)[key_idx],
                counts[key_idx],
            ]
        )
        postings = postings[:, np.argsort(postings[0])]
        bounds = np.flatnonzero(is_run_start(postings[0]))
        splits = bounds[
            is_run_start(lengths_to_offsets(postings[2])[bounds] // _HITS_AT_ONCE)
        ]
        for item_idx, starts, lengths in np.split(postings, splits[1:], axis=1):
            posting_idx, offsets = element_indices(lengths)
            hits = np.array(
                [item_idx[posting_idx], positions[starts[posting_idx] + offsets]]
            )
            yield tuple(hits[:, np.lexsort(hits[::-1])])

    def _surroundings(self, words: HashedWords) -> Iterator[tuple[int, int, int, int]]:
        """Yield the document index, item index and word range of each merged candidate region."""
        for items, positions in self._hits(words):
            docs = np.searchsorted(words.offsets, positions, "right") - 1
            starts = np.maximum(positions - self._reaches[items], words.offsets[docs])
            stops = np.minimum(
                positions + self._reaches[items], words.offsets[docs + 1]
            )
            is_new = is_run_start(docs, items) | (starts >= np.roll(stops, 1))
            yield from zip(
                docs[is_new], items[is_new], starts[is_new], stops[np.roll(is_new, -1)]
            )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the frequency of each element within ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _find_equal_pairs(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join ``keys`` with ascending ``sorted_keys`` and return the matching indices of each."""
    lo = sorted_keys.searchsorted(keys)
    key_idx, offsets = element_indices(sorted_keys.searchsorted(keys, "right") - lo)
    return key_idx, lo[key_idx] + offsets


def _words(texts: TextBatch) -> tuple[HashedWords, np.ndarray]:
    codes = texts.coded(make_char_normalizer(str.isalnum))
    return texts.words(codes), codes


def _slice_word_span(
    words: HashedWords, codes: np.ndarray, first: int, stop: int
) -> np.ndarray:
    """Convert the word range ``[first, stop)`` to start and stop offsets in code points."""
    next_start = words.starts[stop] if stop < len(words.starts) else len(codes)
    last_start = words.starts[stop - 1]
    return np.array(
        [
            words.starts[first],
            last_start + np.count_nonzero(codes[last_start:next_start]),
        ]
    )
