"""Exact substring deduplication across documents, using suffix arrays.

A single task cannot sort the whole corpus, so suffixes are partitioned by content. Documents are
grouped into *blocks*, which send two rounds of requests to the tasks that own hash *ranges*:

1. Find the anchors (see ``fragments``) that occur more than once. Only their text can be
   duplicated, so the rest never leaves its block.
2. Find the windows of those fragments that also occur in an earlier document. Each range builds a
   suffix array of the fragments it receives, in which equal windows are adjacent.

Each block deduplicates its requests, and responses are a few bits per item, in request order.
Hashes are only used for routing; matches are decided by comparing bytes, so the result is exact.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cardwarden.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    is_run_start,
)
from cardwarden.llm.copies import with_copy_index
from cardwarden.llm.fragments import (
    MASK_DTYPE,
    MIN_WINDOW,
    DocumentBlock,
    DistinctFragments,
    Fragments,
    fragment_dtype,
)
from cardwarden.llm.suffix_array import SuffixArray
from cardwarden.operators.sizing import shuffle_partitions

_MESSAGE_SCHEMA = "block int, range int, topic string, items long, payload binary"
_HEADER_COLUMNS = ["block", "range", "topic", "items"]
# Fragments are too short to compress well with Spark's fast shuffle codec.
_CODEC = "zstd"
# Smaller payloads are sent uncompressed. In a huge corpus nearly all are, at one or two items each.
_COMPRESSION_THRESHOLD_BYTES = 256
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
# An anchor and the number of distinct fragments it has in its block; 0 if it occurs only once.
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("variants", "<u2")])
_STATE_DTYPE = np.dtype(np.uint8)
_UNIQUE, _SHARED, _CROWDED = range(3)
_MAX_VARIANTS = 2**16 - 1
_ROW_BYTES = 32
_TASKS_PER_PARTITION = 4
_FRAGMENTS_PER_ARRAY = 4096


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 8 << 20,
    crowd: int = 50_000,
) -> DataFrame:
    """Remove every ``min_bytes``-byte window that also occurs under a smaller ``doc_id``.

    Text is treated as UTF-8. Matches never cross documents, may overlap, and are evaluated against
    the original input. Returns, per row, ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (byte offsets, ``stop`` exclusive) and the ``kept`` bytes, which may contain split characters.

    Null text is treated as empty. A document is never deduplicated against itself, so rows sharing
    a ``doc_id`` don't affect each other; null ids sort last. Other columns are ignored, and empty
    input gives empty output.

    ``block_bytes`` and ``crowd`` never affect the result. A task holds about ``block_bytes`` of
    text at a time, or a single longer text. ``crowd`` is the skew threshold: if an anchor would
    send a task that many fragments beyond one per block, its windows are routed individually.
    """
    if min_bytes < MIN_WINDOW:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW}")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
    num_blocks = max(
        ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_tasks = min(num_blocks, _TASKS_PER_PARTITION * shuffle_partitions(docs))

    def group_by_id(id_col: str, df: DataFrame) -> GroupedData:
        """Group by block or range id. Sizes are even, so partition round-robin, not by hash."""
        return df.repartitionById(num_tasks, id_col).groupBy(id_col)

    # All three passes reuse the same shuffle of the texts.
    block_id = F.pmod(F.xxhash64("doc_id", "text", "copy"), F.lit(num_blocks)).cast(
        "int"
    )
    blocks = group_by_id(
        "block",
        with_copy_index(texts).select("doc_id", "text", block_id.alias("block")),
    )
    anchors = blocks.applyInArrow(
        lambda table: _emit_anchor_requests(table, min_bytes, num_blocks),
        _MESSAGE_SCHEMA,
    )
    states = group_by_id("range", anchors).applyInArrow(
        lambda table: _classify_anchors(table, crowd), _MESSAGE_SCHEMA
    )
    fragments = blocks.cogroup(group_by_id("block", states)).applyInArrow(
        lambda table, answers: _emit_fragment_requests(
            table, answers, min_bytes, num_blocks
        ),
        _MESSAGE_SCHEMA,
    )
    masks = group_by_id("range", fragments).applyInArrow(
        lambda table: _match_fragments(table, min_bytes), _MESSAGE_SCHEMA
    )
    return blocks.cogroup(group_by_id("block", states.union(masks))).applyInArrow(
        lambda table, answers: _cut(table, answers, min_bytes), _RESULT_SCHEMA
    )


def _emit_anchor_requests(docs: pa.Table, window: int, num_ranges: int) -> pa.Table:
    block = DocumentBlock(docs, window)
    fragments = block.fragments()
    hashes, inverse, counts = np.unique(
        fragments.hashes, return_inverse=True, return_counts=True
    )
    is_repeated = counts[inverse] > 1
    _, first_indices = np.unique(
        block.fingerprints(fragments.take(is_repeated)), return_index=True
    )
    variants = np.bincount(inverse[is_repeated][first_indices], minlength=len(hashes))
    anchors = np.empty(len(hashes), _ANCHOR_DTYPE)
    anchors["hash"], anchors["variants"] = hashes, np.minimum(variants, _MAX_VARIANTS)
    return _build_requests(docs, "anchors", (hashes >> 32) * num_ranges >> 32, anchors)


def _classify_anchors(letters: pa.Table, crowd: int) -> pa.Table:
    anchors = _decode_payloads(letters, "anchors", _ANCHOR_DTYPE)
    _, inverse, block_counts = np.unique(
        anchors["hash"], return_inverse=True, return_counts=True
    )
    is_unique = (block_counts[inverse] == 1) & (anchors["variants"] == 0)
    extra_variants = np.bincount(inverse, anchors["variants"].clip(1) - 1)[inverse]
    states = np.select(
        [is_unique, extra_variants < crowd], [_UNIQUE, _SHARED], _CROWDED
    )
    return _encode_payloads(letters, states.astype(_STATE_DTYPE))


def _emit_fragment_requests(
    docs: pa.Table, answers: pa.Table, window: int, num_ranges: int
) -> pa.Table:
    records = _FragmentRequests(DocumentBlock(docs, window), answers).records()
    return _build_requests(
        docs,
        "fragments",
        records["route"].astype(np.uint64) * num_ranges >> 32,
        records,
    )


def _match_fragments(letters: pa.Table, window: int) -> pa.Table:
    """Find repeated windows, one suffix array per batch of routes (equal windows share a route)."""
    records = _decode_payloads(letters, "fragments", fragment_dtype(window))
    distinct = DistinctFragments(records)
    route_starts = np.flatnonzero(is_run_start(records["route"][distinct.firsts]))
    batches = np.split(
        distinct.firsts,
        route_starts[is_run_start(route_starts // _FRAGMENTS_PER_ARRAY)][1:],
    )
    masks = np.concatenate(
        [_find_repeated_windows(records[batch], window) for batch in batches]
    )
    return _encode_payloads(letters, distinct.masks(masks))


def _cut(docs: pa.Table, answers: pa.Table, window: int) -> pa.Table:
    block = DocumentBlock(docs, window)
    requests = _FragmentRequests(block, answers)
    masks = requests.masks(_decode_payloads(answers, "fragments", MASK_DTYPE))
    doc_indices, starts, stops = _merge_covered_spans(requests.shared, masks, window)
    lengths = np.diff(block.offsets)
    doc_offsets = block.offsets[doc_indices]
    spans = to_struct_array(start=starts - doc_offsets, stop=stops - doc_offsets)
    removed_bytes = np.bincount(doc_indices, stops - starts, len(lengths)).astype(
        np.int64
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": lengths,
            "spans": to_list_array(
                np.bincount(doc_indices, minlength=len(lengths)), spans
            ),
            "kept": _to_binary_array(
                lengths_to_offsets(lengths - removed_bytes), block.data[keep_mask]
            ),
        }
    )


class _FragmentRequests:
    """A block's deduplicated requests for the fragments whose anchors occur more than once."""

    def __init__(self, block: DocumentBlock, answers: pa.Table):
        fragments = block.fragments()
        _, anchor_indices = np.unique(fragments.hashes, return_inverse=True)
        states = _decode_payloads(answers, "anchors", _STATE_DTYPE)[anchor_indices]
        self.shared = fragments.take(states != _UNIQUE)
        states = states[states != _UNIQUE]
        self._fragments = DistinctFragments(block.records(self.shared))
        first_indices = self._fragments.firsts
        pieces, self._parents, self._places = block.split(
            self.shared.take(first_indices), states[first_indices] == _CROWDED
        )
        self._records = block.records(pieces)
        self._pieces = DistinctFragments(self._records)

    def records(self) -> np.ndarray:
        return self._records[self._pieces.firsts]

    def masks(self, answers: np.ndarray) -> np.ndarray:
        """Map the repeated-window masks of ``records`` back to all ``shared`` fragments."""
        masks = np.zeros(len(self._fragments.firsts), MASK_DTYPE)
        np.add.at(
            masks,
            self._parents,
            self._pieces.masks(answers) << self._places.astype(MASK_DTYPE),
        )
        return self._fragments.masks(masks)


def _find_repeated_windows(records: np.ndarray, window: int) -> np.ndarray:
    """Return a bitmask per fragment of the windows also found in an earlier document."""
    suffixes = SuffixArray(
        records["bytes"], records["windows"] + np.int64(window - 1), window
    )
    is_group_start = suffixes.common_prefixes() < window
    ranks = records["rank"].astype(np.uint64)[suffixes.rows]
    min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_group_start))
    is_repeat = ranks > min_ranks[is_group_start.cumsum() - 1]
    masks = np.zeros(len(records), MASK_DTYPE)
    np.add.at(
        masks,
        suffixes.rows[is_repeat],
        (1 << suffixes.starts[is_repeat]).astype(MASK_DTYPE),
    )
    return masks


def _merge_covered_spans(
    fragments: Fragments, masks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge repeated windows into maximal byte spans; return document indices, starts and stops.

    A fragment's windows all overlap, so only its first and last repeated windows matter.
    """
    fragments = fragments.take(masks != 0)
    masks = masks[masks != 0]
    starts = fragments.starts + np.bitwise_count(~masks & (masks - 1))
    stops = fragments.starts + np.frexp(masks)[1] - 1 + window
    is_span_start = is_run_start(fragments.owners) | (starts > np.roll(stops, 1))
    return (
        fragments.owners[is_span_start],
        starts[is_span_start],
        stops[np.roll(is_span_start, -1)],
    )


def _build_requests(
    docs: pa.Table, topic: str, range_ids: np.ndarray, items: np.ndarray
) -> pa.Table:
    """Batch a block's ``items`` into one message per range. ``range_ids`` must be ascending."""
    range_ids, counts = np.unique(range_ids.astype(np.int32), return_counts=True)
    block_ids, topics = (
        pa.repeat(value, len(range_ids)) for value in (docs["block"][0], topic)
    )
    headers = pa.table(
        {"block": block_ids, "range": range_ids, "topic": topics, "items": counts}
    )
    return _encode_payloads(headers, items)


def _encode_payloads(letters: pa.Table, items: np.ndarray) -> pa.Table:
    """Serialize request or response ``items`` into payloads, split by each message's item count."""
    sizes = letters["items"].to_numpy() * items.itemsize
    compress = pa.Codec(_CODEC).compress
    uncompressed = _to_binary_array(lengths_to_offsets(sizes), items.view(np.uint8))
    payloads = _apply_codec(
        uncompressed, sizes, lambda payload, _: compress(payload, asbytes=True)
    )
    return letters.select(_HEADER_COLUMNS).append_column("payload", payloads)


def _decode_payloads(letters: pa.Table, topic: str, dtype: np.dtype) -> np.ndarray:
    """Deserialize the items of all messages with the given topic, ordered by range."""
    messages = letters.sort_by("range").filter(pc.field("topic") == topic)
    payloads = messages["payload"].cast(pa.binary()).combine_chunks()
    decompress = partial(pa.Codec(_CODEC).decompress, asbytes=True)
    uncompressed = _apply_codec(
        payloads, messages["items"].to_numpy() * dtype.itemsize, decompress
    )
    return np.frombuffer(
        pc.binary_join(to_list_array([len(uncompressed)], uncompressed), b"")[
            0
        ].as_py(),
        dtype,
    )


def _apply_codec(
    payloads: pa.Array, sizes: np.ndarray, codec_fn: Callable[..., bytes]
) -> pa.Array:
    """Apply ``codec_fn(payload, size)`` where the uncompressed size reaches the threshold."""
    needs_codec = sizes >= _COMPRESSION_THRESHOLD_BYTES
    converted = map(
        codec_fn, payloads.filter(needs_codec).to_pylist(), sizes[needs_codec]
    )
    return pc.replace_with_mask(payloads, needs_codec, pa.array(converted, pa.binary()))


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
