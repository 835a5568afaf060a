"""Tests for substring deduplication against a reference that indexes every byte window."""

import re
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardwarden.llm import queries, repeats
from cardwarden.llm.repeats import remove_duplicate_substrings
from cardwarden.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal, diff_rows
from tests.support.plans import get_physical_plan

SHORT_BYTE_STRINGS = st.lists(
    st.sampled_from(b"\0ab\xff"), min_size=1, max_size=12
).map(bytes)


def reference_remove_repeats(texts, window):
    """Yield each document's ID, byte length, removed spans and remaining bytes."""
    ranked = [
        (2**63 if i is None else i, i, (text or "").encode()) for i, text in texts
    ]
    first_rank_by_window = {}
    for rank, doc_id, data in sorted(ranked, key=lambda row: row[0]):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                first_rank_by_window.setdefault(data[start : start + window], rank)
                < rank
            ):
                removed_mask[start : start + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", removed_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removed_mask) if not is_removed
        )


def assert_matches_reference(result_df, texts, window):
    rows = [
        (i, n, tuple(map(tuple, spans)), bytes(remaining))
        for i, n, spans, remaining in result_df.collect()
    ]
    assert not diff_rows(rows, reference_remove_repeats(texts, window))[:1000]


@given(st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=6), st.integers(1, 5))
def test_two_stage_suffix_sort_matches_naive_sort(strings, min_length):
    rows = np.array([list(string.ljust(12, b"\0")) for string in strings], np.uint8)
    suffix_array = SuffixArray(
        rows, np.array([len(string) for string in strings]), min_length
    )
    actual = [
        strings[row][start:]
        for row, start in zip(suffix_array.rows, suffix_array.starts)
    ]
    expected = [
        string[start:]
        for string in strings
        for start in range(len(string) - min_length + 1)
    ]
    assert actual == sorted(actual)
    assert [suffix for suffix in actual if len(suffix) >= min_length] == sorted(
        expected
    )
    lcp_lengths = [len(commonprefix(pair)) for pair in zip([b"", *actual], actual)]
    assert suffix_array.common_prefixes().tolist() == lcp_lengths


def test_matches_require_fifty_bytes_within_one_document(spark):
    text = generate_text(0, 100)
    texts = [
        (5, text[:200]),
        (6, text[200:400]),
        (7, text[10:59]),
        (8, f"<{text[10:60]}>"),
    ]
    texts += [(9, text[160:240]), (10, text[400:500] * 3)]
    removed_spans_df = remove_duplicate_substrings(documents(spark, texts)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows_equal(removed_spans_df, [(8, 1, 51)])


@pytest.mark.parametrize("window, crowd", [(50, 50_000), (50, 3), (16, 4), (200, 5)])
def test_block_splits_and_hot_anchors_do_not_affect_result(spark, window, crowd):
    rng = Random(window)
    passage = generate_text(0, 90, "zh")
    texts = [
        f"{generate_text(seed, seed % 9)}{apply_random_edits(passage, seed, seed % 5)}"
        for seed in range(40)
    ]
    texts += [
        "".join(rng.choices("ab", [12, 1], k=rng.randrange(400))) for _ in range(60)
    ]
    texts += ["a" * 300, "ab" * 200, "\0" * 250, "\0" * 249 + "a"]
    texts = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_duplicate_substrings(
        documents(spark, texts), window, block_bytes=4000, crowd=crowd
    )
    assert_matches_reference(result_df, texts, window)


def test_repeated_line_in_distinct_contexts_is_distributed_across_ranges():
    texts = [
        f"{generate_text(n, 4)}{generate_text(0, 5)}{generate_text(-n, 5, 'br')}".encode()
        for n in range(1, 3000)
    ]
    block = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "block": [0] * len(texts)}
    )

    def max_range_share(hot_anchor_threshold):
        states = repeats._classify_anchors(
            repeats._emit_anchor_requests(block, 50, 64), hot_anchor_threshold
        )
        item_counts = repeats._emit_fragment_requests(block, states, 50, 64)[
            "items"
        ].to_numpy()
        return item_counts.max() / item_counts.sum()

    assert max_range_share(10_000) > 0.2 and max_range_share(100) < 0.04


def test_heavily_duplicated_rows_are_distributed_across_blocks(spark, monkeypatch):
    original_cut = repeats._cut

    def cut_with_row_limit(docs, responses, window):
        if len(docs) > 1500:
            raise MemoryError(f"one block got {len(docs)} rows")
        return original_cut(docs, responses, window)

    monkeypatch.setattr(repeats, "_cut", cut_with_row_limit)
    texts = [
        (1, generate_text(0, 10)),
        (2, generate_text(1, 12)),
        (3, generate_text(0, 20)),
    ]
    texts += [(2, generate_text(0, 15))] * 5000 + [(None, generate_text(1, 15))] * 2000
    assert_matches_reference(
        remove_duplicate_substrings(documents(spark, texts), block_bytes=100_000),
        texts,
        50,
    )


def test_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_texts()), "range", "spans", "kept"
    )
    assert_matches_reference(
        remove_duplicate_substrings(docs_df), edge_case_texts(), 50
    )
    short_texts = [(1, "same"), (2, "same")]
    assert_matches_reference(
        remove_duplicate_substrings(documents(spark, short_texts)), short_texts, 50
    )
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_with_single_scan(spark, data_dir):
    texts = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(data_dir / "sf0.01", "documents")
    ]
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in reference_remove_repeats(texts, 50)
    ]
    result_df = queries.repeated_passages(spark, str(data_dir / "sf0.01"))
    assert not diff_rows(result_df.collect(), expected)
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1
    )
