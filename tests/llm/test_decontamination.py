"""Test benchmark leak detection against a full edit-distance matrix."""

import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardwarden.llm import decontamination, queries
from cardwarden.llm.decontamination import (
    find_closest_match,
    drop_contaminated,
    find_leaks,
)
from cardwarden.llm.texts import TextBatch
from cardwarden.operators.frames import create_literal_df
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal
from tests.support.plans import get_physical_plan


def items(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def build_index(item_texts):
    table = pa.table({"item_id": range(len(item_texts)), "text": item_texts})
    return decontamination._PieceIndex(table, error_rate=0.2, min_words=5)


def reference_best_match(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_vector_search_matches_edit_distance_matrix(pattern, text):
    assert find_closest_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = Random(0)

    # A tiny vocabulary produces many false-positive hits in the piece index.
    def generate_words(count):
        return " ".join(rng.choices("abcdef", k=count))

    item_texts = [
        generate_words(count) for count in (5, 9, 10, 14, 15, 24, 40, 70, 130)
    ]
    texts = [
        f"{generate_words(seed % 3 * 9)} {apply_random_edits(item, seed, item.count(' ') * seed // 30)} {generate_words(seed)}"
        for item in item_texts
        for seed in range(12)
    ]
    distances = {
        (doc_id, item_id): reference_best_match(item.split(), text.split())[0]
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(item_texts)
    }
    max_edits = [len(item.split()) // 5 for item in item_texts]
    expected = [
        (*pair, edits)
        for pair, edits in distances.items()
        if edits <= max_edits[pair[1]]
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = items(spark, enumerate(item_texts))
    result = find_leaks(docs, benchmark, block_bytes=block_bytes)
    leaks = result.selectExpr("doc_id", "inline(leaks)")
    assert 50 < len(expected) < len(distances) / 4
    assert_rows_equal(leaks.groupBy("doc_id", "item_id").min("edits"), expected)


@pytest.mark.parametrize("shared_words", [5, 10, 15, 20])
def test_finds_items_when_only_shared_prefix_is_intact(monkeypatch, shared_words):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 7)
    item_texts = [
        f"{generate_text(0, shared_words)} {generate_text(n + 1, 24 - shared_words)}"
        for n in range(20)
    ]
    texts = [
        apply_random_edits(item, seed, seed % 7)
        for seed, item in enumerate(item_texts * 2)
    ]
    for item in item_texts:
        edit_positions = range(shared_words + 2, 24, 5)
        texts.append(
            " ".join(
                "x" if pos in edit_positions else w
                for pos, w in enumerate(item.split())
            )
        )
    texts = [
        f"{generate_text(99, n % 3 * 30)} {text} {generate_text(98, n % 2)}"
        for n, text in enumerate(texts)
    ]
    for text, leaks in zip(
        texts, build_index(item_texts).search(TextBatch(texts)).to_pylist()
    ):
        distances = enumerate(
            reference_best_match(item.split(), text.split())[0] for item in item_texts
        )
        expected = [(item_id, edits) for item_id, edits in distances if edits <= 4]
        assert sorted((leak["item_id"], leak["edits"]) for leak in leaks) == expected


def test_shared_prefix_does_not_make_every_item_a_candidate():
    prefix = generate_text(0, 10)
    index = build_index(
        [f"{prefix} {generate_text(seed + 1, 30)}" for seed in range(2000)]
    )
    texts = TextBatch(
        [
            f"{prefix} " * 200,
            f"{generate_text(9000, 80)} {prefix} {generate_text(9001, 80)}",
        ]
    )
    assert len(list(index._surroundings(decontamination._words(texts)[0]))) < 100


def test_spans_ignore_case_and_punctuation_and_never_cross_documents(spark):
    # These benchmark questions are synthetic.
    item_rows = [(7, "What is the capital of Zembla?"), (8, "这是一个编造的问题")]
    texts = [
        "😀 Q: WHAT is the\ncapital, of zembla! So what is a capital of Zembla",
        "他说这是一个编造的问题吧",
    ]
    texts += ["see what is the", "capital of Zembla today"]
    docs = create_literal_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(1)
    leaks = find_leaks(docs, items(spark, item_rows)).selectExpr(
        "text", "inline(leaks)"
    )
    assert_rows_equal(
        leaks.selectExpr(
            "item_id", "edits", "substring(text, start + 1, stop - start)"
        ),
        [
            (7, 0, "WHAT is the\ncapital, of zembla"),
            (7, 1, "what is a capital of Zembla"),
            (8, 0, "这是一个编造的问题"),
        ],
    )


def test_handles_edge_case_documents_and_items(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_texts()), "leaks")
    item_rows = [
        (None, generate_text(2, 30)),
        (None, generate_text(2, 30)),
        (1, None),
        (2, ""),
        (3, "x"),
    ]
    benchmark = with_conflicting_columns(items(spark, item_rows), "doc_id")
    counts = find_leaks(docs, benchmark).selectExpr("doc_id", "size(leaks)")
    assert_rows_equal(
        counts,
        [(doc_id, int(doc_id in (4, 8, None))) for doc_id, _ in edge_case_texts()],
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert (
        clean_df.columns == docs.columns
        and clean_df.count() == len(edge_case_texts()) - 4
    )
    assert drop_contaminated(docs, items(spark, [])).count() == len(edge_case_texts())
    assert find_leaks(documents(spark, []), benchmark).collect() == []


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", (row["text"] or "").lower()), ""])

    sf_dir = data_dir / "sf0.01"
    item_texts = [
        normalize_text(item) for item in read_sample_rows(sf_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalize_text(doc)
        for doc in read_sample_rows(sf_dir, "documents")
    }
    expected_ids = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in item_texts)
    ]
    result = queries.benchmark_leaks(spark, str(sf_dir))
    assert (
        expected_ids
        and result.count() == len(texts)
        and "Exchange" not in get_physical_plan(result)
    )
    assert_rows_equal(
        result.filter("contaminated AND edits = 0").select("doc_id"), expected_ids
    )
