"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardwarden.llm import queries
from cardwarden.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cardwarden.llm.shingles import Bags, SimilarityUpperBounds
from cardwarden.llm.texts import TextBatch
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal

SHORT_TEXTS = st.lists(st.sampled_from("abcdefgh"), max_size=40).map(" ".join)


def weighted_shingles(text, width=5):
    words = (text or "").lower().split()
    shingle_counts = Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )
    return Counter(
        {shingle: 1 + log(count) for shingle, count in shingle_counts.items()}
    )


def probability_jaccard(x, y):
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            n * max(a / weight_x, b / weight_y)
            for (a, b), n in weight_pair_counts.items()
        )
        for (weight_x, weight_y), count in weight_pair_counts.items()
        if weight_x and weight_y
    )


def brute_force_clusters(texts):
    bags = {doc_id: weighted_shingles(text) for doc_id, text in texts}
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left_id, right_id in combinations(bags, 2):
        if bags[left_id].keys().isdisjoint(bags[right_id]):
            continue
        if probability_jaccard(bags[left_id], bags[right_id]) > 0.8 - 1e-9:
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), doc_id != min(members))
        for doc_id, members in clusters.items()
    ]


@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(1, 3))
def test_similarity_matches_reference_and_respects_upper_bound(left, right, width):
    bags = Bags.of(TextBatch([left, right]), width)
    expected = probability_jaccard(
        weighted_shingles(left, width), weighted_shingles(right, width)
    )
    assert bags.similarity(0, 1) == pytest.approx(expected)
    assert SimilarityUpperBounds(bags).between(0, np.array([1])) >= expected - 1e-9


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a b c", "a b b c d"),
        (
            generate_text(0, 900),
            apply_random_edits(generate_text(0, 900), 0, 200) + " x" * 300,
        ),
    ],
    ids=["short", "long"],
)
def test_signature_collision_rate_approximates_weighted_similarity(texts):
    bags = Bags.of(TextBatch(texts), 1)
    left, right = bags.signatures(8192)
    assert np.mean(left == right) == pytest.approx(bags.similarity(0, 1), abs=0.02)
    assert np.array_equal(Bags.of(TextBatch(texts[1:]), 1).signatures(8192)[0], right)


@pytest.mark.parametrize("block_shingles", [1_000_000, 2500])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_shingles):
    variants = [
        apply_random_edits(generate_text(0, 150), seed, seed % 7) for seed in range(70)
    ]
    chain = [generate_text(1, 200)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 3))
    # These texts all share a long prefix, but are near duplicates only within each pair.
    paired = [
        apply_random_edits(
            f"{generate_text(2, 140)} {generate_text(10 + n // 2, 40)}", n, 1
        )
        for n in range(30)
    ]
    singletons = [
        f"{generate_text(2, 140)} {generate_text(50 + n, 50)}" for n in range(15)
    ]
    repetitive = [
        f"{generate_text(3, 20)} " * 60 + generate_text(70 + n, 8) for n in range(2)
    ]
    texts = list(
        enumerate([*variants, *chain, *paired, *singletons, *repetitive][::-1])
    )
    expected = brute_force_clusters(texts)
    assert 30 < len({cluster_id for _, cluster_id, _ in expected}) < 80
    clusters = cluster_near_duplicates(
        documents(spark, texts), block_shingles=block_shingles
    )
    assert_rows_equal(clusters, expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        (1, generate_text(0, 104)),
        (2, generate_text(0, 84).upper()),
        (3, generate_text(1, 104)),
        (4, generate_text(1, 83)),
    ]
    clusters = cluster_near_duplicates(documents(spark, texts))
    assert_rows_equal(clusters.drop("is_duplicate"), [(1, 1), (2, 1), (3, 3), (4, 4)])


def test_shared_repeated_phrase_does_not_dominate_similarity():
    spam_texts = [generate_text(seed, 60) + " buy now" * 1000 for seed in range(2)]
    assert Bags.of(TextBatch(spam_texts), 5).similarity(0, 1) < 0.2


def test_heavily_duplicated_row_is_verified_once(spark):
    class SizeLimitedSimilarity(Similarity):
        def verify(self, members):
            if len(members) > 10:
                raise MemoryError(f"one task got {len(members)} rows")
            return super().verify(members)

    texts = [
        (1, apply_random_edits(generate_text(0, 150), 0, 1)),
        (3, generate_text(1, 150)),
        *[(2, generate_text(0, 150))] * 3000,
    ]
    clusters = cluster_near_duplicates(documents(spark, texts), SizeLimitedSimilarity())
    assert_rows_equal(clusters, [(1, 1, False), (2, 1, True), (3, 3, False)])


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_texts()), "class_id", "leader", "bucket"
    )
    expected = brute_force_clusters(
        row for row in edge_case_texts() if row[0] is not None
    )
    assert_rows_equal(cluster_near_duplicates(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    canonical_ids = [
        (doc_id,) for doc_id, _, is_duplicate in expected if not is_duplicate
    ]
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [*canonical_ids, (None,)])
    assert_rows_equal(cluster_near_duplicates(documents(spark, [])), [])


def test_sample_clusters_match_brute_force(spark_at_scale, data_dir):
    texts = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(data_dir / "sf0.001", "documents")
    ]
    clusters = queries.near_duplicates(spark_at_scale, str(data_dir / "sf0.001"))
    assert_rows_equal(clusters, brute_force_clusters(texts))
