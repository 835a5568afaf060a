"""Tests for top-k search against brute-force scoring of every pair."""

from math import inf, nan
from random import Random

import pytest

from cardwarden.llm import queries
from cardwarden.llm.search import quantise, top_k
from cardwarden.operators.frames import create_literal_df
from cardwarden.statements import statement
from tests.llm.corpus import with_conflicting_columns
from tests.support.comparison import assert_rows_equal, diff_against_sql

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"


def make_sparse_df(spark, vectors):
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]
    return create_literal_df(spark, rows, SPARSE_VECTOR_SCHEMA)


def brute_force_top_k(query_vectors, corpus, k, skip_own_id):
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vec_id, vector in corpus.items()
            if not (skip_own_id and vec_id == query_id)
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@pytest.mark.parametrize(
    "block_terms, skip_own_id, scale", [(1 << 20, True, 1), (900, False, 10**8)]
)
def test_sparse_vectors_with_many_ties(spark, block_terms, skip_own_id, scale):
    rng = Random(0)
    terms = range(0, 40 * 10**12, 10**12)
    corpus = {
        vec_id: {
            term: scale * rng.randint(-2, 2) for term in rng.sample(terms, vec_id % 6)
        }
        for vec_id in range(-300, 300)
    }
    corpus |= dict.fromkeys(range(300, 600), corpus[5])
    query_vectors = {vec_id: corpus[vec_id] for vec_id in range(-300, 600, 7)}
    result_df = top_k(
        make_sparse_df(spark, query_vectors),
        make_sparse_df(spark, corpus),
        4,
        skip_own_id,
        block_terms,
    )
    assert_rows_equal(
        result_df, brute_force_top_k(query_vectors, corpus, 4, skip_own_id)
    )


def test_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, []),
        (2, [-0.5]),
        (3, [0.5] * 50_000),
    ]
    rows += [
        (4, None),
        (5, [nan, 1.0]),
        (6, [-inf]),
        (7, [1.0, None]),
        (None, [9.0, 9.0]),
    ]
    input_df = with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, x array<float>"), "id", "terms"
    )
    vectors_df = with_conflicting_columns(
        quantise(input_df, "vec_id", "x", 256), "corpus", "score"
    )
    result_df = top_k(vectors_df.filter("id = 0"), vectors_df, 5, skip_own_id=True)
    assert_rows_equal(
        result_df, [(0, 1, 3, 256 * 128 - 128), (0, 2, 1, 0), (0, 3, 2, -256 * 128)]
    )
    assert_rows_equal(top_k(vectors_df.limit(0), vectors_df, 5), [])
    assert_rows_equal(top_k(vectors_df, vectors_df.limit(0), 5), [])


def test_sums_duplicate_terms_and_clamps_scores_to_long_range(spark):
    vectors_df = create_literal_df(
        spark,
        [(1, [7, 7], [1, 2]), (2, [7], [2**60]), (3, [7], None)],
        SPARSE_VECTOR_SCHEMA,
    )
    expected = [
        (1, 1, 2, 3 * 2**60),
        (1, 2, 1, 9),
        (2, 1, 2, 2**63 - 1),
        (2, 2, 1, 3 * 2**60),
    ]
    assert_rows_equal(top_k(vectors_df, vectors_df, 2), expected)


def test_sample_embeddings_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    actual = queries.top_inner_products(spark, folder).toArrow()
    assert not diff_against_sql(actual, statement("top_inner_products"), folder)
