"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are sparse rows: an ``id``, and arrays of integer ``terms`` and their integer ``weights``.
Queries and corpus are both partitioned into blocks of bounded size, and a task handles one pair of
blocks. It builds an inverted index of its corpus block, accumulates the postings into a dense score
array, and selects each query's top k. Only those are merged; no vectors are collected or broadcast.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cardwarden.llm.arrays import is_run_start
from cardwarden.sources.scratch import materialize

# Query and corpus batch sizes, chosen so that a batch's score matrix fits in the CPU cache.
_QUERIES_AT_ONCE, _ROWS_AT_ONCE = 64, 2048
_ROW_OVERHEAD = 16


def quantise(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Convert dense vectors to sparse rows, with weight ``floor(scale * x)`` for each component.

    Vectors that are null, or contain a null or non-finite component, are dropped.
    """
    components = F.col(vector_col).cast("array<double>")
    valid_df = vectors.filter(F.forall(components, lambda x: F.abs(x) < float("inf")))
    return valid_df.select(
        F.col(id_col).alias("id"),
        F.transform(components, lambda _, i: i).alias("terms"),
        F.transform(components, lambda x: F.floor(scale * x)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_terms: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top matches per query: ``query_id``, ``rank``, ``id`` and ``score``.

    Ranks start at 1, and ties go to the smaller id. A term missing from either side adds nothing,
    so an empty vector always scores 0. Scores are clamped to the int64 range. Rows with a null in
    any of the three input columns are dropped, and duplicate ids keep only the greatest vector.
    Other columns are ignored; the result is empty if either input is.

    ``block_terms`` is the approximate number of terms per block and doesn't affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, num_query_blocks), (corpus, num_corpus_blocks) = (
        _stored(df, block_terms) for df in (queries, corpus)
    )
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    block_counts = {
        "queries": num_query_blocks,
        "corpus": max(num_corpus_blocks, ceil(parallelism / num_query_blocks)),
    }
    block_pairs = _replicate_across_blocks(queries, "queries", block_counts).cogroup(
        _replicate_across_blocks(corpus, "corpus", block_counts)
    )

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_block(query_block, corpus_block, k, skip_own_id)

    candidates = block_pairs.applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _stored(vectors: DataFrame, block_terms: int) -> tuple[DataFrame, int]:
    """Materialize the valid vectors, deduplicated by id, and return them with their block count."""
    has_no_nulls = F.forall(F.concat("terms", "weights"), F.isnotnull) & F.isnotnull(
        "id"
    )
    valid_df = vectors.filter(has_no_nulls & (F.size("terms") == F.size("weights")))
    by_id = valid_df.groupBy(F.col("id").cast("long").alias("id"))
    deduped_df = by_id.agg(F.max(F.struct("terms", "weights")).alias("vector")).select(
        "id", "vector.*"
    )
    materialized_df = materialize(deduped_df)
    total_size = (
        materialized_df.agg(F.sum(F.size("terms") + _ROW_OVERHEAD)).first()[0] or 1
    )
    return materialized_df, ceil(total_size / block_terms)


def _replicate_across_blocks(
    vectors: DataFrame, side: str, block_counts: dict[str, int]
) -> GroupedData:
    """Hash each row to a block on its own side and replicate it for every block on the other."""
    for name, count in block_counts.items():
        block_id = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        vectors = vectors.withColumn(name, block_id if name == side else all_block_ids)
    return vectors.groupBy(*block_counts)


class _InvertedIndex:
    """Posting lists for a batch of vectors, mapping each term to row indices and weights."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["id"].to_numpy()
        sizes = pc.list_value_length(vectors["terms"]).to_numpy()
        terms = pc.list_flatten(vectors["terms"]).to_numpy()
        weights = pc.list_flatten(vectors["weights"]).to_numpy()
        order = np.flatnonzero(weights)
        order = order[np.argsort(terms[order], kind="stable")]
        terms = terms[order]
        rows = np.repeat(np.arange(len(sizes)), sizes)[order]
        # Sum the weights of duplicate terms within a vector.
        posting_starts = np.flatnonzero(is_run_start(terms, rows))
        weights = np.add.reduceat(weights[order].astype(np.int64), posting_starts)
        terms = terms[posting_starts]
        rows = rows[posting_starts]
        self.longest = np.sqrt(
            np.bincount(rows, weights.astype(float) ** 2).max(initial=1)
        )
        term_starts = np.flatnonzero(is_run_start(terms))
        postings = zip(
            np.split(rows, term_starts[1:]), np.split(weights, term_starts[1:])
        )
        self.lists = dict(zip(terms[term_starts].tolist(), postings))


def _search_block(
    queries: pa.Table, corpus: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    def build_indexes(vectors: pa.Table, batch_size: int) -> list[_InvertedIndex]:
        return [
            _InvertedIndex(vectors.slice(start, batch_size))
            for start in range(0, len(vectors), batch_size)
        ]

    corpus = corpus.sort_by("id")
    ids = corpus["id"].to_numpy()
    corpus_indexes = build_indexes(corpus, _ROWS_AT_ONCE)
    results = [np.empty((3, 0), np.int64)]
    for query_index in (
        build_indexes(queries, _QUERIES_AT_ONCE) if corpus_indexes else ()
    ):
        scores = np.hstack(
            list(map(partial(_compute_scores, query_index), corpus_indexes))
        )
        query_rows, corpus_rows = _top_k_indices(scores, min(k + skip_own_id, len(ids)))
        results.append(
            [
                query_index.ids[query_rows],
                ids[corpus_rows],
                scores[query_rows, corpus_rows],
            ]
        )
    candidates = pa.table(dict(zip(("query_id", "id", "score"), np.hstack(results))))
    return (
        candidates.filter(pc.field("query_id") != pc.field("id"))
        if skip_own_id
        else candidates
    )


def _compute_scores(queries: _InvertedIndex, corpus: _InvertedIndex) -> np.ndarray:
    """Compute all query-corpus inner products, using the narrowest dtype that cannot overflow."""
    bound = queries.longest * corpus.longest
    dtype = np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object
    scores = np.zeros((len(corpus.ids), len(queries.ids)), dtype)
    for term in queries.lists.keys() & corpus.lists.keys():
        (query_rows, query_weights), (corpus_rows, corpus_weights) = (
            queries.lists[term],
            corpus.lists[term],
        )
        factors = np.zeros(len(queries.ids), dtype)
        factors[query_rows] = query_weights
        scores[corpus_rows] += corpus_weights.astype(dtype)[:, None] * factors
    return (
        scores.T.clip(-(2**63), 2**63 - 1).astype(np.int64)
        if dtype is object
        else scores.T
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the indices of each row's top ``k`` scores without sorting; lower indices win ties."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - np.count_nonzero(is_above, axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
