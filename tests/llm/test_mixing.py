"""Tests for source mixing: water-filling allocation and document resampling."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardwarden.llm import queries
from cardwarden.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    named_weights,
    plan_mix,
    repeating_weights,
    word_count,
)
from cardwarden.operators.frames import create_literal_df
from cardwarden.statements import statement
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    edge_case_texts,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal, diff_against_sql, collect_rows
from tests.support.plans import get_physical_plan


def assert_near_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source, row.target].append(row)
    for (_, target), source_rows in rows_by_source.items():
        copies = {row.copies for row in source_rows}
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        assert max(copies) <= min(min(copies) + 1, 2)


@pytest.mark.parametrize(
    "share, targets",
    [
        (0.05, [12, 6, 2, 0, 0]),
        # Capping the first source pushes the second over its cap too.
        (0.75, [20, 180, 100, 0, 0]),
        (9, [20, 180, 400, 0, 0]),
        (0, [0, 0, 0, 0, 0]),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, share, targets):
    sources = [(10, 6.0), (90, 3.0), (200, 1.0), (0, 5.0), (100, 0.0)]
    allocations = allocate_capped_targets(
        create_literal_df(spark, sources, "source_size long, weight double"), share, 2
    )
    assert_rows_equal(
        allocations,
        [(*source, float(target)) for source, target in zip(sources, targets)],
    )


def test_sample_mix_matches_reference_sql(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    mix = queries.source_mix(spark, sf_dir)
    actual = mix.select("doc_id", "size", "source_size", "target").toArrow()
    assert not diff_against_sql(actual, statement("source_targets"), sf_dir)
    assert_near_targets(mix.collect())
    assert_no_python_udfs(mix)


def test_skewed_mix_is_deterministic_and_varies_by_seed(spark_at_scale):
    docs = spark_at_scale.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.expr(
            "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 7) END AS source"
        ),
        (F.col("id") % 13).alias("size"),
    )

    def collect_mix_plan(df, seed):
        weights = named_weights({"hot": 8}, others=1)
        return sorted(plan_mix(df, F.col("size"), weights, 1.2, 2, seed).collect())

    baseline = collect_mix_plan(docs, 1)
    assert_near_targets(baseline)
    assert (
        baseline
        == collect_mix_plan(docs.repartition(3), 1)
        != collect_mix_plan(docs, 2)
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "é", "\uffff", "😀", None]
    docs = create_literal_df(spark, enumerate(names), "doc_id long, source string")
    mix_plan = plan_mix(docs, F.lit(8), repeating_weights((5, 2, 1)), 1, 9)
    assert_rows_equal(
        mix_plan.select("source", "target"), zip(names, [15.0, 6.0, 3.0] * 2)
    )


def test_weighting_many_sources_avoids_single_partition(spark_at_scale):
    name = F.when(F.col("id") < 19_999, F.format_string("site %05d", "id")).alias(
        "name"
    )
    weighted_df = repeating_weights((5, 2, 1))(
        spark_at_scale.range(20_000).select("id", name)
    )
    assert "SinglePartition" not in get_physical_plan(weighted_df)
    assert_rows_equal(
        weighted_df.drop("name"), [(n, (5.0, 2.0, 1.0)[n % 3]) for n in range(20_000)]
    )


def test_word_count_splits_only_on_ascii_whitespace(spark):
    expected_counts = {
        None: 0,
        "": 0,
        " \t\n\v\f\r": 0,
        "a\u00a0b\u2003c": 1,
        " a\vb  \0\r\nc": 4,
    }
    counts = documents(spark, enumerate(expected_counts)).select("text", word_count())
    assert_rows_equal(counts, expected_counts.items())


def test_handles_edge_case_rows(spark):
    source = F.when(F.col("doc_id").isin(1, 2, 3), "wordless")
    docs = documents(spark, edge_case_texts()).withColumn("source", source)
    docs = with_conflicting_columns(docs, "copies", "target")
    mixed_df = mix_sources(docs, word_count(), repeating_weights([1]), 2, 2)
    assert mixed_df.columns == docs.columns
    assert_rows_equal(mixed_df, collect_rows(docs.filter(source.isNull())) * 2)
    assert plan_mix(docs, word_count(), **queries.MIX_CONFIG).count() == len(
        edge_case_texts()
    )
    assert_rows_equal(
        mix_sources(docs.limit(0), word_count(), **queries.MIX_CONFIG), []
    )
