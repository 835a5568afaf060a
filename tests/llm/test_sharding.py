"""Tests for shard assignment against a reference based on a single cumulative sum."""

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from cardwarden.llm import queries
from cardwarden.llm.sharding import assign_shards, text_size_bytes, write_shards
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    edge_case_texts,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.plans import get_physical_plan


def reference_assign_shards(sizes, num_shards):
    """Yield the (shard, slot) assignment for each size, in input order."""
    total = sum(sizes)
    offset = 0
    row_counts = Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total)
        yield shard, row_counts[shard]
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1


def test_sample_manifest_matches_reference(spark, data_dir):
    docs = read_sample_rows(data_dir / "sf0.01", "documents")
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    rows = sorted(
        (crc32(text), doc_id, len(text) + 1) for doc_id, text in texts.items()
    )
    sizes = [size for _, _, size in rows]
    expected = [
        (doc_id, size, checksum, "bytes", *assignment, None)
        for (checksum, doc_id, size), assignment in zip(
            rows, reference_assign_shards(sizes, 16)
        )
    ]
    manifest_df = queries.document_shards(spark, str(data_dir / "sf0.01"))
    assert_rows_equal(manifest_df, expected)
    assert_no_python_udfs(manifest_df)
    assert "SinglePartition" not in get_physical_plan(manifest_df)
    for shard in range(16):
        shard_size = sum(row[1] for row in expected if row[4] == shard)
        assert abs(shard_size - sum(sizes) / 16) <= max(sizes)


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_skewed_leading_sort_key(spark, shards):
    input_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 5, id) AS key", "id % 17 + 1 AS size"
    )
    sorted_rows = sorted(collect_rows(input_df), key=lambda row: (row[1], row[0]))
    assignments = reference_assign_shards([size for _, _, size in sorted_rows], shards)
    sharded_df = assign_shards(
        input_df, shards, F.col("size"), [F.col("key"), F.col("id")]
    )
    assert_rows_equal(
        sharded_df,
        [(*row, *assignment) for row, assignment in zip(sorted_rows, assignments)],
    )


def test_plan_scales_to_thousands_of_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    sharded_df = assign_shards(session.range(160_000), 16, F.lit(3), [F.col("id")])
    assert sharded_df.filter("id != shard * 10000 + slot").isEmpty()


def test_edge_case_rows(spark):
    input_df = with_conflicting_columns(
        documents(spark, edge_case_texts()), "shard", "whole", "place"
    )
    sharded_df = assign_shards(input_df, 4, text_size_bytes(), [F.col("doc_id")])
    assignments = reference_assign_shards(
        [len((text or "").encode()) + 1 for _, text in edge_case_texts()], 4
    )
    expected = [
        (doc_id, "given", *assignment)
        for (doc_id, _), assignment in zip(edge_case_texts(), assignments)
    ]
    assert sharded_df.columns == [*input_df.columns, "slot"]
    assert_rows_equal(sharded_df.select("doc_id", "size", "shard", "slot"), expected)
    assert_rows_equal(
        assign_shards(documents(spark, []), 4, text_size_bytes(), [F.col("doc_id")]), []
    )


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, "same size") for doc_id in range(6)])
    write_shards(
        assign_shards(docs_df, 3, text_size_bytes(), [F.col("doc_id")]),
        str(tmp_path / "out"),
    )
    second_shard_df = spark.read.parquet(str(tmp_path / "out/shard=1"))
    assert_rows_equal(second_shard_df, [(2, "same size", 0), (3, "same size", 1)])
