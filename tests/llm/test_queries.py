"""Tests for the built-in corpus queries on empty tables and rows that are null except for the ID."""

from hashlib import sha256

import pytest

from cardwarden.llm import queries
from cardwarden.operators.frames import create_literal_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Each query's expected values, excluding the ID, for the second of two otherwise all-null rows.
EXPECTED_SECOND_ROWS = {
    queries.document_languages: (False, "und", 0.0, True),
    queries.document_quality: (False, 0.5, 0),
    queries.document_shards: (1, 0, "bytes", 12, 0, None),
    queries.benchmark_leaks: (False, 0, None, None),
    queries.near_duplicates: (0, True),
    queries.repeated_passages: (0, 0, 0, sha256().hexdigest()),
    queries.page_verdicts: ("", "", None, "allow"),
    queries.source_mix: (0, 0, 0.0, 0, None, 0),
    queries.top_inner_products: None,
}


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "nulls"])
def tables(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        rows = [(key, *[None] * schema.count(",")) for key in range(request.param)]
        df = with_conflicting_columns(
            create_literal_df(spark, rows, schema), "held_out", "score", "id", "host"
        )
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), request.param


@pytest.mark.parametrize("query", EXPECTED_SECOND_ROWS)
def test_query_handles_empty_and_null_input(spark, tables, query):
    folder, row_count = tables
    rows = sorted(map(tuple, query(spark, folder).collect()))
    if row_count and EXPECTED_SECOND_ROWS[query]:
        assert rows[1:] == [(1, *EXPECTED_SECOND_ROWS[query])]
    else:
        assert rows == []
