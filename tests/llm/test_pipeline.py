"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from cardwarden.operators.frames import create_literal_df
from cardwarden.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    apply_random_edits,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(999, 25)


def write_inputs(spark, sf_dir, rows):
    docs = create_literal_df(
        spark, [(*row, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    )
    docs.write.parquet(str(sf_dir / "documents.parquet"))
    benchmark = create_literal_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(str(sf_dir / "benchmark.parquet"))
    return docs


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    languages = enumerate(list(SYLLABLES) * 30, start=100)
    clean_rows = [
        (n, generate_text(n, 120, lang), lang, f"s{n % 4}") for n, lang in languages
    ]
    dirty_rows = [
        (200, apply_random_edits(clean_rows[0][1], 0, 1), clean_rows[0][2], "s1"),
        (
            201,
            f"{generate_text(201, 80)} {apply_random_edits(BENCHMARK_ITEM, 0, 2)}",
            "ka",
            "s1",
        ),
    ]
    edge_case_rows = [
        (*row, None, None) for row in edge_case_texts() if row[0] not in (7, 2**63 - 2)
    ]
    docs = with_conflicting_columns(
        write_inputs(spark, tmp_path, clean_rows + dirty_rows + edge_case_rows),
        "score",
        "leaks",
    )
    columns = docs.columns
    id_counts = [Counter(row[0] for row in clean_rows + dirty_rows + edge_case_rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    raw, identified, deduplicated, uncontaminated, mixed, sharded = id_counts
    assert set(raw - identified) == {1, 2, 3, 6}
    assert set(identified - deduplicated) == {4, 5, 200} and deduplicated[4] == 1
    assert set(deduplicated - uncontaminated) == {201}
    assert set(mixed) <= set(uncontaminated) and max(mixed.values()) == 2
    assert sharded == mixed and docs.columns == [*columns, "shard", "slot"]


def test_sample_corpus_produces_sixteen_shards_with_contiguous_slots(spark, data_dir):
    shards = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    assignments = sorted(map(tuple, shards.select("shard", "slot").collect()))
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert len(assignments) > 200
    assert assignments == [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard] or 1)
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
