"""Tests for the additive quality model and its text features."""

from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from cardwarden.llm import queries
from cardwarden.llm.additive_model import fit_additive_model
from cardwarden.llm.quality import (
    FEATURES,
    extract_text_features,
    score_quality,
    train_quality_model,
)
from cardwarden.operators.frames import create_literal_df
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_predicts_labels_of_held_out_sample_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(data_dir / "sf0.01", "labels")
    }
    rows = queries.document_quality(spark, str(data_dir / "sf0.01")).collect()
    assert len(rows) == len(read_sample_rows(data_dir / "sf0.01", "documents"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in held_out_rows) > 0.9


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    true_labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def accuracy(model):
        return np.mean(
            (model.probabilities(features[3000:]) > 0.5) == true_labels[3000:]
        )

    pairwise_model, main_effects_model = (
        fit_additive_model(features[:3000], true_labels[:3000], pairs=n) for n in (1, 0)
    )
    assert (1, 3) in pairwise_model.tables
    assert accuracy(pairwise_model) > 0.95 and accuracy(main_effects_model) < 0.6


def test_main_effect_learns_nonlinear_shape():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.random(20_000), np.ones(20_000)])
    true_probs = np.where(abs(features[:, 0] - 0.5) < 0.2, 0.8, 0.1)
    model = fit_additive_model(features, (rng.random(20_000) < true_probs).astype(int))
    assert np.mean(abs(model.probabilities(features) - true_probs)) < 0.04


def test_extracts_features_from_short_text(spark):
    text = "Buy it now.\nBuy it now.\n### 2024"
    features_df = extract_text_features(
        documents(spark, [(1, "before"), (1, text), (1, "after")])
    )
    features = dict(
        zip(FEATURES, features_df.filter(features_df.text == text).first().features)
    )
    expected = {
        "characters": 32,
        "upper_share": 2 / 33,
        "digit_share": 4 / 33,
        "finished_line_share": 2 / 3,
        "short_word_share": 5 / 8,
        "letterless_word_share": 2 / 8,
        "repeated_word_share": 3 / 8,
        "top_word_share": 2 / 8,
        "repeated_phrase_share": 1 / 8,
        "repeated_line_share": 1 / 3,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_edge_case_rows_and_labels(spark):
    # Uppercase texts with exclamation marks serve as synthetic low-quality examples.
    good_docs = [(100 + seed, generate_text(seed, 20 + seed)) for seed in range(40)]
    bad_docs = [
        (doc_id + 100, text.upper().replace(" ", "!! ")) for doc_id, text in good_docs
    ]
    mostly_bad_doc = (
        300,
        generate_text(0, 200) + " " + " ".join(text for _, text in bad_docs) * 20,
    )
    input_df = with_conflicting_columns(
        documents(spark, [*good_docs, *bad_docs, mostly_bad_doc, *edge_case_texts()]),
        "features",
        "score",
    )
    label_rows = [(doc_id, int(doc_id < 200)) for doc_id, _ in good_docs + bad_docs]
    label_rows += [(100, 1), (1, None), (None, 0), (2, 7), (999, 0)]
    features_df = extract_text_features(input_df).cache()
    model = train_quality_model(
        features_df, with_conflicting_columns(labels(spark, label_rows), "features"), 60
    )
    rows = score_quality(features_df, model).select("doc_id", "score").collect()
    scores = dict(rows)
    assert len(rows) == input_df.count() and all(0 <= score <= 1 for _, score in rows)
    assert scores[1] == scores[2]
    assert scores[4] > 0.9 and scores[300] < 0.3


def test_without_labels_or_documents(spark):
    features_df = extract_text_features(documents(spark, [(1, "text")]))
    model = train_quality_model(features_df, labels(spark, []))
    assert_rows_equal(score_quality(features_df, model).select("score"), [(0.5,)])
    single_class_model = train_quality_model(features_df, labels(spark, [(1, 1)]))
    assert score_quality(features_df, single_class_model).first().score > 0.5
    assert (
        score_quality(
            extract_text_features(documents(spark, [])), single_class_model
        ).collect()
        == []
    )
