"""Tests for language identification: held-out accuracy, calibration and rejection."""

from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from cardwarden.llm import queries
from cardwarden.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_model,
)
from cardwarden.operators.frames import create_literal_df
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal, collect_rows

TRAINING_EXAMPLES = [
    (lang, generate_text(seed, 30, lang))
    for lang in SYLLABLES
    for seed in range(100, 140)
]


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


def predict_languages(spark, model, *texts):
    predictions = identify_language(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return collect_rows(predictions.select("lang_pred", "rejected"))


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "no label"), ("xx", None), ("yy", "123")]
    return train_language_model(
        make_labelled_df(spark, TRAINING_EXAMPLES + invalid_examples)
    )


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(data_dir / "sf0.01", "documents")
    }
    rows = queries.document_languages(spark, str(data_dir / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out) > 0.98
    )
    assert mean(row.rejected for row in rows) < 0.005


def test_single_word_scores_are_calibrated(spark, data_dir):
    docs = read_sample_rows(data_dir / "sf0.01", "documents")
    model = train_language_model(
        make_labelled_df(spark, [(d["lang"], d["text"]) for d in docs[:700]])
    )
    words = [
        (doc["lang"], word) for doc in docs[700:] for word in doc["text"].split()[20:30]
    ]
    rows = identify_language(make_labelled_df(spark, words), model).collect()
    accuracy_by_rejected = {
        rejected: mean(
            row.lang == row.lang_pred for row in rows if row.rejected == rejected
        )
        for rejected in (False, True)
    }
    assert accuracy_by_rejected[True] < 0.6 and accuracy_by_rejected[False] > 0.9
    assert abs(mean(row.score - (row.lang == row.lang_pred) for row in rows)) < 0.05


def test_prediction_uses_full_text(spark, model):
    text = generate_text(0, 5000, "br") + " " + generate_text(0, 30_000, "zh")
    assert predict_languages(spark, model, text, text.upper()) == [("zh", False)] * 2


def test_rejects_unknown_script(spark, model):
    greek = "αυτό το κείμενο είναι γραμμένο σε γλώσσα που το μοντέλο δεν έχει δει ποτέ"
    [(language, rejected)] = predict_languages(spark, model, greek)
    assert rejected and language in SYLLABLES


def test_handles_edge_case_rows(spark, model):
    assert model.languages == sorted(SYLLABLES)
    input_df = with_conflicting_columns(
        documents(spark, edge_case_texts()), "score", "rejected"
    )
    rows = identify_language(input_df, model).collect()
    assert len(rows) == len(edge_case_texts()) and all(
        0 <= row.score <= 1 for row in rows
    )
    undetermined = [row for row in rows if row.lang_pred == "und"]
    assert sorted(row.doc_id for row in undetermined) == [1, 2, 3, 6]
    assert all(row.rejected and row.score == 0 for row in undetermined)
    identified_df = drop_unidentified(input_df, model)
    assert identified_df.columns == input_df.columns
    accepted = [(row.doc_id, "given") for row in rows if not row.rejected]
    assert_rows_equal(identified_df.select("doc_id", "score"), accepted)


def test_trains_with_zero_or_one_label(spark):
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert predict_languages(spark, empty_model, "word", None) == [
        ("und", False),
        ("und", True),
    ]
    assert predict_languages(spark, empty_model) == []
    single_label_model = train_language_model(
        make_labelled_df(spark, TRAINING_EXAMPLES[:1])
    )
    assert predict_languages(spark, single_label_model, generate_text(0, 30)) == [
        ("ka", False)
    ]


def test_capped_sample_keeps_rare_languages_and_ignores_row_order(spark):
    rows = TRAINING_EXAMPLES[35:85] + [
        ("ka", generate_text(seed, 10)) for seed in range(1000)
    ]
    baseline_model, reordered_model = (
        train_language_model(df, max_examples=60, steps=200)
        for df in (
            make_labelled_df(spark, rows),
            make_labelled_df(spark, rows[::-1]).repartition(5),
        )
    )
    assert np.array_equal(baseline_model.embeddings, reordered_model.embeddings)
    assert predict_languages(spark, baseline_model, generate_text(0, 20, "zh")) == [
        ("zh", False)
    ]
