"""Score document quality with an additive model over simple text statistics.

Feature extraction is the only pass over the texts. Training and scoring need only the small feature
vectors, so materialize them when running both.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.additive_model import AdditiveModel, fit_additive_model
from cardwarden.llm.arrays import to_list_array, mix64
from cardwarden.llm.columns import unit_hash
from cardwarden.llm.texts import (
    TextBatch,
    is_visible,
    make_char_normalizer,
    apply_text_udf,
    hash_ngrams,
)

_CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "full_stop",
    "punctuation",
    "symbol",
)
FEATURES = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "characters",
    "word_length",
    "line_length",
    "doubled_character_share",
    "finished_line_share",
    "short_word_share",
    "letterless_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Add ``features``, an array of the statistics in ``FEATURES`` computed over the full text.

    Null text is treated as empty. Input columns are preserved, but ``features`` is overwritten.
    """
    return docs.withColumn(
        "features", apply_text_udf(_compute_features, "array<float>")
    )


def train_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    seed: int = 0,
) -> AdditiveModel:
    """Fit a model to at most ``max_examples`` of the ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labels are sampled by id hash. Invalid or null labels and those with no matching document are
    ignored; duplicate rows count once. With no labels, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sample_hash = unit_hash(F.lit(seed), "doc_id")
    sampled_labels = valid_labels.filter(
        sample_hash < max_examples / max(valid_labels.count(), 1)
    ).distinct()
    examples = (
        doc_features.select("doc_id", "features")
        .join(sampled_labels, "doc_id")
        .distinct()
    )
    sample = (
        examples.orderBy(sample_hash, "quality", "features")
        .limit(max_examples)
        .toArrow()
    )
    return fit_additive_model(
        _to_feature_matrix(sample["features"]), sample["quality"].to_numpy()
    )


def score_quality(doc_features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a document would be labelled good given its features.

    Rows are scored independently, including empty texts, so identical texts get the same score.
    Input columns are preserved, but ``score`` is overwritten. Empty input gives empty output.
    """

    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return doc_features.withColumn("score", F.arrow_udf(score, "double")("features"))


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(features)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, len(FEATURES))
    )


def _classify_character(character: str) -> int:
    class_matches = (
        character.isalpha() and not character.isupper(),
        character.isalpha(),
        character.isdigit(),
        character.isspace() and character != "\n",
        character == "\n",
        character in ".。",
        unicodedata.category(character).startswith("P"),
        True,
    )
    return class_matches.index(True)


def _compute_features(texts: TextBatch) -> pa.Array:
    def compute_ratio(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(offsets)) / np.diff(
            offsets
        ).clip(1)

    char_classes = texts.coded(_classify_character)
    lengths = np.diff(texts.offsets)
    bins = np.repeat(np.arange(len(texts)) * len(_CHAR_CLASSES), lengths) + char_classes
    counts = np.bincount(bins, minlength=len(texts) * len(_CHAR_CLASSES)).reshape(
        len(texts), -1
    )
    words = texts.words(texts.coded(make_char_normalizer(is_visible)))
    is_newline = char_classes == _CHAR_CLASSES.index("line_break")
    lines = texts.words(
        np.where(is_newline, 0, texts.points.astype(np.uint32) | 1 << 21)
    )
    newlines = np.flatnonzero(is_newline)
    line_offsets = newlines.searchsorted(texts.offsets)
    has_letter = np.logical_or.reduceat(
        char_classes <= _CHAR_CLASSES.index("upper"), words.starts
    )
    padded_hashes = np.insert(words.hashes, np.repeat(words.offsets[1:], 2), 0)
    trigrams = hash_ngrams(padded_hashes, 3)[padded_hashes[:-2] != 0]
    columns = [
        *(counts.T / lengths),
        lengths - 1,
        lengths / np.diff(words.offsets).clip(1),
        lengths / np.diff(line_offsets),
        compute_ratio(
            (texts.points[1:] == texts.points[:-1]) & ~is_newline[1:], texts.offsets
        ),
        compute_ratio(
            char_classes[newlines - 1] == _CHAR_CLASSES.index("full_stop"), line_offsets
        ),
        compute_ratio(_word_lengths(char_classes, words.starts) <= 3, words.offsets),
        compute_ratio(~has_letter, words.offsets),
        *_repetition_ratios(words.hashes, words.offsets),
        _repetition_ratios(trigrams, words.offsets)[0],
        _repetition_ratios(lines.hashes, lines.offsets)[0],
    ]
    values = np.column_stack(columns).astype(np.float32).ravel()
    return to_list_array(np.full(len(texts), len(FEATURES)), values)


def _word_lengths(char_classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    is_whitespace = (char_classes == _CHAR_CLASSES.index("space")) | (
        char_classes == _CHAR_CLASSES.index("line_break")
    )
    return np.add.reduceat(~is_whitespace, starts, dtype=np.int32)


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and its top item's relative frequency."""
    sizes = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    keys, counts = np.unique(
        text_indices << 44 | mix64(hashes) >> 20, return_counts=True
    )
    key_text_indices = (keys >> 44).view(np.int64)
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_counts, key_text_indices, counts)
    duplicate_counts = sizes - np.bincount(key_text_indices, minlength=len(sizes))
    return duplicate_counts / sizes.clip(1), max_counts / sizes.clip(1)
