"""Language identification by averaged embeddings of hashed subwords (Joulin et al., 2017).

A linear softmax classifier over the mean embedding is trained with SGD on a bounded sample. An
extra "unknown" class is trained on random subwords, which is what an unseen script looks like
after hashing. Probabilities are calibrated by text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.arrays import (
    to_struct_array,
    element_indices,
    lengths_to_offsets,
    is_run_start,
)
from cardwarden.llm.columns import wrap_rows, constant_array, let, unit_hash
from cardwarden.llm.texts import (
    TextBatch,
    make_char_normalizer,
    apply_text_udf,
    iter_text_batches,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_BUCKET_BITS = 16
_EMBEDDING_DIM = 16
_SUBWORDS_PER_LETTER = 4
_LETTERS_PER_BATCH = 1 << 15
# Maximum words per example (sampled evenly across the text) and maximum letters per word.
_EXAMPLE_WORDS, _WORD_LETTERS = 48, 24
_BATCH, _LEARNING_RATE = 32, 2.0
_CALIBRATION_EXAMPLES = 3000


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``output`` has one column per language and a final one for "unknown".

    The logits of a text of ``n`` letters are scaled by ``sharpness * n / (n + halfway)``.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    halfway: float = 0.0

    def averages(self, subwords: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the mean embedding of each text, given its subwords and length in letters."""
        sums = np.zeros((len(lengths), self.embeddings.shape[1]))
        text_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        for start in range(0, len(text_indices), _LETTERS_PER_BATCH):
            batch = slice(start, start + _LETTERS_PER_BATCH)
            vectors = sum(
                self.embeddings.take(row, axis=0) for row in subwords[:, batch]
            )
            run_starts = np.flatnonzero(is_run_start(text_indices[batch]))
            sums[text_indices[batch][run_starts]] += np.add.reduceat(
                vectors, run_starts
            )
        return sums / np.maximum(_SUBWORDS_PER_LETTER * lengths, 1)[:, None]

    def probabilities(
        self, mean_embeddings: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        scale = self.sharpness * lengths / np.maximum(lengths + self.halfway, 1)
        logits = mean_embeddings @ self.output * scale[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, texts: TextBatch) -> pa.Array:
        subwords, lengths = _subwords(texts)
        probs = self.probabilities(self.averages(subwords, lengths), lengths)
        probs[:, -1] = 0
        best = np.where(lengths > 0, probs.argmax(axis=1), len(self.languages))
        names = pa.array([*self.languages, UNDETERMINED]).take(best)
        return to_struct_array(
            name=names, score=probs[np.arange(len(best)), best], letters=lengths
        )


def train_language_model(
    labelled: DataFrame, max_examples: int = 20_000, steps: int = 1000, seed: int = 0
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``max_examples`` rows.

    Each language gets an equal quota, sampled by text hash, so the result is independent of row
    order and partitioning. Duplicates count once. Rows with no language or no letters are ignored;
    if none remain, the model has no languages. Increase ``steps`` when there are many languages.
    """
    sample = _sample_examples(labelled, max_examples, seed)
    languages = sorted(set(sample["lang"].to_pylist()))
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output = rng.normal(size=(_EMBEDDING_DIM, len(languages) + 1))
    model = LanguageModel(languages, embeddings, output)
    if not languages:
        return model

    examples = _TrainingExamples(sample, languages, rng)
    for lr in np.linspace(_LEARNING_RATE, 0, steps, endpoint=False):
        _apply_gradient_step(model, *examples.draw(examples.training, _BATCH), lr)
    return _reduce_dimensions(
        _calibrate(model, *examples.draw(examples.spare, _CALIBRATION_EXAMPLES))
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Predict the language of each full text, adding ``lang_pred``, ``score`` and ``rejected``.

    The score is the calibrated probability that the prediction is correct; rows scoring below
    ``min_score`` are rejected. Texts that are null or have no letters get ``und``, score 0 and are
    rejected. A model with no languages always predicts ``und`` but doesn't reject texts that have
    letters. Ties go to the first language by name. Rows are scored independently. Input columns are
    preserved, except that the three output columns are overwritten. Empty input gives empty output.
    """
    prediction = apply_text_udf(
        model.predict, "name string, score double, letters long"
    )
    is_low_confidence = prediction["score"] < (min_score if model.languages else 0)
    return docs.withColumns(
        {
            "lang_pred": prediction["name"],
            "score": prediction["score"],
            "rejected": (prediction["letters"] == 0) | is_low_confidence,
        }
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop the rows that ``identify_language`` rejects and return the rest unchanged."""
    predictions = identify_language(
        wrap_rows(docs, text=F.col("text")), model, min_score
    )
    return predictions.filter("NOT rejected").select("row.*")


def _subwords(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of four subwords around each letter, and each text's letter count.

    Subwords are 1 to 4 characters long and may include a word boundary, but never span two words.
    """
    codes = np.pad(texts.coded(make_char_normalizer(str.isalpha)), (1, 2))
    positions = np.flatnonzero(codes[1:-2] != 0)
    previous, current, next1, next2 = (
        codes[shift:].take(positions) for shift in range(4)
    )
    hashes = np.zeros(len(positions), np.uint32)
    buckets = np.empty((_SUBWORDS_PER_LETTER, len(positions)), np.uint16)
    for row, char_codes in zip(
        buckets, (current, next1, previous, next2 * (next1 != 0))
    ):
        hashes = ((hashes ^ hashes >> 15) + char_codes + 1) * np.uint32(0x9E3779B1)
        row[:] = hashes >> (32 - _BUCKET_BITS)
    return buckets, np.diff(np.searchsorted(positions, texts.offsets))


def _sample_examples(labelled: DataFrame, max_examples: int, seed: int) -> pa.Table:
    """Collect a stratified sample of ``lang`` and ``text``, capping the words kept per text."""
    rows = labelled.select(*(F.col(name).cast("string") for name in ("lang", "text")))
    counts = rows.groupBy("lang").count().dropna().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = F.map_from_arrays(
        constant_array([lang for lang, _ in counts], "string"),
        constant_array(
            [max_examples / len(counts) / count for _, count in counts], "double"
        ),
    )

    def subsample(words: Column) -> Column:
        stride = F.ceil(F.size(words) / _EXAMPLE_WORDS)
        return F.array_join(F.filter(words, lambda _, index: index % stride == 0), " ")

    words = F.regexp_extract_all("text", F.lit(rf"\p{{L}}{{1,{_WORD_LETTERS}}}"), 0)
    hashed = rows.withColumn("draw", unit_hash(F.lit(seed), "text"))
    sampled = hashed.filter(F.col("draw") < F.try_element_at(fractions, "lang"))
    examples = sampled.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "text", let(words, subsample)
    )
    return (
        examples.distinct()
        .orderBy(F.xxhash64("draw"), "lang")
        .limit(max_examples)
        .toArrow()
    )


class _TrainingExamples:
    """Sampled subwords. ``spare`` holds out every fifth example per language for calibration."""

    def __init__(
        self, sample: pa.Table, languages: Sequence[str], rng: np.random.Generator
    ):
        subwords, lengths = zip(*map(_subwords, iter_text_batches(sample["text"])))
        self._subwords = np.hstack(subwords)
        self._letters = np.concatenate(lengths)
        self._offsets = lengths_to_offsets(self._letters)
        self._random = rng
        self._none = len(languages)
        self._labels = np.array(
            [languages.index(lang) for lang in sample["lang"].to_pylist()]
        )
        by_language = np.argsort(self._labels, kind="stable")
        is_held_out = element_indices(np.bincount(self._labels))[1] % 5 == 4
        self.training = by_language[~is_held_out]
        self.spare = by_language[is_held_out] if is_held_out.any() else self.training

    def draw(
        self, indices: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return subwords, lengths and labels of random example spans, some replaced by noise."""
        sampled = self._random.choice(indices, count)
        full_lengths = self._letters[sampled]
        lengths = np.ceil(full_lengths ** self._random.uniform(0.3, 1, count)).astype(
            np.int64
        )
        starts = self._offsets[sampled] + self._random.integers(
            full_lengths - lengths + 1
        )
        span_indices, positions = element_indices(lengths)
        subwords = self._subwords[:, starts[span_indices] + positions]
        is_noise = self._random.random(count) < 1 / 16
        noise = self._random.integers(
            1 << _BUCKET_BITS, size=subwords.shape, dtype=np.uint16
        )
        labels = np.where(is_noise, self._none, self._labels[sampled])
        return np.where(is_noise[span_indices], noise, subwords), lengths, labels


def _apply_gradient_step(
    model: LanguageModel,
    subwords: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    lr: float,
) -> None:
    """Update the model in place with one gradient descent step on the batch's cross-entropy."""
    mean_embeddings = model.averages(subwords, lengths)
    errors = model.probabilities(mean_embeddings, lengths)
    errors[np.arange(len(labels)), labels] -= 1
    updates = (
        lr
        * errors
        @ model.output.T
        / np.maximum(_SUBWORDS_PER_LETTER * lengths, 1)[:, None]
    )
    updates = np.repeat(updates.astype(np.float32), lengths, axis=0).ravel()
    for row in subwords:
        flat_indices = row.astype(np.intp)[:, None] * _EMBEDDING_DIM + np.arange(
            _EMBEDDING_DIM
        )
        np.subtract.at(model.embeddings.ravel(), flat_indices.ravel(), updates)
    model.output[:] -= lr * mean_embeddings.T @ errors / len(labels)


def _calibrate(
    model: LanguageModel, subwords: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Return the model with the logit scaling that minimizes log loss, found by grid search.

    The loss adds one pseudo-error as smoothing, so confidence stays bounded on error-free samples.
    """
    mean_embeddings = model.averages(subwords, lengths)

    def loss(candidate: LanguageModel) -> float:
        neg_log_probs = -np.log(
            candidate.probabilities(mean_embeddings, lengths) + 1e-300
        )
        return (
            neg_log_probs[np.arange(len(labels)), labels].sum() + neg_log_probs.mean()
        )

    grid = (
        (2 ** (power / 2), halfway)
        for power in range(-8, 9)
        for halfway in (0, 4, 16, 64)
    )
    return min((replace(model, sharpness=a, halfway=b) for a, b in grid), key=loss)


def _reduce_dimensions(model: LanguageModel) -> LanguageModel:
    """Return an equivalent model without the embedding dimensions left unused by few classes."""
    basis, output = np.linalg.qr(model.output)
    return replace(
        model, embeddings=(model.embeddings @ basis).astype(np.float32), output=output
    )
