"""Vectorized text processing on flat arrays, so that tasks never loop over characters or words."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwarden.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, is_run_start

# Batches are sized so that their arrays fit in the CPU cache. The fixed overhead per text keeps
# batches of empty texts bounded too.
SLICE_BYTES, _BYTES_PER_TEXT = 1 << 17, 128
# Chinese and Japanese are written without spaces; each of these code points counts as a word.
CJK_CODE_POINTS = range(0x3040, 0xA000)


class HashedWords(NamedTuple):
    """Word hashes. Text ``i`` spans ``offsets[i]:offsets[i + 1]``; ``starts`` index code points."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """Texts concatenated into one array of code points, each followed by a newline."""

    def __init__(self, texts: Sequence[str]):
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, np.uint32).astype(np.intp)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def coded(self, encode_char: Callable[[str], int]) -> np.ndarray:
        """Map every character to a code, calling ``encode_char`` once per distinct character."""
        lookup = np.bincount(self.points).astype(np.uint32)
        distinct_points = np.flatnonzero(lookup)
        lookup[distinct_points] = [
            encode_char(chr(point)) for point in distinct_points.tolist()
        ]
        return lookup[self.points]

    def words(self, codes: np.ndarray) -> HashedWords:
        """Tokenize runs of non-zero ``codes`` into words, with position-independent hashes."""
        word_mask = codes != 0
        is_joinable = word_mask & (
            (codes < CJK_CODE_POINTS.start) | (codes >= CJK_CODE_POINTS.stop)
        )
        word_mask[1:] &= ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(word_mask)
        powers = np.full(len(codes), GOLDEN_GAMMA).cumprod()
        # Shift each word's polynomial hash to the end of the array, then back to position zero.
        end_aligned = np.add.reduceat(codes * powers, starts) * powers[::-1][starts]
        hashes = mix64(
            end_aligned * np.uint64(pow(int(GOLDEN_GAMMA), -len(codes), 2**64))
        )
        return HashedWords(hashes, starts, np.searchsorted(starts, self.offsets))


def make_char_normalizer(is_word_char: Callable[[str], bool]) -> Callable[[str], int]:
    """Return a function mapping word characters to their lowercase code point and others to 0."""
    return lambda character: ord(character.lower()[0]) if is_word_char(character) else 0


def is_visible(character: str) -> bool:
    """Return whether the character is not whitespace."""
    return not character.isspace()


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every word n-gram, indexed by the position of its first word."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        ngram_hashes = (
            ngram_hashes * GOLDEN_GAMMA + hashes[offset : offset + num_ngrams]
        )
    return ngram_hashes


def iter_text_batches(column: pa.Array | pa.ChunkedArray) -> Iterator[TextBatch]:
    """Yield batches of whole texts. Nulls become empty strings; invalid UTF-8 becomes U+FFFD."""
    raw = column.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(raw).to_numpy() + _BYTES_PER_TEXT)[
        :-1
    ]
    batch_starts = np.flatnonzero(is_run_start(offsets // SLICE_BYTES)).tolist()
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(raw)]):
        yield TextBatch(
            [text.decode(errors="replace") for text in raw[start:stop].to_pylist()]
        )


def apply_text_udf(
    batch_fn: Callable[[TextBatch], pa.Array], result_type: str
) -> Column:
    """Apply ``batch_fn`` to ``text`` as an Arrow UDF. It must return one value per text."""

    def apply(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(batch) for batch in iter_text_batches(column)]
        )

    return F.arrow_udf(apply, result_type)(F.col("text").cast("string"))
