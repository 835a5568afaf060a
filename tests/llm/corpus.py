"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.frames import create_literal_df
from tests.support.plans import get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru", "sen", "yo", "ha", "nu"],
    "br": ["br", "ätz", "ung", "pf", "eck", "wol", "dr", "isch"],
    "zh": ["жи", "ло", "ст", "ва", "ён", "ку", "щ", "да"],
}


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate text in a synthetic language; texts with different seeds share no phrases."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to ``text``."""
    rng, words = Random(seed), text.split()
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"new{seed}x{edit_index}"
        words[pos : pos + 1] = rng.choice([[new_word], [words[pos], new_word], []])
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(
        3, "doc_id"
    )


def edge_case_texts() -> list[tuple]:
    """Return rows with nulls, blanks, duplicates, extreme IDs, rare characters and a long text."""
    return [
        (-(2**63), generate_text(1, 40)),
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(2, 30)),
        (4, generate_text(2, 30)),
        (5, generate_text(1, 40)),
        (6, "12345 ?!"),
        (7, "a\0b\uffff😀 İstanbul 漢字かな " * 9),
        (8, generate_text(3, 60_000) + " " + generate_text(2, 30)),
        (2**63 - 2, "x"),
        (None, generate_text(2, 30)),
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' internal names, and one that needs quoting."""
    column_names = (
        "row",
        "size",
        "count",
        "key",
        "block",
        "draw",
        "link",
        "_piece",
        "a.b c",
        *extra_names,
    )
    return df.withColumns({name: F.lit("given") for name in column_names})


def read_sample_rows(sf_dir, table: str) -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(sf_dir / f"{table}.parquet").to_pylist()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
