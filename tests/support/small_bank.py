"""Fully synthetic data for a bank with two clients, which tests extend with their own rows."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardwarden import schemas
from cardwarden.operators.frames import create_literal_df
from cardwarden.schemas import OPEN_END, Table
from cardwarden.sources.tables import Histories

DAY = date(2024, 2, 26)
HISTORY_START = datetime(2020, 1, 1)
ALWAYS_VALID = (HISTORY_START, OPEN_END, "N")


def at(text: str) -> datetime:
    """Parse a short timestamp: "10:30" falls on ``DAY``, and "02-25 10:30" in the same year."""
    return datetime.fromisoformat(f"2024-{text}" if "-" in text else f"{DAY} {text}")


def frame(spark: SparkSession, table: Table, rows) -> DataFrame:
    return create_literal_df(spark, rows, table.schema)


def client(
    client_id="ann", passport="P1", valid_to=None, phone="555", patronymic="C"
) -> tuple:
    return (
        client_id,
        "A",
        "B",
        patronymic,
        datetime(1990, 1, 1),
        passport,
        valid_to,
        phone,
    )


def operation(
    trans_id, time, terminal="north", card="card1", amt=10, result="SUCCESS"
) -> tuple:
    time = at(time) if isinstance(time, str) else time
    return trans_id, time, card, "PAYMENT", Decimal(amt), result, terminal


def facts(spark: SparkSession, *transactions: tuple) -> DataFrame:
    return frame(spark, schemas.OPERATIONS, transactions)


def make_blacklist(spark: SparkSession, *entries: tuple) -> DataFrame:
    return create_literal_df(
        spark, entries, "passport string, blocked_at timestamp_ntz"
    )


HISTORY_ROWS = {
    "clients": [
        client() + ALWAYS_VALID,
        client("bob", "P2", phone="556") + ALWAYS_VALID,
    ],
    "accounts": [
        ("acc1", None, "ann", *ALWAYS_VALID),
        ("acc2", None, "bob", *ALWAYS_VALID),
    ],
    "cards": [
        ("card1 ", "acc1", *ALWAYS_VALID),
        ("card2 ", "acc1", *ALWAYS_VALID),
        ("card3 ", "acc2", *ALWAYS_VALID),
    ],
    "terminals": [
        (city.lower(), "POS", city, "1 Main St", *ALWAYS_VALID)
        for city in ("North", "South")
    ],
}
HISTORY_TABLES = dict(zip(schemas.HISTORY_TABLES, HISTORY_ROWS.values(), strict=True))
SOURCE_TABLES = {
    dimension.source: [
        (*row[:-3], HISTORY_START, None) for row in HISTORY_TABLES[dimension.history]
    ]
    for dimension in schemas.SOURCE_DIMENSIONS
}


def histories(spark: SparkSession, **overrides: list[tuple]) -> Histories:
    tables = zip(
        schemas.HISTORY_TABLES, (HISTORY_ROWS | overrides).values(), strict=True
    )
    return Histories(*(frame(spark, table, rows) for table, rows in tables))


def write_inbox_files(
    inbox: Path, day: date, suffix: str = ".txt", **lines: list[str]
) -> None:
    """Write the given input files: ``transactions``, ``terminals``, ``passport_blacklist``."""
    inbox.mkdir(exist_ok=True)
    for kind in schemas.FILE_KINDS:
        if kind.name in lines:
            text = "\n".join([";".join(kind.fields), *lines[kind.name]]) + "\n"
            (inbox / f"{kind.name}_{day:%d%m%Y}{suffix}").write_text(
                text, encoding="utf-8"
            )


def line(trans_id: str, time: str, terminal="north", card="card1", amt="10,00") -> str:
    return f"{trans_id};{at(time)};{amt};{card};PAYMENT;SUCCESS;{terminal}"
