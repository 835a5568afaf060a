"""Tests for archiving old rows and for the masked export. All secrets here are dummy values."""

from datetime import datetime
from hashlib import sha256
from itertools import count

import pytest

from cardwarden import cli
from cardwarden.fraud.queries import fraud_report_backfill
from cardwarden.plans.archiving import ARCHIVE_TABLES, archive_old_rows
from cardwarden.schemas import CARDS, CLIENTS, FACT_BLACKLIST, FACT_TRANSACTIONS
from cardwarden.sources.tables import open_exports
from cardwarden.sources.warehouse import Warehouse
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.small_bank import (
    ALWAYS_VALID,
    HISTORY_TABLES,
    HISTORY_START,
    at,
    frame,
    operation,
)
from tests.support.tables import write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    cards = [("ended", "acc1", HISTORY_START, at("02-24 23:59:59"), "N")]
    cards += [("at the cut", "acc1", HISTORY_START, at("02-25 00:00"), "N")]
    boundary_times = ["02-24 23:59:59", "02-25 00:00", None]
    files = {"old": ["02-20 10:00"], "mixed": boundary_times, "new": ["10:00"]}
    rows = HISTORY_TABLES | {
        CARDS.history: HISTORY_TABLES[CARDS.history] + cards,
        CLIENTS.history: [
            ("ann", "A", "B", None, at("12-31 23:00"), "P1", None, "555", *ALWAYS_VALID)
        ],
        FACT_TRANSACTIONS: [
            (name, 2, *operation(name, time)) for name in files for time in files[name]
        ],
        FACT_BLACKLIST: [("P1", None, None)],
    }
    draft = Warehouse(spark, tmp_path / "warehouse").draft()
    for table in rows:
        draft.append(table, frame(spark, table, rows[table]))
    draft.advance_mark(FACT_TRANSACTIONS, at("00:00"))
    return draft.publish().warehouse


def test_archiving_uses_midnight_cutoff_skips_newer_files_and_is_idempotent(warehouse):
    before = warehouse.current()
    after = archive_old_rows(warehouse, days_kept=2)
    archived = after.read(ARCHIVE_TABLES[FACT_TRANSACTIONS]).select(
        "file_name", "trans_date"
    )
    assert_rows_equal(
        archived, [("old", at("02-20 10:00")), ("mixed", at("02-24 23:59:59"))]
    )
    assert_rows_equal(
        after.facts().select("trans_date"),
        [(at("02-25 00:00"),), (None,), (at("10:00"),)],
    )
    assert_rows_equal(
        after.read(ARCHIVE_TABLES[CARDS.history]).select("card_num"), [("ended",)]
    )
    rewritten = (
        after.read_apart_from(before, FACT_TRANSACTIONS).select("file_name").distinct()
    )
    assert_rows_equal(rewritten, [("mixed",)])
    assert after.marks == before.marks
    assert (
        cli.main(["archive", "--warehouse", warehouse.root.path, "--days-kept", "2"])
        == 0
    )
    assert warehouse.current().number == after.number


def test_masked_export_hides_pii_and_preserves_alerts(spark, warehouse, tmp_path):
    def tokenize(value):
        return sha256(f"made up|{value}".encode()).hexdigest()

    (tmp_path / "secret").write_text("made up\n")
    target = str(tmp_path / "copy")
    options = ["--target", target, "--secret-file", str(tmp_path / "secret")]
    assert (
        cli.main(["export-masked", "--warehouse", warehouse.root.path, *options]) == 0
    )
    [ann] = collect_rows(open_exports(spark, target).read(CLIENTS.history))
    assert ann[:6] == (
        *map(tokenize, ["ann", "A", "B"]),
        None,
        datetime(2024, 1, 1),
        tokenize("P1"),
    )
    alerts = fraud_report_backfill(spark, target).select(
        "passport", "phone", "event_type"
    )
    assert_rows_equal(alerts, [(tokenize("P1"), tokenize("555"), "1")] * 4)
