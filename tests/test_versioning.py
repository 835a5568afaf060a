"""Tests for merging source changes into SCD Type 2 history tables."""

from datetime import date, timedelta

import pytest

from cardwarden.history.merging import merge_source, merge_terminal_lines
from cardwarden.schemas import CARDS, CLIENTS, OPEN_END, TERMINAL_FILES, TERMINALS
from cardwarden.sources.tables import open_exports
from cardwarden.sources.warehouse import Warehouse, create_sandbox_warehouse
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.hostile_bank import AdversarialBankGenerator
from tests.support.small_bank import ALWAYS_VALID, HISTORY_START, at, frame

SECOND = timedelta(seconds=1)
MARK = at("00:00")
RUN = at("02-27 03:00")
NEXT_RUN = at("02-28 03:00")


@pytest.fixture
def draft(spark, tmp_path):
    """Return a warehouse draft with one card and its watermark at the start of the default test day."""
    draft = Warehouse(spark, tmp_path).draft()
    draft.overwrite(
        CARDS.history, frame(spark, CARDS.history, [("card", "acc1", *ALWAYS_VALID)])
    )
    draft.advance_mark(CARDS.history, MARK)
    return draft


@pytest.fixture(scope="module")
def hostile(spark, tmp_path_factory):
    return open_exports(
        spark,
        AdversarialBankGenerator(seed=2).write(tmp_path_factory.mktemp("hostile")),
    )


def merge_cards(draft, rows, run_time=RUN):
    merge_source(draft, CARDS, frame(draft.spark, CARDS.staging, rows), run_time)
    return draft.read(CARDS.history)


def test_updates_are_effective_from_update_time_and_inserts_from_creation_time(draft):
    source_rows = [
        ("card", "acc2", HISTORY_START, at("15:00")),
        ("new", "acc1", at("09:00"), None),
        ("at the mark", "acc1", MARK, None),
        ("timeless", "acc1", None, None),
    ]
    assert_rows_equal(
        merge_cards(draft, source_rows),
        [
            ("card", "acc1", HISTORY_START, at("14:59:59"), "N"),
            ("card", "acc2", at("15:00"), OPEN_END, "N"),
            ("new", "acc1", at("09:00"), OPEN_END, "N"),
        ],
    )
    assert draft.mark(CARDS.history) == at("15:00")


def test_key_is_soft_deleted_once_and_restored_when_it_reappears_with_stale_timestamp(
    draft,
):
    merge_cards(draft, [])
    closed_paths = [
        path for path in draft.locations[CARDS.history.name].folders if "closed" in path
    ]
    merge_cards(draft, [], RUN + SECOND)
    assert_rows_equal(
        merge_cards(draft, [("card", "acc2", HISTORY_START, None)], NEXT_RUN),
        [
            ("card", "acc1", HISTORY_START, RUN - SECOND, "N"),
            ("card", "acc1", RUN, NEXT_RUN - SECOND, "Y"),
            ("card", "acc2", NEXT_RUN, OPEN_END, "N"),
        ],
    )
    assert draft.mark(CARDS.history) == MARK
    assert set(closed_paths) < set(draft.locations[CARDS.history.name].folders)


def test_terminal_gets_new_version_when_it_reverts_or_reappears(spark, draft):
    cities = {1: "A", 2: "A", 3: "B", 4: "A", 6: "A"}
    lines = [
        (f"terminals_0{day}032024", 2, "t", "POS", city, None)
        for day, city in cities.items()
    ]
    lines = frame(
        spark, TERMINAL_FILES.raw, [*lines, ("terminals_05032024", 2, None, "", "", "")]
    )
    merge_terminal_lines(draft, lines)
    merge_terminal_lines(draft, lines)
    march = {day: at(f"03-0{day} 00:00") for day in range(1, 7)}
    assert_rows_equal(
        draft.read(TERMINALS.history).drop(
            "terminal_id", "terminal_type", "terminal_address"
        ),
        [
            ("A", march[1], march[3] - SECOND, "N"),
            ("B", march[3], march[4] - SECOND, "N"),
            ("A", march[4], march[5], "N"),
            ("A", march[5] + SECOND, march[6] - SECOND, "Y"),
            ("A", march[6], OPEN_END, "N"),
        ],
    )
    assert draft.mark(TERMINALS.history).date() == date(2024, 3, 6)


def test_merge_source_is_idempotent_on_inconsistent_history(hostile):
    draft = create_sandbox_warehouse(hostile).draft()
    merge_source(draft, CLIENTS, hostile.source(CLIENTS), RUN)
    merged_rows = collect_rows(draft.read(CLIENTS.history))
    # Load the merged rows with the original watermark so that every change is captured again.
    draft = create_sandbox_warehouse(hostile).draft()
    draft.overwrite(CLIENTS.history, frame(hostile.spark, CLIENTS.history, merged_rows))
    merge_source(draft, CLIENTS, hostile.source(CLIENTS), NEXT_RUN)
    assert_rows_equal(draft.read(CLIENTS.history), merged_rows)
