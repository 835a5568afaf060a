"""Warehouse lifecycle tests on regular files: bootstrap, daily runs, crash recovery and reloads."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cardwarden import cli
from cardwarden.catalog import get_all_queries
from cardwarden.fraud import reporting, rules
from cardwarden.fraud.owners import store_owners
from cardwarden.plans.bootstrap import bootstrap
from cardwarden.plans.daily import DailyRun, LoadRejectedError, RunStep, last_loaded_day
from cardwarden.plans.reload import FILE_SOURCED_TABLES, reload_day
from cardwarden.plans.status import table_changes
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    FACT_TRANSACTIONS,
    OPEN_END,
    QUARANTINE,
    REP_FRAUD,
)
from cardwarden.sources.delimited import UnreadableFileError
from cardwarden.sources.inbox import Inbox
from cardwarden.sources.scratch import shared_folder
from cardwarden.sources.tables import open_exports
from cardwarden.sources.warehouse import Warehouse, create_sandbox_warehouse
from cardwarden.streaming import totals
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.small_bank import (
    DAY,
    HISTORY_TABLES,
    HISTORY_START,
    SOURCE_TABLES,
    at,
    make_blacklist,
    write_inbox_files,
    facts,
    line,
    operation,
)
from tests.support.tables import write_tables

NEXT_DAY = DAY + timedelta(days=1)
TERMINAL_LINES = ["north;POS;North;1 Main St", "south;POS;South;2 Main St"]


class SimulatedCrash(Exception):
    pass


def make_daily_files(day: date) -> dict[str, list[str]]:
    """Return input lines where Ann pays in two cities, Bob is blacklisted and one is malformed."""
    return {
        "transactions": [
            line("hop", f"{day:%m-%d} 10:00", "north"),
            line("arrival", f"{day:%m-%d} 10:30", "south"),
            line("listed", f"{day:%m-%d} 11:00", card="card3"),
            line("garbled", f"{day:%m-%d} 12:00", amt="ten"),
        ],
        "terminals": TERMINAL_LINES,
        "passport_blacklist": ["2024-01-01 00:00:00;P2"],
    }


def expected_alerts(day: date) -> list[tuple]:
    return [
        (at(f"{day:%m-%d} 10:00"), "P1", "3"),
        (at(f"{day:%m-%d} 11:00"), "P2", "1"),
    ]


def read_reported_alerts(release):
    return release.read(REP_FRAUD).select("event_dt", "passport", "event_type")


def make_job(spark, folder) -> DailyRun:
    source_system = open_exports(spark, write_tables(folder / "source", SOURCE_TABLES))
    warehouse = Warehouse(spark, folder / "warehouse")
    bootstrap(warehouse, source_system)
    return DailyRun(
        Inbox(spark, folder / "inbox"), source_system, warehouse, at("03-03 03:00")
    )


def inject_crash(job: DailyRun, crash_step: RunStep) -> DailyRun:
    def on_step(step):
        if step == crash_step:
            raise SimulatedCrash

    return replace(job, on_step=on_step)


@pytest.fixture
def job(spark, tmp_path):
    return make_job(spark, tmp_path)


def test_daily_run_recovers_from_crash_at_every_step(job, tmp_path):
    write_inbox_files(tmp_path / "inbox", DAY, **make_daily_files(DAY))
    with pytest.raises(SimulatedCrash):
        inject_crash(job, RunStep.WRITTEN).run(DAY)
    assert (job.warehouse.current().facts().count(), len(job.inbox.waiting())) == (0, 3)

    with pytest.raises(SimulatedCrash):
        inject_crash(job, RunStep.PUBLISHED).run(DAY)
    assert_rows_equal(read_reported_alerts(job.warehouse.current()), [])

    release = job.run(DAY)
    assert_rows_equal(read_reported_alerts(release), expected_alerts(DAY))
    assert_rows_equal(
        release.read(QUARANTINE).select("line_no", "reason"), [(5, "bad_amount")]
    )
    assert (release.facts().count(), release.read(CARDS.history).count()) == (3, 3)
    assert (len(job.inbox.waiting()), len(job.inbox.archived())) == (0, 3)
    assert (
        job.run(DAY).number
        == bootstrap(job.warehouse, job.system).number
        == release.number
    )


def test_load_is_rejected_unless_in_order_with_one_file_of_each_kind(job, tmp_path):
    write_inbox_files(tmp_path / "inbox", DAY, transactions=[], passport_blacklist=[])
    write_inbox_files(tmp_path / "inbox", DAY, "_2.txt", transactions=[])
    write_inbox_files(tmp_path / "inbox", NEXT_DAY, **make_daily_files(NEXT_DAY))
    with pytest.raises(
        LoadRejectedError, match="2 transactions files and 0 terminals files"
    ):
        job.run(DAY)
    with pytest.raises(LoadRejectedError, match="2024-02-26 must be loaded before"):
        job.run(NEXT_DAY)
    with pytest.raises(LoadRejectedError, match="has not been loaded yet"):
        reload_day(job.inbox, job.warehouse, DAY)
    assert (job.warehouse.current().number, len(job.inbox.waiting())) == (1, 6)


def test_catch_up_resumes_at_first_unpublished_day(job, tmp_path):
    write_inbox_files(tmp_path / "inbox", DAY, **make_daily_files(DAY))
    write_inbox_files(
        tmp_path / "inbox",
        NEXT_DAY,
        transactions=make_daily_files(NEXT_DAY)["transactions"],
    )
    with suppress(SimulatedCrash):
        inject_crash(job, RunStep.PUBLISHED).catch_up()
    assert last_loaded_day(job.warehouse.current()) == DAY

    release = job.catch_up()
    assert_rows_equal(
        read_reported_alerts(release), expected_alerts(DAY) + expected_alerts(NEXT_DAY)
    )
    assert (last_loaded_day(release), release.facts().count()) == (NEXT_DAY, 6)


def test_all_days_report_finds_late_transactions_and_city_hops_across_midnight(
    job, tmp_path
):
    evening = [line("evening", "23:50", "north")]
    morning = [
        line("morning", "02-27 00:10", "south"),
        line("late", "02-20 09:00", card="card3"),
    ]
    for day, lines in {DAY: evening, NEXT_DAY: morning}.items():
        write_inbox_files(
            tmp_path / "inbox", day, **make_daily_files(day) | {"transactions": lines}
        )
    release = replace(job, all_days=True).catch_up()
    assert_rows_equal(
        read_reported_alerts(release),
        [(at("23:50"), "P1", "3"), (at("02-20 09:00"), "P2", "1")],
    )


def test_load_succeeds_when_stream_publishes_concurrently(job, tmp_path):
    def publish_batch(step):
        if step == RunStep.WRITTEN:
            sessions.publish(job.warehouse, batch_df, 0)

    batch_df = facts(job.warehouse.spark, operation("streamed", "10:00"))
    sessions = totals.card_sessions(batch_df)
    sessions.prepare(job.warehouse)
    write_inbox_files(tmp_path / "inbox", DAY, **make_daily_files(DAY))
    release = replace(job, on_step=publish_batch).load(DAY)
    assert (release.facts().count(), release.read(totals.CARD_SESSIONS).count()) == (
        3,
        1,
    )


def test_reload_matches_clean_load_of_corrected_files(spark, job, tmp_path):
    corrections = {
        DAY: {
            "terminals": ["north;POS;North;1 Main St", "south;POS;North;2 Main St"],
            "passport_blacklist": ["2024-02-01 00:00:00;P1"],
        },
        NEXT_DAY: {"transactions": make_daily_files(NEXT_DAY)["transactions"][:2]},
    }
    clean_job = make_job(spark, tmp_path / "clean")
    for day, corrected in corrections.items():
        write_inbox_files(tmp_path / "inbox", day, **make_daily_files(day))
        write_inbox_files(
            tmp_path / "clean" / "inbox", day, **make_daily_files(day) | corrected
        )
    original = job.catch_up()
    expected = clean_job.catch_up()

    for day, corrected in corrections.items():
        write_inbox_files(tmp_path / "inbox", day, **corrected)
        reloaded = reload_day(job.inbox, job.warehouse, day)
    for table in FILE_SOURCED_TABLES:
        assert_rows_equal(reloaded.read(table), collect_rows(expected.read(table)))
    assert job.warehouse.current().marks == expected.marks
    assert not job.inbox.waiting()
    assert len(list(tmp_path.glob("inbox/archive/replaced/*/*.backup"))) == 3
    changes = table_changes(original, reloaded, [FACT_TRANSACTIONS, REP_FRAUD])
    assert_rows_equal(changes.select("removed_rows", "added_rows"), [(1, 0), (3, 4)])


def test_future_dated_row_logs_warning_and_reload_reverts_it(job, tmp_path, caplog):
    misdated = [line("misdated", "12-31 10:00")]
    write_inbox_files(
        tmp_path / "inbox", DAY, **make_daily_files(DAY) | {"transactions": misdated}
    )
    job.load(DAY)
    assert "moved the report day on to 2024-12-31" in caplog.text

    write_inbox_files(
        tmp_path / "inbox", DAY, transactions=make_daily_files(DAY)["transactions"]
    )
    release = reload_day(job.inbox, job.warehouse, DAY)
    assert release.report_day == DAY
    assert_rows_equal(read_reported_alerts(release), expected_alerts(DAY))


def test_reload_is_rejected_if_it_would_discard_writes_from_another_job(job, tmp_path):
    write_inbox_files(tmp_path / "inbox", DAY, **make_daily_files(DAY))
    draft = job.load(DAY).draft()
    draft.append(FACT_TRANSACTIONS, draft.read(FACT_TRANSACTIONS))
    draft.publish()
    write_inbox_files(tmp_path / "inbox", DAY, transactions=[])
    with pytest.raises(
        LoadRejectedError, match="fact_transactions outside the daily run"
    ):
        reload_day(job.inbox, job.warehouse, DAY)


def test_reload_succeeds_after_report_is_regenerated(job, tmp_path):
    write_inbox_files(tmp_path / "inbox", DAY, **make_daily_files(DAY))
    job.load(DAY)
    assert cli.main(["report", "--warehouse", job.warehouse.root.path]) == 0
    write_inbox_files(
        tmp_path / "inbox", DAY, transactions=make_daily_files(DAY)["transactions"][:2]
    )
    assert_rows_equal(
        read_reported_alerts(reload_day(job.inbox, job.warehouse, DAY)),
        expected_alerts(DAY)[:1],
    )


def test_malformed_terminals_file_fails_load_and_scratch_tables_are_cleaned_up(
    spark, job, tmp_path
):
    def list_scratch_tables():
        return set(Path(urlparse(shared_folder(spark)).path).glob("*/*"))

    before = list_scratch_tables()
    write_inbox_files(tmp_path / "inbox", DAY, **make_daily_files(DAY))
    write_inbox_files(
        tmp_path / "inbox", NEXT_DAY, terminals=["south;POS;South;2 Main St; hall B"]
    )
    with pytest.raises(UnreadableFileError, match="line 2 of terminals_27022024.txt"):
        job.catch_up()
    assert (last_loaded_day(job.warehouse.current()), len(job.inbox.waiting())) == (
        DAY,
        1,
    )
    assert list_scratch_tables() == before


def test_legacy_mode_closes_versions_by_day_and_reports_every_version(
    spark, job, tmp_path
):
    # Bob's account was updated at noon, and Ann's was deleted from the source.
    accounts = [("acc2", None, "bob", HISTORY_START, at("12:00"))]
    source = write_tables(
        tmp_path / "later", SOURCE_TABLES | {ACCOUNTS.source: accounts}
    )
    write_inbox_files(tmp_path / "inbox", DAY, **make_daily_files(DAY))
    legacy_job = replace(
        job, system=open_exports(spark, source), close_by_day=True, legacy_report=True
    )
    release = legacy_job.run(DAY)
    assert_rows_equal(
        release.read(ACCOUNTS.history).drop("valid_to", "client"),
        [
            ("acc1", HISTORY_START, at("03-03 02:59:59"), "N"),
            ("acc1", at("03-03 03:00"), OPEN_END, "Y"),
            ("acc2", HISTORY_START, at("02-25 23:59:59"), "N"),
            ("acc2", at("12:00"), OPEN_END, "N"),
        ],
    )
    assert_rows_equal(read_reported_alerts(release), [(at("11:00"), "P2", "1")] * 2)


def test_cli_runs_daily_load_and_reports_rejection(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    source = write_tables(tmp_path / "source", SOURCE_TABLES)
    common_args = ["--warehouse", warehouse, "--source", source]
    daily_args = [
        "daily",
        *common_args,
        "--inbox",
        str(tmp_path / "inbox"),
        "--day",
        str(DAY),
    ]
    daily_args += ["--run-time", "2024-02-27T03:00:00"]
    assert cli.main(["bootstrap", *common_args]) == 0
    assert cli.main(daily_args) == cli.EXIT_REJECTED
    assert "0 terminals files" in capsys.readouterr().err

    write_inbox_files(tmp_path / "inbox", DAY, **make_daily_files(DAY))
    assert cli.main(daily_args) == 0
    assert_rows_equal(
        read_reported_alerts(Warehouse(spark, warehouse).current()),
        expected_alerts(DAY),
    )
    output = str(tmp_path / "result")
    assert (
        cli.main(["query", "fraud_passport", "--tables", warehouse, "--output", output])
        == 0
    )
    assert_rows_equal(spark.read.parquet(output).select("trans_id"), [("listed",)])
    count_sql = "SELECT count(*) AS alerts FROM rep_fraud"
    assert (
        cli.main(["sql", count_sql, "--warehouse", warehouse, "--output", f"{output}2"])
        == 0
    )
    assert_rows_equal(spark.read.parquet(f"{output}2"), [(2,)])


def test_cli_resyncs_and_lists_expired_release_files(spark, job, tmp_path, capsys):
    # Ann's second card was reassigned to Bob, but the source system set no update timestamp.
    cards = [*SOURCE_TABLES[CARDS.source][::2], ("card2 ", "acc2", HISTORY_START, None)]
    source = write_tables(tmp_path / "later", SOURCE_TABLES | {CARDS.source: cards})
    warehouse_args = ["--warehouse", job.warehouse.root.path]
    assert (
        cli.main(
            [
                "resync",
                *warehouse_args,
                "--source",
                source,
                "--run-time",
                str(at("03:00")),
            ]
        )
        == 0
    )
    versions = job.warehouse.current().read(CARDS.history).filter("card_num = 'card2 '")
    end_times = versions.select("account_num", "effective_to")
    assert_rows_equal(end_times, [("acc1", at("02:59:59")), ("acc2", OPEN_END)])

    assert cli.main(["expired", *warehouse_args, "--keep", "1"]) == 0
    assert "releases/00000001.json" in capsys.readouterr().out
    assert (
        cli.main(["status", "--warehouse", str(tmp_path / "mistyped")])
        == cli.EXIT_REJECTED
    )


def test_cli_lists_every_query_with_description(capsys):
    assert cli.main(["queries"]) == 0
    listed = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [name for name, *description in listed if description] == list(
        get_all_queries()
    )


@pytest.fixture
def combinings(monkeypatch):
    """Record calls to ``owner_periods``, which combines the card, account and client histories."""
    calls, original = [], rules.owner_periods

    def spy(histories):
        calls.append(histories)
        return original(histories)

    monkeypatch.setattr(rules, "owner_periods", spy)
    return calls


def write_two_days_of_files(inbox: Path) -> None:
    """Day two adds a late transaction and a blacklist entry that day one's report must ignore."""
    next_day_files = make_daily_files(NEXT_DAY)
    next_day_files["transactions"] = [
        line("late", "13:00", card="card3"),
        line("ann", "02-27 09:00"),
    ]
    next_day_files["passport_blacklist"] += ["2024-01-01 00:00:00;P1"]
    write_inbox_files(inbox, DAY, **make_daily_files(DAY))
    write_inbox_files(inbox, NEXT_DAY, **next_day_files)


def test_catch_up_computes_owner_periods_once_for_all_days(job, tmp_path, combinings):
    write_two_days_of_files(tmp_path / "inbox")
    assert_rows_equal(
        read_reported_alerts(job.catch_up()),
        [*expected_alerts(DAY), (at("02-27 09:00"), "P1", "1")],
    )
    assert len(combinings) == 1


def test_stored_owners_are_not_reused_for_earlier_days_or_changed_histories(
    spark, tmp_path
):
    rows = {
        CARDS.history: [("card1 ", "acc1", HISTORY_START, at("23:59:59"), "N")],
        FACT_TRANSACTIONS: [operation("t", "10:00")],
    }
    exports = open_exports(spark, write_tables(tmp_path, HISTORY_TABLES | rows))
    draft = create_sandbox_warehouse(exports).draft()
    blacklist = make_blacklist(spark, ("P1", None))
    for first_day in (NEXT_DAY, DAY):
        store_owners(draft, first_day)
        assert reporting.build_alerts_for_days(draft, blacklist, [DAY]).count() == 1
    draft.overwrite(CARDS.history, draft.read(CARDS.history).limit(0))
    assert reporting.build_alerts_for_days(draft, blacklist, [DAY]).count() == 0


def test_imported_fact_files_are_pruned_by_day(spark, tmp_path):
    rows = {
        FACT_TRANSACTIONS: [operation("dated", "10:00"), operation("undated", None)]
    }
    draft = create_sandbox_warehouse(
        open_exports(spark, write_tables(tmp_path, rows))
    ).draft()
    draft.note_export_days(FACT_TRANSACTIONS)
    release = draft.publish().warehouse.current()
    assert release.facts([NEXT_DAY]).inputFiles() == []
    assert_rows_equal(release.facts([DAY, NEXT_DAY]).select("trans_id"), [("dated",)])


def test_reload_reuses_stored_owners_and_excludes_later_days_from_report(
    job, tmp_path, combinings
):
    write_two_days_of_files(tmp_path / "inbox")
    job.catch_up()
    combinings.clear()
    write_inbox_files(
        tmp_path / "inbox", DAY, transactions=[line("listed", "11:30", card="card3")]
    )
    release = reload_day(job.inbox, job.warehouse, DAY)
    assert_rows_equal(
        read_reported_alerts(release),
        [(at("11:30"), "P2", "1"), (at("02-27 09:00"), "P1", "1")],
    )
    assert combinings == []
