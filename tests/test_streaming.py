"""Tests for streaming jobs under restarts, batch replays and late-arriving data."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardwarden.schemas import (
    BLACKLIST_FILES,
    CLIENTS,
    FACT_TRANSACTIONS,
    QUARANTINE,
    TRANSACTION_FILES,
)
from cardwarden.sources.delimited import InvalidHeaderError
from cardwarden.sources.inbox import Inbox
from cardwarden.sources.tables import open_exports
from cardwarden.sources.warehouse import Warehouse, create_sandbox_warehouse
from cardwarden.streaming import alerts, loads, totals
from cardwarden.streaming.replay import replay
from tests.support.comparison import assert_rows_equal
from tests.support.plans import measure_row_counts
from tests.support.small_bank import (
    ALWAYS_VALID,
    DAY,
    HISTORY_TABLES,
    HISTORY_START,
    at,
    client,
    write_inbox_files,
    facts,
    frame,
    line,
    operation,
)
from tests.support.tables import write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    return create_sandbox_warehouse(
        open_exports(spark, write_tables(tmp_path / "tables", HISTORY_TABLES))
    )


def stream(job_factory, warehouse, *transactions):
    """Replay transactions in micro-batches, using the first character of each ID as the batch number."""
    batch_key = F.left("trans_id", F.lit(1))
    return replay(
        facts(warehouse.spark, *transactions), batch_key, job_factory, warehouse
    )


def test_late_transaction_merges_two_sessions_across_midnight(warehouse):
    release = stream(
        totals.card_sessions,
        warehouse,
        operation("1 earlier", "02-20 10:00"),
        operation("1 evening", "02-25 23:40"),
        operation("1 night", "00:40", result="REJECT"),
        operation("2 bridge", "00:10"),
        operation("2 apart", "01:10:01"),
    )
    assert_rows_equal(
        release.read(totals.CARD_SESSIONS).drop("card_num", "amount"),
        [
            (at("02-20 10:00"), at("02-20 10:00"), 1, 0),
            (at("02-25 23:40"), at("00:40"), 3, 1),
            (at("01:10:01"), at("01:10:01"), 1, 0),
        ],
    )


def test_hourly_totals_include_late_rows_and_ignore_duplicates(spark, warehouse):
    job = totals.terminal_hours(facts(spark))
    job.prepare(warehouse)
    duplicate_row = operation(None, "10:00")
    job.publish(
        warehouse,
        facts(spark, duplicate_row, duplicate_row, operation("b", "02-27 10:00")),
        0,
    )
    late_row = operation("late", "10:59:59", amt=5, result="REJECT")
    job.publish(warehouse, facts(spark, duplicate_row, late_row), 1)
    assert_rows_equal(
        totals.read_hourly_totals(warehouse.current()).drop("terminal"),
        [(at("10:00"), 2, 1, Decimal(15)), (at("02-27 10:00"), 1, 0, Decimal(10))],
    )


def publish(job, warehouse, batch_id, *transactions):
    job.prepare(warehouse)
    job.publish(warehouse, facts(warehouse.spark, *transactions), batch_id)
    return warehouse.current()


def folders(release, table):
    return set(release.location(table).folders)


def test_hourly_totals_are_appended_and_periodically_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(totals, "ADDITIONS_PER_FOLD", 3)
    job = totals.terminal_hours(facts(spark))
    releases = [
        publish(job, warehouse, n, operation(str(n), "10:00")) for n in range(3)
    ]
    first, second, third = (
        folders(release, totals.TERMINAL_HOURS) for release in releases
    )
    assert first < second and len(third) == 1
    assert_rows_equal(
        totals.read_hourly_totals(releases[-1]),
        [("north", at("10:00"), 3, 0, Decimal(30))],
    )


def test_late_row_rewrites_only_the_affected_session_partition(spark, warehouse):
    job = totals.card_sessions(facts(spark))
    daily_transactions = (operation("t", f"02-{day} 10:00") for day in range(10, 27))
    before = publish(job, warehouse, 0, *daily_transactions)
    publish(job, warehouse, 1)
    after = publish(
        job, warehouse, 2, operation("t", "02-12 09:30"), operation("t", "02-14 09:29")
    )
    rewritten = folders(before, totals.CARD_SESSIONS) - folders(
        after, totals.CARD_SESSIONS
    )
    assert [folder.rpartition("/")[2] for folder in rewritten] == ["day=2024-02-12"]
    assert_rows_equal(
        after.read(totals.CARD_SESSIONS).groupBy("operations").count(),
        [(1, 17), (2, 1)],
    )


def test_new_ids_are_detected_without_shuffling_existing_rows(
    spark_at_scale, data_dir, tmp_path
):
    spark = spark_at_scale
    warehouse = create_sandbox_warehouse(open_exports(spark, str(data_dir / "sf0.01")))
    existing_df = warehouse.current().facts().dropna(subset="trans_id")
    ids = ["!", existing_df.first().trans_id, "~"]
    lines_df = frame(
        spark, TRANSACTION_FILES.raw, [("f", 2, key, *[None] * 6) for key in ids]
    )
    job = loads.new_transactions(lines_df)
    job.prepare(warehouse)
    row_counts = measure_row_counts(
        spark, lambda: job.publish(warehouse, lines_df, 0), tmp_path / "logs"
    )
    assert row_counts["read"] > 10_000 and row_counts["shuffled"] < 50
    assert_rows_equal(
        warehouse.current().read(loads.NEW_TRANSACTIONS).select("trans_id"), zip("!~")
    )


@pytest.mark.parametrize(
    "job_for, table",
    [
        (alerts.document_alerts, alerts.CARD_DOCUMENTS),
        (alerts.city_hops, alerts.CARD_PASSPORTS),
    ],
)
def test_card_owner_lookup_is_recomputed_only_when_history_changes(
    spark, warehouse, job_for, table
):
    job = job_for(facts(spark))
    first, second = (
        publish(job, warehouse, n, operation("t", f"02-2{n} 10:00")) for n in (0, 1)
    )
    draft = warehouse.draft()
    expired_clients = [client(valid_to=HISTORY_START) + ALWAYS_VALID]
    draft.overwrite(CLIENTS.history, frame(spark, CLIENTS.history, expired_clients))
    draft.publish()
    third = publish(job, warehouse, 2, operation("late", "10:00"))
    assert first.location(table) == second.location(table) != third.location(table)
    assert_rows_equal(third.read(table).select("card_num"), [("card1",), ("card2",)])


def test_city_hop_is_detected_across_restart(warehouse):
    release = stream(
        alerts.city_hops,
        warehouse,
        operation("1 a", "23:10", "south"),
        operation("1 b", "23:30", "north"),
        operation("2 c", "02-27 00:29:59", "south"),
    )
    hops_df = release.read(alerts.CITY_HOPS).select("trans_id", "next_dt")
    assert_rows_equal(hops_df, [("1 a", at("23:30")), ("1 b", at("02-27 00:29:59"))])


def test_city_hops_raises_when_days_arrive_out_of_order(warehouse):
    with pytest.raises(
        StreamingQueryException, match="2024-02-25 arrived after 2024-02-26"
    ):
        stream(
            alerts.city_hops,
            warehouse,
            operation("1", "10:00"),
            operation("2", "02-25 10:00"),
        )


def test_stateful_stream_recovers_from_crashes_before_and_after_publish(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    source_dir = str(tmp_path / "feed")

    def append_blacklist_entry(file_name, entry_time):
        lines_df = frame(
            spark, BLACKLIST_FILES.raw, [(file_name, 2, str(at(entry_time)), "P1")]
        )
        lines_df.write.mode("append").parquet(source_dir)

    def store_then_fail(draft, batch):
        job.store(draft, batch)
        raise OSError("made-up failure before publishing")

    append_blacklist_entry("27022024", "09:00")
    job = loads.blacklist_status(
        spark.readStream.schema(BLACKLIST_FILES.raw.schema).parquet(source_dir)
    )
    with pytest.raises(StreamingQueryException):
        replace(job, store=store_then_fail).run(warehouse)
    assert_rows_equal(warehouse.current().read(loads.BLACKLIST_STATUS), [])

    job.run(warehouse)
    release_number = warehouse.current().number
    # Without its checkpoint commit file, Spark treats the batch as incomplete and replays it.
    for commit_file in list(tmp_path.glob("warehouse/streams/*/commits/*")):
        commit_file.unlink()
    job.run(warehouse)
    assert warehouse.current().number == release_number

    append_blacklist_entry("26022024", "12:00")
    job.run(warehouse)
    status_df = warehouse.current().read(loads.BLACKLIST_STATUS)
    assert_rows_equal(status_df, [("P1", at("12:00"), DAY, date(2024, 2, 27))])


def test_files_are_loaded_exactly_once_then_archived_and_backups_are_skipped(
    spark, tmp_path
):
    folder = tmp_path / "inbox"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = Inbox(spark, folder)
    write_inbox_files(folder, DAY, ".txt.backup", transactions=[line("old", "09:00")])
    write_inbox_files(
        folder,
        DAY,
        transactions=[line("a", "10:00"), line("garbled", "10:01", amt="x")],
    )
    write_inbox_files(folder, DAY, "_2.txt", transactions=[line("b", "11:00")])
    (folder / "archive").write_text(
        "a file where the archive should be, so that archiving fails"
    )
    with pytest.raises(Exception, match="archive"):
        loads.load_arrived_files(inbox, warehouse, files_per_batch=1)
    assert len(inbox.waiting()) == 2

    (folder / "archive").unlink()
    write_inbox_files(
        folder, DAY, "_3.csv", transactions=[line("c", "12:00"), line("a", "10:00")]
    )
    loads.load_arrived_files(inbox, warehouse)
    release = warehouse.current()
    stored_df = release.read(FACT_TRANSACTIONS).select("trans_id", "line_no")
    assert_rows_equal(stored_df, [("a", 2), ("b", 2), ("c", 2), ("a", 3)])
    assert_rows_equal(
        release.read(QUARANTINE).select("trans_id", "line_no"), [("garbled", 3)]
    )
    assert (len(inbox.waiting()), len(inbox.archived())) == (0, 3)


def test_streaming_load_rejects_file_with_reordered_columns(spark, warehouse, tmp_path):
    header = "trans_id;trans_date;card_num;amt;oper_type;oper_result;terminal\n"
    (tmp_path / "transactions_26022024.txt").write_text(header)
    with pytest.raises(InvalidHeaderError):
        loads.load_arrived_files(Inbox(spark, tmp_path), warehouse)


def test_sessionization_shuffles_once_and_preaggregates_hot_card_by_time_bucket(
    spark_at_scale, tmp_path
):
    spark = spark_at_scale
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    job = totals.card_sessions(facts(spark))
    batch = [operation("t", "10:00", card=str(card)) for card in range(1000)]
    batch += [operation("t", "10:00", card="hot", result="REJECT")] * 1000
    row_counts = measure_row_counts(
        spark, lambda: publish(job, warehouse, 0, *batch), tmp_path / "logs"
    )
    assert row_counts["shuffled"] < 2000
    release = publish(
        job, warehouse, 1, operation("t", "10:30", card="hot", result=None)
    )
    sessions_df = release.read(totals.CARD_SESSIONS).select(
        "operations", "rejects", "amount"
    )
    assert_rows_equal(
        sessions_df, [(1001, 1000, Decimal(10010)), *[(1, 0, Decimal(10))] * 1000]
    )
