"""Tests for warehouse publishing and the shared scratch directory for intermediate tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cardwarden.functions.file_names import label_of_name
from cardwarden.functions.times import midnight
from cardwarden.schemas import (
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    INITIAL_WATERMARK,
    META_LOADING,
    QUARANTINE,
    REP_FRAUD,
    Table,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.scratch import materialize, shared_folder, short_lived_scratch
from cardwarden.sources.warehouse import ConcurrentPublishError, Warehouse, open_tables
from tests.support.comparison import assert_rows_equal
from tests.support.small_bank import DAY, at, frame


def listed(spark, *passport_nums):
    return frame(
        spark,
        FACT_BLACKLIST,
        [(passport_num, None, None) for passport_num in passport_nums],
    )


def alerts(spark, *times):
    rows = [
        (time, "P1", "A B C", "555", "1", midnight(time.date()))
        for time in map(at, times)
    ]
    return frame(spark, REP_FRAUD, rows)


def passports(release):
    return sorted(row.passport_num for row in release.read(FACT_BLACKLIST).collect())


def test_publishes_tables_and_watermarks_atomically_and_retains_old_releases(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    draft = warehouse.draft()
    draft.append(FACT_BLACKLIST, listed(spark, "P1"))
    draft.advance_mark(FACT_BLACKLIST, at("10:00"))
    assert passports(draft) == ["P1"]
    assert passports(warehouse.current()) == []
    assert warehouse.current().mark(FACT_BLACKLIST) == INITIAL_WATERMARK

    draft = draft.publish().draft()
    draft.overwrite(FACT_BLACKLIST, listed(spark, "P2"))
    draft.publish()
    assert [passports(release) for release in warehouse.releases()] == [
        ["P2"],
        ["P1"],
        [],
    ]
    watermarks_df = open_tables(spark, tmp_path).read(META_LOADING)
    assert_rows_equal(watermarks_df, [(FACT_BLACKLIST.name, "dwh", at("10:00"))])


def test_watermarks_never_decrease(spark, tmp_path):
    draft = Warehouse(spark, tmp_path).draft()
    for watermark in (at("10:00"), None, at("09:00")):
        draft.advance_mark(FACT_BLACKLIST, watermark)
    assert draft.mark(FACT_BLACKLIST) == at("10:00")


def test_concurrent_writes_to_same_table_reject_second_publish(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    first = warehouse.draft()
    second = warehouse.draft()
    first.append(FACT_BLACKLIST, listed(spark, "faster"))
    second.append(FACT_BLACKLIST, listed(spark, "slower"))
    first.publish()
    with pytest.raises(ConcurrentPublishError):
        second.publish()
    assert passports(warehouse.current()) == ["faster"]


def test_concurrent_writes_to_different_tables_both_publish(spark, tmp_path):
    first, second = (Warehouse(spark, tmp_path).draft() for _ in range(2))
    first.append(REP_FRAUD, alerts(spark, "10:00"))
    first.advance_mark(FACT_BLACKLIST, at("10:00"))
    second.append(FACT_BLACKLIST, listed(spark, "P1"))
    for job_name, draft in {"faster": first, "slower": second}.items():
        draft.notes[job_name] = "done"
        draft.publish(job=job_name)

    release = Warehouse(spark, tmp_path).current()
    assert (release.number, release.origin, len(release.notes)) == (
        2,
        {"job": "slower"},
        2,
    )
    assert (passports(release), release.read(REP_FRAUD).count()) == (["P1"], 1)
    assert release.mark(FACT_BLACKLIST) == at("10:00")


def test_concurrent_watermark_updates_conflict_only_on_same_table(spark, tmp_path):
    first, second, third = (Warehouse(spark, tmp_path).draft() for _ in range(3))
    first.advance_mark(FACT_TRANSACTIONS, at("10:00"))
    second.advance_mark(FACT_BLACKLIST, at("11:00"))
    third.advance_mark(FACT_BLACKLIST, at("12:00"))
    first.publish()
    second.publish()
    with pytest.raises(ConcurrentPublishError, match=FACT_BLACKLIST.name):
        third.publish()
    watermarks_df = open_tables(spark, tmp_path).read(META_LOADING).drop("dbname")
    assert_rows_equal(
        watermarks_df,
        [(FACT_TRANSACTIONS.name, at("10:00")), (FACT_BLACKLIST.name, at("11:00"))],
    )


def test_views_are_pinned_to_one_release_and_exclude_replaced_and_unpublished_rows(
    spark, tmp_path
):
    reader_session = spark.newSession()
    warehouse = Warehouse(spark, tmp_path)

    def create_report_draft(time):
        draft = warehouse.draft()
        draft.replace_partitions(REP_FRAUD, alerts(spark, time), [DAY])
        return draft

    create_report_draft("09:00").publish()
    create_report_draft("10:00").publish()
    pending_draft = create_report_draft("11:00")
    open_tables(reader_session, tmp_path).register_views()
    pending_draft.publish()
    assert_rows_equal(
        reader_session.sql("SELECT event_dt FROM rep_fraud"), [(at("10:00"),)]
    )
    assert_rows_equal(
        reader_session.sql("SELECT count(phone) FROM dim_clients_hist"), [(0,)]
    )


def test_replaces_partition_of_imported_report_without_duplicates(spark, tmp_path):
    alerts(spark, "02-25 09:00", "09:00").write.parquet(
        str(tmp_path / "old/rep_fraud.parquet")
    )
    draft = (
        Warehouse(spark, tmp_path / "new")
        .adopt(open_tables(spark, tmp_path / "old"))
        .draft()
    )
    draft.replace_partitions(REP_FRAUD, alerts(spark, "11:00"), [DAY])
    assert_rows_equal(
        draft.read(REP_FRAUD).select("event_dt"), [(at("02-25 09:00"),), (at("11:00"),)]
    )


def test_expired_paths_exclude_files_referenced_by_retained_releases(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for times in (["02-25 09:00", "09:00"], ["10:00"], ["11:00"]):
        draft = warehouse.draft()
        draft.replace_partitions(REP_FRAUD, alerts(spark, *times), [DAY])
        draft.publish()
    release_file, partition_dir = (
        Path(urlparse(path).path) for path in warehouse.expired_paths(keep=2)
    )
    assert (release_file.name, partition_dir.name) == ("00000001.json", f"day={DAY}")

    release_file.unlink()
    shutil.rmtree(partition_dir)
    assert [release.read(REP_FRAUD).count() for release in warehouse.releases()] == [
        2,
        2,
    ]
    assert not warehouse.expired_paths(keep=2)


def test_replace_partitions_handles_arbitrary_file_names(spark, tmp_path):
    def make_quarantine_df(line_no, *file_names):
        return frame(
            spark, QUARANTINE, [(name, line_no, *[None] * 9) for name in file_names]
        )

    file_names = ["a b+c%41=/*.txt", "файл" * 60, "007", "", "x.backup", "plain.txt"]
    draft = Warehouse(spark, tmp_path).draft()
    draft.append(QUARANTINE, make_quarantine_df(1, "kept", *file_names))
    draft.replace_partitions(
        QUARANTINE, make_quarantine_df(2, *file_names), map(label_of_name, file_names)
    )
    expected = [("kept", 1), *((name, 2) for name in file_names)]
    assert_rows_equal(draft.read(QUARANTINE).select("file_name", "line_no"), expected)


def test_reading_missing_table_raises_lookup_error(spark, tmp_path):
    with pytest.raises(LookupError, match="no table unheard_of"):
        open_tables(spark, tmp_path).read(Table("unheard_of", "id string"))


def test_materialize_writes_to_shared_scratch_directory(spark):
    (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(urlparse(file_uri).path).is_relative_to(
        urlparse(shared_folder(spark)).path
    )


def test_short_lived_scratch_removes_only_tables_created_in_its_scope(spark):
    def write_scratch_table() -> Path:
        (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        return Path(urlparse(file_uri).path)

    existing_path = write_scratch_table()
    with short_lived_scratch(spark):
        scoped_paths = [
            write_scratch_table(),
            *run_concurrently(spark, write_scratch_table),
        ]
    assert [
        path.exists() for path in (existing_path, *scoped_paths, write_scratch_table())
    ] == [True, False, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
