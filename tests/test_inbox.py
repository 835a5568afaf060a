"""Tests for inbox file discovery, reading, landing and archiving. Malformed values are synthetic."""

from datetime import date
from itertools import product
from zipfile import ZipFile

import pytest

from cardwarden.functions.file_names import parse_file_day, label_of_name
from cardwarden.ingest.loading import (
    load_blacklist_files,
    load_transaction_files,
    upsert_transaction_lines,
)
from cardwarden.schemas import (
    BLACKLIST_FILES,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    QUARANTINE,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    UNSPLIT_LINE_COLUMN,
)
from cardwarden.sources.delimited import (
    MAX_LINES_PER_ROW,
    UnreadableFileError,
    InvalidHeaderError,
)
from cardwarden.sources.inbox import Inbox, read_lines, trial_inbox
from cardwarden.sources.warehouse import Warehouse
from cardwarden.streaming.loads import load_arrived_files
from tests.support.comparison import assert_rows_equal
from tests.support.small_bank import DAY, at, write_inbox_files, frame, line, operation

SPECIAL_CHARS = 'я ;"\\\n\r\t#\x00\ufeff\uffff\U0001d400'


def blacklist_lines(spark, folder):
    return read_lines(spark, BLACKLIST_FILES, Inbox(spark, folder).waiting())


def terminal_lines(spark, folder):
    lines_df = read_lines(spark, TERMINAL_FILES, Inbox(spark, folder).waiting())
    return lines_df.select("line_no", "terminal_id", "terminal_address")


def test_inbox_discovers_files_by_prefix_and_skips_backups(spark, tmp_path):
    names = [
        "transaction_01032024.csv",
        "terminals.txt",
        "terminals_1.txt.backup",
        "notes.txt",
    ]
    for name in names:
        (tmp_path / name).touch()
    actual = [
        (file.kind.name, file.name, file.day)
        for file in Inbox(spark, tmp_path).waiting()
    ]
    assert actual == [
        ("terminals", names[1], None),
        ("transactions", names[0], date(2024, 3, 1)),
    ]


def test_columns_are_resolved_by_name_or_alias_with_positional_fallback(
    spark, tmp_path
):
    files = {
        "passport_blacklist_a b+.txt": '\ufeffPassport_Num;note;"entry_dt"\r\nP1;x;first\r\n',
        "passport_blacklist_alias.txt": 'passport;date\n"P;2"; second\n',
        "passport_blacklist_own.txt": "when;which\nthird;P3\ncut\n",
        "passport_blacklist_empty.txt": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    names = list(files)
    assert_rows_equal(
        blacklist_lines(spark, tmp_path),
        [
            (names[0], 2, "first", "P1"),
            (names[1], 2, " second", "P;2"),
            (names[2], 2, "third", "P3"),
            (names[2], 3, "cut", None),
        ],
    )


@pytest.mark.parametrize(
    "header", ["passport_num;when", "one", "", "date;date;passport"]
)
def test_ambiguous_header_is_rejected(spark, tmp_path, header):
    (tmp_path / "passport_blacklist.txt").write_text(f"{header}\na;b\n")
    with pytest.raises(InvalidHeaderError, match="passport_blacklist"):
        blacklist_lines(spark, tmp_path)


def test_excel_workbook_is_rejected_with_specific_error(spark, tmp_path):
    with ZipFile(tmp_path / "passport_blacklist_01032024.xlsx", "w") as workbook:
        workbook.writestr("xl/workbook.xml", "<workbook/>")
    with pytest.raises(InvalidHeaderError, match="workbook"):
        blacklist_lines(spark, tmp_path)


def test_line_numbers_are_continuous_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    write_inbox_files(
        tmp_path, DAY, passport_blacklist=[f"{line_no};x" for line_no in range(2, 3000)]
    )
    lines_df = blacklist_lines(session, tmp_path).select("line_no", "entry_dt")
    assert_rows_equal(lines_df, [(line_no, str(line_no)) for line_no in range(2, 3000)])


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_multiline_fields_are_parsed_across_input_splits(request, session, tmp_path):
    base_session = request.getfixturevalue(session)
    session = base_session.newSession()
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    session.conf.set(conf_key, base_session.conf.get(conf_key))
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    rows = [f't{n};POS;North;"{n} Main St\n\n""B""; floor 2"' for n in range(200)]
    write_inbox_files(tmp_path, DAY, terminals=[*rows, 'last;POS;South;at the "Mill"'])
    expected = [
        (2 + 3 * n, f"t{n}", f'{n} Main St\n\n"B"; floor 2') for n in range(200)
    ]
    assert_rows_equal(
        terminal_lines(session, tmp_path), [*expected, (602, "last", 'at the "Mill"')]
    )


@pytest.mark.parametrize(
    "flawed, following",
    [
        ("t2;POS;South;2 Main St; hall B", 1),
        ('t2;POS;South;"2 St', 1),
        ('"t2', MAX_LINES_PER_ROW),
    ],
)
def test_terminal_file_with_extra_field_or_unclosed_quote_is_rejected(
    spark, tmp_path, flawed, following
):
    write_inbox_files(
        tmp_path,
        DAY,
        terminals=["t1;POS;North;x", flawed, *["t3;POS;North;y"] * following],
    )
    with pytest.raises(UnreadableFileError, match="line 3 of terminals_26022024.txt"):
        terminal_lines(spark, tmp_path)


@pytest.mark.parametrize("streamed", [False, True])
def test_malformed_transaction_lines_are_quarantined_verbatim(
    spark, tmp_path, streamed
):
    malformed = [
        line("a", "10:00", amt="12;50"),
        '"' + line("b", "10:00"),
        "c;cut",
        '"d',
    ]
    malformed += [line('e"', "10:00"), line("f", "10:00") + ";"]
    valid = [line('"g;""h"', "10:00"), "", line("i", "10:00", terminal='5" wide')]
    write_inbox_files(tmp_path / "inbox", DAY, transactions=malformed + valid)
    inbox = Inbox(spark, tmp_path / "inbox")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    if streamed:
        load_arrived_files(inbox, warehouse)
    draft = warehouse.draft()
    if not streamed:
        load_transaction_files(draft, inbox.waiting())
    quarantined_df = draft.read(QUARANTINE).select(
        "line_no", UNSPLIT_LINE_COLUMN, "reason"
    )
    assert_rows_equal(
        quarantined_df, [(*row, "bad_line") for row in enumerate(malformed, start=2)]
    )
    stored_df = draft.read(FACT_TRANSACTIONS).select("line_no", "trans_id", "terminal")
    assert_rows_equal(stored_df, [(8, 'g;"h', "north"), (10, "i", '5" wide')])


def test_part_file_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "passport_blacklist_x").mkdir()
    text = "passport_num;line_no;note;date;file_name\nP1;7;unused;then;sent.txt\n"
    (tmp_path / "passport_blacklist_x" / "part-0.csv").write_text(text)
    assert_rows_equal(blacklist_lines(spark, tmp_path), [("sent.txt", 7, "then", "P1")])

    swapped = text.replace("note;date", "date;note")
    (tmp_path / "passport_blacklist_x" / "part-1.csv").write_text(swapped)
    with pytest.raises(Exception, match="header does not conform"):
        blacklist_lines(spark, tmp_path).collect()


def test_landed_lines_round_trip_losslessly(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    values = [(None, None), *zip([None, *texts], [*texts, None])]
    names = [
        "passport_blacklist_01032024.xlsx",
        "список [1]/%41.backup",
        "_a@b 02032024",
        "",
    ]
    rows = [(names[i % 4], 7 * i, *pair) for i, pair in enumerate(values)]
    lines_df = frame(spark, BLACKLIST_FILES.raw, rows).repartition(3)
    inbox = trial_inbox(spark, {BLACKLIST_FILES: lines_df})
    actual = sorted((file.name, file.day) for file in inbox.waiting())
    assert actual == sorted(
        (label_of_name(name), parse_file_day(name)) for name in names
    )
    assert_rows_equal(blacklist_lines(spark, inbox.folder.path), rows)


def test_archive_never_overwrites_and_preserves_source_file_names(spark, tmp_path):
    inbox = Inbox(spark, tmp_path)
    for passport in ("first", "second"):
        write_inbox_files(tmp_path, DAY, passport_blacklist=[f";{passport}"])
        inbox.archive(inbox.waiting())
    name = "passport_blacklist_26022024.txt"
    assert (tmp_path / "archive" / f"{name}.backup").exists()
    assert_rows_equal(
        read_lines(spark, BLACKLIST_FILES, inbox.archived()), [(name, 2, None, "first")]
    )
    assert_rows_equal(blacklist_lines(spark, tmp_path), [(name, 2, None, "second")])


def test_reloading_transaction_file_replaces_its_rows(spark, tmp_path):
    draft = Warehouse(spark, tmp_path / "warehouse").draft()
    inbox = Inbox(spark, tmp_path / "inbox")
    for amount in ("x", "2,50"):
        lines = [line("a", "10:00"), line("b", "11:00", amt=amount)]
        write_inbox_files(tmp_path / "inbox", DAY, transactions=lines)
        load_transaction_files(draft, inbox.waiting())
    assert_rows_equal(
        draft.read(FACT_TRANSACTIONS).select("line_no", "trans_id"),
        [(2, "a"), (3, "b")],
    )
    assert_rows_equal(draft.read(QUARANTINE), [])
    assert draft.read(TRANSACTION_FILES.staging).count() == 2


def test_upsert_updates_by_id_and_is_idempotent(spark, tmp_path):
    draft = Warehouse(spark, tmp_path).draft()
    existing_rows = [
        ("old", 2, *operation(trans_id, "09:00")) for trans_id in ("a", "a", "b", None)
    ]
    draft.append(FACT_TRANSACTIONS, frame(spark, FACT_TRANSACTIONS, existing_rows))
    lines = [
        line("a", "10:00"),
        line("a", "11:00"),
        line("b", "12:00", amt="x"),
        line("", "13:00"),
    ]
    incoming_rows = [
        ("new", line_no, *text.split(";")) for line_no, text in enumerate(lines)
    ]
    for _ in range(2):
        upsert_transaction_lines(
            draft, frame(spark, TRANSACTION_FILES.raw, incoming_rows)
        )
        merged_df = draft.facts().select("trans_id", "trans_date")
        assert_rows_equal(merged_df, [("a", at("11:00")), ("b", at("09:00"))])
        reasons_df = draft.read(QUARANTINE).select("file_name", "reason")
        assert_rows_equal(
            reasons_df, [("old", "no_id"), ("new", "no_id"), ("new", "bad_amount")]
        )


def test_incremental_upsert_rewrites_only_files_with_matching_ids(spark, tmp_path):
    releases = [Warehouse(spark, tmp_path).current()]
    for name, ids in {"first": "ab", "second": "cd", "third": "de"}.items():
        rows = [(name, 2, *line(trans_id, "10:00").split(";")) for trans_id in ids]
        draft = releases[-1].draft()
        upsert_transaction_lines(draft, frame(spark, TRANSACTION_FILES.raw, rows))
        releases.append(draft.publish())
    written_df = releases[-1].read_apart_from(releases[-2], FACT_TRANSACTIONS)
    expected = [("c", "second"), ("d", "third"), ("e", "third")]
    assert_rows_equal(written_df.select("trans_id", "file_name"), expected)
    assert_rows_equal(releases[-1].facts().select("trans_id"), zip("abcde"))


def test_blacklisted_passport_is_never_duplicated_or_updated(spark, tmp_path):
    draft = Warehouse(spark, tmp_path / "warehouse").draft()
    inbox = Inbox(spark, tmp_path / "inbox")
    duplicate_entries = [f"{at('12:00')};P1", f"{at('11:00')}; P1 "]
    write_inbox_files(tmp_path / "inbox", DAY, passport_blacklist=duplicate_entries)
    load_blacklist_files(draft, inbox.waiting())
    next_day = date(2024, 2, 27)
    write_inbox_files(
        tmp_path / "inbox",
        next_day,
        passport_blacklist=[f"{at('01:00')};P1", "soon;P2"],
    )
    load_blacklist_files(draft, inbox.waiting())
    assert_rows_equal(
        draft.read(FACT_BLACKLIST), [("P1", at("11:00"), DAY), ("P2", None, next_day)]
    )
