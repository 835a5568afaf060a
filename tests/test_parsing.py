"""Tests for parsing raw text into typed values. Malformed values are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwarden.functions.file_names import (
    parse_file_day,
    file_day,
    folder_label,
    label_of_name,
)
from cardwarden.functions.parsing import parse_amount, parse_timestamp
from cardwarden.functions.times import day_start, epoch_seconds, hour_start
from cardwarden.ingest.transactions import get_accepted_lines, get_rejected_lines
from cardwarden.operators.frames import create_literal_df
from cardwarden.schemas import TRANSACTION_FILES
from tests.support.comparison import assert_rows_equal
from tests.support.small_bank import frame

AMOUNT_LIKE_PATTERN = r"[+-]?0{0,45}[0-9]{0,11}[,.]?[0-9]{0,45}"


def evaluate_expression(spark, expression, texts) -> dict:
    input_df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(input_df.select("text", expression).collect())


def test_parse_amount_rounds_valid_values_and_returns_null_for_invalid(spark):
    expected = {
        "1,005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "+7": Decimal(7),
        "999999999,994": Decimal("999999999.99"),
        "0" * 5000 + "2,5": Decimal("2.5"),
        "0," + "4" * 5000: Decimal("0.44"),
    } | dict.fromkeys(
        ["999999999,995", "9" * 5000, "x", "1e3", "1 000", ",5", "5,", "5\n", "٥"]
    )
    assert evaluate_expression(spark, parse_amount(F.col("text")), expected) == expected


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(st.from_regex(AMOUNT_LIKE_PATTERN, fullmatch=True), min_size=50))
def test_parse_amount_matches_python_decimal(spark, texts):
    def parse_with_decimal(text):
        if not re.fullmatch(r"[+-]?[0-9]+([,.][0-9]+)?", text):
            return None
        parsed = Decimal(text.replace(",", "."))
        rounded = parsed.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(200))
        return rounded if abs(rounded) < 10**9 else None

    expected = {text: parse_with_decimal(text) for text in texts}
    assert evaluate_expression(spark, parse_amount(F.col("text")), texts) == expected


def test_parse_timestamp_requires_valid_datetime_in_exact_format(spark):
    invalid = [
        "2023-02-29 10:00:00",
        "2024-02-29 24:00:00",
        "2024-2-29 10:00:00",
        "2024-02-29",
    ]
    invalid += ["2024-02-29T10:00:00", "2024-02-29 10:00:00.5", "0000-01-01 00:00:00"]
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)
    } | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, parse_timestamp(F.col("text")), expected) == expected
    )


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    input_df = create_literal_df(spark, [("2024-03-10 00:30:00",)], "text string")
    parsed_df = input_df.select(parse_timestamp(F.col("text")).alias("at"))
    midnight = datetime(2024, 3, 10)
    assert_rows_equal(
        parsed_df.select("at", day_start("at"), hour_start("at"), epoch_seconds("at")),
        [(datetime(2024, 3, 10, 0, 30), midnight, midnight, 1_710_030_600)],
    )


@pytest.mark.parametrize(
    ("name", "day"),
    [
        ("terminals_29022024.xlsx", date(2024, 2, 29)),
        ("v2_transactions_0103202499_2.txt", date(2024, 3, 1)),
        ("terminals_30022024_01032024.xlsx", None),
        ("terminals_01010000.xlsx", None),
        ("terminals_1032024.xlsx", None),
    ],
)
def test_python_and_spark_parse_the_same_file_day(spark, name, day):
    assert parse_file_day(name) == day
    assert evaluate_expression(spark, file_day("text"), [name]) == {name: day}


def test_python_and_spark_labels_match_and_preserve_file_day(spark):
    names = [
        "plain_01032024.txt",
        "",
        "x.backup",
        "x\n",
        "файл 29022024",
        "_31022024",
        "x" * 300,
    ]
    labels = evaluate_expression(spark, folder_label("text"), names)
    assert labels == {name: label_of_name(name) for name in names}
    assert (labels[names[0]], len(set(labels.values()))) == (names[0], len(names))
    for name, label in labels.items():
        assert (label_of_name(label), parse_file_day(label)) == (
            label,
            parse_file_day(name),
        )


def test_lines_are_accepted_or_rejected_with_first_validation_error(spark):
    valid_fields = [(" 2024-02-27 10:00:00", " 1,5 "), ("", None)]
    fields = [*valid_fields, ("soon", "x"), (None, "x"), (" ", "9" * 12)]
    rows = [
        ("f", line_no, " id ", *pair, "", None, "ok", "t")
        for line_no, pair in enumerate(fields)
    ]
    lines_df = frame(spark, TRANSACTION_FILES.raw, rows)
    assert_rows_equal(
        get_accepted_lines(lines_df).select(
            "line_no", "trans_id", "trans_date", "amt", "card_num"
        ),
        [
            (0, "id", datetime(2024, 2, 27, 10), Decimal("1.5"), None),
            (1, "id", None, None, None),
        ],
    )
    reasons = ["bad_date", "bad_amount", "amount_overflow"]
    expected_rejected = [(*row, reason, None) for row, reason in zip(rows[2:], reasons)]
    assert_rows_equal(get_rejected_lines(lines_df), expected_rejected)
