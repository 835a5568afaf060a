"""Tests for card fraud patterns, alert cases and ingestion checks against hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal
from math import sqrt

from cardwarden.fraud import (
    card_patterns,
    casework,
    compromise,
    documents,
    rules,
    travel,
)
from cardwarden.ingest import controls
from cardwarden.operators import sizing
from cardwarden.schemas import BLACKLIST_FILES, OPEN_END, TRANSACTION_FILES
from tests.support.comparison import assert_rows_equal
from tests.support.small_bank import (
    ALWAYS_VALID,
    DAY,
    HISTORY_START,
    at,
    make_blacklist,
    client,
    facts,
    frame,
    histories,
    line,
    operation,
)


def make_amount_guessing_rows(
    card: str, success_time: str, amounts=(40, 30, 20, 10)
) -> list[tuple]:
    """Return three declined transactions starting at 10:00, followed by a successful one."""
    attempts = zip(
        ["10:00", "10:01", "10:02", success_time], amounts, ["REJECT"] * 3 + ["SUCCESS"]
    )
    return [
        operation("t", time, "atm", card, amount, result)
        for time, amount, result in attempts
    ]


def test_amount_guessing_requires_strictly_decreasing_amounts_within_twenty_minutes(
    spark,
):
    attempts = make_amount_guessing_rows(
        "in time", "10:20"
    ) + make_amount_guessing_rows("too slow", "10:20:01")
    attempts += make_amount_guessing_rows("level", "10:03", amounts=(40, 30, 30, 10))
    result_df = card_patterns.detect_amount_guessing(facts(spark, *attempts))
    assert_rows_equal(
        result_df.select("card_num", "first_dt"), [("in time", at("10:00"))]
    )


def test_high_velocity_window_excludes_ten_minute_boundary(spark):
    transactions = [
        operation("t", time, card=card)
        for card, last_time in {
            "rapid": "02-27 00:04:59",
            "calm": "02-27 00:05",
        }.items()
        for time in ("23:55", "23:56", "23:56", "23:58", "02-27 00:01", last_time)
    ]
    result_df = card_patterns.detect_high_velocity(facts(spark, *transactions))
    assert_rows_equal(result_df, [("rapid", at("02-27 00:04:59"), 5, 0, Decimal(50))])


def test_multi_city_window_excludes_one_hour_boundary(spark):
    visits = {
        "22:00": "north",
        "23:00": "south",
        "23:30": "south",
        "02-27 00:29:59": "north",
    }
    transactions_df = facts(
        spark, *(operation("t", *visit) for visit in visits.items())
    )
    result_df = travel.find_multi_city_windows(transactions_df, histories(spark))
    assert_rows_equal(result_df, [("P1", at("02-27 00:29:59"), 2)])


def test_alerts_exactly_one_day_apart_share_a_case(spark):
    times = ["02-20 10:00", "02-21 10:00", "02-22 10:00:01"]
    transactions_df = facts(spark, *(operation(time, time) for time in times))
    alerts_df = rules.alerts(
        transactions_df, histories(spark), make_blacklist(spark, ("P1", None))
    )
    first, second, third = map(at, times)
    result_df = casework.group_alerts_into_cases(alerts_df).select(
        "case_start", "case_end", "alerts"
    )
    assert_rows_equal(result_df, [(first, second, 2), (third, third, 1)])


def test_document_expiry_window_includes_today_through_day_thirty(spark):
    expiry_dates = {
        str(days): at("00:00") + timedelta(days) for days in (-1, 0, 30, 31)
    }
    clients = [
        client(name, valid_to=expiry) + ALWAYS_VALID
        for name, expiry in expiry_dates.items()
    ]
    result_df = documents.find_expiring_documents(
        facts(spark), histories(spark, clients=clients), DAY
    )
    assert_rows_equal(result_df.select("client_id", "cards"), [("0", 0), ("30", 0)])


def test_every_visited_terminal_is_scored_by_subsequently_compromised_cards(spark):
    visits = [operation("t", "09:00", "skimmer", card) for card in ("a", "b")]
    visits += [operation("t", "09:00", "shop", card) for card in ("a", "c", "d")]
    visits += [operation("t", "11:00", "afterwards", card) for card in ("a", "c")]
    fraud_rows = make_amount_guessing_rows("a", "10:03") + make_amount_guessing_rows(
        "b", "10:03"
    )
    # Three of the nine card-terminal visits precede fraud on the card.
    assert_rows_equal(
        compromise.score_common_points_of_compromise(
            facts(spark, *visits, *fraud_rows)
        ),
        [
            ("skimmer", 2, 2, 2 / 3, (2 - 2 / 3) / sqrt(2 / 3)),
            ("shop", 3, 1, 1.0, 0.0),
            ("afterwards", 2, 0, 2 / 3, -sqrt(2 / 3)),
            ("atm", 2, 0, 2 / 3, -sqrt(2 / 3)),
        ],
    )
    assert_rows_equal(
        compromise.score_common_points_of_compromise(facts(spark, visits[0])),
        [("skimmer", 1, 0, 0.0, 0.0)],
    )


def test_cash_outs_are_detected_within_three_days_of_phone_change_but_not_name_change(
    spark,
):
    clients = [
        (*client(), HISTORY_START, at("02-10 11:59:59"), "N"),
        (*client(phone="777"), at("02-10 12:00"), at("02-20 11:59:59"), "N"),
        (*client(phone="777", patronymic="D"), at("02-20 12:00"), OPEN_END, "N"),
    ]

    def make_withdrawal(time: str, result: str = "SUCCESS") -> tuple:
        return "t", at(time), "card2", "WITHDRAW", Decimal(10), result, "north"

    times = [
        "02-10 11:59:59",
        "02-10 12:00",
        "02-13 11:59:59",
        "02-13 12:00",
        "02-20 13:00",
    ]
    excluded_rows = [
        make_withdrawal("02-11 10:00", "REJECT"),
        operation("payment", "02-11 10:00"),
    ]
    transactions_df = facts(spark, *map(make_withdrawal, times * 2), *excluded_rows)
    result_df = compromise.detect_cash_outs(
        transactions_df, histories(spark, clients=clients)
    )
    assert_rows_equal(
        result_df, [("ann", at("02-10 12:00"), 2, Decimal(20), at("02-10 12:00"))]
    )


def test_use_after_deletion_ends_when_active_version_starts(spark):
    cards = [("card1 ", "acc1", at("10:00"), OPEN_END, "Y")]
    cards += [("card1 ", "acc1", at("12:00"), OPEN_END, "N")]
    terminals = [("south", "POS", "South", "", at("11:00"), OPEN_END, "Y")]
    transactions_df = facts(
        spark,
        operation("before", "09:59:59", "south"),
        operation("deleted", "10:00"),
        operation("refused", "11:59:59", result="REJECT"),
        operation("card is back", "12:00", "south"),
    )
    history_tables = histories(spark, cards=cards, terminals=terminals)
    assert_rows_equal(
        compromise.detect_use_after_deletion(transactions_df, history_tables),
        [
            ("card", "card1", 2, 10, at("11:59:59")),
            ("terminal", "south", 1, 10, at("12:00")),
        ],
    )


def test_passport_is_withdrawn_only_if_missing_from_latest_blacklist(spark):
    snapshots = {
        "24022024": ["P1", "P2", "P3"],
        "25022024": ["P1"],
        "26022024": ["P2"],
        "x": ["P1"],
    }
    rows = [
        (name, 2, None, passport) for name in snapshots for passport in snapshots[name]
    ]
    clients_df = histories(spark).clients
    result_df = controls.find_withdrawn_passports(
        frame(spark, BLACKLIST_FILES.raw, rows), clients_df
    )
    expected = [("P1", date(2024, 2, 25), 1), ("P3", date(2024, 2, 24), 0)]
    assert_rows_equal(result_df.select("passport_num", "last_day", "holders"), expected)


def test_delivery_delays_use_calendar_days_and_accepted_lines_only(spark):
    lines = [
        line("t", time)
        for time in ("00:00", "23:59:59", "02-25 23:59:59", "02-06 12:00")
    ]
    lines += [
        line("garbled", "02-25 10:00", amt="x"),
        "undated;;10,00;card1;PAYMENT;SUCCESS;n",
    ]
    rows = [("transactions_26022024.txt", 2, *text.split(";")) for text in lines]
    result_df = controls.summarize_delivery_delays(
        frame(spark, TRANSACTION_FILES.raw, rows)
    )
    assert_rows_equal(
        result_df, [(DAY, 0, 2, 20, 0.5), (DAY, 1, 1, 10, 0.75), (DAY, 20, 1, 10, 1.0)]
    )


def test_multi_city_partition_count_scales_with_row_count(spark_at_scale, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_SORT", 3)
    rows = [
        operation("t", "10:00"),
        operation("t", "10:30", "south"),
        operation("t", "11:30"),
    ]
    result_df = travel.find_multi_city_windows(
        facts(spark_at_scale, *rows * 20), histories(spark_at_scale)
    )
    assert_rows_equal(result_df, [("P1", at("10:30"), 2)])
    assert result_df.rdd.getNumPartitions() == 20
