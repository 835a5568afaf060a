"""Assertions for queries without one exact answer. Each takes a result and its input folder."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa

from cardwarden.statements import statement
from tests.support.by_hand import run_sql
from tests.support.comparison import diff_rows, collect_rows


def area_under_curve(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def active_cards_are_close(result: pa.Table, folder: str) -> None:
    exact = {row[:2]: row for row in run_sql(folder, statement("exact_active_cards"))}
    estimates = collect_rows(result)
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    for column in (2, 3):
        pairs = [(row[column], exact[row[:2]][column]) for row in estimates]
        assert all(
            abs(estimate - actual) <= max(0.15 * actual, 3)
            for estimate, actual in pairs
        )
        close_count = sum(
            abs(estimate - actual) <= max(0.05 * actual, 2)
            for estimate, actual in pairs
        )
        assert close_count >= 0.95 * len(pairs)


def quantiles_are_close(result: pa.Table, folder: str) -> None:
    sql = """SELECT trans_date::DATE, oper_type, list(amt ORDER BY amt) FROM fact_transactions
             WHERE trans_date IS NOT NULL AND amt IS NOT NULL GROUP BY ALL"""
    groups = {
        (day, oper_type): amounts for day, oper_type, amounts in run_sql(folder, sql)
    }
    assert Counter(row[:2] for row in collect_rows(result)) == Counter(groups.keys())
    for day, oper_type, count, *quantiles in collect_rows(result):
        amounts = groups[day, oper_type]
        assert count == len(amounts)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert value in amounts
            assert bisect_left(amounts, value) <= (probability + 0.002) * count + 1
            assert bisect_right(amounts, value) >= (probability - 0.002) * count - 1


def busiest_keys_are_found(result: pa.Table, folder: str) -> None:
    sql = """SELECT trans_date::DATE, card_num, terminal FROM fact_transactions
             WHERE trans_date IS NOT NULL"""
    facts = run_sql(folder, sql)
    daily_totals = Counter(day for day, *_ in facts)
    exact = Counter(
        (day, key_type, key)
        for day, *keys in facts
        for key_type, key in zip(("card", "terminal"), keys)
        if key is not None
    )
    reported = {row[:3]: row[3:] for row in collect_rows(result)}
    assert len(reported) == result.num_rows
    heavy_hitters = {
        key for key, count in exact.items() if count >= 0.002 * daily_totals[key[0]]
    }
    assert heavy_hitters <= reported.keys()
    for key, (estimate, total) in reported.items():
        assert total == daily_totals[key[0]]
        assert exact[key] >= 0.001 * total
        assert abs(estimate - exact[key]) <= 0.001 * total


def assert_decline_prediction_quality(result: pa.Table, folder: str) -> None:
    sql = f"""SELECT trans_id, trans_date, card_num, (oper_result = 'REJECT')::INT
              FROM (SELECT DISTINCT * FROM fact_transactions)
              WHERE oper_result IN ('REJECT', 'SUCCESS')
                AND trans_date >= (SELECT report_day - INTERVAL 6 DAY
                                   FROM ({statement("table_marks")}))"""
    assert not diff_rows(
        (row[:4] for row in collect_rows(result)), run_sql(folder, sql)
    )
    labels = result["label"].to_numpy()
    scores = result["score"].to_numpy()
    assert ((scores >= 0) & (scores <= 1)).all()
    if len(labels) > 5000:
        assert area_under_curve(labels, scores) >= 0.64
        assert abs(scores.mean() - labels.mean()) <= 0.02


def assert_segments_are_compact(result: pa.Table, folder: str) -> None:
    expected = run_sql(folder, statement("card_usage_features"))
    assert not diff_rows((row[:4] for row in collect_rows(result)), expected)
    cards = result.to_pandas().set_index("card_num")
    segment = cards.pop("segment")
    assert set(segment) <= {0, 1, 2, 3}
    if len(cards) >= 100:
        scaled = (cards - cards.mean()) / cards.std()
        residuals = scaled - scaled.groupby(segment).transform("mean")
        assert (residuals**2).sum().sum() <= 0.45 * (scaled**2).sum().sum()


def assert_forecast_beats_seasonal_naive(result: pa.Table, folder: str) -> None:
    sql = "SELECT date_trunc('hour', trans_date) FROM (SELECT DISTINCT * FROM fact_transactions)"
    counts = Counter(hour for (hour,) in run_sql(folder, sql))
    start = run_sql(folder, statement("table_marks"))[0][-1] - timedelta(days=6)
    hours = [start + timedelta(hours=offset) for offset in range(168)]
    forecast = sorted(collect_rows(result))
    assert [row[:2] for row in forecast] == [(hour, counts[hour]) for hour in hours]
    assert all(0 <= predicted < math.inf for *_, predicted in forecast)
    if sum(counts[hour] for hour in hours) >= 5000:
        naive_error = sum(
            abs(counts[hour] - counts[hour - timedelta(days=7)]) for hour in hours
        )
        assert (
            sum(abs(actual - predicted) for _, actual, predicted in forecast)
            < naive_error
        )


def assert_alerts_are_ranked(result: pa.Table, folder: str) -> None:
    alerts = run_sql(folder, statement("distinct_alerts"))
    assert not diff_rows((row[:9] for row in collect_rows(result)), alerts)
    rankings_by_day = defaultdict(list)
    for day, rank, score in collect_rows(
        result.select(["report_dt", "risk_rank", "risk_score"])
    ):
        rankings_by_day[day].append((rank, score))
    for ranking in rankings_by_day.values():
        ranks, scores = zip(*sorted(ranking))
        assert ranks == tuple(range(1, len(ranking) + 1))
        assert list(scores) == sorted(scores, reverse=True)
        assert all(0 <= score < math.inf for score in scores)


def assert_new_ids_appear_once(result: pa.Table, folder: str) -> None:
    source_rows = set(run_sql(folder, statement("lines_with_new_ids")))
    assert set(collect_rows(result)) <= source_rows
    assert sorted(result["trans_id"].to_pylist()) == sorted(
        {row[0] for row in source_rows}
    )
