"""Tests for the models, using synthetic transactions with known patterns."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardwarden.activity import queries as activity
from cardwarden.fraud import rules
from cardwarden.models.alert_risk import rank_alerts
from cardwarden.models.amounts import find_amount_outliers
from cardwarden.models.refusals import RefusalModel, label_facts
from cardwarden.models.segments import build_usage_features, assign_segments
from cardwarden.models.volume import forecast_hourly_counts
from tests.support import promises
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.small_bank import DAY, make_blacklist, facts, histories, operation


def test_refusal_model_learns_from_amount_and_card_without_label_leakage(
    spark, tmp_path
):
    rng = random.Random(1)

    def make_transaction(index):
        card = rng.randrange(40)
        amount = round(math.exp(rng.uniform(2, 8)))
        reject_probability = 1 / (
            1 + math.exp(5 - 0.5 * math.log(amount) - 2 * (card < 8))
        )
        result = "REJECT" if rng.random() < reject_probability else "SUCCESS"
        return operation(str(index), "10:00", card=str(card), amt=amount, result=result)

    RefusalModel.fit(
        label_facts(facts(spark, *map(make_transaction, range(4000))))
    ).save(tmp_path / "model")
    model = RefusalModel.load(spark, tmp_path / "model")
    row_with_nulls = ("blank", datetime(2024, 3, 1), None, None, None, "SUCCESS", None)
    edge_cases = [row_with_nulls, operation("new", "03:00", amt=-5)]
    holdout_df = label_facts(
        facts(spark, *map(make_transaction, range(2000)), *edge_cases)
    )

    labels, scores = zip(
        *collect_rows(model.score(holdout_df).select("label", "score"))
    )
    assert all(0 < score < 1 for score in scores)
    assert promises.area_under_curve(labels, scores) > 0.75
    flipped_df = holdout_df.withColumns(
        {"label": 1 - F.col("label"), "oper_result": F.lit("REJECT")}
    )
    assert_rows_equal(model.score(flipped_df).select("score"), zip(scores))


def test_cards_with_similar_usage_share_a_segment(spark):
    usage_profiles = {"a": ("12:00", 10), "b": ("12:00", 10_000), "c": ("03:00", 10)}
    transactions = [
        operation(str(i), time, card=f"{group}{card}", amt=amount)
        for group, (time, amount) in usage_profiles.items()
        for card in range(6)
        for i in range(5)
    ]
    low_activity_rows = [operation("again", "12:00", card="rare")] * 9
    segmented_df = assign_segments(
        build_usage_features(facts(spark, *transactions, *low_activity_rows))
    )
    assignments = collect_rows(segmented_df.select("card_num", "segment"))
    group_segments = {(card[0], segment) for card, segment in assignments}
    assert sorted(group for group, _ in group_segments) == list(usage_profiles)
    assert len({segment for _, segment in group_segments}) == len(usage_profiles)


def test_amount_is_outlier_only_when_score_exceeds_ten(spark):
    baseline_rows = [
        operation(f"p{amount}", "02-20 10:00", amt=amount) for amount in range(1, 11)
    ]
    current_rows = [
        operation("at the limit", "10:00", amt="30.5"),
        operation("beyond", "10:00", amt="30.51"),
    ]
    outliers_df = find_amount_outliers(
        facts(spark, *baseline_rows, *baseline_rows[:3], *current_rows), DAY
    )
    scores_df = outliers_df.select("trans_id", "usual_amt", "spread", "score")
    assert_rows_equal(scores_df, [("beyond", 5.5, 2.5, 10.004)])


def test_forecast_ignores_doubled_day_missing_day_and_forecast_week(spark):
    noon = datetime(2024, 2, 26, 12)
    daily_counts = dict.fromkeys(range(-28, 0), 10) | {-7: 20, -6: 0, 0: 500}
    transactions = [
        operation(str(i), noon + timedelta(days=day_offset))
        for day_offset, count in daily_counts.items()
        for i in range(count)
    ]
    for hour, actual, predicted in collect_rows(
        forecast_hourly_counts(facts(spark, *transactions), DAY)
    ):
        assert actual == (500 if hour == noon else 0)
        assert predicted == pytest.approx(10 if hour.hour == 12 else 0)


def test_forecast_uses_older_history_and_is_robust_to_misdated_transactions(spark):
    noon = datetime(2024, 2, 26, 12)
    daily_counts = dict.fromkeys(range(-61, -29), 10) | dict.fromkeys(
        range(-9000, -8900), 1
    )
    transactions = [
        operation(str(i), noon + timedelta(days=day_offset))
        for day_offset, count in daily_counts.items()
        for i in range(count)
    ]
    for hour, _, predicted in collect_rows(
        forecast_hourly_counts(facts(spark, *transactions), DAY)
    ):
        assert predicted == pytest.approx(10 if hour.hour == 12 else 0)


def test_alerts_are_ranked_by_deviation_from_client_baseline(spark):
    baseline_rows = [
        operation(f"r{day}", f"02-{day:02d} 13:00", amt=90 + day)
        for day in range(1, 21)
    ]
    transactions_df = facts(
        spark,
        *baseline_rows,
        operation("as always", "13:00", amt=100),
        operation("large", "15:00", amt=5_000),
        operation("large, far and at night", "03:00", "south", amt=5_000),
    )
    alerts_df = rules.alerts(
        transactions_df, histories(spark), make_blacklist(spark, ("P1", None))
    )
    ranked_df = rank_alerts(alerts_df, transactions_df, histories(spark)).filter(
        F.to_date("report_dt") == DAY
    )
    assert_rows_equal(
        ranked_df.select("risk_rank", "trans_id", "past_operations"),
        [(1, "large, far and at night", 20), (2, "large", 20), (3, "as always", 20)],
    )


@pytest.mark.parametrize(
    ("query", "promise"),
    [
        (activity.approx_active_cards, promises.active_cards_are_close),
        (activity.approx_amount_quantiles, promises.quantiles_are_close),
        (activity.approx_busiest_keys, promises.busiest_keys_are_found),
    ],
)
def test_approximate_queries_meet_error_bounds_on_largest_dataset(
    spark, data_dir, query, promise
):
    dataset_dir = str(data_dir / "sf0.1")
    promise(query(spark, dataset_dir).toArrow(), dataset_dir)
