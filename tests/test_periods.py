"""Tests for temporal joins against a brute-force, per-second reference over a short time range."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardwarden.operators import time_joins
from cardwarden.operators.frames import create_literal_df
from cardwarden.operators.time_joins import intersect_periods, join_as_of
from tests.support.comparison import assert_rows_equal, collect_rows

SECONDS = [datetime(2024, 1, 1) + timedelta(seconds=offset) for offset in range(40)]


def generate_random_periods(seed: int) -> list[tuple]:
    """Generate overlapping, adjacent, inverted and null-start periods, about a third on one hot key."""
    rng = random.Random(seed)
    other_keys = [None, *map(str, range(seed, seed + 30))]
    rows = []
    for _ in range(300):
        start_index = rng.randrange(1, 34)
        key = "hot" if rng.random() < 0.33 else rng.choice(other_keys)
        effective_from = None if rng.random() < 0.05 else SECONDS[start_index]
        rows.append(
            (
                key,
                rng.randrange(3),
                effective_from,
                SECONDS[start_index + rng.randrange(-1, 6)],
            )
        )
    return rows


def count_values_per_second(periods) -> Counter:
    """Count the periods covering each second, for each combination of values."""
    return Counter(
        (*values, second)
        for *values, start, end in periods
        for second in SECONDS
        if start is not None and start <= second <= end
    )


def group_periods_by_key(periods) -> defaultdict:
    lookup = defaultdict(list)
    for key, value, second in count_values_per_second(periods).elements():
        if key is not None:
            lookup[key, second].append(value)
    return lookup


LEFT = generate_random_periods(1)
RIGHT = generate_random_periods(9)


@pytest.fixture(params=["small", "large", "crowded"])
def sides(request, spark, spark_at_scale, monkeypatch):
    """Return the same left and right rows, configured for the small, large or skewed-key join path."""
    session = spark if request.param == "small" else spark_at_scale
    if request.param == "crowded":
        monkeypatch.setattr(time_joins, "MANY_PERIODS", 7)
        monkeypatch.setattr(time_joins, "MANY_PAIRS", 50)
    schema = (
        "key string, {} int, effective_from timestamp_ntz, effective_to timestamp_ntz"
    )
    inputs = {"a": LEFT, "b": RIGHT}
    return [
        create_literal_df(session, rows, schema.format(value_col))
        for value_col, rows in inputs.items()
    ]


@pytest.mark.parametrize(("join", "alone"), [(intersect_periods, [])])
def test_period_joins_match_per_second_reference(sides, join, alone):
    joined_df = join(*sides, "key").select(
        "key", "a", "b", "effective_from", "effective_to"
    )
    right_lookup = group_periods_by_key(RIGHT)
    expected = Counter(
        (key, a, b, second)
        for key, a, second in count_values_per_second(LEFT).elements()
        for b in right_lookup[key, second] or alone
    )
    assert count_values_per_second(collect_rows(joined_df)) == expected


@pytest.mark.parametrize(("how", "alone"), [("inner", []), ("left", [None])])
def test_join_as_of_finds_every_covering_period(sides, how, alone):
    left_df, right_df = sides
    events_df = left_df.select("key", F.col("effective_from").alias("at"))
    right_lookup = group_periods_by_key(RIGHT)
    expected = [
        (key, ts, b) for key, _, ts, _ in LEFT for b in right_lookup[key, ts] or alone
    ]
    assert_rows_equal(join_as_of(events_df, right_df, "key", "at", how), expected)


def test_join_as_of_avoids_cartesian_product_on_skewed_key(spark, capsys):
    """Both sides are small enough to broadcast, but joining on the key alone yields 120 billion pairs."""
    num_versions, num_events = 200_000, 600_000
    timestamp_template = "TIMESTAMP_NTZ '2024-01-01' + ({}) * INTERVAL 1 SECOND AS {}"
    periods_df = spark.range(num_versions).selectExpr(
        "'busy' AS key",
        "id AS version",
        timestamp_template.format("3 * id", "effective_from"),
        timestamp_template.format("3 * id + 2", "effective_to"),
    )
    events_df = spark.range(num_events).selectExpr(
        "'busy' AS key", "id", timestamp_template.format("id", "at")
    )
    joined_df = join_as_of(events_df, periods_df, "key", "at")
    joined_df.explain()
    assert "_slot" in capsys.readouterr().out
    assert_rows_equal(
        joined_df.selectExpr("count(*)", "count_if(version = id div 3)"),
        [(num_events, num_events)],
    )
