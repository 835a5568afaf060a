"""Test that skew-aware joins and windows match plain ones and spread hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwarden.operators import sizing
from cardwarden.operators.frames import (
    drop_existing_keys,
    top_row_per_key,
    prefilter_by_keys,
)
from cardwarden.operators.neighbours import with_neighbours
from cardwarden.operators.pieces import find_split_points
from cardwarden.operators.running import exact_median, order_groups
from cardwarden.operators.sizing import has_small_inputs
from cardwarden.operators.skew import (
    SaltingPlan,
    left_join_skewed_right,
    planning_sample,
    salted_join,
)
from cardwarden.sources.scratch import materialize
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.plans import get_physical_plan

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark_at_scale):
    """A third of the rows on one key, a sixth on the null key, and many ties and nulls."""
    return materialize(
        spark_at_scale.range(ROWS, numPartitions=12).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 499) END AS key",
            "if(id % 17 = 0, NULL, pmod(hash(id), 40)) AS time",
            "if(id % 5 = 0, NULL, pmod(hash(id, 1), 1000)) AS value",
        )
    )


@pytest.fixture(scope="module")
def lookup(spark_at_scale):
    return spark_at_scale.sql(
        "VALUES ('hot', 10), ('hot', 30), ('7', 0), ('absent', 0), (NULL, 0) AS lookup(key, since)"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how):
    condition = F.col("time") >= F.col("since")
    expected = skewed.join(lookup, (skewed.key == lookup.key) & condition, how).drop(
        lookup.key
    )
    assert_rows_equal(
        salted_join(skewed, lookup, ["key"], how, condition), collect_rows(expected)
    )


@pytest.fixture
def unmerged_tasks(spark_at_scale):
    """Disable AQE coalescing of small shuffle partitions, which would hide the row distribution."""
    spark_at_scale.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark_at_scale.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_task_share(df, key: str) -> float:
    """Return the largest fraction of a key's rows produced by a single task."""
    rows = collect_rows(df.select("key", F.spark_partition_id()))
    partition_counts = Counter(
        partition_id for row_key, partition_id in rows if row_key == key
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("shape", ["as stored", "in one partition", "all identical"])
def test_salted_join_distributes_hot_key_across_tasks(
    skewed, lookup, unmerged_tasks, shape
):
    shapes = {
        "in one partition": skewed.coalesce(1),
        "all identical": skewed.select("key"),
    }
    salting_plan = SaltingPlan(skewed, ["key"])
    assert len(salting_plan.pieces) == 2
    assert (
        max_task_share(
            salting_plan.join(shapes.get(shape, skewed), lookup.distinct()), "hot"
        )
        <= 0.5
    )


def test_left_join_skewed_right_matches_plain_left_join(skewed, lookup):
    assert_rows_equal(
        left_join_skewed_right(lookup, skewed, "key"),
        collect_rows(lookup.join(skewed, "key", "left")),
    )


def test_small_inputs_are_not_sampled_or_materialized(spark):
    df = spark.range(100).withColumn("key", F.lit(1))
    assert has_small_inputs(df)
    assert not has_small_inputs(spark.range(10**9).filter("id < 5"))
    assert order_groups(df, ["key"], ["id"]).frame is df


def test_hot_key_is_split_even_when_input_is_highly_compressed(spark):
    duplicates = materialize(
        spark.range(3_000_000).selectExpr("'same' AS key", "0 AS time")
    )
    assert has_small_inputs(duplicates)
    assert SaltingPlan(duplicates, ["key"]).pieces
    assert order_groups(duplicates, ["key"], ["time"]).is_split
    assert "_piece" in get_physical_plan(
        with_neighbours(duplicates, ["key"], ["time"], ["time"], {"next": 1})
    )


def test_existing_keys_are_dropped_without_shuffling_existing_rows(spark_at_scale):
    existing = spark_at_scale.range(500_000).selectExpr(
        "nullif(string(id), '0') AS key"
    )
    incoming = spark_at_scale.range(0, 1_000_000, 100).selectExpr(
        "nullif(string(id), '0') AS key"
    )
    assert 5000 <= prefilter_by_keys(existing, incoming, ["key"]).count() < 5100
    assert_rows_equal(
        drop_existing_keys(incoming, existing, ["key"]),
        zip(map(str, range(500_000, 1_000_000, 100))),
    )


def test_hot_keys_are_split_into_small_ordered_buckets(skewed):
    bucketed = find_split_points(
        planning_sample(skewed), ["key"], ["time", "id"]
    ).number(skewed)
    rows = collect_rows(
        bucketed.orderBy(F.asc_nulls_last("time"), "id").select("key", "_piece")
    )
    assert {key for key, bucket in rows if bucket is not None} == {"hot", None}
    buckets = [bucket for key, bucket in rows if key == "hot"]
    assert buckets == sorted(buckets)
    assert max(Counter(buckets).values()) < ROWS / 16


def test_split_points_use_shortest_distinguishing_column_prefix(skewed):
    sample = planning_sample(skewed.withColumn("day", F.lit(1)))
    assert find_split_points(sample, ["key"], ["id", "value"]).columns == ["id"]
    assert find_split_points(sample, ["key"], ["day", "id", "value"]).columns == [
        "day",
        "id",
    ]
    assert find_split_points(sample, ["id"], ["time"]) is None


@pytest.mark.parametrize(
    "keep", ["true", "next.value > value AND second_last.id % 2 = 0"]
)
def test_neighbours_match_plain_window_across_buckets(skewed, keep):
    offsets = {"next": 1, "third": 3, "second_last": -2}
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last("time"), "id")
    lead_columns = {
        name: F.lead(F.struct("id", "value"), offset).over(window)
        for name, offset in offsets.items()
    }
    actual = with_neighbours(
        skewed, ["key"], ["time", "id"], ["id", "value"], offsets, F.expr(keep)
    )
    assert_rows_equal(
        actual, collect_rows(skewed.withColumns(lead_columns).filter(keep))
    )


def test_neighbour_offset_can_span_multiple_buckets(skewed):
    lead_column = F.lead(F.struct("id"), 700).over(
        Window.partitionBy("key").orderBy("id")
    )
    actual = with_neighbours(skewed, ["key"], ["id"], ["id"], {"far": 700})
    assert_rows_equal(actual, collect_rows(skewed.withColumn("far", lead_column)))


def test_duplicate_rows_have_one_last_row_and_are_sorted_across_tasks(
    spark_at_scale, unmerged_tasks
):
    duplicates = spark_at_scale.range(ROWS, numPartitions=24).selectExpr(
        "'same' AS key", "0 AS time"
    )
    paired = with_neighbours(duplicates, ["key"], ["time"], ["time"], {"next": 1})
    assert_rows_equal(paired.select("next.time"), [(None,), *[(0,)] * (ROWS - 1)])
    assert max_task_share(paired, "same") <= 0.5


def test_top_row_per_key_ranks_nulls_lowest(skewed):
    expected = skewed.groupBy("key").agg(F.max(F.struct("time", "value", "id"))["id"])
    top_rows = top_row_per_key(skewed, ["key"], ["time", "value", "id"])
    assert_rows_equal(top_rows.select("key", "id"), collect_rows(expected))


def test_running_aggregates_and_totals_across_buckets(skewed):
    value = F.col("value")
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(F.asc_nulls_last("time"), "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    actual = (
        order_groups(skewed, ["key"], ["time", "id"])
        .with_earlier(F.sum, so_far=value)
        .with_earlier(F.max, peak=F.col("so_far") % 1000 + value)
        .with_place(F.col("id"))
    )
    expected = (
        skewed.withColumn("so_far", F.sum(value).over(preceding_window))
        .withColumn(
            "peak", F.max(F.col("so_far") % 1000 + value).over(preceding_window)
        )
        .withColumn("below", F.coalesce(F.sum("id").over(preceding_window), F.lit(0)))
        .withColumn("size", F.sum("id").over(key_window))
    )
    assert actual.is_split
    assert_rows_equal(actual.rows, collect_rows(expected))


def test_duplicate_rows_are_split_into_small_buckets(spark_at_scale):
    duplicates = spark_at_scale.range(ROWS).selectExpr("'same' AS key", "0 AS time")
    groups = order_groups(duplicates, ["key"], ["time"])
    assert (
        groups.frame.groupBy("_piece").count().agg(F.max("count")).first()[0] < ROWS / 8
    )
    preceding_counts = groups.with_earlier(F.sum, before=F.lit(1)).rows.select("before")
    assert_rows_equal(
        preceding_counts, [(None,), *((count,) for count in range(1, ROWS))]
    )


def test_exact_median(skewed):
    values = skewed.dropna(subset="value")
    medians = exact_median(
        values.groupBy("key", "value").count(), ["key"], "value", "median"
    )
    assert_rows_equal(
        medians,
        collect_rows(values.groupBy("key").agg(F.median("value"), F.count("*"))),
    )


def test_large_join_uses_more_partitions_than_session_default(
    skewed, lookup, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_SORT", ROWS // 20)
    joined = salted_join(skewed, lookup, ["key"], "left").select("id", "since")
    assert_rows_equal(
        joined, collect_rows(skewed.join(lookup, "key", "left").select("id", "since"))
    )
    assert joined.rdd.getNumPartitions() == 20
