"""Approximate aggregates that shuffle one mergeable sketch per group instead of raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.operators.linking import with_city

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch overcounts by less than 3 / (counters) of the rows.
_COUNTERS_PER_REPORTED_KEY = 20

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_active_cards(
    facts: DataFrame, terminals: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate distinct cards per city and day, merging daily sketches for the trailing window."""
    facts_with_city = with_city(
        facts.dropna(subset=["card_num", "trans_date"]), terminals
    )
    # Hash the card number because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("card_num"), _DISTINCT_PRECISION).alias(
        "cards"
    )
    daily = facts_with_city.groupBy(
        "city", F.to_date("trans_date").alias("trans_day")
    ).agg(sketch)
    trailing_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("trans_day"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return daily.select(
        "city",
        "trans_day",
        F.hll_sketch_estimate("cards").alias("cards_day"),
        F.hll_sketch_estimate(F.hll_union_agg("cards").over(trailing_window)).alias(
            "cards_week"
        ),
    )


def compute_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate amount quantiles per day and operation type, without interpolation."""
    quantiles = F.percentile_approx("amt", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        facts.dropna(subset=["trans_date", "amt"])
        .groupBy(F.to_date("trans_date").alias("trans_day"), "oper_type")
        .agg(
            F.count("*").alias("operations"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(facts: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find cards and terminals with at least ``1 / inverse_support`` of a day's operations.

    The sketch never undercounts, so there are no false negatives. Keys slightly below the
    threshold may be reported.
    """
    key_columns = {"card": "card_num", "terminal": "terminal"}
    top_k = F.lit(2 * inverse_support)
    counters = F.lit(_COUNTERS_PER_REPORTED_KEY * inverse_support)
    daily = (
        facts.dropna(subset="trans_date")
        .groupBy(F.to_date("trans_date").alias("trans_day"))
        .agg(
            F.count("*").alias("day_operations"),
            *(
                F.call_function("approx_top_k", F.col(key), top_k, counters).alias(kind)
                for kind, key in key_columns.items()
            ),
        )
    )
    per_kind = daily.unpivot(
        ["trans_day", "day_operations"], list(key_columns), "kind", "top"
    )
    candidates = per_kind.select(
        "trans_day",
        "kind",
        F.inline("top").alias("entity_key", "operations"),
        "day_operations",
    )
    is_heavy_hitter = F.col("operations") * inverse_support >= F.col("day_operations")
    return candidates.filter(F.col("entity_key").isNotNull() & is_heavy_hitter)
