"""Detection of duplicate client records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.versions import period_end_exclusive
from cardwarden.operators.frames import union_by_name
from cardwarden.operators.linking import filter_effective_versions
from cardwarden.operators.periods import merge_periods
from cardwarden.operators.running import order_groups
from cardwarden.operators.similarity import find_similar_pairs
from cardwarden.operators.sizing import materialize_if_large
from cardwarden.operators.skew import salted_join


def find_likely_duplicates(clients: DataFrame) -> DataFrame:
    """Find client pairs with the same birth date and names within an edit distance of two.

    Names are compared in lower case and without spaces. Fuzzy matching runs on distinct names,
    and only the matches are joined back to clients.
    """
    full_name = F.concat_ws("", "last_name", "first_name", "patronymic")
    candidates = clients.dropna(
        subset=["date_of_birth", "last_name", "first_name"]
    ).select(
        "date_of_birth",
        F.lower(F.replace(full_name, F.lit(" "))).alias("name"),
        F.struct("client_id", "passport_num").alias("client"),
    )
    duplicate_names = (
        candidates.groupBy("date_of_birth", "name").count().filter(F.col("count") > 1)
    )
    exact_matches = duplicate_names.select(
        "date_of_birth",
        F.col("name").alias("text_a"),
        F.col("name").alias("text_b"),
        F.lit(0).alias("distance"),
    )
    matches = materialize_if_large(
        union_by_name(
            [exact_matches, find_similar_pairs(candidates, "date_of_birth", "name")]
        )
    )
    for side in ("a", "b"):
        side_candidates = candidates.toDF("date_of_birth", f"text_{side}", side)
        matches = salted_join(
            side_candidates, matches, ["date_of_birth", f"text_{side}"]
        )

    client_ids = (F.col("a.client_id"), F.col("b.client_id"))
    same_passport = F.coalesce(
        F.col("a.passport_num") == F.col("b.passport_num"), F.lit(False)
    )
    return matches.filter(
        (F.col("distance") > 0) | (client_ids[0] < client_ids[1])
    ).select(
        F.least(*client_ids).alias("client_a"),
        F.greatest(*client_ids).alias("client_b"),
        "distance",
        same_passport.alias("same_passport"),
    )


def find_concurrently_held_passports(history: DataFrame) -> DataFrame:
    """Find passports held by multiple client records in the same second.

    Periods are merged per client and passport. A sweep line over the period boundaries then
    counts concurrent holders, which avoids a self-join of clients.
    """
    versions = filter_effective_versions(history).dropna(subset="passport_num")
    holder_counts = versions.groupBy("passport_num").agg(
        F.countDistinct("client_id").alias("holders_ever")
    )
    multi_holder_versions = salted_join(
        versions, holder_counts.filter(F.col("holders_ever") > 1), ["passport_num"]
    )

    group_keys = ["passport_num", "holders_ever"]
    merged_periods = merge_periods(multi_holder_versions, [*group_keys, "client_id"])
    boundary_events = F.posexplode(
        F.array("effective_from", period_end_exclusive())
    ).alias("leaves", "at")
    holder_deltas = (
        merged_periods.select(*group_keys, boundary_events)
        .groupBy(*group_keys, "at")
        .agg(F.sum(1 - 2 * F.col("leaves")).alias("change"))
    )
    running_totals = (
        order_groups(holder_deltas, group_keys, ["at"])
        .with_earlier(F.sum, before=F.col("change"))
        .rows
    )
    concurrent_holders = F.coalesce("before", F.lit(0)) + F.col("change")
    shared_passports = (
        running_totals.filter(concurrent_holders > 1)
        .groupBy(*group_keys)
        .agg(
            F.min("at").alias("first_shared"),
            F.max(concurrent_holders).alias("max_holders"),
        )
    )
    return shared_passports.select(
        "passport_num", "first_shared", "max_holders", "holders_ever"
    )
