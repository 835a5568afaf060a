"""Per-card amount profiles based on the median, which is robust to a few large transactions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import timestamp_literal, is_on_days
from cardwarden.operators.running import exact_median
from cardwarden.operators.sizing import fits_broadcast, materialize_lookup_for
from cardwarden.operators.skew import salted_join
from cardwarden.sources.scratch import materialize


def build_amount_profiles(
    past_facts: DataFrame, min_transactions: int = 10
) -> DataFrame:
    """Compute each card's exact median (``usual_amt``) and median absolute deviation (``spread``).

    Cards with too few transactions or zero spread are excluded.
    """
    amount_counts = materialize(past_facts.groupBy("card_num", "amt").count())
    medians = exact_median(amount_counts, ["card_num"], "amt", "usual_amt")
    medians = materialize_lookup_for(
        amount_counts, medians.filter(F.col("count") >= min_transactions).drop("count")
    )
    deviations = salted_join(amount_counts, medians, ["card_num"]).withColumn(
        "distance", F.abs(F.col("amt") - F.col("usual_amt"))
    )
    profiles = exact_median(deviations, ["card_num", "usual_amt"], "distance", "spread")
    return profiles.filter(F.col("spread") > 0).drop("count")


def find_amount_outliers(facts: DataFrame, day: date, threshold: int = 10) -> DataFrame:
    """Return the day's transactions more than ``threshold`` MADs above their card's median."""
    valid_facts = facts.dropna(subset=["card_num", "trans_date", "amt"])
    day_facts = valid_facts.filter(is_on_days("trans_date", [day]))
    past_facts = valid_facts.filter(F.col("trans_date") < timestamp_literal(day))
    # Filtering to the day's active cards is only worthwhile if it needs no shuffle.
    active_cards = materialize_lookup_for(
        past_facts, day_facts.select("card_num").distinct()
    )
    if fits_broadcast(active_cards):
        past_facts = past_facts.join(active_cards, "card_num", "left_semi")
    excess = F.col("amt") - F.col("usual_amt")
    with_profiles = salted_join(
        day_facts, build_amount_profiles(past_facts.distinct()), ["card_num"]
    )
    outliers = with_profiles.filter(excess > threshold * F.col("spread")).distinct()
    return outliers.select(
        "trans_id",
        "trans_date",
        "card_num",
        "amt",
        F.col("usual_amt").cast("double"),
        F.col("spread").cast("double"),
        (excess.cast("double") / F.col("spread").cast("double")).alias("score"),
    )
