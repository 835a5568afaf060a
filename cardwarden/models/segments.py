"""Cluster cards into segments with similar usage."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.measures import is_at_night, log_amount
from cardwarden.schemas import DEPOSIT, WITHDRAW
from cardwarden.session import run_concurrently
from cardwarden.sources.scratch import materialize

FEATURES = ("log_amount", "cash_share", "night_share")

# A standard deviation this small is floating-point noise in a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def build_usage_features(facts: DataFrame, min_transactions: int = 5) -> DataFrame:
    """Compute mean log amount, cash and night shares per card with enough distinct transactions."""
    valid_facts = (
        facts.dropna(subset=["card_num", "trans_date"])
        .filter(F.col("amt") > 0)
        .distinct()
    )
    row_count = F.count("*")
    card_features = valid_facts.groupBy("card_num").agg(
        F.avg(log_amount()).alias("log_amount"),
        (F.count_if(F.col("oper_type").isin(WITHDRAW, DEPOSIT)) / row_count).alias(
            "cash_share"
        ),
        (F.count_if(is_at_night()) / row_count).alias("night_share"),
        row_count.alias("operations"),
    )
    return card_features.filter(F.col("operations") >= min_transactions).drop(
        "operations"
    )


def assign_segments(
    features: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each card a ``segment`` using k-means on features scaled to unit variance.

    K-means can converge to a poor local optimum, so the lowest-cost model of several runs is used.
    """
    features = materialize(features)
    stddevs = features.agg(*map(F.stddev_pop, FEATURES)).first()
    scaled = [
        F.col(name) / stddev
        for name, stddev in zip(FEATURES, stddevs)
        if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled:
        return features.withColumn("segment", F.lit(0))
    points = features.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = (
        KMeans(k=num_segments, seed=seed, predictionCol="segment")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        features.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
