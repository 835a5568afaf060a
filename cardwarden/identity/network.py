"""Graph analyses of cards, and of clients linked by any passport or phone they ever shared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.frames import union_by_name
from cardwarden.operators.graphs import (
    bipartite_page_rank,
    connected_components,
    find_nearest_origins,
)
from cardwarden.operators.sizing import materialize_if_large
from cardwarden.operators.skew import salted_join
from cardwarden.sources.scratch import materialize

LINK_ATTRIBUTES = ("passport_num", "phone")

RISK_DAMPING = 0.85
RISK_ITERATIONS = 10


def get_client_identifiers(history: DataFrame) -> DataFrame:
    """Return each client (``node``) with every passport or phone (``link``) in its history."""
    identifiers = history.unpivot("client_id", list(LINK_ATTRIBUTES), "detail", "value")
    return identifiers.filter(F.trim("value") != "").select(
        F.col("client_id").alias("node"),
        F.concat_ws(":", "detail", "value").alias("link"),
    )


def get_shared_identifiers(history: DataFrame) -> DataFrame:
    """Return the small subset of :func:`get_client_identifiers` shared by multiple clients."""
    identifiers = get_client_identifiers(history)
    links = identifiers.groupBy("link").agg(
        (F.min("node") != F.max("node")).alias("is_shared")
    )
    return salted_join(
        identifiers, links.filter("is_shared"), ["link"], "left_semi"
    ).distinct()


def find_connected_clients(history: DataFrame) -> DataFrame:
    """Label every client with the minimum id and the size of its connected component."""
    labels = materialize_if_large(connected_components(get_client_identifiers(history)))
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = salted_join(labels, groups, ["component"]).withColumnRenamed(
        "node", "client_id"
    )
    all_clients = (
        history.select("client_id").distinct().join(members, "client_id", "left")
    )
    return all_clients.select(
        "client_id",
        F.coalesce("group_id", "client_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def compute_blacklist_distances(history: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count hops from each reachable client to the nearest that ever had a blacklisted passport."""
    origins = (
        _listed(history, blacklist).select(F.col("client_id").alias("node")).distinct()
    )
    distances = find_nearest_origins(
        materialize(get_shared_identifiers(history)), origins
    )
    return distances.withColumnsRenamed(
        {"node": "client_id", "origin": "nearest_client"}
    )


def propagate_card_risk(
    facts: DataFrame, owners: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Score cards and terminals by personalized PageRank.

    The cards of blacklisted clients are seeded with one unit of risk in total.
    """
    edges = (
        facts.select("card_num", "terminal").dropna().distinct().toDF("left", "right")
    )
    seed_cards = _listed(owners, blacklist).select(F.col("card_num").alias("left"))
    scores = bipartite_page_rank(edges, seed_cards, RISK_ITERATIONS // 2, RISK_DAMPING)
    return union_by_name(
        node_scores.select(F.lit(node_type), "*").toDF("node_type", "node_id", "score")
        for node_type, node_scores in zip(("card", "terminal"), scores)
    )


def _listed(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    passports = blacklist.select(F.col("passport").alias("passport_num"))
    return salted_join(df, passports, ["passport_num"], "left_semi")
