"""Graph algorithms built from joins and aggregations, with materialized intermediate results.

A graph is given as ``(node, link)`` rows, and nodes that share a link are adjacent. The
algorithms traverse the links, which avoids generating all node pairs for a high-degree link.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.skew import SaltingPlan, salted_join
from cardwarden.sources.scratch import materialize

# Length of one node-to-node hop, chosen so that half a hop is also an integer.
_LINK_LENGTH = 2

_STEPS = ("now", "soon")
# Within a job Spark shuffles the edges once and reuses them; lineage is truncated between jobs.
_DOUBLE_STEPS_PER_JOB = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that has at least one neighbour.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the smallest hash among itself and its neighbours, and the groups become the next nodes.
    Each iteration shrinks the graph by a constant factor, so even long chains converge quickly.
    """
    mappings, skew_source = [], links
    for seed in count():
        priority = F.struct(F.xxhash64(F.lit(seed), "node").alias("draw"), "node")
        link_priorities = links.groupBy("link").agg(
            F.min(priority).alias("best"), F.max(priority).alias("worst")
        )
        shared_links = link_priorities.filter(F.col("best") != F.col("worst")).drop(
            "worst"
        )
        candidates = materialize(
            salted_join(links, shared_links, ["link"], measured_on=skew_source)
        )
        if mappings and candidates.isEmpty():
            break
        mapping = materialize(
            candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))
        )
        mappings.append(mapping)
        links = _relabel(candidates.drop("best"), "node", mapping).distinct()
        skew_source = candidates

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def find_nearest_origins(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its ``distance`` and nearest ``origin`` (smallest on ties).

    ``links`` must be distinct. Chains are first contracted into weighted arcs, in O(log n)
    iterations for a longest chain of length n. Arcs are then relaxed until no distance improves.
    """
    vertex = _vertex_struct(links, node=F.col("node")).alias("start")
    distances = origins.select(
        vertex, F.lit(0).alias("distance"), F.col("node").alias("origin")
    )
    distances = materialize(distances.distinct().withColumn("is_new", F.lit(True)))
    arcs = _contract_chains(_build_arcs(links), distances.select("start"))
    salting_plan = SaltingPlan(arcs, ["end"])
    while not (frontier := distances.filter("is_new")).isEmpty():
        messages = salting_plan.join(arcs, frontier.withColumnRenamed("start", "end"))
        messages = messages.withColumn("distance", F.col("distance") + F.col("length"))
        candidates = distances.withColumn("is_new", F.lit(False)).union(
            messages.select(distances.columns)
        )
        # On ties the existing row sorts first, so only a strict improvement counts as new.
        shortest = F.min(F.struct("distance", "origin", "is_new")).alias("least")
        distances = materialize(
            candidates.groupBy("start").agg(shortest).select("start", "least.*")
        )
    hop_count = (F.col("distance") / _LINK_LENGTH).cast("int").alias("distance")
    return distances.select("start.node", hop_count, "origin").dropna(subset="node")


def bipartite_page_rank(
    edges: DataFrame, seed_nodes: DataFrame, double_steps: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Compute personalised PageRank for the left and right nodes over ``2 * double_steps`` steps.

    ``edges`` are distinct ``(left, right)`` pairs. The walk restarts uniformly at the ``left``
    nodes in ``seed_nodes`` that have an edge. Each result contains the node and its ``score``.

    Each side's scores depend only on the other side's previous step, so two consecutive steps
    are computed together in the ``now`` and ``soon`` columns and share every join.
    """
    edges = materialize(edges)
    salting_plans = {side: SaltingPlan(edges, [side]) for side in ("left", "right")}
    seed_nodes = (
        seed_nodes.select("left").distinct().withColumn("is_start", F.lit(True))
    )
    degrees = edges.groupBy("left").agg(F.count("*").alias("degree"))
    nodes = materialize(degrees.join(seed_nodes, "left", "left"))
    seed_weight = 1 / max(nodes.filter("is_start").count(), 1)
    initial_score = F.when(F.col("is_start"), seed_weight).otherwise(0.0)
    restart_score = (1 - damping) * initial_score

    def propagate_scores(scores: DataFrame, src_side: str, dst_side: str) -> DataFrame:
        score_sums = (
            F.sum(damping * F.col(step) / F.col("degree")).alias(step)
            for step in _STEPS
        )
        messages = salting_plans[src_side].join(
            edges, scores.select(src_side, "degree", *_STEPS)
        )
        return messages.groupBy(dst_side).agg(F.count("*").alias("degree"), *score_sums)

    left = nodes.withColumns({"now": initial_score, "soon": restart_score})
    for remaining in reversed(range(double_steps)):
        right = propagate_scores(left, "left", "right")
        if remaining % _DOUBLE_STEPS_PER_JOB == 0:
            right = materialize(right)
        propagated = propagate_scores(right, "right", "left").join(
            nodes.drop("degree"), "left"
        )
        left = propagated.withColumns(
            {step: F.col(step) + restart_score for step in _STEPS}
        )
    return (
        left.select("left", F.col("now").alias("score")),
        right.select("right", F.col("soon").alias("score")),
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = salted_join(df, lookup, [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _vertex_struct(links: DataFrame, **field_values: Column) -> Column:
    """Build a vertex struct with either ``node`` or ``link`` set and the other field null."""
    fields = (
        field_values.get(field.name, F.lit(None)).cast(field.dataType)
        for field in links.schema
    )
    return F.struct(*(field.alias(name) for field, name in zip(fields, links.columns)))


def _build_arcs(links: DataFrame) -> DataFrame:
    """Convert the graph to ``(start, end, length)`` arcs in both directions.

    A link with two nodes becomes a direct edge. One with more becomes an intermediate vertex.
    """
    link_stats = links.groupBy("link").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("one"),
        F.max("node").alias("other"),
    )
    direct_edges = link_stats.filter("holders = 2").select(
        *(_vertex_struct(links, node=F.col(end)) for end in ("one", "other")),
        F.lit(_LINK_LENGTH),
    )
    hub_edges = salted_join(
        links, link_stats.filter("holders > 2"), ["link"], "left_semi"
    ).select(
        *(_vertex_struct(links, **{name: F.col(name)}) for name in links.columns),
        F.lit(_LINK_LENGTH // 2),
    )
    edges = direct_edges.distinct().union(hub_edges).toDF("start", "end", "length")
    return materialize(edges.union(edges.select("end", "start", "length")))


def _contract_chains(arcs: DataFrame, stop_vertices: DataFrame) -> DataFrame:
    """Extend each arc through the degree-2 vertices that are not in ``stop_vertices``.

    Uses pointer jumping: each iteration merges an arc with its ``next`` arc and takes its pointer.
    If no arc reaches the end of its chain in an iteration, only unreachable cycles remain.
    """
    vertex_stats = arcs.groupBy("start").agg(F.count("*"), F.min("end"), F.max("end"))
    candidates = vertex_stats.join(stop_vertices, "start", "left_anti").toDF(
        "end", "degree", "one", "other"
    )
    next_vertex = F.when(F.col("start") == F.col("one"), F.col("other")).otherwise(
        F.col("one")
    )
    next_arc = F.struct(F.col("end").alias("start"), next_vertex.alias("end"))
    next_pointer = F.when(F.isnotnull("degree"), next_arc)
    linked = salted_join(arcs, candidates.filter("degree = 2"), ["end"], "left")
    arc_id = F.struct("start", "end").alias("arc")
    arcs = materialize(
        linked.select(arc_id, "end", "length", next_pointer.alias("next"))
    )
    prev_remaining = 0
    while (remaining := arcs.filter(F.isnotnull("next")).count()) not in (
        0,
        prev_remaining,
    ):
        joined = arcs.join(arcs.toDF("next", "far_end", "further", "far_next"), "next")
        extended = joined.selectExpr("arc", "far_end", "length + further", "far_next")
        arcs = materialize(arcs.filter(F.isnull("next")).union(extended))
        prev_remaining = remaining
    return arcs.select("arc.start", "end", "length")
