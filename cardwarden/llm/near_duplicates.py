"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Candidate pairs are never materialized, and bucket sizes are not capped:

1. Documents with identical shingles are deduplicated to one representative.
2. A shared bucket's *host* is its member with the most bucket collisions overall, and its *leader*
   is the top-ranked host of any bucket containing that host. A leader's buckets form one *group*,
   so a text is shuffled about once rather than once per band, and groups can't merge transitively.
3. Each task verifies one group and returns a row per linked document. Oversized groups are split
   into blocks with the leader replicated to each, which handles mass duplication in linear time.
4. Members of a split group that remain unlinked to the leader are compared with all other members,
   one block pair at a time, unless too many of their shingles are unique for a match to be possible.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.arrays import to_list_array, to_struct_array
from cardwarden.llm.copies import deduplicate_rows
from cardwarden.llm.shingles import TOLERANCE, Bags, SimilarityUpperBounds
from cardwarden.llm.texts import TextBatch, apply_text_udf, iter_text_batches
from cardwarden.operators.frames import union_by_name
from cardwarden.operators.graphs import connected_components
from cardwarden.sources.scratch import materialize, scratch_path, short_lived_scratch

_SKETCH_SCHEMA = "high long, low long, size long, buckets array<long>"
_LINKS_SCHEMA = "leader long, doc_id long, link long"
# Per-document overhead, in shingles, added when sizing blocks so their row count is bounded too.
_ROW_OVERHEAD = 100


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are lowercased and split on whitespace, and a shingle that occurs ``n`` times has weight
    ``1 + ln(n)``. Similarity is the probability Jaccard of these weights. With the default bands,
    the false negative rate for a pair exactly at the threshold is 3 in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_length: int = 5

    def sketch(self, texts: TextBatch) -> pa.Array:
        """Return each text's 128-bit shingle fingerprint, shingle count and LSH buckets."""
        bags = Bags.of(texts, self.shingle_words)
        high, low = (
            bags.fingerprints(seed).view(np.int64) for seed in (1 << 50, 1 << 51)
        )
        buckets = bags.buckets(self.bands, self.band_length).view(np.int64).ravel()
        buckets = to_list_array(np.full(len(texts), self.bands), buckets)
        return to_struct_array(high=high, low=low, size=bags.sizes, buckets=buckets)

    def shares(self, texts: TextBatch) -> pa.Array:
        """Return each text's shingles with their weights normalized by the text's total."""
        bags = Bags.of(texts, self.shingle_words)
        weights = bags.weights / bags.totals(bags.weights)[bags.owners]
        return to_list_array(
            bags.sizes,
            to_struct_array(shingle=bags.shingles.view(np.int64), share=weights),
        )

    def verify(self, members: pa.Table) -> pa.Table:
        """Link near duplicates within one block or across two blocks.

        Members marked ``is_core`` are known to be in the leader's cluster. Members of one cluster
        are not compared again and get the same ``link``, which is the leader if it is among them.
        """
        leader = members["leader"][0].as_py()
        members = members.sort_by([("block", "ascending"), ("is_core", "descending")])
        bags = Bags.joined(
            Bags.of(texts, self.shingle_words)
            for texts in iter_text_batches(members["text"])
        )
        upper_bounds = SimilarityUpperBounds(bags)
        min_similarity = self.threshold - TOLERANCE
        ids = members["doc_id"].to_numpy()
        blocks = members["block"].to_numpy()
        clusters = np.where(members["is_core"].to_numpy(), 0, np.arange(len(ids)) + 1)
        second_block_start = np.searchsorted(blocks, blocks[-1])
        for i in range(second_block_start or len(ids) - 1):
            start = max(i + 1, second_block_start)
            candidates = start + np.flatnonzero(clusters[start:] != clusters[i])
            for j in candidates[upper_bounds.between(i, candidates) >= min_similarity]:
                if (
                    clusters[i] != clusters[j]
                    and bags.similarity(i, j) >= min_similarity
                ):
                    target_cluster, source_cluster = sorted(clusters[[i, j]])
                    clusters[clusters == source_cluster] = target_cluster

        links = np.full(len(ids) + 1, ids.max())
        np.minimum.at(links, clusters, ids)
        links[0] = leader
        columns = {
            "leader": np.full(len(ids), leader),
            "doc_id": ids,
            "link": links[clusters],
        }
        return pa.table(columns).filter(
            (links[clusters] != ids) & ~members["is_core"].to_numpy()
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the lowest id in its connected component.

    ``is_duplicate`` is true for every other document in the cluster. Texts with no words, including
    nulls, are duplicates of each other; a text shorter than a shingle only matches the same words.
    Rows with the same ``doc_id`` count as one document, which can match on any of its texts. Rows
    with a null id and all other columns are ignored. Empty input gives empty output.

    A task holds at most two blocks of about ``block_shingles`` shingles, though very long texts are
    never split. The block size doesn't affect which candidates are verified.
    """
    ids = _select_texts(docs).select("doc_id").distinct()
    clusters = ids.join(
        _find_duplicates(docs, similarity, block_shingles), "doc_id", "left"
    )
    return clusters.select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.isnotnull("class_id").alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Keep the lowest-id document of each ``cluster_near_duplicates`` cluster, with all columns.

    If several rows have that id, one is kept. Rows with a null id can't be clustered and are kept.
    """
    duplicates = _find_duplicates(docs, similarity, block_shingles).select("doc_id")
    wrapped = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    canonical = wrapped.filter(F.isnotnull("doc_id")).join(
        duplicates, "doc_id", "left_anti"
    )
    deduped = canonical.groupBy("doc_id").agg(
        F.min_by("row", F.xxhash64("row.text")).alias("row")
    )
    return deduped.select("row.*").union(docs.filter(F.isnull("doc_id")))


def _select_texts(docs: DataFrame) -> DataFrame:
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.filter(F.isnotnull("doc_id"))


def _find_duplicates(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return a materialized table of duplicates, excluding the lowest id in each cluster."""
    spark = docs.sparkSession
    path = scratch_path(spark, "duplicates")
    with short_lived_scratch(spark):
        texts = deduplicate_rows(_select_texts(docs))
        sketches = texts.select(
            "doc_id", apply_text_udf(similarity.sketch, _SKETCH_SCHEMA).alias("sketch")
        )
        unique_sketches, exact_links = _deduplicate_sketches(
            materialize(sketches.select("doc_id", "sketch.*"))
        )
        members = _build_candidate_groups(unique_sketches)
        groups = _aggregate_by_key(
            members, "leader", _block_count(F.lit(True), block_shingles).alias("blocks")
        )
        members = materialize(members.join(groups, "leader").join(texts, "doc_id"))
        block_links = materialize(_verify_blocks(members, similarity))
        links = [exact_links, block_links]
        split_members = members.filter(F.col("blocks") > 1)
        if not split_members.isEmpty():
            links.append(
                _verify_across_blocks(
                    split_members, block_links, similarity, block_shingles
                )
            )
        duplicates = _resolve_duplicate_links(union_by_name(links))
        duplicates.write.parquet(path)
    return spark.read.schema(duplicates.schema).parquet(path)


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct bag of shingles, and links to it from its exact duplicates."""
    unique_sketches = materialize(
        sketches.groupBy("high", "low").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("size", "buckets")),
        )
    )
    duplicated = unique_sketches.filter(F.col("copies") > 1).selectExpr(
        "high", "low", "doc_id AS link"
    )
    return unique_sketches, sketches.join(duplicated, ["high", "low"]).select(
        "doc_id", "link"
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``size`` for the members of each candidate group."""
    entries = sketches.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = _aggregate_by_key(
        entries, "bucket", F.count("*").alias("count")
    ).filter(F.col("count") > 1)
    candidates = entries.join(shared_buckets, "bucket").groupBy("doc_id", "size")
    ranked = candidates.agg(
        F.sum("count").alias("mates"), F.collect_list("bucket").alias("shared")
    )
    member = F.struct("mates", "doc_id", "size").alias("guest")
    bucket_members = materialize(
        ranked.select(member, F.explode("shared").alias("bucket"))
    )

    hosts = _aggregate_by_key(bucket_members, "bucket", F.max("guest").alias("host"))
    member_hosts = materialize(
        bucket_members.join(hosts, "bucket").drop("bucket").distinct()
    )
    leaders = _aggregate_by_key(member_hosts, "guest", F.max("host")).toDF(
        "host", "leader"
    )
    members = member_hosts.join(leaders, "host").select(
        F.col("leader.doc_id").alias("leader"), F.inline(F.array("guest", "leader"))
    )
    return members.drop("mates").distinct()


def _aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute aggregates to be joined back on ``key``.

    The key is also returned as an aggregate. This forces Spark to reshuffle the result for the
    join, without which it can't split a skewed key's rows across tasks.
    """
    groups = df.groupBy(F.col(key).alias("group"))
    return groups.agg(F.min(key).alias(key), *aggregates).drop("group")


def _block_count(condition: Column, block_shingles: int) -> Column:
    """Return the number of blocks needed for the group members that match ``condition``."""
    load = F.when(condition, F.col("size") + _ROW_OVERHEAD).otherwise(0)
    return F.ceil(F.sum(load) / block_shingles)


def _verify_blocks(members: DataFrame, similarity: Similarity) -> DataFrame:
    is_leader = F.col("doc_id") == F.col("leader")
    hash_block = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    blocks = F.when(is_leader, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        hash_block
    )
    assigned = members.withColumns({"is_core": is_leader, "block": F.explode(blocks)})
    return _verify(assigned, F.col("block"), similarity)


def _verify_across_blocks(
    members: DataFrame,
    block_links: DataFrame,
    similarity: Similarity,
    block_shingles: int,
) -> DataFrame:
    """Compare each ``fringe`` block (members not linked to the leader) with every block."""
    join_keys = ["leader", "doc_id"]
    # An id with several texts may be isolated for only one of them, so track each text separately.
    members = members.withColumn("variant", F.xxhash64("text"))
    candidates = members.join(
        _find_isolated_members(members, similarity),
        [*join_keys, "variant"],
        "left_anti",
    )
    is_core = F.coalesce("link", "doc_id") == F.col("leader")
    flagged = materialize(
        candidates.join(block_links, join_keys, "left").withColumn("is_core", is_core)
    )
    is_core = F.col("is_core")
    num_fringe_blocks = F.col("fringe")
    num_core_blocks = F.col("core")
    groups = _aggregate_by_key(
        flagged,
        "leader",
        _block_count(~is_core, block_shingles).alias("fringe"),
        _block_count(is_core, block_shingles).alias("core"),
    )
    id_hash = F.xxhash64("doc_id")
    num_pairs = F.when(is_core, num_fringe_blocks).otherwise(
        num_fringe_blocks + num_core_blocks
    )
    assigned = flagged.join(groups.filter(num_fringe_blocks > 0), "leader").withColumns(
        {
            "block": F.when(
                is_core, num_fringe_blocks + F.pmod(id_hash, num_core_blocks)
            ).otherwise(F.pmod(id_hash, num_fringe_blocks)),
            "other": F.explode(F.sequence(F.lit(0), num_pairs - 1)),
        }
    )
    return _verify(assigned, F.sort_array(F.array("block", "other")), similarity)


def _verify(members: DataFrame, task_key: Column, similarity: Similarity) -> DataFrame:
    inputs = members.select(
        "leader", "doc_id", "text", "is_core", "block", task_key.alias("task")
    )
    tasks = inputs.groupBy("leader", "task")
    return tasks.applyInArrow(lambda table: similarity.verify(table), _LINKS_SCHEMA)


def _find_isolated_members(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Find members that share too little shingle weight with their group to reach the threshold."""
    weights = apply_text_udf(
        similarity.shares, "array<struct<shingle: long, share: double>>"
    )
    member_shingles = members.select(
        "leader", "doc_id", "variant", F.inline_outer(weights)
    )
    shingles = member_shingles.groupBy("leader", "shingle").agg(
        F.count("*").alias("holders"),
        *(F.min(name).alias(name) for name in ("doc_id", "variant", "share")),
    )
    unique_shingles = shingles.filter(F.col("holders") == 1).groupBy(
        "leader", "doc_id", "variant"
    )
    shared_weights = unique_shingles.agg((1 - F.sum("share")).alias("shared"))
    return shared_weights.filter(F.col("shared") < similarity.threshold - TOLERANCE)


def _resolve_duplicate_links(links: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` of linked documents, excluding each cluster's lowest id.

    Documents with a single ``link`` are already connected. Connected components runs only on the
    few that have several, to merge those links.
    """
    endpoints = links.select(
        F.explode(F.array("doc_id", "link")).alias("doc_id"), "link"
    )
    adjacency = materialize(
        endpoints.groupBy("doc_id").agg(F.collect_set("link").alias("links"))
    )
    edges = adjacency.filter(F.size("links") > 1).select(F.explode("links"), "doc_id")
    components = connected_components(edges.toDF("node", "link"))
    labelled = adjacency.withColumn("node", F.array_min("links")).join(
        components, "node", "left"
    )
    members = labelled.select(
        "doc_id", F.coalesce("component", "node").alias("component")
    )
    cluster_ids = _aggregate_by_key(
        members, "component", F.min("doc_id").alias("class_id")
    )
    return (
        members.join(cluster_ids, "component")
        .drop("component")
        .filter("doc_id != class_id")
    )
