"""Queries that run each corpus operator with standard settings on a folder of exported tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm.decontamination import find_leaks
from cardwarden.llm.language import identify_language, train_language_model
from cardwarden.llm.mixing import plan_mix, repeating_weights, word_count
from cardwarden.llm.near_duplicates import cluster_near_duplicates
from cardwarden.llm.quality import (
    extract_text_features,
    score_quality,
    train_quality_model,
)
from cardwarden.llm.repeats import remove_duplicate_substrings
from cardwarden.llm.search import quantise, top_k
from cardwarden.llm.sharding import assign_shards, text_size_bytes
from cardwarden.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from cardwarden.sources.scratch import materialize

NUM_SHARDS = 16
QUALITY_THRESHOLD = 0.7
MIX_CONFIG = {"weights": repeating_weights((5, 2, 1)), "share": 1.5, "max_epochs": 2}
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    predictions = identify_language(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, excluding the 25% marked ``held_out`` from training."""
    held_out = _assign_fold(4) == 2
    docs = read_table(spark, folder, "documents")
    doc_features = materialize(extract_text_features(docs).select("doc_id", "features"))
    model = train_quality_model(
        doc_features, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(doc_features, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of 16 shards of roughly equal size in bytes.

    Documents are ordered by text checksum, then id. This mixes the corpus evenly and keeps
    identical texts adjacent, so duplicates are only separated at a shard boundary.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    docs = read_table(spark, folder, "documents")
    manifest = materialize(
        docs.select("doc_id", text_size_bytes().alias("size"), checksum)
    )
    sharded = assign_shards(
        manifest, NUM_SHARDS, F.col("size"), [F.col("text_crc32"), F.col("doc_id")]
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(*manifest.columns, strategy, "shard", "slot", grown_shard)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and best-matching item."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    best_match = F.array_min(F.arrays_zip("leaks.edits", "leaks.item_id"))
    return find_leaks(docs.select("doc_id", "text"), items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).alias("n_items"),
        *(best_match[name].alias(name) for name in ("item_id", "edits")),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near duplicates using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats on removing substrings of 50+ bytes seen in earlier documents."""
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages matching no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document adds to a mix of 150% of the corpus, capped at two epochs."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    planned = plan_mix(doc_sizes, F.col("size"), **MIX_CONFIG)
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest quantised inner product."""
    vectors = quantise(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", scale=256
    )
    matches = top_k(
        vectors.filter(F.col("id") % 50 == 0), vectors, k=5, skip_own_id=True
    )
    return matches.withColumnRenamed("id", "vec_id")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
