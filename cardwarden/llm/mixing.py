"""Mix sources according to target weights, with a cap on the number of epochs per source.

Capped water-filling converts the weights to target sizes. Each source contributes full epochs of
its documents, then samples the remainder in seeded random order until it meets its target. To avoid
a full sort, sizes are aggregated over equal-width bands of the sampling hash, and only the band
containing a source's cutoff is processed row by row.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.llm.columns import wrap_rows, constant_array, unwrap_rows, unit_hash
from cardwarden.operators.running import order_groups
from cardwarden.operators.skew import salted_join
from cardwarden.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per source, identified by ``name``.
Weights = Callable[[DataFrame], DataFrame]

_BANDS = 4096


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    num_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def named_weights(weights: Mapping[str, float], others: float = 0) -> Weights:
    """Assign weights by source name. Unlisted and null sources default to ``others``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        names = constant_array(list(weights), "string")
        weight_map = F.map_from_arrays(
            names, constant_array(list(weights.values()), "double")
        )
        weight = F.coalesce(F.try_element_at(weight_map, "name"), F.lit(others))
        return sources.withColumn("weight", weight)

    return add_weights


def repeating_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        # There may be one source per website, so avoid numbering them all in a single task.
        ordered = order_groups(sources.withColumn("all", F.lit(0)), ["all"], ["name"])
        weight = F.get(
            constant_array(list(cycle), "double"), F.col("below") % len(cycle)
        )
        return ordered.with_place(F.lit(1)).rows.select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    share: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and the number of ``copies`` of each row.

    A budget of ``share`` times the total ``size`` is allocated to the sources by weight. Each is
    capped at ``max_epochs`` times its own size; the excess is redistributed by weight, or discarded
    once all are capped. A source's sampled size is within half a document of its target.

    A null ``source`` is treated as its own source. Null or negative sizes and weights count as 0,
    and a source of size 0 contributes nothing. Rows are sampled by a hash of ``seed`` and
    ``doc_id`` (or size, if the id is null), so the result is deterministic and rows with the same
    id are sampled together. Input columns are preserved, except that the three output columns are
    overwritten. Empty input gives empty output.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    # Nulls compare equal inside a struct, which makes the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("name"))
    sample_hash = unit_hash(F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), size))
    keyed = wrap_rows(docs, source=source_key, draw=sample_hash, size=size)
    sizes = materialize(keyed.drop("row"))

    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted = weights(sources.withColumn("name", F.col("source.name")))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0)).alias("weight")
    targets = allocate_capped_targets(
        materialize(weighted.select(*sources.columns, weight)), share, max_epochs
    )
    planned = salted_join(
        keyed, _compute_sampling_cutoffs(sizes, targets), ["source"], measured_on=sizes
    )
    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(
        0
    )
    return unwrap_rows(
        planned, source_size=F.col("source_size"), target=F.col("target"), copies=copies
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    share: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, unchanged, by the number of copies that ``plan_mix`` assigns to it."""
    wrapped = wrap_rows(docs, doc_id=F.col("doc_id"), source=F.col("source"), size=size)
    planned = plan_mix(wrapped, F.col("size"), weights, share, max_epochs, seed)
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def allocate_capped_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``, computed from its ``source_size`` and ``weight``.

    The water-filling *level* is the allocation per unit of weight. Sources that reach their cap
    are clamped, and the level is raised to redistribute the excess until no more reach theirs.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= level * weight
        remaining = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        level_expr = F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        num_capped, next_level = sources.agg(F.count_if(is_capped), level_expr).first()
        if num_capped <= prev_num_capped or next_level is None:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), level * weight)
            )
        level, prev_num_capped = next_level, num_capped


def _compute_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Materialize the targets with full ``epochs`` and the partial-epoch cutoff ``last_draw``."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = targets.withColumn("epochs", epochs)
    remainders = targets.selectExpr("source", "target - epochs * source_size AS rest")
    size, remainder = F.col("size"), F.col("rest")

    def sum_preceding_sizes(order_col: str) -> Column:
        return (
            F.sum("size").over(Window.partitionBy("source").orderBy(order_col)) - size
        )

    banded = sizes.withColumn("band", F.floor(F.col("draw") * _BANDS))
    bands = (
        banded.groupBy("source", "band")
        .agg(F.sum("size").alias("size"))
        .join(remainders, "source")
    )
    bands = bands.withColumn("rest", remainder - sum_preceding_sizes("band"))
    cutoff_bands = bands.filter((remainder > 0) & (remainder <= size)).select(
        "source", "band", "rest"
    )

    grouped = banded.join(cutoff_bands, ["source", "band"]).groupBy(
        "source", "band", "rest", "draw"
    )
    within_target = sum_preceding_sizes("draw") + size / 2 < remainder
    candidates = grouped.agg(F.sum("size").alias("size")).withColumn(
        "fits", within_target
    )
    below_band = F.col("band") / _BANDS - 2**-53
    cutoff = F.max(F.when(F.col("fits"), F.col("draw")).otherwise(below_band)).alias(
        "last_draw"
    )
    return materialize(
        targets.join(candidates.groupBy("source").agg(cutoff), "source", "left")
    )
