"""Allow or block pages using host and path rules, without a join.

A rule's key is its host concatenated with its path. Each URL yields the candidate keys of all rules
that could match it, and a Bloom filter cascade over the corpus's keys tests exactly which are real
rules. Evaluation is then one projection, so even a host with a third of the pages causes no skew.
"""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.bloom_cascade import BYTES_PER_KEY, BloomCascade
from cardwarden.llm.columns import constant_array
from cardwarden.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = 64 << 20
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host follows the first ``://``, with A-Z lowercased, and the path ends before ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. Each row of ``rules`` (``host``,
    ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest match wins, with ties going to the longer host. If nothing matches, the rule is
    null and the verdict is ``default``.

    A null rule path is treated as empty. Rules without a host or a known verdict are ignored, and
    conflicting verdicts resolve to block. ``pages`` is read three times and must not change between
    reads. Its rows and columns are preserved, except that the four output columns replace any with
    the same names. Empty input gives empty output.

    ``max_bytes`` limits each of the two cascades sent to a task; the default fits four million
    rules. Larger rule sets are applied in several passes over the pages, with the same result.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    default_cols = {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
    result_df = pages.withColumns(
        {"host": _lower_ascii(host), "path": path, **default_cols}
    )

    indexed_rules = materialize(_index_rules(rules))
    num_passes = ceil(indexed_rules.count() * BYTES_PER_KEY / max_bytes)
    for pass_index in range(num_passes):
        rule_batch = indexed_rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        result_df = _apply_overriding_rules(
            materialize(result_df) if pass_index else result_df, rule_batch, max_bytes
        )
    return result_df


def _apply_overriding_rules(
    pages: DataFrame, indexed_rules: DataFrame, max_bytes: int
) -> DataFrame:
    """Update ``rule`` and ``verdict`` where ``indexed_rules`` has a higher-precedence match."""
    keys = _candidate_keys(indexed_rules)
    rule_filter = BloomCascade.of(
        indexed_rules, pages.select(F.explode(keys).alias("key")), max_bytes
    )
    block_filter = BloomCascade.of(
        indexed_rules.filter("blocks"), indexed_rules, max_bytes
    )

    def with_precedence(rule: Column, verdict: Column) -> Column:
        host = F.substring_index(rule, "/", 1)
        lengths = F.length(rule).alias("length"), F.length(host).alias("host_length")
        return F.struct(*lengths, rule.alias("rule"), verdict.alias("verdict"))

    matches = F.transform(
        F.filter(keys, rule_filter.contains),
        lambda key: with_precedence(
            key, F.when(block_filter.contains(key), BLOCK).otherwise(ALLOW)
        ),
    )
    best_match = F.greatest(
        F.array_max(matches), with_precedence(F.col("rule"), F.col("verdict"))
    )
    result_cols = {name: F.col("rule")[name] for name in ("rule", "verdict")}
    return pages.withColumn("rule", best_match).withColumns(result_cols)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _index_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate the valid rules, returning the key, shape and verdict of each."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_well_formed = host.rlike(r"\A[^/]+\z") & F.left(path, F.lit(1)).isin("", "/")
    valid_rules = rules.filter(is_well_formed & F.col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.groupBy(
        F.concat(host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("characters"),
    ).agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))


def _candidate_keys(indexed_rules: DataFrame) -> Column:
    """Build a URL's lookup keys by truncating it to each rule *shape* (host labels, path length).

    The number of shapes is bounded by the longest host and path, regardless of the rule count.
    """
    shapes = [
        row.asDict()
        for row in indexed_rules.select("labels", "characters").distinct().collect()
    ]
    applicable_shapes = F.filter(
        constant_array(shapes, "struct<labels: int, characters: int>"),
        lambda shape: shape["characters"] <= F.octet_length("path"),
    )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.concat(domain, F.left("path", shape["characters"]))

    return F.transform(applicable_shapes, build_key)
