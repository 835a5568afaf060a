"""Tests for URL filtering against brute-force rule matching. All hosts are fictitious."""

from random import Random

import pytest
from pyspark.sql import functions as F

from cardwarden.llm import queries
from cardwarden.llm.bloom_cascade import BloomCascade
from cardwarden.llm.url_filter import apply_url_rules
from cardwarden.operators.frames import create_literal_df
from cardwarden.statements import statement
from tests.llm.corpus import assert_no_python_udfs, with_conflicting_columns
from tests.support.comparison import assert_rows_equal, diff_against_sql
from tests.support.plans import get_physical_plan


def pages(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], "url string")


def rules(spark, rows):
    return create_literal_df(spark, rows, "host string, path string, verdict string")


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_member = F.col("id") % 20 == 0
    cascade = BloomCascade.of(
        universe_df.filter(is_member), universe_df, max_bytes=10_000
    )
    assert len(cascade.levels) > 2
    assert not universe_df.filter(
        cascade.levels[0].accepts(F.col("key")) != is_member
    ).isEmpty()
    assert universe_df.filter(cascade.contains(F.col("key")) != is_member).isEmpty()
    with pytest.raises(ValueError, match="over 100 bytes"):
        BloomCascade.of(universe_df.filter(is_member), universe_df, max_bytes=100)


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 1000], ids=["one pass", "several passes"]
)
def test_many_overlapping_rules(spark, max_bytes):
    rng = Random(0)

    def generate_host_and_path(max_depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "dd"], k=rng.randint(1, max_depth))
        )
        return host, "/" + "".join(rng.choices("xyz/", k=rng.randint(1, max_depth)))

    verdicts = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(200)
    }
    expected = []
    for host, path in (generate_host_and_path(5) for _ in range(4000)):
        matching_rules = [
            (h, p)
            for h, p in verdicts
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        verdict = verdicts.get(longest_match, "block")
        expected.append(
            (f"http://{host}{path}", longest_match and "".join(longest_match), verdict)
        )
    rules_df = rules(spark, [(*rule, verdict) for rule, verdict in verdicts.items()])
    result_df = apply_url_rules(
        pages(spark, [row[0] for row in expected]), rules_df, "block", max_bytes
    )
    assert_rows_equal(result_df.select("url", "rule", "verdict"), expected)


def test_edge_case_urls_and_rules(spark):
    long_path = "/es/" + "é" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        (
            "x://É.EXAMPLE.org/es/#a://b",
            "É.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "http://example.org/en/1\n9",
            "example.org",
            "/en/1\n9",
            "example.org/en/1",
            "block",
        ),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("http://a.both.test", "a.both.test", "", "both.test", "block"),
        ("http://netx/", "netx", "/", None, "allow"),
    ]
    edge_case_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "x", "block"),
        ("netx", "/", None),
    ]
    edge_case_rules += [("BOTH.test", None, "block"), ("both.test", "", "allow")]
    input_df = with_conflicting_columns(
        pages(spark, [row[0] for row in expected]), "host", "rule", "verdict"
    )
    result_df = apply_url_rules(
        input_df,
        with_conflicting_columns(
            rules(spark, [*queries.URL_RULES, *edge_case_rules]), "blocks"
        ),
    )
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert result_df.columns == [*input_df.columns, "path"]


def test_no_rules_or_no_pages(spark):
    result_df = apply_url_rules(pages(spark, ["http://a/b"]), rules(spark, []))
    assert_rows_equal(result_df, [("http://a/b", "a", "/b", None, "allow")])
    assert_rows_equal(
        apply_url_rules(pages(spark, []), rules(spark, queries.URL_RULES)), []
    )


def test_sample_pages_match_reference_sql_without_join_or_shuffle(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    result_df = queries.page_verdicts(spark, folder)
    assert not diff_against_sql(result_df.toArrow(), statement("page_verdicts"), folder)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Join", "Exchange", "from_json")
    )
    assert_no_python_udfs(result_df)
