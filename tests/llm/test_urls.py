"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, format_string, lit

from chemledger.llm import bloom
from chemledger.llm.urls import Rule, canonical_url, filter_urls, flag_blocklisted
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpora import uses_python_udf

RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("allow", "tie.example", "/a"),
    Rule("block", "tie.example", "/a"),
]


def create_urls_df(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def create_sequential_urls_df(spark, *range_args):
    return spark.range(*range_args).select(
        format_string("http://a.example/%d", "id").alias("url")
    )


def test_rules_take_precedence_over_blocklist(spark):
    expected = [
        (
            "HTTP://Example.COM/en/x?q#f",
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?to=http://b/c", "example.com", "", None, "allow"),
        ("https://example.com:8/en/", "example.com:8", "/en/", None, "allow"),
        ("https://example.com/listed", "example.com", "/listed", "com/", "allow"),
        ("https://tie.example/ab", "tie.example", "/ab", "tie.example/a", "block"),
        ("https://www.bad.example/x/#top", "www.bad.example", "/x/", None, "block"),
        ("https://www.bad.example/x/#top", "www.bad.example", "/x/", None, "block"),
        ("://É.example/a\nb", "É.example", "/a\nb", None, "allow"),
        ("x://h/" + "a/" * 200_000, "h", "/" + "a/" * 200_000, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = ["http://bad.example/x"] * 2 + [
        "http://example.com/listed",
        None,
        "example.com/en/",
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("block", "bits", "entry", "host", "verdict")
    }
    pages_df = create_urls_df(spark, [row[0] for row in expected]).withColumns(
        conflicting_columns
    )
    result_df = filter_urls(pages_df, create_urls_df(spark, blocklist), RULES)
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_rows_equal(
        result_df.select("block", "bits", "entry").distinct(), [("mine",) * 3]
    )
    assert "ShuffledHashJoin" in get_physical_plan(result_df) and not uses_python_udf(
        result_df
    )


def test_canonical_url_normalizes_variants(spark):
    expected = [
        (
            "https://me@WWW.A.example.:443/p/?b=2&utm_source=x&a=1&ref=y#f",
            "a.example/p?a=1&b=2",
        ),
        ("http://a.example:8080//", "a.example:8080"),
        ("http://a.example/P?reference=1&", "a.example/P?reference=1"),
        ("http:///p", None),
    ]
    input_df = create_urls_df(spark, [row[0] for row in expected])
    assert_rows_equal(input_df.select("url", canonical_url(col("url"))), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    url = col("url")
    blocks_df = bloom.build_bloom_blocks(
        create_sequential_urls_df(spark, 3200), n_blocks=100
    )
    joined_df = create_sequential_urls_df(spark, 23_200).join(
        blocks_df, bloom.block_index(url, 100) == blocks_df.block, "left"
    )
    candidates_df = joined_df.filter(bloom.might_contain(col("bits"), url)).select(
        "url"
    )
    assert create_sequential_urls_df(spark, 3200).exceptAll(candidates_df).isEmpty()
    assert candidates_df.count() < 3200 + 100


def test_join_removes_false_positives_from_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    flagged_df = flag_blocklisted(
        create_sequential_urls_df(spark, 3000),
        create_sequential_urls_df(spark, 0, 6000, 3),
    )
    assert_rows_equal(
        flagged_df.groupBy("listed").count(), [(True, 1000), (False, 2000)]
    )


def test_large_non_canonical_blocklist_matches_exactly_despite_false_positives(spark):
    pages_df = create_sequential_urls_df(spark, 5000)
    url_variant = format_string("HTTPS://www.A.example:443/%d/?utm_source=x#top", "id")
    blocklist_df = spark.range(0, 70_000, 7).select(url_variant.alias("url"))
    canonical_dfs = (
        df.select(canonical_url(col("url")).alias("c"))
        for df in (pages_df, blocklist_df)
    )
    candidates_df, _ = bloom.split_by_filter(
        next(canonical_dfs), "c", next(canonical_dfs), bits_per_entry=6
    )
    assert 715 + 100 < candidates_df.count() < 2000
    flagged_df = flag_blocklisted(pages_df, blocklist_df, bits_per_url=6)
    assert_rows_equal(
        flagged_df.filter("listed").select("url"),
        create_sequential_urls_df(spark, 0, 5000, 7),
    )


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    empty_df = create_urls_df(spark, [])
    urls_df = create_sequential_urls_df(spark, 2)
    assert filter_urls(empty_df, urls_df, RULES).count() == 0
    assert_rows_equal(
        filter_urls(urls_df, empty_df).select("rule", "verdict"), [(None, "allow")] * 2
    )
    with pytest.raises(ValueError):
        filter_urls(urls_df, empty_df, [Rule("deny", "com")])
