"""URL filtering using only built-in Spark functions.

The canonical URLs of a blocklist are loaded into a blocked Bloom filter, which has a bounded size
regardless of the list's length and is broadcast. Pages that miss the filter need no shuffle. Only
candidate matches go through an exact hash join with the blocklist to remove false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    when,
)

from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.llm.bloom import split_by_filter
from chemledger.llm.corpus import checkpoint_and_release_shuffles, unique_column_name
from chemledger.llm.words import ascii_lower
from chemledger.scaling.joins import splittable
from chemledger.session import configure

# Query parameters that track the traffic source and do not identify the page.
_TRACKING_PARAMETER_PATTERN = r"^(utm_\w+|fbclid|gclid|msclkid|ref)(=|\z)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict``.

    Both DataFrames need a ``url`` column. ``rules`` is a small, hand-written set in which the
    longest match takes precedence; ties prefer block rules, then the longer host. A page with no
    matching rule is blocked if its canonical URL is on the blocklist, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and never matches, either as a
    page or as a blocklist entry. Each input row yields one output row, even with duplicate pages or
    entries. An empty blocklist blocks nothing, and long URLs are not truncated.
    """
    parsed = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    return flag_blocklisted(parsed, blocklist, bits_per_url).withColumns(
        {
            "rule": rule["pattern"],
            "verdict": coalesce(rule["verdict"], blocklist_verdict),
        }
    )


def flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, bits_per_url: int = 16
) -> DataFrame:
    """Add or replace ``canonical_url`` and ``listed``, which flags exact blocklist matches."""
    configure(pages.sparkSession)
    entries = with_column_evaluated_once(
        blocklist.select("url"), "url", canonical_url(col("url"))
    )
    entries = checkpoint_and_release_shuffles(entries.dropna().distinct())
    normalized = with_column_evaluated_once(
        pages, "canonical_url", canonical_url(col("url"))
    )
    candidates, unmatched = split_by_filter(
        normalized, "canonical_url", entries, bits_per_url
    )

    entry_col = unique_column_name(pages, "entry")
    lookup = splittable(entries, "url").toDF(entry_col).hint("shuffle_hash")
    joined = candidates.join(lookup, col("canonical_url") == col(entry_col), "left")
    combined = unmatched.withColumn(entry_col, lit(None)).union(joined)
    return combined.withColumn("listed", col(entry_col).isNotNull()).drop(entry_col)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, a leading ``www.``, default ports, trailing dots and slashes,
    tracking parameters and the fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = rtrim(url_path(url), lit("/"))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block: {rule}")
        host_matches = concat(lit("."), host).endswith(
            ascii_lower(lit(f".{rule.host}"))
        )
        pattern = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        decision = struct(pattern.alias("pattern"), verdict.alias("verdict"))
        return when(host_matches & path.startswith(rule.path), decision)

    ranked = sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict == "block", len(r.host))
    )
    no_rule = lit(None).cast("struct<pattern string, verdict string>")
    return coalesce(*map(match_rule, reversed(ranked)), no_rule)
