"""Correlations between properties across calculations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    expr,
    inline,
    isnan,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from chemledger.functions.numbers import axis, bin_index, is_finite, pearson
from chemledger.operators.statistics import HISTOGRAM_BINS, filter_by_names
from chemledger.operators.summaries import rank_top_k
from chemledger.scaling.joins import join_groups
from chemledger.scaling.ranges import with_running_total
from chemledger.session import materialize


def column_name(name: str) -> str:
    """Sanitise a property name for use as a column name or in a file name."""
    return name.replace("/", "_")


def _columns(names: Sequence[str]) -> dict[str, str]:
    """Map property names to columns, appending ``_`` on collision (Spark is case-insensitive)."""
    columns, used_names = {}, {"calculation_id"}
    for name in dict.fromkeys(names):
        columns[name] = column_name(name)
        while columns[name].lower() in used_names:
            columns[name] += "_"
        used_names.add(columns[name].lower())
    return columns


def _quoted_columns(names: Sequence[str]) -> dict[str, str]:
    return {
        name: "`" + column.replace("`", "``") + "`"
        for name, column in _columns(names).items()
    }


def require_at_least_two_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if there are fewer than two properties to correlate."""
    if len(names) < 2:
        raise ValueError("A correlation needs at least two properties")


def pivot_properties(properties: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot the named properties into columns, with one row per calculation that has any of them.

    Accepts any property name. Duplicates resolve to the maximum value, with NaN ordered highest.
    """
    max_values = (
        F.max(when(col("property_name") == name, col("property_value"))).alias(column)
        for name, column in _columns(names).items()
    )
    return (
        filter_by_names(properties, *names).groupBy("calculation_id").agg(*max_values)
    )


def property_matrix(properties: DataFrame, names: Sequence[str]) -> DataFrame:
    """Run ``pivot_properties`` for user-facing output, rejecting exact duplicate column names."""
    columns = ["calculation_id", *map(column_name, names)]
    if not names or len(set(columns)) < len(columns):
        raise ValueError(
            f"Property names must give different column names: {list(names)}"
        )
    return pivot_properties(properties, names)


def with_completeness_flag(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``is_complete``, which is true when none of the named values is null or NaN."""
    presence_checks = (
        isnotnull(column) & ~isnan(column) for column in _quoted_columns(names).values()
    )
    return matrix.select("*", reduce(and_, presence_checks).alias("is_complete"))


def complete_cases(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter the matrix to rows where every named property is finite."""
    return matrix.filter(reduce(and_, map(is_finite, _quoted_columns(names).values())))


def correlation_matrix(cases: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute (pair_no, prop_a, prop_b, r, n) for each property pair in list order, in one pass.

    ``r`` is null where a property is constant or there are fewer than two ``complete_cases``.
    """
    require_at_least_two_names(names)
    columns = _quoted_columns(names)
    pairs = [
        struct(
            lit(pair_no).alias("pair_no"),
            lit(a).alias("prop_a"),
            lit(b).alias("prop_b"),
            pearson(columns[a], columns[b]).alias("r"),
        )
        for pair_no, (a, b) in enumerate(combinations(names, 2))
    ]
    aggregated = cases.agg(array(*pairs).alias("pairs"), count("*").alias("n"))
    return aggregated.select(inline("pairs"), "n")


def top_correlations(cases: DataFrame, names: Sequence[str], k: int = 10) -> DataFrame:
    """Return the top ``k`` pairs by absolute correlation, breaking ties by list order."""
    sort_order = [F.abs("r").desc_nulls_last(), asc("pair_no")]
    ranked = rank_top_k(correlation_matrix(cases, names), sort_order, k)
    return ranked.select("prop_a", "prop_b", "r", "n", "rank")


def top_pair_points(
    cases: DataFrame, names: Sequence[str], ranked_pairs: DataFrame
) -> DataFrame:
    """Return the scatter plot points for the pair ranked first by ``top_correlations``."""
    a, b = ranked_pairs.filter("rank = 1").select("prop_a", "prop_b").first()
    return cases.select(
        "calculation_id",
        lit(a).alias("prop_a"),
        lit(b).alias("prop_b"),
        col(_quoted_columns(names)[a]).alias("x"),
        col(_quoted_columns(names)[b]).alias("y"),
    )


def scatter_density(
    properties: DataFrame, x_name: str, y_name: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a 2D histogram of two properties, with an example calculation per non-empty bin."""
    names = [x_name, y_name]
    points = complete_cases(property_matrix(properties, names), names).toDF(
        "id", "x", "y"
    )
    points = materialize(points)
    axis_ranges = points.agg(
        struct(axis("x").alias("x"), axis("y").alias("y"))
    ).scalar()
    bin_cols = [
        bin_index(col(c), col(f"spans.{c}"), bins).alias(f"{c}_bin") for c in ("x", "y")
    ]
    return (
        points.withColumn("spans", axis_ranges)
        .groupBy(*bin_cols)
        .agg(count("*").alias("n"), F.min("id").alias("example_id"))
    )


def rank_correlations(cases: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` for each property pair, using average ranks for ties."""
    values = materialize(cases).select(
        "calculation_id",
        posexplode(array(*_quoted_columns(names).values())).alias("place", "value"),
    )
    value_counts = values.groupBy("place", "value").agg(count("*").alias("n"))
    ranks = with_running_total(
        value_counts, ["place"], ["value"], col("n"), "last_rank", like=values
    )
    ranks = ranks.selectExpr("place", "value", "last_rank - (n - 1) / 2 AS rank")
    ranked = (
        join_groups(values, ranks, ["place", "value"])
        .groupBy("calculation_id")
        .agg(
            *(
                expr(f"max(if(place = {position}, rank, NULL))").alias(column)
                for position, column in enumerate(_columns(names).values())
            )
        )
    )
    return correlation_matrix(ranked, names).selectExpr(
        "prop_a", "prop_b", "n", "r AS rho"
    )
