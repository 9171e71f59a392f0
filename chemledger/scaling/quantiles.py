"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's values in one task. For groups too large for
that, a quantile sketch first brackets each requested quantile. Snapping values outside the brackets
to a bracket boundary preserves their order, and therefore the quantiles, while nearly all of the
group is pre-aggregated into a few counts before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, percentile_approx, when

from chemledger.scaling.groups import all_groups_fit_in_task
from chemledger.scaling.joins import broadcast_if_small, join_groups
from chemledger.scaling.ranges import with_running_total
from chemledger.session import materialize

# The sketch's relative rank error is at most 1/_ACCURACY; brackets allow twice that.
_ACCURACY = 10_000
_MARGIN = 2 / _ACCURACY


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: dict[str, int],
) -> DataFrame:
    """Return, per group and named percentile P, the smallest value >= P percent of the values."""
    if all_groups_fit_in_task(df, group_cols):
        window = Window.partitionBy(*group_cols)
        counts = df.select(
            *group_cols,
            col(value_col).alias("value"),
            count("*").over(window.orderBy(value_col)).alias("so_far"),
            count("*").over(window).alias("total"),
        )
    else:
        counts = _cumulative_counts_near_percentiles(
            df, group_cols, value_col, sorted(percentiles.values())
        )
    return counts.groupBy(*group_cols).agg(
        *(
            expr(
                f"min(value) FILTER (WHERE 100 * so_far >= {percentile} * total)"
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute exact medians when some group is known to be too large for Spark's ``median``."""
    lower = expr("min(value) FILTER (WHERE 2 * so_far >= total)")
    upper = expr("min(value) FILTER (WHERE 2 * so_far > total)")
    median = when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
    return (
        _cumulative_counts_near_percentiles(df, group_cols, value_col, [50])
        .groupBy(*group_cols)
        .agg(median.alias(output_col))
    )


def _cumulative_counts_near_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return distinct values near the ascending percentiles, with cumulative and total counts."""
    probabilities = [
        min(1.0, max(0.0, percentile / 100 + offset))
        for percentile in percentiles
        for offset in (-_MARGIN, _MARGIN)
    ]
    brackets = df.groupBy(*group_cols).agg(
        percentile_approx(value_col, probabilities, _ACCURACY).alias("_edges"),
        count("*").alias("total"),
    )
    counts = materialize(
        join_groups(df, broadcast_if_small(brackets), group_cols)
        .groupBy(
            *group_cols,
            "total",
            _snap_to_brackets(col(value_col), len(percentiles)).alias("value"),
        )
        .agg(count("*").alias("n"))
    )
    if all_groups_fit_in_task(counts, group_cols):
        window = Window.partitionBy(*group_cols).orderBy("value")
        return counts.withColumn("so_far", F.sum("n").over(window))
    return with_running_total(counts, group_cols, ["value"], col("n"), "so_far")


def _snap_to_brackets(value: Column, n_brackets: int) -> Column:
    """Snap values outside the brackets to the nearest boundary below, or the first if none is."""
    boundaries = col("_edges")
    snapped = boundaries[0]
    for bracket in range(n_brackets):
        low = boundaries[2 * bracket]
        high = boundaries[2 * bracket + 1]
        snapped = when(value >= low, least(value, high)).otherwise(snapped)
    return snapped
