"""Outlier detection and sigma clipping for property values, grouped by name and units.

If every group fits in a task, each is processed there after a single shuffle. Otherwise groups stay
distributed and are processed in several passes, with only per-group statistics kept between passes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, median, try_divide

from chemledger.functions.numbers import stable_stddev
from chemledger.operators.statistics import filter_finite
from chemledger.scaling.groups import all_groups_fit_in_task
from chemledger.scaling.joins import broadcast_if_small, join_groups
from chemledger.scaling.quantiles import exact_median

# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin.
_MAD_TO_SIGMA = 0.6745
OUTLIER_THRESHOLD = 3.5

_VALUE_COLUMN = "property_value"
_GROUP_COLUMNS = ["property_name", "units"]
_CLIPPED_STATS_SCHEMA = (
    "property_name string, units string, n bigint, n_kept bigint, rounds int, mean double, "
    "stddev double"
)


def property_outliers(
    properties: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return the values whose absolute modified z-score exceeds ``threshold``.

    The score is based on each group's median and median absolute deviation (MAD).
    """
    deviation = col(_VALUE_COLUMN) - col("median")

    def with_mad_by_window(values: DataFrame) -> DataFrame:
        window = Window.partitionBy(*_GROUP_COLUMNS)
        values_with_median = values.withColumn(
            "median", median(_VALUE_COLUMN).over(window)
        )
        return values_with_median.withColumn(
            "mad", median(F.abs(deviation)).over(window)
        )

    def with_mad_by_joins(values: DataFrame) -> DataFrame:
        medians = exact_median(values, _GROUP_COLUMNS, _VALUE_COLUMN, "median")
        values_with_median = join_groups(
            values, broadcast_if_small(medians), _GROUP_COLUMNS
        )
        mads = exact_median(
            values_with_median.withColumn("off", F.abs(deviation)),
            _GROUP_COLUMNS,
            "off",
            "mad",
        )
        return join_groups(values_with_median, broadcast_if_small(mads), _GROUP_COLUMNS)

    score = try_divide(_MAD_TO_SIGMA * deviation, col("mad"))
    values = filter_finite(properties)
    enriched = (
        with_mad_by_window(values)
        if all_groups_fit_in_task(values, _GROUP_COLUMNS)
        else with_mad_by_joins(values)
    )
    scored = enriched.select(
        "calculation_id",
        *_GROUP_COLUMNS,
        _VALUE_COLUMN,
        "median",
        "mad",
        score.alias("score"),
    )
    return scored.filter(F.abs("score") > threshold)


def clipped_property_stats(
    properties: DataFrame, n_sigma: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each group's mean and standard deviation after iterative clipping at ``n_sigma``."""

    def sigma_clip(group: pa.Table) -> pa.Table:
        inliers = group[_VALUE_COLUMN].to_numpy()
        iterations = 0
        while iterations < max_iterations and np.ptp(inliers) > 0:
            is_inlier = np.abs(inliers - inliers.mean()) <= n_sigma * inliers.std(
                ddof=1
            )
            if is_inlier.all() or not is_inlier.any():
                break
            inliers = inliers[is_inlier]
            iterations = iterations + 1
        stddev = (
            inliers.std(ddof=1)
            if np.ptp(inliers) > 0
            else 0.0 if len(inliers) > 1 else None
        )
        return pa.table(
            {name: group[name][:1] for name in _GROUP_COLUMNS}
            | dict(
                n=[group.num_rows],
                n_kept=[len(inliers)],
                rounds=pa.array([iterations], pa.int32()),
            )
            | dict(mean=[inliers.mean()], stddev=pa.array([stddev], pa.float64()))
        )

    values = filter_finite(properties).drop("calculation_id")
    if all_groups_fit_in_task(values, _GROUP_COLUMNS):
        return values.groupBy(*_GROUP_COLUMNS).applyInArrow(
            sigma_clip, _CLIPPED_STATS_SCHEMA
        )
    return _sigma_clip_iteratively(values, n_sigma, max_iterations)


def _sigma_clip_iteratively(
    values: DataFrame, n_sigma: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip each group using repeated distributed aggregations.

    A group's inliers always form an interval, so it has converged once neither its minimum nor its
    maximum would be clipped.
    """
    agg_exprs = [
        count("*").alias("n_kept"),
        avg(_VALUE_COLUMN).alias("mean"),
        stable_stddev(_VALUE_COLUMN).alias("stddev"),
        F.min(_VALUE_COLUMN).alias("low"),
        F.max(_VALUE_COLUMN).alias("high"),
    ]

    def is_outlier(col_name: str) -> Column:
        return F.abs(col(col_name) - col("mean")) > n_sigma * col("stddev")

    has_outliers = (col("low") < col("high")) & (is_outlier("low") | is_outlier("high"))
    is_inlier = col(_VALUE_COLUMN).between(col("low"), col("high")) & ~is_outlier(
        _VALUE_COLUMN
    )
    group_stats = values.groupBy(*_GROUP_COLUMNS).agg(count("*").alias("n"), *agg_exprs)
    final_stats = []
    for iteration in range(max_iterations):
        group_stats = broadcast_if_small(group_stats)
        final_stats.append(
            group_stats.filter(~has_outliers).withColumn("rounds", lit(iteration))
        )
        if group_stats.filter(has_outliers).isEmpty():
            break
        inliers = join_groups(
            values, group_stats.filter(has_outliers), _GROUP_COLUMNS
        ).filter(is_inlier)
        group_stats = inliers.groupBy(*_GROUP_COLUMNS, "n").agg(*agg_exprs)
    else:
        final_stats.append(group_stats.withColumn("rounds", lit(max_iterations)))
    results = reduce(DataFrame.unionByName, final_stats)
    return results.select(*_GROUP_COLUMNS, "n", "n_kept", "rounds", "mean", "stddev")
