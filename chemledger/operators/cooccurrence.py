"""Pairwise-complete correlations between all properties.

Each task pre-aggregates its calculations into centred moments per property pair, so only the
moments are shuffled. Centring avoids catastrophic cancellation from large means or outliers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chemledger.functions.numbers import clamp_correlation
from chemledger.operators.statistics import filter_finite
from chemledger.scaling.groups import repartition_for_compute
from chemledger.scaling.pairs import (
    PairBatch,
    dispatch_by_pair_count,
    map_groups,
    map_tiles,
)

_PAIR_COLUMNS = ["prop_a", "prop_b"]
_MOMENTS_SCHEMA = (
    "prop_a string, prop_b string, part bigint, n bigint, ab double, "
    "mean_a double, aa double, low_a double, high_a double, "
    "mean_b double, bb double, low_b double, high_b double"
)
# Number of salt buckets per property pair in the first stage of merging moments.
_MERGE_BUCKETS = 256


def all_pair_correlations(properties: DataFrame, min_cases: int = 3) -> DataFrame:
    """Return (prop_a, prop_b, n, r) for each property pair in at least ``min_cases`` calculations.

    Uses the maximum finite value per calculation and property. ``r`` is null if either property
    is constant.
    """
    id_col = "calculation_id"
    name_col = "property_name"

    def get_max_values(df: DataFrame) -> DataFrame:
        return df.groupBy(id_col, name_col).agg(F.max("property_value").alias("value"))

    def compute_group_moments(df: DataFrame) -> DataFrame:
        values = get_max_values(repartition_for_compute(df, id_col))
        return map_groups(
            values,
            id_col,
            name_col,
            _moment_kernel,
            _MOMENTS_SCHEMA,
            chunk_pairs=1 << 18,
        )

    def compute_tiled_moments(df: DataFrame) -> DataFrame:
        return map_tiles(
            get_max_values(df), [id_col], name_col, _moment_kernel, _MOMENTS_SCHEMA
        )

    moments = dispatch_by_pair_count(
        filter_finite(properties).drop("units"),
        id_col,
        compute_group_moments,
        compute_tiled_moments,
    )
    merged = _merge_moments(
        _merge_moments(moments, [*_PAIR_COLUMNS, "part"]), _PAIR_COLUMNS
    )
    r = expr(
        "if(low_a < high_a AND low_b < high_b, try_divide(ab, sqrt(aa) * sqrt(bb)), NULL)"
    )
    return merged.filter(col("n") >= min_cases).select(
        *_PAIR_COLUMNS, "n", clamp_correlation(r).alias("r")
    )


def _moment_kernel(chunks: Iterator[PairBatch]) -> Iterator[dict]:
    for pairs in chunks:
        names = pairs.rows["property_name"].unique().sort()
        name_codes = (
            pc.index_in(pairs.rows["property_name"], names).to_numpy().astype(np.int64)
        )
        is_ordered = name_codes[pairs.first] < name_codes[pairs.second]
        a, b = np.where(
            is_ordered, (pairs.first, pairs.second), (pairs.second, pairs.first)
        )
        pair_keys = (name_codes[a] * len(names) + name_codes[b]).astype(
            np.min_scalar_type(len(names) ** 2)
        )
        sort_order = np.argsort(pair_keys, kind="stable")
        starts = np.flatnonzero(np.diff(pair_keys[sort_order], prepend=0))
        n = np.diff(starts, append=len(pair_keys))

        salt = (
            zlib.crc32(str(pairs.rows["calculation_id"][0]).encode()) % _MERGE_BUCKETS
        )
        moments = dict(n=n, part=np.full(len(n), salt))
        centred = {}
        for side, row_indices in (("a", a[sort_order]), ("b", b[sort_order])):
            values = pairs["value"][row_indices]
            mean = np.add.reduceat(values, starts) / n
            centred[side] = values - np.repeat(mean, n)
            moments[f"prop_{side}"] = names.take(name_codes[row_indices[starts]])
            moments[f"mean_{side}"] = mean
            moments[side + side] = np.add.reduceat(centred[side] ** 2, starts)
            moments[f"low_{side}"] = np.minimum.reduceat(values, starts)
            moments[f"high_{side}"] = np.maximum.reduceat(values, starts)
        yield moments | dict(ab=np.add.reduceat(centred["a"] * centred["b"], starts))


def _merge_moments(moments: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge partial moments (Chan, Golub and LeVeque): recentre on the pooled mean and sum."""
    group_window = Window.partitionBy(*group_cols)
    pooled_means = {
        f"common_{side}": F.sum(expr(f"n * mean_{side}")).over(group_window)
        / F.sum("n").over(group_window)
        for side in "ab"
    }
    agg_exprs = ["sum(n) AS n"]
    for x, y in ("aa", "ab", "bb"):
        correction = f"(mean_{x} - common_{x}) * (mean_{y} - common_{y})"
        agg_exprs.append(f"sum({x}{y} + n * {correction}) AS {x}{y}")
    for side in "ab":
        agg_exprs.append(f"first(common_{side}) AS mean_{side}")
        agg_exprs += [
            f"min(low_{side}) AS low_{side}",
            f"max(high_{side}) AS high_{side}",
        ]
    return (
        moments.withColumns(pooled_means)
        .groupBy(*group_cols)
        .agg(*map(expr, agg_exprs))
    )
