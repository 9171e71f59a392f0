"""Compute distributions of property values. Units are treated as labels and never converted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from chemledger.functions.numbers import (
    axis,
    bin_edge,
    bin_index,
    finite_or_null,
    is_finite,
    stable_stddev,
)
from chemledger.operators.summaries import rank_top_k
from chemledger.scaling.joins import broadcast_if_small

HISTOGRAM_BINS = 30
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_VALUE_COLUMN = "property_value"
_NAME_KEY = ["property_name"]
_BUCKETS_PER_RANK = 16


def filter_by_names(properties: DataFrame, *names: str) -> DataFrame:
    """Return the rows whose ``property_name`` exactly matches one of ``names``."""
    return properties.filter(col("property_name").isin(*names))


def filter_finite(properties: DataFrame) -> DataFrame:
    """Drop the rows whose value is null, NaN or infinite."""
    return properties.filter(is_finite(_VALUE_COLUMN))


def property_stats(properties: DataFrame) -> DataFrame:
    """Compute each property's row count and the range, mean and sample stddev of finite values."""
    return (
        properties.withColumn(_VALUE_COLUMN, finite_or_null(_VALUE_COLUMN))
        .groupBy(*_NAME_KEY)
        .agg(
            count("*").alias("n"),
            count(_VALUE_COLUMN).alias("n_finite"),
            F.min(_VALUE_COLUMN).alias("min_value"),
            F.max(_VALUE_COLUMN).alias("max_value"),
            avg(_VALUE_COLUMN).alias("mean"),
            stable_stddev(_VALUE_COLUMN).alias("stddev"),
        )
    )


def property_histogram(properties: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram over each property's finite range, including empty bins."""
    finite_values = filter_finite(properties)
    value_ranges = broadcast_if_small(
        finite_values.groupBy(*_NAME_KEY).agg(axis(_VALUE_COLUMN).alias("span"))
    )
    bin_counts = (
        finite_values.join(value_ranges, _NAME_KEY)
        .groupBy(
            *_NAME_KEY, bin_index(col(_VALUE_COLUMN), col("span"), bins).alias("bin")
        )
        .count()
    )
    return (
        value_ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .join(bin_counts, [*_NAME_KEY, "bin"], "left")
        .select(
            *_NAME_KEY,
            "bin",
            bin_edge(col("bin"), col("span"), bins).alias("bin_low"),
            bin_edge(col("bin") + 1, col("span"), bins).alias("bin_high"),
            coalesce("count", lit(0)).alias("n"),
        )
    )


def with_molecules(properties: DataFrame, calculations: DataFrame) -> DataFrame:
    """Inner join property rows to their calculation's id, formula and SMILES."""
    molecules = calculations.select("id", "formula", "smiles")
    return molecules.join(properties.withColumnRenamed("calculation_id", "id"), "id")


def _extreme_sort_order(highest: bool) -> list[Column]:
    return [
        desc_nulls_last(_VALUE_COLUMN) if highest else asc_nulls_last(_VALUE_COLUMN),
        asc("id"),
    ]


def _top_k_values(
    calculations: DataFrame, properties: DataFrame, name: str, k: int, highest: bool
) -> DataFrame:
    joined = with_molecules(filter_by_names(properties, name), calculations)
    return rank_top_k(
        joined.select("id", "formula", "smiles", _VALUE_COLUMN),
        _extreme_sort_order(highest),
        k,
    )


def lowest_values(
    calculations: DataFrame, properties: DataFrame, name: str, k: int = 5
) -> DataFrame:
    """Return the molecules with a property's ``k`` smallest values. Nulls sort last."""
    return _top_k_values(calculations, properties, name, k, highest=False)


def highest_values(
    calculations: DataFrame, properties: DataFrame, name: str, k: int = 5
) -> DataFrame:
    """Return the molecules with a property's ``k`` largest values. NaN sorts first, nulls last."""
    return _top_k_values(calculations, properties, name, k, highest=True)


def property_extremes(
    calculations: DataFrame, properties: DataFrame, k: int = 5
) -> DataFrame:
    """Compute ``lowest_values`` and ``highest_values`` for all properties at once.

    Rows are prefiltered by ``_top_k_thresholds`` before they are joined and ranked.
    """
    thresholds = broadcast_if_small(_top_k_thresholds(calculations, properties, k))
    candidate_predicate = (
        f"bounds IS NULL OR ({_VALUE_COLUMN}, calculation_id) <= bounds.low "
        f"OR {_descending_sort_key(_VALUE_COLUMN, 'calculation_id')} <= bounds.high"
    )
    candidates = (
        properties.join(thresholds, _NAME_KEY, "left")
        .filter(candidate_predicate)
        .drop("bounds", "units")
    )
    joined = with_molecules(broadcast_if_small(candidates), calculations)

    def rank_extremes(label: str, highest: bool) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*_NAME_KEY).orderBy(*_extreme_sort_order(highest))
        )
        ranked = joined.withColumns({"side": lit(label), "rank": rank}).filter(
            col("rank") <= k
        )
        return ranked.select(
            *_NAME_KEY, "side", "rank", "id", "formula", "smiles", _VALUE_COLUMN
        )

    return rank_extremes("lowest", False).union(rank_extremes("highest", True))


def _descending_sort_key(value_col: str, id_col: str) -> str:
    """Build a SQL sort key: NaN first, then value descending, then id (of any type) ascending."""
    return f"(NOT isnan({value_col}), -{value_col}, {id_col})"


def _top_k_thresholds(
    calculations: DataFrame, properties: DataFrame, k: int
) -> DataFrame:
    """Compute low and high (value, id) thresholds for each property.

    Rows are hashed into buckets, and each threshold is the k-th best of the bucket extremes that
    match a calculation. At least ``k`` rows with a calculation therefore meet each threshold.
    """
    bucket = pmod(xxhash64("calculation_id"), lit(_BUCKETS_PER_RANK * k))
    bucket_extremes = (
        properties.filter(col(_VALUE_COLUMN).isNotNull())
        .groupBy(*_NAME_KEY, bucket)
        .agg(
            expr(f"min({_VALUE_COLUMN}) AS low"),
            expr(f"min_by(calculation_id, {_VALUE_COLUMN}) AS low_id"),
            expr(f"max({_VALUE_COLUMN}) AS high"),
            expr(f"max_by(calculation_id, {_VALUE_COLUMN}) AS high_id"),
        )
        .selectExpr(
            *_NAME_KEY,
            "stack(2, true, low, low_id, false, high, high_id) AS (is_low, v, id)",
        )
    )
    low_sql = f"get(sort_array(collect_list(if(is_low, (v, id), NULL))), {k - 1})"
    high_sql = f"get(sort_array(collect_list(if(is_low, NULL, {_descending_sort_key('v', 'id')}))), {k - 1})"
    return (
        calculations.join(broadcast_if_small(bucket_extremes), "id")
        .groupBy(*_NAME_KEY)
        .agg(expr(f"struct({low_sql} AS low, {high_sql} AS high) AS bounds"))
        .filter("bounds.low IS NOT NULL AND bounds.high IS NOT NULL")
    )


def property_report(
    calculations: DataFrame, properties: DataFrame, name: str, histogram: DataFrame
) -> DataFrame:
    """Union a property's statistics, ``histogram`` and extreme values as sections of one report."""
    values = filter_by_names(properties, name).select(
        finite_or_null(_VALUE_COLUMN).alias(_VALUE_COLUMN)
    )
    sections = [
        values.agg(
            lit("stats").alias("section"),
            lit(0).alias("position"),
            count("*").alias("n"),
            F.min(_VALUE_COLUMN).alias("low"),
            F.max(_VALUE_COLUMN).alias("high"),
            avg(_VALUE_COLUMN).alias("mean"),
            stable_stddev(_VALUE_COLUMN).alias("stddev"),
        ),
        histogram.selectExpr(
            "'bin' AS section",
            "bin AS position",
            "n",
            "bin_low AS low",
            "bin_high AS high",
        ),
    ]
    for label, get_extremes in (("lowest", lowest_values), ("highest", highest_values)):
        ranked = get_extremes(calculations, properties, name).withColumn(
            "section", lit(label)
        )
        sections.append(
            ranked.withColumnsRenamed({"rank": "position", _VALUE_COLUMN: "value"})
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )


def approx_property_quantiles(
    properties: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles of each property's finite values in a single pass.

    The rank error is at most n / accuracy.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        filter_finite(properties)
        .groupBy(*_NAME_KEY)
        .agg(
            count("*").alias("n"),
            percentile_approx(_VALUE_COLUMN, probabilities, accuracy).alias("found"),
        )
    )
    exploded_cols = inline(arrays_zip(lit(list(percentiles)), "found")).alias(
        "percentile", "estimate"
    )
    return quantiles.select(*_NAME_KEY, "n", exploded_cols).select(
        *_NAME_KEY, "percentile", "n", "estimate"
    )
