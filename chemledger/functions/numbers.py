"""Column expressions for numeric measurements, which may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_samp,
    floor,
    greatest,
    least,
    lit,
    rint,
    stddev_samp,
    struct,
    try_divide,
    when,
)


def is_finite(name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input gives null.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    value = col(name)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(name), col(name))


def stable_stddev(value: Column | str) -> Column:
    """Compute a group's sample standard deviation, exactly 0 for two or more identical values."""
    all_equal = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return when(all_equal, 0.0).otherwise(stddev_samp(value))


def clamp_correlation(r: Column) -> Column:
    """Clamp a correlation to [-1, 1] to correct floating-point error, preserving nulls."""
    return when(r.isNotNull(), greatest(lit(-1.0), least(lit(1.0), r)))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute a group's Pearson correlation of two non-null columns; null if either is constant."""
    return clamp_correlation(
        try_divide(covar_samp(x, y), stable_stddev(x) * stable_stddev(y))
    )


def axis(value: Column | str) -> Column:
    """Aggregate to a ``(low, high)`` struct of binning bounds, each padded by 0.5 if equal."""
    low, high = F.min(value), F.max(value)
    margin = when(low == high, 0.5).otherwise(0.0)
    return struct((low - margin).alias("low"), (high + margin).alias("high"))


def bin_index(value: Column, bounds: Column, n_bins: int) -> Column:
    """Return the zero-based equal-width bin within ``axis`` bounds. The last bin is closed."""
    position = try_divide(
        (value - bounds["low"]) * n_bins, bounds["high"] - bounds["low"]
    )
    return least(lit(n_bins - 1), floor(position)).cast("int")


def bin_edge(index: Column, bounds: Column, n_bins: int) -> Column:
    """Return the lower edge of the bin at ``index`` within ``axis`` bounds."""
    return bounds["low"] + index * (bounds["high"] - bounds["low"]) / n_bins


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half to even to one decimal place."""
    return rint(count * 1000 / total) / 10
