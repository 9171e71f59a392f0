"""Queries for descriptive statistics and distributions of property values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import outliers, statistics
from chemledger.plans.analyze import write_property_report
from chemledger.schemas import CALCULATIONS, PROPERTIES
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import read_table, read_tables, create_scratch_ledger

_FINITE = "finite AS (FROM calc_properties WHERE isfinite(property_value))"


def property_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of each property."""
    return statistics.property_stats(read_table(spark, data_dir, PROPERTIES))


PROPERTY_STATS_SQL = """
    SELECT property_name, count(*) AS n, count(v) AS n_finite, min(v) AS min_value,
           max(v) AS max_value, avg(v) AS mean, stddev_samp(v) AS stddev
    FROM (SELECT *, if(isfinite(property_value), property_value, NULL) AS v FROM calc_properties)
    GROUP BY property_name"""


def property_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each property."""
    return statistics.property_histogram(read_table(spark, data_dir, PROPERTIES))


PROPERTY_HISTOGRAMS_SQL = f"""
    WITH {_FINITE},
    spans AS (
        SELECT property_name, if(min(property_value) = max(property_value), 0.5, 0) AS margin,
               min(property_value) - margin AS low, max(property_value) + margin AS high
        FROM finite GROUP BY property_name),
    counts AS (
        SELECT property_name, least(29, floor((property_value - low) * 30 / (high - low))) AS bin,
               count(*) AS n
        FROM finite JOIN spans USING (property_name) GROUP BY ALL)
    SELECT property_name, bin::INT AS bin, low + bin * (high - low) / 30 AS bin_low,
           low + (bin + 1) * (high - low) / 30 AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(30)) AS bin FROM spans)
    LEFT JOIN counts USING (property_name, bin)"""


def property_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the molecules with the five lowest and five highest values of each property."""
    return statistics.property_extremes(
        *read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)
    )


PROPERTY_EXTREMES_SQL = " UNION ALL ".join(
    f"""
    SELECT property_name, '{side}' AS side,
           (row_number() OVER (PARTITION BY property_name
                               ORDER BY property_value {direction} NULLS LAST, id))::INT AS rank,
           id, formula, smiles, property_value
    FROM calc_properties JOIN calculations ON id = calculation_id QUALIFY rank <= 5"""
    for side, direction in (("lowest", "ASC"), ("highest", "DESC"))
)


def analyze_property(
    spark: SparkSession, data_dir: str, name: str = "total_energy"
) -> DataFrame:
    """Write and return a report of one property's statistics, histogram and extreme values."""
    tables = read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)
    with Ledger(spark, create_scratch_ledger(spark, data_dir)).commit() as commit:
        report = write_property_report(commit, *tables, name)
    return commit.written(report)


ANALYZE_PROPERTY_SQL = f"""
    SELECT 'stats' AS section, 0 AS position, coalesce(max(n), 0) AS n, max(min_value) AS low,
           max(max_value) AS high, max(mean) AS mean, max(stddev) AS stddev
    FROM ({PROPERTY_STATS_SQL}) WHERE property_name = 'total_energy'
    UNION ALL BY NAME
    SELECT 'bin' AS section, bin AS position, n, bin_low AS low, bin_high AS high
    FROM ({PROPERTY_HISTOGRAMS_SQL}) WHERE property_name = 'total_energy'
    UNION ALL BY NAME
    SELECT side AS section, rank AS position, id, formula, smiles, property_value AS value
    FROM ({PROPERTY_EXTREMES_SQL}) WHERE property_name = 'total_energy'"""


def approx_property_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each property to help choose screening thresholds."""
    return statistics.approx_property_quantiles(read_table(spark, data_dir, PROPERTIES))


def property_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers for each property and unit using the modified z-score."""
    return outliers.property_outliers(read_table(spark, data_dir, PROPERTIES))


PROPERTY_OUTLIERS_SQL = f"""
    WITH {_FINITE},
    centred AS (
        SELECT *, median(property_value) OVER (PARTITION BY property_name, units) AS median
        FROM finite),
    scaled AS (
        SELECT *, median(abs(property_value - median)) OVER (PARTITION BY property_name, units)
                  AS mad
        FROM centred)
    SELECT calculation_id, property_name, units, property_value, median, mad,
           0.6745 * (property_value - median) / mad AS score
    FROM scaled WHERE mad > 0 AND abs(score) > 3.5"""


def clipped_property_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each property after iterative 3-sigma clipping."""
    return outliers.clipped_property_stats(read_table(spark, data_dir, PROPERTIES))


CLIPPED_PROPERTY_STATS_SQL = (
    f"""
    WITH {_FINITE},
    kept0 AS (SELECT *, property_value AS v, []::BIGINT[] AS sizes FROM finite)"""
    + "".join(
        f""", kept{iteration + 1} AS (
        SELECT * REPLACE (list_append(sizes, count(*) OVER same) AS sizes) FROM kept{iteration}
        WINDOW same AS (PARTITION BY property_name, units)
        QUALIFY min(v) OVER same = max(v) OVER same
             OR abs(v - avg(v) OVER same) <= 3 * stddev_samp(v) OVER same)"""
        for iteration in range(10)
    )
    + """
    SELECT property_name, units, sizes[1] AS n, count(*) AS n_kept,
           (list_unique(list_append(sizes, count(*))) - 1)::INT AS rounds, avg(v) AS mean,
           stddev_samp(v) AS stddev
    FROM kept10 GROUP BY property_name, units, sizes"""
)
