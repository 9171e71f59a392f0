"""Queries for correlations between calculated properties."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import cooccurrence, correlation
from chemledger.plans.analyze import write_correlations
from chemledger.schemas import PROPERTIES
from chemledger.session import materialize
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import read_table, create_scratch_ledger

CORRELATED = ("total_energy", "band_gap", "formation_energy")
PIVOTED = (*CORRELATED, "dipole_moment", "energy/atom")


def _load_complete_cases(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    matrix = correlation.pivot_properties(
        read_table(spark, data_dir, PROPERTIES), names
    )
    return correlation.complete_cases(matrix, names)


def matrix_sql(names: Sequence[str]) -> str:
    """Build DuckDB CTEs for the pivoted property ``matrix`` and its complete ``cases``."""
    columns = [correlation.column_name(name) for name in names]
    pivot_exprs = (
        f"max(property_value) FILTER (property_name = '{name}') AS {column}"
        for name, column in zip(names, columns)
    )
    return f"""
    matrix AS (
        SELECT calculation_id, {", ".join(pivot_exprs)} FROM calc_properties
        WHERE property_name IN {tuple(names)} GROUP BY calculation_id),
    cases AS (FROM matrix WHERE {" AND ".join(f"isfinite({column})" for column in columns)})"""


def correlations_sql(relation: str, names: Sequence[str] = CORRELATED) -> str:
    """Build a DuckDB query for pairwise correlations of the named properties in ``relation``."""
    columns = {name: correlation.column_name(name) for name in names}
    return " UNION ALL ".join(
        f"""SELECT {pair_no} AS pair_no, '{a}' AS prop_a, '{b}' AS prop_b, count(*) AS n,
            if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL) AS r
            FROM {relation}"""
        for pair_no, ((a, x), (b, y)) in enumerate(combinations(columns.items(), 2))
    )


def property_matrix(
    spark: SparkSession, data_dir: str, names: Sequence[str] = PIVOTED
) -> DataFrame:
    """Pivot the named properties into one row per calculation and flag complete rows."""
    matrix = correlation.property_matrix(read_table(spark, data_dir, PROPERTIES), names)
    return correlation.with_completeness_flag(matrix, names)


PROPERTY_MATRIX_SQL = f"""
    WITH {matrix_sql(PIVOTED)}
    SELECT *, len([v FOR v IN [total_energy, band_gap, formation_energy, dipole_moment, energy_atom]
                   IF NOT isnan(v)]) = 5 AS is_complete
    FROM matrix"""


def correlate_properties(
    spark: SparkSession, data_dir: str, names: Sequence[str] = CORRELATED
) -> DataFrame:
    """Write the correlation report and return the property pairs, strongest first."""
    with Ledger(spark, create_scratch_ledger(spark, data_dir)).commit() as commit:
        ranked_table = write_correlations(
            commit, read_table(spark, data_dir, PROPERTIES), names
        )
    return commit.written(ranked_table)


CORRELATE_PROPERTIES_SQL = f"""
    WITH {matrix_sql(CORRELATED)}
    SELECT prop_a, prop_b, r, n,
           (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, pair_no))::INT AS rank
    FROM ({correlations_sql("cases")})"""


def top_pair_points(
    spark: SparkSession, data_dir: str, names: Sequence[str] = CORRELATED
) -> DataFrame:
    """Return scatter plot points for the most strongly correlated pair of the named properties."""
    cases = materialize(_load_complete_cases(spark, data_dir, names))
    return correlation.top_pair_points(
        cases, names, correlation.top_correlations(cases, names)
    )


TOP_PAIR_POINTS_SQL = f"""
    WITH {matrix_sql(CORRELATED)},
    points AS (UNPIVOT cases ON {", ".join(CORRELATED)})
    SELECT a.calculation_id, prop_a, prop_b, a.value AS x, b.value AS y
    FROM ({CORRELATE_PROPERTIES_SQL}) JOIN points a ON a.name = prop_a
    JOIN points b ON b.name = prop_b AND a.calculation_id = b.calculation_id WHERE rank = 1"""


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of band gap against formation energy with 30 x 30 bins."""
    properties = read_table(spark, data_dir, PROPERTIES)
    return correlation.scatter_density(properties, "band_gap", "formation_energy")


_BIN = (
    "if(min({0}) OVER () = max({0}) OVER (), 15, "
    "least(29, floor(({0} - min({0}) OVER ()) * 30 / (max({0}) OVER () - min({0}) OVER ()))))::INT"
)
SCATTER_DENSITY_SQL = f"""
    WITH {matrix_sql(("band_gap", "formation_energy"))}
    SELECT x_bin, y_bin, count(*) AS n, min(calculation_id) AS example_id
    FROM (SELECT *, {_BIN.format("band_gap")} AS x_bin, {_BIN.format("formation_energy")} AS y_bin
          FROM cases)
    GROUP BY ALL"""


def rank_correlations(
    spark: SparkSession, data_dir: str, names: Sequence[str] = CORRELATED
) -> DataFrame:
    """Compute Spearman rank correlations, which are robust to outliers and heavy-atom effects."""
    return correlation.rank_correlations(
        _load_complete_cases(spark, data_dir, names), names
    )


_MID_RANK = (
    "rank() OVER (ORDER BY c.{0}) + (count(*) OVER (PARTITION BY c.{0}) - 1) / 2 AS {0}"
)
RANK_CORRELATIONS_SQL = f"""
    WITH {matrix_sql(CORRELATED)},
    ranked AS (SELECT {", ".join(map(_MID_RANK.format, CORRELATED))} FROM cases c)
    SELECT prop_a, prop_b, n, r AS rho FROM ({correlations_sql("ranked")})"""


def all_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of properties that co-occur in at least three calculations."""
    return cooccurrence.all_pair_correlations(read_table(spark, data_dir, PROPERTIES))


ALL_PAIR_CORRELATIONS_SQL = """
    WITH largest AS (
        SELECT calculation_id, property_name AS name, max(property_value) AS v
        FROM calc_properties WHERE isfinite(property_value) GROUP BY ALL)
    SELECT a.name AS prop_a, b.name AS prop_b, count(*) AS n,
           if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS r
    FROM largest a JOIN largest b ON a.calculation_id = b.calculation_id AND a.name < b.name
    GROUP BY ALL HAVING count(*) >= 3"""
