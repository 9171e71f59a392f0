"""Queries for molecule screening and per-molecule analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import compounds, screening
from chemledger.operators.correlation import column_name
from chemledger.queries import shared_sql as sql
from chemledger.schemas import CALCULATIONS, PROPERTIES
from chemledger.sources.tables import read_table, read_tables

_CANDIDATES = f"""
    candidates AS (
        SELECT id, smiles, formula, {sql.standard_aggregate_sql("band_gap")}, {sql.standard_aggregate_sql("formation_energy")}
        FROM calculations JOIN calc_properties ON id = calculation_id WHERE status = 'COMPLETED'
        GROUP BY ALL HAVING band_gap IS NOT NULL AND formation_energy IS NOT NULL)"""
_ONE_VALUE_EACH = f"""{sql.MEASUREMENTS_CTE},
    one_each AS (
        SELECT id, smiles, calculation_type, property_name, units, max(property_value) AS v
        FROM measurements GROUP BY ALL)"""


def _read_store(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)


def screen_by_property(
    spark: SparkSession, data_dir: str, name: str = "band_gap", above: float = 2.0
) -> DataFrame:
    """Return molecules whose property value exceeds a threshold, in descending order."""
    matches_df = screening.screen_by_property(
        *_read_store(spark, data_dir), name, above
    )
    return matches_df.withColumnRenamed("property_value", column_name(name))


SCREEN_BY_PROPERTY_SQL = """
    SELECT id, formula, smiles, band_gap
    FROM calculations JOIN (
        SELECT calculation_id AS id, property_value AS band_gap FROM calc_properties
        WHERE property_name = 'band_gap') USING (id)
    WHERE isnan(band_gap) OR band_gap > 2 ORDER BY band_gap DESC, id"""


def multi_property_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converged calculations with a band gap above 2 eV and negative formation energy."""
    return screening.multi_property_screen(*_read_store(spark, data_dir))


MULTI_PROPERTY_SCREEN_SQL = f"""
    WITH {_CANDIDATES}
    FROM candidates WHERE band_gap > 2 AND formation_energy < 0 AND id NOT IN (
        SELECT calculation_id FROM calc_properties
        WHERE property_name = 'converged' AND property_value = 0)"""


def pareto_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto front that maximizes band gap and minimizes formation energy."""
    return screening.pareto_candidates(*_read_store(spark, data_dir))


PARETO_CANDIDATES_SQL = f"""
    WITH {_CANDIDATES}
    FROM candidates
    WINDOW wider AS (ORDER BY band_gap DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY formation_energy = min(formation_energy) OVER (PARTITION BY band_gap)
        AND coalesce(formation_energy < min(formation_energy) OVER wider, true)"""


def diverse_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 molecules spanning band gap and formation energy for expensive follow-up runs."""
    return screening.diverse_candidates(*_read_store(spark, data_dir))


DIVERSE_CANDIDATES_SQL = f"""
    WITH RECURSIVE {sql.MEASUREMENTS_CTE},
    molecules(smiles, x, y) AS (
        SELECT smiles, {sql.standard_aggregate_sql("band_gap")}, {sql.standard_aggregate_sql("formation_energy")}
        FROM measurements GROUP BY smiles HAVING band_gap + formation_energy IS NOT NULL),
    unpicked AS (
        SELECT 1 AS pick_no, *, NULL::DOUBLE AS distance,
               first({{'smiles': smiles, 'x': x, 'y': y}}) OVER (ORDER BY x DESC, smiles) AS pick
        FROM molecules
        UNION ALL
        SELECT pick_no + 1, smiles, x, y, nearest,
               first({{'smiles': smiles, 'x': x, 'y': y}}) OVER (ORDER BY nearest DESC, smiles)
        FROM (SELECT *, least(distance, sqrt(pow(x - pick.x, 2) + pow(y - pick.y, 2))) AS nearest
              FROM unpicked WHERE smiles <> pick.smiles AND pick_no < 20))
    SELECT pick_no, smiles, x AS band_gap, y AS formation_energy, distance
    FROM unpicked WHERE smiles = pick.smiles"""


def isomer_energy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the isomers of each formula by total energy, most stable first."""
    return compounds.isomer_energy_ranking(*_read_store(spark, data_dir))


ISOMER_ENERGY_RANKING_SQL = f"""
    WITH {sql.MEASUREMENTS_CTE},
    structures AS (
        SELECT formula, smiles, {sql.standard_aggregate_sql("total_energy", aggregate="min")} FROM measurements
        WHERE calculation_type = 'dft' AND formula IS NOT NULL
        GROUP BY ALL HAVING total_energy IS NOT NULL)
    SELECT *, total_energy - min(total_energy) OVER isomers AS relative_energy,
           (rank() OVER (isomers ORDER BY total_energy))::INT AS rank,
           count(*) OVER isomers AS n_structures
    FROM structures WINDOW isomers AS (PARTITION BY formula) QUALIFY n_structures > 1"""


def latest_molecule_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each property per molecule and calculation type."""
    return compounds.latest_molecule_properties(*_read_store(spark, data_dir))


LATEST_MOLECULE_PROPERTIES_SQL = f"""
    WITH {sql.MEASUREMENTS_CTE}
    SELECT smiles, calculation_type, property_name, property_value, units, id, completion_time,
           count(DISTINCT id) OVER sheet AS n_calculations
    FROM measurements WINDOW sheet AS (PARTITION BY smiles, calculation_type, property_name)
    QUALIFY row_number() OVER (sheet ORDER BY completion_time DESC NULLS LAST, id DESC,
                               property_value DESC, units DESC NULLS LAST) = 1"""


def repeat_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spread of property values across repeated calculations of each molecule."""
    return compounds.repeat_agreement(*_read_store(spark, data_dir))


REPEAT_AGREEMENT_SQL = f"""
    WITH {_ONE_VALUE_EACH}
    SELECT smiles, calculation_type, property_name, units, count(*) AS n, min(v) AS min_value,
           median(v) AS median, max(v) AS max_value, max(v) - min(v) AS spread
    FROM one_each GROUP BY ALL HAVING count(*) > 1"""


def dft_md_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare DFT and molecular dynamics results for molecules calculated with both methods."""
    return compounds.dft_md_comparison(*_read_store(spark, data_dir))


DFT_MD_COMPARISON_SQL = f"""
    WITH {_ONE_VALUE_EACH}
    SELECT smiles, property_name, units, count(*) FILTER (calculation_type = 'dft') AS n_dft,
           count(*) FILTER (calculation_type = 'md') AS n_md,
           avg(v) FILTER (calculation_type = 'dft') AS dft_mean,
           avg(v) FILTER (calculation_type = 'md') AS md_mean
    FROM one_each GROUP BY ALL HAVING n_dft > 0 AND n_md > 0"""


def chemical_system_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calculation counts, failures and mean band gap by chemical system (element set)."""
    return compounds.chemical_system_summary(*_read_store(spark, data_dir))


CHEMICAL_SYSTEM_SUMMARY_SQL = f"""
    SELECT regexp_extract_all(formula, '[A-Z][a-z]?')
               .list_distinct().list_sort().array_to_string('-')
               AS chemical_system,
           count(*) AS n_calculations, count(DISTINCT smiles) AS n_molecules,
           count(*) FILTER (status = 'COMPLETED') AS n_completed,
           count(*) FILTER (status IN ('FAILED', 'ERROR')) AS n_failed,
           avg(band_gap) FILTER (status = 'COMPLETED') AS mean_band_gap
    FROM calculations LEFT JOIN (
        SELECT calculation_id AS id, {sql.standard_aggregate_sql("band_gap")} FROM calc_properties GROUP BY ALL)
        USING (id)
    WHERE regexp_matches(formula, '[A-Z]') GROUP BY 1"""


def frequent_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return molecules that account for at least 0.5% of all calculations."""
    return compounds.frequent_molecules(read_table(spark, data_dir, CALCULATIONS))


FREQUENT_MOLECULES_SQL = """
    SELECT smiles, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM calculations WHERE smiles IS NOT NULL GROUP BY smiles
    QUALIFY 200 * n_estimate >= n_total"""


def molecule_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group calculations of the same molecule across SMILES variants and InChI versions."""
    return compounds.molecule_identity_groups(read_table(spark, data_dir, CALCULATIONS))


MOLECULE_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE
    to_first AS (
        SELECT id, min(id) OVER (PARTITION BY smiles) AS other FROM calculations WHERE smiles <> ''
        UNION SELECT id, min(id) OVER (PARTITION BY inchi) FROM calculations WHERE inchi <> ''),
    links AS MATERIALIZED (FROM to_first UNION SELECT other, id FROM to_first),
    reached(id, origin) AS (
        SELECT id, id FROM calculations UNION
        SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other)
    SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
           count(DISTINCT nullif(smiles, '')) OVER (PARTITION BY group_id) AS n_spellings
    FROM (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)
    JOIN calculations USING (id)"""
