"""End-to-end pipelines that publish screening results, exports and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.plans import harmonize, load, publish
from chemledger.queries import shared_sql as sql
from chemledger.queries.submission import RECORD_SUBMISSIONS_SQL
from chemledger.schemas import (
    ATOMS,
    CALCULATIONS,
    ELEMENTS,
    PENDING_JOBS,
    PROPERTIES,
    RECEIPTS,
    RESPONSES,
    RESULT_FILES,
    SMILES_LINES,
)
from chemledger.session import new_scratch_path
from chemledger.sources.tables import read_table, read_tables, create_scratch_ledger


def screen_live_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll and load new results, then write and return all band gaps above 2 with their origin."""
    root = create_scratch_ledger(
        spark, data_dir, CALCULATIONS, PROPERTIES, PENDING_JOBS
    )
    updates = read_tables(spark, data_dir, RESPONSES, RESULT_FILES)
    matches_df = publish.screen_live_store(
        spark, root, *updates, "band_gap", 2.0, f"{root}/screen"
    )
    return matches_df.withColumnRenamed("property_value", "band_gap")


_POLLED = f"WITH {sql.merged_store_sql(sql.QUEUED_RESPONSES_SQL)}"
SCREEN_LIVE_STORE_SQL = f"""
    WITH {sql.POLLS_CTE}, {sql.CHECKED_FILES_CTE},
    polled AS ({_POLLED} FROM merged), polled_values AS ({_POLLED} FROM merged_values),
    {sql.merged_store_sql("good_files", "polled", "polled_values")}
    SELECT id, formula, smiles, status, property_value AS band_gap,
           CASE WHEN id IN (SELECT id FROM good_files) THEN 'loaded'
                WHEN id IN (SELECT id FROM {sql.QUEUED_RESPONSES_SQL}) THEN 'polled'
                ELSE 'stored' END AS origin
    FROM flat_store WHERE property_name = 'band_gap' AND (band_gap > 2 OR isnan(band_gap))"""


def refresh_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store before and after a load and return the change type of each document."""
    root = create_scratch_ledger(spark, data_dir, CALCULATIONS, PROPERTIES)
    publish.refresh_export(spark, root, f"{root}/export")
    load.load_result_files(spark, root, read_table(spark, data_dir, RESULT_FILES))
    return publish.refresh_export(spark, root, f"{root}/export")


def _documents_sql(calculations: str, properties: str) -> str:
    return f"""(
        SELECT id, [smiles, inchi, formula, calculation_type] AS fields, count(property_name) AS n,
               list((property_name, property_value, units) ORDER BY property_name) AS entries
        FROM (FROM {calculations} LEFT JOIN {properties} ON id = calculation_id
              WHERE status = 'COMPLETED'
              QUALIFY row_number() OVER (PARTITION BY id, property_name
                  ORDER BY property_value DESC NULLS LAST, units DESC NULLS LAST) = 1)
        GROUP BY ALL)"""


REFRESH_EXPORT_SQL = f"""
    WITH {sql.CHECKED_FILES_CTE}, {sql.merged_store_sql("good_files")}
    SELECT id, CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'withdrawn'
                    WHEN a.fields IS DISTINCT FROM b.fields OR a.entries IS DISTINCT FROM b.entries
                    THEN 'changed' ELSE 'unchanged' END AS change,
           a.n AS n_properties_before, b.n AS n_properties_after
    FROM {_documents_sql("calculations", "calc_properties")} a
    FULL JOIN {_documents_sql("merged", "merged_values")} b USING (id)"""


def harmonize_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one finite value per completed calculation and property (energies in eV)."""
    root = create_scratch_ledger(spark, data_dir, CALCULATIONS, PROPERTIES)
    ledger = harmonize.harmonize_properties(spark, root)
    return ledger.read(ledger.tables[harmonize.CLEAN_VALUES])


HARMONIZE_PROPERTIES_SQL = f"""
    WITH converted AS (
        SELECT calculation_id, property_name,
               CASE translate({sql.strip_sql("units")}, 'EVHAKJMOL', 'evhakjmol')
                    WHEN 'ev' THEN 1e0 WHEN 'ha' THEN 27.211386245988e0
                    WHEN 'kj/mol' THEN 0.010364269656e0 END AS factor,
               property_value * coalesce(factor, 1) AS value, if(factor > 0, 'eV', units) AS unit
        FROM calc_properties JOIN calculations ON id = calculation_id
        WHERE status = 'COMPLETED' AND isfinite(value)),
    mains AS (
        SELECT DISTINCT ON (property_name) property_name, unit AS main_unit
        FROM converted GROUP BY property_name, unit ORDER BY count(*) DESC, unit NULLS LAST)
    SELECT calculation_id, property_name, max(value) AS property_value, unit AS units,
           count(*) AS n_rows, coalesce(bool_or(factor <> 1), false) AS was_converted
    FROM converted JOIN mains USING (property_name)
    WHERE unit IS NOT DISTINCT FROM main_unit GROUP BY ALL"""


def export_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each completed job's structure and properties in XYZ format and read them back."""
    tables = read_tables(
        spark, data_dir, RECEIPTS, RESPONSES, SMILES_LINES, ATOMS, ELEMENTS
    )
    return publish.export_structures(*tables, new_scratch_path(spark, "structures"))


EXPORT_STRUCTURES_SQL = f"""
    WITH {sql.POLLS_CTE}, {sql.STRUCTURES_CTE},
    found AS (
        SELECT job_id, list(property_name ORDER BY property_name) AS names,
               list(property_value ORDER BY property_name) AS numbers,
               list(units ORDER BY property_name) AS labels
        FROM {sql.property_values_sql("endings")} WHERE isfinite(property_value) GROUP BY job_id)
    SELECT job_id, mol_id, smiles, n_atoms, symbols, positions,
           coalesce(names, []) AS property_names, coalesce(numbers, []) AS property_values,
           coalesce(labels, []) AS property_units
    FROM ({RECORD_SUBMISSIONS_SQL}) JOIN geometries USING (mol_id) JOIN endings USING (job_id)
    LEFT JOIN found USING (job_id) WHERE endings.status = 'COMPLETED'"""
