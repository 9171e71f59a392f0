"""Individual steps of the larger jobs, for previewing their output without running a full job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import (
    correlation,
    merge,
    molecules,
    requests,
    results,
    statistics,
    structures,
    summaries,
)
from chemledger.operators.export import flatten_export
from chemledger.plans import publish
from chemledger.queries import shared_sql as sql
from chemledger.queries.correlation import PIVOTED, correlations_sql, matrix_sql
from chemledger.queries.loading import EXTRACT_PROPERTIES_SQL
from chemledger.queries.reports import EXPORT_COMPLETED_SQL, STATUS_REPORT_SQL
from chemledger.queries.statistics import PROPERTY_EXTREMES_SQL
from chemledger.schemas import (
    ATOMS,
    CALCULATIONS,
    ELEMENTS,
    PROPERTIES,
    RESULT_FILES,
    RUNS,
    SMILES_LINES,
)
from chemledger.session import new_scratch_path
from chemledger.sources.tables import read_table, read_tables


def _read_result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.parse_result_documents(read_table(spark, data_dir, RESULT_FILES))


def with_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each atom with the element symbol used in requests."""
    return structures.with_symbols(*read_tables(spark, data_dir, ATOMS, ELEMENTS))


WITH_SYMBOLS_SQL = f"WITH {sql.NAMED_ATOMS_CTE} SELECT * EXCLUDE (atomic_mass, covalent_radius) FROM named_atoms"


def with_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid SMILES line with its calculation type and JSON request parameters."""
    lines, runs = read_tables(spark, data_dir, SMILES_LINES, RUNS)
    typed_molecules = molecules.with_calc_type(
        molecules.get_valid_molecules(lines), runs
    )
    return requests.with_parameters(typed_molecules).selectExpr(
        "mol_id", "smiles", "calc_type", "to_json(parameters) AS parameters"
    )


WITH_PARAMETERS_SQL = f"""
    WITH {sql.BATCHED_CTE}
    SELECT mol_id, smiles, calc_type, CASE calc_type
        WHEN 'dft' THEN '{{"basis_set":"def2-SVP","functional":"PBE","task":"single_point"}}'
        WHEN 'md' THEN '{{"ensemble":"NVT","steps":1000,"temperature":300,"timestep":1.0}}'
        ELSE '{{}}' END AS parameters
    FROM batched WHERE reject_reason IS NULL"""


def extract_properties_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the property values an insert-only load would accept, excluding bare values."""
    properties = results.extract_properties_strict(
        _read_result_documents(spark, data_dir), ["source", "id"]
    )
    return properties.withColumnRenamed("source", "path")


EXTRACT_PROPERTIES_STRICT_SQL = f"""
    SELECT path, id, property_name, property_value, units
    FROM ({EXTRACT_PROPERTIES_SQL}) WHERE NOT is_bare"""


def rejected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and property entries a load would quarantine, to report to their labs."""
    return results.build_quarantine_rows(
        _read_result_documents(spark, data_dir)
    ).withColumnRenamed("source", "path")


REJECTED_RESULTS_SQL = f"""
    WITH {sql.CHECKED_FILES_CTE}
    SELECT path, id, NULL::VARCHAR AS property_name, verdict AS reason
    FROM checked_files WHERE verdict <> 'ok'
    UNION ALL
    SELECT path, id, property_name, 'unusable_' || if(kind = 'VARCHAR', 'string', lower(kind))
    FROM {sql.property_entries_sql("good_files")}
    ANTI JOIN {sql.property_values_sql("good_files")} USING (path, property_name) WHERE NOT is_bare"""


def upsert_calculations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calculation rows that loading the result files would upsert."""
    incoming = merge.merge_document_versions(_read_result_documents(spark, data_dir))
    return merge.upsert_calculations(
        read_table(spark, data_dir, CALCULATIONS), incoming
    )


UPSERT_CALCULATIONS_SQL = f"""
    WITH {sql.CHECKED_FILES_CTE}, {sql.merged_store_sql("good_files")}
    FROM merged SEMI JOIN good_files USING (id)"""


def replace_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replacement property rows that loading the result files would write."""
    properties, _ = merge.replace_properties(
        merge.merge_document_versions(_read_result_documents(spark, data_dir))
    )
    return properties


REPLACE_PROPERTIES_SQL = f"""
    WITH {sql.CHECKED_FILES_CTE}, {sql.merged_store_sql("good_files")}
    FROM merged_values SEMI JOIN good_files ON id = calculation_id"""


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the current store without polling first."""
    return summaries.store_summary(
        *read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)
    )


STORE_SUMMARY_SQL = sql.store_summary_sql("calculations", "calc_properties")


def property_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted property names available for analysis or correlation."""
    return summaries.property_names(read_table(spark, data_dir, PROPERTIES))


PROPERTY_NAMES_SQL = (
    "SELECT DISTINCT property_name FROM calc_properties ORDER BY property_name"
)


def calculation_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calculations by type, most frequent first."""
    return summaries.calculation_type_counts(read_table(spark, data_dir, CALCULATIONS))


CALCULATION_TYPE_COUNTS_SQL = f"""
    SELECT label AS calculation_type, n, rank FROM ({STATUS_REPORT_SQL}) WHERE section = 'type'"""


def status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of calculations by status, most frequent first."""
    return summaries.status_shares(read_table(spark, data_dir, CALCULATIONS))


STATUS_SHARES_SQL = f"""
    SELECT label AS status, n, rank, percent FROM ({STATUS_REPORT_SQL}) WHERE section = 'status'"""

_ONE_SIDE = f"""
    SELECT rank, id, formula, smiles, property_value FROM ({PROPERTY_EXTREMES_SQL})
    WHERE property_name = 'band_gap'"""


def lowest_values(
    spark: SparkSession, data_dir: str, name: str = "band_gap"
) -> DataFrame:
    """Return the five molecules with the lowest values of the given property."""
    return statistics.lowest_values(
        *read_tables(spark, data_dir, CALCULATIONS, PROPERTIES), name
    )


LOWEST_VALUES_SQL = f"{_ONE_SIDE} AND side = 'lowest'"


def highest_values(
    spark: SparkSession, data_dir: str, name: str = "band_gap"
) -> DataFrame:
    """Return the five molecules with the highest values of the given property."""
    return statistics.highest_values(
        *read_tables(spark, data_dir, CALCULATIONS, PROPERTIES), name
    )


HIGHEST_VALUES_SQL = f"{_ONE_SIDE} AND side = 'highest'"


def complete_cases(
    spark: SparkSession, data_dir: str, names: Sequence[str] = PIVOTED
) -> DataFrame:
    """Return the correlation input: calculations with a finite value for every given property."""
    matrix = correlation.pivot_properties(
        read_table(spark, data_dir, PROPERTIES), names
    )
    return correlation.complete_cases(matrix, names)


COMPLETE_CASES_SQL = f"WITH {matrix_sql(PIVOTED)} FROM cases"


def correlation_matrix(
    spark: SparkSession, data_dir: str, names: Sequence[str] = PIVOTED
) -> DataFrame:
    """Compute pairwise property correlations over complete cases, in the order of ``names``."""
    return correlation.correlation_matrix(complete_cases(spark, data_dir, names), names)


CORRELATION_MATRIX_SQL = f"""
    WITH {matrix_sql(PIVOTED)}
    SELECT pair_no, prop_a, prop_b, r, n FROM ({correlations_sql("cases", PIVOTED)})"""


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completed calculations as JSON arrays and return the flattened export."""
    store_tables = read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)
    path = new_scratch_path(spark, "export")
    publish.export_json(*store_tables, path, array=True)
    return flatten_export(
        publish.read_export(spark, path, dict(store_tables[0].dtypes)["id"])
    )


EXPORT_JSON_SQL = EXPORT_COMPLETED_SQL
