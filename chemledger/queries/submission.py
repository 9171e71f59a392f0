"""Queries for molecule lists, calculation requests and job submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chemledger.operators import molecules
from chemledger.operators.requests import flatten_requests
from chemledger.plans import campaign, submit
from chemledger.plans.submit import Structures
from chemledger.queries import shared_sql as sql
from chemledger.schemas import (
    CALCULATIONS,
    MOL_IDENTIFIERS,
    PENDING_JOBS,
    RECEIPTS,
    REQUESTS,
    RESPONSES,
    RUNS,
    SMILES_LINES,
    SUBMISSIONS,
)
from chemledger.sources.tables import read_table, read_tables, create_scratch_ledger


def screen_smiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed, non-blank lines with a rejection reason for any invalid SMILES."""
    lines = read_table(spark, data_dir, SMILES_LINES)
    return molecules.screen_smiles(molecules.parse_molecule_lines(lines))


SCREEN_SMILES_SQL = f"WITH {sql.SCREENED_CTE} FROM screened"


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listed molecule a position and batch number within its run."""
    return molecules.assign_batches(*read_tables(spark, data_dir, SMILES_LINES, RUNS))


ASSIGN_BATCHES_SQL = f"WITH {sql.BATCHED_CTE} SELECT mol_id, run_id, smiles, position, batch_no FROM batched"


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch and cumulative counts of accepted jobs for each run."""
    return molecules.batch_progress(
        *read_tables(spark, data_dir, SMILES_LINES, RUNS, RECEIPTS)
    )


BATCH_PROGRESS_SQL = f"""
    WITH {sql.BATCHED_CTE}
    SELECT run_id, batch_no, count(*) OVER (PARTITION BY run_id) AS n_batches,
           count(DISTINCT mol_id) AS n_molecules, count(job_id) AS accepted,
           (sum(count(job_id)) OVER (PARTITION BY run_id ORDER BY batch_no))::BIGINT
               AS accepted_so_far
    FROM batched LEFT JOIN (SELECT DISTINCT mol_id, job_id FROM receipts) USING (mol_id)
    GROUP BY run_id, batch_no"""


def element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heavy atoms by element for each valid line, using only the SMILES string."""
    lines = read_table(spark, data_dir, SMILES_LINES)
    return molecules.element_counts(molecules.get_valid_molecules(lines))


ELEMENT_COUNTS_SQL = f"WITH {sql.WRITTEN_ATOMS_CTE} FROM written_atoms"


def skip_known_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid molecules that need no job because they are duplicates or already calculated."""
    tables = read_tables(
        spark, data_dir, SMILES_LINES, RUNS, MOL_IDENTIFIERS, CALCULATIONS
    )
    return molecules.skip_known_molecules(*tables)


SKIP_KNOWN_MOLECULES_SQL = f"""
    WITH {sql.BATCHED_CTE},
    done AS (FROM calculations WHERE status = 'COMPLETED'),
    matched AS (
        SELECT mol_id, smiles, calc_type, least(
            (SELECT min(id) FROM done WHERE calculation_type = calc_type AND smiles = b.smiles),
            (SELECT min(id) FROM done
             WHERE calculation_type = calc_type AND inchi = i.inchi AND inchi <> '')) AS known_id
        FROM batched b LEFT JOIN mol_identifiers i USING (mol_id) WHERE reject_reason IS NULL)
    SELECT *, CASE WHEN known_id IS NOT NULL THEN 'known'
                   WHEN mol_id > min(mol_id) OVER (PARTITION BY smiles, calc_type) THEN 'repeat'
                   ELSE 'new' END AS decision
    FROM matched"""


def submit_molecule_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the submit job and return the JSON requests it wrote, with one column per field."""
    lines, runs = read_tables(spark, data_dir, SMILES_LINES, RUNS)
    root = create_scratch_ledger(spark, data_dir)
    structures = Structures.read(spark, data_dir)
    ledger = submit.submit_molecule_lists(spark, root, lines, runs, structures)
    return flatten_requests(ledger.read(REQUESTS))


SUBMIT_MOLECULE_LISTS_SQL = f"""
    WITH {sql.BATCHED_CTE}, {sql.STRUCTURES_CTE},
    settings(calc_type, functional, basis_set, task, ensemble, temperature, steps, timestep) AS (
        VALUES ('dft', 'PBE', 'def2-SVP', 'single_point', NULL, NULL, NULL, NULL),
               ('md', NULL, NULL, NULL, 'NVT', 300, 1000, 1.0::DOUBLE))
    SELECT mol_id, run_id, batch_no, smiles, inchi, formula, symbols AS elements, positions,
           calc_type, settings.* EXCLUDE (calc_type)
    FROM batched JOIN geometries USING (mol_id) JOIN formulas USING (mol_id)
    LEFT JOIN mol_identifiers USING (mol_id) LEFT JOIN settings USING (calc_type)
    WHERE reject_reason IS NULL"""


def record_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and enqueue accepted jobs, then return the written submission records."""
    receipts, lines = read_tables(spark, data_dir, RECEIPTS, SMILES_LINES)
    root = create_scratch_ledger(spark, data_dir, PENDING_JOBS)
    structures = Structures.read(spark, data_dir)
    records = submit.record_receipts(spark, root, receipts, lines, structures).read(
        SUBMISSIONS
    )
    return records.select("job_id", "mol_id", "status", "submission_time", "metadata.*")


RECORD_SUBMISSIONS_SQL = f"""
    WITH {sql.STRUCTURES_CTE}
    SELECT job_id, mol_id, 'SUBMITTED' AS status,
           strftime(submitted_at, '%Y-%m-%d %H:%M:%S') AS submission_time,
           {sql.STRIPPED_LINE_SQL} AS smiles, inchi, formula, atomic_numbers,
           positions AS atomic_positions
    FROM receipts JOIN smiles_lines USING (mol_id) JOIN geometries USING (mol_id)
    JOIN formulas USING (mol_id) LEFT JOIN mol_identifiers USING (mol_id)
    WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY submitted_at DESC, mol_id DESC) = 1"""


def store_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert in-flight jobs and return all calculations, with ``is_new`` set on inserted rows."""
    inputs = read_tables(spark, data_dir, RECEIPTS, SMILES_LINES, RUNS)
    root = create_scratch_ledger(spark, data_dir, CALCULATIONS)
    structures = Structures.read(spark, data_dir)
    inserted = submit.store_submissions(spark, root, *inputs, structures)
    new_ids = inserted.select("id", lit(True).alias("is_new"))
    calculations = read_table(spark, root, CALCULATIONS)
    return calculations.join(new_ids, "id", "left").fillna({"is_new": False})


STORE_SUBMISSIONS_SQL = f"""
    SELECT *, false AS is_new FROM calculations UNION ALL
    SELECT job_id, smiles, inchi, formula, coalesce(calc_type, 'dft'), status,
           submission_time::TIMESTAMP, NULL, true
    FROM ({RECORD_SUBMISSIONS_SQL}) JOIN smiles_lines USING (mol_id) LEFT JOIN runs USING (run_id)
    WHERE job_id NOT IN (SELECT id FROM calculations)"""


def resubmission_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return resubmission lists for molecules whose calculations have all failed."""
    return submit.write_resubmission_lists(
        spark, create_scratch_ledger(spark, data_dir, CALCULATIONS)
    )


RESUBMISSION_LIST_SQL = """
    SELECT smiles, coalesce(calculation_type, 'dft') AS calculation_type, count(*) AS n_failures,
           max(id) AS last_id, max(completion_time) AS last_failure
    FROM calculations WHERE smiles <> '' GROUP BY 1, 2
    HAVING bool_and(coalesce(status IN ('FAILED', 'ERROR'), false))"""


def run_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a campaign end to end against an empty store and report each molecule's outcome."""
    lines, runs, *service_tables = read_tables(
        spark, data_dir, SMILES_LINES, RUNS, RECEIPTS, RESPONSES
    )
    root = create_scratch_ledger(spark, data_dir)
    structures = Structures.read(spark, data_dir)
    ledger = campaign.run_campaign(
        spark, root, lines, runs, structures, *service_tables
    )
    return campaign.campaign_report(ledger)


RUN_CAMPAIGN_SQL = f"""
    WITH {sql.SCREENED_CTE}, {sql.POLLS_CTE},
    lines AS (
        SELECT *, CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                       WHEN mol_id NOT IN (SELECT mol_id FROM atoms) THEN 'no_structure' END AS skip
        FROM screened),
    jobs AS (
        SELECT DISTINCT mol_id, job_id FROM receipts JOIN lines USING (mol_id)
        WHERE job_id IS NOT NULL AND skip IS NULL),
    found AS (
        SELECT job_id, count(*) AS n,
               max(property_value) FILTER (property_name = 'total_energy') AS total_energy,
               max(property_value) FILTER (property_name = 'band_gap') AS band_gap
        FROM {sql.property_values_sql("endings")} GROUP BY job_id)
    SELECT mol_id, job_id, run_id, smiles,
           coalesce(skip, status, if(job_id IS NULL, 'not_submitted', 'pending')) AS outcome,
           coalesce(n, 0) AS n_properties, total_energy, band_gap
    FROM lines LEFT JOIN jobs USING (mol_id)
    LEFT JOIN endings USING (job_id) LEFT JOIN found USING (job_id)"""
