"""Queries that run each stream over the currently available data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators.merge import with_properties
from chemledger.queries import shared_sql as sql
from chemledger.schemas import CALCULATIONS, PROPERTIES, Table
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import open_tables, create_scratch_ledger
from chemledger.streaming import intake, jobs, monitors
from chemledger.streaming.tables import start_stream


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, stream: str, *adopted: Table
) -> Ledger:
    root = create_scratch_ledger(spark, data_dir, *adopted)
    start_stream(spark, stream, data_dir, root).awaitTermination()
    return Ledger(spark, root)


def stream_ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the result files of finished jobs and return the updated store."""
    ledger = _run_stream_to_completion(
        spark, data_dir, "ingest", CALCULATIONS, PROPERTIES
    )
    return with_properties(*open_tables(ledger))


STREAM_INGEST_RESULTS_SQL = f"""
    WITH {sql.CHECKED_FILES_CTE}, {sql.merged_store_sql(f"good_files WHERE {sql.IS_TERMINAL_SQL}")}
    FROM flat_store"""


def stream_new_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write requests for incoming SMILES lines and return the counts per run."""
    return _run_stream_to_completion(spark, data_dir, "new_lists").read(
        intake.RUN_COUNTS
    )


STREAM_NEW_LISTS_SQL = f"""
    WITH {sql.SCREENED_CTE},
    fates AS (
        SELECT run_id, n, CASE WHEN smiles IS NULL THEN 'blank'
            WHEN reject_reason IS NOT NULL THEN 'rejected'
            WHEN n IS NULL THEN 'no_structure' ELSE 'requested' END AS fate
        FROM smiles_lines LEFT JOIN screened USING (mol_id, run_id)
        LEFT JOIN (SELECT mol_id, count(*) AS n FROM atoms GROUP BY mol_id) USING (mol_id))
    SELECT run_id, count(*) AS n_lines, count(*) FILTER (fate = 'blank') AS n_blank,
           count(*) FILTER (fate = 'rejected') AS n_rejected,
           count(*) FILTER (fate = 'no_structure') AS n_no_structure,
           count(*) FILTER (fate = 'requested') AS n_requests,
           sum(if(fate = 'requested', n, 0))::BIGINT AS n_atoms
    FROM fates GROUP BY run_id"""


def stream_job_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished jobs, each emitted once on its first terminal response."""
    return _run_stream_to_completion(spark, data_dir, "job_states").read(
        jobs.FINISHED_JOBS
    )


STREAM_JOB_STATES_SQL = f"""
    WITH {sql.POLLS_CTE}
    SELECT job_id, status, seq, polled_at,
           (SELECT count(*) FROM polls WHERE job_id = e.job_id AND seq < e.seq) AS polls_before
    FROM endings e"""


def stream_waiting_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polled but unfinished jobs and their poll counts from the stream's state store."""
    return jobs.read_waiting_jobs(
        spark, _run_stream_to_completion(spark, data_dir, "job_states").root
    )


STREAM_WAITING_JOBS_SQL = f"""
    WITH {sql.POLLS_CTE}
    SELECT job_id, count(*) AS polls FROM polls ANTI JOIN endings USING (job_id) GROUP BY job_id"""


def stream_screen_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs with a band gap above 2, flagging molecules that are new to the store."""
    return _run_stream_to_completion(spark, data_dir, "screen_hits").read(
        jobs.SCREEN_HITS
    )


STREAM_SCREEN_HITS_SQL = f"""
    WITH {sql.POLLS_CTE},
    hits AS (
        SELECT job_id, seq, {sql.json_string_sql("metadata.smiles")} AS smiles, property_value AS band_gap
        FROM {sql.property_values_sql("polls")}
        WHERE status = 'COMPLETED' AND property_name = 'band_gap'
          AND isfinite(band_gap) AND band_gap > 2
        QUALIFY seq = min(seq) OVER (PARTITION BY job_id))
    SELECT *, if(smiles IS NULL, NULL, NOT EXISTS (
        FROM calculations c WHERE c.smiles = hits.smiles AND status = 'COMPLETED'))
        AS is_new_molecule
    FROM hits"""


def stream_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's turnaround time by matching streamed receipts and responses."""
    return _run_stream_to_completion(spark, data_dir, "turnaround").read(
        jobs.TURNAROUNDS
    )


STREAM_TURNAROUND_SQL = f"""
    WITH {sql.POLLS_CTE}
    SELECT job_id, mol_id, submitted_at, status, polled_at AS finished_at,
           (epoch_us(polled_at) - epoch_us(submitted_at)) / 1e6 AS seconds
    FROM receipts JOIN endings USING (job_id)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY submitted_at, mol_id) = 1"""


def stream_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of polls and jobs by hour and status."""
    return _run_stream_to_completion(spark, data_dir, "hourly_status").read(
        monitors.HOURLY_STATUS
    )


STREAM_HOURLY_STATUS_SQL = f"""
    WITH {sql.POLLS_CTE}
    SELECT date_trunc('hour', polled_at) AS hour_start, status, count(*) AS n_polls,
           count(DISTINCT job_id) AS n_jobs
    FROM polls GROUP BY ALL"""


def stream_property_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running property statistics, where a job's rerun replaces its earlier values."""
    return _run_stream_to_completion(spark, data_dir, "property_stats").read(
        monitors.LIVE_STATS
    )


STREAM_PROPERTY_STATS_SQL = f"""
    WITH {sql.POLLS_CTE},
    latest AS (FROM polls WHERE {sql.IS_TERMINAL_SQL} QUALIFY seq = max(seq) OVER (PARTITION BY job_id))
    SELECT property_name, count(*) AS n, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean
    FROM (SELECT *, if(isfinite(property_value), property_value, NULL) AS v
          FROM {sql.property_values_sql("latest")})
    GROUP BY property_name"""


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service outages as bursts of failed fetches in the response stream."""
    return _run_stream_to_completion(spark, data_dir, "outages").read(monitors.OUTAGES)


STREAM_OUTAGES_SQL = """
    WITH failures AS (
        SELECT *, polled_at - lag(polled_at) OVER (ORDER BY polled_at) AS gap
        FROM (SELECT DISTINCT * FROM responses WHERE body IS NULL)),
    bursts AS (
        SELECT *, max(if(gap < INTERVAL 60 SECOND, NULL, polled_at)) OVER (ORDER BY polled_at)
                  AS started_at
        FROM failures)
    SELECT started_at, max(polled_at) AS ended_at, count(*) AS n_failures,
           count(DISTINCT job_id) AS n_jobs
    FROM bursts GROUP BY started_at"""
