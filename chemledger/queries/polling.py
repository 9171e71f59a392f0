"""Queries over the job queue and the status polling log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import history, polling, queue
from chemledger.operators.merge import with_properties
from chemledger.plans import collect
from chemledger.plans.queue import extend_queue, prune_queue
from chemledger.queries import shared_sql as sql
from chemledger.schemas import (
    CALCULATIONS,
    PENDING_JOBS,
    PROPERTIES,
    RECEIPTS,
    RESPONSES,
)
from chemledger.sources.tables import (
    open_tables,
    read_table,
    read_tables,
    create_scratch_ledger,
)


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job status from each response and flag terminal statuses."""
    return polling.classify_status(read_table(spark, data_dir, RESPONSES))


CLASSIFY_STATUS_SQL = f"""
    WITH {sql.POLLS_CTE}
    SELECT seq, job_id, status, {sql.IS_TERMINAL_SQL} AS is_terminal,
           CASE WHEN body IS NULL THEN fetch_error WHEN doc IS NULL THEN 'invalid response'
                ELSE {sql.json_string_sql("error")} END AS message
    FROM polls"""


def enqueue_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append jobs from accepted receipts to the queue, then write and return it."""
    root = create_scratch_ledger(spark, data_dir, PENDING_JOBS)
    return extend_queue(spark, root, read_table(spark, data_dir, RECEIPTS))


ENQUEUE_JOBS_SQL = """
    SELECT *, false AS is_new FROM pending_jobs UNION ALL
    SELECT (SELECT coalesce(max(pos), 0) FROM pending_jobs)
           + row_number() OVER (ORDER BY submitted_at, mol_id, job_id), job_id, true
    FROM receipts WHERE job_id IS NOT NULL"""


def reconcile_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove finished jobs from the stored queue and return the outcome of each entry."""
    root = create_scratch_ledger(spark, data_dir, PENDING_JOBS)
    return prune_queue(spark, root, read_table(spark, data_dir, RESPONSES))


RECONCILE_PENDING_SQL = f"""
    WITH {sql.POLLS_CTE}
    SELECT pos, job_id, seq IS NOT NULL AS finished, status, seq,
           if(finished, NULL, row_number() OVER (PARTITION BY finished ORDER BY pos)) AS new_pos
    FROM pending_jobs LEFT JOIN endings USING (job_id)"""


def collect_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a polling pass and return the updated store, one row per calculation and property."""
    root = create_scratch_ledger(
        spark, data_dir, CALCULATIONS, PROPERTIES, PENDING_JOBS
    )
    ledger = collect.collect_results(
        spark, root, read_table(spark, data_dir, RESPONSES)
    )
    return with_properties(*open_tables(ledger))


COLLECT_RESULTS_SQL = f"WITH {sql.POLLS_CTE}, {sql.merged_store_sql(sql.QUEUED_RESPONSES_SQL)} FROM flat_store"


def check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a polling pass and return a one-row summary of the store and the queue."""
    root = create_scratch_ledger(
        spark, data_dir, CALCULATIONS, PROPERTIES, PENDING_JOBS
    )
    return collect.check_results(spark, root, read_table(spark, data_dir, RESPONSES))


CHECK_RESULTS_SQL = f"""
    WITH {sql.POLLS_CTE}, {sql.merged_store_sql(sql.QUEUED_RESPONSES_SQL)}
    SELECT *, (SELECT count(*) FROM pending_jobs ANTI JOIN endings USING (job_id)) AS still_queued
    FROM ({sql.store_summary_sql("merged", "merged_values")})"""


def archive_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all terminal responses and return the latest archived response for each job."""
    responses_df = read_table(spark, data_dir, RESPONSES)
    ledger = collect.archive_results(
        spark, create_scratch_ledger(spark, data_dir), responses_df
    )
    return collect.read_archived_responses(ledger)


ARCHIVE_RESULTS_SQL = f"""
    WITH {sql.POLLS_CTE}
    SELECT job_id, seq, status, body, fetch_error, count(*) OVER (PARTITION BY job_id) AS n_versions
    FROM polls WHERE {sql.IS_TERMINAL_SQL} QUALIFY seq = max(seq) OVER (PARTITION BY job_id)"""


def queued_job_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up queued jobs in the archive to find those that no longer need polling."""
    responses_df, pending_df = read_tables(spark, data_dir, RESPONSES, PENDING_JOBS)
    ledger = collect.archive_results(
        spark, create_scratch_ledger(spark, data_dir), responses_df
    )
    return collect.lookup_archived_responses(ledger, pending_df)


QUEUED_JOB_ANSWERS_SQL = (
    f"FROM ({ARCHIVE_RESULTS_SQL}) SEMI JOIN pending_jobs USING (job_id)"
)


def stale_pending_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queued jobs that are still unfinished more than 24 hours after submission."""
    tables = read_tables(
        spark, data_dir, PENDING_JOBS, RESPONSES, RECEIPTS, CALCULATIONS
    )
    return queue.stale_pending_jobs(*tables)


STALE_PENDING_JOBS_SQL = f"""
    WITH {sql.POLLS_CTE},
    queued AS (
        SELECT job_id, count(*) AS queue_entries
        FROM pending_jobs ANTI JOIN endings USING (job_id) GROUP BY job_id),
    activity AS (
        SELECT job_id, count(*) AS n, arg_max(status, seq) AS last_status,
               arg_max(polled_at, seq) AS last_polled_at
        FROM polls GROUP BY job_id),
    sent AS (SELECT job_id, min(submitted_at) AS sent_at FROM receipts GROUP BY job_id)
    SELECT job_id, coalesce(sent_at, submission_time) AS submitted_at, queue_entries,
           coalesce(n, 0) AS n_polls, last_status, last_polled_at
    FROM queued LEFT JOIN activity USING (job_id) LEFT JOIN sent USING (job_id)
    LEFT JOIN calculations ON id = job_id
    WHERE submitted_at IS NULL
       OR submitted_at < (SELECT max(polled_at) FROM responses) - INTERVAL 24 HOUR"""


def lost_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs marked failed after a fetch error that the service later reported completed."""
    return polling.find_lost_results(read_table(spark, data_dir, RESPONSES))


LOST_RESULTS_SQL = f"""
    WITH {sql.POLLS_CTE}
    SELECT job_id, e.seq AS failed_seq, e.polled_at AS failed_at, min(p.seq) AS completed_seq,
           arg_min(p.polled_at, p.seq) AS completed_at
    FROM endings e JOIN polls p USING (job_id)
    WHERE e.doc IS NULL AND p.status = 'COMPLETED' GROUP BY ALL"""


def status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's status history, with the duration and poll count of each period."""
    return history.status_periods(read_table(spark, data_dir, RESPONSES))


STATUS_PERIODS_SQL = f"""
    WITH {sql.POLLS_CTE},
    marked AS (
        SELECT *, status IS DISTINCT FROM
                  lag(status) OVER (PARTITION BY job_id ORDER BY polled_at, seq) AS opens
        FROM polls),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_id ORDER BY polled_at, seq)
                  AS period_no
        FROM marked)
    SELECT job_id, period_no, status, min(polled_at) AS started_at,
           lead(min(polled_at)) OVER (PARTITION BY job_id ORDER BY period_no) AS ended_at,
           epoch(ended_at - started_at) AS seconds, count(*) AS n_polls
    FROM numbered GROUP BY job_id, period_no, status"""


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group job failures and fetch errors by normalized error message."""
    return polling.failure_reasons(read_table(spark, data_dir, RESPONSES))


FAILURE_REASONS_SQL = f"""
    WITH {sql.POLLS_CTE},
    failures AS (
        SELECT *, if(body IS NULL, fetch_error, {sql.json_string_sql("error")}) AS message,
               translate(split_part(message, chr(10), 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS first_line,
               regexp_replace(regexp_replace(first_line, '[0-9]+', '#', 'g'), ' +', ' ', 'g')
                   AS masked
        FROM polls WHERE body IS NULL OR doc IS NOT NULL AND status IN ('FAILED', 'ERROR'))
    SELECT if(body IS NULL, 'fetch', 'service') AS source,
           coalesce(nullif(trim(masked, ' '), ''), 'unknown') AS reason, count(*) AS n_responses,
           count(DISTINCT job_id) AS n_jobs, min(polled_at) AS first_seen,
           max(polled_at) AS last_seen
    FROM failures GROUP BY ALL"""


def property_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON shapes of each property in the responses to show what the loader skips."""
    return polling.profile_property_shapes(read_table(spark, data_dir, RESPONSES))


PROPERTY_SHAPE_CENSUS_SQL = f"""
    WITH {sql.POLLS_CTE}
    SELECT property_name,
           if(is_bare, '', 'value_') || CASE WHEN kind = 'VARCHAR' THEN 'string'
               WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END
               AS shape,
           count(*) AS n, count(DISTINCT job_id) AS n_jobs, min(polled_at) AS first_seen,
           max(polled_at) AS last_seen
    FROM {sql.property_entries_sql("polls")} GROUP BY ALL"""
