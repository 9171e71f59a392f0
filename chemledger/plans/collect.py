"""Collect results from the status poll log: archive responses, update the store, dequeue jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chemledger.operators import polling, results
from chemledger.operators.queue import cast_job_id
from chemledger.operators.summaries import store_summary
from chemledger.plans.job_ids import cast_to_ledger_ids, cast_to_ledger_ids_strict
from chemledger.plans.load import merge_into_store, update_quarantine
from chemledger.scaling.joins import unseen
from chemledger.schemas import ANSWER_ARCHIVE, PENDING_JOBS
from chemledger.session import materialize, create_literal_df
from chemledger.sources.ledger import Commit, Ledger
from chemledger.sources.tables import MissingStoreError, open_tables

log = logging.getLogger(__name__)

_ARCHIVE_COLUMNS = ("seq", "status", "body", "fetch_error")


def collect_results(spark: SparkSession, root: str, responses: DataFrame) -> Ledger:
    """Run one polling pass over the queue in the results folder ``root``.

    Each queued job's first terminal response is archived and merged into the store, and the job
    is dequeued. All of this is one atomic commit, so an interruption cannot lose a job.
    """
    ledger = Ledger(spark, root)
    queue = ledger.read(PENDING_JOBS)
    if queue.isEmpty():
        log.info("The queue under %s is empty", ledger.root)
        return ledger
    job_responses = polling.filter_by_jobs(cast_to_ledger_ids(ledger, responses), queue)
    with ledger.commit() as commit:
        commit.append(
            ANSWER_ARCHIVE,
            polling.get_first_terminal_responses(job_responses, "body", "fetch_error"),
        )
        archived = commit.written(ANSWER_ARCHIVE)
        commit.replace(PENDING_JOBS, queue.join(archived, "job_id", "left_anti"))
        documents = materialize(results.responses_to_documents(archived))
        merge_into_store(commit, documents)
        update_quarantine(commit, documents, results.build_quarantine_rows(documents))
    return ledger


def check_results(
    spark: SparkSession, root: str, responses: DataFrame
) -> DataFrame | None:
    """Poll once and return a one-row store and queue summary, or None if no store exists yet."""
    ledger = collect_results(spark, root, responses)
    summary = summarize_store(ledger)
    if summary is None:
        return None
    pending_count = ledger.read(PENDING_JOBS).selectExpr("count(*)")
    return summary.withColumn("still_queued", pending_count.scalar())


def summarize_store(ledger: Ledger) -> DataFrame | None:
    """Return the one-row store summary. If the store is missing, log a warning and return None."""
    try:
        return store_summary(*open_tables(ledger))
    except MissingStoreError as exc:
        log.warning("%s", exc)
        return None


def archive_results(spark: SparkSession, root: str, responses: DataFrame) -> Ledger:
    """Archive new terminal responses unchanged, whether or not their jobs are queued."""
    ledger = Ledger(spark, root)
    terminal_responses = polling.terminal_responses(
        cast_to_ledger_ids_strict(ledger, responses)
    )
    with ledger.commit() as commit:
        append_to_archive(
            commit, terminal_responses.select("job_id", *_ARCHIVE_COLUMNS)
        )
    return ledger


def append_to_archive(commit: Commit, responses: DataFrame) -> None:
    """Append the responses that are not already in the archive.

    The archive scan is pruned to the incoming job ids and ``seq`` range, to avoid reading
    unrelated jobs or the full history of a frequently polled job.
    """
    if commit.ledger.has(ANSWER_ARCHIVE):
        responses = materialize(responses)
        min_seq, max_seq = responses.agg(F.min("seq"), F.max("seq")).first()
        archived = commit.ledger.read(ANSWER_ARCHIVE, near=responses.select("job_id"))
        responses = unseen(
            responses, archived.filter(col("seq").between(min_seq, max_seq)), "seq"
        )
    commit.append(ANSWER_ARCHIVE, responses)


def read_archived_responses(ledger: Ledger, *job_ids: int | str) -> DataFrame:
    """Return the latest archived response for each given job, or for all jobs if none are given."""
    if not job_ids:
        return polling.get_latest_responses(ledger.read(ANSWER_ARCHIVE))
    jobs = create_literal_df(
        ledger.spark, [(str(job_id),) for job_id in job_ids], "job_id string"
    )
    return lookup_archived_responses(
        ledger, jobs.select(cast_job_id(ledger.id_type).alias("job_id"))
    )


def lookup_archived_responses(ledger: Ledger, jobs: DataFrame) -> DataFrame:
    """Return the latest archived response for each given ``job_id``, reading only matching files."""
    return polling.get_latest_responses(
        ledger.fetch(ANSWER_ARCHIVE, jobs.select("job_id"))
    )
