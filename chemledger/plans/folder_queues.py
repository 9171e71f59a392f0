"""Read, poll and repair the queue files in results folders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_distinct, expr, isnotnull, lit

from chemledger.functions.status import is_terminal
from chemledger.operators import polling, queue, results
from chemledger.operators.queue_files import QueueFiles, is_queue_file
from chemledger.operators.results import QUEUE_FILE
from chemledger.plans.collect import append_to_archive, summarize_store
from chemledger.plans.job_ids import cast_to_ledger_ids
from chemledger.plans.load import merge_into_store, update_quarantine
from chemledger.scaling.joins import matching, unseen
from chemledger.schemas import CALCULATIONS, PENDING_JOBS, PROPERTIES, QUARANTINE, Table
from chemledger.session import materialize, create_literal_df
from chemledger.sources.filesystem import FileSystem
from chemledger.sources.folders import (
    list_json_files,
    read_blocks,
    with_content,
    write_queue_files,
)
from chemledger.sources.ledger import Ledger

log = logging.getLogger(__name__)

REPAIRED_QUEUES = Table("repaired_queues", "folder string, pos bigint, job_id string")
SAVED_QUEUE_FILES = Table(
    "saved_queue_files",
    "path string, modified_at timestamp_ntz, block int, content binary",
)


def read_pending(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of a queue file of any size, treating a missing or corrupt file as empty."""
    return _load_queue_file(spark, path).entries


def read_queue_files(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Read the entries of all queue files, quarantining corrupt files until they are repaired."""
    queues = QueueFiles.among(files)
    with Ledger(spark, root).commit() as commit:
        update_quarantine(commit, queues.sources, queues.faults("string"))
    return queues.entries


def import_queue_file(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Replace the stored queue from a file, quarantining entries that are not valid ledger ids."""
    ledger = Ledger(spark, root)
    queue_file = _load_queue_file(spark, path)
    entries = queue_file.entries.select(
        col("pos").cast("bigint"), queue.cast_job_id(ledger.id_type).alias("job_id")
    )
    with ledger.commit() as commit:
        commit.replace(PENDING_JOBS, entries.dropna())
        update_quarantine(commit, queue_file.sources, queue_file.faults(ledger.id_type))
    return ledger.read(PENDING_JOBS)


def poll_queue_files(
    spark: SparkSession, root: str, files: DataFrame, responses: DataFrame
) -> DataFrame:
    """Poll the queue files in ``files`` once and merge the results into the store at ``root``.

    Returns every entry with its ``outcome``: the job's terminal status, ``pending``, or
    ``unusable`` for a null or empty entry. Finished jobs include their stored ``n_properties``,
    and pending entries their ``new_pos`` among the file's remaining entries. It is idempotent.
    """
    return _poll_queues(Ledger(spark, root), QueueFiles.among(files), responses)


def collect_folder_queues(
    spark: SparkSession, root: str, folder: str, responses: DataFrame
) -> DataFrame:
    """Poll the queue files under ``folder`` like ``poll_queue_files``; keep only pending entries.

    Files are rewritten after the store commit, so an interruption in between only repeats some
    merges. Missing, unreadable and corrupt queue files are left untouched. Concurrently modified
    or unwritable files are skipped and quarantined, and their entries get a null ``new_pos``.
    """
    ledger = Ledger(spark, root)
    queues = _load_listed_queue_files(list_json_files(spark, folder))
    outcomes = _poll_queues(ledger, queues, responses)
    paths_to_rewrite = outcomes.filter("outcome != 'pending'").select("path")
    skipped = _rewrite_queue_files(
        ledger, queues, paths_to_rewrite, outcomes.filter("outcome = 'pending'")
    )
    with_skip_reason = outcomes.join(skipped, "path", "left")
    return with_skip_reason.withColumn(
        "new_pos", expr("if(reason IS NULL, new_pos, NULL)")
    ).drop("reason")


def check_result_folders(
    spark: SparkSession, root: str, folder: str, responses: DataFrame
) -> DataFrame | None:
    """Run the scheduled folder check: call ``collect_folder_queues`` and return a one-row summary.

    ``n_finished`` counts the jobs merged by this check and ``still_queued`` the entries left to
    poll; the other columns describe the updated store. Returns None if no store exists yet.
    """
    outcomes = collect_folder_queues(spark, root, folder, responses)
    summary = summarize_store(Ledger(spark, root))
    if summary is None:
        return None
    finished_count = outcomes.filter(is_terminal("outcome")).select(
        count_distinct("job_id")
    )
    pending_count = outcomes.selectExpr("count_if(outcome = 'pending')")
    return summary.select(
        finished_count.scalar().alias("n_finished"),
        pending_count.scalar().alias("still_queued"),
        "*",
    )


def recover_queues(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Requeue recorded jobs that have no result in their folder, and return all such jobs.

    Jobs that have since reached a terminal status in the store are not requeued. The rest are added
    to their folder's queue in ``REPAIRED_QUEUES``, and to the stored queue unless they are already
    in it or their id is incompatible with its id type.
    """
    return _requeue_unfinished_jobs(Ledger(spark, root), files, QueueFiles.among(files))


def recover_folder_queues(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Requeue jobs under ``folder`` like ``recover_queues`` and rewrite incomplete queue files."""
    ledger = Ledger(spark, root)
    file_listing = list_json_files(spark, folder)
    queues = _load_listed_queue_files(file_listing)
    unfinished = _requeue_unfinished_jobs(
        ledger, materialize(with_content(file_listing.filter(~is_queue_file()))), queues
    )
    repaired = ledger.read(REPAIRED_QUEUES).withColumn(
        "path", concat("folder", lit(f"/{QUEUE_FILE}"))
    )
    new_entries = repaired.join(queues.entries, ["path", "job_id"], "left_anti")
    _rewrite_queue_files(ledger, queues, new_entries.select("path"), repaired)
    return unfinished


def _load_queue_file(spark: SparkSession, path: str) -> QueueFiles:
    fs = FileSystem(spark, str(path))
    file_listing = [(fs.qualified(str(path)),)] if fs.exists(str(path)) else []
    return QueueFiles(
        read_blocks(
            create_literal_df(spark, file_listing, "path string, read_error string")
        )
    )


def _load_listed_queue_files(file_listing: DataFrame) -> QueueFiles:
    """Load queue files, reporting unlistable folders as unreadable since they may contain one."""
    return QueueFiles(
        read_blocks(file_listing.filter(is_queue_file() | isnotnull("read_error")))
    )


def _poll_queues(ledger: Ledger, queues: QueueFiles, responses: DataFrame) -> DataFrame:
    responses = cast_to_ledger_ids(ledger, responses)
    jobs = queues.entries.select(queue.cast_job_id(ledger.id_type).alias("job_id"))
    job_responses = polling.filter_by_jobs(responses, jobs)
    terminal_responses = materialize(
        polling.get_first_terminal_responses(job_responses, "body", "fetch_error")
    )
    documents = materialize(results.responses_to_documents(terminal_responses))
    with ledger.commit() as commit:
        if not terminal_responses.isEmpty():
            merge_into_store(commit, documents)
            append_to_archive(commit, terminal_responses)
        errors = queues.faults("string")
        errors = errors.unionByName(
            results.build_quarantine_rows(documents), allowMissingColumns=True
        )
        update_quarantine(
            commit, queues.sources.union(documents.select("source")), errors
        )
    ids = terminal_responses.selectExpr("job_id AS calculation_id")
    stored_properties = matching(
        ledger.read(PROPERTIES, near=ids), ids, "calculation_id"
    )
    return queue.with_queue_outcomes(
        queues.entries, terminal_responses, stored_properties
    )


def _requeue_unfinished_jobs(
    ledger: Ledger, files: DataFrame, queues: QueueFiles
) -> DataFrame:
    unfinished = materialize(queue.find_unfinished_submissions(files, queues.entries))
    job_id = queue.cast_job_id(ledger.id_type).alias("job_id")
    terminal_jobs = ledger.read(CALCULATIONS, near=unfinished.select(job_id)).filter(
        is_terminal()
    )
    terminal_jobs = terminal_jobs.selectExpr("string(id) AS job_id")
    jobs_to_requeue = materialize(unseen(unfinished, terminal_jobs, "job_id"))
    pending = ledger.read(PENDING_JOBS)
    valid_ids = jobs_to_requeue.select(job_id).dropna().distinct()
    missing_ids = materialize(unseen(valid_ids, pending, "job_id"))
    with ledger.commit() as commit:
        commit.append(
            PENDING_JOBS, queue.build_queue_entries(pending, missing_ids, ["job_id"])
        )
        commit.replace(
            REPAIRED_QUEUES, queue.rebuild_queues(queues.entries, jobs_to_requeue)
        )
    return unfinished


def _rewrite_queue_files(
    ledger: Ledger, queues: QueueFiles, paths: DataFrame, entries: DataFrame
) -> DataFrame:
    """Back up the queue files at ``paths``, then overwrite them with ``entries``.

    Files that could not be rewritten are quarantined and returned as (path, reason).
    """
    target_files = materialize(paths.distinct().join(queues.versions, "path", "left"))
    if not target_files.isEmpty():
        with ledger.commit() as commit:
            backup_blocks = matching(queues.blocks, target_files, "path").filter(
                "content IS NOT NULL"
            )
            commit.append(
                SAVED_QUEUE_FILES, backup_blocks.select(*SAVED_QUEUE_FILES.types)
            )
    # Add a placeholder row with a null id per file so that files with no entries are still written.
    file_entries = target_files.join(entries.select("path", "pos", "job_id"), "path")
    skipped = write_queue_files(
        file_entries.unionByName(target_files, allowMissingColumns=True)
    )
    if n_skipped := skipped.count():
        log.warning(
            "%s queue files were not rewritten; the quarantine lists them", n_skipped
        )
        with ledger.commit() as commit:
            null_columns = (
                f"NULL AS {name}" for name in ("id", "property_name", "entry")
            )
            commit.append(
                QUARANTINE,
                skipped.selectExpr("path AS source", *null_columns, "reason"),
            )
    return skipped
