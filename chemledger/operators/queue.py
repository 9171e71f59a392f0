"""Maintain the pending job queue, both as a table and as queue files in results folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    make_dt_interval,
    max_by,
    struct,
    when,
)

from chemledger.functions.documents import (
    get_variant_field,
    variant_as_string,
    with_json_object,
)
from chemledger.functions.status import is_terminal
from chemledger.functions.text import (
    file_name,
    folder_name,
    null_if_empty,
    remove_suffix,
)
from chemledger.operators.polling import (
    get_first_terminal_responses,
    filter_by_jobs,
    terminal_responses,
    with_status,
)
from chemledger.operators.results import RECORD_SUFFIX, RESULT_SUFFIX
from chemledger.scaling.joins import broadcast_if_small, splittable
from chemledger.scaling.ranges import with_row_numbers
from chemledger.session import materialize

RECORD_SCHEMA = "submission_time variant, metadata variant"


def build_queue_entries(
    pending: DataFrame, jobs: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Build a queue entry per row of ``jobs``, ordered by ``order_cols`` after the last entry."""
    max_pos = pending.selectExpr("coalesce(max(pos), 0)").scalar()
    numbered = with_row_numbers(jobs, [], order_cols, "place")
    return numbered.select((col("place") + max_pos).alias("pos"), "job_id")


def build_entries_from_receipts(pending: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build a queue entry per accepted receipt, including duplicates, in submission order."""
    accepted = receipts.filter("job_id IS NOT NULL")
    return build_queue_entries(pending, accepted, ["submitted_at", "mol_id", "job_id"])


def enqueue_jobs(pending: DataFrame, receipts: DataFrame) -> DataFrame:
    """Append the entries from ``build_entries_from_receipts``, flagging them with ``is_new``."""
    new_entries = build_entries_from_receipts(pending, receipts).withColumn(
        "is_new", lit(True)
    )
    return pending.withColumn("is_new", lit(False)).unionByName(new_entries)


def reconcile_pending(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """Mark each entry finished with its job's first terminal response, or assign a ``new_pos``."""
    terminal_statuses = splittable(
        get_first_terminal_responses(filter_by_jobs(responses, pending)), "job_id"
    )
    entries = materialize(pending.join(terminal_statuses, "job_id", "left"))
    entries = entries.selectExpr(
        "pos", "job_id", "seq IS NOT NULL AS finished", "status", "seq"
    )
    remaining = with_row_numbers(entries.filter("NOT finished"), [], ["pos"], "new_pos")
    return remaining.unionByName(entries.filter("finished"), allowMissingColumns=True)


def stale_pending_jobs(
    pending: DataFrame,
    responses: DataFrame,
    receipts: DataFrame,
    calculations: DataFrame,
    hours: int = 24,
) -> DataFrame:
    """Find unfinished queued jobs submitted more than ``hours`` before the latest poll.

    Jobs with an unknown submission time are also included.
    """
    unfinished = broadcast_if_small(
        pending.groupBy("job_id")
        .agg(count("*").alias("queue_entries"))
        .join(
            terminal_responses(responses).select("job_id").distinct(),
            "job_id",
            "left_anti",
        )
    )
    poll_stats = (
        with_status(responses.join(unfinished, "job_id", "left_semi"))
        .groupBy("job_id")
        .agg(
            count_distinct("seq").alias("n_polls"),
            max_by(struct("status", "polled_at"), "seq").alias("last"),
        )
    )
    receipt_times = receipts.groupBy("job_id").agg(
        F.min("submitted_at").alias("sent_at")
    )
    stored_times = calculations.selectExpr("id AS job_id", "submission_time")
    latest_poll_time = responses.select(F.max("polled_at")).scalar()
    is_overdue = col("submitted_at") < latest_poll_time - make_dt_interval(
        hours=lit(hours)
    )
    return (
        unfinished.join(poll_stats, "job_id", "left")
        .join(receipt_times, "job_id", "left")
        .join(stored_times, "job_id", "left")
        .selectExpr(
            "job_id",
            "coalesce(sent_at, submission_time) AS submitted_at",
            "queue_entries",
            "coalesce(n_polls, 0) AS n_polls",
            "last.status AS last_status",
            "last.polled_at AS last_polled_at",
        )
        .filter(col("submitted_at").isNull() | is_overdue)
    )


def cast_job_id(id_type: str) -> Column:
    """Cast the string ``job_id`` to ``id_type``, returning null for invalid ids.

    Any non-empty string is a valid ``string`` id. A ``bigint`` id must be in canonical decimal
    form, so ``007`` and ``job-7`` are invalid.
    """
    if id_type == "string":
        return null_if_empty("job_id")
    numeric_id = col("job_id").try_cast("bigint")
    return when(numeric_id.cast("string") == col("job_id"), numeric_id)


def with_queue_outcomes(
    entries: DataFrame, terminal_statuses: DataFrame, properties: DataFrame
) -> DataFrame:
    """Add ``outcome``, ``n_properties`` and ``new_pos`` to queue file entries."""
    property_counts = properties.groupBy(
        expr("string(calculation_id) AS job_id")
    ).count()
    finished = terminal_statuses.selectExpr("string(job_id) AS job_id", "status")
    finished = finished.join(property_counts, "job_id", "left")
    outcomes = materialize(
        entries.join(splittable(finished, "job_id"), "job_id", "left").selectExpr(
            "path",
            "pos",
            "job_id",
            "if(job_id != '', coalesce(status, 'pending'), 'unusable') AS outcome",
            "if(status IS NULL, NULL, coalesce(count, 0)) AS n_properties",
        )
    )
    remaining = with_row_numbers(
        outcomes.filter("outcome = 'pending'"), ["path"], ["pos"], "new_pos"
    )
    remaining = remaining.withColumn("new_pos", expr("int(new_pos - 1)"))
    return remaining.unionByName(
        outcomes.filter("outcome != 'pending'"), allowMissingColumns=True
    )


def find_unfinished_submissions(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Find submission records with no terminal result in their folder and flag the queued ones."""
    join_keys = ["folder", "job_id"]

    def select_files_by_suffix(suffix: str) -> DataFrame:
        return files.filter(col("path").endswith(suffix)).select(
            folder_name("path").alias("folder"),
            remove_suffix(file_name("path"), suffix).alias("job_id"),
            "content",
        )

    records = with_json_object(
        select_files_by_suffix(RECORD_SUFFIX), "doc", col("content"), RECORD_SCHEMA
    ).select(
        *join_keys,
        variant_as_string(get_variant_field(col("doc.metadata"), "smiles")).alias(
            "smiles"
        ),
        variant_as_string(col("doc.submission_time")).alias("submission_time"),
    )
    results = with_json_object(
        select_files_by_suffix(RESULT_SUFFIX), "doc", col("content"), "status variant"
    )
    finished = results.withColumn(
        "status", variant_as_string(col("doc.status"))
    ).filter(is_terminal())
    queued = entries.select(
        folder_name("path").alias("folder"), "job_id", lit(True).alias("was_queued")
    )
    return (
        records.join(finished, join_keys, "left_anti")
        .join(queued.distinct(), join_keys, "left")
        .selectExpr(
            *join_keys,
            "was_queued IS NOT NULL AS was_queued",
            "smiles",
            "submission_time",
        )
    )


def rebuild_queues(entries: DataFrame, unfinished: DataFrame) -> DataFrame:
    """Return (folder, pos, job_id) for each folder's readable entries, then its unqueued jobs."""
    existing = entries.filter("job_id IS NOT NULL")
    existing = existing.select(
        folder_name("path").alias("folder"), col("pos").alias("old_pos"), "job_id"
    )
    missing = unfinished.filter("NOT was_queued").select("folder", "job_id")
    entries = existing.unionByName(missing, allowMissingColumns=True)
    entries = materialize(entries.withColumn("is_added", col("old_pos").isNull()))
    numbered = with_row_numbers(
        entries, ["folder"], ["is_added", "old_pos", "job_id"], "place"
    )
    return numbered.selectExpr("folder", "place - 1 AS pos", "job_id")
