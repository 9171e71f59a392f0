"""Standalone jobs that overwrite, extend and prune the pending job queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import queue
from chemledger.plans.job_ids import cast_to_ledger_ids, cast_to_ledger_ids_strict
from chemledger.schemas import PENDING_JOBS
from chemledger.session import materialize
from chemledger.sources.ledger import Ledger


def write_pending(spark: SparkSession, root: str, entries: DataFrame) -> DataFrame:
    """Overwrite the stored queue, even if ``entries`` is empty, and read it back."""
    ledger = Ledger(spark, root)
    entries = cast_to_ledger_ids_strict(ledger, entries)
    with ledger.commit() as commit:
        commit.replace(PENDING_JOBS, entries.select("pos", "job_id"))
    return ledger.read(PENDING_JOBS)


def extend_queue(spark: SparkSession, root: str, receipts: DataFrame) -> DataFrame:
    """Append accepted jobs to the stored queue and return the queue with an ``is_new`` flag."""
    ledger = Ledger(spark, root)
    receipts = cast_to_ledger_ids_strict(ledger, receipts)
    extended = materialize(queue.enqueue_jobs(ledger.read(PENDING_JOBS), receipts))
    write_pending(spark, root, extended)
    return extended


def prune_queue(spark: SparkSession, root: str, responses: DataFrame) -> DataFrame:
    """Remove finished jobs from the stored queue and return the outcome for each original entry."""
    ledger = Ledger(spark, root)
    responses = cast_to_ledger_ids(ledger, responses)
    reconciled = queue.reconcile_pending(ledger.read(PENDING_JOBS), responses)
    remaining = reconciled.filter("NOT finished").selectExpr("new_pos AS pos", "job_id")
    write_pending(spark, root, remaining)
    return reconciled
