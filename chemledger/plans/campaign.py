"""Run an end-to-end campaign under one root: submit jobs, record receipts and collect results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from chemledger.functions.status import is_terminal
from chemledger.operators.requests import NO_STRUCTURE
from chemledger.plans.collect import collect_results
from chemledger.plans.submit import (
    Structures,
    record_receipts,
    store_submissions,
    submit_molecule_lists,
)
from chemledger.scaling.groups import skew_safe_left_join
from chemledger.scaling.joins import splittable
from chemledger.scaling.ranges import with_row_numbers
from chemledger.schemas import HANDLED_LINES, PENDING_JOBS, RECEIPTS
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import open_tables

_REPORT_PROPERTIES = ("total_energy", "band_gap")


def run_campaign(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    runs: DataFrame,
    structures: Structures,
    receipts: DataFrame,
    responses: DataFrame,
) -> Ledger:
    """Run the submit, record and collect stages. Each is idempotent and commits independently."""
    ledger = submit_molecule_lists(spark, root, lines, runs, structures)
    requested = ledger.read(HANDLED_LINES).filter("skip_reason IS NULL")
    record_receipts(
        spark, root, receipts.join(requested, "mol_id", "left_semi"), lines, structures
    )
    return collect_results(spark, root, responses)


def campaign_report(ledger: Ledger) -> DataFrame:
    """Report each input molecule's outcome: one row per job, or a single row if it has no job."""
    calculations, properties = open_tables(ledger)
    jobs = (
        ledger.read(RECEIPTS)
        .filter("job_id IS NOT NULL")
        .select("mol_id", "job_id")
        .distinct()
    )
    property_stats = properties.groupBy(col("calculation_id").alias("job_id")).agg(
        count("*").alias("n_properties"),
        *(
            expr(f"max(if(property_name = '{name}', property_value, NULL)) AS {name}")
            for name in _REPORT_PROPERTIES
        ),
    )
    statuses = calculations.filter(is_terminal()).selectExpr("id AS job_id", "status")
    results = splittable(statuses.join(property_stats, "job_id", "left"), "job_id")
    lines = skew_safe_left_join(ledger.read(HANDLED_LINES), jobs, "mol_id")
    outcome_expr = f"""CASE WHEN skip_reason = '{NO_STRUCTURE}' THEN skip_reason
        WHEN skip_reason IS NOT NULL THEN 'rejected'
        WHEN job_id IS NULL THEN 'not_submitted'
        ELSE coalesce(status, 'pending') END"""
    return lines.join(results, "job_id", "left").selectExpr(
        "mol_id",
        "job_id",
        "run_id",
        "smiles",
        f"{outcome_expr} AS outcome",
        "coalesce(n_properties, 0) AS n_properties",
        *_REPORT_PROPERTIES,
    )


def track_jobs(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    runs: DataFrame,
    structures: Structures,
    receipts: DataFrame,
    responses: DataFrame,
) -> Ledger:
    """Record and enqueue accepted jobs, add them to the store as submitted, and poll them.

    Job ids are assigned by the service and may be integers or text. Each stage is idempotent and
    commits independently, so repeating the call resumes an interrupted run.
    """
    record_receipts(spark, root, receipts, lines, structures)
    store_submissions(spark, root, receipts, lines, runs, structures)
    return collect_results(spark, root, responses)


def job_status_report(ledger: Ledger) -> DataFrame:
    """Report each stored job's status, property count and queue position.

    ``queue_entries`` includes duplicates. ``queue_place`` is the first entry's 1-based position.
    """
    calculations, properties = open_tables(ledger)
    property_counts = properties.groupBy(col("calculation_id").alias("id")).count()
    queue_stats = (
        with_row_numbers(ledger.read(PENDING_JOBS), [], ["pos"], "place")
        .groupBy(col("job_id").alias("id"))
        .agg(count("*").alias("entries"), F.min("place").alias("queue_place"))
    )
    return (
        calculations.join(property_counts, "id", "left")
        .join(queue_stats, "id", "left")
        .selectExpr(
            *calculations.drop("inchi").columns,
            "coalesce(count, 0) AS n_properties",
            "coalesce(entries, 0) AS queue_entries",
            "queue_place",
        )
    )
