"""Jobs that turn molecule lists into requests, and receipts into records and queue entries.

An external submitter posts the requests and reports the outcomes in ``receipts``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chemledger.operators import requests
from chemledger.operators.molecules import assign_batches, get_resubmission_candidates
from chemledger.operators.queue import build_entries_from_receipts
from chemledger.operators.structures import describe_structures, molecular_formula
from chemledger.plans.job_ids import cast_to_ledger_ids_strict
from chemledger.scaling.joins import matching, unseen
from chemledger.schemas import (
    ATOMS,
    CALCULATIONS,
    ELEMENTS,
    HANDLED_LINES,
    MOL_IDENTIFIERS,
    PENDING_JOBS,
    RECEIPTS,
    REFUSED_ATTEMPTS,
    REQUESTS,
    SKIPPED_LINES,
    SUBMISSIONS,
    Table,
)
from chemledger.session import materialize
from chemledger.sources.ledger import Commit, Ledger
from chemledger.sources.tables import open_tables, read_tables

RESUBMISSION_LISTS = Table(
    "resubmission_lists",
    "smiles string, calculation_type string",
    format="text",
    partition_by=("calculation_type",),
)


@dataclass(frozen=True)
class Structures:
    """Structure data from a chemistry toolkit for the input molecules, keyed by ``mol_id``."""

    atoms: DataFrame
    elements: DataFrame
    identifiers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Structures:
        """Read the atoms, elements and identifiers tables from a campaign data directory."""
        return cls(*read_tables(spark, data_dir, ATOMS, ELEMENTS, MOL_IDENTIFIERS))

    def of(self, molecules: DataFrame) -> Structures:
        """Filter to the given molecules, using a single scan limited to their ``mol_id`` range."""
        min_id, max_id = molecules.agg(F.min("mol_id"), F.max("mol_id")).first()
        atoms, identifiers = (
            matching(
                df.filter(col("mol_id").between(min_id, max_id)), molecules, "mol_id"
            )
            for df in (self.atoms, self.identifiers)
        )
        return replace(self, atoms=materialize(atoms), identifiers=identifiers)

    def described(self) -> DataFrame:
        """Return one row per molecule with its geometry, formula and identifier."""
        return describe_structures(self.atoms, self.elements, self.identifiers)


def write_requests(
    commit: Commit, molecules: DataFrame, runs: DataFrame, structures: Structures
) -> DataFrame:
    """Stage a JSON request for each valid molecule and a skip reason for the rest.

    Requests are partitioned by run and sorted by batch. Returns the outcome for every molecule.
    """
    validated = requests.with_skip_reason(molecules, runs, structures.atoms)
    commit.append(HANDLED_LINES, validated)
    handled = commit.written(HANDLED_LINES)
    skipped = handled.selectExpr("mol_id", "run_id", "smiles", "skip_reason AS reason")
    commit.append(SKIPPED_LINES, skipped.filter("reason IS NOT NULL"))
    payloads = requests.build_requests(
        handled.filter("skip_reason IS NULL"), structures.described()
    )
    partitioned = payloads.hint("rebalance", "run_id").sortWithinPartitions(
        "run_id", "mol_id"
    )
    commit.append(REQUESTS, partitioned)
    return handled


def submit_molecule_lists(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    runs: DataFrame,
    structures: Structures,
) -> Ledger:
    """Write batched requests for the input lines, creating an empty store if none exists.

    Previously handled lines are skipped, so reruns do not duplicate requests.
    """
    ledger = Ledger(spark, root)
    open_tables(ledger, create=True)
    batched = assign_batches(lines, runs).drop("position")
    if ledger.has(HANDLED_LINES):
        batched = materialize(unseen(batched, ledger.read(HANDLED_LINES), "mol_id"))
        structures = structures.of(batched)
    with ledger.commit() as commit:
        write_requests(commit, batched, runs, structures)
    return ledger


def record_receipts(
    spark: SparkSession,
    root: str,
    receipts: DataFrame,
    lines: DataFrame,
    structures: Structures,
) -> Ledger:
    """Record and enqueue each accepted job, and store refused attempts separately.

    Idempotent: the ledger tracks processed receipts, so replaying them adds nothing. Job ids may
    be integers or arbitrary strings; an empty id counts as a refused attempt.
    """
    ledger = Ledger(spark, root)
    new_receipts = affected_receipts = receipts = cast_to_ledger_ids_strict(
        ledger, receipts
    )
    if ledger.has(RECEIPTS):
        seen = ledger.read(RECEIPTS)
        new_receipts = materialize(
            receipts.exceptAll(matching(seen, receipts, "mol_id"))
        )
        affected_receipts = materialize(
            new_receipts.unionByName(matching(seen, new_receipts, "job_id"))
        )
        structures = structures.of(affected_receipts)
    jobs = requests.get_accepted_jobs(affected_receipts, lines, structures.atoms)
    with ledger.commit() as commit:
        commit.upsert(
            SUBMISSIONS, requests.record_submissions(jobs, structures.described())
        )
        commit.append(RECEIPTS, new_receipts)
        commit.append(
            REFUSED_ATTEMPTS, new_receipts.filter("job_id IS NULL").drop("job_id")
        )
        commit.append(
            PENDING_JOBS,
            build_entries_from_receipts(ledger.read(PENDING_JOBS), new_receipts),
        )
    return ledger


def store_submissions(
    spark: SparkSession,
    root: str,
    receipts: DataFrame,
    lines: DataFrame,
    runs: DataFrame,
    structures: Structures,
) -> DataFrame:
    """Insert accepted jobs missing from the store as SUBMITTED and return the inserted rows."""
    ledger = Ledger(spark, root)
    receipts = cast_to_ledger_ids_strict(ledger, receipts)
    open_tables(ledger, create=True)
    ids = receipts.selectExpr("job_id AS id")
    existing = matching(ledger.read(CALCULATIONS, near=ids), ids, "id")
    jobs = requests.get_accepted_jobs(receipts, lines, structures.atoms)
    formulas = molecular_formula(structures.atoms, structures.elements)
    submitted = requests.build_submitted_calculations(
        jobs, runs, formulas, structures.identifiers
    )
    with ledger.commit() as commit:
        commit.append(
            CALCULATIONS, submitted.join(existing.select("id"), "id", "left_anti")
        )
    return commit.written(CALCULATIONS)


def write_resubmission_lists(spark: SparkSession, root: str) -> DataFrame:
    """Write the SMILES of molecules with only failed jobs, partitioned by calculation type."""
    ledger = Ledger(spark, root)
    failed = materialize(get_resubmission_candidates(ledger.read(CALCULATIONS)))
    with ledger.commit() as commit:
        commit.replace(RESUBMISSION_LISTS, failed.select("smiles", "calculation_type"))
    return failed
