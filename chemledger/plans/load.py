"""Jobs that load result files into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from chemledger.functions.text import ancestor_folders, folder_name
from chemledger.operators import merge, results
from chemledger.schemas import CALCULATIONS, PROPERTIES, QUARANTINE
from chemledger.session import materialize
from chemledger.sources.ledger import Commit, Ledger


def merge_into_store(commit: Commit, incoming: DataFrame) -> None:
    """Stage an upsert of one document per job into the calculations and properties tables.

    New jobs only append files. An existing data file is fully read and rewritten only if it
    contains rows for an incoming job; otherwise at most its ids are read.
    """
    properties, ids = merge.replace_properties(incoming)
    commit.upsert(PROPERTIES, properties, ids)
    commit.merge(
        CALCULATIONS, ids, lambda existing: merge.renew_calculations(existing, incoming)
    )


def update_quarantine(commit: Commit, processed: DataFrame, errors: DataFrame) -> None:
    """Replace the quarantine rows of each processed ``source``, which clears repaired files.

    A folder that could not be listed is cleared once any file under it is processed.
    """
    sources = processed.select("source")
    folders = sources.select(folder_name("source").alias("source")).distinct()
    sources = sources.union(folders.select(explode(ancestor_folders("source"))))
    missing_columns = {
        name: lit(None) for name in QUARANTINE.types if name not in errors.columns
    }
    commit.upsert(QUARANTINE, errors.withColumns(missing_columns), keys=sources)


def load_result_files(spark: SparkSession, root: str, files: DataFrame) -> Ledger:
    """Upsert valid result files as if they were applied sequentially, oldest first.

    Unreadable files and invalid property entries are quarantined.
    """
    ledger = Ledger(spark, root)
    load_into_ledger(ledger, files)
    return ledger


def load_into_ledger(ledger: Ledger, files: DataFrame) -> DataFrame:
    """Run ``load_result_files`` on an open ledger and return the ``id`` of each loaded file."""
    documents = materialize(
        results.parse_result_documents(files, id_type=ledger.id_type)
    )
    with ledger.commit() as commit:
        merge_into_store(commit, merge.merge_document_versions(documents))
        update_quarantine(commit, documents, results.build_quarantine_rows(documents))
    return documents.filter("verdict = 'ok'").select("id")


def append_new_results(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Append the earliest result file of each new job without rewriting existing data files.

    Bare property values are skipped, and all other result files are quarantined with a reason.
    Returns the inserted calculations with their properties and source ``path``.
    """
    ledger = Ledger(spark, root)
    documents = materialize(
        results.parse_result_documents(files, id_type=ledger.id_type)
    )
    existing = ledger.read(CALCULATIONS, near=documents.select("id"))
    accepted = materialize(merge.get_earliest_new_documents(existing, documents))
    values = results.extract_properties_strict(accepted).withColumnRenamed(
        "id", "calculation_id"
    )
    with ledger.commit() as commit:
        commit.append(CALCULATIONS, accepted.select(*results.CALCULATION_COLUMNS))
        commit.append(PROPERTIES, values)
        errors = results.build_quarantine_rows(
            accepted.unionByName(documents.filter("verdict != 'ok'"))
        )
        rejected = merge.get_rejected_documents(documents, accepted)
        update_quarantine(commit, documents, errors.unionByName(rejected))
    inserted = commit.written(PROPERTIES).withColumnRenamed("calculation_id", "id")
    return accepted.join(inserted, "id", "left").selectExpr(
        *results.CALCULATION_COLUMNS, *results.VALUE_COLUMNS, "source AS path"
    )


def rebuild_store(spark: SparkSession, root: str, files: DataFrame) -> Ledger:
    """Rebuild a lost store from the result files and submission records in results folders.

    Job ids are stored as the strings the service returned, so ``job-1f`` is valid and ``007``
    differs from ``7``; later loads into this store do the same. A job's earliest submission record
    backfills fields missing from its results, and a job with no results is inserted as SUBMITTED.
    The rebuild is a single commit, and is a no-op if ``root`` already has a store with string ids.
    """
    ledger = Ledger(spark, root)
    if ledger.id_type == "string" and ledger.has(CALCULATIONS):
        return ledger
    if ledger.tables:
        raise ValueError(
            f"A store is rebuilt under a new root, which {ledger.root} is not"
        )
    ledger.id_type = "string"
    documents = materialize(results.parse_result_documents(files, id_type="string"))
    submissions = materialize(results.parse_submission_records(files))
    merged = merge.merge_document_versions(documents)
    unreadable = submissions.filter("verdict != 'ok'").selectExpr(
        "source", "verdict AS reason"
    )
    errors = results.build_quarantine_rows(documents).selectExpr(
        "*", "string(NULL) AS entry"
    )
    with ledger.commit() as commit:
        commit.replace(
            CALCULATIONS, merge.backfill_from_submissions(merged, submissions)
        )
        commit.replace(PROPERTIES, merge.replace_properties(merged)[0])
        errors = errors.unionByName(unreadable, allowMissingColumns=True)
        commit.replace(QUARANTINE, errors)
    return ledger


def unnest_result_files(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Flatten valid result files into property rows and quarantine invalid files and entries."""
    documents = results.parse_result_documents(files).select(
        "source", "verdict", "id", "properties"
    )
    documents = materialize(documents)
    with Ledger(spark, root).commit() as commit:
        update_quarantine(commit, documents, results.build_quarantine_rows(documents))
    return results.extract_properties(documents, ["source", "id"]).selectExpr(
        "source AS path", "property_name", "id", "property_value", "units", "is_bare"
    )
