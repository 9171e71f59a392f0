"""Operators for merging result documents into the store.

The merge operators return only the changed rows, which a commit then applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from chemledger.functions.status import SUBMITTED
from chemledger.operators.results import (
    CALCULATION_COLUMNS,
    SUBMISSION_COLUMNS,
    VALUE_COLUMNS,
    extract_properties,
)
from chemledger.scaling.groups import skew_safe_left_join
from chemledger.scaling.joins import matching

# Immutable columns, set when a job is first inserted.
_DESCRIPTION = ("smiles", "inchi", "formula", "calculation_type", "submission_time")
# Every new result overwrites these columns and the properties, even with null or empty values.
_OUTCOME = ("status", "completion_time")


def merge_document_versions(documents: DataFrame) -> DataFrame:
    """Collapse each job's valid documents into one, equivalent to merging in ``version`` order.

    The large properties column is aggregated separately, so it is shuffled only when a downstream
    step reads it.
    """
    return (
        documents.filter("verdict = 'ok'")
        .groupBy("id")
        .agg(
            min_by(struct(*_DESCRIPTION), "version").alias("first"),
            max_by(struct(*_OUTCOME), "version").alias("last"),
            max_by("properties", "version").alias("properties"),
            count("*").alias("n_files"),
        )
        .select("id", "first.*", "last.*", "properties", "n_files")
    )


def upsert_calculations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the upserted row for each incoming job.

    An existing job keeps its description columns, even if null; only its outcome is updated.
    """
    return renew_calculations(matching(existing, incoming, "id"), incoming)


def renew_calculations(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert as ``upsert_calculations`` does, with ``known`` already filtered to the incoming ids."""
    merged = incoming.join(
        known.select("id", struct(*_DESCRIPTION).alias("known")), "id", "left"
    )
    merged = merged.withColumn("known", coalesce("known", struct(*_DESCRIPTION)))
    return merged.select(
        *(
            f"known.{name}" if name in _DESCRIPTION else name
            for name in CALCULATION_COLUMNS
        )
    )


def replace_properties(incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the property rows to insert and the job ids whose existing rows must be deleted.

    The ids include incoming jobs that have no new properties.
    """
    new_properties = extract_properties(incoming).selectExpr(
        "id AS calculation_id", *VALUE_COLUMNS
    )
    return new_properties, incoming.select("id")


def backfill_from_submissions(
    calculations: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Fill nulls from each job's earliest submission, and add jobs that have only a submission."""
    earliest_record = min_by(struct(*SUBMISSION_COLUMNS), "version").alias("record")
    earliest_submissions = (
        submissions.filter("verdict = 'ok'").groupBy("id").agg(earliest_record)
    )
    jobs = calculations.withColumn("has_result", lit(True)).join(
        earliest_submissions, "id", "full"
    )
    backfilled_cols = {
        name: coalesce(name, f"record.{name}") for name in SUBMISSION_COLUMNS
    }
    status = when(col("has_result"), col("status")).otherwise(SUBMITTED)
    return jobs.withColumns(backfilled_cols | {"status": status}).select(
        *CALCULATION_COLUMNS
    )


def get_earliest_new_documents(existing: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the earliest valid document for each job that is not in the store."""
    earliest_record = min_by(struct(*documents.drop("id").columns), "version").alias(
        "first"
    )
    earliest_docs = (
        documents.filter("verdict = 'ok'")
        .groupBy("id")
        .agg(earliest_record)
        .select("id", "first.*")
    )
    return earliest_docs.join(matching(existing, documents, "id"), "id", "left_anti")


def get_rejected_documents(documents: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return quarantine rows for the valid documents rejected by an insert-only load."""
    return (
        documents.filter("verdict = 'ok'")
        .join(accepted.select("source"), "source", "left_anti")
        .selectExpr(
            "source", "id", "string(NULL) AS property_name", "'id_taken' AS reason"
        )
    )


def with_properties(calculations: DataFrame, properties: DataFrame) -> DataFrame:
    """Left join calculations to their properties: one row per property, or one with nulls if none."""
    return skew_safe_left_join(
        calculations, properties.withColumnRenamed("calculation_id", "id"), "id"
    )


def check_integrity(
    calculations: DataFrame, properties: DataFrame, documents: DataFrame | None = None
) -> DataFrame:
    """Return (kind, id, n) for violations of key constraints, which file storage cannot enforce.

    If ``documents`` is given, check the store as if they had been appended without merging.
    """
    ids = calculations.select("id")
    if documents is not None:
        ids = ids.union(documents.filter("verdict != 'corrupt'").select("id"))
    id_occurrences = ids.selectExpr("id", "true AS is_key").union(
        properties.selectExpr("calculation_id", "false")
    )
    return (
        id_occurrences.groupBy("id")
        .agg(count_if("is_key").alias("keys"), count("*").alias("uses"))
        .filter("id IS NULL OR keys != 1")
        .selectExpr(
            "CASE WHEN id IS NULL THEN 'null_id' WHEN keys > 1 THEN 'duplicate_id' "
            "ELSE 'orphan_property' END AS kind",
            "id",
            "if(keys > 0, keys, uses) AS n",
        )
    )


def merge_change_report(
    calculations: DataFrame, properties: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Classify each incoming job as an insert or update and count the property names affected."""
    value_sql = "struct(property_value, units)"
    old_values = properties.selectExpr(
        "calculation_id AS id", "property_name", f"{value_sql} AS old"
    )
    new_values = extract_properties(incoming).selectExpr(
        "id", "property_name", f"{value_sql} AS new"
    )
    change_counts = (
        old_values.join(incoming.select("id"), "id", "left_semi")
        .unionByName(new_values, allowMissingColumns=True)
        .groupBy("id", "property_name")
        .agg(
            F.min("old").alias("low"),
            F.max("old").alias("high"),
            F.max("new").alias("new"),
        )
        .groupBy("id")
        .agg(
            expr("count_if(low IS NULL) AS added"),
            expr("count_if(new IS NULL) AS removed"),
            expr("count_if(low != new OR high != new) AS changed"),
        )
    )
    existing = calculations.selectExpr(
        "id", "'update' AS action", "status AS old_status"
    )
    return (
        incoming.join(existing, "id", "left")
        .join(change_counts, "id", "left")
        .selectExpr(
            "id",
            "coalesce(action, 'insert') AS action",
            "n_files",
            "old_status",
            "status AS new_status",
            *(
                f"coalesce({name}, 0) AS names_{name}"
                for name in ("added", "removed", "changed")
            ),
        )
    )
