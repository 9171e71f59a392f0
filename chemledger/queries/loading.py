"""Queries for ingesting results folders from other labs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import merge, results
from chemledger.plans import folder_queues, load
from chemledger.queries import shared_sql as sql
from chemledger.schemas import CALCULATIONS, PROPERTIES, RESULT_FILES
from chemledger.session import materialize
from chemledger.sources.tables import (
    open_tables,
    read_table,
    read_tables,
    create_scratch_ledger,
)


def extract_calculations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result file's validation status and, if valid, its calculation columns."""
    return results.extract_calculations(read_table(spark, data_dir, RESULT_FILES))


EXTRACT_CALCULATIONS_SQL = f"""
    WITH {sql.CHECKED_FILES_CTE}
    SELECT path, verdict, id, smiles, inchi, formula, calculation_type, status, submission_time,
           completion_time
    FROM checked_files"""


def extract_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten result files into property rows and quarantine invalid entries."""
    files = read_table(spark, data_dir, RESULT_FILES)
    return load.unnest_result_files(
        spark, create_scratch_ledger(spark, data_dir), files
    )


EXTRACT_PROPERTIES_SQL = f"""
    WITH {sql.CHECKED_FILES_CTE}
    SELECT path, property_name, id, property_value, units, is_bare
    FROM {sql.property_values_sql("good_files")}"""


def load_result_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert result files and return the updated store, one row per calculation and property."""
    root = create_scratch_ledger(spark, data_dir, CALCULATIONS, PROPERTIES)
    ledger = load.load_result_files(
        spark, root, read_table(spark, data_dir, RESULT_FILES)
    )
    return merge.with_properties(*open_tables(ledger))


LOAD_RESULT_FOLDER_SQL = f"WITH {sql.CHECKED_FILES_CTE}, {sql.merged_store_sql('good_files')} FROM flat_store"


def rebuild_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store with string ids, using only result files and submission records."""
    files = read_table(spark, data_dir, RESULT_FILES)
    ledger = load.rebuild_store(spark, create_scratch_ledger(spark, data_dir), files)
    return merge.with_properties(*open_tables(ledger))


REBUILD_STORE_SQL = rf"""
    WITH {sql.CHECKED_FILES_CTE},
    results AS (
        SELECT doc, path, modified_at, {sql.json_string_sql("status")} AS status, {sql.DOCUMENT_FIELDS_SQL},
               CASE WHEN json_type(doc, '$.job_id') = 'DOUBLE'
                    THEN regexp_extract(content, '"job_id":\s*(-?\d+)\s*[,}}]', 1)
                    WHEN json_type(doc, '$.job_id') IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN NULL
                    ELSE id_text END AS id
        FROM parsed_files WHERE doc IS NOT NULL AND id <> ''),
    oldest AS (SELECT DISTINCT ON (id) * FROM results ORDER BY modified_at, path),
    newest AS (SELECT DISTINCT ON (id) * FROM results ORDER BY modified_at DESC, path DESC),
    records AS (
        SELECT DISTINCT ON (id) id, {sql.DOCUMENT_FIELDS_SQL}
        FROM (SELECT *, string_split(path, '/')[-1][:-13] AS id, {sql.valid_json_sql("content")} AS doc
              FROM result_files WHERE suffix(path, '_submit.json'))
        WHERE doc IS NOT NULL AND id <> '' ORDER BY modified_at, path)
    SELECT id, coalesce(o.smiles, r.smiles) AS smiles, coalesce(o.inchi, r.inchi) AS inchi,
           coalesce(o.formula, r.formula) AS formula, o.calculation_type,
           if(o.path IS NULL, 'SUBMITTED', n.status) AS status,
           coalesce(o.submission_time, r.submission_time) AS submission_time, n.completion_time,
           property_name, property_value, units
    FROM oldest o JOIN newest n USING (id) FULL JOIN records r USING (id)
    LEFT JOIN {sql.property_values_sql("newest")} USING (id)"""


def append_new_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append results for new jobs only and return the inserted rows."""
    root = create_scratch_ledger(spark, data_dir, CALCULATIONS, PROPERTIES)
    return load.append_new_results(
        spark, root, read_table(spark, data_dir, RESULT_FILES)
    )


APPEND_NEW_RESULTS_SQL = f"""
    WITH {sql.CHECKED_FILES_CTE},
    accepted AS (
        FROM good_files ANTI JOIN calculations USING (id)
        QUALIFY version = min(version) OVER (PARTITION BY id)),
    added AS (
        SELECT id, property_name, property_value, units
        FROM {sql.property_values_sql("accepted")} WHERE NOT is_bare)
    SELECT id, smiles, inchi, formula, calculation_type, status, submission_time, completion_time,
           property_name, property_value, units, path
    FROM accepted LEFT JOIN added USING (id)"""


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null ids, duplicate ids and orphan properties that a plain append would leave."""
    *tables, files = read_tables(
        spark, data_dir, CALCULATIONS, PROPERTIES, RESULT_FILES
    )
    return merge.check_integrity(*tables, results.extract_calculations(files))


CHECK_INTEGRITY_SQL = f"""
    WITH {sql.CHECKED_FILES_CTE},
    ids AS (
        SELECT id FROM calculations
        UNION ALL SELECT id FROM checked_files WHERE verdict <> 'corrupt')
    SELECT if(id IS NULL, 'null_id', 'duplicate_id') AS kind, id, count(*) AS n
    FROM ids GROUP BY id HAVING id IS NULL OR count(*) > 1
    UNION ALL
    SELECT 'orphan_property', calculation_id, count(*)
    FROM calc_properties ANTI JOIN ids ON id = calculation_id GROUP BY calculation_id"""


def merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what loading the result files would insert, update or delete for each job."""
    *tables, files = read_tables(
        spark, data_dir, CALCULATIONS, PROPERTIES, RESULT_FILES
    )
    incoming = materialize(
        merge.merge_document_versions(results.parse_result_documents(files))
    )
    return merge.merge_change_report(*tables, incoming)


MERGE_CHANGE_REPORT_SQL = f"""
    WITH {sql.CHECKED_FILES_CTE},
    newest AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS n_files FROM good_files
        QUALIFY version = max(version) OVER (PARTITION BY id)),
    changes AS (
        SELECT coalesce(n.id, o.calculation_id) AS id, n.property_name AS new_name,
               o.property_name AS old_name,
               (o.property_value, o.units) IS DISTINCT FROM (n.property_value, n.units) AS differs
        FROM {sql.property_values_sql("newest")} n FULL JOIN calc_properties o
            ON n.id = o.calculation_id AND n.property_name = o.property_name)
    SELECT f.id, if(c.id IS NULL, 'insert', 'update') AS action, n_files, c.status AS old_status,
           f.status AS new_status,
           count(DISTINCT new_name) FILTER (old_name IS NULL) AS names_added,
           count(DISTINCT old_name) FILTER (new_name IS NULL) AS names_removed,
           count(DISTINCT old_name) FILTER (new_name IS NOT NULL AND differs) AS names_changed
    FROM newest f LEFT JOIN calculations c ON f.id = c.id LEFT JOIN changes ON f.id = changes.id
    GROUP BY ALL"""


def read_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each folder's queue file entries in order, reporting corrupt files without failing."""
    files = read_table(spark, data_dir, RESULT_FILES)
    return folder_queues.read_queue_files(
        spark, create_scratch_ledger(spark, data_dir), files
    )


READ_PENDING_FILES_SQL = f"""
    SELECT q.path, e.key::INT AS pos,
           if(e.type IN ('VARCHAR', 'BIGINT', 'UBIGINT'), e.value ->> '$', NULL) AS job_id
    FROM (SELECT path, {sql.valid_json_sql("content", "ARRAY")} AS doc FROM result_files
          WHERE string_split(path, '/')[-1] = 'pending_jobs.json') q, json_each(q.doc) e"""


def recover_pending_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each folder's queue and return the submitted jobs that have no result yet."""
    files = read_table(spark, data_dir, RESULT_FILES)
    return folder_queues.recover_queues(
        spark, create_scratch_ledger(spark, data_dir), files
    )


RECOVER_PENDING_QUEUE_SQL = f"""
    WITH files AS (
        SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, string_split(path, '/')[-1] AS name,
               path, {sql.valid_json_sql("content")} AS doc
        FROM result_files),
    records AS (SELECT *, name[:-13] AS job_id FROM files WHERE suffix(name, '_submit.json')),
    finished AS (SELECT *, {sql.json_string_sql("status")} AS status FROM files WHERE {sql.IS_TERMINAL_SQL}),
    queued AS (FROM ({READ_PENDING_FILES_SQL}) JOIN files USING (path))
    SELECT folder, job_id,
           EXISTS (FROM queued q WHERE q.folder = r.folder AND q.job_id = r.job_id) AS was_queued,
           {sql.json_string_sql("metadata.smiles")} AS smiles,
           {sql.json_string_sql("submission_time")} AS submission_time
    FROM records r ANTI JOIN finished f ON f.folder = r.folder AND f.name = r.job_id || '.json'"""
