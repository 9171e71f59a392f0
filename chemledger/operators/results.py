"""Parse result documents from files and poll responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    is_variant_null,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from chemledger.functions.documents import (
    json_type,
    get_variant_field,
    members,
    variant_as_string,
    variant_type,
    with_json_object,
)
from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.functions.text import file_name, null_if_empty, remove_suffix
from chemledger.functions.times import parse_time
from chemledger.scaling.groups import repartition_if_small_scan

# File naming conventions in a results folder.
RESULT_SUFFIX = ".json"
RECORD_SUFFIX = "_submit.json"
QUEUE_FILE = "pending_jobs.json"

_HEADER_SCHEMA = (
    "job_id variant, status variant, submission_time variant, completion_time variant, "
    "metadata variant, calculation variant"
)
RESULT_SCHEMA = f"{_HEADER_SCHEMA}, properties variant"

CALCULATION_COLUMNS = (
    "id",
    "smiles",
    "inchi",
    "formula",
    "calculation_type",
    "status",
    "submission_time",
    "completion_time",
)
VALUE_COLUMNS = ("property_name", "property_value", "units")
SUBMISSION_COLUMNS = ("smiles", "inchi", "formula", "submission_time")

_VERDICT_SQL = """coalesce(read_error,
    CASE WHEN doc IS NULL THEN 'corrupt' WHEN id IS NULL THEN 'bad_id' ELSE 'ok' END)"""
_JOB_ID_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_result_file(path_col: str = "path") -> Column:
    """Check whether a path is a result file, excluding submission records and queue files."""
    has_result_suffix = col(path_col).endswith(RESULT_SUFFIX) & ~col(path_col).endswith(
        RECORD_SUFFIX
    )
    return has_result_suffix & (file_name(path_col) != QUEUE_FILE)


def is_result_path(path: str) -> bool:
    """Apply the ``is_result_file`` check to a Python string, for use in folder listing tasks."""
    return path.endswith(RESULT_SUFFIX) and not path.endswith(
        (RECORD_SUFFIX, f"/{QUEUE_FILE}")
    )


def with_read_error(files: DataFrame) -> DataFrame:
    """Add a null ``read_error`` column if missing, to match the schema of a folder scan."""
    if "read_error" in files.columns:
        return files
    return files.withColumn("read_error", lit(None).cast("string"))


def _with_document_fields(documents: DataFrame) -> DataFrame:
    """Extract the molecule metadata, calculation type and timestamps from ``doc``."""
    extracted = documents.withColumns(
        {
            "smiles": variant_as_string(
                get_variant_field(col("doc.metadata"), "smiles")
            ),
            "inchi": variant_as_string(get_variant_field(col("doc.metadata"), "inchi")),
            "formula": variant_as_string(
                get_variant_field(col("doc.metadata"), "formula")
            ),
            "calculation_type": variant_as_string(
                get_variant_field(col("doc.calculation"), "type")
            ),
            "submission_time": variant_as_string(col("doc.submission_time")),
            "completion_time": variant_as_string(col("doc.completion_time")),
        }
    )
    timestamp_cols = ("submission_time", "completion_time")
    return extracted.withColumns(
        {name: parse_time(col(name)) for name in timestamp_cols}
    )


def _extract_job_id(id_type: str) -> Column:
    """Extract the string or integer id from ``doc``, or the file name if absent; null if invalid."""
    doc_job_id = col("doc.job_id")
    id_text = (
        when(col("doc").isNull(), None)
        .when(
            doc_job_id.isNull() | is_variant_null(doc_job_id),
            remove_suffix(file_name("path"), RESULT_SUFFIX),
        )
        .when(
            variant_type(doc_job_id).isin("STRING", "BIGINT"), doc_job_id.cast("string")
        )
    )
    if id_type == "bigint":
        return regexp_extract(id_text, _JOB_ID_PATTERN, 0).try_cast("bigint")
    # A variant loses precision on very large integers, so read those from the raw JSON.
    raw_id = from_json("content", "job_id string")["job_id"]
    return null_if_empty(id_text.otherwise(regexp_extract(raw_id, r"\A-?[0-9]+\z", 0)))


def _with_verdict(files: DataFrame, schema: str, id_type: str) -> DataFrame:
    if id_type not in ("bigint", "string"):
        raise ValueError(f"Job ids are bigint or string, not {id_type}")
    is_unreadable_folder = col("path").endswith("/") & isnotnull("read_error")
    files = with_read_error(repartition_if_small_scan(files, "path"))
    candidates = files.filter(is_result_file() | is_unreadable_folder)
    parsed = with_json_object(candidates, "doc", col("content"), schema)
    validated = with_column_evaluated_once(parsed, "id", _extract_job_id(id_type))
    validated = validated.withColumns(
        {"verdict": expr(_VERDICT_SQL), "doc": expr("if(id IS NULL, NULL, doc)")}
    )
    return _with_document_fields(validated).withColumn(
        "status", variant_as_string(col("doc.status"))
    )


def extract_calculations(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Return each result file's ``verdict`` (ok, corrupt or bad_id) and calculation columns if ok.

    A missing job id falls back to the file name. A ``bigint`` id has up to 18 digits; a ``string``
    id is any non-empty string. A file or folder that could not be read gets its ``read_error`` as
    its verdict.
    """
    validated = _with_verdict(files, _HEADER_SCHEMA, id_type)
    return validated.select("path", "verdict", *CALCULATION_COLUMNS)


def parse_result_documents(
    files: DataFrame, *keep_cols: str, id_type: str = "bigint"
) -> DataFrame:
    """Parse like ``extract_calculations``, adding ``version`` and JSON ``properties`` for merging."""
    return _with_verdict(files, RESULT_SCHEMA, id_type).select(
        col("path").alias("source"),
        struct("modified_at", "path").alias("version"),
        "verdict",
        *CALCULATION_COLUMNS,
        "doc.properties",
        *keep_cols,
    )


def parse_submission_records(files: DataFrame) -> DataFrame:
    """The files ``ID_submit.json`` with their text ``id``, a ``verdict`` and what they record."""
    records = with_read_error(files).filter(col("path").endswith(RECORD_SUFFIX))
    records = records.withColumn(
        "id", null_if_empty(remove_suffix(file_name("path"), RECORD_SUFFIX))
    )
    return _with_document_fields(
        with_json_object(records, "doc", col("content"), _HEADER_SCHEMA)
    ).select(
        col("path").alias("source"),
        struct("modified_at", "path").alias("version"),
        expr(_VERDICT_SQL).alias("verdict"),
        "id",
        *SUBMISSION_COLUMNS,
    )


def responses_to_documents(responses: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert classified responses to the output columns of ``parse_result_documents``.

    The id and status come from the response row, so a failed fetch still terminates its job.
    """
    parsed = with_json_object(responses, "doc", col("body"), RESULT_SCHEMA)
    return _with_document_fields(parsed.withColumnRenamed("job_id", "id")).selectExpr(
        "concat('response ', seq) AS source",
        "seq AS version",
        "'ok' AS verdict",
        *CALCULATION_COLUMNS,
        "doc.properties",
        *keep_cols,
    )


def explode_properties(documents: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``properties`` to one row per entry, with its ``value`` and JSON type (``kind``).

    An object with a ``value`` key is unwrapped. Any other entry is bare and is used as the value.
    """
    entries = documents.select(
        *keep_cols, explode(members(col("properties"))).alias("property_name", "entry")
    )
    nested_value = get_variant_field(col("entry"), "value")
    entries = entries.withColumns(
        {"is_bare": nested_value.isNull(), "value": coalesce(nested_value, "entry")}
    )
    return with_column_evaluated_once(entries, "kind", json_type(col("value")))


def _is_usable() -> Column:
    is_numeric_string = (col("kind") == "string") & col("value").cast("string").rlike(
        _DECIMAL_PATTERN
    )
    is_valid_if_nested = (col("kind") == "null") | is_numeric_string
    return col("kind").isin("number", "boolean") | (
        ~col("is_bare") & is_valid_if_nested
    )


def extract_properties(
    documents: DataFrame, keep_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Extract the name, value and units of each valid entry in ``properties``.

    Numbers and booleans are always valid. Nulls and numeric strings must be under a ``value`` key.
    """
    return (
        explode_properties(documents, keep_cols)
        .filter(_is_usable())
        .select(
            *keep_cols,
            "property_name",
            col("value").try_cast("double").alias("property_value"),
            variant_as_string(get_variant_field(col("entry"), "units")).alias("units"),
            "is_bare",
        )
    )


def extract_properties_strict(
    documents: DataFrame, keep_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Apply ``extract_properties``, excluding bare numbers and booleans."""
    return (
        extract_properties(documents, keep_cols).filter("NOT is_bare").drop("is_bare")
    )


def build_quarantine_rows(documents: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid documents and entries with an invalid nested ``value``."""
    invalid_documents = documents.filter("verdict != 'ok'").selectExpr(
        "source", "id", "string(NULL) AS property_name", "verdict AS reason"
    )
    invalid_properties = (
        explode_properties(documents, ["source", "id"])
        .filter(~col("is_bare") & ~_is_usable())
        .selectExpr(
            "source", "id", "property_name", "concat('unusable_', kind) AS reason"
        )
    )
    return invalid_documents.unionByName(invalid_properties)
