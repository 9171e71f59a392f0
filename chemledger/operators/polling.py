"""Parse the status poll log and derive job state from its responses.

The number of polls per job is unbounded, so a job's responses are never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    when,
)

from chemledger.functions.documents import variant_as_string, with_json_object
from chemledger.functions.status import (
    COMPLETED,
    ERROR,
    FAILED,
    UNKNOWN,
    is_completed,
    is_failure,
    is_terminal,
)
from chemledger.functions.text import normalize_error_message
from chemledger.operators.results import explode_properties
from chemledger.scaling.joins import broadcast_if_small, splittable

_PLAIN_TEXT_PATTERN = r'[^"\\\x00-\x1f]++'
_NUMBER_PATTERN = r"(?:0|[1-9][0-9]{0,30}+)(?:\.[0-9]{1,30}+)?+"


def _running_response_pattern(status_pattern: str) -> str:
    """Build a regex for the typical running-job response, which is cheaper to match than parse."""
    return (
        rf'\A\{{"job_id": ?(?:"[0-9]++"|{_NUMBER_PATTERN}), ?"status": ?"({status_pattern})"'
        rf'(?:, ?"progress": ?{_NUMBER_PATTERN})?+\}}\z'
    )


def with_status(responses: DataFrame, *fields: str) -> DataFrame:
    """Add ``status``, ``readable`` and a ``doc`` struct holding the requested body fields.

    A body that is null or not a JSON object is unreadable and gets status ERROR. An object without
    a string status gets status UNKNOWN.
    """
    fast_path_status = regexp_extract(
        "body", _running_response_pattern(_PLAIN_TEXT_PATTERN), 1
    )
    matched = responses.withColumn("_short", fast_path_status)
    schema = ", ".join(f"{name} variant" for name in ("status", *fields))
    parsed = with_json_object(
        matched, "doc", expr("if(_short = '', body, NULL)"), schema
    )
    is_fast_path = expr("coalesce(_short != '', false)")
    status = (
        when(is_fast_path, col("_short"))
        .when(col("doc").isNull(), ERROR)
        .otherwise(coalesce(variant_as_string(col("doc.status")), lit(UNKNOWN)))
    )
    is_readable = is_fast_path | col("doc").isNotNull()
    return parsed.withColumns({"status": status, "readable": is_readable}).drop(
        "_short"
    )


def body_may_contain(*words: str) -> Column:
    """Build a cheap prefilter for bodies that may contain any of the words, even if escaped."""
    contains_sql = " OR ".join(f"contains(body, '{word}')" for word in words)
    return expr(contains_sql) | col("body").contains("\\u00")


def classify_status(responses: DataFrame) -> DataFrame:
    """Return the status, terminal flag and error message of each distinct response."""
    message = (
        when(col("body").isNull(), col("fetch_error"))
        .when(~col("readable"), "invalid response")
        .otherwise(variant_as_string(col("doc.error")))
    )
    return (
        with_status(responses, "error")
        .select(
            "seq",
            "job_id",
            "status",
            is_terminal().alias("is_terminal"),
            message.alias("message"),
        )
        .distinct()
    )


def filter_by_jobs(responses: DataFrame, jobs: DataFrame) -> DataFrame:
    """Filter responses to the ``job_id`` values in ``jobs`` before any body is parsed."""
    job_ids = broadcast_if_small(splittable(jobs.select("job_id").distinct(), "job_id"))
    return responses.join(job_ids, "job_id", "left_semi")


def terminal_responses(responses: DataFrame) -> DataFrame:
    """Return the terminal responses with their ``status``."""
    is_in_progress = col("body").rlike(
        _running_response_pattern(f"(?!{COMPLETED}|{FAILED}|{ERROR})[A-Z]++")
    )
    candidates = responses.filter(col("body").isNull() | ~is_in_progress)
    return with_status(candidates).filter(is_terminal()).drop("doc")


def get_first_terminal_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Return ``seq``, ``status`` and ``columns`` from each job's first terminal response."""
    first_response = min_by(struct("seq", "status", *columns), "seq").alias("first")
    return (
        terminal_responses(responses)
        .groupBy("job_id")
        .agg(first_response)
        .select("job_id", "first.*")
    )


def get_latest_responses(archive: DataFrame) -> DataFrame:
    """Return each job's latest archived response and its number of distinct versions."""
    by_job = archive.groupBy("job_id")
    latest_response = max_by(struct("seq", "status", "body", "fetch_error"), "seq")
    latest = by_job.agg(latest_response.alias("answer")).select("job_id", "answer.*")
    # Count separately: a distinct count in the same aggregation would shuffle every superseded body.
    return latest.join(by_job.agg(count_distinct("seq").alias("n_versions")), "job_id")


def find_lost_results(responses: DataFrame) -> DataFrame:
    """Find jobs terminated by a failed fetch that the service later reported as completed."""
    poll = struct("seq", "polled_at", "readable")
    return (
        terminal_responses(responses)
        .groupBy("job_id")
        .agg(
            F.min(poll).alias("first"),
            F.min(when(is_completed(), poll)).alias("completed"),
        )
        .filter("NOT first.readable AND completed IS NOT NULL")
        .selectExpr(
            "job_id",
            "first.seq AS failed_seq",
            "first.polled_at AS failed_at",
            "completed.seq AS completed_seq",
            "completed.polled_at AS completed_at",
        )
    )


def _aggregate_occurrences(
    df: DataFrame, group_cols: list[str], count_col: str
) -> DataFrame:
    """Count distinct responses and jobs per group, with first-seen and last-seen timestamps."""
    return (
        df.select(*group_cols, "seq", "job_id", "polled_at")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count("*").alias(count_col),
            count_distinct("job_id").alias("n_jobs"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
        )
    )


def failure_reasons(responses: DataFrame) -> DataFrame:
    """Aggregate fetch errors and service-reported failures by source and normalized message."""
    is_fetch_error = col("body").isNull()
    failures = with_status(
        responses.filter(is_fetch_error | body_may_contain(FAILED, ERROR)), "error"
    )
    failures = failures.filter(is_fetch_error | (col("readable") & is_failure()))
    message = when(is_fetch_error, col("fetch_error")).otherwise(
        variant_as_string(col("doc.error"))
    )
    classified = failures.withColumns(
        {
            "source": when(is_fetch_error, "fetch").otherwise("service"),
            "reason": normalize_error_message(message),
        }
    )
    return _aggregate_occurrences(classified, ["source", "reason"], "n_responses")


def profile_property_shapes(responses: DataFrame) -> DataFrame:
    """Count each property's JSON shapes, with first-seen and last-seen timestamps."""
    documents = with_json_object(
        responses.filter(body_may_contain("properties")),
        "doc",
        col("body"),
        "properties variant",
    )
    poll_cols = ["seq", "job_id", "polled_at"]
    entries = explode_properties(
        documents.select(*poll_cols, "doc.properties"), poll_cols
    )
    shapes = entries.withColumn(
        "shape", expr("concat(if(is_bare, '', 'value_'), kind)")
    )
    return _aggregate_occurrences(shapes, ["property_name", "shape"], "n")
