"""Live service metrics. Responses may be out of order, duplicated or arbitrarily late.

This rules out watermarks, so streams that deduplicate retain their state indefinitely, on disk
in Spark's state store.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    input_file_name,
    lit,
    max_by,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from chemledger.functions.documents import with_json_object
from chemledger.functions.numbers import finite_or_null
from chemledger.functions.times import truncate_to_hour
from chemledger.operators.history import failure_bursts
from chemledger.operators.polling import terminal_responses, with_status
from chemledger.operators.results import extract_properties
from chemledger.schemas import Table
from chemledger.session import materialize
from chemledger.sources.ledger import Commit
from chemledger.streaming.runner import increment_counts, start

HOURLY_STATUS = Table(
    "hourly_status",
    "hour_start timestamp_ntz, status string, n_polls bigint, n_jobs bigint",
    key=("hour_start", "status"),
)
HOURLY_JOBS = Table(
    "hourly_jobs",
    "hour_start timestamp_ntz, status string, job_id bigint",
    key=("hour_start", "status", "job_id"),
)
LIVE_VALUES = Table(
    "live_values",
    "job_id bigint, property_name string, property_value double",
    key=("job_id",),
)
RANGE_STATS = Table(
    "range_stats",
    "part string, property_name string, n bigint, n_finite bigint, min_value double, "
    "max_value double, total double",
)
LIVE_STATS = Table(
    "live_stats",
    "property_name string, n bigint, min_value double, max_value double, mean double",
)
FAILED_FETCHES = Table(
    "failed_fetches",
    "seq bigint, job_id bigint, polled_at timestamp_ntz",
    key=("polled_at",),
)
OUTAGES = Table(
    "outages",
    "started_at timestamp_ntz, ended_at timestamp_ntz, n_failures bigint, n_jobs bigint",
)


def stream_hourly_status(
    responses: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct poll and job counts per hour and status in ``HOURLY_STATUS``.

    Polls are deduplicated on ``seq`` alone, and each micro-batch aggregates them by job before
    looking up existing jobs, so a frequently polled job does not cause task skew.
    """
    hour = truncate_to_hour("polled_at").alias("hour_start")
    polls_df = (
        with_status(responses)
        .select("seq", hour, "status", "job_id")
        .dropDuplicates(["seq"])
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        jobs_df = materialize(batch_df.groupBy(*HOURLY_JOBS.key).count())
        existing_df = commit.ledger.read(HOURLY_JOBS, near=jobs_df.select("hour_start"))
        jobs_df = jobs_df.join(
            existing_df.withColumn("seen", lit(True)), existing_df.columns, "left"
        )
        commit.append(
            HOURLY_JOBS, jobs_df.filter("seen IS NULL").select(existing_df.columns)
        )
        increments_df = jobs_df.groupBy(*HOURLY_STATUS.key).agg(
            expr("sum(count) AS n_polls"), expr("count_if(seen IS NULL) AS n_jobs")
        )
        increment_counts(commit, HOURLY_STATUS, increments_df)

    return start(polls_df, root, "hourly_status", process_batch, every)


def stream_property_stats(
    responses: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain property statistics over each job's latest terminal response in ``LIVE_STATS``.

    Values cannot be retracted from a running minimum, so partial statistics are stored per data
    file, and each micro-batch computes them only for new files.
    """
    latest_df = (
        terminal_responses(responses)
        .groupBy("job_id")
        .agg(max_by("body", "seq").alias("body"))
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        documents_df = with_json_object(
            batch_df, "doc", col("body"), "properties variant"
        )
        documents_df = materialize(documents_df.select("job_id", "doc.properties"))
        values_df = extract_properties(documents_df, ["job_id"]).drop(
            "units", "is_bare"
        )
        commit.upsert(LIVE_VALUES, values_df, keys=documents_df.select("job_id"))
        stats_df = commit.ledger.read(RANGE_STATS)
        processed_files = [
            uri for (uri,) in stats_df.select("part").distinct().collect()
        ]
        stale_files, new_values_df = commit.files_since(LIVE_VALUES, processed_files)
        valid_stats_df = stats_df.filter(~col("part").isin(stale_files))
        commit.replace(
            RANGE_STATS, valid_stats_df.union(_compute_range_stats(new_values_df))
        )
        commit.replace(LIVE_STATS, _merge_range_stats(commit.written(RANGE_STATS)))

    return start(
        latest_df, root, "property_stats", process_batch, every, output_mode="update"
    )


def _compute_range_stats(values_df: DataFrame) -> DataFrame:
    file_values_df = values_df.select(
        input_file_name().alias("part"),
        "property_name",
        finite_or_null("property_value").alias("value"),
    )
    agg_exprs = (agg_fn("value") for agg_fn in (count, F.min, F.max, F.sum))
    return file_values_df.groupBy("part", "property_name").agg(count("*"), *agg_exprs)


def _merge_range_stats(range_stats_df: DataFrame) -> DataFrame:
    return range_stats_df.groupBy("property_name").agg(
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        try_divide(F.sum("total"), F.sum("n_finite")).alias("mean"),
    )


def stream_outages(
    responses: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``OUTAGES`` by sessionizing failed fetches that are less than a minute apart.

    Each micro-batch recomputes from the earliest outage it can affect, so a late row may merge two.
    """
    failures_df = responses.filter("body IS NULL").select("seq", "job_id", "polled_at")

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.append(FAILED_FETCHES, batch_df)
        (earliest,) = commit.written(FAILED_FETCHES).agg(F.min("polled_at")).first()
        if earliest is None:
            return
        outages_df = commit.ledger.read(OUTAGES)
        is_unaffected = col("ended_at") <= _timestamp_literal(
            earliest - timedelta(minutes=1)
        )
        (affected_start,) = (
            outages_df.filter(~is_unaffected).agg(F.min("started_at")).first()
        )
        needs_recompute = col("polled_at") >= _timestamp_literal(
            min(earliest, affected_start or earliest)
        )
        recomputed_df = failure_bursts(
            commit.read(FAILED_FETCHES).filter(needs_recompute)
        )
        commit.replace(
            OUTAGES, outages_df.filter(is_unaffected).unionByName(recomputed_df)
        )

    return start(
        failures_df.dropDuplicates(["seq"]), root, "outages", process_batch, every
    )


def _timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
