"""Streams that track individual jobs. Job state has no timeout and never expires.

They use aggregations and joins instead of a per-job grouped function, which would send all polls
of a frequently polled job to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    expr,
    lit,
    min_by,
    shiftright,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from chemledger.functions.documents import get_variant_field, variant_as_string
from chemledger.functions.numbers import is_finite
from chemledger.functions.status import COMPLETED, ERROR, FAILED, is_completed
from chemledger.functions.times import seconds_between
from chemledger.operators.polling import (
    body_may_contain,
    terminal_responses,
    with_status,
)
from chemledger.operators.results import extract_properties
from chemledger.operators.statistics import filter_by_names
from chemledger.scaling.groups import join_and_reduce
from chemledger.scaling.joins import broadcast_if_small, matching, splittable, unseen
from chemledger.schemas import Table
from chemledger.session import create_empty_df, materialize
from chemledger.sources.filesystem import FileSystem
from chemledger.sources.ledger import Commit, Ledger
from chemledger.streaming.runner import checkpoint_path, start

FINISHED_JOBS = Table(
    "finished_jobs",
    "job_id bigint, status string, seq bigint, polled_at timestamp_ntz, polls_before bigint",
    key=("job_id",),
)
SCREEN_HITS = Table(
    "screen_hits",
    "job_id bigint, seq bigint, smiles string, band_gap double, is_new_molecule boolean",
    key=("job_id",),
)
KNOWN_MOLECULES = Table("known_molecules", "smiles string", key=("smiles",))
TURNAROUNDS = Table(
    "turnarounds",
    "job_id bigint, mol_id bigint, submitted_at timestamp_ntz, status string, "
    "finished_at timestamp_ntz, seconds double",
    key=("job_id",),
)

_JOB_STATES_STREAM = "job_states"
_TERMINAL_STATUSES = [COMPLETED, FAILED, ERROR]
_SEQ_PER_MILLISECOND = 4000


def stream_job_states(
    responses: DataFrame,
    root: str,
    every: str | None = None,
    disorder: int = 10_000_000,
) -> StreamingQuery:
    """Append each job to ``FINISHED_JOBS`` once, on its first terminal response.

    Poll counts and terminal responses are keyed by job in Spark's state store, so a micro-batch
    writes state and output only for its own jobs. Partial aggregation limits a frequently polled
    job to one row per task.

    A job's responses must arrive in ``seq`` order, except for duplicates. Across jobs they may be
    out of order by up to ``disorder`` sequence numbers; later polls are treated as duplicates.
    """
    finished_df = _aggregate_job_states(responses, disorder).filter(
        "status IS NOT NULL"
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            new_df = batch_df.filter("status IS NOT NULL")
            if commit.ledger.has(FINISHED_JOBS):
                existing_df = commit.ledger.read(
                    FINISHED_JOBS, near=new_df.select("job_id")
                )
                new_df = unseen(new_df, existing_df, "job_id")
            commit.append(
                FINISHED_JOBS, _with_polls_before(broadcast_if_small(new_df), batch_df)
            )
            commit.written(FINISHED_JOBS)
        finally:
            batch_df.unpersist()

    combined_df = finished_df.unionByName(
        responses.select("job_id", "seq"), allowMissingColumns=True
    )
    return start(
        combined_df,
        root,
        _JOB_STATES_STREAM,
        process_batch,
        every,
        output_mode="update",
    )


def read_waiting_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Return (job_id, polls) for the unfinished jobs tracked by ``stream_job_states``."""
    ledger = Ledger(spark, root)
    if _JOB_STATES_STREAM not in ledger.marks:
        return create_empty_df(spark, f"job_id {ledger.id_type}, polls bigint")
    checkpoint = FileSystem(spark, ledger.root).plain_name(
        checkpoint_path(ledger, _JOB_STATES_STREAM)
    )
    state_df = spark.read.format("statestore").load(checkpoint)
    return state_df.filter("value.min IS NULL").selectExpr(
        "key.job_id", "value.count AS polls"
    )


def _aggregate_job_states(responses: DataFrame, disorder: int) -> DataFrame:
    """Build a streaming aggregation of each job's distinct poll count and first terminal response.

    Watermarks require a timestamp, so a synthetic event time is derived from ``seq``. Deduplication
    state is then retained only for polls within ``disorder`` of the latest. Terminal responses need
    no deduplication state and are never dropped.
    """
    event_time = timestamp_micros(shiftright("seq", 2) + (2**61 + 1)).alias("clock")
    polls_df = (
        responses.select("job_id", "seq", event_time)
        .withWatermark("clock", f"{disorder // _SEQ_PER_MILLISECOND + 1} milliseconds")
        .dropDuplicates(["seq", "clock"])
        .selectExpr("job_id", "true AS is_poll")
    )
    # Encode the status as an integer to allow hash aggregation; a string would require a sort.
    status_code = (
        array_position(lit(_TERMINAL_STATUSES), col("status")).cast("int").alias("code")
    )
    terminal_df = terminal_responses(responses).select(
        "job_id", "seq", status_code, "polled_at"
    )
    return (
        terminal_df.unionByName(polls_df, allowMissingColumns=True)
        .groupBy("job_id")
        .agg(
            count("is_poll").alias("polls"),
            F.min("seq").alias("seq"),
            element_at(lit(_TERMINAL_STATUSES), min_by("code", "seq")).alias("status"),
            min_by("polled_at", "seq").alias("polled_at"),
        )
    )


def _with_polls_before(finished_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Replace ``polls`` with ``polls_before``, the count before the first terminal response.

    The stored count also includes that response and any later polls, which are all in this batch.
    """

    def subtract_later_polls(polls_df: DataFrame) -> DataFrame:
        return (
            polls_df.filter("later >= seq")
            .groupBy(*finished_df.columns)
            .agg(expr("greatest(polls - count(DISTINCT later), 0) AS polls_before"))
            .drop("polls")
        )

    return join_and_reduce(
        finished_df,
        batch_df.selectExpr("job_id", "seq AS later"),
        "job_id",
        subtract_later_polls,
    )


def stream_screen_hits(
    responses: DataFrame,
    root: str,
    calculations: DataFrame,
    above: float = 2.0,
    every: str | None = None,
) -> StreamingQuery:
    """Append each job to ``SCREEN_HITS`` once, on its first result with a band gap over ``above``.

    A molecule is flagged as new if no completed calculation has its SMILES. The known SMILES are
    loaded once, in the first micro-batch after each start.
    """
    parsed_df = with_status(
        responses.filter(body_may_contain(COMPLETED)), "metadata", "properties"
    )
    documents_df = parsed_df.filter(is_completed()).select(
        "job_id",
        "seq",
        variant_as_string(get_variant_field(col("doc.metadata"), "smiles")).alias(
            "smiles"
        ),
        "doc.properties",
    )
    band_gaps_df = filter_by_names(
        extract_properties(documents_df, ["job_id", "seq", "smiles"]), "band_gap"
    )
    hits_df = band_gaps_df.filter(
        is_finite("property_value") & (col("property_value") > above)
    )
    batch_id_at_start = Ledger(responses.sparkSession, root).marks.get("screen_hits")

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        first_hits_df = materialize(
            batch_df.groupBy("job_id")
            .agg(expr("min(struct(seq, smiles, property_value AS band_gap)) AS first"))
            .select("job_id", "first.*")
        )
        existing_df = commit.ledger.read(
            SCREEN_HITS, near=first_hits_df.select("job_id")
        )
        if commit.ledger.marks.get("screen_hits") == batch_id_at_start:
            completed_df = (
                calculations.filter(is_completed()).select("smiles").distinct()
            )
            commit.replace(KNOWN_MOLECULES, completed_df)
            known_df = commit.written(KNOWN_MOLECULES)
        else:
            known_df = commit.ledger.read(
                KNOWN_MOLECULES, near=first_hits_df.select("smiles")
            )
        known_df = matching(known_df, first_hits_df, "smiles").withColumn(
            "is_known", lit(True)
        )
        new_hits_df = (
            unseen(first_hits_df, existing_df, "job_id")
            .join(splittable(known_df, "smiles"), "smiles", "left")
            .withColumn(
                "is_new_molecule", expr("if(smiles IS NULL, NULL, is_known IS NULL)")
            )
        )
        commit.append(SCREEN_HITS, new_hits_df.drop("is_known"))

    return start(hits_df, root, "screen_hits", process_batch, every)


def stream_turnaround(
    receipts: DataFrame, responses: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each job's time from first receipt to first terminal response in ``TURNAROUNDS``.

    Both streams update one state row per job, which holds the earliest record from each. Records
    may therefore arrive in any order, and a late-arriving earlier record corrects the stored row.
    """
    submitted_df = receipts.filter("job_id IS NOT NULL").selectExpr(
        "job_id", "struct(submitted_at, mol_id) AS sent"
    )
    terminal_df = terminal_responses(responses).selectExpr(
        "job_id", "struct(seq, status, polled_at) AS ended"
    )
    turnarounds_df = (
        submitted_df.unionByName(terminal_df, allowMissingColumns=True)
        .groupBy("job_id")
        .agg(F.min("sent").alias("sent"), F.min("ended").alias("ended"))
        .filter("sent IS NOT NULL AND ended IS NOT NULL")
        .select(
            "job_id",
            "sent.mol_id",
            "sent.submitted_at",
            "ended.status",
            col("ended.polled_at").alias("finished_at"),
            seconds_between("sent.submitted_at", "ended.polled_at").alias("seconds"),
        )
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.upsert(TURNAROUNDS, batch_df)

    return start(
        turnarounds_df, root, "turnaround", process_batch, every, output_mode="update"
    )
