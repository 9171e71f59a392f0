"""Tests for plain Parquet tables and streams with text job ids. All data is synthetic."""

from __future__ import annotations

import inspect
import time

import pytest

from chemledger.plans.job_ids import migrate_to_text_ids
from chemledger.queries.catalog import all_queries
from chemledger.schemas import (
    CALCULATIONS,
    ID_COLUMNS,
    PROPERTIES,
    RECEIPTS,
    RESPONSES,
    RUNS,
    with_text_ids,
)
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import (
    register_existing_tables,
    detect_id_type,
    read_table,
)
from chemledger.streaming import jobs
from chemledger.streaming.tables import start_stream
from tests import odd_campaign
from tests.helpers import (
    INPUT_TABLES,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_result_json,
    write_file,
    write_parquet,
)

LOG_QUERIES = """
    archive_results batch_progress check_results classify_status collect_results enqueue_jobs
    export_structures failure_reasons lost_results property_shape_census queued_job_answers
    reconcile_pending record_submissions run_campaign stale_pending_jobs status_periods
    store_submissions stream_hourly_status stream_job_states stream_outages stream_property_stats
    stream_screen_hits stream_turnaround stream_waiting_jobs
""".split()
TEXT_RESPONSES = with_text_ids(RESPONSES)


def as_text(job_id: int | None) -> str | None:
    return (
        None if job_id is None else f"00{job_id}" if job_id % 2 else f"job-{job_id:x}"
    )


@pytest.fixture(scope="module")
def text_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case campaign as Parquet, using ids like ``007`` and ``job-1e`` throughout."""
    tables_dir = tmp_path_factory.mktemp("text_tables")
    for table in INPUT_TABLES:
        rows = [
            [
                as_text(value) if column in ID_COLUMNS else value
                for column, value in zip(table.types, row)
            ]
            for row in odd_campaign.ROWS_BY_TABLE[table.name]
        ]
        write_parquet(tables_dir / f"{table.name}.parquet", with_text_ids(table), rows)
    return str(tables_dir)


@pytest.mark.parametrize(
    "name", [*LOG_QUERIES, "export_completed", "screen_by_property"]
)
def test_queries_support_parquet_tables_with_text_ids(spark, text_dir, name):
    query = all_queries()[name]
    expected_sql = getattr(inspect.getmodule(query), f"{name.upper()}_SQL")
    assert_matches_sql(query(spark, text_dir), text_dir, expected_sql)


def test_id_type_is_detected_only_from_files_visible_to_spark(spark, tmp_path):
    responses_dir = tmp_path / "responses.parquet"
    assert detect_id_type(spark, tmp_path, RESPONSES, RUNS) is None
    write_parquet(
        responses_dir / "_temporary" / "0.parquet", RESPONSES, [(0, 7, at(0))]
    )
    write_file(responses_dir / ".half_copied", "PAR1", 0)
    assert detect_id_type(spark, tmp_path, RESPONSES) is None
    write_parquet(
        responses_dir / "day=1" / "0.parquet", TEXT_RESPONSES, [(0, "007", at(0))]
    )
    assert_rows_equal(
        read_table(spark, tmp_path, RESPONSES).select("job_id"), [("007",)]
    )

    write_parquet(tmp_path / "receipts.parquet", RECEIPTS, [])
    with pytest.raises(ValueError, match="different kinds"):
        detect_id_type(spark, tmp_path, RECEIPTS, RESPONSES)


def test_integer_id_store_rejects_text_id_stream_until_migrated(spark, root, tmp_path):
    write_parquet(tmp_path / "old" / "calculations.parquet", CALCULATIONS, [(7,)])
    register_existing_tables(spark, root, tmp_path / "old", CALCULATIONS)
    write_parquet(
        tmp_path / "calc_properties.parquet", with_text_ids(PROPERTIES), [("7", "gap")]
    )
    with pytest.raises(ValueError, match="different kinds"):
        register_existing_tables(spark, root, tmp_path, PROPERTIES)

    polls = [
        (0, "7", at(0), make_result_json(status="RUNNING")),
        (1, "007", at(1), make_result_json()),
    ]
    write_parquet(tmp_path / "responses.parquet", TEXT_RESPONSES, polls)
    with pytest.raises(ValueError, match="textids"):
        start_stream(spark, "job_states", tmp_path, root)
    migrate_to_text_ids(Ledger(spark, root))
    start_stream(spark, "job_states", tmp_path, root).awaitTermination()
    assert_rows_equal(
        Ledger(spark, root).read(jobs.FINISHED_JOBS),
        [("007", "COMPLETED", 1, at(1), 0)],
    )
    assert_rows_equal(jobs.read_waiting_jobs(spark, root), [("7", 1)])


def test_text_id_stream_can_start_before_first_file_arrives(spark, root, tmp_path):
    responses_dir = tmp_path / "inbox" / "responses.parquet"
    write_parquet(responses_dir / "_arriving", TEXT_RESPONSES, [(0, "job-1f", at(0))])
    query = start_stream(
        spark,
        "job_states",
        responses_dir.parent,
        root,
        "100 milliseconds",
        text_ids=True,
    )
    try:
        (responses_dir / "_arriving").rename(responses_dir / "0.parquet")
        deadline = time.monotonic() + 60
        while not Ledger(spark, root).marks:
            assert time.monotonic() < deadline
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        Ledger(spark, root).read(jobs.FINISHED_JOBS), [("job-1f", "ERROR", 0, at(0), 0)]
    )
