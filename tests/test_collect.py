"""Tests for polling and the job queue. All responses, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from chemledger.operators.polling import get_first_terminal_responses, filter_by_jobs
from chemledger.plans import collect, queue
from chemledger.schemas import (
    CALCULATIONS,
    PENDING_JOBS,
    PROPERTIES,
    QUARANTINE,
    RESPONSES,
)
from chemledger.session import setting
from chemledger.sources.ledger import Ledger
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    at,
    make_result_json,
    create_df,
    get_physical_plan,
)

RESPONSE_ROWS = [
    (1, 1, at(1), make_result_json(1, "RUNNING")),
    (
        2,
        1,
        at(2),
        make_result_json(1, smiles="N", completion_time=None, properties={"gap": 2}),
    ),
    (3, 1, at(3), make_result_json(1, "FAILED")),
    (4, 2, at(4), None, "timeout"),
    (
        5,
        3,
        at(5),
        make_result_json(99, properties={"gap": {"value": "wide"}, "steps": 4}),
    ),
    (6, 4, at(6), make_result_json(4, "completed")),
    (7, 5, at(7), make_result_json(5)),
]


def seed_store(spark, root) -> None:
    calculation_rows = [
        (job_id, None, None, "F2", "md", "RUNNING", at(0), at(9))
        for job_id in (1, 2, 5)
    ]
    property_rows = [(job_id, "old", 1.0, "eV") for job_id in (1, 2, 3, 5, 5)]
    with Ledger(spark, root).commit() as commit:
        commit.append(CALCULATIONS, create_df(spark, CALCULATIONS, calculation_rows))
        commit.append(PROPERTIES, create_df(spark, PROPERTIES, property_rows))
        pending_rows = list(enumerate([6, 1, 2, 4, 3, 1, 6]))
        commit.append(PENDING_JOBS, create_df(spark, PENDING_JOBS, pending_rows))


def test_collect_merges_archives_and_dequeues_idempotently_after_crash(
    spark, root, stop_at_commit
):
    seed_store(spark, root)
    responses = create_df(spark, RESPONSES, RESPONSE_ROWS)
    stop_at_commit()
    with pytest.raises(SimulatedCrash):
        collect.collect_results(spark, root, responses)
    assert Ledger(spark, root).version == 1

    for _ in range(2):
        ledger = collect.collect_results(spark, root, responses)
        assert_rows_equal(
            ledger.read(CALCULATIONS),
            [
                (1, None, None, "F2", "md", "COMPLETED", at(0), None),
                (2, None, None, "F2", "md", "ERROR", at(0), None),
                (3, "CCO", "id of CCO", "C2H6O", "dft", "COMPLETED", at(0), at(3600)),
                (5, None, None, "F2", "md", "RUNNING", at(0), at(9)),
            ],
        )
        unchanged_rows = [(5, "old", 1.0, "eV")] * 2
        assert_rows_equal(
            ledger.read(PROPERTIES),
            [(1, "gap", 2, None), (3, "steps", 4, None), *unchanged_rows],
        )
        assert_rows_equal(ledger.read(PENDING_JOBS), [(0, 6), (3, 4), (6, 6)])
        assert_rows_equal(
            ledger.read(QUARANTINE), [("response 5", 3, "gap", None, "unusable_string")]
        )
        archived = collect.read_archived_responses(ledger).select(
            "job_id", "body", "fetch_error"
        )
        expected = [
            (1, RESPONSE_ROWS[1][3], None),
            (2, None, "timeout"),
            (3, RESPONSE_ROWS[4][3], None),
        ]
        assert_rows_equal(archived, expected)


def test_check_without_queue_is_noop_and_logs_missing_store(spark, root, caplog):
    assert (
        collect.check_results(spark, root, create_df(spark, RESPONSES, RESPONSE_ROWS))
        is None
    )
    assert "No store" in caplog.text
    assert Ledger(spark, root).version == 0


def test_parses_only_queued_jobs_and_splits_skewed_partition(spark, no_broadcasts):
    responses = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS seq",
        "if(id % 4 > 0, 7, id) AS job_id",
        "to_json(struct('FAILED' AS status, md5(string(id)) AS error)) AS body",
    )
    terminal_df = get_first_terminal_responses(
        filter_by_jobs(responses, create_df(spark, "job_id bigint", [(7,), (8,)]))
    )
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        assert_rows_equal(terminal_df, [(7, 1, "FAILED"), (8, 8, "FAILED")])
    post_join, pre_join = (
        get_physical_plan(terminal_df)
        .split("Initial Plan")[0]
        .split("SortMergeJoin(skew=true)")
    )
    assert "from_json" in post_join and "from_json" not in pre_join


def test_archive_appends_new_responses_and_skips_duplicates(spark, root):
    ledger = collect.archive_results(
        spark, root, create_df(spark, RESPONSES, RESPONSE_ROWS[:2])
    )
    assert_rows_equal(
        collect.read_archived_responses(ledger),
        [(1, 2, "COMPLETED", RESPONSE_ROWS[1][3], None, 1)],
    )
    for _ in range(2):
        ledger = collect.archive_results(
            spark, root, create_df(spark, RESPONSES, RESPONSE_ROWS)
        )
        assert_rows_equal(
            collect.read_archived_responses(ledger, 1),
            [(1, 3, "FAILED", RESPONSE_ROWS[2][3], None, 2)],
        )


def test_prune_overwrites_queue_even_when_result_is_empty(spark, root):
    responses = create_df(spark, RESPONSES, RESPONSE_ROWS)
    for entries, expected in (
        ([(9, 4), (3, 1), (5, 6)], [(1, 6), (2, 4)]),
        ([(1, 1)], []),
    ):
        queue.write_pending(spark, root, create_df(spark, PENDING_JOBS, entries))
        queue.prune_queue(spark, root, responses)
        assert_rows_equal(Ledger(spark, root).read(PENDING_JOBS), expected)
