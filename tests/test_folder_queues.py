"""Tests for on-disk queue files. Files and responses, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from unittest.mock import Mock

import pytest

from chemledger.functions.text import file_name, folder_name
from chemledger.plans import folder_queues
from chemledger.plans.collect import collect_results
from chemledger.schemas import (
    ANSWER_ARCHIVE,
    CALCULATIONS,
    PENDING_JOBS,
    QUARANTINE,
    RESPONSES,
)
from chemledger.sources.ledger import Ledger
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    at,
    make_result_json,
    create_df,
    write_file,
)

QUEUE = '["9", null, 6, "09", "job-abc", "", 6]'
CUT_OFF = '["7", '
UNUSABLE_ENTRY_ROWS = [("x", None, "unusable_entry"), ("x", "", "unusable_entry")]


@pytest.fixture
def folder(tmp_path):
    files = {
        "x/pending_jobs.json": QUEUE,
        "x/1.json": make_result_json(1),
        "x/2.json": make_result_json(2, "RUNNING"),
        "é+1/pending_jobs.json": CUT_OFF,
    }
    for name in ("x/1", "x/2", "x/6", "é+1/7", "_lost/8"):
        files[f"{name}_submit.json"] = make_result_json(status="SUBMITTED")
    for name, content in files.items():
        write_file(tmp_path / "results" / name, content, 1)
    return tmp_path / "results"


def create_responses_df(spark, *job_ids):
    rows = [
        (job_id, job_id, at(0), make_result_json(job_id, properties={"gap": 3}))
        for job_id in job_ids
    ]
    return create_df(spark, RESPONSES, rows)


def read_queue_files(folder) -> dict:
    return {
        path.parent.name: path.read_text()
        for path in folder.rglob("pending_jobs.json*")
    }


def read_quarantine(spark, root):
    quarantine = Ledger(spark, root).read(QUARANTINE)
    return quarantine.select(file_name(folder_name("source")), "entry", "reason")


def test_import_quarantines_invalid_queue_entries(spark, root, folder):
    pending_jobs = folder_queues.import_queue_file(
        spark, root, folder / "x/pending_jobs.json"
    )
    assert_rows_equal(pending_jobs, [(0, 9), (2, 6), (6, 6)])
    assert_rows_equal(
        read_quarantine(spark, root).select("entry"),
        [(None,), ("09",), ("job-abc",), ("",)],
    )


def test_collect_prunes_queue_files_on_retry_after_post_commit_crash(
    spark, root, folder, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            folder_queues, "write_queue_files", Mock(side_effect=SimulatedCrash)
        )
        folder_queues.collect_folder_queues(
            spark, root, folder, create_responses_df(spark, 9, 7)
        )
    assert read_queue_files(folder) == {"x": QUEUE, "é+1": CUT_OFF}
    outcomes = folder_queues.collect_folder_queues(
        spark, root, folder, create_responses_df(spark, 9, 7)
    )
    pending_rows = [
        (pos, "pending", None, new_pos) for new_pos, pos in enumerate([2, 3, 4, 6])
    ]
    dequeued_rows = [
        (0, "COMPLETED", 1, None),
        (1, "unusable", None, None),
        (5, "unusable", None, None),
    ]
    assert_rows_equal(outcomes.drop("path", "job_id"), pending_rows + dequeued_rows)
    assert read_queue_files(folder) == {
        "x": '["6", "09", "job-abc", "6"]',
        "é+1": CUT_OFF,
    }
    assert_rows_equal(Ledger(spark, root).read(ANSWER_ARCHIVE).select("job_id"), [(9,)])

    write_file(folder / "é+1/pending_jobs.json", '["7"]', 2)
    folder_queues.collect_folder_queues(
        spark, root, folder, create_responses_df(spark, 9, 7)
    )
    assert read_queue_files(folder)["é+1"] == "[]"
    assert_rows_equal(Ledger(spark, root).read(CALCULATIONS).select("id"), [(9,), (7,)])


def test_recovered_jobs_are_polled_and_not_recovered_again(spark, root, folder):
    for _ in range(2):
        folder_queues.recover_folder_queues(spark, root, folder)
        assert_rows_equal(
            Ledger(spark, root).read(PENDING_JOBS), [(1, 2), (2, 6), (3, 7), (4, 8)]
        )
    expected_queues = {
        "x": ["9", "6", "09", "job-abc", "", "6", "2"],
        "é+1": ["7"],
        "_lost": ["8"],
    }
    assert {
        name: json.loads(text) for name, text in read_queue_files(folder).items()
    } == expected_queues
    ledger = collect_results(spark, root, create_responses_df(spark, 2, 8))
    assert_rows_equal(ledger.read(CALCULATIONS).select("id"), [(2,), (8,)])
    assert_rows_equal(
        ledger.read(folder_queues.REPAIRED_QUEUES).select(
            file_name("folder"), "pos", "job_id"
        ),
        [
            (name, *entry)
            for name, job_ids in expected_queues.items()
            for entry in enumerate(job_ids)
        ],
    )
    backups = ledger.read(folder_queues.SAVED_QUEUE_FILES).selectExpr("string(content)")
    assert_rows_equal(backups, [(QUEUE,), (CUT_OFF,)])

    folder_queues.collect_folder_queues(
        spark, root, folder, create_responses_df(spark, 2, 8)
    )
    folder_queues.recover_folder_queues(spark, root, folder)
    assert_rows_equal(Ledger(spark, root).read(PENDING_JOBS), [(2, 6), (3, 7)])
    assert read_queue_files(folder)["_lost"] == "[]"


def test_check_resumes_from_persisted_store_and_queue_files(
    spark, root, folder, caplog
):
    def run_check(*completed_ids):
        return folder_queues.check_result_folders(
            spark, root, folder, create_responses_df(spark, *completed_ids)
        )

    (folder / "_lost/pending_jobs.json").symlink_to("nowhere")
    assert run_check() is None and "No store" in caplog.text
    expected_errors = [
        ("é+1", None, "corrupt_queue"),
        ("_lost", None, "missing_file"),
        *UNUSABLE_ENTRY_ROWS,
    ]
    assert_rows_equal(read_quarantine(spark, root), expected_errors)
    assert_rows_equal(run_check(9, 5), [(1, 4, 1, 1, 0, 0, 1, [9], "gap")])
    write_file(folder / "new/pending_jobs.json", '["5", 6]', 2)
    assert_rows_equal(run_check(9, 5, 6), [(2, 2, 3, 3, 0, 0, 3, [5, 6, 9], "gap")])
    assert_rows_equal(run_check(9, 5, 6), [(0, 2, 3, 3, 0, 0, 3, [5, 6, 9], "gap")])
