"""Each stream must match the batch result when fed incrementally, stopped and restarted."""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from chemledger.operators.merge import with_properties
from chemledger.plans.submit import Structures
from chemledger.queries import streams
from chemledger.schemas import (
    CALCULATIONS,
    PROPERTIES,
    RECEIPTS,
    RESPONSES,
    RESULT_FILES,
    RUNS,
    SMILES_LINES,
)
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import read_table, stream_table
from chemledger.streaming import jobs, monitors
from chemledger.streaming.tables import start_stream
from tests import odd_campaign
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_result_json,
    write_parquet,
    list_part_files,
)

N_CHUNKS = 4


def shuffled(rows) -> list:
    return random.Random(4).sample(rows, len(rows))


def ordered_rows_with_late_duplicates() -> list:
    rows = sorted(odd_campaign.RESPONSES, key=lambda row: row[0])
    return rows[:300] + rows[:200:3] + rows[300:] + rows[::5]


@pytest.fixture
def replay(spark, root, tmp_path, monkeypatch):
    """Feed tables to a stream in chunks, injecting one crash before a commit and one after."""
    input_dir = tmp_path / "inbox"
    original_publish = Ledger._publish

    def crash_before_commit(*args):
        raise SimulatedCrash

    def crash_after_commit(*args):
        original_publish(*args)
        raise SimulatedCrash

    def run(start_query, inputs: dict) -> Ledger:
        def run_query() -> None:
            start_query(
                *(stream_table(spark, input_dir, table, 1) for table in inputs)
            ).awaitTermination()

        for chunk_index, crash_hook in enumerate(
            [None, crash_before_commit, crash_after_commit, None]
        ):
            for table, rows in inputs.items():
                path = input_dir / f"{table.name}.parquet" / f"{chunk_index}.parquet"
                chunk_size = -(-len(rows) // N_CHUNKS)
                write_parquet(
                    path,
                    table,
                    rows[chunk_index * chunk_size : (chunk_index + 1) * chunk_size],
                )
            if crash_hook:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Ledger, "_publish", crash_hook)
                    run_query()
            run_query()
        return Ledger(spark, root)

    return run


def test_job_states(spark, replay, root, odd_dir):
    inputs = {RESPONSES: ordered_rows_with_late_duplicates()}
    replay(lambda responses_df: jobs.stream_job_states(responses_df, root), inputs)
    ledger = Ledger(spark, root)
    assert_matches_sql(
        ledger.read(jobs.FINISHED_JOBS), odd_dir, streams.STREAM_JOB_STATES_SQL
    )
    job_ids_df = jobs.read_waiting_jobs(spark, root).select("job_id")
    job_ids_df = job_ids_df.union(ledger.read(jobs.FINISHED_JOBS).select("job_id"))
    assert_rows_equal(job_ids_df, {(row[1],) for row in odd_campaign.RESPONSES})


def test_job_states_deduplicate_polls_after_state_eviction(replay, root):
    running_body = make_result_json(status="RUNNING")
    seq_gap = 10**12
    polls = [(-seq_gap, 1, running_body), (0, 2, running_body), (0, 2, running_body)]
    polls += [
        (seq_gap, 1, running_body),
        (seq_gap + 9, 3, running_body),
        (-seq_gap, 1, running_body),
    ]
    polls += [
        (seq_gap + 5, 2, running_body),
        (2 * seq_gap, 3, None),
        (2 * seq_gap + 1, 3, running_body),
    ]
    polls += [
        (-seq_gap, 1, running_body),
        (2 * seq_gap, 3, None),
        (2**63 - 1, 1, make_result_json()),
    ]
    inputs = {RESPONSES: [(seq, job_id, at(0), body) for seq, job_id, body in polls]}
    ledger = replay(
        lambda responses_df: jobs.stream_job_states(responses_df, root, disorder=10),
        inputs,
    )
    finished_df = ledger.read(jobs.FINISHED_JOBS).select(
        "job_id", "status", "polls_before"
    )
    assert_rows_equal(finished_df, [(1, "COMPLETED", 2), (3, "ERROR", 1)])
    assert list(ledger.tables) == ["finished_jobs"]
    assert len(list_part_files(Path(root) / "finished_jobs")) == 2


def test_screen_hits(spark, replay, root, odd_dir):
    calculations_df = read_table(spark, odd_dir, CALCULATIONS)
    responses = ordered_rows_with_late_duplicates()
    ledger = replay(
        lambda df: jobs.stream_screen_hits(df, root, calculations_df),
        {RESPONSES: responses},
    )
    assert_matches_sql(
        ledger.read(jobs.SCREEN_HITS), odd_dir, streams.STREAM_SCREEN_HITS_SQL
    )


def test_turnaround(replay, root, odd_dir):
    inputs = {
        RECEIPTS: shuffled(odd_campaign.RECEIPTS),
        RESPONSES: shuffled(odd_campaign.RESPONSES),
    }
    ledger = replay(lambda *dfs: jobs.stream_turnaround(*dfs, root), inputs)
    assert_matches_sql(
        ledger.read(jobs.TURNAROUNDS), odd_dir, streams.STREAM_TURNAROUND_SQL
    )


@pytest.mark.parametrize(
    "start, table, statement",
    [
        (
            monitors.stream_hourly_status,
            monitors.HOURLY_STATUS,
            streams.STREAM_HOURLY_STATUS_SQL,
        ),
        (
            monitors.stream_property_stats,
            monitors.LIVE_STATS,
            streams.STREAM_PROPERTY_STATS_SQL,
        ),
        (monitors.stream_outages, monitors.OUTAGES, streams.STREAM_OUTAGES_SQL),
    ],
    ids=["hourly_status", "property_stats", "outages"],
)
def test_monitors_handle_out_of_order_responses(
    replay, root, odd_dir, start, table, statement
):
    ledger = replay(
        lambda df: start(df, root), {RESPONSES: shuffled(odd_campaign.RESPONSES)}
    )
    assert_matches_sql(ledger.read(table), odd_dir, statement)


def test_outage_sessions_merge_on_late_failure_and_split_on_one_minute_gap(
    replay, root
):
    seconds = [0, 100, 160, 400, 400, 459.5, 50, 519.5]
    failures = [(seq, seq % 2, at(second)) for seq, second in enumerate(seconds)]
    ledger = replay(lambda df: monitors.stream_outages(df, root), {RESPONSES: failures})
    expected = [
        (0, 100, 3, 2),
        (160, 160, 1, 1),
        (400, 459.5, 3, 2),
        (519.5, 519.5, 1, 1),
    ]
    assert_rows_equal(
        ledger.read(monitors.OUTAGES),
        [(at(start), at(end), *counts) for start, end, *counts in expected],
    )


def test_file_with_old_modification_time_is_not_skipped(spark, root, tmp_path):
    for seq, mtime in enumerate([10**9, 1]):
        path = Path(tmp_path / "inbox" / "responses.parquet" / f"{seq}.parquet")
        write_parquet(path, RESPONSES, [(seq, seq, at(0))])
        os.utime(path, (mtime, mtime))
        responses_df = stream_table(spark, tmp_path / "inbox", RESPONSES)
        jobs.stream_job_states(responses_df, root).awaitTermination()
    assert Ledger(spark, root).read(jobs.FINISHED_JOBS).count() == 2


def test_running_stream_ingests_new_files_and_keeps_single_output_file(
    spark, root, tmp_path
):
    table_dir = tmp_path / "inbox" / "responses.parquet"
    table_dir.mkdir(parents=True)
    query = start_stream(
        spark, "hourly_status", table_dir.parent, root, every="100 milliseconds"
    )
    try:
        for seq in range(5):
            write_parquet(table_dir / "_arriving", RESPONSES, [(seq, seq % 2, at(seq))])
            (table_dir / "_arriving").rename(table_dir / f"{seq}.parquet")
            deadline = time.monotonic() + 60
            while Ledger(spark, root).marks.get("hourly_status") != seq:
                assert time.monotonic() < deadline
                query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    ledger = Ledger(spark, root)
    assert_rows_equal(ledger.read(monitors.HOURLY_STATUS), [(at(0), "ERROR", 5, 2)])
    assert len(ledger.paths(monitors.HOURLY_STATUS)) == 1


@pytest.mark.parametrize(
    "stream", ["job_states", "screen_hits", "hourly_status", "property_stats"]
)
def test_small_batch_scans_few_rows_of_large_history(
    spark, root, tmp_path, tiny_key_ranges, monkeypatch, stream
):
    def ingest_batch(filename: str, ids: range) -> None:
        gap = {"band_gap": 3}
        rows = [
            (i, i, at(3600 * i), make_result_json(i, smiles=f"C{i}", properties=gap))
            for i in ids
        ]
        write_parquet(tmp_path / "responses.parquet" / filename, RESPONSES, rows)
        start_stream(spark, stream, tmp_path, root).awaitTermination()

    calculations = [(i, f"C{i}", None, None, None, "COMPLETED") for i in range(500)]
    write_parquet(tmp_path / "calculations.parquet", CALCULATIONS, calculations)
    ingest_batch("history", range(500))
    original_scan, scanned_parts = Ledger._scan, set()

    def scan_spy(ledger, table, parts, *options):
        scanned_parts.update(parts)
        return original_scan(ledger, table, parts, *options)

    monkeypatch.setattr(Ledger, "_scan", scan_spy)
    ingest_batch("news", range(500, 502))
    assert scanned_parts and sum(part.rows for part in scanned_parts) <= 60
    if stream == "property_stats":
        assert_rows_equal(
            Ledger(spark, root).read(monitors.LIVE_STATS), [("band_gap", 502, 3, 3, 3)]
        )
