"""Tests that task count grows with table size while task size stays bounded. Data is synthetic."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql.functions import expr

from chemledger.operators import compounds, summaries
from chemledger.queries import streams
from chemledger.scaling import groups, joins
from chemledger.schemas import CALCULATIONS, PROPERTIES, RESPONSES
from chemledger.session import setting
from tests.helpers import (
    assert_rows_equal,
    at,
    make_result_json,
    create_df,
    max_task_shuffle_read_rows,
    write_parquet,
)

TASK_ROWS = 500


@pytest.fixture
def assert_in_small_tasks(spark, monkeypatch):
    """Yield a check of a query's output and per-task shuffle reads.

    Thresholds are lowered to simulate tables that are too large to broadcast.
    """
    monkeypatch.setattr(groups, "TASK_ROWS", TASK_ROWS, raising=False)
    monkeypatch.setattr(groups, "TASK_GROUP_ROWS", TASK_ROWS)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)

    def check(run_query, expected) -> None:
        assert (
            max_task_shuffle_read_rows(
                spark, lambda: assert_rows_equal(run_query(), expected)
            )
            < 3 * TASK_ROWS
        )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield check


@pytest.fixture
def poll_log(tmp_path) -> str:
    """Write a skewed log: even job ids complete on the fourth poll; job 0 has 2,000 extra polls."""
    bodies = make_result_json(status="RUNNING"), make_result_json()
    polls = [
        (job_id, bodies[job_id % 2 == 0 and n >= 3])
        for n in range(20)
        for job_id in range(100)
    ]
    polls += [(0, bodies[0])] * 2000
    rows = [(seq, job_id, at(0), body) for seq, (job_id, body) in enumerate(polls)]
    write_parquet(tmp_path / "responses.parquet", RESPONSES, rows + rows[::7])
    return str(tmp_path)


def test_stream_job_states_bounds_task_size(spark, poll_log, assert_in_small_tasks):
    expected = [
        (job_id, "COMPLETED", 300 + job_id, at(0), 3) for job_id in range(0, 100, 2)
    ]
    assert_in_small_tasks(lambda: streams.stream_job_states(spark, poll_log), expected)


def test_stream_waiting_jobs_bounds_task_size(spark, poll_log, assert_in_small_tasks):
    expected = [(job_id, 20) for job_id in range(1, 100, 2)]
    assert_in_small_tasks(
        lambda: streams.stream_waiting_jobs(spark, poll_log), expected
    )


@pytest.fixture
def store(spark) -> tuple:
    """Return calculations and properties DataFrames, with calculation 0 as a hot key.

    Each calculation's maximum value equals its id. Even ids are DFT and odd ids are MD.
    """
    calculations = [
        (job_id, "C", None, "CH4", ("dft", "md")[job_id % 2], "COMPLETED")
        for job_id in range(200)
    ]
    properties = [
        (job_id, "gap", job_id - n, "eV")
        for job_id in range(200)
        for n in range(20 if job_id else 2000)
    ]
    return create_df(spark, CALCULATIONS, calculations), create_df(
        spark, PROPERTIES, properties
    )


def test_dft_md_comparison_bounds_task_size(store, assert_in_small_tasks):
    expected = [("C", "gap", "eV", 100, 100, 99, 100)]
    assert_in_small_tasks(lambda: compounds.dft_md_comparison(*store), expected)


def test_repeat_measurement_stats_bounds_task_size(store, assert_in_small_tasks):
    stats_by_type = {"dft": (0, 99, 198), "md": (1, 100, 199)}
    expected = [
        ("C", calc_type, "gap", "eV", 100, *stats, 198)
        for calc_type, stats in stats_by_type.items()
    ]
    assert_in_small_tasks(lambda: compounds.repeat_agreement(*store), expected)


def test_latest_molecule_properties_bounds_task_size(store, assert_in_small_tasks):
    latest_job_ids = {"dft": 198, "md": 199}
    expected = [
        ("C", calc_type, "gap", job_id, "eV", job_id, None, 100)
        for calc_type, job_id in latest_job_ids.items()
    ]
    assert_in_small_tasks(
        lambda: compounds.latest_molecule_properties(*store), expected
    )


def test_property_coverage_bounds_task_size(store, assert_in_small_tasks):
    expected = [(calc_type, "gap", 100, 100, 100, 1) for calc_type in ("dft", "md")]
    assert_in_small_tasks(lambda: summaries.property_coverage(*store), expected)


MOLECULES = ["C" * length for length in range(1, 201)]
PROPERTY_NAMES = [f"level_{n}" for n in range(40)]


@pytest.fixture
def wide_store(spark) -> Iterator[tuple]:
    """Yield calculations and properties for many molecules: two jobs each, and 2,001 for water.

    Each value equals its job id. AQE partition coalescing is disabled to simulate a large table.
    """
    paired_ids = range(2 * len(MOLECULES))
    water_ids = range(1000, 3001)
    job_smiles = [(job_id, MOLECULES[job_id // 2]) for job_id in paired_ids] + [
        (job_id, "O") for job_id in water_ids
    ]
    calculations = [
        (job_id, smiles, None, None, "dft", "COMPLETED")
        for job_id, smiles in job_smiles
    ]
    properties = [
        (job_id, name, job_id, "eV") for job_id in paired_ids for name in PROPERTY_NAMES
    ]
    properties += [(job_id, "gap", job_id, "eV") for job_id in water_ids]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield create_df(spark, CALCULATIONS, calculations), create_df(
            spark, PROPERTIES, properties
        )


def test_repeat_measurement_stats_with_many_molecules(
    wide_store, assert_in_small_tasks
):
    expected = [("O", "dft", "gap", "eV", 2001, 1000, 2000, 3000, 2000)] + [
        (smiles, "dft", name, "eV", 2, 2 * n, 2 * n + 0.5, 2 * n + 1, 1)
        for n, smiles in enumerate(MOLECULES)
        for name in PROPERTY_NAMES
    ]
    assert_in_small_tasks(lambda: compounds.repeat_agreement(*wide_store), expected)


def test_latest_molecule_properties_with_many_molecules(
    wide_store, assert_in_small_tasks
):
    expected = [("O", "dft", "gap", 3000, "eV", 3000, None, 2001)] + [
        (smiles, "dft", name, 2 * n + 1, "eV", 2 * n + 1, None, 2)
        for n, smiles in enumerate(MOLECULES)
        for name in PROPERTY_NAMES
    ]
    assert_in_small_tasks(
        lambda: compounds.latest_molecule_properties(*wide_store), expected
    )


def test_dft_md_comparison_with_many_molecules(wide_store, assert_in_small_tasks):
    calculations_df, properties_df = wide_store
    calculations_df = calculations_df.withColumn(
        "calculation_type", expr("if(id % 2 = 0, 'dft', 'md')")
    )
    expected = [("O", "gap", "eV", 1001, 1000, 2000, 2000)] + [
        (smiles, name, "eV", 1, 1, 2 * n, 2 * n + 1)
        for n, smiles in enumerate(MOLECULES)
        for name in PROPERTY_NAMES
    ]
    assert_in_small_tasks(
        lambda: compounds.dft_md_comparison(calculations_df, properties_df), expected
    )
