"""Test helpers for building small tables and comparing rows."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chemledger import schemas
from chemledger.session import create_literal_df

INPUT_TABLES = (
    schemas.ELEMENTS,
    schemas.RUNS,
    schemas.SMILES_LINES,
    schemas.MOL_IDENTIFIERS,
    schemas.ATOMS,
    schemas.RECEIPTS,
    schemas.PENDING_JOBS,
    schemas.RESPONSES,
    schemas.RESULT_FILES,
    schemas.CALCULATIONS,
    schemas.PROPERTIES,
    schemas.IMPORTED_CALCULATIONS,
)
NAN, INF = math.nan, math.inf


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float) -> datetime:
    return datetime(2024, 7, 1) + timedelta(seconds=seconds)


def make_result_json(
    job_id=None, status="COMPLETED", smiles="CCO", indent=None, **fields
) -> str:
    """Build a result document as a JSON string."""
    defaults = {
        "job_id": job_id,
        "status": status,
        "submission_time": "2024-07-01 00:00:00",
        "completion_time": "2024-07-01 01:00:00",
        "metadata": {"smiles": smiles, "inchi": f"id of {smiles}", "formula": "C2H6O"},
        "calculation": {"type": "dft"},
    }
    return json.dumps(defaults | fields, indent=indent)


def create_df(spark, table, rows):
    """Create a DataFrame for a Table or a DDL string. Columns omitted from a row are null."""
    return create_literal_df(spark, rows, getattr(table, "schema", table))


def write_parquet(path: Path, table, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_file(path: Path, content: str, seconds: float) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    mtime = at(seconds).replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))


def list_part_files(directory) -> list[Path]:
    return [path for path in Path(directory).rglob("part-*") if path.stat().st_size]


def read_json_output(directory) -> list:
    """Read all JSON part files under a directory, bypassing the ledger like an external tool."""
    texts = (path.read_text() for path in list_part_files(directory))
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(directory) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
    return connection


def _sort_key(value, digits: int):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item, digits) for item in value])
    if isinstance(value, (float, Decimal)):
        return (2,) if math.isnan(value) else (1, float(f"{value:.{digits}g}"))
    return (1, value)


def _sorted_rows(rows) -> list[tuple]:
    """Sort by rounded values first so that floating-point noise does not reorder rows."""
    rows = map(tuple, rows.collect() if hasattr(rows, "collect") else rows)
    return sorted(rows, key=lambda row: (_sort_key(row, 10), _sort_key(row, 17)))


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and b is not None:
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. Either side may be a DataFrame."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for a, b in zip(actual_rows, expected_rows):
        assert _values_match(
            a, b, tolerance
        ), f"{a} != {b} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df, directory: str, sql: str) -> None:
    with connect_duckdb(directory) as connection:
        cursor = connection.execute(sql)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_rows_equal(result_df, cursor.fetchall(), tolerance=1e-7)


def max_task_shuffle_read_rows(spark, job) -> int:
    """Run a job and return the maximum number of shuffle rows read by any one task."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    job()
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = sc.statusStore()
    stage_ids = filter(
        tracker.getStageInfo, range(first_stage_id, sc.dagScheduler().nextStageId())
    )
    task_lists = (store.taskList(stage_id, 0, 10_000) for stage_id in stage_ids)
    metrics = (
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    return max(
        m.get().shuffleReadMetrics().recordsRead() for m in metrics if m.isDefined()
    )


def count_shuffled_rows(spark, job) -> int:
    """Run a job and return the total number of shuffle rows written across its stages."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    job()
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = sc.statusStore()
    stage_ids = filter(
        tracker.getStageInfo, range(first_stage_id, sc.dagScheduler().nextStageId())
    )
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def count_scanned_rows(df) -> int:
    """Execute a shuffle-free DataFrame and return the number of rows read by its file scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (leaves.apply(i).metrics() for i in range(leaves.size()))
    return sum(leaf_metrics.apply("numOutputRows").value() for leaf_metrics in metrics)
