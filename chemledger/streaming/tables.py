"""Start streams by name on a directory of campaign tables that receive new files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chemledger.plans.submit import Structures
from chemledger.schemas import (
    CALCULATIONS,
    RECEIPTS,
    RESPONSES,
    RESULT_FILES,
    RUNS,
    SMILES_LINES,
    with_id_type,
)
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import detect_id_type, read_table, stream_table
from chemledger.streaming import intake, jobs, monitors

# Stream name -> (start function, streaming source tables, readers for static inputs).
STREAMS = {
    "ingest": (intake.stream_ingest, [RESULT_FILES], []),
    "new_lists": (
        intake.stream_new_lists,
        [SMILES_LINES],
        [partial(read_table, table=RUNS), Structures.read],
    ),
    "job_states": (jobs.stream_job_states, [RESPONSES], []),
    "screen_hits": (
        jobs.stream_screen_hits,
        [RESPONSES],
        [partial(read_table, table=CALCULATIONS)],
    ),
    "turnaround": (jobs.stream_turnaround, [RECEIPTS, RESPONSES], []),
    "hourly_status": (monitors.stream_hourly_status, [RESPONSES], []),
    "property_stats": (monitors.stream_property_stats, [RESPONSES], []),
    "outages": (monitors.stream_outages, [RESPONSES], []),
}


def start_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    root: str,
    every: str | None = None,
    text_ids: bool = False,
) -> StreamingQuery:
    """Start a stream from ``STREAMS``, resuming from its checkpoint under ``root``.

    The job ID type is inferred from the source tables. If they have no files yet, IDs are strings
    when ``text_ids`` is set, and otherwise use the ledger's ID type.
    """
    start_fn, source_tables, static_readers = STREAMS[name]
    default_id_type = "string" if text_ids else Ledger(spark, root).id_type
    id_type = detect_id_type(spark, data_dir, *source_tables) or default_id_type
    streams = [
        stream_table(spark, data_dir, with_id_type(table, id_type))
        for table in source_tables
    ]
    return start_fn(
        *streams,
        root,
        *(reader(spark, data_dir) for reader in static_readers),
        every=every,
    )
