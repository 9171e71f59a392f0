"""Write streaming micro-batches to a ledger with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from chemledger.plans.job_ids import require_text_ids, cast_to_ledger_ids
from chemledger.scaling.joins import matching
from chemledger.schemas import Table
from chemledger.session import (
    SHUFFLE_PARTITIONS_KEY,
    materialize,
    setting,
    get_shuffle_partitions,
)
from chemledger.sources.ledger import Commit, Ledger

# Streaming state is unbounded, so store it on disk rather than on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits on a watermark, so no-data micro-batches would have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start(
    stream_df: DataFrame,
    root: str,
    name: str,
    process_batch: Callable[[Commit, DataFrame], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits each micro-batch to the ledger at ``root`` via ``process_batch``.

    ``every`` is the trigger interval, such as "1 minute"; if None, the query processes the
    available data and stops. Each commit records its batch ID, which makes replays idempotent.

    Fails fast if the stream has string job IDs and the ledger stores integer IDs.
    """
    spark = stream_df.sparkSession
    id_type = dict(stream_df.dtypes).get("job_id")

    def open_ledger() -> Ledger:
        ledger = Ledger(spark, root)
        if id_type == "string":
            require_text_ids(ledger)
        return ledger

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = open_ledger()
        if batch_id <= ledger.marks.get(name, -1):
            # A replayed batch must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with ledger.commit() as commit:
            process_batch(
                commit,
                (
                    cast_to_ledger_ids(ledger, batch_df)
                    if id_type == "bigint"
                    else batch_df
                ),
            )
            commit.marks[name] = batch_id
        ledger.join_small_files()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    # A query copies the session config at startup. Explicit session settings override the defaults.
    defaults = STATE_STORE_CONF | {
        SHUFFLE_PARTITIONS_KEY: get_shuffle_partitions(spark)
    }
    with ExitStack() as stack:
        for key, value in defaults.items():
            stack.enter_context(setting(spark, key, spark.conf.get(key, None) or value))
        return writer.start(checkpointLocation=checkpoint_path(open_ledger(), name))


def checkpoint_path(ledger: Ledger, name: str) -> str:
    """Return the checkpoint directory that holds a stream's offsets and state."""
    return f"{ledger.root}/_streams/{name}"


def increment_counts(commit: Commit, table: Table, increments_df: DataFrame) -> None:
    """Add a batch's counts to a table of running totals, reading only the affected files."""
    count_cols = [name for name in increments_df.columns if name not in table.key]
    increments_df = materialize(increments_df)
    candidates_df = commit.ledger.read(table, near=increments_df.select(table.key[0]))
    existing_df = matching(candidates_df, increments_df, table.key[0])
    existing_df = existing_df.select(*table.key, struct(*count_cols).alias("earlier"))
    totals_df = increments_df.join(existing_df, list(table.key), "left").selectExpr(
        *table.key,
        *(f"{name} + coalesce(earlier.{name}, 0) AS {name}" for name in count_cols),
    )
    commit.upsert(table, totals_df)
