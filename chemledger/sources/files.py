"""Readers for SMILES files and streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from chemledger.scaling.joins import broadcast_if_small
from chemledger.session import materialize
from chemledger.sources.filesystem import literal_path

# mol_id = run_id * LINES_PER_RUN + line number.
LINES_PER_RUN = 10**13


def read_smiles(spark: SparkSession, path: str, run_id: int = 1) -> DataFrame:
    """Read a text file, or a directory of files in name order, as (mol_id, run_id, line).

    IDs follow line numbers regardless of how Spark splits the files. Lines are counted per input
    split, so only the running total of split counts is computed on a single partition.
    """
    split_cols = ["file_path", "file_block_start"]
    lines_df = materialize(
        spark.read.text(literal_path(str(path))).select(
            *(f"_metadata.{name}" for name in split_cols),
            monotonically_increasing_id().alias("counter"),
            col("value").alias("line"),
        )
    )
    running_total = F.sum("n").over(Window.orderBy(*split_cols))
    offsets_df = (
        lines_df.groupBy(*split_cols)
        .agg(count("*").alias("n"), F.max("counter").alias("last"))
        .select(*split_cols, (running_total - col("last")).alias("shift"))
    )
    return lines_df.join(broadcast_if_small(offsets_df), split_cols).select(
        (col("counter") + col("shift") + run_id * LINES_PER_RUN).alias("mol_id"),
        lit(run_id).cast("bigint").alias("run_id"),
        "line",
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes new files oldest first and never skips them by age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
