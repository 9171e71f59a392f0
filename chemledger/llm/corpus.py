"""Helpers for reading corpus tables, building document keys and checkpointing DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.session import configure, materialize, setting
from chemledger.sources.filesystem import literal_path

BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 96
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return configure(spark).read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Keys sort by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each document."""
    configure(docs.sparkSession)
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add the document key under an unused column name and return the DataFrame and that name."""
    key_col = unique_column_name(docs, "key")
    return docs.withColumn(key_col, document_key()), key_col


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row."""
    temp_col = unique_column_name(df, "result")
    df = with_column_evaluated_once(df, temp_col, struct_expr)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark clean up its shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        # Spark reads the setting when a DataFrame is created, hence the fresh projection.
        return materialize(df.select("*"))


def is_broadcastable(df: DataFrame, payload_bytes: Column | None = None) -> bool:
    """Return whether the estimated size of ``df`` is at most ``BROADCAST_BYTES``.

    ``payload_bytes`` is the size of a row's arrays and strings.
    """
    row_bytes = lit(_ROW_BYTES) if payload_bytes is None else payload_bytes + _ROW_BYTES
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Checkpoint ``df`` and broadcast it if ``is_broadcastable``, to avoid a shuffle join."""
    df = checkpoint_and_release_shuffles(df)
    return broadcast(df) if is_broadcastable(df, payload_bytes) else df
