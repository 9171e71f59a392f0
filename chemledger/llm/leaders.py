"""Deduplication of near-duplicate groups to one representative document each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from chemledger.llm.bloom import sparse_join
from chemledger.llm.corpus import (
    checkpoint_and_release_shuffles,
    unique_column_name,
    with_key,
)


def keep_group_leaders(docs: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each group leader.

    ``members_df`` holds the (key, leader) of every row. Duplicate rows that share a leader's key
    are deduplicated with a hash of all columns as the tiebreaker. Only those rows are shuffled.
    """
    (keyed_df, key_col), row_number_col = with_key(docs), unique_column_name(
        docs, "copy"
    )
    counts_df = members_df.groupBy("key", "leader").count()
    duplicate_keys_df = checkpoint_and_release_shuffles(
        counts_df.filter("key != leader OR count > 1")
    )
    unique_df = sparse_join(
        keyed_df, duplicate_keys_df.select("key").toDF(key_col), key_col, "left_anti"
    )
    duplicate_leaders_df = (
        duplicate_keys_df.filter("key = leader").select("key").toDF(key_col)
    )
    if duplicate_leaders_df.isEmpty():
        return unique_df.drop(key_col)
    duplicates_df = sparse_join(keyed_df, duplicate_leaders_df, key_col, "left_semi")
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(struct("*").cast("string"))
    )
    deduped_df = duplicates_df.withColumn(
        row_number_col, row_number().over(dedup_window)
    ).filter(col(row_number_col) == 1)
    return unique_df.union(deduped_df.drop(row_number_col)).drop(key_col)
