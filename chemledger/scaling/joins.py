"""Helpers for joins where one side is usually, but not always, much smaller than the other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, expr, floor, octet_length

from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.session import configure, materialize

# Broadcast threshold: tens of megabytes for rows with a key and a few numeric columns.
BROADCAST_ROWS = 250_000
# Paths and SMILES can be long, so this many bytes of string data count as one extra row.
_TEXT_BYTES_PER_ROW = 128


def is_broadcastable(df: DataFrame) -> bool:
    """Eagerly check whether a DataFrame of numbers and strings is small enough to broadcast."""
    string_cols = [
        f"`{name.replace('`', '``')}`" for name, dtype in df.dtypes if dtype == "string"
    ]
    if not string_cols:
        return df.count() <= BROADCAST_ROWS
    row_weight = (
        floor(octet_length(concat_ws("", *string_cols)) / _TEXT_BYTES_PER_ROW) + 1
    )
    return (df.agg(F.sum(row_weight)).collect()[0][0] or 0) <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` and add a broadcast hint if it is small enough.

    Adaptive query execution would make the same choice, but only after shuffling the large side.
    """
    df = materialize(df)
    return broadcast(df) if is_broadcastable(df) else df


def splittable(df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame with one row per key for a join whose other side may be skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A DataFrame just grouped or joined by the key would skip its shuffle, so this hides its
    partitioning from the planner. Broadcast joins are unaffected.
    """
    return with_column_evaluated_once(df, key, col(key))


def matching(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose key appears in ``changes``.

    Use this to prefilter before an outer or anti join, which cannot broadcast ``changes``. The keys
    are sized eagerly and, if small enough, broadcast to filter the scan without a shuffle.
    """
    keys = materialize(changes.select(key).distinct())
    return table.join(
        broadcast(keys) if is_broadcastable(keys) else splittable(keys, key),
        key,
        "semi",
    )


def unseen(changes: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``changes`` whose key is null or missing from a large history table.

    This reads ``changes`` twice. A plain anti join would shuffle all of ``history``, however few
    changes there are.
    """
    return changes.join(matching(history.select(key), changes, key), key, "left_anti")


def join_groups(
    df: DataFrame, lookup: DataFrame, group_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's row in ``lookup`` using null-safe equality.

    Null-safe keys force a fresh shuffle on both sides, so there is no need to call ``splittable``.
    """
    configure(df.sparkSession)
    key_aliases = {name: f"_of_{name}" for name in group_cols}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
