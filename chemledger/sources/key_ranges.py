"""Sorted file layout for keyed tables, with per-file min/max stats on the first key column.

New rows are written to new files, so key ranges may overlap. Lookups prune files whose range
contains none of the requested keys. For small key sets, Parquet Bloom filters also skip the
remaining files that have no match.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    input_file_name,
    lit,
    when,
    xxhash64,
)

from chemledger.schemas import Table

# Target rows per file. The target grows if the table would need more than _MOST_RANGES files.
RANGE_ROWS = 500_000
_MOST_RANGES = 20_000
# Maximum number of keys to inline in an IN predicate for Parquet filter pushdown.
LOOKUP_KEYS = 1_000
# Compact small files once there are this many of similar size.
FILES_TO_JOIN = 8
_BLOOM_BYTES_PER_KEY = 8
_BLOOM_ERROR = 1e-5


class Part(NamedTuple):
    """An absolute or table-relative path to a directory, or to a file with its key and row stats."""

    path: str
    low: int | str | None = None
    high: int | str | None = None
    rows: int = 0


def prune_files(
    table: Table, files: Sequence[Part], keys: DataFrame
) -> tuple[list[Part], Column]:
    """Return the files whose range contains a key, and a predicate that keeps all matching rows."""
    keys = keys.select(table.key[0]).dropna()
    key_values = sorted(
        key for (key,) in keys.select(_key(table)).distinct().take(LOOKUP_KEYS + 1)
    )
    if len(key_values) <= LOOKUP_KEYS:
        return _filter_files_by_key_range(files, key_values), _build_key_filter(
            table, key_values
        )
    if len(files) > 1:
        # A range contains a key iff it contains the smallest key at or above its lower bound.
        buckets = keys.groupBy(_place(table, sorted({file.low for file in files})))
        min_keys = sorted(key for _, key in buckets.agg(F.min(_key(table))).collect())
        files = _filter_files_by_key_range(files, min_keys)
    return list(files), lit(True)


def target_rows_per_file(files: Sequence[Part], n_new_rows: int = 0) -> int:
    """Return the target row count per file, given the existing files and the rows being added."""
    return max(
        RANGE_ROWS, (n_new_rows + sum(file.rows for file in files)) // _MOST_RANGES
    )


def range_partitioned_writer(
    table: Table, df: DataFrame, n_rows: int, size: int
) -> DataFrameWriter:
    """Build a writer that range-partitions ``n_rows`` rows into sorted files of ~``size`` rows."""
    # Including the row hash lets a hot key be split across partitions.
    partitioned_df = df.repartitionByRange(
        math.ceil(n_rows / size), _key(table), xxhash64(*df.columns)
    )
    return _with_bloom_filter(
        table, partitioned_df.sortWithinPartitions(*table.key).write, min(n_rows, size)
    )


def origin_partitioned_writer(
    table: Table, df: DataFrame, origin: str, size: int
) -> DataFrameWriter:
    """Build a writer partitioned by the ``origin`` column, so that no file's key range widens."""
    writer = df.sortWithinPartitions(origin, *table.key).write.partitionBy(origin)
    return _with_bloom_filter(table, writer, size)


def compute_row_stats(table: Table, df: DataFrame) -> Part:
    """Return the key range and row count of ``df`` as a ``Part`` with an empty path."""
    return Part(
        "", *df.agg(F.min(_key(table)), F.max(_key(table)), count("*")).collect()[0]
    )


def compute_file_stats(table: Table, scan_df: DataFrame) -> list[Part]:
    """Return the URI, key range and row count of each non-empty file in a scan."""
    keys = scan_df.select(input_file_name().alias("path"), _key(table).alias("key"))
    stats_df = keys.groupBy("path").agg(F.min("key"), F.max("key"), count("*"))
    return [Part(*row) for row in stats_df.collect()]


def small_files(files: Sequence[Part]) -> list[Part]:
    """Select the small files that are due for compaction.

    Compaction is size-tiered, so a row is rewritten only a few times before reaching a full file.
    """
    size_tiers = defaultdict(list)
    target_rows = target_rows_per_file(files)
    for file in files:
        if 2 * file.rows < target_rows:
            size_tiers[int(math.log(file.rows, FILES_TO_JOIN))].append(file)
    return [
        file
        for tier in size_tiers.values()
        if len(tier) >= FILES_TO_JOIN
        for file in tier
    ]


def is_well_clustered(files: Sequence[Part]) -> bool:
    """Return whether key ranges do not overlap and the file count is under twice the target."""
    ranges = sorted((file.low, file.high) for file in files)
    target_file_count = math.ceil(
        sum(file.rows for file in files) / target_rows_per_file(files)
    )
    non_overlapping = all(
        high <= low for (_, high), (low, _) in zip(ranges, ranges[1:])
    )
    return non_overlapping and len(files) < max(2 * target_file_count, 1)


def _filter_files_by_key_range(files: Sequence[Part], keys: list) -> list[Part]:
    return [
        file
        for file in files
        if bisect_left(keys, file.low) < bisect_right(keys, file.high)
    ]


def _build_key_filter(table: Table, keys: list) -> Column:
    """Build an IN predicate as one SQL string; a JVM call per literal would dominate the lookup."""
    if not keys:
        return lit(False)
    key_col = table.key[0]
    if _key_type(table) == "string":
        keys = [
            f"CAST(string(X'{key.encode().hex()}') AS {table.types[key_col]})"
            for key in keys
        ]
    return expr(f"`{key_col}` IN ({', '.join(map(str, keys))})")


def _with_bloom_filter(
    table: Table, writer: DataFrameWriter, max_keys: int
) -> DataFrameWriter:
    options = {
        f"enabled#{table.key[0]}": True,
        f"fpp#{table.key[0]}": _BLOOM_ERROR,
        "adaptive.enabled": True,
        "max.bytes": _BLOOM_BYTES_PER_KEY * min(max_keys + 64, 1 << 19),
    }
    return writer.options(
        **{f"parquet.bloom.filter.{name}": v for name, v in options.items()}
    )


def _key_type(table: Table) -> str:
    return "bigint" if table.types[table.key[0]] == "bigint" else "string"


def _key(table: Table) -> Column:
    """Cast the first key column to bigint or string, which Spark and Python sort identically."""
    dtype = _key_type(table)
    return coalesce(col(table.key[0]).cast(dtype), lit(0).cast(dtype))


def _place(table: Table, lower_bounds: list) -> Column:
    """Count the sorted lower bounds at or below each row's key, using binary search."""
    bounds_array = from_json(
        lit(json.dumps(lower_bounds)), f"array<{_key_type(table)}>"
    )
    strides = lit([1 << bit for bit in range(len(lower_bounds).bit_length(), -1, -1)])

    def advance_index(index: Column, stride: Column) -> Column:
        can_advance = get(bounds_array, index + stride - 1) <= _key(table)
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance_index)
