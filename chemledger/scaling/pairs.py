"""Pairwise aggregation and search within groups, without materializing pairs as rows.

Spark co-locates each group's members, and a NumPy kernel reduces the pairs of many groups at once.
A group too large for one task is split into blocks, and each pair of blocks forms a tile that can
be processed independently. Each unordered pair of members belongs to exactly one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chemledger.scaling.groups import apply_by_group_size, repartition_for_compute
from chemledger.scaling.joins import broadcast_if_small, join_groups

# Flags visitors: probe rows that pair with a cell's own rows (residents), but not with each other.
VISITOR = "_visitor"
# A single-block tile pairs all its members. A two-block tile pairs left members with right members.
_SIDE, _BOTH, _LEFT, _RIGHT = "_side", 0, 1, 2

WHOLE_GROUP_LIMIT = 2048
BLOCK_SIZE = 512
# Approximate number of pairs passed to a kernel at a time, sized to fit in the CPU cache.
_PAIRS_PER_CHUNK = 1 << 14


def expand_index_ranges(
    begin: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays (i, j) for every i and every j in ``range(begin[i], end[i])``."""
    counts = end - begin
    i = np.repeat(np.arange(len(counts)), counts)
    return i, np.arange(len(i)) + np.repeat(end - np.cumsum(counts), counts)


class PairBatch:
    """A batch of complete work units (groups or tiles) and the row indices of their pairs.

    Each row pairs with the rows from its ``begin`` index to the end of its unit. A complete group
    is sorted by member. Pair indices are computed lazily.
    """

    def __init__(
        self, rows: pa.RecordBatch, starts: np.ndarray, begin: np.ndarray | None = None
    ):
        self.rows = rows
        self.size = rows.num_rows
        self.starts = starts
        self.unit = np.repeat(np.arange(len(starts)), np.diff(starts, append=self.size))
        self._begin = np.arange(1, self.size + 1) if begin is None else begin

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return expand_index_ranges(
            self._begin, np.append(self.starts[1:], self.size)[self.unit]
        )

    @property
    def first(self) -> np.ndarray:
        """The lower row index of each pair, in ascending order."""
        return self._pairs[0]

    @property
    def second(self) -> np.ndarray:
        """The higher row index of each pair."""
        return self._pairs[1]

    def sides(self) -> tuple[slice, slice]:
        """Return the left and right row slices of a single unit; they are equal for one block."""
        split = self._begin[0]
        if split == 1 and (self._begin[1:] < self.size).any():
            return slice(0, self.size), slice(0, self.size)
        return slice(0, split), slice(split, self.size)

    def residents_and_visitors(self) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Split tile rows on the ``VISITOR`` flag, adding a ``unit`` index column to both parts."""
        rows = self.rows.append_column("unit", pa.array(self.unit))
        is_visitor = self[VISITOR]
        return rows.filter(~is_visitor), rows.filter(is_visitor)

    def __getitem__(self, column: str) -> np.ndarray:
        """Return a column as a NumPy array, with numeric nulls as NaN."""
        return self.rows[column].to_numpy(zero_copy_only=False)

    def items(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Explode an array column into row indices and element values."""
        lists = self.rows[column]
        row_idx = np.repeat(np.arange(self.size), lists.value_lengths().to_numpy())
        return row_idx, lists.flatten().to_numpy(zero_copy_only=False)

    def per_unit(
        self, ufunc: np.ufunc, values: np.ndarray, fill_value: float
    ) -> np.ndarray:
        """Reduce per-pair values to one value per unit; units without pairs get ``fill_value``."""
        offsets = np.searchsorted(self.first, self.starts)
        has_pairs = np.diff(offsets, append=len(self.first)) > 0
        result = np.full(len(self.starts), fill_value)
        result[has_pairs] = ufunc.reduceat(
            values, offsets[has_pairs], dtype=result.dtype
        )
        return result


Kernel = Callable[[Iterator[PairBatch]], Iterator[dict]]


def dispatch_by_pair_count(
    df: DataFrame,
    group_col: str,
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``small`` to groups whose pairs fit in one task and ``large`` to the rest."""
    return apply_by_group_size(df, [group_col], small, large, WHOLE_GROUP_LIMIT)


def map_groups(
    df: DataFrame,
    group_col: str,
    member: str,
    kernel: Kernel,
    schema: str,
    chunk_pairs: int = _PAIRS_PER_CHUNK,
) -> DataFrame:
    """Run a kernel over complete groups, which must be small if the kernel enumerates pairs."""
    return _apply_kernel(df, [group_col], [member], kernel, schema, chunk_pairs)


def map_tiles(
    df: DataFrame, cell: Sequence[str], member: str, kernel: Kernel, schema: str
) -> DataFrame:
    """Run a kernel over tiles of bounded size; the caller combines the partial results.

    Members are paired within a ``cell``: a group, or a partition of one probed by ``VISITOR`` rows.
    """
    return run_tiles(assign_tiles(df, cell, member), cell, member, kernel, schema)


def assign_tiles(
    df: DataFrame,
    cell: Sequence[str],
    member: str,
    among_residents: bool = True,
    weight: str = "1",
) -> DataFrame:
    """Replicate each row to every tile it belongs to. Large columns are best joined afterwards.

    If ``among_residents`` is false, only resident-visitor pairs are formed. ``weight`` is a SQL
    expression for how much each member counts towards the size of its block.
    """

    def block_count_sql(predicate: str) -> str:
        return f"least(ceil(sum(if({predicate}, {weight}, 0)) / {BLOCK_SIZE}), count_if({predicate}))"

    if VISITOR not in df.columns:
        df = df.withColumn(VISITOR, lit(False))
    block_counts = df.groupBy(*cell).agg(
        expr(f"{block_count_sql(f'NOT {VISITOR}')} AS _home"),
        expr(f"{block_count_sql(VISITOR)} AS _away"),
    )
    block_counts = block_counts.where(
        "_home > 0" if among_residents else "_home > 0 AND _away > 0"
    )
    member_hash = f"xxhash64({member})"
    first_partner = "0L" if among_residents else f"if({VISITOR}, 0, _home)"
    return (
        join_groups(
            repartition_for_compute(df, member), broadcast_if_small(block_counts), cell
        )
        .selectExpr(
            "*",
            f"if({VISITOR}, _home + pmod({member_hash}, _away), pmod({member_hash}, _home)) AS _block",
            f"explode(sequence({first_partner}, _home + if({VISITOR}, 0, _away) - 1)) AS _partner",
        )
        .selectExpr(
            *df.columns,
            "least(_block, _partner) * (_home + _away) + greatest(_block, _partner) AS _tile",
            f"if(_block = _partner, {_BOTH}, if(_block < _partner, {_LEFT}, {_RIGHT})) AS {_SIDE}",
        )
    )


def run_tiles(
    tiles: DataFrame,
    cell: Sequence[str],
    member: str,
    kernel: Kernel,
    schema: str,
    chunk_pairs: int = _PAIRS_PER_CHUNK,
) -> DataFrame:
    """Run a kernel over the output of ``assign_tiles``."""
    return _apply_kernel(
        tiles, [*cell, "_tile"], [_SIDE, member], kernel, schema, chunk_pairs
    )


def _apply_kernel(
    df: DataFrame,
    unit: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    schema: str,
    chunk_pairs: int,
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            _iter_pair_chunks(batch, unit, chunk_pairs)
            for batch in _align_batches_to_units(batches, unit)
        )
        for columns in kernel(chain.from_iterable(chunks)):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return (
        repartition_for_compute(df, *unit)
        .sortWithinPartitions(*unit, *order)
        .mapInArrow(process_partition, spark_schema)
    )


def _unit_start_indices(batch: pa.RecordBatch, unit: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(batch.num_rows, dtype=bool)
    key_changed[0] = True
    for column in unit:
        values = batch[column].to_numpy(zero_copy_only=False)
        key_changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(key_changed)


def _align_batches_to_units(
    batches: Iterator[pa.RecordBatch], unit: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no unit spans two batches."""
    remainder = None
    for batch in filter(len, batches):
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_start = _unit_start_indices(combined, unit)[-1]
        if last_start:
            yield combined.slice(0, last_start)
        remainder = combined.slice(last_start)
    if remainder is not None:
        yield remainder


def _iter_pair_chunks(
    batch: pa.RecordBatch, unit: Sequence[str], chunk_pairs: int
) -> Iterator[PairBatch]:
    """Yield whole units in chunks of about ``chunk_pairs`` pairs; a larger unit is its own chunk."""
    offsets = np.append(_unit_start_indices(batch, unit), batch.num_rows)
    end = np.repeat(offsets[1:], np.diff(offsets))
    begin = np.arange(1, batch.num_rows + 1)
    if _SIDE in batch.schema.names:
        side = batch[_SIDE].to_numpy()
        n_right = np.repeat(
            np.add.reduceat(side == _RIGHT, offsets[:-1]), np.diff(offsets)
        )
        begin = np.choose(side, (begin, end - n_right, end))
    n_pairs = np.add.reduceat(end - begin, offsets[:-1])
    chunk_ids = (np.cumsum(n_pairs) - n_pairs) // chunk_pairs + np.cumsum(
        n_pairs >= chunk_pairs
    )
    boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    for start_unit, end_unit in zip(boundaries[:-1], boundaries[1:]):
        low, high = offsets[start_unit], offsets[end_unit]
        yield PairBatch(
            batch.slice(low, high - low),
            offsets[start_unit:end_unit] - low,
            begin[low:high] - low,
        )
