"""Ordered windows over groups of any size.

A window sends a whole group to one task. Here the rows are cut into ranges of similar size along
(group, order), windows run within a range, and the few groups that a cut passes through get what
they need from their other ranges out of a small table of per-range aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.session import materialize, get_shuffle_partitions

RANGE = "_range"
_MIN_RANGE_ROWS = 20_000
_MAX_RANGES = 20_000
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 20


class RangePartitioner:
    """Cut points along the ascending ``group`` and ``order`` columns, drawn from ``like``.

    The cuts are constants of the plan, so a retried task puts every row where it was before. Any
    cuts give the same results; ``like`` only has to resemble the data for the ranges to be even.
    It is read twice, so it should be cheap to read. Wide rows call for a small ``min_rows``.
    """

    def __init__(
        self,
        like: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        min_rows: int | None = None,
    ):
        self.group, self.order = list(group), list(order)
        keys = like.select(*self.group, *self.order)
        self._drawn = _sample_boundaries(keys, min_rows or _MIN_RANGE_ROWS)
        as_array = lit(f"[{','.join(self._drawn)}]")
        self._cuts = sort_array(from_json(as_array, ArrayType(keys.schema)))

    @property
    def crowded(self) -> bool:
        """Whether rows with one and the same key, which no cut can part, overfill a range."""
        return len(set(self._drawn)) < len(self._drawn)

    def label(self, rows: DataFrame) -> DataFrame:
        """Adds each row's range: the number of cuts below it, found by binary search."""
        key = struct(*self.group, *self.order)
        strides = [1 << bit for bit in reversed(range(len(self._drawn).bit_length()))]
        rows = rows.withColumn(RANGE, lit(0))
        for stride in strides:
            passed = get(self._cuts, expr(f"{RANGE} + {stride - 1}")) < key
            rows = rows.withColumn(
                RANGE, col(RANGE) + when(passed, stride).otherwise(0)
            )
        return with_column_evaluated_once(rows, RANGE, col(RANGE))

    @property
    def window(self) -> WindowSpec:
        """One group's rows within one range, in order."""
        return Window.partitionBy(*self.group, RANGE).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """One group's rows of a ``summary``, in order."""
        return Window.partitionBy(*self.group).orderBy(RANGE)

    @property
    def earlier(self) -> WindowSpec:
        """The rows of a ``summary`` for the group's earlier ranges."""
        return self.across.rowsBetween(Window.unboundedPreceding, -1)

    def of_cut_groups(self, labelled: DataFrame) -> DataFrame:
        """The rows of groups that may lie in several ranges: at most two groups in each range."""
        if not self.group:
            return labelled

        def shares_group_with(cut: Column) -> Column:
            return struct(*self.group) == struct(*(cut[c].alias(c) for c in self.group))

        below = get(self._cuts, col(RANGE) - 1)
        above = get(self._cuts, RANGE)
        return labelled.filter(shares_group_with(below) | shares_group_with(above))

    def summary(self, labelled: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregates for each range of each cut group."""
        return self.of_cut_groups(labelled).groupBy(*self.group, RANGE).agg(*aggregates)

    def attach(
        self, labelled: DataFrame, summary: DataFrame, **carried: Column
    ) -> DataFrame:
        """Adds columns computed on a ``summary``; they are null for a group that is not cut.

        The summary has a few rows for each of at most ``_MAX_RANGES`` ranges, so it is broadcast.
        """
        place = struct(*self.group, RANGE)
        small = summary.select(
            place.alias("_place"),
            *(value.alias(name) for name, value in carried.items()),
        )
        return labelled.join(broadcast(small), place == col("_place"), "left").drop(
            "_place"
        )


def _sample_boundaries(keys: DataFrame, min_rows: int) -> list[str]:
    """Evenly spaced keys of a bounded sample, each as JSON."""
    rows = keys.count()
    most = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(keys.sparkSession), _MAX_RANGES
    )
    ranges = min(rows // min_rows + 2, most)
    sample = keys.sample(min(1.0, _SAMPLES_PER_RANGE * ranges / max(rows, 1)), seed=0)
    ordered = sample.selectExpr("sort_array(collect_list(struct(*))) AS s")
    cut = f"k -> to_json(get(s, int(k * size(s) div {ranges})))"
    (drawn,) = ordered.selectExpr(
        f"transform(sequence(1L, {ranges - 1}), {cut})"
    ).collect()
    return [key for key in drawn[0] if key is not None]


def with_running_total(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Adds the sum of ``value`` over the group's rows up to and including each row.

    ``like`` stands in for rows that are costly to read and have no two equal keys.
    """
    ranges = RangePartitioner(rows if like is None else like, group, order)
    if like is None and ranges.crowded:
        rows = materialize(rows.withColumn("_copy", monotonically_increasing_id()))
        ranges = RangePartitioner(rows, group, [*order, "_copy"])
    labelled = ranges.label(rows)
    totals = ranges.summary(labelled, F.sum(value).alias("total"))
    carried = ranges.attach(
        labelled, totals, _before=F.sum("total").over(ranges.earlier)
    )
    so_far = ranges.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(value).over(so_far) + coalesce("_before", lit(0))
    return carried.withColumn(name, total).drop(RANGE, "_before", "_copy")


def with_row_numbers(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Numbers each group's rows from 1 without gaps, as 64-bit integers."""
    return with_running_total(rows, group, order, lit(1), name, like)
