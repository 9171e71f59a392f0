"""Partition sizing and skew handling for large groups and compute-heavy work."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chemledger.scaling.joins import (
    broadcast_if_small,
    join_groups,
    matching,
    splittable,
)
from chemledger.session import materialize, get_shuffle_partitions

# Maximum rows from a single group that one task may hold for linear-time work.
TASK_GROUP_ROWS = 500_000
# Target row count for a task that sorts or groups all of its rows, regardless of table size.
TASK_ROWS = 250_000


def _find_oversized_groups(
    df: DataFrame, group_cols: Sequence[str], max_rows: int | None
) -> DataFrame:
    group_sizes = df.groupBy(*group_cols).count()
    return group_sizes.filter(col("count") > (max_rows or TASK_GROUP_ROWS)).drop(
        "count"
    )


def all_groups_fit_in_task(df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Eagerly count rows per group and return whether every group fits in a single task."""
    return _find_oversized_groups(df, group_cols, None).isEmpty()


def apply_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
    max_rows: int | None = None,
) -> DataFrame:
    """Count rows per group, then apply ``large`` to oversized groups and ``small`` to the rest."""
    oversized_keys = _find_oversized_groups(df, group_cols, max_rows)
    if oversized_keys.isEmpty():
        return small(df)
    oversized_keys = broadcast_if_small(oversized_keys)
    large_groups = materialize(join_groups(df, oversized_keys, group_cols, "left_semi"))
    return small(join_groups(df, oversized_keys, group_cols, "left_anti")).unionByName(
        large(large_groups)
    )


def skew_safe_left_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children, allowing a parent to have more children than fit in a task.

    Spark splits skewed partitions only on the left side of a left join, but on either side of an
    inner join.
    """
    if all_groups_fit_in_task(children, [key]):
        return parents.join(children, key, "left")
    unmatched = parents.join(children.select(key).distinct(), key, "left_anti")
    matched = splittable(parents, key).join(children, key)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _estimate_num_partitions(df: DataFrame) -> int:
    """Eagerly count rows and return a suitable partition count, or 1 if they fit in one task."""
    n_rows = df.count()
    if n_rows <= TASK_ROWS:
        return 1
    return max(-(-n_rows // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism)


def repartition_groups(
    df: DataFrame, group_cols: Sequence[str], sized_like: DataFrame
) -> DataFrame:
    """Repartition by the group columns, scaling the partition count with the row count.

    Each group must fit in one task. ``sized_like`` is counted eagerly as a proxy for ``df``, so it
    should be cheaper to compute and have at least as many rows.
    """
    n_partitions = _estimate_num_partitions(sized_like)
    return df if n_partitions == 1 else df.repartition(n_partitions, *group_cols)


def join_and_reduce(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Inner join parents to children and apply ``reduce_fn``, keeping partition sizes bounded.

    ``reduce_fn`` must not combine rows with different join keys.

    Spark sizes partitions by configuration or compressed bytes, which poorly predict the size of
    sorts and hash tables over narrow rows. The partition count is therefore based on an eager count
    of the children. If a parent has too many children for one task, they are spread across all
    partitions and the parent row is broadcast to them where possible.
    """
    n_partitions = _estimate_num_partitions(children)
    if n_partitions == 1:
        return reduce_fn(parents.join(children, key))

    def reduce_small_groups(df: DataFrame) -> DataFrame:
        return reduce_fn(
            parents.repartition(n_partitions, key).join(
                df.repartition(n_partitions, key), key
            )
        )

    def reduce_large_groups(df: DataFrame) -> DataFrame:
        matched_parents = broadcast_if_small(matching(parents, df, key))
        return reduce_fn(
            matched_parents.join(df.repartition(n_partitions, *df.columns), key)
        )

    return apply_by_group_size(
        children, [key], small=reduce_small_groups, large=reduce_large_groups
    )


def repartition_for_compute(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit count to prevent coalescing."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def repartition_if_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Small files may not be split at all. Larger scans are already parallel and are left unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not 0 < len(df.inputFiles()) < parallelism:
        return df
    if df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, key)
