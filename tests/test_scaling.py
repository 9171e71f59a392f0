"""Compare the scaling utilities with brute-force implementations on skewed data."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from chemledger.operators.merge import with_properties
from chemledger.scaling import components, joins, neighbours, quantiles
from chemledger.scaling.ranges import (
    RANGE,
    RangePartitioner,
    with_row_numbers,
    with_running_total,
)
from chemledger.session import setting
from tests.helpers import assert_rows_equal, create_df


def test_running_totals_carry_across_range_partitions(spark, tiny_ranges):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{sort_key % 30}"]),
            sort_key,
            rng.randrange(9),
        )
        for sort_key in rng.sample(range(-(10**12), 10**12), 500)
    ]
    totals, expected = Counter(), []
    for group, sort_key, value in sorted(rows, key=lambda row: row[1]):
        totals[group] += value
        expected.append((group, sort_key, value, totals[group]))
    rows = create_df(spark, "g string, place bigint, v bigint", rows)
    assert_rows_equal(
        with_running_total(rows, ["g"], ["place"], col("v"), "total"), expected
    )


def test_duplicate_rows_get_distinct_row_numbers(spark, tiny_ranges):
    df = create_df(
        spark, "v double", [(1.0,)] * 40 + [(None,), (0.0,), (math.nan,)] * 5
    )
    assert RangePartitioner(df, [], ["v"]).crowded
    assert_rows_equal(
        with_row_numbers(df, [], ["v"], "n").select("n"), [(n,) for n in range(1, 56)]
    )


def test_skewed_group_is_partitioned_evenly(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 997) AS g", "id * id AS place"
    )
    partition_sizes_df = (
        RangePartitioner(df, ["g"], ["place"]).label(df).groupBy(RANGE).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 50_000


@pytest.mark.parametrize("task_rows", [5, 1000])
def test_quantiles_are_exact_despite_approximate_sketch(spark, monkeypatch, task_rows):
    monkeypatch.setattr("chemledger.scaling.groups.TASK_GROUP_ROWS", task_rows)
    rng = random.Random(2)
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(150_000)],
        "tied": [float(rng.randrange(3)) for _ in range(30_000)],
        "split": [0.0] * 20_000 + [1.0] * 20_000,
        None: [5.0],
        **{
            f"n{n}": [rng.random() for _ in range(n)]
            for n in (2, 3, 10, 100, 101, 5000, 9999)
        },
    }
    df = create_df(
        spark,
        "g string, v double",
        [(g, v) for g, values in groups.items() for v in values],
    )
    medians = [(g, statistics.median(values)) for g, values in groups.items()]
    assert_rows_equal(
        quantiles.exact_median(df, ["g"], "v", "median"), medians, tolerance=1e-15
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (
            g,
            *(
                sorted(values)[-(-p * len(values) // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for g, values in groups.items()
    ]
    assert_rows_equal(
        quantiles.exact_percentiles(df, ["g"], "v", percentiles), expected, tolerance=0
    )


def reference_components(edges) -> dict:
    adjacency, labels = defaultdict(set), {}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for start in sorted(adjacency):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = start
                frontier += adjacency[node]
    return labels


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1))
def test_local_connected_components_match_reference(edges):
    roots = components.label_components(41, *np.array(edges).T)
    assert {
        node: roots[node] for edge in edges for node in edge
    } == reference_components(edges)


def test_connected_components_of_chains_and_stars_spanning_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 1)
    chain = random.Random(3).sample(range(-(2**60), 2**60), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(600, 1200)),
        (5, 5),
    ]
    expected = [
        pair for pair in reference_components(edges).items() if pair[0] != pair[1]
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        components_df = components.connected_components(
            create_df(spark, "a bigint, b bigint", edges)
        )
    assert_rows_equal(components_df, expected)


@pytest.mark.parametrize("size", [1, 2, 6, 1500])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "_CELL_POINTS", (3, 100))
    points = np.random.default_rng(size).standard_t(2, (size, 3))
    points[: size // 3] = 0.25
    rows = [(f"p{i}", *point) for i, point in enumerate(points)]
    rows = create_df(spark, "name string, x double, y double, z double", rows)
    actual = neighbours.nearest_neighbours(rows, size, "name", "xyz", 5).collect()

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    expected = [
        (f"p{i}", rank, distance)
        for i in range(size)
        for rank, distance in enumerate(np.sort(distances[i])[1:6], 1)
    ]
    assert_rows_equal([(row.name, row.rank, row.distance) for row in actual], expected)
    assert len({(row.name, row.neighbour) for row in actual}) == len(actual)
    for row in actual:
        assert row.name != row.neighbour
        assert row.distance == pytest.approx(
            distances[int(row.name[1:]), int(row.neighbour[1:])]
        )


def test_broadcast_hint_applies_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)

    def has_broadcast_hint(row_count: int) -> bool:
        lookup_df = joins.broadcast_if_small(spark.range(row_count))
        return "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()

    assert [has_broadcast_hint(row_count) for row_count in (0, 10, 11)] == [
        True,
        True,
        False,
    ]


@pytest.fixture
def eager_skew_splitting(spark):
    """Disable automatic broadcasts and scale AQE thresholds down to a few MB of test data."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k"),
    ):
        yield


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: joins.join_groups(df, lookup_df, ["id"]),
        lambda df, lookup_df: df.join(joins.splittable(lookup_df, "id"), "id", "left"),
        lambda df, lookup_df: joins.matching(df, df, "id"),
        lambda df, lookup_df: with_properties(
            lookup_df, df.withColumnRenamed("id", "calculation_id")
        ),
    ],
    ids=["join_groups", "splittable", "matching", "with_properties"],
)
def test_skewed_join_key_is_split_across_tasks(
    spark, eager_skew_splitting, tiny_groups, join
):
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id % 999) id", "rand(1) v"
    )
    joined_df = join(df, df.groupBy("id").count())
    partition_stats = (
        joined_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("v")).collect()
    )
    assert max(row[1] for row in partition_stats) < 75_000
