"""Exact k-nearest-neighbour search for every point in a low-dimensional space.

A k-d tree built on a sample partitions the space into cells with similar point counts. Each point
first searches its own cell, then searches only the other cells that are closer than the farthest
neighbour found there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, lit, row_number, xxhash64

from chemledger.scaling.pairs import expand_index_ranges
from chemledger.session import materialize, get_shuffle_partitions

# Maximum jitter added to coordinates during the search, so that duplicate points can be split
# across cells. Reported distances use the original coordinates.
_JITTER = 1e-10
_CELL_POINTS = (2_000, 100_000)
_MAX_DEPTH = 16
_SAMPLES_PER_CELL = 32
_LEAF_POINTS = 16
_QUERIES_PER_STEP = 4096


class KdTree:
    """A k-d tree of median splits on the widest axis; node i has children 2i and 2i + 1."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = min(depth, max(len(points), 1).bit_length() - 1)
        self.axis = np.zeros(1 << self.depth, dtype=np.int64)
        self.cut = np.zeros(1 << self.depth)
        for level in range(self.depth):
            n_nodes = 1 << level
            offsets = np.arange(2 * n_nodes + 1) * len(points) // (2 * n_nodes)
            starts, median_idx = offsets[:-1:2], offsets[1::2]
            widths = np.maximum.reduceat(points, starts) - np.minimum.reduceat(
                points, starts
            )
            axis = self.axis[n_nodes : 2 * n_nodes] = widths.argmax(axis=1)
            node = np.repeat(np.arange(n_nodes), np.diff(offsets[::2]))
            points = points[
                np.lexsort((points[np.arange(len(points)), axis[node]], node))
            ]
            self.cut[n_nodes : 2 * n_nodes] = points[median_idx, axis]

    def reached(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) indices for every leaf that may be within a point's radius."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            delta = points[point_idx, self.axis[node]] - self.cut[node]
            left = delta < radius[point_idx]
            right = delta >= -radius[point_idx]
            selected, side = np.nonzero(np.stack([left, right], axis=1))
            point_idx = point_idx[selected]
            node = 2 * node[selected] + side
        return point_idx, node - (1 << self.depth)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        return self.reached(points, np.zeros(len(points)))[1]


def nearest_neighbours(
    points: DataFrame, size: int, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return (key, rank, neighbour, distance) for each point's ``k`` nearest other points.

    ``size`` is the number of points. Coordinates should be of order one. ``points`` is scanned
    twice, so it should be cheap to read.
    """
    jittered = (col(a) + xxhash64(key, lit(a)) * (_JITTER / 2**63) for a in axes)
    coords_df = points.select(
        col(key).alias("key"), array(*axes).alias("point"), array(*jittered).alias("at")
    )
    tree = _build_kd_tree(coords_df, size)
    key_type = points.schema[key].dataType.simpleString()
    location_fields = "point array<double>, at array<double>, cell bigint"
    point_schema = f"key {key_type}, {location_fields}"
    match_schema = (
        f"key {key_type}, neighbours array<{key_type}>, distances array<double>"
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(tree.home(_to_matrix(batch["at"])))
            )

    def search_own_cell(cell: pa.Table) -> pa.Table:
        matches, radius = _find_k_nearest(cell, cell, k + 1)
        return pa.table(
            dict(zip(cell.column_names, cell.columns)) | matches | {"radius": radius}
        )

    def replicate_to_nearby_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point_idx, cell = tree.reached(
                _to_matrix(batch["at"]), batch["radius"].to_numpy()
            )
            is_other_cell = cell != batch["cell"].to_numpy()[point_idx]
            replicas = batch.select(["key", "point", "at"]).take(
                point_idx[is_other_cell]
            )
            yield replicas.append_column("cell", pa.array(cell[is_other_cell]))

    def search_nearby_cell(cell: pa.Table) -> pa.Table:
        is_replica = cell["visiting"].to_numpy()
        return pa.table(
            _find_k_nearest(cell.filter(is_replica), cell.filter(~is_replica), k)[0]
        )

    own_cell_matches = materialize(
        coords_df.mapInArrow(assign_cells, point_schema)
        .groupBy("cell")
        .applyInArrow(
            search_own_cell, f"{match_schema}, {location_fields}, radius double"
        )
    )
    cell_points = own_cell_matches.select("key", "point", "at", "cell", "radius")
    cross_cell_matches = (
        cell_points.mapInArrow(replicate_to_nearby_cells, point_schema)
        .withColumn("visiting", lit(True))
        .unionByName(cell_points.drop("radius").withColumn("visiting", lit(False)))
        .groupBy("cell")
        .applyInArrow(search_nearby_cell, match_schema)
    )
    by_distance = Window.partitionBy("key").orderBy("distance", "neighbour")
    return (
        cross_cell_matches.unionByName(
            own_cell_matches.select(cross_cell_matches.columns)
        )
        .selectExpr(
            "key", "inline(arrays_zip(neighbours, distances)) AS (neighbour, distance)"
        )
        .filter("neighbour != key")
        .withColumn("rank", row_number().over(by_distance))
        .filter(col("rank") <= k)
        .select(col("key").alias(key), "rank", "neighbour", "distance")
    )


def _build_kd_tree(coords_df: DataFrame, size: int) -> KdTree:
    min_points, max_points = _CELL_POINTS
    n_cells = max(
        min(size / min_points, 4 * get_shuffle_partitions(coords_df.sparkSession)),
        size / max_points,
        2,
    )
    depth = min(math.ceil(math.log2(n_cells)), _MAX_DEPTH)
    fraction = min(1.0, (_SAMPLES_PER_CELL << depth) / max(size, 1))
    sample = coords_df.select("at").sample(fraction, seed=0).toArrow()
    return KdTree(_to_matrix(sample["at"]), depth)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _find_k_nearest(
    queries: pa.Table, points: pa.Table, k: int
) -> tuple[dict, np.ndarray]:
    """Return each query's ``k`` nearest points and the k-th distance (inf if fewer exist)."""
    query_idx, point_idx, radius = _search(
        _to_matrix(queries["at"]), _to_matrix(points["at"]), k
    )
    deltas = _to_matrix(queries["point"].take(query_idx)) - _to_matrix(
        points["point"].take(point_idx)
    )
    offsets = np.searchsorted(query_idx, np.arange(queries.num_rows + 1))
    keys = points["key"].take(point_idx).combine_chunks()
    matches = {
        "key": queries["key"],
        "neighbours": pa.ListArray.from_arrays(offsets, keys),
        "distances": pa.ListArray.from_arrays(offsets, np.linalg.norm(deltas, axis=1)),
    }
    return matches, radius


def _search(queries: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Run the same two-phase search within a task, over the leaves of a local k-d tree."""
    tree = KdTree(points, max(len(points) // max(_LEAF_POINTS, k), 1).bit_length() - 1)
    leaf = tree.home(points)
    by_leaf = np.argsort(leaf, kind="stable")
    offsets = np.searchsorted(leaf[by_leaf], np.arange((1 << tree.depth) + 1))

    def search_leaves(
        batch: np.ndarray, search_radius: np.ndarray, max_distance: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        query_idx, leaves = tree.reached(batch, search_radius)
        probe_idx, position = expand_index_ranges(offsets[leaves], offsets[leaves + 1])
        query_idx = query_idx[probe_idx]
        point_idx = by_leaf[position]
        distance = np.linalg.norm(batch[query_idx] - points[point_idx], axis=1)
        hits = np.flatnonzero(distance <= max_distance[query_idx])
        hits = hits[np.lexsort((distance[hits], query_idx[hits]))]
        rank = np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits])
        radius = np.full(len(batch), np.inf)
        radius[query_idx[hits[rank == k - 1]]] = distance[hits[rank == k - 1]]
        return query_idx[hits[rank < k]], point_idx[hits[rank < k]], radius

    results = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
    for begin in range(0, len(queries), _QUERIES_PER_STEP):
        batch = queries[begin : begin + _QUERIES_PER_STEP]
        search_radius = search_leaves(
            batch, np.zeros(len(batch)), np.full(len(batch), np.inf)
        )[2]
        query_idx, point_idx, radius = search_leaves(
            batch, search_radius, search_radius
        )
        results.append((query_idx + begin, point_idx, radius))
    return tuple(np.concatenate(parts) for parts in zip(*results))
