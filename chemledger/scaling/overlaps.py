"""Comparing sets of 64-bit features inside tasks, many against many."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, pmod, size, struct

from chemledger.scaling.set_index import find_nearest_in_tile
from chemledger.session import materialize

_CELLS_AT_ONCE = 1 << 21
# A block has about this many features, some 25 megabytes.
BLOCK_FEATURES = 3_000_000
_FEATURES_WORTH_A_TASK = 300_000
# A set looks under its two rarest features, and then under the rest.
_PROBES = (range(2), range(2, 2**31))
_MATCHES = "id bigint, match bigint, similarity double"


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """How many features each left set shares with each right one.

    It is a product of two tables of zeros and ones, over just the features that both sides have,
    and a bounded number of those at a time.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    shared = np.logical_and(
        *(np.bincount(c, minlength=len(encoded.dictionary)) for c in codes)
    )
    numbers = np.cumsum(shared) - 1
    n_shared = int(shared.sum())
    sides = []
    for sets, features in zip((left, right), codes):
        rows = np.repeat(np.arange(len(sets)), set_sizes(sets))
        sides.append(
            (len(sets), rows[shared[features]], numbers[features[shared[features]]])
        )
    counts = np.zeros((len(left), len(right)), np.int64)
    width = max(_CELLS_AT_ONCE // max(len(left), len(right), 1), 1)
    for start in range(0, n_shared, width):
        a, b = (
            _incidence_matrix(*side, start, min(width, n_shared - start))
            for side in sides
        )
        counts += (a @ b.T).astype(np.int64)
    return counts


def set_sizes(sets: pa.ListArray) -> np.ndarray:
    """The number of features of each set."""
    return pc.list_value_length(sets).to_numpy().astype(np.int64)


def best_jaccard_matches(
    queries: DataFrame, known: DataFrame, floor: float
) -> DataFrame:
    """(id, match, similarity): each query's known set of the greatest Jaccard similarity, exactly.

    Both sides are distinct (id, features) with sorted features, and are read several times. A query
    whose best is below ``floor`` gets no row, and of equally good sets any may be named.

    Both sides are written as blocks of bounded size. Every two blocks form a tile, whose task reads
    them and indexes the known sets by feature. So what is shuffled and written grows in step with
    the sets, however many share a feature, and no pair of sets ever becomes a row.

    Features are ordered by rarity. The later the first one that two sets share, the less alike they
    can be. So a query looks under its rare features in all tiles first, and goes on to more common
    ones only while a set that it first meets there could beat its best.
    """
    if not 0 < floor <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1")
    queries, known = (
        sets.select("id", "features").filter("size(features) > 0")
        for sets in (queries, known)
    )
    equal = queries.join(known.withColumnRenamed("id", "match"), "features")
    best = materialize(equal.selectExpr("id", "match", "1D AS similarity"))
    unmatched = materialize(queries.join(best, "id", "left_anti"))
    if unmatched.isEmpty():
        return best
    n_blocks = math.ceil(_count_features(known) / BLOCK_FEATURES)
    if not n_blocks:
        return best
    blocks = _blocks(known, n_blocks, "known")
    n_asked = _count_features(unmatched)
    cores = known.sparkSession.sparkContext.defaultParallelism
    for_all_cores = min(cores / n_blocks, n_asked / _FEATURES_WORTH_A_TASK)
    n_lots = math.ceil(max(n_asked / BLOCK_FEATURES, for_all_cores))
    for places in _PROBES:
        due = unmatched.join(best.drop("match"), "id", "left")
        lots = _blocks(
            due.fillna({"similarity": math.nextafter(floor, 0)}), n_lots, "queries"
        )
        tiles = blocks.crossJoin(lots.hint("shuffle_replicate_nl"))
        found = tiles.mapInArrow(partial(_best_match_kernel, places), _MATCHES)
        best = (
            best.union(found)
            .groupBy("id")
            .agg(expr("max(struct(similarity, match)) AS best"))
        )
        best = materialize(best.select("id", "best.match", "best.similarity"))
    return best


def _incidence_matrix(
    n: int, rows: np.ndarray, columns: np.ndarray, start: int, width: int
) -> np.ndarray:
    table = np.zeros((n, width), np.float32)
    inside = (columns >= start) & (columns < start + width)
    table[rows[inside], columns[inside] - start] = 1
    return table


def _count_features(sets: DataFrame) -> int:
    return sets.agg(F.sum(size("features"))).first()[0] or 0


def _blocks(sets: DataFrame, n_blocks: int, name: str) -> DataFrame:
    """One row, in a partition of its own, for each block of the sets."""
    dealt = sets.withColumn("block", pmod(F.hash("id"), lit(n_blocks)))
    blocks = dealt.repartitionById(n_blocks, "block").groupBy("block")
    return materialize(
        blocks.agg(collect_list(struct(*sets.columns)).alias(name)).select(name)
    )


def _best_match_kernel(
    places: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        for block, lot in zip(tiles["known"], tiles["queries"]):
            known_ids, sets = block.values.flatten()
            ids, queries, to_beat = lot.values.flatten()
            match, alike = find_nearest_in_tile(
                queries, sets, to_beat.to_numpy(), places
            )
            better = match >= 0
            found = [
                ids.filter(better),
                known_ids.take(match[better]),
                pa.array(alike[better]),
            ]
            yield pa.record_batch(found, names=["id", "match", "similarity"])
