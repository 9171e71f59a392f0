"""Product quantization to one byte per subvector, trained with partition-local Lloyd iterations.

Each vector is split into subvectors, and each subvector is replaced by the nearest centroid in its
subspace's codebook (Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor
Search", 2011).

During training, subvectors are partitioned by an owner key: (subspace, centroid, salt). They are
summed within each partition, so a centroid update shuffles only partial sums. The next shuffle
moves only the reassigned subvectors, which become fewer with each iteration. Salting spreads a hot
centroid across many tasks. Training uses an RDD because it can merge in reassigned rows while
preserving its partitioner; a DataFrame loses its partitioning at every Python step.

All arithmetic is exact in integers, so results do not depend on partitioning or partition order.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_overlap,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    greatest,
    lit,
    when,
)

from chemledger.llm.batches import Batches, list_array, struct_array
from chemledger.llm.corpus import with_struct_fields
from chemledger.scaling.overlaps import set_sizes
from chemledger.session import configure, get_shared_dir
from chemledger.sources.filesystem import FileSystem

# Approximate upper bound on distinct vectors per owner key, regardless of skew.
OWNER_VECTORS = 1 << 20
_PARTITION_BYTES = 64 << 20
_NUMBERS_AT_ONCE = 1 << 19
_PARTS_AT_ONCE = 1024
_ROUNDS_PER_CHECKPOINT = 8

# An owner key and a batch of its subvectors as packed rows, each ending with its occurrence count.
Block = tuple[int, bytes]


@dataclass(frozen=True)
class Codebooks:
    """Codebooks in which ``entries[subspace, index]`` is a centroid, in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        """The vector dimension, including zero padding in the trailing subvectors."""
        return self.entries.shape[0] * self.entries.shape[2]

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add or replace ``code`` and its squared ``error`` in integer units, without a shuffle.

        Rows whose ``embedding`` is null or has a null or non-finite component are dropped. Ties go
        to the lowest centroid index, and short vectors are zero-padded. Both outputs are null if a
        vector exceeds the codebook dimension, its distances would overflow 64 bits, or the
        codebooks are empty. Other columns and duplicate rows are preserved.
        """
        encodable = (F.size("embedding") <= self.dimension) & lit(
            self.entries.shape[1] > 0
        )
        encodable &= _in_range(self.dimension, self.scale)
        udf_input = when(encodable, _embedding_as_doubles()).otherwise(array())
        encoded = arrow_udf(self._encode, "code binary, error bigint")(udf_input)
        return with_struct_fields(
            _filter_valid_vectors(vectors), when(encodable, encoded)
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector of doubles from its code, or return null for a null code."""
        vector = arrow_udf(self._decode, "array<double>")(coalesce(code, lit(b"")))
        return when(code.isNotNull(), vector)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new JSON file. Never overwrites, as stored codes need their original codebooks."""
        fs = FileSystem(spark, str(path))
        shape = self.entries.shape
        text = json.dumps(
            {"scale": self.scale, "shape": shape, "entries": self.entries.tolist()}
        )
        if fs.exists(str(path)) or not fs.publish_text(str(path), text):
            raise FileExistsError(f"There is a {path} already")

    def nearest(self, subspace: int, parts: np.ndarray) -> np.ndarray:
        """Return the nearest centroid index for each subvector, breaking ties by lowest index."""
        centroids, indices = self.entries[subspace], np.zeros(len(parts), np.int64)
        max_abs = max(
            int(np.abs(values).max(initial=0)) for values in (centroids, parts)
        )
        # Doubles multiply much faster, and are exact as long as all sums stay below 2 ** 53.
        centroids = centroids.astype(
            float if 3 * centroids.shape[1] * max_abs**2 < 2**53 else np.int64
        )
        doubled = 2 * centroids.T
        sq_norms = (centroids * centroids).sum(1)
        for start in range(0, len(parts), _PARTS_AT_ONCE):
            batch = slice(start, start + _PARTS_AT_ONCE)
            indices[batch] = (
                sq_norms - parts[batch].astype(centroids.dtype) @ doubled
            ).argmin(1)
        return indices

    def cut(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of scaled integer vectors, indexed by (row, subspace, component)."""
        n_parts, _, width = self.entries.shape
        batch_size = min(
            _NUMBERS_AT_ONCE // (self.dimension + 1) + 1, np.iinfo(np.int16).max
        )
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            padded = np.zeros((len(batch), self.dimension), np.int64)
            has_value = np.arange(self.dimension) < set_sizes(batch)[:, None]
            padded[has_value] = np.floor(batch.flatten().to_numpy() * self.scale)
            yield padded.reshape(len(batch), n_parts, width)

    def _encode(self, vectors: pa.Array) -> pa.Array:
        subspaces = np.arange(len(self.entries))
        encoded = []
        for parts in self.cut(vectors):
            indices = np.stack([self.nearest(s, parts[:, s]) for s in subspaces], 1)
            errors = np.square(parts - self.entries[subspaces, indices]).sum((1, 2))
            codes = pa.array(map(bytes, indices.astype(np.uint8)), pa.binary())
            encoded.append(struct_array(code=codes, error=errors))
        return pa.concat_arrays(encoded)

    def _decode(self, codes: pa.Array) -> pa.Array:
        indices = (np.frombuffer(code, np.uint8) for code in codes.to_pylist())
        vectors = [
            self.entries[np.arange(len(idx)), idx].ravel() / self.scale
            for idx in indices
        ]
        return list_array(vectors, np.float64)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load saved codebooks to decode stored codes or encode new vectors compatibly."""
    saved = json.loads(FileSystem(spark, str(path)).read_text(str(path)))
    return Codebooks(
        np.array(saved["entries"], np.int64).reshape(saved["shape"]), saved["scale"]
    )


def train_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    size: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train codebooks on every (vec_id, embedding) row that ``Codebooks.encode`` can encode.

    Each component x is quantized to floor(scale * x). Centroids are initialized from the ``size``
    rows with the smallest ids, or all rows if there are fewer; null ids sort last, and ties are
    broken by embedding. Each iteration sets a centroid to the floored mean of its subvectors and
    leaves empty clusters unchanged. Duplicate rows count each time, and other columns are ignored.
    """
    if parts < 1 or not 1 <= size <= 256 or rounds < 0 or scale < 1:
        raise ValueError(
            "Codes need a part or more, 1 to 256 entries and a positive scale"
        )
    valid_df = _filter_valid_vectors(vectors).select("vec_id", "embedding")
    n_rows, max_dimension, max_magnitude = valid_df.agg(
        count("*"), F.max(F.size("embedding")), F.max(_scaled_magnitude_bound(scale))
    ).first()
    width = math.ceil((max_dimension or 0) / parts)
    codebooks = Codebooks(np.zeros((parts, 0, width), np.int64), scale)
    valid_df = valid_df.filter(_in_range(codebooks.dimension, scale))
    seed_df = valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").limit(size)
    seeds = list(
        codebooks.cut(
            seed_df.select(_embedding_as_doubles()).toArrow()[0].combine_chunks()
        )
    )
    if not seeds:
        return codebooks
    codebooks = replace(codebooks, entries=np.concatenate(seeds).swapaxes(0, 1))
    dtype = np.dtype(np.int16 if max_magnitude < np.iinfo(np.int16).max else np.int32)
    return _run_lloyd_iterations(
        valid_df,
        n_rows,
        _CentroidPartitions(codebooks, math.ceil(n_rows / OWNER_VECTORS), dtype),
        rounds,
    )


@dataclass(frozen=True)
class _CentroidPartitions:
    """Per-partition operations on subvector blocks, using one iteration's codebooks.

    An owner key is a mixed-radix encoding of (salt, subspace, centroid).
    """

    books: Codebooks
    n_salts: int
    dtype: np.dtype

    def deal(self, batches: Batches) -> Batches:
        """Split vectors into blocks by initial owner, merging duplicates into weighted rows."""
        n_parts, size, _ = self.books.entries.shape
        for chunk in (chunk for batch in batches for chunk in self.books.cut(batch[0])):
            vectors, counts = np.unique(chunk, axis=0, return_counts=True)
            salts = (
                _hash_rows(vectors.reshape(len(vectors), self.books.dimension))
                % self.n_salts
            )
            for subspace in range(n_parts):
                centroid_ids = self.books.nearest(subspace, vectors[:, subspace])
                members = np.column_stack([vectors[:, subspace], counts])
                blocks = self._blocks(
                    (salts * n_parts + subspace) * size + centroid_ids, members
                )
                yield pa.record_batch(
                    [list(column) for column in zip(*blocks)], ["owner", "rows"]
                )

    def sums(self, blocks: Iterable[Block]) -> Iterator[tuple[int, np.ndarray]]:
        """Return the partial sum and count for each (subspace, centroid) in this partition."""
        n_parts, size, width = self.books.entries.shape
        totals = np.zeros((n_parts * size, width + 1), np.int64)
        for keys, members in self._columns(blocks):
            weighted = members.astype(np.int64)
            weighted[:, :-1] *= weighted[:, -1:]
            np.add.at(totals, keys % len(totals), weighted)
        return (
            (index, totals[index]) for index in np.flatnonzero(totals[:, -1]).tolist()
        )

    def reassign(
        self, blocks: Iterable[Block]
    ) -> Iterator[tuple[int, tuple[bool, bytes]]]:
        """Reassign subvectors to their nearest centroids, flagging blocks whose owner changed."""
        n_parts, size, _ = self.books.entries.shape
        for keys, members in self._columns(blocks):
            new_keys = keys - keys % size
            for subspace in range(n_parts):
                in_subspace = keys // size % n_parts == subspace
                new_keys[in_subspace] += self.books.nearest(
                    subspace, members[in_subspace, :-1]
                )
            for has_moved in (False, True):
                mask = (new_keys != keys) == has_moved
                for owner, rows in self._blocks(new_keys[mask], members[mask]):
                    yield owner, (has_moved, rows)

    def updated(self, sums: Iterable[tuple[int, np.ndarray]]) -> _CentroidPartitions:
        """Return a copy with centroids recomputed from the aggregated sums."""
        centroids = self.books.entries.copy()
        for index, total in sums:
            centroids[divmod(index, centroids.shape[1])] = total[:-1] // total[-1]
        return replace(self, books=replace(self.books, entries=centroids))

    def _blocks(self, keys: np.ndarray, members: np.ndarray) -> Iterator[Block]:
        order = np.argsort(keys)
        unique_keys, starts = np.unique(keys[order], return_index=True)
        groups = np.split(members[order].astype(self.dtype), starts[1:])
        return zip(unique_keys.tolist(), map(np.ndarray.tobytes, groups))

    def _columns(
        self, blocks: Iterable[Block]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Deserialize blocks in bounded batches, with an owner key and a row per subvector."""
        row_length = self.books.entries.shape[2] + 1
        blocks = iter(blocks)
        while batch := _take_bytes(blocks, _NUMBERS_AT_ONCE * self.dtype.itemsize):
            keys, payloads = zip(*batch)
            counts = [
                len(payload) // (row_length * self.dtype.itemsize)
                for payload in payloads
            ]
            members = np.frombuffer(b"".join(payloads), self.dtype).reshape(
                -1, row_length
            )
            yield np.repeat(keys, counts), members


def _run_lloyd_iterations(
    df: DataFrame, n_rows: int, state: _CentroidPartitions, rounds: int
) -> Codebooks:
    """Run k-means with cached assignments, which Spark recomputes exactly on executor loss."""
    spark = df.sparkSession
    n_bytes = n_rows * state.books.dimension * state.dtype.itemsize
    n_partitions = max(
        math.ceil(n_bytes / _PARTITION_BYTES), spark.sparkContext.defaultParallelism
    )
    blocks_df = df.select(_embedding_as_doubles()).mapInArrow(
        state.deal, "owner bigint, rows binary"
    )
    partitioned = blocks_df.rdd.map(tuple).partitionBy(n_partitions, _home)
    cached = []
    for iteration in range(rounds):
        if iteration:
            reassigned = partitioned.mapPartitions(
                state.reassign, preservesPartitioning=True
            )
            cached.append(reassigned.persist(StorageLevel.MEMORY_AND_DISK))
            if iteration % _ROUNDS_PER_CHECKPOINT == 0:
                get_shared_dir(spark)
                reassigned.checkpoint()
            partitioned = _after_migration(reassigned)
        n_reducers = math.isqrt(partitioned.getNumPartitions())
        totals = partitioned.mapPartitions(state.sums).reduceByKey(np.add, n_reducers)
        state = state.updated(totals.collect())
        if len(cached) > 1:
            cached.pop(0).unpersist()
    for rdd in cached:
        rdd.unpersist()
    return state.books


def _after_migration(judged: RDD) -> RDD:
    """Shuffle only moved blocks. Both RDDs share a partitioner, so the union preserves it."""
    moved = judged.flatMap(partial(_filter_block_by_flag, True)).mapValues(
        lambda rows: (False, rows)
    )
    combined = judged.union(moved.partitionBy(judged.getNumPartitions(), _home))
    return combined.flatMap(
        partial(_filter_block_by_flag, False), preservesPartitioning=True
    )


def _filter_block_by_flag(
    wanted: bool, block: tuple[int, tuple[bool, bytes]]
) -> list[Block]:
    owner, (has_moved, rows) = block
    return [(owner, rows)] if has_moved == wanted else []


def _home(owner: int) -> int:
    return owner * 0x9E3779B97F4A7C15 >> 32


def _hash_rows(vectors: np.ndarray) -> np.ndarray:
    """Hash each row from its values alone, so a retried task assigns the same salts."""
    factors = np.random.default_rng(0).integers(0, 2**63, vectors.shape[1]) | 1
    return (vectors @ factors) >> 24


def _take_bytes(blocks: Iterator[Block], n_bytes: int) -> list[Block]:
    batch = []
    while n_bytes > 0 and (block := next(blocks, None)):
        batch.append(block)
        n_bytes -= len(block[1])
    return batch


def _embedding_as_doubles() -> Column:
    return col("embedding").cast("array<double>")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows whose embedding is null or has a non-finite component.

    A null component makes ``arrays_overlap`` return null, so those rows are dropped too.
    """
    configure(vectors.sparkSession)
    return vectors.filter(
        ~arrays_overlap(_embedding_as_doubles(), lit([math.nan, math.inf, -math.inf]))
    )


def _scaled_magnitude_bound(scale: int) -> Column:
    return (
        greatest(
            array_max(_embedding_as_doubles()),
            -array_min(_embedding_as_doubles()),
            lit(0),
        )
        * scale
        + 1
    )


def _in_range(dimension: int, scale: int) -> Column:
    return _scaled_magnitude_bound(scale) < math.isqrt(2**61 // max(dimension, 1))
