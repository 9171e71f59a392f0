"""Near-duplicate detection with SimHash and an inverted index on (position, byte).

Each fingerprint bit is a majority vote over a text's shingle hashes (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). Two fingerprints within Hamming distance k
match in at least 8 - k of their eight bytes, so the index has one bucket per (position, byte).
Within a bucket, pairs with enough matching bytes are verified by exact Hamming distance. Candidate
pairs are never materialized as rows.

Three optimizations avoid quadratic growth in the corpus size without losing any matches:

- A pair's n-th matching byte is among its first k + n bytes, so an oversized bucket is repeatedly
  split on an additional position until its members share all 8 - k bytes.
- A bucket that is still oversized is a cluster of near-duplicates. Comparing within random blocks
  connects most of its members.
- Only members outside its largest component are then compared with the whole bucket, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chemledger.llm.batches import map_texts
from chemledger.llm.bloom import sparse_join
from chemledger.llm.corpus import (
    broadcast_if_small,
    select_key_and_text,
    checkpoint_and_release_shuffles,
)
from chemledger.llm.leaders import keep_group_leaders
from chemledger.scaling.components import connected_components, label_components
from chemledger.scaling.joins import splittable
from chemledger.scaling.pairs import VISITOR, PairBatch, map_groups, map_tiles
from chemledger.session import configure

# Buckets (posting lists) with more fingerprints than this are split.
LIST_LIMIT = 256
_BYTES = 8
_SEED = 42
_SHINGLES_AT_ONCE = 1 << 15
_LINKS = "a bigint, b bigint"


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint as a signed 64-bit integer, or 0 for null or blank text.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all words of a shorter text. Repeated shingles count each
    time. A bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties give 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has one word or more")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "bigint")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, labeling each group by its minimum id.

    Fingerprints within Hamming distance ``max_bits`` are grouped transitively. Null, empty and
    blank texts all have fingerprint 0 and form one group. Duplicate rows are preserved, and rows
    that share only an id are evaluated independently. ``component_id`` is null only if every id in
    the group is null. Other columns are ignored, and long texts are not truncated.
    """
    configure(docs.sparkSession)
    doc_nodes = checkpoint_and_release_shuffles(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("node"))
    )
    nodes = doc_nodes.groupBy("node").agg(
        F.min("doc_id").alias("least"), count("*").alias("n")
    )
    nodes = checkpoint_and_release_shuffles(nodes)
    labeled = _with_components(
        nodes, find_fingerprint_components(nodes.select("node"), max_bits)
    )
    groups = labeled.groupBy("component").agg(
        F.min("least").alias("leader"), F.sum("n").alias("n")
    )
    leaders = labeled.join(splittable(groups.filter("n > 1"), "component"), "component")
    return sparse_join(
        doc_nodes, leaders.select("node", "leader"), "node", "left"
    ).selectExpr(
        "doc_id", "node AS fingerprint", "coalesce(leader, doc_id) AS component_id"
    )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Deduplicate to one row per ``simhash_groups`` group, preserving all columns.

    The row with the minimum id is kept, nulls last. Ties, such as duplicate rows, are broken by
    hashes of the text and the other columns. All texts with no words collapse to one row.
    """
    groups = simhash_groups(
        select_key_and_text(docs).toDF("doc_id", "text"), shingle_words, max_bits
    )
    return keep_group_leaders(
        docs, groups.selectExpr("doc_id AS key", "component_id AS leader")
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_bits: int = 4
) -> DataFrame:
    """Return the ``connected_components`` of a single column of distinct fingerprints.

    The input is scanned multiple times.
    """
    if not 0 <= max_bits < _BYTES:
        raise ValueError(
            "Linked fingerprints share a byte only if they differ in 0 to 7 bits"
        )
    small_buckets, large_buckets = _build_candidate_buckets(
        fingerprints.toDF("node"), max_bits
    )
    block_id = pmod(xxhash64("list", "node"), ceil(col("count") / LIST_LIMIT))
    blocks = small_buckets.union(
        large_buckets.select(xxhash64("list", block_id), "node")
    )
    edges = map_groups(
        blocks, "list", "node", partial(_emit_spanning_links, max_bits, "node"), _LINKS
    )
    components = connected_components(checkpoint_and_release_shuffles(edges))
    if large_buckets.isEmpty():
        return components

    labeled = _with_components(large_buckets.drop("count"), components)
    sizes = labeled.groupBy("list", "component").count().groupBy("list")
    stats = sizes.agg(
        expr("max(struct(count, component)) AS most"), count("*").alias("n")
    )
    unresolved = labeled.join(broadcast_if_small(stats.filter("n > 1")), "list").select(
        "list", "node", "component", expr("component = most.component").alias(VISITOR)
    )
    kernel = partial(_emit_spanning_links, max_bits, "component")
    cross_edges = checkpoint_and_release_shuffles(
        map_tiles(
            checkpoint_and_release_shuffles(unresolved),
            ["list"],
            "node",
            kernel,
            _LINKS,
        ).distinct()
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.union(cross_edges))
    )


def _build_candidate_buckets(
    nodes: DataFrame, max_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return (list, node) for small buckets and (list, node, count) for those still oversized."""
    n_nodes = nodes.count()
    n_required = _BYTES - max_bits
    small_buckets = []
    postings = nodes.selectExpr("node", "0L AS mask", "-1 AS position")
    for n_shared in range(1, n_required + 1):
        next_pos = explode(sequence(col("position") + 1, lit(max_bits + n_shared - 1)))
        postings = (
            postings.select("node", "mask", next_pos.alias("position"))
            .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("list", expr("xxhash64(mask, node & mask)"))
        )
        if n_shared < n_required and 2 * n_nodes > LIST_LIMIT * 256**n_shared:
            # Most buckets are oversized at this scale, so skip the count and split them all.
            continue
        large_buckets = broadcast_if_small(
            postings.groupBy("list").count().filter(f"count > {LIST_LIMIT}")
        )
        small_buckets.append(
            postings.join(large_buckets, "list", "left_anti").select("list", "node")
        )
        postings = checkpoint_and_release_shuffles(postings.join(large_buckets, "list"))
        if postings.isEmpty():
            break
    return reduce(DataFrame.union, small_buckets), postings.select(
        "list", "node", "count"
    )


def _emit_spanning_links(
    max_bits: int, label: str, chunks: Iterator[PairBatch]
) -> Iterator[dict]:
    """Yield spanning-forest edges between member labels, preserving each bucket's connectivity."""
    for pairs in chunks:
        fingerprints = pairs["node"].view(np.uint64)
        labels = pairs[label]
        diff_bits = fingerprints[pairs.first] ^ fingerprints[pairs.second]
        n_shared_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(n_shared_bytes >= _BYTES - max_bits)
        matches = candidates[np.bitwise_count(diff_bits[candidates]) <= max_bits]
        roots = labels[
            label_components(pairs.size, pairs.first[matches], pairs.second[matches])
        ]
        if (non_root := labels != roots).any():
            yield {"a": labels[non_root], "b": roots[non_root]}


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _compute_fingerprints(width: int, texts: pa.Array) -> pa.Array:
    fingerprints = (
        _compute_fingerprint(text, width)
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))


def _compute_fingerprint(text: bytes, width: int) -> bytes:
    """Compute one text's SimHash, using ASCII-only lowercasing and whitespace splitting."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(width, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
