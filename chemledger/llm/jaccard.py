"""An exact n-gram Jaccard similarity join, with prefix filtering under multiple token orderings.

Under any global ordering of shingles, two similar sets share a token in their prefixes. A pair
must pass that filter under every ordering before it is verified (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", 2013):

1. Identical shingle sets are deduplicated. Under a hash ordering, which needs no counts, sets whose
   prefix overlaps too little with the union of all other prefixes are pruned. This removes most.
2. The shingles of the remaining sets are counted, and their rarest-first prefixes are indexed. Sets
   that share a prefix token and pass the positional filter for their sizes become candidates.
3. Candidates must also share a prefix token under each additional hash ordering. Only the sets that
   still have a candidate are then shuffled in full and intersected.

Candidate pairs are never materialized as rows. A set is a resident (build side) of one cell, and a
visitor (probe side) of the cells in which it may have a match. Cells are split into tiles, and a
task compares a tile's visitors with its residents. A set is therefore shuffled once per tile,
however many candidates it has there, and the work for a hot token is spread across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chemledger.llm.bloom import sparse_join
from chemledger.llm.corpus import (
    broadcast_if_small,
    select_key_and_text,
    checkpoint_and_release_shuffles,
)
from chemledger.llm.leaders import keep_group_leaders
from chemledger.llm.shingles import SimilarityConfig
from chemledger.scaling.components import connected_components, label_components
from chemledger.scaling.groups import repartition_for_compute
from chemledger.scaling.joins import splittable
from chemledger.scaling.overlaps import intersection_sizes
from chemledger.scaling.pairs import VISITOR, PairBatch, assign_tiles, run_tiles

_DIGEST = ["digest_high", "digest_low"]
_MEMBER = ["cell", "node", "size", "component"]
# A component with more sets than this gets dedicated cells, which its members need not probe.
_LARGE_COMPONENT = 64
# A token is salted when its set count times its cell count exceeds this limit.
_VISITS_PER_TASK = 1 << 20
# When sizing tiles, a set counts as one extra member per this many shingles.
_SHINGLES_PER_MEMBER = 1000
_PAIRS_PER_CHUNK = 64


def similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per row, labeling each group by its minimum id.

    Groups are the connected components of the similarity graph, including singletons. They are
    exact, but pairs already known to be connected are not compared, so a large cluster of
    near-duplicates costs about one comparison per member.

    A null, empty or blank text has no shingles and matches nothing. Duplicate rows each get a
    result, and rows that share only an id are treated separately. A group's id is null only if all
    its ids are null. Other columns are ignored, and long texts are not truncated.
    """
    return _assign_groups(docs, similarity).select(
        "key.doc_id", expr("size AS n_shingles"), expr("leader.doc_id AS component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row from each of the ``similarity_groups``, preserving all columns.

    The row with the minimum id is kept. Ties, such as duplicate rows, are broken by hashes of the
    text and of the other columns, so the result is deterministic.
    """
    return keep_group_leaders(docs, _assign_groups(docs, similarity))


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Returns (first_id, second_id, jaccard) and (doc_id, representative_id), where a set is
    represented by its minimum id. The number of pairs can be quadratic; ``similarity_groups``
    avoids that. Edge cases such as nulls and duplicates are handled the same way in both.
    """
    members, sets = _build_candidate_sets(docs, similarity)
    postings = _rarest_first_postings(sets, similarity).withColumn(
        "component", col("node")
    )
    candidates = _cross_component_candidates(postings)
    schema = "a bigint, b bigint, jaccard double"
    links = _verify_candidates(candidates, sets, similarity, _emit_all_links, schema)
    for side in "ab":
        links = links.join(sets.select("node", "key").toDF(side, f"{side}_key"), side)
    pairs = links.select(
        least("a_key", "b_key")["doc_id"].alias("first_id"),
        greatest("a_key", "b_key")["doc_id"].alias("second_id"),
        "jaccard",
    )
    assignments = _with_leaders(
        members, _select_representatives(members).withColumnRenamed("key", "leader")
    )
    return pairs, assignments.select(
        "key.doc_id", col("leader.doc_id").alias("representative_id")
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (key, size, leader) per row, where ``leader`` is the minimum key in its group."""
    members, sets = _build_candidate_sets(docs, similarity)
    nodes = _with_components(
        sets.select("node", "key", *_DIGEST), _find_components(sets, similarity)
    )
    min_keys = nodes.groupBy("component").agg(F.min("key").alias("key"))
    component_keys = nodes.drop("key").join(
        splittable(min_keys, "component"), "component"
    )
    member_keys = members.filter("size > 0").select("key", *_DIGEST)
    leader_candidates = member_keys.union(component_keys.select("key", *_DIGEST))
    return _with_leaders(
        members, leader_candidates.groupBy(*_DIGEST).agg(F.min("key").alias("leader"))
    )


def _with_leaders(members: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = members.join(splittable(leaders, _DIGEST[0]), _DIGEST, "left")
    return joined.select("key", "size", coalesce("leader", "key").alias("leader"))


def _select_representatives(members: DataFrame) -> DataFrame:
    return (
        members.filter("size > 0")
        .groupBy(*_DIGEST)
        .agg(F.min("key").alias("key"), F.min("spare").alias("spare"))
    )


def _build_candidate_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set digest and size, and the full distinct sets that may have a match."""
    texts = select_key_and_text(docs)
    summaries = texts.select("key", similarity.outline(col("text")).alias("outline"))
    summaries = checkpoint_and_release_shuffles(summaries.select("key", "outline.*"))
    members = checkpoint_and_release_shuffles(summaries.drop("prefix"))

    tokens = summaries.select(*_DIGEST, explode("prefix").alias("token"))
    token_digests = tokens.groupBy("token").agg(
        *(F.min(column).alias(column) for column in _DIGEST),
        F.max("digest_high").alias("highest"),
    )
    unshared_counts = (
        token_digests.filter("digest_high = highest").groupBy(*_DIGEST).count()
    )
    representatives = _select_representatives(members).join(
        unshared_counts, _DIGEST, "left"
    )
    candidate_keys = representatives.filter("coalesce(count, 0) <= spare").select(
        "key", *_DIGEST
    )

    candidate_texts = sparse_join(texts, candidate_keys, "key", "inner").dropDuplicates(
        ["key"]
    )
    sets = candidate_texts.select(
        "key", *_DIGEST, similarity.full_set(col("text")).alias("set")
    )
    node_id = monotonically_increasing_id().alias("node")
    return members, checkpoint_and_release_shuffles(
        sets.select(node_id, "key", *_DIGEST, "set.*")
    )


def _rarest_first_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (token, node, size, reach) for the prefix tokens that occur in more than one set.

    ``reach`` is the size of the largest matching set for which this can be the first common token.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    tokens = sets.select("node", size, "shingles").select(
        "node", "size", explode("shingles").alias("token")
    )
    shared_tokens = splittable(
        tokens.groupBy("token").count().filter("count > 1"), "token"
    )
    by_rarity = sort_array(collect_list(struct("count", "token")))["token"]
    ordered_sets = (
        tokens.join(shared_tokens, "token")
        .groupBy("node", "size")
        .agg(by_rarity.alias("shared"))
    )
    token_positions = ordered_sets.withColumn(
        "own", col("size") - F.size("shared")
    ).select("node", "size", "own", posexplode("shared").alias("place", "token"))
    size = col("size")
    position = col("own") + col("place")
    prefixes = token_positions.filter(similarity.in_prefix(size, position))
    max_match_size = similarity.reach(size, position).alias("reach")
    return checkpoint_and_release_shuffles(
        prefixes.select("token", "node", "size", max_match_size)
    )


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (node, component) for the linked sets, excluding the root of each component.

    Comparing each token's sets with one pivot connects nearly everything in linear time. All
    candidates that are still in different components are then compared too, so no link is missed.
    """

    def find_spanning_links(candidates: DataFrame) -> DataFrame:
        return checkpoint_and_release_shuffles(
            _verify_candidates(
                candidates, sets, similarity, _emit_spanning_links, "a bigint, b bigint"
            )
        )

    postings = _rarest_first_postings(sets, similarity)
    components = connected_components(find_spanning_links(_pivot_candidates(postings)))

    labeled_postings = _with_components(postings, broadcast_if_small(components))
    token_flags = labeled_postings.groupBy("token").agg(
        expr("min(component) < max(component) AS divided")
    )
    cross_component_tokens = broadcast_if_small(
        token_flags.filter("divided").select("token")
    )
    unresolved_postings = checkpoint_and_release_shuffles(
        labeled_postings.join(cross_component_tokens, "token", "left_semi")
    )
    if unresolved_postings.isEmpty():
        return components
    new_links = find_spanning_links(_cross_component_candidates(unresolved_postings))
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.union(new_links))
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _passes_size_filter() -> Column:
    return expr("a.size <= b.reach AND b.size <= a.reach")


def _pivot_candidates(postings: DataFrame) -> DataFrame:
    """Pair each posting's set with its token's pivot, the set with the fewest rarer tokens."""
    pivot_rank = struct(
        (col("reach") / col("size")).alias("earliness"), "node", "size", "reach"
    )
    pivots = (
        postings.filter("reach >= size")
        .groupBy("token")
        .agg(F.max(pivot_rank).alias("b"))
    )
    joined = postings.alias("a").join(splittable(pivots, "token"), "token")
    unpivot_expr = (
        "stack(2, a.node, a.size, true, b.node, b.size, false) AS (node, size, visits)"
    )
    pairs = joined.filter(_passes_size_filter()).filter("a.node != b.node")
    endpoints = pairs.selectExpr("b.node AS cell", unpivot_expr)
    return (
        endpoints.select("cell", "node", "size", "node", "visits")
        .toDF(*_MEMBER, VISITOR)
        .distinct()
    )


def _cross_component_candidates(postings: DataFrame) -> DataFrame:
    """Route the larger set of each cross-component candidate pair to the smaller set's cell.

    A set's cell is keyed by its most frequent token, which similar sets tend to share. For each
    token, a set is checked only against each cell's best-case bounds, pruning many sets at once.
    """
    index_postings = postings.filter("reach >= size")
    token_counts = splittable(index_postings.groupBy("token").count(), "token")
    most_frequent_token = expr("max(struct(count, token)).token AS home")
    blocking_keys = checkpoint_and_release_shuffles(
        index_postings.join(token_counts, "token")
        .groupBy("node", "component")
        .agg(most_frequent_token)
    )
    large_components = (
        blocking_keys.groupBy("component")
        .count()
        .filter(col("count") > _LARGE_COMPONENT)
    )
    cell = xxhash64("home", when(isnotnull("count"), col("component"))).alias("cell")
    cells = blocking_keys.join(
        splittable(large_components, "component"), "component", "left"
    ).select("node", cell)
    residents = checkpoint_and_release_shuffles(index_postings.join(cells, "node"))
    cell_bounds = residents.groupBy("token", "cell").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        expr("if(min(component) = max(component), min(component), NULL) AS component"),
    )
    should_probe = expr("b.size <= a.size AND a.component IS DISTINCT FROM b.component")
    probes = _salted_join_on_token(
        postings, checkpoint_and_release_shuffles(cell_bounds)
    ).filter(_passes_size_filter() & should_probe)
    visitors = probes.select("b.cell", "a.node", "a.size", "a.component", lit(True))
    return (
        residents.select(*_MEMBER, lit(False).alias(VISITOR)).union(visitors).distinct()
    )


def _salted_join_on_token(postings: DataFrame, cells: DataFrame) -> DataFrame:
    """Join postings (``a``) to cells (``b``), salting for output skew that Spark cannot detect."""
    tagged_tokens = postings.selectExpr("token", "true AS is_set").union(
        cells.selectExpr("token", "false")
    )
    n_salts = expr(
        f"ceil(count_if(is_set) / {_VISITS_PER_TASK} * count_if(NOT is_set))"
    )
    hot_tokens = broadcast_if_small(
        tagged_tokens.groupBy("token").agg(n_salts.alias("salts")).filter("salts > 1")
    )
    a, b = (
        side.join(hot_tokens, "token", "left").fillna({"salts": 1})
        for side in (postings, cells)
    )
    a = repartition_for_compute(
        a.withColumn("salt", expr("pmod(xxhash64(node), salts)")), "token", "salt"
    )
    b = repartition_for_compute(
        b.withColumn("salt", expr("explode(sequence(0, salts - 1))")), "token", "salt"
    )
    return a.alias("a").join(b.alias("b").hint("merge"), ["token", "salt"])


def _verify_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    emit_links: Callable,
    schema: str,
) -> DataFrame:
    """Tile the candidates, apply the prefix filter, and verify the rest with ``emit_links``."""

    def run_kernel(
        tiles: DataFrame, column: str, kernel: Callable, output_schema: str
    ) -> DataFrame:
        required_nodes = broadcast_if_small(tiles.select("node").distinct())
        payloads = repartition_for_compute(
            sets.join(required_nodes, "node", "left_semi").select("node", column),
            "node",
        )
        enriched_tiles = repartition_for_compute(tiles, "node").join(
            payloads.hint("merge"), "node"
        )
        task = partial(kernel, similarity)
        return run_tiles(
            enriched_tiles, ["cell"], "node", task, output_schema, _PAIRS_PER_CHUNK
        )

    weight = f"1 + size / {_SHINGLES_PER_MEMBER}"
    tiles = assign_tiles(
        checkpoint_and_release_shuffles(candidates),
        ["cell"],
        "node",
        among_residents=False,
        weight=weight,
    )
    tiles = checkpoint_and_release_shuffles(tiles)
    filtered_tiles = checkpoint_and_release_shuffles(
        run_kernel(tiles, "prefixes", _prefix_filter, tiles.schema.toNullable().toDDL())
    )
    return run_kernel(filtered_tiles, "shingles", emit_links, schema)


def _prefix_filter(
    similarity: SimilarityConfig, chunks: Iterator[PairBatch]
) -> Iterator[dict]:
    """Yield the sets that share a prefix token with some candidate under every hash ordering."""
    for chunk in chunks:
        residents, visitors = chunk.residents_and_visitors()
        is_candidate = _candidate_mask(similarity, visitors, residents)
        for order in range(similarity.hash_orders):
            prefixes = (
                pc.list_element(side["prefixes"], order)
                for side in (visitors, residents)
            )
            is_candidate &= intersection_sizes(*prefixes) > 0
        for batch in (
            visitors.filter(is_candidate.any(1)),
            residents.filter(is_candidate.any(0)),
        ):
            yield dict(zip(batch.schema.names, batch.columns))


def _candidate_mask(
    similarity: SimilarityConfig, a: pa.RecordBatch, b: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of the same-tile, cross-component pairs that pass the size filter."""
    is_comparable = _apply_pairwise(np.equal, "unit", a, b) & _apply_pairwise(
        np.not_equal, "component", a, b
    )
    min_size, max_size = (
        _apply_pairwise(ufunc, "size", a, b) for ufunc in (np.minimum, np.maximum)
    )
    return is_comparable & (100 * min_size >= similarity.percent * max_size)


def _apply_pairwise(
    ufunc: np.ufunc, column: str, a: pa.RecordBatch, b: pa.RecordBatch
) -> np.ndarray:
    return ufunc.outer(a[column].to_numpy(), b[column].to_numpy())


def _find_links(
    similarity: SimilarityConfig, chunk: PairBatch
) -> tuple[dict, dict, np.ndarray]:
    """Return the visitor, resident and Jaccard similarity of every link in a batch of tiles."""
    residents, visitors = chunk.residents_and_visitors()
    intersection = intersection_sizes(visitors["shingles"], residents["shingles"])
    union = _apply_pairwise(np.add, "size", visitors, residents) - intersection
    is_match = _candidate_mask(similarity, visitors, residents)
    is_match &= 100 * intersection >= similarity.percent * union
    a, b = (
        {name: side[name].to_numpy()[indices] for name in _MEMBER}
        for side, indices in zip((visitors, residents), np.nonzero(is_match))
    )
    return a, b, intersection[is_match] / union[is_match]


def _emit_all_links(
    similarity: SimilarityConfig, chunks: Iterator[PairBatch]
) -> Iterator[dict]:
    """Yield each link once, in the direction where the visitor has the greater (size, node)."""
    for a, b, jaccard in map(partial(_find_links, similarity), chunks):
        is_canonical = np.where(
            a["size"] == b["size"], a["node"] > b["node"], a["size"] > b["size"]
        )
        yield {
            "a": a["node"][is_canonical],
            "b": b["node"][is_canonical],
            "jaccard": jaccard[is_canonical],
        }


def _emit_spanning_links(
    similarity: SimilarityConfig, chunks: Iterator[PairBatch]
) -> Iterator[dict]:
    """Yield a minimal set of links between components that preserves each batch's connectivity."""
    for a, b, _ in map(partial(_find_links, similarity), chunks):
        component_ids, endpoints = np.unique(
            np.append(a["component"], b["component"]), return_inverse=True
        )
        roots = component_ids[
            label_components(len(component_ids), *np.split(endpoints, 2))
        ]
        yield {
            "a": component_ids[component_ids != roots],
            "b": roots[component_ids != roots],
        }
