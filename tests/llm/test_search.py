from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from chemledger.llm import corpus, search
from chemledger.llm.index_shards import Shard
from chemledger.llm.search import build_index, open_index
from tests.helpers import assert_rows_equal, create_df, count_shuffled_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    id_order,
    random_text,
    with_conflicting_columns,
    split_words,
)

QUERIES_SCHEMA = "item_id string, text string"


def brute_force(rows, queries, k=10, k1=8, b=90) -> list[tuple]:
    docs = [(i, Counter(split_words(text))) for i, text in rows if split_words(text)]
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)
    terms_by_item = defaultdict(set)
    ranked = []
    for item_id, text in queries:
        terms_by_item[item_id].update(split_words(text))

    def compute_bm25(counts: Counter, query_terms: set) -> int:
        length_norm = 100 - b + b * counts.total() * len(docs) // n_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query_terms & counts.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        hits = [
            (i, score)
            for i, counts in docs
            if (score := compute_bm25(counts, query_terms)) > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], id_order(hit[0])))
        ranked += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return ranked


def random_impacts(seed: int, n_docs: int = 400, n_terms: int = 12) -> np.ndarray:
    rng = np.random.default_rng(seed)
    has_term = rng.random((n_terms, n_docs)) < np.linspace(0.3, 0.02, n_terms)[:, None]
    return rng.integers(1, 40, (n_terms, n_docs)) * (
        has_term | np.eye(n_terms, n_docs, dtype=bool)
    )


def build_shard(impacts: np.ndarray, paired: int) -> Shard:
    terms, docs = np.nonzero(impacts)
    return Shard.of(
        np.append(0, np.cumsum(np.bincount(terms))), docs, impacts[terms, docs], paired
    )


def test_pair_list_upper_bound_is_exact_for_any_weights():
    impacts = random_impacts(0)
    shard = build_shard(impacts, paired=12)
    for terms in combinations(range(12), 2):
        for weights in ([1, 1], [1, 9], [700, 3]):
            assert (
                shard.ceilings(terms, weights)[-1]
                == (weights @ impacts[list(terms)]).max()
            )


@pytest.mark.parametrize("paired", [0, 1, 7, 99])
def test_shard_top_k_matches_exhaustive_scoring(paired):
    for seed in range(60):
        impacts = random_impacts(seed)
        rng = np.random.default_rng(seed)
        terms = rng.permutation(12)[: rng.integers(0, 13)]
        weights, k, threshold = (
            rng.integers(1, 4, len(terms)),
            seed % 7 + 1,
            seed % 3 * 60 + 1,
        )
        scores = weights @ impacts[terms]
        expected_docs = [
            doc
            for doc in np.argsort(-scores, kind="stable")[:k]
            if scores[doc] >= threshold
        ]
        top_docs, top_scores = build_shard(impacts, paired).top(
            400, terms, weights, k, threshold
        )
        assert (top_docs.tolist(), top_scores.tolist()) == (
            expected_docs,
            scores[expected_docs].tolist(),
        )


def test_pair_bounds_prune_more_posting_lists_than_single_term_bounds(monkeypatch):
    original_postings, calls = Shard.postings, []
    monkeypatch.setattr(
        Shard, "postings", lambda *args: calls.append(1) or original_postings(*args)
    )
    # The two terms never co-occur, so only the sum of their per-term maxima reaches the threshold.
    impacts = np.array([[10, 0] * 50, [0, 10] * 50])
    for paired, expected_reads in ((0, 2), (2, 0)):
        calls.clear()
        top_docs, _ = build_shard(impacts, paired).top(
            100, np.arange(2), np.ones(2, int), 1, 15
        )
        assert len(top_docs) == 0 and len(calls) == expected_reads
    term_bounds, pair_bounds = (
        build_shard(random_impacts(1), n).ceilings(range(12), [1] * 12) for n in (0, 12)
    )
    assert random_impacts(1).sum(0).max() <= pair_bounds[-1] < 0.9 * term_bounds[-1]


def test_handles_edge_cases_ties_and_long_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, random_text(0, 500_000, 50)),
        (21, "naïve café ÜBER über x_y"),
    ]
    rows += [(i, "one of many copies") for i in range(160, 100, -1)]
    queries = [
        ("a", "ONE one"),
        ("b", None),
        ("c", "unknown"),
        ("d", "Über İ y"),
        ("e", "copies"),
    ]
    queries += [
        (None, "lost its"),
        (None, "twice"),
        ("f", random_text(1, 20_000)),
        ("a", "ONE one"),
    ]
    index = build_index(with_conflicting_columns(create_docs_df(spark, rows)))
    result_df = index.search(
        create_df(spark, QUERIES_SCHEMA, queries).selectExpr(
            "*", "1 AS term", "2 AS score"
        )
    )
    assert_rows_equal(result_df, brute_force(rows, queries))
    assert index.search(create_df(spark, QUERIES_SCHEMA, [])).collect() == []


def test_multiple_shards_and_query_blocks_preserve_ranking(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK_BYTES", 3000)
    monkeypatch.setattr(search, "_SHARDS_PER_RANKING", 0.1)
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rows = [
        (i * 7919 % 40_000, f"the {random_text(i, i % 17, 5 + i % 300)}")
        for i in range(40_000)
    ]
    queries = [
        (str(i), f"the {random_text(f'item {i}', 1 + i, 400)}") for i in range(20)
    ]
    index = build_index(
        create_docs_df(spark, rows, partitions=1), k1_tenths=12, b_percent=75
    )
    assert index.shards.count() > 1
    result_df = index.search(create_df(spark, QUERIES_SCHEMA, queries), k=3)
    assert_rows_equal(result_df, brute_force(rows, queries, k=3, k1=12, b=75))


def test_pilot_search_reduces_shuffled_candidates_and_preserves_ranking(
    spark, monkeypatch
):
    rows = [(i, random_text(i, 3 + i % 40, vocabulary=300)) for i in range(4000)]
    rows += [*EDGE_CASE_ROWS, *((9000 - i, "one of many copies") for i in range(2000))]
    queries = [(str(i), random_text(f"item {i}", 6, vocabulary=300)) for i in range(40)]
    queries += [
        ("tied", "copies"),
        ("rare", "twice"),
        (None, "w7"),
        ("none", "unknown"),
    ]
    index = build_index(create_docs_df(spark, rows, partitions=32))
    queries_df = create_df(spark, QUERIES_SCHEMA, queries)
    expected = brute_force(rows, queries)
    n_weighting_rows = count_shuffled_rows(spark, lambda: index._weighted(queries_df))

    def count_shuffled_candidates() -> int:
        n_total_rows = count_shuffled_rows(
            spark, lambda: assert_rows_equal(index.search(queries_df), expected)
        )
        return n_total_rows - n_weighting_rows

    baseline = count_shuffled_candidates()
    monkeypatch.setattr(search, "PILOT_RATIO", 5)
    monkeypatch.setattr(search, "PILOT_TERMS", index.bm25.n_terms // 10)
    assert count_shuffled_candidates() < baseline / 2


def test_empty_index_returns_no_results_and_rejects_invalid_k(spark):
    queries_df = create_df(spark, QUERIES_SCHEMA, [("a", "word")])
    for rows in ([], [(1, None), (2, "?!")]):
        index = build_index(create_docs_df(spark, rows))
        assert index.search(queries_df).collect() == []
    with pytest.raises(ValueError):
        index.search(queries_df, k=0)


def test_saved_index_preserves_bm25_params_and_can_be_overwritten(spark, root):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, random_text(i, 5 + i, vocabulary=40)) for i in range(60)),
    ]
    queries = [("a", "w1 w2 w3"), ("b", "twice ONE café"), (None, "lost")]
    queries_df = create_df(spark, QUERIES_SCHEMA, queries)
    build_index(create_docs_df(spark, rows), k1_tenths=12, b_percent=75).save(root)
    assert_rows_equal(
        open_index(spark, root).search(queries_df),
        brute_force(rows, queries, k1=12, b=75),
    )
    build_index(create_docs_df(spark, [])).save(root)
    assert open_index(spark, root).search(queries_df).isEmpty()
