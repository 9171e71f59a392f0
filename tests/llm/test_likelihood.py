from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from chemledger.llm import likelihood
from chemledger.llm.likelihood import train_masked_model
from chemledger.llm.queries import likelihood_report
from chemledger.llm.window_network import RankTree, WindowNetwork
from tests.helpers import assert_rows_equal, data_dir
from tests.llm.corpora import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_ROWS,
    create_docs_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

SMALL_NETWORK = WindowNetwork(n_rows=16, radius=2, width=8)
TOKEN_COUNTS = np.array([900, 50, 50, *[7] * 15, *[1] * 20])
RANK_TREE = RankTree.of(np.array([900, 50, 7, 1]), np.array([1, 2, 15, 19]))
PUNCTUATION = re.escape(string.punctuation)


def cyclic_sequence_text(start: int, length: int) -> str:
    return " ".join(f"n{(start + i) % 16}" for i in range(length))


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        rf"[{PUNCTUATION}]+|[^{PUNCTUATION} \t-\r]+",
        (text or "").translate(ASCII_LOWERCASE_MAP),
    )


def brute_force(corpus, rows, model) -> list[tuple]:
    """Compute reference scores by recounting and ranking tokens, then traversing the tree per token."""
    network = model.predictor.network
    weights = model.predictor.weights.astype(float)
    embeddings, node_vectors, projection = np.split(
        weights, [network.n_rows, 2 * network.n_rows]
    )
    counts = Counter(token for _, text in corpus for token in tokenize(text))
    by_hash = sorted(
        counts, key=lambda token: xxhash.xxh3_64_intdigest(token.encode()) ^ 2**63
    )
    by_frequency = sorted(by_hash, key=lambda token: -counts[token])
    ranks = {token: rank for rank, token in enumerate(by_frequency, 1)}
    cum_counts = np.cumsum([0, 0, *(counts[token] for token in by_frequency), 1])
    rank_to_row = network.rows(np.arange(len(cum_counts)))

    def log_probability(rank: int, context: list[int]) -> float:
        hidden = np.tanh(embeddings[rank_to_row[context]].ravel() @ projection)
        low, high, total = 1, 2**64, 0.0
        while high - low > 1:
            split = math.isqrt(low * high) if high > 2 * low else (low + high) // 2
            left, right = np.diff(
                [
                    cum_counts[min(bound, len(cum_counts) - 1)]
                    for bound in (low, split, high)
                ]
            )
            if right:
                right *= math.exp(node_vectors[rank_to_row[split]] @ hidden)
            total += math.log((right if rank >= split else left) / (left + right))
            low, high = (split, high) if rank >= split else (low, split)
        return total

    def score_text(text) -> tuple:
        padded_ranks = [
            0,
            0,
            *(ranks.get(token, len(ranks) + 1) for token in tokenize(text)),
            0,
            0,
        ]
        windows = [padded_ranks[pos : pos + 5] for pos in range(len(padded_ranks) - 4)]
        total = float(sum(log_probability(window.pop(2), window) for window in windows))
        return len(windows), total, math.exp(-total / len(windows)) if windows else None

    return [(doc_id, *score_text(text)) for doc_id, text in rows]


def small_network_paths(ranks):
    return RANK_TREE.paths(ranks, SMALL_NETWORK.rows)


@pytest.fixture(scope="module")
def weights():
    return np.random.default_rng(0).normal(
        0, 0.5, SMALL_NETWORK.initial_weights().shape
    )


def test_probabilities_sum_to_one_and_start_at_unigram_frequencies(weights):
    context = np.tile([3, 9, 1, 15], (38, 1))
    paths = small_network_paths(np.arange(1, 39))
    assert np.exp(
        SMALL_NETWORK.log_probabilities(weights, context, paths)
    ).sum() == pytest.approx(1)
    initial_probs = np.exp(
        SMALL_NETWORK.log_probabilities(SMALL_NETWORK.initial_weights(), context, paths)
    )
    assert initial_probs == pytest.approx(TOKEN_COUNTS / TOKEN_COUNTS.sum(), rel=1e-4)


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    context = rng.integers(0, 14, (40, 4))
    paths = small_network_paths(rng.integers(1, 39, 40))

    def log_likelihood(step):
        return SMALL_NETWORK.log_probabilities(
            weights + step.reshape(weights.shape), context, paths
        ).sum()

    numerical_gradient = [
        (log_likelihood(step) - log_likelihood(-step)) / 2e-5
        for step in 1e-5 * np.eye(weights.size)
    ]
    row_indices, row_gradients = SMALL_NETWORK.gradient(weights, context, paths)
    gradient = np.zeros_like(weights)
    gradient[row_indices] = row_gradients
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_learns_word_order(spark):
    docs = create_docs_df(
        spark, [(i, cyclic_sequence_text(i, 2000)) for i in range(160)]
    )
    model = train_masked_model(docs, WindowNetwork(64, 2, 8))
    words = cyclic_sequence_text(3, 200).split()
    rows = [(1, " ".join(words)), (2, " ".join(random.Random(0).sample(words, 200)))]
    ordered, shuffled = (
        model.score(create_docs_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert ordered.perplexity < 3 and shuffled.perplexity > 16


def test_trains_on_edge_cases_and_scores_tokens_within_document_boundaries(spark):
    corpus = [
        *EDGE_CASE_ROWS,
        *[(20, "N1 n2?!n9")] * 2,
        (21, cyclic_sequence_text(0, 10**6)),
        (22, random_text(0, 300)),
    ]
    model = train_masked_model(
        with_conflicting_columns(create_docs_df(spark, corpus)), SMALL_NETWORK
    )
    scored_df = model.score()
    short_rows = [row for row in corpus if row[0] != 21]
    assert_rows_equal(
        scored_df.filter("doc_id = 21").select("n_tokens"), [(1_000_000,)]
    )
    assert_rows_equal(
        scored_df.filter("NOT doc_id <=> 21"),
        brute_force(corpus, short_rows, model),
        1e-4,
    )
    eval_rows = [*EDGE_CASE_ROWS, (30, "n1 never-met n3")]
    result = model.score(with_conflicting_columns(create_docs_df(spark, eval_rows)))
    assert_rows_equal(result, brute_force(corpus, eval_rows, model), 1e-4)


def test_context_distinguishes_rare_words_with_equal_frequency(spark):
    network = WindowNetwork(n_rows=256)
    phrases = ["a ripe quince fell down", "the old tugboat sailed off"]
    rows = [
        (i, f"{random_text(i, 400, vocabulary=300)} {phrases[i % 2]}")
        for i in range(400)
    ]
    model = train_masked_model(create_docs_df(spark, rows), network, mask_rate=0.5)
    swapped = ["a ripe tugboat fell down", "the old quince sailed off"]
    scores = model.score(
        create_docs_df(spark, list(enumerate(phrases + swapped)))
    ).orderBy("doc_id")
    original_a, original_b, swapped_a, swapped_b = (
        row.log_likelihood for row in scores.collect()
    )
    assert original_a > swapped_a + 1 and original_b > swapped_b + 1


def test_scores_are_independent_of_partitioning_and_row_order(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "LOT_BYTES", 20_000)
    monkeypatch.setattr(likelihood, "LOTS_PER_SHARD", 2)
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    layouts = create_docs_df(spark, rows, partitions=1), create_docs_df(
        spark, rows[::-1], partitions=16
    )
    assert_rows_equal(
        *(train_masked_model(docs).score() for docs in layouts), tolerance=1e-6
    )


def test_empty_training_corpus_gives_perplexity_of_one(spark):
    empty_model = train_masked_model(create_docs_df(spark, []), SMALL_NETWORK)
    assert (
        empty_model.score().collect()
        == empty_model.score(create_docs_df(spark, [])).collect()
        == []
    )
    assert_rows_equal(
        empty_model.score(create_docs_df(spark, [(1, "a")])).select("perplexity"),
        [(1.0,)],
    )


def test_context_improves_held_out_likelihood(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    train_df = docs.filter("doc_id % 5 > 0")
    held_out_df = docs.filter("doc_id % 5 = 0")
    baseline, with_context = (
        train_masked_model(train_df, passes=passes)
        .score(held_out_df)
        .selectExpr("sum(log_likelihood) / sum(n_tokens)")
        .first()[0]
        for passes in (0, 4)
    )
    assert with_context > baseline + 0.2


def test_report_scores_every_document(spark):
    corpus = read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    report = {
        row.doc_id: row
        for row in likelihood_report(spark, data_dir("sf0.001")).collect()
    }
    assert len(report) == 200 and all(
        row.perplexity > 1 for row in report.values() if row.n_tokens
    )
    expected = brute_force(
        corpus, corpus[:30], train_masked_model(create_docs_df(spark, corpus))
    )
    assert_rows_equal([report[doc_id] for doc_id, _ in corpus[:30]], expected, 1e-4)
