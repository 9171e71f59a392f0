from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from chemledger.llm import corpus, jaccard
from chemledger.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from chemledger.llm.queries import near_duplicate_report
from chemledger.llm.shingles import SimilarityConfig
from chemledger.scaling.pairs import VISITOR
from tests.helpers import assert_rows_equal, data_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    id_order,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(b" ".join(words[pos : pos + width]) for pos in starts)


def links(shingle_sets, percent):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b), 1):
            intersection = len(a & b)
            if 100 * intersection >= percent * (
                union := len(a) + len(b) - intersection
            ):
                yield i, j, intersection / union


def brute_force(rows, width=5, percent=75):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = list(range(len(rows)))
    for i, j, _ in links(shingle_sets, percent):
        components = [components[i] if c == components[j] else c for c in components]
    member_ids = defaultdict(list)
    for (doc_id, _), c in zip(rows, components):
        member_ids[c].append(doc_id)
    return [
        (i, len(s), min(member_ids[c], key=id_order))
        for (i, _), s, c in zip(rows, shingle_sets, components)
    ]


def generate_near_duplicates(seed, count, vocabulary):
    """Generate rows by randomly editing earlier texts, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        random_text(f"{seed} {n}", n, vocabulary).split()
        for n in (4, 9, 20, 45, 70, 120)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            inserted = random_text(rng.random(), rng.randrange(3), vocabulary).split()
            words[pos : pos + rng.randrange(3)] = inserted
        texts.append(words)
    return list(zip(rng.sample(range(10 * count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    "width, percent, vocabulary", [(5, 75, 300), (1, 80, 60), (2, 50, 12)]
)
def test_groups_match_brute_force_near_threshold(spark, width, percent, vocabulary):
    rows = generate_near_duplicates(width, 500, vocabulary)
    result = similarity_groups(
        create_docs_df(spark, rows), SimilarityConfig(width, percent)
    )
    assert_rows_equal(result, brute_force(rows, width, percent))


def test_similarity_join_finds_all_pairs_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rows = sorted(generate_near_duplicates(7, 500, 300))
    representatives = {}
    for doc_id, text in rows:
        representatives.setdefault(shingles(text), doc_id)
    ids = list(representatives.values())
    pairs, members = similar_pairs(create_docs_df(spark, rows))
    assert_rows_equal(
        pairs,
        [
            (ids[i], ids[j], similarity)
            for i, j, similarity in links(list(representatives), 75)
        ],
    )
    assert_rows_equal(
        members,
        [(i, representatives[shingles(text)] if text else i) for i, text in rows],
    )


def test_handles_edge_cases_exact_threshold_and_long_texts(spark):
    long_text = random_text(3, 150_000)
    rows = [
        *EDGE_CASE_ROWS,
        (30, "a b c d e f g"),
        (31, "a b c d e f g h"),
        (32, "c d e f g h"),
    ]
    rows += [
        (41, long_text),
        (40, f"new start {long_text}"),
        (50, "A text that has lost its id"),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    expected = brute_force(rows)
    assert [row[2] for row in expected[-6:]] == [30, 30, 32, 40, 40, 50]
    assert_rows_equal(similarity_groups(docs), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    dropped_rows = [
        (5, "ONE"),
        (None, "a text that has lost its id"),
        rows[-5],
        rows[-3],
    ]
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), set(rows) - set(dropped_rows)
    )


@pytest.fixture
def shipped(monkeypatch) -> list:
    """Record the number of full shingle sets and candidate pairs in each verified tile."""
    original_run_tiles = jaccard.run_tiles
    tile_stats = []

    def run_tiles_spy(df, *args):
        if "shingles" in df.columns:
            pair_count = count_if(VISITOR) * count_if(~col(VISITOR))
            aggregates = F.count("*").alias("n_sets"), pair_count.alias("n_pairs")
            tile_stats.extend(df.groupBy("cell", "_tile").agg(*aggregates).collect())
        return original_run_tiles(df, *args)

    monkeypatch.setattr(jaccard, "run_tiles", run_tiles_spy)
    return tile_stats


def test_large_duplicate_cluster_needs_few_comparisons_per_member(spark, shipped):
    base = random_text(0, 200).split()
    rng = random.Random(0)
    rows = [(i, " ".join(base)) for i in range(1000, 2000)]
    for i in range(1000):
        pos = rng.randrange(200)
        rows.append((i, " ".join([*base[:pos], f"edit{i}", *base[pos + 1 :]])))
    group_sizes = (
        similarity_groups(create_docs_df(spark, rows)).groupBy("component_id").count()
    )
    assert_rows_equal(group_sizes, [(0, 2000)])
    assert sum(tile.n_pairs for tile in shipped) < 10_000


def test_templated_texts_are_shuffled_per_tile_not_per_pair(
    spark, shipped, monkeypatch
):
    monkeypatch.setattr(jaccard, "_VISITS_PER_TASK", 2000)
    block_variants = [
        [random_text(f"{block} {variant}", 10) for variant in range(2)]
        for block in range(20)
    ]
    rng = random.Random(0)
    rows = [(i, " ".join(map(rng.choice, block_variants))) for i in range(2000)]
    expected = brute_force(rows)
    assert 1000 < len({row[2] for row in expected}) < 2000
    assert_rows_equal(similarity_groups(create_docs_df(spark, rows)), expected)
    n_pairs = 2000 * 1999 // 2
    assert sum(tile.n_sets for tile in shipped) < n_pairs / 10
    assert max(tile.n_pairs for tile in shipped) < n_pairs / 10


def test_handles_empty_table_and_rejects_invalid_config(spark):
    assert similarity_groups(create_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_report_matches_brute_force_on_sample_data(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"))
    assert_rows_equal(near_duplicate_report(spark, data_dir("sf0.01")), expected)
