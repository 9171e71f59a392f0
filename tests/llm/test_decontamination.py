from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from chemledger.llm import bloom, corpus, decontamination
from chemledger.llm.decontamination import drop_contaminated, find_contamination, winnow
from chemledger.llm.queries import contamination_report
from tests.helpers import assert_rows_equal, data_dir, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    random_text,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
    with_read_counter,
    split_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(rows, items, window=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for pos in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[pos : pos + window])].add(item_id)
    for doc_id, text in rows:
        words, covered, matched_ids = split_words(text), set(), set()
        for length in set(map(len, ngram_index)):
            for pos in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[pos : pos + length])):
                    covered.update(range(pos, pos + length))
                    matched_ids |= item_ids
        spans = zip(
            *(
                sorted(pos for pos in covered if pos + step not in covered)
                for step in (-1, 1)
            )
        )
        yield doc_id, len(words), len(covered), list(spans), sorted(
            matched_ids - {None}
        )


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(10, corpus.BROADCAST_BYTES), (7, 0)]
)
def test_matches_brute_force_with_many_tied_hashes(
    spark, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(window)
    rows = [(i, random_text(i, rng.randrange(80), vocabulary=2)) for i in range(150)]
    items = [
        (i, random_text(-i - 1000, n, vocabulary=2))
        for i, n in enumerate([6, 8, 9, 10, 11, 30])
    ]
    rows.append((200, "w0 " * 50))
    items.append((9, "w0 " * 12))
    result = find_contamination(
        create_docs_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items), window
    )
    assert_rows_equal(result, brute_force(rows, items, window))
    assert not uses_python_udf(result)


def test_handles_edge_cases_short_items_and_long_text(spark):
    passage = random_text(1, 25)
    nine_words, ten_words = (" ".join(passage.split()[3 : 3 + n]) for n in (9, 10))
    rows = [
        *EDGE_CASE_ROWS,
        (20, nine_words),
        (21, ten_words.upper()),
        (22, f"{random_text(2, 200_000)}. {passage}"),
    ]
    items = [
        (1, passage),
        (1, passage),
        (2, "One!"),
        (3, "comes twice with"),
        (None, "lost its"),
    ]
    items += [(4, None), (5, "?!"), (6, "row that comes twice with the")]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    expected = list(brute_force(rows, items))
    assert [row[2] for row in expected[-3:]] == [0, 10, 25]
    assert_rows_equal(find_contamination(docs, benchmark), expected)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [r for r, e in zip(rows, expected) if not e[2]],
    )


def test_winnowing_selects_about_a_third_with_bounded_gaps(spark):
    words_df = create_df(
        spark, "words array<string>", [(random_text(0, 3000).split(),)]
    )
    positions = sorted(row.at for row in winnow(words_df, 10, 10).collect())
    assert 900 < len(positions) < 1100
    assert max(b - a for a, b in zip(positions, positions[1:])) <= 5


def test_bloom_filter_prunes_clean_docs_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    original_split = bloom.split_by_filter
    candidate_counts = {}

    def split_spy(rows, column, entries):
        candidates_df, unmatched_df = original_split(rows, column, entries)
        candidate_counts[column] = candidates_df.count()
        return candidates_df, unmatched_df

    monkeypatch.setattr(bloom, "split_by_filter", split_spy)
    items = [(i, random_text(f"item {i}", 30)) for i in range(100)]
    clean_rows = [(i, random_text(i, 600)) for i in range(100)]
    docs = create_docs_df(
        spark, [*clean_rows, (100, f"{random_text(100, 50)} {items[0][1]}")]
    )
    assert_rows_equal(
        drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, items)), clean_rows
    )
    # The documents have about 20,000 fingerprints before filtering.
    assert candidate_counts["fingerprint"] < 200


def test_phrase_shared_by_all_items_yields_one_row_per_occurrence(spark, monkeypatch):
    original_merge = decontamination._merge_overlaps
    match_counts = []

    def merge_spy(matches_df):
        match_counts.append(matches_df.count())
        return original_merge(matches_df)

    monkeypatch.setattr(decontamination, "_merge_overlaps", merge_spy)
    prefix = random_text("opening", 10)
    items = [(f"q{i}", f"{prefix} {random_text(f'item {i}', 8)}") for i in range(300)]
    partial_prefix = prefix.rpartition(" ")[0]
    rows = [(i, f"own{i} {prefix if i % 2 else partial_prefix} end") for i in range(40)]
    benchmark = create_df(spark, "item_id string, text string", items)
    assert_rows_equal(
        find_contamination(create_docs_df(spark, rows), benchmark),
        brute_force(rows, items),
    )
    assert match_counts == [20]


@pytest.mark.parametrize(
    ("broadcast_bytes", "short_items", "passes"),
    [(corpus.BROADCAST_BYTES, [], 1), (0, [(200, "one"), (201, "lost its id")], 3)],
)
def test_word_count_adds_no_scan_and_item_lists_stay_bounded(
    spark, monkeypatch, broadcast_bytes, short_items, passes
):
    """Documents are scanned once per winnowing length: here 10, 2 and 1."""
    original_join = decontamination.sparse_join
    max_list_sizes = []

    def join_spy(df, lookup_df, key, *args):
        if key == "list":
            max_list_sizes.append(lookup_df.selectExpr("max(size(items))").first()[0])
        return original_join(df, lookup_df, key, *args)

    monkeypatch.setattr(decontamination, "sparse_join", join_spy)
    monkeypatch.setattr(decontamination, "LIST_ITEMS", 8)
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    common = random_text("common", 12)
    items = [*((i, f"{common} own{i}") for i in range(200)), *short_items]
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{common} " * 30),
        (21, f"{common} own5"),
        (21, f"{common} own5"),
    ]
    docs, read_counter = with_read_counter(create_docs_df(spark, rows))
    assert_rows_equal(
        find_contamination(docs, create_df(spark, ITEMS_SCHEMA, items)),
        brute_force(rows, items),
    )
    assert read_counter.value == passes * len(rows) and max(max_list_sizes) <= 24


def test_empty_tables(spark):
    empty_benchmark = create_df(spark, ITEMS_SCHEMA, [])
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, "a b")])
    assert_rows_equal(
        find_contamination(create_docs_df(spark, [(1, "a b")]), empty_benchmark),
        [(1, 2, 0, [], [])],
    )
    assert find_contamination(create_docs_df(spark, []), benchmark).count() == 0


def test_report_matches_brute_force_on_sample_data(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(joined_ids.encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, _, ids in brute_force(
            rows, read_sample_rows("benchmark", "item_id", "text")
        )
        for joined_ids in [",".join(sorted(map(str, ids)))]
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(contamination_report(spark, data_dir("sf0.01")), expected)
