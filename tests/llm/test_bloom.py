from __future__ import annotations

import pytest

from chemledger.llm import bloom, corpus
from chemledger.llm.bloom import sparse_join, split_by_filter
from chemledger.llm.corpus import with_key
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    uses_python_udf,
    with_conflicting_columns,
)


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, rejected_df = split_by_filter(
        spark.range(100_000), "id", spark.range(0, 100_000, 50)
    )
    assert rejected_df.filter("id % 50 = 0").isEmpty()
    assert 100_000 - rejected_df.count() == candidates_df.count() < 2500


def test_skips_filter_when_over_capacity(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    df = create_df(spark, "id bigint", [(1,), (-1,), (None,)])
    candidates_df, rejected_df = split_by_filter(df, "id", spark.range(1000))
    assert "Join" not in get_physical_plan(candidates_df)
    assert_rows_equal(candidates_df, [(1,), (-1,)])
    assert_rows_equal(rejected_df, [(None,)])


def test_left_join_with_large_lookup_returns_nulls_for_unmatched_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    lookup_df = spark.range(0, 500, 7).selectExpr("id", "array(-id) AS fact")
    joined_df = sparse_join(spark.range(500), lookup_df, "id", "left")
    assert_rows_equal(joined_df, [(i, None if i % 7 else [-i]) for i in range(500)])


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_blocks", [1, bloom.MAX_BLOCKS], ids=["overfull", "roomy"])
def test_join_with_large_lookup_is_exact(
    spark, monkeypatch, no_broadcasts, how, max_blocks
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    rows = [*EDGE_CASE_ROWS, *((i, f"text {i}") for i in range(100, 500))]
    lookup_rows = {rows[0], rows[6], rows[10], *rows[20::2]}
    df, join_key = with_key(with_conflicting_columns(create_docs_df(spark, rows)))
    lookup_df = create_docs_df(spark, lookup_rows).select(
        corpus.document_key().alias(join_key)
    )
    joined_df = sparse_join(df, lookup_df, join_key, how)
    assert joined_df.columns == df.join(
        lookup_df, join_key, how
    ).columns and not uses_python_udf(joined_df)
    expected = [row for row in rows if (row in lookup_rows) != (how == "left_anti")]
    assert_rows_equal(joined_df.select("doc_id", "text"), expected)
