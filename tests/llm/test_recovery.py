"""Multi-stage operators must return the same results after losing shuffle output."""

from __future__ import annotations

import pytest

from chemledger.llm.decontamination import drop_contaminated
from chemledger.llm.jaccard import similarity_groups
from chemledger.llm.lines import dedup_lines
from chemledger.llm.search import build_index
from chemledger.llm.simhash import simhash_groups
from tests.helpers import assert_rows_equal, create_df
from tests.llm import test_jaccard, test_lines, test_search, test_simhash
from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, random_text


@pytest.fixture
def losses(spark, monkeypatch) -> list[int]:
    """Unregister one map output from every shuffle that a checkpoint is about to read."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    lost_counts = []

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def checkpoint_with_shuffle_loss(df):
        existing_ids = get_shuffle_ids()
        # Adaptive query execution runs all shuffle stages to finalize the plan for the last stage.
        df._jdf.queryExecution().toRdd()
        for shuffle_id in filter(
            tracker.getNumAvailableOutputs, get_shuffle_ids() - existing_ids
        ):
            n_before = tracker.getNumAvailableOutputs(shuffle_id)
            tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
            lost_counts.append(n_before - tracker.getNumAvailableOutputs(shuffle_id))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_shuffle_loss)
    return lost_counts


def test_jaccard_join_recovers_from_shuffle_loss(spark, losses):
    rows = [*test_jaccard.generate_near_duplicates(1, 200, 300), (None, None)]
    assert_rows_equal(
        similarity_groups(create_docs_df(spark, rows)), test_jaccard.brute_force(rows)
    )
    assert sum(losses) > 10


def test_line_dedup_recovers_from_shuffle_loss(spark, losses):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + i, random_text(i, 12, vocabulary=15, line_words=2))
            for i in range(60)
        ),
    ]
    assert_rows_equal(
        dedup_lines(create_docs_df(spark, rows)), test_lines.brute_force(rows)
    )
    assert sum(losses) > 2


def test_decontamination_recovers_from_shuffle_loss(spark, losses):
    benchmark_text = random_text("item", 12)
    rows = [
        (i, f"{random_text(i, 30)} {'' if i % 3 else benchmark_text}")
        for i in range(60)
    ]
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, benchmark_text)]
    )
    clean_df = drop_contaminated(create_docs_df(spark, rows), benchmark_df)
    assert_rows_equal(clean_df, [row for row in rows if row[0] % 3])
    assert sum(losses) > 2


def test_simhash_groups_recover_from_shuffle_loss(spark, losses):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, f"{random_text(i % 5, 400)} own{i}") for i in range(60)),
    ]
    expected = [(i, group_id) for i, _, group_id in test_simhash.brute_force(rows)]
    assert_rows_equal(
        simhash_groups(create_docs_df(spark, rows)).drop("fingerprint"), expected
    )
    assert sum(losses) > 2


def test_ranked_search_recovers_from_shuffle_loss(spark, losses):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, random_text(i, 5 + i, vocabulary=40)) for i in range(60)),
    ]
    queries = [("a", "w1 w2 w3"), ("b", "twice ONE café"), (None, "lost")]
    result_df = build_index(create_docs_df(spark, rows)).search(
        create_df(spark, test_search.QUERIES_SCHEMA, queries)
    )
    assert_rows_equal(result_df, test_search.brute_force(rows, queries))
    assert sum(losses) > 2
