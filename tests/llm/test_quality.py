from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from chemledger.llm import quality, rule_ensemble
from chemledger.llm.quality import drop_low_quality, score_quality, train_quality_model
from chemledger.llm.queries import quality_model, quality_report
from chemledger.llm.rule_ensemble import fit_rule_ensemble, evaluate_rule
from chemledger.llm.text_statistics import text_statistics
from tests.helpers import assert_rows_equal, data_dir, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    rows = [(1, "Go go go 42 ###\nnaïve.\n\nnaïve."), (2, None), (3, " \n ")]
    stats_df = create_docs_df(spark, rows).select(
        "doc_id", text_statistics(col("text"))
    )
    ratios = (1 / 23, 2 / 23, 2 / 23, 3 / 23, 5 / 7, 2 / 7, 5 / 7, 2 / 7, 2 / 7, 2 / 3)
    assert_rows_equal(
        stats_df, [(1, (7, 23 / 7, 7 / 3, *ratios)), (2, (0,) * 13), (3, (0,) * 13)]
    )


def test_noisy_conjunction_yields_sparse_model_and_spark_matches_numpy(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in "abcd"}
    true_labels = (features["a"] > 0.5) & (features["b"] <= 0.6)
    noisy_labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(float)
    model = fit_rule_ensemble(features, noisy_labels, trees=30, depth=3, penalty=0.01)
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {(c.feature, c.above) for c in top_rule} == {("a", True), ("b", False)}
    assert len(model.weights) < 15 and " if " in str(model)
    features_df = spark.createDataFrame(pa.table(features)).select(
        struct("*").alias("features")
    )
    probabilities = (
        features_df.select(model.probability(col("features"))).toArrow()[0].to_numpy()
    )
    log_odds = model.intercept + sum(
        w * evaluate_rule(rule, features) for rule, w in model.weights.items()
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert ((probabilities > 0.5) == true_labels).mean() > 0.99


def test_weights_satisfy_lasso_optimality_conditions():
    rng, penalty = np.random.default_rng(1), 0.005
    design = np.column_stack([np.ones(2000), rng.random((2000, 30)) < 0.4])
    labels = rng.random(2000) < 1 / (1 + np.exp(1 - design[:, 1:5] @ [3, -2, 1, 0.5]))
    weights = rule_ensemble._fit_lasso_logistic(
        design, labels.astype(float), 0.0, penalty
    )
    gradient = (1 / (1 + np.exp(-design @ weights)) - labels) @ design / 2000
    active_set = np.flatnonzero(weights[1:]) + 1
    assert {1, 2, 3, 4} <= set(active_set) and len(active_set) < 15
    assert abs(gradient[0]) < penalty / 10 and np.abs(gradient).max() < 1.1 * penalty
    assert gradient[active_set] == pytest.approx(
        -penalty * np.sign(weights[active_set]), abs=penalty / 10
    )


def test_report_matches_pure_python_rule_evaluation(spark):
    def predict_proba(stats) -> float:
        log_odds = model.intercept
        for rule, weight in model.weights.items():
            if all(
                (stats[name] > threshold) == above for name, above, threshold in rule
            ):
                log_odds += weight
        return 1 / (1 + math.exp(-log_odds))

    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    model = quality_model(docs, data_dir("sf0.1"))
    doc_stats = docs.select("doc_id", text_statistics(col("text"))).collect()
    expected = [
        (i, predict_proba(stats), int(predict_proba(stats) >= 0.7))
        for i, stats in doc_stats
    ]
    assert len(model.weights) > 1
    assert_rows_equal(
        quality_report(spark, data_dir("sf0.1")).drop("held_out"), expected
    )


def test_handles_edge_case_rows_and_labels(spark):
    # Simulate low-quality documents by deliberately corrupting the text.
    clean = [(100 + i, random_text(i, 20 + i)) for i in range(40)]
    low_quality = [
        (200 + i, random_text(i, 20 + i).replace(" ", "### ")) for i in range(20)
    ]
    labels = [(i, int(i < 200)) for i, _ in (clean + low_quality)[::2]]
    labels += [(100, 1), (7, 0), (7, 1), (None, 1), (1, None), (2, 5), (999, 0)]
    rows = [
        *EDGE_CASE_ROWS,
        *clean,
        *low_quality,
        (20, random_text(0, 500_000)),
        (21, "x### " * 500_000),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    model = train_quality_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    scored = score_quality(docs, model).select("doc_id", "score", "predicted").collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    by_id = {row.doc_id: row for row in scored}
    assert by_id[1].score == by_id[2].score
    assert (by_id[20].predicted, by_id[21].predicted) == (1, 0)
    assert all(by_id[i].predicted == (i < 200) for i, _ in clean + low_quality)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    accepted = [(row.doc_id, "my score") for row in scored if row.predicted]
    assert_rows_equal(filtered_df.select("doc_id", "score"), accepted)


def test_training_sample_is_bounded_with_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_rule_ensemble", lambda features, labels, *args: len(labels)
    )
    docs = create_docs_df(spark, [(i % 20, random_text(i, 5 + i)) for i in range(100)])
    labels = create_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(1000)])
    assert train_quality_model(docs, labels, max_examples=10) == 10


def test_accepts_all_documents_when_trained_without_labels(spark):
    docs = create_docs_df(spark, EDGE_CASE_ROWS)
    empty_df = create_docs_df(spark, [])
    model = train_quality_model(docs, create_df(spark, LABELS_SCHEMA, []))
    assert drop_low_quality(docs, model).count() == len(EDGE_CASE_ROWS)
    model = train_quality_model(empty_df, create_df(spark, LABELS_SCHEMA, [(1, 0)]))
    assert score_quality(empty_df, model).collect() == []


def test_held_out_accuracy_on_sample_data(spark):
    true_labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.1"))
    report = quality_report(spark, data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in report
    )
    correct = [
        r.predicted == true_labels[r.doc_id]
        for r in report
        if r.held_out and r.doc_id in true_labels
    ]
    assert sum(correct) / len(correct) > 0.98
