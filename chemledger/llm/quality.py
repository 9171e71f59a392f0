"""Document quality classification with a sparse rule ensemble over text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.llm.corpus import broadcast_if_small, unique_column_name
from chemledger.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from chemledger.llm.text_statistics import STATISTICS, text_statistics


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 2e-4,
) -> RuleEnsemble:
    """Train on ``labels`` (doc_id, quality) for up to ``max_examples`` documents, sampled by hash.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. Conflicting
    labels are averaged, and duplicate rows count once. With no labels, the model accepts everything.
    """
    valid_labels_df = labels.filter(col("quality").isin(0, 1)).dropna(subset=["doc_id"])
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        avg("quality").alias("quality")
    )
    doc_labels_df = doc_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = broadcast_if_small(
        doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    features_df = examples_df.withColumn("measures", text_statistics(col("text")))
    distinct_df = features_df.select("doc_id", "quality", "measures.*").distinct()
    sample = (
        distinct_df.orderBy(xxhash64(*distinct_df.columns))
        .limit(max_examples)
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(
        features, sample["quality"].to_numpy(), trees, depth, penalty
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add or replace ``score`` (the probability of label 1) and ``predicted``, without a shuffle.

    ``predicted`` is 1 at or above the threshold and 0 below. Scores depend only on the full text,
    so duplicate rows get equal scores and other columns may be null. Null and empty texts are
    scored with all statistics set to 0.
    """
    features_col = unique_column_name(docs, "measures")
    features_df = with_column_evaluated_once(
        docs, features_col, text_statistics(col("text"))
    )
    scored_df = features_df.withColumn(
        "score", model.probability(col(features_col))
    ).drop(features_col)
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that ``score_quality`` predicts as high quality, preserving all columns."""
    features_col = unique_column_name(docs, "measures")
    features_df = with_column_evaluated_once(
        docs, features_col, text_statistics(col("text"))
    )
    return features_df.filter(model.probability(col(features_col)) >= threshold).drop(
        features_col
    )
