"""License detection by diagonal voting, using only built-in Spark functions.

Every word k-gram of a document is hashed and joined to the template k-grams. Each match votes for
a diagonal: its position in the document minus its position in the template. A verbatim copy puts
all votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
Neighbouring votes are therefore merged into the diagonal with the most votes, and the candidate
span is verified against the actual words. Each text is read and tokenized once, and only matches
are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    forall,
    greatest,
    least,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.llm.bloom import bloom_prefilter, sparse_join
from chemledger.llm.corpus import select_key_and_text, checkpoint_and_release_shuffles
from chemledger.llm.license_templates import TEMPLATES, Template
from chemledger.llm.words import (
    WORD_PATTERN,
    split_and_pad_words,
    word,
    word_windows,
    words,
)
from chemledger.scaling.joins import splittable
from chemledger.session import create_literal_df


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    kgram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Scan for license text and return (doc_id, n_words, spans, labels, score) for every row.

    ``spans`` is a sorted list of (first_word, last_word, template, label, similarity), with
    zero-based word and template indices; spans may overlap. ``labels`` is sorted and distinct, and
    ``score`` is the highest similarity, or 0. A span may drift up to ``max_drift`` words from the
    diagonal with the most votes; ties go to the lowest diagonal.

    Null and empty texts have no words and no spans. Duplicate rows each get a result, null ids
    are kept, other columns are ignored, and runtime is linear in the text length.
    """
    if any(
        len(re.findall(WORD_PATTERN, template.text)) < kgram_size
        for template in templates
    ):
        raise ValueError(f"Every template needs at least {kgram_size} words")
    template_kgrams_df = _template_kgrams(docs.sparkSession, templates, kgram_size)
    is_first_kgram = col("at") == 0
    hashed_df = _hash_kgrams(
        split_and_pad_words(select_key_and_text(docs), kgram_size), kgram_size
    )
    kgrams_df = checkpoint_and_release_shuffles(
        _with_kgram_words(
            bloom_prefilter(hashed_df, template_kgrams_df, "gram_hash", is_first_kgram),
            kgram_size,
        )
    )
    template_row_bytes = octet_length(concat("template_gram", "template.label"))
    matches_df = sparse_join(
        kgrams_df, template_kgrams_df, "gram_hash", "inner", template_row_bytes
    )
    spans_df = _verify_candidates(
        _merge_neighbouring_diagonals(_count_diagonal_votes(matches_df), max_drift),
        kgram_size,
    )
    doc_spans_df = spans_df.groupBy("key").agg(
        sort_array(collect_set("span")).alias("spans")
    )
    word_counts_df = kgrams_df.filter(is_first_kgram).select("key", "n_words")
    spans = coalesce("spans", array())
    return word_counts_df.join(splittable(doc_spans_df, "key"), "key", "left").select(
        "key.doc_id",
        "n_words",
        spans.alias("spans"),
        sort_array(array_distinct(spans["label"])).alias("labels"),
        coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
    )


def _hash_kgrams(tokenized_df: DataFrame, kgram_size: int) -> DataFrame:
    """Explode ``words`` into one row per k-gram, with its position and hash."""
    return word_windows(tokenized_df, kgram_size).withColumn(
        "gram_hash", xxhash64(*map(word, range(kgram_size)))
    )


def _with_kgram_words(kgrams_df: DataFrame, kgram_size: int) -> DataFrame:
    """Add each k-gram's text as ``gram`` and drop the block it was extracted from."""
    kgram = concat_ws(" ", *map(word, range(kgram_size)))
    return kgrams_df.withColumn("gram", kgram).drop("block", "block_at")


def _template_kgrams(
    spark: SparkSession, templates: Sequence[Template], kgram_size: int
) -> DataFrame:
    templates_df = create_literal_df(
        spark,
        [(index, *template) for index, template in enumerate(templates)],
        "number int, label string, text string, min_similarity double",
    ).withColumn("words", words(col("text")))
    template = struct(
        "number", "label", "min_similarity", size("words").alias("length")
    )
    kgrams_df = _with_kgram_words(
        _hash_kgrams(
            templates_df.select(template.alias("template"), "words"), kgram_size
        ),
        kgram_size,
    )
    return kgrams_df.withColumnsRenamed({"at": "template_at", "gram": "template_gram"})


def _count_diagonal_votes(matches_df: DataFrame) -> DataFrame:
    """Collect the votes for each diagonal, at most one per template k-gram."""
    diagonal = (col("at") - col("template_at")).alias("diagonal")
    vote = struct(
        "template_at", "at", (col("gram") == col("template_gram")).alias("genuine")
    )
    return matches_df.groupBy("key", "template", diagonal).agg(
        collect_set(vote).alias("votes")
    )


def _merge_neighbouring_diagonals(diagonals_df: DataFrame, max_drift: int) -> DataFrame:
    """Keep diagonals whose vote count is a local maximum and merge in their neighbours' votes.

    Drift is also capped by the number of mismatched words a template allows, so repeated
    occurrences of an exact phrase are never merged, however close they are.
    """
    window = Window.partitionBy("key", "template.number").orderBy("diagonal")
    nearby = collect_list(struct("diagonal", "votes"))
    tolerance = col("template.length") * (1 - col("template.min_similarity"))
    neighbours = F.filter(
        "nearby", lambda other: F.abs(other.diagonal - col("diagonal")) <= tolerance
    )

    def ranking_key(votes: Column, diagonal: Column) -> Column:
        return array(size(votes), -diagonal)

    current_key = ranking_key(col("votes"), col("diagonal"))
    return (
        diagonals_df.withColumn(
            "nearby", nearby.over(window.rangeBetween(-max_drift, max_drift))
        )
        .filter(
            forall(
                neighbours,
                lambda other: ranking_key(other.votes, other.diagonal) <= current_key,
            )
        )
        .select("key", "template", flatten(neighbours["votes"]).alias("votes"))
    )


def _verify_candidates(candidates_df: DataFrame, kgram_size: int) -> DataFrame:
    """Align each candidate with its template and keep spans that meet its similarity threshold.

    A k-gram counts only if its words match and it advances in both texts. Similarity is the number
    of aligned words divided by the length of the template or the span, whichever is longer.
    """

    def build_alignment(
        first: Column, end: Column, template_end: Column, n_aligned: Column
    ) -> Column:
        fields = {
            "first": first,
            "end": end,
            "template_end": template_end,
            "aligned": n_aligned,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def extend_alignment(acc: Column, vote: Column) -> Column:
        end = vote.at + kgram_size
        template_end = vote.template_at + kgram_size
        n_new_words = least(
            lit(kgram_size), end - acc.end, template_end - acc.template_end
        )
        extended = build_alignment(
            least(acc.first, vote.at), end, template_end, acc.aligned + n_new_words
        )
        return when(vote.genuine & (n_new_words > 0), extended).otherwise(acc)

    initial = build_alignment(lit(None).cast("int"), lit(0), lit(0), lit(0))
    aligned_df = with_column_evaluated_once(
        candidates_df,
        "match",
        aggregate(sort_array("votes"), initial, extend_alignment),
    )
    match = col("match")
    similarity = match.aligned / greatest("template.length", match.end - match.first)
    span = struct(
        match.first.alias("first_word"),
        (match.end - 1).alias("last_word"),
        col("template.number").alias("template"),
        col("template.label").alias("label"),
        similarity.alias("similarity"),
    )
    verified_df = aligned_df.filter(similarity >= col("template.min_similarity"))
    return verified_df.select("key", span.alias("span"))
