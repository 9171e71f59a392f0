"""Predefined reports over a corpus directory, most returning one row per document.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as ``NAME.parquet``.
Long outputs are reported as SHA-256 digests, so runs can be compared without storing another copy
of the corpus.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    try_sum,
)

from chemledger.llm.bpe import Tokenizer
from chemledger.llm.corpus import (
    broadcast_if_small,
    read_corpus_table,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from chemledger.llm.decontamination import find_contamination
from chemledger.llm.jaccard import similarity_groups
from chemledger.llm.language import train_language_model
from chemledger.llm.license_templates import BASE_PHRASES
from chemledger.llm.licenses import scan_licenses
from chemledger.llm.likelihood import train_masked_model
from chemledger.llm.lines import dedup_lines
from chemledger.llm.quality import score_quality, train_quality_model
from chemledger.llm.rule_ensemble import RuleEnsemble
from chemledger.llm.search import build_index
from chemledger.llm.simhash import simhash_groups
from chemledger.llm.vector_codes import train_codebooks
from chemledger.llm.words import WORD_PATTERN
from chemledger.scaling.joins import join_groups

# A line is boilerplate if it appears in at least this many documents.
BOILERPLATE_MIN_DOCUMENTS = 10

_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_NON_WHITESPACE_PATTERN = r"[^ \t-\r]+"


def _words_sql(table: str, pattern: str) -> str:
    return f"""(
        SELECT * EXCLUDE (text, found), len(found) AS n_words, unnest(found) AS word,
               generate_subscripts(found, 1) AS place
        FROM (SELECT *, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '{pattern}') AS found
              FROM {table}))"""


def _passage_sql(partition_by: str, length: int | str) -> str:
    return f"""string_agg(word, ' ') OVER (
        PARTITION BY {partition_by} ORDER BY place ROWS BETWEEN CURRENT ROW AND {length} - 1 FOLLOWING)"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mentions and the count and positions of its base phrases."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span.template < len(BASE_PHRASES))
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).cast("bigint").alias("first_word"),
        array_max(base_spans["first_word"]).cast("bigint").alias("last_word"),
        _join_distinct_sorted(base_spans["label"]).alias("base_labels"),
        _join_distinct_sorted(col("labels")).alias("labels"),
        "score",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` fold from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, folds=5)
    predictions_df = train_language_model(docs_df.filter(~is_holdout)).identify(docs_df)
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (Jaccard >= 0.75 on five-word shingles)."""
    return similarity_groups(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_REPORT_SQL = f"""
    WITH RECURSIVE words AS {_words_sql("documents", _NON_WHITESPACE_PATTERN)},
    sets AS (
        SELECT DISTINCT doc_id, {_passage_sql("doc_id", 5)} AS shingle
        FROM words QUALIFY place <= greatest(n_words - 4, 1)),
    shingles AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM sets),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS one FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, (SELECT count(*) FROM sets WHERE doc_id = reached.doc_id) AS n_shingles,
           min(one) AS component_id
    FROM reached GROUP BY doc_id"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 25% ``held_out`` fold's labels from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_quality(docs_df, quality_model(docs_df, data_dir))
    return scored_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def quality_model(docs_df: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labels in ``data_dir``, excluding the 25% holdout fold."""
    labels_df = read_corpus_table(docs_df.sparkSession, data_dir, "labels")
    return train_quality_model(docs_df, labels_df.filter(~_is_quality_holdout()))


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a masked model trained on the full corpus."""
    return train_masked_model(read_corpus_table(spark, data_dir, "documents")).score()


def boilerplate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of dropping every occurrence of a boilerplate line."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    cleaned_df = dedup_lines(docs_df, BOILERPLATE_MIN_DOCUMENTS, keep_first=False)
    text_digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", text_digest)


BOILERPLATE_REPORT_SQL = rf"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents),
    lines AS (
        SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) k
        FROM (SELECT doc_id, unnest(l) AS line, generate_subscripts(l, 1) AS number FROM split)),
    verdicts AS (
        SELECT k, k <> '' AND count(DISTINCT doc_id) >= {BOILERPLATE_MIN_DOCUMENTS} AS dropped
        FROM lines GROUP BY k)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM lines JOIN verdicts USING (k) GROUP BY doc_id"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    item_ids_csv = _join_distinct_sorted(col("item_ids").cast("array<string>"))
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


CONTAMINATION_REPORT_SQL = f"""
    WITH words AS {_words_sql("documents", WORD_PATTERN)},
    windows AS (
        SELECT item_id::VARCHAR AS item, least(n_words, 10) AS n,
               {_passage_sql("item_id", 10)} AS passage
        FROM {_words_sql("benchmark", WORD_PATTERN)} QUALIFY place + n <= n_words + 1),
    passages AS (
        SELECT doc_id, place, n, {_passage_sql("doc_id, n", "n")} AS passage
        FROM words, (SELECT DISTINCT n FROM windows)),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + n)) AS hit
        FROM passages JOIN windows USING (n, passage))
    SELECT doc_id, (SELECT count(*) FROM words WHERE doc_id = documents.doc_id) AS n_words,
           count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(hit) > 0 AS contaminated
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    round_trip = (
        Tokenizer.from_rank_file().encode_and_decode(col("text")).alias("tokens")
    )
    encoded_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", round_trip
    )
    token_ids = col("tokens.ids")
    return encoded_df.select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report four-byte codes, per-vector and per-label quantization error and a codebook digest."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors_df)
    encoded_df = checkpoint_and_release_shuffles(
        codebooks.encode(vectors_df).select("vec_id", "label", "code", "error")
    )
    label_errors_df = broadcast_if_small(
        encoded_df.groupBy("label").agg(try_sum("error").alias("total"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    )
    return join_groups(encoded_df, label_errors_df, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        col("total").alias("label_error"),
        lit(digest.hexdigest()).alias("codebooks_sha256"),
    )


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash (four-word shingles) and group (Hamming distance <= 4)."""
    groups_df = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return build_index(docs_df).search(benchmark_df)


SEARCH_REPORT_SQL = f"""
    WITH postings AS (
        SELECT doc_id, n_words, word, count(*) AS tf
        FROM {_words_sql("documents", WORD_PATTERN)} GROUP BY ALL),
    corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS n_terms FROM postings),
    weights AS (
        SELECT word, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM postings, corpus GROUP BY word, n_docs),
    scores AS (
        SELECT item_id, doc_id, sum(weight * (1000000000 * tf
                   // (1000 * tf + 8 * (10 + 90 * n_words * n_docs // n_terms))))::BIGINT AS score
        FROM (SELECT DISTINCT item_id, word FROM {_words_sql("benchmark", WORD_PATTERN)})
        JOIN weights USING (word) JOIN postings USING (word), corpus GROUP BY ALL)
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT
               AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10"""


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` maps to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(2, folds=4)


def _join_distinct_sorted(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
