"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents``, ``labels`` and
``benchmark``. All but the last return the columns of ``docs``. In every stage, empty input produces
empty output, texts are never truncated, and null IDs sort last. Extra columns may have any name
and contain nulls: they pass through, and are used only to break ties between rows with the same
ID and text.

    spark-submit corpus_pipeline.py --tables CORPUS_FOLDER --output RESULT_FOLDER
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from chemledger.llm.bpe import Tokenizer
from chemledger.llm.corpus import read_corpus_table, unique_column_name, text_or_empty
from chemledger.llm.decontamination import drop_contaminated
from chemledger.llm.jaccard import drop_near_duplicates
from chemledger.llm.lines import drop_repeated_lines
from chemledger.llm.quality import drop_low_quality
from chemledger.llm.queries import BOILERPLATE_MIN_DOCUMENTS, quality_model
from chemledger.session import new_scratch_path
from chemledger.sources.filesystem import FileSystem


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep them all.

    Null text is scored as empty text, a score equal to the threshold passes, and duplicate rows
    are kept or dropped together.
    """
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each boilerplate line and drop documents left blank.

    The first occurrence is in the document with the lowest ID; keeping it prevents a heavily
    duplicated document from being removed entirely. Null, empty and blank texts are unchanged.
    Duplicate rows count as one document and lose the same lines. An integer ``n_chars`` column is
    recomputed (null for null text); one of any other type passes through.
    """
    stripped_df = drop_repeated_lines(docs, BOILERPLATE_MIN_DOCUMENTS, keep_first=True)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type not in ("int", "bigint"):
        return stripped_df
    return stripped_df.withColumn("n_chars", length("text").cast(n_chars_type))


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates.

    Ties are broken by hashes of the text and the other columns, so one of several duplicate rows
    is kept. Null, empty and blank texts are never treated as duplicates of another document.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Null and empty texts on either side never match. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Existing columns with those names are overwritten. Null and empty texts have no tokens and count
    as lossless. Duplicate rows get the same token IDs.
    """
    tokens_col = unique_column_name(docs, "tokens")
    encoded_df = docs.withColumn(
        tokens_col, Tokenizer.from_rank_file().encode_and_decode(col("text"))
    )
    output_cols = {
        "token_ids": col(tokens_col).ids,
        "n_tokens": size(col(tokens_col).ids).cast("bigint"),
        "lossless": col(tokens_col).decoded == text_or_empty().cast("binary"),
    }
    return encoded_df.withColumns(output_cols).drop(tokens_col, "text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", merge_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    return run_resumable(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_resumable(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run or resume the pipeline, writing each stage's result to ``OUTPUT/STAGE.parquet``.

    Results are published only when complete and are never recomputed, so changed input tables need
    a new ``output``. A directory containing anything other than a run on ``sf_dir`` is rejected.
    """
    fs = FileSystem(spark, output)
    _claim_output_dir(fs, output, FileSystem(spark, sf_dir).qualified(sf_dir))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_path = f"{output}/{name}.parquet"
        staging_path = f"{output}/_drafts/{name}-{uuid.uuid4().hex}"
        if not fs.exists(result_path):
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.move(staging_path, result_path)
        docs = read_corpus_table(spark, output, name)
    return docs


def _claim_output_dir(fs: FileSystem, output: str, source: str) -> None:
    marker_path = f"{output}/_SOURCE"
    if not fs.exists(output) or fs.is_empty_folder(output):
        fs.publish_text(marker_path, source)
    if not fs.exists(marker_path) or fs.read_text(marker_path) != source:
        raise FileExistsError(f"{output} holds something other than a run on {source}")


def main(argv: Sequence[str] | None = None) -> None:
    """Runs or resumes the pipeline, and prints how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="gets a Parquet table for each stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run_resumable(spark, args.tables, args.output)
    for directory, name in [
        (args.tables, "documents"),
        *((args.output, name) for name, _ in STAGES),
    ]:
        print(f"{name}: {read_corpus_table(spark, directory, name).count()}")


if __name__ == "__main__":
    main()
