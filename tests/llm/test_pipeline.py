from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from chemledger.llm import corpus
from chemledger.llm.bpe import Tokenizer
from tests.helpers import SimulatedCrash, assert_rows_equal, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)

QUESTION = random_text("question", 20)
FOOTER = "\nShare this page"


def write_corpus(spark, corpus_dir, docs, labels=(), items=()) -> str:
    docs.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "broadcast_bytes", [corpus.BROADCAST_BYTES, 0], ids=["light", "heavy"]
)
def test_each_stage_removes_only_its_target_content(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    clean = {i: random_text(i, 100 + i) for i in range(30)}
    # Simulate low-quality documents by deliberately corrupting the text.
    low_quality = {i: random_text(i, i).replace(" ", "### ") for i in range(100, 120)}
    duplicates = {i: clean[20] for i in range(200, 215)}
    other_rejects = {
        300: clean[21],
        301: "new " + clean[22],
        302: f"{random_text(302, 90)} {QUESTION}",
    }
    texts = (
        clean
        | {i: clean[i] + FOOTER for i in range(12)}
        | low_quality
        | duplicates
        | other_rejects
    )
    labels = [(i, int(i in clean)) for i in [*clean, *low_quality]]
    docs = create_docs_df(spark, [*texts.items(), (25, clean[25])])
    corpus_dir = write_corpus(spark, tmp_path, docs, labels, [(1, QUESTION)])
    result = corpus_pipeline.run(spark, corpus_dir)
    decoded = Tokenizer.from_rank_file().decode(col("token_ids")).cast("string")
    expected = clean | {0: clean[0] + FOOTER}
    assert_rows_equal(
        result.select("doc_id", decoded, "n_chars", "lossless"),
        [(i, text, len(text), True) for i, text in expected.items()],
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (20, random_text(0, 100_000))], []], ids=["odd", "empty"]
)
def test_every_stage_handles_edge_cases_and_empty_tables(spark, tmp_path, rows):
    input_df = with_conflicting_columns(create_docs_df(spark, rows))
    corpus_dir = write_corpus(spark, tmp_path, input_df, [(None, None)], [(None, None)])
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, corpus_dir)
        assert result.dtypes == docs.dtypes
        expected = set(rows) - {(5, "ONE")} if name == "jaccard_join" else rows
        assert_rows_equal(
            result.select("doc_id", "text", "key"),
            [(*row, "my key") for row in expected],
        )
    tokens = corpus_pipeline.tokenize(spark, docs, corpus_dir)
    assert_rows_equal(
        tokens.select("doc_id", "lossless"), [(doc_id, True) for doc_id, _ in rows]
    )


def test_strip_boilerplate_recomputes_n_chars_only_if_integer(spark):
    docs = create_docs_df(spark, [(1, "four")])
    assert corpus_pipeline.strip_boilerplate(spark, docs, "").columns == docs.columns
    for n_chars, expected in ((99, 4), ("mine", "mine")):
        input_df = docs.withColumn("n_chars", lit(n_chars))
        result = corpus_pipeline.strip_boilerplate(spark, input_df, "")
        assert result.dtypes == input_df.dtypes and result.first().n_chars == expected


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    calls = []

    def keep_even_ids(spark, docs, corpus_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def keep_small_ids(spark, docs, corpus_dir):
        calls.append("small")
        if calls.count("small") == 1:
            raise SimulatedCrash
        return docs.filter("doc_id < 5")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), ("small", keep_small_ids)]
    )
    docs = create_docs_df(spark, [(i, random_text(i, 5)) for i in range(10)])
    corpus_dir = write_corpus(spark, tmp_path / "in", docs)
    output_dir = str(tmp_path / "out [1]")
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run_resumable(spark, corpus_dir, output_dir)
    corpus_pipeline.main(["--tables", corpus_dir, "--output", output_dir])
    assert calls == ["even", "small", "small"]
    assert capsys.readouterr().out.splitlines() == [
        "documents: 10",
        "even: 5",
        "small: 3",
    ]
    for input_dir, existing_dir in [
        (str(tmp_path / "other"), output_dir),
        (corpus_dir, corpus_dir),
    ]:
        with pytest.raises(FileExistsError):
            corpus_pipeline.run_resumable(spark, input_dir, existing_dir)
