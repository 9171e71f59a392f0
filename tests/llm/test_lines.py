from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chemledger.llm import corpus
from chemledger.llm.lines import dedup_lines, drop_repeated_lines
from chemledger.llm.queries import boilerplate_report
from chemledger.llm.repeat_filter import RepeatFilter, might_be_repeated
from chemledger.session import setting
from tests.helpers import assert_rows_equal, data_dir
from tests.llm.corpora import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_ROWS,
    create_docs_df,
    id_order,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def brute_force(rows, min_documents=2, keep_first=True, min_chars=1):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_MAP)

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for row in sorted(rows, key=lambda row: id_order(row[0])):
        for line_no, line in enumerate((row[1] or "").split("\n")):
            docs_by_line[normalize(line)].add(row)
            first_occurrence.setdefault(normalize(line), (row, line_no))
    for row in rows:
        lines = (row[1] or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if len(normalize(line)) < min_chars
            or len(docs_by_line[normalize(line)]) < min_documents
            or (keep_first and first_occurrence[normalize(line)] == (row, line_no))
        ]
        yield row[0], row[1] and "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


@pytest.mark.parametrize(
    ("options", "broadcast_bytes"),
    [((2, True, 1), corpus.BROADCAST_BYTES), ((10, False, 1), 0), ((3, True, 7), 0)],
)
def test_dedup_lines_matches_brute_force(spark, monkeypatch, options, broadcast_bytes):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    templates = [
        "line {}",
        " LINE {}\r",
        "\tLine {} ",
        "Élan {}",
        "élan {}",
        "\u00a0line {}",
        "",
        " ",
    ]
    rows = [
        (
            100 + i,
            "\n".join(
                rng.choice(templates).format(rng.randrange(30)) for _ in range(8)
            ),
        )
        for i in range(100)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (20, random_text(0, 450_000, line_words=9) + "\nline 1" * 30_000),
        (21, "line 2"),
    ]
    result = dedup_lines(
        with_conflicting_columns(create_docs_df(spark, rows)), *options
    )
    result = result.select("doc_id", "text", "n_lines", "n_dropped")
    assert_rows_equal(result, brute_force(rows, *options))


def test_drops_only_rows_made_blank_by_deduplication(spark):
    rows = [
        (1, "menu\nown\nmenu"),
        (2, "MENU\n \n"),
        (3, "more\nmenu"),
        (4, " "),
        (5, None),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, "menu\nown"), (3, "more"), *rows[3:]]
    )


def test_repeat_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    duplicates = hashes[:2000]
    repeat_filter = RepeatFilter(32_000)
    partitions = np.array_split(
        np.concatenate([duplicates[:500], hashes, duplicates[500:]]), 5
    )
    filters_df = spark.createDataFrame(
        pa.Table.from_batches(map(repeat_filter.build, partitions))
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 37):
        twice_seen = repeat_filter.twice_seen(filters_df)
    assert might_be_repeated(twice_seen, duplicates).all()
    assert might_be_repeated(twice_seen, hashes[2000:]).mean() < 0.03


def test_handles_empty_table_and_rejects_invalid_config(spark):
    assert dedup_lines(create_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        dedup_lines(create_docs_df(spark, []), min_documents=1)


def test_report_matches_brute_force_on_sample_data(spark):
    cleaned = brute_force(
        read_sample_rows("documents", "doc_id", "text"), 10, keep_first=False
    )
    expected = [
        (i, n, n_dropped, hashlib.sha256(t.encode()).hexdigest())
        for i, t, n, n_dropped in cleaned
    ]
    assert_rows_equal(boilerplate_report(spark, data_dir("sf0.01")), expected)
