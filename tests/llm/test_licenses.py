from __future__ import annotations

import random

import pytest

from chemledger.llm import corpus
from chemledger.llm.license_templates import BASE_PHRASES, NOTICES, TEMPLATES, Template
from chemledger.llm.licenses import scan_licenses
from chemledger.llm.queries import license_report
from tests.helpers import assert_rows_equal, data_dir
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


def find_exact_spans(text, templates=BASE_PHRASES):
    words = split_words(text)
    return sorted(
        (pos, pos + len(phrase) - 1, template_id, template.label, 1.0)
        for template_id, template in enumerate(templates)
        for phrase in [split_words(template.text)]
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    )


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, 0])
def test_finds_every_exact_phrase_occurrence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    fragments = "under the|MIT license|Apache|license, version|2|CC|cc-BY|nc|é".split(
        "|"
    )
    rng = random.Random(0)
    rows = [(100 + i, " ".join(rng.choices(fragments, k=120))) for i in range(40)]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "cc by nc cc by nc"),
        (8, "cc by nc"),
        (8, "cc by nc"),
        (8, "cc by"),
    ]
    rows.append(
        (9, random_text(0, 300_000) + " under\nthe_MIT license" + " cc by nc" * 5000)
    )
    templates = [*BASE_PHRASES, Template("echo", "cc cc cc")]
    result = scan_licenses(
        with_conflicting_columns(create_docs_df(spark, rows)), templates
    )
    expected = [
        (i, len(split_words(text)), find_exact_spans(text, templates))
        for i, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "n_words", "spans"), expected)
    assert not uses_python_udf(result)


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, 0])
def test_each_text_is_read_once(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *EDGE_CASE_ROWS,
        (8, "cc by nc"),
        (8, "cc by nc"),
        (9, "cc by"),
        (10, "see CC-BY-NC"),
    ]
    docs, read_counter = with_read_counter(create_docs_df(spark, rows))
    result = scan_licenses(docs, BASE_PHRASES).select("doc_id", "n_words", "spans")
    assert_rows_equal(
        result,
        [(i, len(split_words(text)), find_exact_spans(text)) for i, text in rows],
    )
    assert read_counter.value == len(rows)


def test_merges_adjacent_diagonals_into_one_span(spark):
    notice = split_words(next(t.text for t in NOTICES if t.label == "mit"))
    reworded = [*notice[:9], "extra", "words", *notice[9:18], *notice[19:]]
    rows = [
        (1, " ".join(["intro", *reworded, "outro"])),
        (2, " ".join(notice[:12])),
        (3, " ".join(notice[15:] + notice[:15])),
        (4, " ".join(notice + notice)),
    ]
    by_id = {
        row.doc_id: row for row in scan_licenses(create_docs_df(spark, rows)).collect()
    }
    (span,) = by_id[1].spans
    assert (span.first_word, span.last_word, span.label) == (1, len(reworded), "mit")
    assert by_id[1].score == pytest.approx((len(notice) - 1) / len(reworded))
    assert (by_id[2].labels, by_id[3].labels, by_id[3].score) == ([], [], 0)
    assert [(s.first_word, s.similarity) for s in by_id[4].spans] == [
        (0, 1),
        (len(notice), 1),
    ]


def test_every_template_matches_its_own_text(spark):
    rows = [
        (template_id, template.text) for template_id, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(create_docs_df(spark, rows)).collect():
        assert (row.doc_id, 1) in [
            (span.template, span.similarity) for span in row.spans
        ]


def test_handles_empty_inputs_and_rejects_short_templates(spark):
    assert scan_licenses(create_docs_df(spark, [])).count() == 0
    assert_rows_equal(
        scan_licenses(create_docs_df(spark, [(1, "cc by nc")]), []),
        [(1, 3, [], [], 0.0)],
    )
    with pytest.raises(ValueError):
        scan_licenses(create_docs_df(spark, []), [Template("mit", "MIT license")])


def test_report_matches_reference_on_sample_data(spark):
    def build_expected_row(doc_id, text):
        starts = [span[0] for span in find_exact_spans(text)]
        labels = ",".join(sorted({span[3] for span in find_exact_spans(text)}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        return doc_id, len(split_words(text)), len(starts), *start_bounds, labels

    report = license_report(spark, data_dir("sf0.01")).collect()
    rows = read_sample_rows("documents", "doc_id", "text")
    assert_rows_equal(
        [row[:6] for row in report], [build_expected_row(*row) for row in rows]
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in report
    )
    assert any("gpl-3" in row.labels for row in report)
