from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from chemledger.llm.language import train_language_model
from chemledger.llm.queries import language_report
from tests.helpers import assert_rows_equal, data_dir, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    read_sample_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (1, "The weather is nothing that they think of, with the others.", "en"),
    (2, "Die Zeitung über das schöne Wetter ist nicht schlecht.", "de"),
    (2, "Die Zeitung über das schöne Wetter ist nicht schlecht.", "de"),
    (None, "La canción del niño es una nación.", "es"),
    (4, None, "fr"),
    (5, "A text without a language", None),
]


def split_letter_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", (text or "").replace("İ", "i").lower())


def features(word, level):
    padded = f" {word} " if level > 1 else word
    return (
        [padded[pos : pos + level] for pos in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def brute_force(training_rows, texts):
    counts = defaultdict(Counter)
    for _, text, lang in training_rows:
        for word in split_letter_words(text) if lang else []:
            for level in range(6):
                counts[lang, level].update(features(word, level))
    languages = sorted({lang for lang, _ in counts})
    for text in texts:
        gains, word_counts = dict.fromkeys(languages, 0.0), Counter(
            split_letter_words(text)
        )
        for word, count in word_counts.items():
            for level in (0, 5, 4, 3, 2, 1):
                tables = {lang: counts[lang, level] for lang in languages}
                known_features = [
                    f
                    for f in features(word, level)
                    if any(f in t for t in tables.values())
                ]
                for lang, table in tables.items():
                    frequencies = [
                        table[f] / table.total() for f in known_features if f in table
                    ]
                    log_scores = [
                        math.log(frequency / 1e-5) + 1 for frequency in frequencies
                    ]
                    gains[lang] += count * sum(log_scores) / max(len(known_features), 1)
                if known_features:
                    break
        best_lang, temperature = max(languages, key=gains.get), math.sqrt(
            word_counts.total() or 1
        )
        score = 1 / sum(
            math.exp((gain - gains[best_lang]) / temperature) for gain in gains.values()
        )
        yield (best_lang, score) if regex.search(r"\p{L}", text or "") else ("und", 0.0)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS))
    )


def test_handles_edge_cases_unseen_words_and_long_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "thinking"),
        (21, "SCHÖNHEIT"),
        (22, "estación"),
        (23, "中文"),
    ]
    rows += [(24, "\u0301"), (25, "the " * 250_000 + "nicht " * 400_000)]
    result = model.identify(with_conflicting_columns(create_docs_df(spark, rows)))
    expected = list(brute_force(TRAINING_ROWS, [text for _, text in rows]))
    assert [lang for lang, _ in expected[-6:]] == ["en", "de", "es", "de", "und", "de"]
    expected_rows = [
        (doc_id, *prediction, "my result")
        for (doc_id, _), prediction in zip(rows, expected)
    ]
    assert_rows_equal(
        result.select("doc_id", "lang_pred", "score", "result"), expected_rows
    )


def test_empty_tables(spark, model):
    assert model.identify(create_docs_df(spark, [])).collect() == []
    empty_model = train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert_rows_equal(
        empty_model.identify(create_docs_df(spark, [(1, "words")])),
        [(1, "words", "und", 0.0)],
    )


def test_downsamples_only_high_resource_languages(spark):
    rows = [(i, "a" * (i + 1), "big") for i in range(300)] + [(300, "rare", "small")]
    model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, rows), documents_per_language=30
    )
    assert model.languages == ["big", "small"]
    assert 10 < len(model.levels[0].features) < 60


def test_exceeding_max_entries_raises_instead_of_truncating(spark, model):
    train_df = create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS)
    n_entries = sum(len(level.gains) for level in model.levels)
    assert (
        train_language_model(train_df, max_entries=n_entries).languages
        == model.languages
    )
    with pytest.raises(ValueError, match=f"would have {n_entries} entries"):
        train_language_model(train_df, max_entries=n_entries - 1)


def test_texts_without_letters_do_not_count_toward_sample_size(spark):
    rows = [(i, [None, "", "42"][i % 3], "de") for i in range(3000)]
    rows += [(-i, f"wort{'e' * i}", "de") for i in range(1, 6)]
    model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, rows), documents_per_language=30
    )
    assert model.languages == ["de"] and len(model.levels[0].features) == 5


def test_held_out_accuracy_on_sample_data(spark):
    true_labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    report = language_report(spark, data_dir("sf0.01")).collect()
    assert len(report) == len(true_labels) and all(
        0 <= row.score <= 1 for row in report
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in report
    )
    correct = [
        row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out
    ]
    assert sum(correct) / len(correct) > 0.98
