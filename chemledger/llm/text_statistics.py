"""Language-agnostic, document-level statistics for text quality filtering."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from chemledger.llm.batches import (
    ASCII_SPACE,
    BETWEEN_NEWLINES,
    Tokens,
    build_byte_class_table,
    map_texts,
    struct_array,
    tokenize,
    utf8_bytes,
)

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_line_share",
)

_SHORT_WORD_LENGTH = 3
_PUNCTUATION = ".,;:?!'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
_BYTE_CLASSES = build_byte_class_table(
    ASCII_SPACE, string.ascii_uppercase, string.digits, _PUNCTUATION, _SYMBOLS
)


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTICS``, all 0 for null, empty or blank text.

    Words are split on whitespace, and character shares exclude whitespace. ``stutter_share`` is the
    fraction of words that repeat the previous word, and ``top_word_share`` is the relative
    frequency of the text's most common word.
    """
    return map_texts(
        text, _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = tokenize(texts)
    lines = tokenize(texts, BETWEEN_NEWLINES)
    text_ids = words.owners
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, vocab_values[words.codes], len(texts))

    lengths = pc.utf8_length(words.distinct).to_numpy()
    has_letter = pc.match_substring_regex(words.distinct, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    n_chars = sum_per_text(lengths)
    upper, digits, punctuation, symbols = _count_character_classes(texts) / np.maximum(
        n_chars, 1
    )
    n_distinct_words, top_word_count = _token_diversity(words)
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    return struct_array(
        words=words.counts.astype(np.float64),
        word_length=n_chars / n_words,
        words_per_line=words.counts / n_lines,
        upper_share=upper,
        digit_share=digits,
        punctuation_share=punctuation,
        symbol_share=symbols,
        short_word_share=sum_per_text(lengths <= _SHORT_WORD_LENGTH) / n_words,
        letterless_word_share=sum_per_text(~has_letter) / n_words,
        distinct_word_share=n_distinct_words / n_words,
        top_word_share=top_word_count / n_words,
        stutter_share=np.bincount(text_ids[1:][is_repeat], minlength=len(texts))
        / n_words,
        distinct_line_share=_token_diversity(lines)[0] * (words.counts > 0) / n_lines,
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the uppercase letters, digits, punctuation marks and symbols in each text."""
    data, offsets = utf8_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    class_positions = (
        np.flatnonzero(byte_classes == class_id) for class_id in range(1, 5)
    )
    return np.stack(
        [np.diff(np.searchsorted(positions, offsets)) for positions in class_positions]
    )


def _token_diversity(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token count and the highest token frequency for each text."""
    pairs, counts = np.unique(tokens.owners << 32 | tokens.codes, return_counts=True)
    max_counts = np.zeros(len(tokens.counts), np.int64)
    np.maximum.at(max_counts, pairs >> 32, counts)
    return np.bincount(pairs >> 32, minlength=len(max_counts)), max_counts
