"""Language identification with a word-based backoff model.

A word known to at least one language is scored by its log frequency in each language.
Out-of-vocabulary words back off to successively shorter character n-grams until one is known. A
language that lacks the word or n-gram gets a fixed penalty (Jauhiainen, Lindén and Jauhiainen,
"HeLI, a Word-Based Backoff Method for Language Identification", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    xxhash64,
)

from chemledger.llm.batches import (
    Batches,
    Tokens,
    iter_text_chunks,
    expand_ranges,
    map_texts,
    struct_array,
    tokenize,
)
from chemledger.llm.corpus import (
    broadcast_if_small,
    document_key,
    checkpoint_and_release_shuffles,
    with_struct_fields,
)

UNDETERMINED = "und"
WHOLE_WORD = 0
_LETTER_PATTERN = r"\p{L}"
_NON_LETTERS_PATTERN = r"[^\p{L}\p{M}]+"


@dataclass(frozen=True)
class FrequencyTable:
    """Sparse feature-by-language table of gains, for words or for n-grams of one length.

    A gain is the log frequency minus the penalty, so a missing entry has a gain of zero.
    """

    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, features: pa.Array, row_indices: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Return the mean gain for each row and language, ignoring unknown features."""
        feature_ids = (
            pc.index_in(features.cast(pa.string()), self.features)
            .fill_null(-1)
            .to_numpy()
        )
        feature_ids, row_indices = (
            feature_ids[feature_ids >= 0],
            row_indices[feature_ids >= 0],
        )
        entries, match_indices = expand_ranges(
            self.offsets[feature_ids], np.diff(self.offsets)[feature_ids]
        )
        flat_indices = row_indices[match_indices] * shape[1] + self.languages[entries]
        sums = np.bincount(
            flat_indices, self.gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        return (
            sums / np.maximum(np.bincount(row_indices, minlength=shape[0]), 1)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Backoff model with words in ``levels[0]`` and character n-grams in ``levels[n]``."""

    languages: list[str]
    levels: list[FrequencyTable]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and a confidence ``score`` from 0 to 1, without a shuffle.

        Predictions depend only on the full text, so duplicate rows get equal results and other
        columns may be null. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model is empty. Ties between languages are broken alphabetically.
        """
        result = map_texts(col("text"), self._predict, "lang_pred string, score double")
        return with_struct_fields(docs, result)

    def _predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            unknown = pa.repeat(UNDETERMINED, len(texts))
            return struct_array(lang_pred=unknown, score=np.zeros(len(texts)))
        words = tokenize_words(texts)
        doc_indices = words.owners
        gains_by_language = self._word_gains(words.distinct).T
        gains = np.stack(
            [
                np.bincount(doc_indices, g[words.codes], len(texts))
                for g in gains_by_language
            ],
            1,
        )
        # Words are strongly correlated, so scale by the square root of the word count.
        logits = gains / np.sqrt(np.maximum(words.counts, 1))[:, None]
        confidence = 1 / np.exp(logits - logits.max(1, keepdims=True)).sum(1)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        predictions = pa.array(self.languages).take(gains.argmax(1))
        return struct_array(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, confidence, 0.0),
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        n_languages = len(self.languages)
        row_indices = np.arange(len(words))
        gains = self.levels[WHOLE_WORD].mean_gains(
            words, row_indices, (len(words), n_languages)
        )
        for length in range(len(self.levels) - 1, WHOLE_WORD, -1):
            unscored = np.flatnonzero(~gains.any(1))
            if len(unscored):
                ngrams, word_indices = _character_ngrams(
                    words.take(unscored).to_pylist(), length
                )
                gains[unscored] = self.levels[length].mean_gains(
                    ngrams, word_indices, (len(unscored), n_languages)
                )
        return gains


def train_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 10_000,
    max_gram: int = 5,
    min_frequency: float = 1e-5,
    max_entries: int = 3_000_000,
) -> LanguageModel:
    """Train on word and n-gram counts from rows with a ``lang`` and a letter in their ``text``.

    A language with more than ``documents_per_language`` such rows is downsampled to about that
    many, by a hash of id and text. Features below ``min_frequency`` in a language are pruned.
    Every task holds the model in memory, so more than ``max_entries`` (feature, language) pairs
    raise a ``ValueError``.
    """
    if min_frequency <= 0 or max_entries < 1:
        raise ValueError("A model needs a cut-off above zero and room for an entry")
    valid_df = labelled_df.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset=["lang"]
    )
    valid_df = valid_df.filter(col("text").rlike(_LETTER_PATTERN))
    doc_counts_df = broadcast_if_small(
        valid_df.groupBy("lang").count(), octet_length("lang")
    )
    is_sampled = pmod(xxhash64(document_key()), col("count")) < documents_per_language
    sample_df = (
        valid_df.join(doc_counts_df, "lang").filter(is_sampled).select("lang", "text")
    )
    partial_counts_df = sample_df.mapInArrow(
        _count_words, "lang string, word string, n bigint"
    )
    word_counts_df = partial_counts_df.groupBy("lang", "word").agg(
        F.sum("n").alias("n")
    )
    grouped_features = _explode_features(word_counts_df, max_gram).groupBy(
        "lang", "level", "feature"
    )
    feature_counts_df = checkpoint_and_release_shuffles(
        grouped_features.agg(F.sum("n").alias("n"))
    )

    totals_df = feature_counts_df.groupBy("lang", "level").agg(
        F.sum("n").alias("total")
    )
    frequencies_df = feature_counts_df.join(
        broadcast_if_small(totals_df, octet_length("lang")), ["lang", "level"]
    )
    cutoff_ratio = col("n") / col("total") / min_frequency
    frequent_df = frequencies_df.filter(cutoff_ratio >= 1).withColumn(
        "gain", log(cutoff_ratio) + 1
    )
    if (n_entries := frequent_df.count()) > max_entries:
        raise ValueError(
            f"The model would have {n_entries} entries. Raise max_entries from {max_entries} if "
            f"the executors have room for them, or else min_frequency from {min_frequency}."
        )
    table = frequent_df.select("level", "feature", "lang", "gain").toArrow()
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    by_level = (table.filter(pc.field("level") == n) for n in range(max_gram + 1))
    return LanguageModel(
        languages, [_build_frequency_table(entries, languages) for entries in by_level]
    )


def tokenize_words(texts: pa.Array) -> Tokens:
    """Split texts into lowercase runs of letters, applying the regex once per distinct token."""
    tokens = tokenize(texts)
    split = pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), _NON_LETTERS_PATTERN)
    is_nonempty = pc.binary_length(split.flatten()).to_numpy() > 0
    words = split.flatten().filter(is_nonempty).dictionary_encode()
    starts = np.append(0, np.cumsum(is_nonempty))[split.offsets.to_numpy()]
    counts = np.diff(starts)[tokens.codes]
    positions, _ = expand_ranges(starts[tokens.codes], counts)
    offsets = np.append(0, np.cumsum(counts))[tokens.offsets]
    return Tokens(words.dictionary, words.indices.to_numpy()[positions], offsets)


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                distinct, codes, _ = tokenize_words(chunk)
                columns = [pa.repeat(lang, len(distinct)), distinct.cast(pa.string())]
                yield pa.record_batch(
                    [*columns, np.bincount(codes)], ["lang", "word", "n"]
                )


def _ngram_padding(length: int) -> str:
    """Return a format string that marks word boundaries with spaces.

    Unigrams are not padded, because a space on its own carries no information.
    """
    return " %s " if length > 1 else "%s"


def _explode_features(word_counts_df: DataFrame, max_gram: int) -> DataFrame:
    """Explode each word count into one row for the word and one for each of its n-grams."""
    ngrams = (
        regexp_extract_all(
            format_string(_ngram_padding(n), "word"), lit(f"(?=(.{{{n}}})).")
        )
        for n in range(1, max_gram + 1)
    )
    levels = posexplode(array(array("word"), *ngrams)).alias("level", "feature")
    return word_counts_df.select("lang", "n", levels).withColumn(
        "feature", explode("feature")
    )


def _character_ngrams(words: list[str], length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of all words and the index of each n-gram's source word."""
    padding_format = _ngram_padding(length)
    padded = [padding_format % word for word in words]
    ngrams = [
        word[i : i + length] for word in padded for i in range(len(word) - length + 1)
    ]
    counts = np.maximum(np.fromiter(map(len, padded), np.int64) - length + 1, 0)
    return pa.array(ngrams, pa.string()), np.repeat(np.arange(len(words)), counts)


def _build_frequency_table(entries: pa.Table, languages: list[str]) -> FrequencyTable:
    entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
    features = entries["feature"].combine_chunks().dictionary_encode()
    return FrequencyTable(
        features.dictionary,
        np.searchsorted(
            features.indices.to_numpy(), np.arange(len(features.dictionary) + 1)
        ),
        pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy(),
        entries["gain"].to_numpy(),
    )
