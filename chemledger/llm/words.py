"""Splitting texts into words, and sliding windows over them, in built-in functions."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    split,
    translate,
    when,
)

# A word is a run of ASCII letters, ASCII digits and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEPARATORS = re.sub(WORD_PATTERN, "", "".join(map(chr, range(128))))
_WINDOWS_PER_BLOCK = 256


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z and nothing else, so no locale or Unicode version matters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text, with A to Z lower-cased.

    Turning all separators into spaces and splitting there is much faster than matching ``WORD``.
    """
    spaces = " " * len(SEPARATORS)
    plain = translate(
        text, string.ascii_uppercase + SEPARATORS, string.ascii_lowercase + spaces
    )
    return array_remove(split(plain, " "), "")


def split_and_pad_words(texts: DataFrame, at_least: int) -> DataFrame:
    """Replaces ``text`` by ``n_words`` and ``words``, of which there are ``at_least`` so many.

    A shorter text is filled up with empty words, which equal no real one. So every text has a first
    window that can carry its count, and none has to be split a second time.
    """
    found = col("words")
    filled = concat(found, array_repeat(lit(""), at_least - size(found)))
    return texts.withColumn("words", words(col("text"))).select(
        *texts.drop("text").columns,
        size(found).cast("bigint").alias("n_words"),
        when(size(found) < at_least, filled).otherwise(found).alias("words"),
    )


def word_windows(worded: DataFrame, width: int, margin: int = 0) -> DataFrame:
    """Replaces ``words`` by a row for every ``width`` consecutive words, starting ``at`` a place.

    ``word`` reads a row's words and ``margin`` more on either side. They lie in a short block that
    many rows share, so no array is built for a row and all stays within generated code, which runs
    several times faster than a lambda over the text.
    """
    start = col("start")
    last = size("words") - width
    starts = when(last >= 0, sequence(lit(0), last, lit(_WINDOWS_PER_BLOCK)))
    block_at = greatest(start - margin, lit(0))
    blocks = worded.withColumn("start", explode(starts)).withColumns(
        {
            "end": least(start + _WINDOWS_PER_BLOCK - 1, last),
            "block_at": block_at,
            "block": F.slice(
                "words", block_at + 1, _WINDOWS_PER_BLOCK + width + 2 * margin
            ),
        }
    )
    windows = blocks.withColumn("at", explode(sequence(start, "end")))
    return windows.drop("words", "start", "end")


def word(offset: int) -> Column:
    """The word that far from ``at`` in a row of ``word_windows``; null beyond the text's ends."""
    return get("block", col("at") - col("block_at") + offset)
