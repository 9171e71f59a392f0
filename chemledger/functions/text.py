"""Column expressions for strings and slash-separated paths."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    translate,
    trim,
)

# Unicode White_Space characters, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of a single character in the text."""
    return length(text) - length(replace(text, lit(character)))


def file_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has none."""
    return left(path, length(path) - length(file_name(path)) - 1)


def ancestor_folders(folder: Column | str) -> Column:
    """Return the paths of a folder and all its ancestors, each with a trailing slash."""
    segments = split(folder, "/")

    def build_prefix(depth: Column) -> Column:
        return concat(array_join(F.slice(segments, 1, depth), "/"), lit("/"))

    return transform(sequence(lit(1), size(segments)), build_prefix)


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove ``suffix`` from text that is known to end with it."""
    return left(text, length(text) - len(suffix))


def normalize_error_message(message: Column | str) -> Column:
    """Normalize an error message so that errors with the same cause group together.

    Keeps the first line, lowercases ASCII letters, masks numbers with ``#`` and collapses spaces.
    """
    first_line = substring_index(message, "\n", 1)
    lowercased = translate(first_line, string.ascii_uppercase, string.ascii_lowercase)
    masked = regexp_replace(regexp_replace(lowercased, "[0-9]+", "#"), " +", " ")
    return coalesce(null_if_empty(trim(masked)), lit("unknown"))
