"""Line-level deduplication across documents, to remove boilerplate such as menus and footers.

The first pass builds once-seen and twice-seen Bloom filters from the hashes of all lines. The
second pass shuffles only the candidates that match the twice-seen filter, counts them exactly by
text and finds their first occurrence. Only the line numbers to drop are then joined back to the
documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    when,
)

from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.llm.batches import ASCII_SPACE, Batches, iter_text_chunks, hash_strings
from chemledger.llm.bloom import sparse_join
from chemledger.llm.corpus import (
    broadcast_if_small,
    select_key_and_text,
    checkpoint_and_release_shuffles,
    unique_column_name,
    text_or_empty,
    with_key,
)
from chemledger.llm.repeat_filter import FILTER_SCHEMA, RepeatFilter, might_be_repeated


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, keep_first: bool = True, min_chars: int = 1
) -> DataFrame:
    """Drop duplicate lines from ``text``, and add ``n_lines`` (before dropping) and ``n_dropped``.

    Lines are split on line feeds and compared after ASCII whitespace trimming and ASCII
    lowercasing. A normalized line of at least ``min_chars`` code points that occurs in at least
    ``min_documents`` documents is dropped everywhere. With ``keep_first``, its first occurrence in
    the document with the lowest id is kept. The remaining lines are joined with line feeds.

    A null or empty text counts as one empty line and is unchanged. Rows with the same id and text
    count as one document and get the same result; other rows sharing an id are ordered by text
    hash, and null ids sort last. Other columns pass through, and runtime is linear in text length.
    """
    result_col = unique_column_name(docs, "cleaned")
    cleaned_df = _with_cleaned_text(
        docs, result_col, min_documents, keep_first, min_chars
    )
    fields = ("text", "n_lines", "n_dropped")
    return cleaned_df.withColumns(
        {field: col(result_col)[field] for field in fields}
    ).drop(result_col)


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, keep_first: bool = True, min_chars: int = 1
) -> DataFrame:
    """Deduplicate lines like ``dedup_lines``, but omit the counts and drop rows that become blank."""
    result_col = unique_column_name(docs, "cleaned")
    cleaned_df = _with_cleaned_text(
        docs, result_col, min_documents, keep_first, min_chars
    )
    result = col(result_col)
    has_content = result.text.rlike(f"[^{ASCII_SPACE}]")
    filtered_df = cleaned_df.filter((result.n_dropped == 0) | has_content)
    return filtered_df.withColumn("text", result.text).drop(result_col)


def _with_cleaned_text(
    docs: DataFrame,
    result_col: str,
    min_documents: int,
    keep_first: bool,
    min_chars: int,
) -> DataFrame:
    """Add a struct column with the cleaned text, original line count and dropped line count."""
    if min_documents < 2 or min_chars < 1:
        raise ValueError("A repeated line has at least one character and two documents")
    to_drop_df = _lines_to_drop(
        _find_candidate_duplicates(select_key_and_text(docs), min_chars),
        min_documents,
        keep_first,
    )
    keyed_df, key_col = with_key(docs)
    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    joined_df = sparse_join(
        keyed_df,
        to_drop_df.toDF(key_col, dropped_col),
        key_col,
        "left",
        4 * size(dropped_col),
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col(lines_col)[index]), "\n"
    )
    result = struct(
        when(col(dropped_col).isNull(), col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        size(lines_col).cast("bigint").alias("n_lines"),
        coalesce(array_size(dropped_col), lit(0)).cast("bigint").alias("n_dropped"),
    )
    split_df = joined_df.withColumn(lines_col, F.split(text_or_empty(), "\n"))
    return with_column_evaluated_once(split_df, result_col, result).drop(
        key_col, dropped_col, lines_col
    )


def _find_candidate_duplicates(texts_df: DataFrame, min_chars: int) -> DataFrame:
    """Return (key, number, line) for every duplicate line, plus a few false positives."""
    (n_lines,) = texts_df.agg(F.sum(size(F.split("text", "\n")))).first()
    repeat_filter = RepeatFilter(n_lines or 0)

    def build_filters(batches: Batches) -> Batches:
        for batch in batches:
            chunks = _normalize_lines(batch["text"], min_chars)
            yield repeat_filter.build(
                np.concatenate([hash_strings(chunk["line"]) for chunk in chunks])
            )

    filters_df = texts_df.select("text").mapInArrow(build_filters, FILTER_SCHEMA)
    twice_seen = texts_df.sparkSession.sparkContext.broadcast(
        repeat_filter.twice_seen(filters_df)
    )

    def probe_filter(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in _normalize_lines(batch["text"], min_chars):
                candidates = chunk.filter(
                    might_be_repeated(twice_seen.value, hash_strings(chunk["line"]))
                )
                yield candidates.set_column(
                    0, "key", batch["key"].take(candidates["row"])
                )

    key_type = texts_df.schema["key"].dataType.simpleString()
    return checkpoint_and_release_shuffles(
        texts_df.mapInArrow(probe_filter, f"key {key_type}, number int, line string")
    )


def _normalize_lines(texts: pa.Array, min_chars: int) -> Batches:
    """Yield (row, number, line) for trimmed, lowercased lines at least ``min_chars`` long."""
    row_offset = 0
    for chunk in iter_text_chunks(texts):
        split = pc.split_pattern(pc.ascii_lower(chunk), "\n")
        lines = pc.ascii_trim(split.flatten(), ASCII_SPACE).cast(pa.string())
        row_indices = pc.list_parent_indices(split).to_numpy()
        line_numbers = (
            np.arange(len(row_indices)) - split.offsets.to_numpy()[row_indices]
        ).astype(np.int32)
        batch = pa.record_batch(
            {"row": row_indices + row_offset, "number": line_numbers, "line": lines}
        )
        yield batch.filter(pc.greater_equal(pc.utf8_length(lines), min_chars))
        row_offset += len(chunk)


def _lines_to_drop(
    candidates_df: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return (key, dropped) with the line numbers to drop from each document."""
    doc_lines_df = candidates_df.groupBy("line", "key").agg(
        F.min("number").alias("number")
    )
    position = struct("key", "number")
    doc_counts_df = doc_lines_df.groupBy("line").agg(
        count("*").alias("n"), F.min(position).alias("first")
    )
    duplicates_df = doc_counts_df.filter(col("n") >= min_documents).drop("n")
    to_drop_df = candidates_df.join(
        broadcast_if_small(duplicates_df, octet_length("line")), "line"
    )
    if keep_first:
        to_drop_df = to_drop_df.filter(position != col("first"))
    return to_drop_df.groupBy("key").agg(collect_set("number").alias("dropped"))
