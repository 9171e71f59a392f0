"""Benchmark decontamination by winnowing, using only built-in Spark functions.

In each sliding window of word k-grams, the one with the smallest hash is selected as a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Two texts that share a long enough span select
the same k-gram in it, so joining documents and benchmark items on fingerprint misses no such span.
Each fingerprint stores its context words. A hit is expanded to every window that contains it, and
the windows that also occur in an item are merged into maximal spans. The result is therefore exact,
no text is read again, and the cost of a hit does not depend on how many items share its k-gram.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from chemledger.llm.bloom import bloom_prefilter, sparse_join
from chemledger.llm.corpus import (
    select_key_and_text,
    checkpoint_and_release_shuffles,
    with_key,
)
from chemledger.llm.words import split_and_pad_words, word, word_windows, words
from chemledger.scaling.joins import splittable

# Items that share a passage are split into buckets of roughly this maximum size.
LIST_ITEMS = 1024


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, spans, item_ids) for every row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. A word is contaminated if it is part of a match with
    ``window`` consecutive words of an item, or with a whole item that is shorter. ``spans`` lists
    the maximal zero-based (first_word, last_word) runs of contaminated words, and ``item_ids`` the
    matched items, sorted and distinct.

    Null and empty texts have no words and match nothing, on either side. An item with a null id
    can match but is not listed. Duplicate rows each get a result, null document ids are kept,
    other columns are ignored, and the cost is linear in the text length.
    """
    doc_fingerprints, item_fingerprints = _build_fingerprints(
        split_and_pad_words(select_key_and_text(docs), window), benchmark, window
    )
    hits = checkpoint_and_release_shuffles(
        bloom_prefilter(
            doc_fingerprints, item_fingerprints, "fingerprint", col("opens")
        )
    )
    passage_items = checkpoint_and_release_shuffles(
        _expand_to_passages(item_fingerprints).select("passage", "item_id").distinct()
    )
    passages = passage_items.groupBy("passage").agg(
        ceil(count("*") / LIST_ITEMS).alias("n_lists")
    )
    matches = sparse_join(
        _candidate_windows(hits), passages, "passage", "inner", octet_length("passage")
    )
    matches = checkpoint_and_release_shuffles(
        matches.select("key", "first_word", "last_word", "passage", "n_lists")
    )
    contamination = (
        _merge_overlaps(matches)
        .groupBy("key")
        .agg(
            F.sum(col("last_word") - col("first_word") + 1).alias("n_hit"),
            sort_array(collect_list(struct("first_word", "last_word"))).alias("spans"),
        )
    )
    passage_items = passage_items.join(splittable(passages, "passage"), "passage")
    contamination = contamination.join(
        _collect_matched_items(matches, passage_items), "key", "left"
    )
    word_counts = hits.filter("opens").select("key", "n_words")
    return word_counts.join(splittable(contamination, "key"), "key", "left").select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` would find a match, preserving all columns."""
    keyed_docs, key_col = with_key(docs)
    tokenized_docs = select_key_and_text(docs).select(
        "key", words(col("text")).alias("words")
    )
    doc_fingerprints, item_fingerprints = _build_fingerprints(
        tokenized_docs, benchmark, window
    )
    distinct_fingerprints = item_fingerprints.select("fingerprint").distinct()
    windows = _candidate_windows(
        sparse_join(doc_fingerprints, distinct_fingerprints, "fingerprint", "left_semi")
    )
    passages = _expand_to_passages(item_fingerprints).select("passage").distinct()
    matches = sparse_join(
        windows, passages, "passage", "left_semi", octet_length("passage")
    )
    return sparse_join(
        keyed_docs, matches.select("key").distinct().toDF(key_col), key_col, "left_anti"
    ).drop(key_col)


def _build_fingerprints(
    tokenized_docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document and item fingerprints. ``opens`` flags one per document row."""
    if window < 1:
        raise ValueError("A window has at least one word")
    items = benchmark.select("item_id", words(col("text")).alias("words"))
    items = items.filter(size("words") > 0)
    items = items.withColumn("length", least(size("words"), lit(window)))
    lengths_by_guarantee: dict[int, list[int]] = {}
    for (length,) in sorted(items.select("length").distinct().collect()) or [(window,)]:
        lengths_by_guarantee.setdefault(
            _guarantee_threshold(length, window), []
        ).append(length)

    item_dfs, doc_dfs = [], []
    for guarantee, lengths in lengths_by_guarantee.items():
        item_dfs.append(
            winnow(items.filter(col("length").isin(lengths)), guarantee, window)
        )
        metadata_cols = {
            "lengths": lit(lengths),
            "opens": col("opens") & lit(not doc_dfs),
        }
        doc_dfs.append(
            winnow(tokenized_docs, guarantee, window).withColumns(metadata_cols)
        )
    return _union(doc_dfs), _union(item_dfs)


def _guarantee_threshold(length: int, window: int) -> int:
    """Return an item's guarantee threshold: ``window``, halved until it is at most ``length``.

    Halving limits the number of passes over the documents, whatever lengths the short items have.
    """
    while window > length:
        window //= 2
    return window


def winnow(tokenized: DataFrame, guarantee: int, max_span: int) -> DataFrame:
    """Replace ``words`` with fingerprints, at least one in any ``guarantee`` consecutive words.

    Each covers the positions from ``at`` to ``end`` (exclusive). Its context words, ``around``,
    start at ``around_at`` and cover every span of ``max_span`` words that contains it. ``opens``
    flags the first fingerprint of each text.
    """
    n_grams = max(guarantee // 2, 1)
    k = guarantee - n_grams + 1
    # Index words and k-grams from one position before the window to cover the previous window too.
    word_hashes = {f"word{i}": xxhash64(word(i - 1)) for i in range(guarantee + 1)}
    # Store each k-gram's index in the low bits of its hash, so the minimum also gives its position.
    index_mask = (1 << n_grams.bit_length()) - 1
    gram_hashes = {
        f"gram{i}": xxhash64(*list(word_hashes)[i : i + k])
        .bitwiseAND(~index_mask)
        .bitwiseOR(i)
        for i in range(n_grams + 1)
    }
    previous_min, current_min = (
        reduce(least, map(col, list(gram_hashes)[i : i + n_grams])) for i in (0, 1)
    )
    position = col("at") + current_min.bitwiseAND(index_mask).cast("int") - 1
    position_if_new = when(
        (col("at") == 0) | (current_min != previous_min), array(position)
    )
    windows = (
        word_windows(tokenized, guarantee, max_span)
        .withColumns(word_hashes)
        .withColumns(gram_hashes)
    )
    context_start = greatest(col("at") + k - max_span, lit(0))
    return (
        windows.withColumn("opens", col("at") == 0)
        .withColumn("at", explode(position_if_new))
        .select(
            *tokenized.drop("words").columns,
            "opens",
            "at",
            (col("at") + k).alias("end"),
            xxhash64(lit(guarantee), *map(word, range(k))).alias("fingerprint"),
            context_start.alias("around_at"),
            F.slice(
                "block", context_start - col("block_at") + 1, 2 * max_span - k
            ).alias("around"),
        )
    )


def _candidate_windows(hits: DataFrame) -> DataFrame:
    """Expand each fingerprint hit into candidate passages of every applicable item length."""
    return _expand_to_passages(hits.withColumn("length", explode("lengths")))


def _expand_to_passages(fingerprints: DataFrame) -> DataFrame:
    """Emit (first_word, last_word, passage) per ``length``-word span containing a fingerprint."""
    first_word = col("first_word")
    length = col("length")
    context_start = col("around_at")
    min_start = greatest(col("end") - length, context_start)
    max_start = least(col("at"), context_start + size("around") - length)
    starts = when(min_start <= max_start, sequence(min_start, max_start))
    passage = concat_ws(" ", F.slice("around", first_word - context_start + 1, length))
    exploded = fingerprints.withColumn("first_word", explode(starts))
    return exploded.withColumns(
        {"last_word": first_word + length - 1, "passage": passage}
    )


def _merge_overlaps(copies: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into maximal spans."""
    intervals = copies.select("key", "first_word", "last_word").distinct()
    window_spec = Window.partitionBy("key").orderBy("first_word", "last_word")
    previous_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = intervals.withColumn(
        "after_gap", col("first_word") > previous_max_end + 1
    )
    with_span_ids = with_gap_flags.withColumn(
        "span", count_if("after_gap").over(window_spec)
    )
    return with_span_ids.groupBy("key", "span").agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )


def _collect_matched_items(copies: DataFrame, passage_items: DataFrame) -> DataFrame:
    """Return (key, item_ids): the distinct items that share a passage with each document.

    Each passage's items are hashed into ``n_lists`` small buckets to spread the join across tasks.
    """

    def with_bucket_key(df: DataFrame, bucket_id: Column) -> DataFrame:
        return df.withColumn("number", bucket_id).withColumn(
            "list", struct("passage", "number")
        )

    bucketed_items = with_bucket_key(
        passage_items, pmod(xxhash64("item_id"), "n_lists")
    )
    buckets = bucketed_items.groupBy("list").agg(collect_list("item_id").alias("items"))
    row_bytes = octet_length(concat("list.passage", to_json("items"))) + 16 * size(
        "items"
    )
    passages = copies.select("key", "passage", "n_lists").distinct()
    doc_buckets = with_bucket_key(
        passages, explode(sequence(lit(0), col("n_lists") - 1))
    )
    matched_buckets = sparse_join(
        doc_buckets.select("key", "list"), buckets, "list", "inner", row_bytes
    )
    doc_items = matched_buckets.select("key", explode("items").alias("item_id"))
    return doc_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
