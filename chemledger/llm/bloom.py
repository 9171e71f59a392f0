"""A blocked Bloom filter built from native Spark functions, and a join that uses it to cut shuffle.

Each value hashes to one 512-bit block and sets one bit in each of its eight words (Putze, Sanders
and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is a table of
blocks with a bounded total size, so it can always be broadcast.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from chemledger.llm.corpus import (
    is_broadcastable,
    checkpoint_and_release_shuffles,
    unique_column_name,
)
from chemledger.scaling.joins import splittable

# Caps the filter at 32 MB. The false positive rate rises beyond about 16 million entries.
MAX_BLOCKS = 1 << 19
_BLOCK_WORDS = 8
# A block with this many entries is saturated: it rejects only one in seven absent values.
_FULL_BLOCK = 256


def split_by_filter(
    rows: DataFrame,
    column: str,
    entries: DataFrame,
    bits_per_entry: int = 16,
    spared: Column | bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``column`` may be in ``entries`` and definite non-matches.

    ``entries`` has a single column of the same type and is scanned twice. Nulls never match. If
    the entries would saturate the largest filter, it is not built and only nulls are ruled out.
    Rows that satisfy ``spared`` bypass the filter and are always returned as candidates.
    """
    n_entries, value = entries.count(), col(column)
    if n_entries > MAX_BLOCKS * _FULL_BLOCK:
        may_match = value.isNotNull() | spared
        return rows.filter(may_match), rows.filter(~may_match)
    n_blocks = min(n_entries * bits_per_entry // (64 * _BLOCK_WORDS) + 1, MAX_BLOCKS)
    block = unique_column_name(rows, "block")
    bits = unique_column_name(rows, "bits")
    blocks = broadcast(build_bloom_blocks(entries, n_blocks).toDF(block, bits))
    probed = rows.join(blocks, block_index(value, n_blocks) == col(block), "left")
    may_match = (value.isNotNull() & might_contain(col(bits), value)) | spared
    return probed.filter(may_match).drop(block, bits), probed.filter(~may_match).drop(
        block, bits
    )


def sparse_join(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"],
    payload_bytes: Column | None = None,
) -> DataFrame:
    """Compute an exact join where few ``rows`` match ``facts``, shuffling only candidate matches.

    ``facts`` is broadcast if it is small enough. Otherwise a Bloom filter of its keys is broadcast,
    and only rows that pass the filter are shuffled. ``payload_bytes`` is the size of the arrays and
    strings in each row of ``facts``.
    """
    facts = checkpoint_and_release_shuffles(facts)
    if is_broadcastable(facts, payload_bytes):
        return rows.join(broadcast(facts), key, how)
    candidates, unmatched = split_by_filter(rows, key, facts.select(key))
    joined = candidates.join(splittable(facts, key), key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def bloom_prefilter(
    rows: DataFrame, facts: DataFrame, key: str, spared: Column
) -> DataFrame:
    """Keep rows whose numeric join key may be in ``facts``, plus rows that satisfy ``spared``.

    Scans ``rows`` once without shuffling it. If ``facts`` is large, some false positives remain.
    """
    keys = checkpoint_and_release_shuffles(facts.select(key).distinct())
    if not is_broadcastable(keys):
        return split_by_filter(rows, key, keys, spared=spared)[0]
    match_col = unique_column_name(rows, "known")
    flagged = rows.join(broadcast(keys.withColumn(match_col, lit(True))), key, "left")
    return flagged.filter(col(match_col) | spared).drop(match_col)


def build_bloom_blocks(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Build one ``(block, bits)`` row per non-empty block from a single-column DataFrame."""
    value = col("value")
    bits = array(*(bit_or(mask) for mask in _bit_masks(value))).alias("bits")
    return (
        entries.toDF("value")
        .groupBy(block_index(value, n_blocks).alias("block"))
        .agg(bits)
    )


def block_index(value: Column, n_blocks: int) -> Column:
    """Return the index of the block that a value hashes to."""
    return pmod(xxhash64(value), lit(n_blocks))


def might_contain(bits: Column, value: Column) -> Column:
    """Return false if the value is definitely not in the block. An empty block has null bits."""
    checks = (
        bits[word].bitwiseAND(mask) != 0 for word, mask in enumerate(_bit_masks(value))
    )
    return reduce(operator.and_, checks, bits.isNotNull())


def _bit_masks(value: Column) -> list[Column]:
    bit_hash = xxhash64(lit("bits"), value)
    shifts = (
        shiftright(bit_hash, 6 * word).bitwiseAND(63) for word in range(_BLOCK_WORDS)
    )
    return [
        call_function("shiftleft", lit(1).cast("bigint"), s.cast("int")) for s in shifts
    ]
