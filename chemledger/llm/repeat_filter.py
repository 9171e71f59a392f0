"""A pair of Bloom filters for detecting hashes that may occur more than once.

Each hash sets four bits in one 64-bit word of the once-seen filter; any of those bits that were
already set are also set in the twice-seen filter. Filter pairs merge word by word, so each task
builds its own and Spark merges them in any order. Only nonzero words are stored, and the once-seen
filter is never collected on a single node, so it can scale with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from chemledger.llm.batches import Batches, mix64

FILTER_SCHEMA = "word bigint, once bigint, twice bigint"

# Cap the folded twice-seen filter at 16 MB. Its false positive rate rises as it fills up.
MAX_FOLDED_WORDS = 1 << 21
_HASHES_PER_FOLDED_WORD = 16


class RepeatFilter:
    """Layout of a Bloom filter pair sized for about ``capacity`` hashes."""

    def __init__(self, capacity: int):
        self.folded_words = min(
            capacity // _HASHES_PER_FOLDED_WORD + 1, MAX_FOLDED_WORDS
        )
        self.words = self.folded_words * (capacity // self.folded_words + 1)

    def build(self, hashes: np.ndarray) -> pa.RecordBatch:
        """Build a filter pair with one row per nonzero word, regardless of duplicate hashes."""
        masks = _bit_masks(hashes)
        return _merge_filter_words(
            (hashes % np.uint64(self.words)).view(np.int64), masks, np.zeros_like(masks)
        )

    def twice_seen(self, filters_df: DataFrame) -> np.ndarray:
        """Merge the rows of any number of filter pairs and return the folded twice-seen filter."""
        sorted_df = filters_df.repartition("word").sortWithinPartitions("word")
        merged_df = sorted_df.mapInArrow(_merge_sorted, FILTER_SCHEMA).filter(
            "twice != 0"
        )
        by_folded_word = merged_df.groupBy(
            (col("word") % self.folded_words).alias("word")
        )
        nonzero_words = by_folded_word.agg(bit_or("twice").alias("twice")).toArrow()
        words = np.zeros(self.folded_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["twice"].to_numpy()
        return words


def might_be_repeated(twice_seen: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes added more than once, with possible false positives."""
    masks = _bit_masks(hashes)
    return twice_seen[hashes % np.uint64(len(twice_seen))] & masks == masks


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    bit_positions = mix64(hashes)[:, None] >> np.array(
        [0, 6, 12, 18], np.uint64
    ) & np.uint64(63)
    return np.bitwise_or.reduce(np.uint64(1) << bit_positions, axis=1).view(np.int64)


def _merge_filter_words(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    """Merge rows pairwise until one row per word index remains."""
    order = np.argsort(word_idx, kind="stable")
    word_idx, once, twice = word_idx[order], once[order], twice[order]
    rank = np.arange(len(word_idx)) - np.searchsorted(word_idx, word_idx)
    while len(odd_idx := np.flatnonzero(rank % 2)):
        twice[odd_idx - 1] |= twice[odd_idx] | (once[odd_idx - 1] & once[odd_idx])
        once[odd_idx - 1] |= once[odd_idx]
        word_idx, once, twice, rank = (
            np.delete(a, odd_idx) for a in (word_idx, once, twice, rank // 2)
        )
    return pa.record_batch({"word": word_idx, "once": once, "twice": twice})


def _merge_sorted(batches: Batches) -> Batches:
    carryover = []
    for batch in batches:
        table = pa.Table.from_batches([*carryover, batch])
        merged = _merge_filter_words(*(column.to_numpy() for column in table.columns))
        yield merged[:-1]
        carryover = [merged[-1:]]
    yield from carryover
