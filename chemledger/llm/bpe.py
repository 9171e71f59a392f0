"""Byte-level BPE encoding and decoding with a given vocabulary.

A regex splits texts into pre-tokens, and each distinct pre-token is encoded once per chunk. A
minimal perfect hash looks up those that exactly match a vocabulary entry. The rest start as a
linked list of bytes, and a heap selects the lowest-ranked pair to merge next.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from chemledger.llm.batches import iter_text_chunks, struct_array
from chemledger.llm.perfect_hash import PerfectHash

# Pre-tokenization pattern used by the public 50,000-entry byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_MERGE_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_BYTES = 64
_DECODE_BATCH_SIZE = 256


class Tokenizer:
    """Byte-level BPE tokenizer. The vocabulary maps byte strings to ranks, used as token ids."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        self._pattern = pattern
        self._whole = PerfectHash(pa.array(list(ranks), pa.large_binary()))
        self._ids = np.fromiter(ranks.values(), np.int32)

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``.

        The file is only needed on the driver.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        ) as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, with no special-token handling. Null gives an empty array."""
        return self._encoding(text, lambda ids: ids, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, or null if the array is null or contains an unknown id."""

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            starts = range(0, max(len(id_lists), 1), _DECODE_BATCH_SIZE)
            batches = (id_lists.slice(start, _DECODE_BATCH_SIZE) for start in starts)
            return pa.concat_arrays([self._decode(batch) for batch in batches])

        return arrow_udf(decode_ids, "binary")(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """Return token ``ids`` and ``decoded`` bytes, using one Python worker instead of two."""

        def with_decoded(ids: pa.Array) -> pa.Array:
            return struct_array(ids=ids, decoded=self._decode(ids))

        return self._encoding(text, with_decoded, "ids array<int>, decoded binary")

    def _encoding(
        self, text: Column, postprocess: Callable, result_type: str
    ) -> Column:
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merge = self._remembering_merger()
            for texts in batches:
                encoded = (
                    self._encode(chunk, merge) for chunk in iter_text_chunks(texts)
                )
                yield pa.concat_arrays([postprocess(ids) for ids in encoded])

        return arrow_udf(encode_texts, result_type)(text.cast("string"))

    def _remembering_merger(self) -> Callable[[bytes], bytes]:
        """Wrap ``merge_pairs`` in a bounded, per-task LRU cache for short pre-tokens."""
        merge = partial(
            merge_pairs, dict(zip(self._whole.keys.to_pylist(), self._ids.tolist()))
        )
        cached_merge = lru_cache(_MERGE_CACHE_SIZE)(merge)
        return lambda piece: (
            cached_merge(piece)
            if len(piece) <= _MAX_CACHED_PIECE_BYTES
            else merge(piece)
        )

    def _encode(self, texts: pa.Array, merge: Callable[[bytes], bytes]) -> pa.Array:
        split = regex.compile(self._pattern).findall
        pieces = pa.array(
            [split(text) for text in texts.to_pylist()], pa.list_(pa.large_string())
        )
        dict_encoded = pieces.values.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.cast(pa.large_binary())
        ids = self._resolve(distinct_pieces, merge).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def _resolve(self, pieces: pa.Array, merge: Callable[[bytes], bytes]) -> pa.Array:
        """Return each pre-token's ids, applying BPE merges to out-of-vocabulary pre-tokens."""
        vocab_indices = self._whole.find(pieces)
        is_oov = vocab_indices < 0
        merged = [
            merge(piece)
            for piece in pieces.filter(is_oov).to_numpy(zero_copy_only=False)
        ]
        counts = np.ones(len(pieces), np.int32)
        counts[is_oov] = np.fromiter(map(len, merged), np.int32) // self._ids.itemsize
        ids = np.repeat(self._ids[vocab_indices], counts)
        ids[np.repeat(is_oov, counts)] = np.frombuffer(b"".join(merged), np.int32)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), ids
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        tokens = self._whole.keys.cast(pa.binary())
        pieces = tokens.take(pc.index_in(id_lists.flatten(), pa.array(self._ids)))
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
        )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns, without a shuffle.

    Only ``text`` is used, so duplicate rows get identical ids and other columns may be null. Null
    and empty texts have no tokens. Encoding an n-byte pre-token is O(n log n) at any length.
    """
    encoded = docs.withColumn("token_ids", tokenizer.encode(col("text")))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def merge_pairs(ranks: Mapping[bytes, int], piece: bytes) -> bytes:
    """Apply BPE merges to a pre-token and return its ids, packed as 32-bit integers.

    On rank ties, the leftmost pair merges first. Each segment is identified by its start offset.
    The heap uses lazy deletion: entries that no longer span exactly two segments are skipped.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return array("i", ids).tobytes()
