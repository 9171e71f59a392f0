"""Helpers for processing Arrow text batches within a task, in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20
ASCII_SPACE = " \t\n\v\f\r"

Batches = Iterator[pa.RecordBatch]


def build_byte_class_table(*classes: str) -> np.ndarray:
    """Build a lookup table from byte to class index. Unlisted bytes share one extra class."""
    table = np.full(256, len(classes), np.uint8)
    for class_id, chars in enumerate(classes):
        table[list(chars.encode("ascii"))] = class_id
    return table


BETWEEN_SPACES = build_byte_class_table(ASCII_SPACE)
BETWEEN_NEWLINES = build_byte_class_table("\n")


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in consecutive chunks of about ``CHUNK_BYTES``, filling nulls with ''."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        # Copy the slice: Arrow's ASCII kernels misread a cast slice with a nonzero byte offset.
        yield pa.concat_arrays([texts[start:end]]).fill_null("").cast(pa.large_string())


def map_texts(
    text: Column, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``kernel`` to each chunk in an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(apply, result_type)(text.cast("string"))


def utf8_bytes(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's concatenated UTF-8 bytes and the offsets that delimit each text."""
    _, offsets, data = chunk.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(chunk) + 1, 8 * chunk.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 bytes at the given offsets into a zero-copy string array."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def tokenize(chunk: pa.Array, class_table: np.ndarray = BETWEEN_SPACES) -> Tokens:
    """Split texts into runs of same-class bytes. Runs of class 0 are delimiters and are dropped."""
    data, offsets = utf8_bytes(chunk)
    class_ids = class_table.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = class_ids[boundaries[:-1]] != 0
    encoded = split_bytes(data, boundaries).filter(is_token).dictionary_encode()
    token_offsets = np.searchsorted(boundaries[:-1][is_token], offsets)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), token_offsets)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string's bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(
        (digest(value, seed) for value in values), np.uint64, len(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective, pseudorandom bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of all ranges and the range id of each index."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
        range_ids,
    )


def list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.Array:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()
