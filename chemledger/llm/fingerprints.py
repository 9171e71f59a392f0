"""Document fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph (a non-empty line) is expanded by SHAKE-128 into a wide vector, and a text's
fingerprint is the lane-wise sum of its paragraph vectors modulo 2 ** 16 (Bellare and Micciancio,
"A New Paradigm for Collision-free Hashing", 1997). The hash ignores paragraph order but not
multiplicity, and paragraphs can be added or removed incrementally without rereading the rest.

The first lanes are uniformly distributed and determine equality. The others hold plus or minus the
square root of the paragraph length, so their cosine similarity estimates the fraction of text in
shared paragraphs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from chemledger.llm.batches import map_texts

UNIFORM_LANES = 64
SIGNED_LANES = 192
LANES = UNIFORM_LANES + SIGNED_LANES

_LANE_DTYPE = np.dtype("<i2")
_EXPANDED_HASH_BYTES = 2 * UNIFORM_LANES + SIGNED_LANES // 8
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column) -> Column:
    """Compute the 512-byte fingerprint of a text. Null or empty text yields all zeros."""
    return map_texts(text, _compute_fingerprints, "binary")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, without a shuffle.

    Only the text is hashed, so duplicate rows get equal fingerprints and other columns may be null.
    Null and empty texts get the zero vector, and long texts are not truncated.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def insert_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Return ``base_fingerprint`` with the paragraphs of ``text`` added, at any position."""
    return _apply_binary_udf(
        base_fingerprint, fingerprint(text), lambda a, b: _pack_lanes(a + b), "binary"
    )


def delete_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Return ``base_fingerprint`` with the paragraphs of ``text`` removed."""
    return _apply_binary_udf(
        base_fingerprint, fingerprint(text), lambda a, b: _pack_lanes(a - b), "binary"
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the similarity of two fingerprints from 0 to 1, accurate to about 0.07.

    Equal fingerprints score exactly 1, and null is treated as the zero vector. The estimate
    degrades if one paragraph is repeated thousands of times, but equality is unaffected.
    """
    return _apply_binary_udf(first, second, _cosine_similarities, "double")


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), LANES), _LANE_DTYPE)
    for total, text in zip(sums, texts.cast(pa.large_binary()).to_pylist()):
        paragraphs = [line for line in text.split(b"\n") if line]
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            total += _paragraph_vectors(
                paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
            ).sum(0, np.int16)
    return _pack_lanes(sums)


def _paragraph_vectors(paragraphs: list[bytes]) -> np.ndarray:
    digests = b"".join(
        hashlib.shake_128(p).digest(_EXPANDED_HASH_BYTES) for p in paragraphs
    )
    hash_bytes = np.frombuffer(digests, np.uint8).reshape(-1, _EXPANDED_HASH_BYTES)
    uniform, signs = np.hsplit(hash_bytes, [2 * UNIFORM_LANES])
    weights = np.sqrt([[len(p)] for p in paragraphs]).round().astype(_LANE_DTYPE)
    return np.hstack(
        [
            uniform.view(_LANE_DTYPE),
            np.where(np.unpackbits(signs, 1), weights, -weights),
        ]
    )


def _cosine_similarities(first: np.ndarray, second: np.ndarray) -> pa.Array:
    a, b = (lanes[:, UNIFORM_LANES:].astype(np.float64) for lanes in (first, second))
    cosines = np.vecdot(a, b) / np.sqrt(
        np.maximum(np.vecdot(a, a) * np.vecdot(b, b), 1)
    )
    return pa.array(np.where((first == second).all(1), 1.0, cosines.clip(0, 1)))


def _apply_binary_udf(
    first: Column,
    second: Column,
    combine: Callable[[np.ndarray, np.ndarray], pa.Array],
    result_type: str,
) -> Column:
    def apply(a: pa.Array, b: pa.Array) -> pa.Array:
        return combine(_unpack_lanes(a), _unpack_lanes(b))

    return arrow_udf(apply, result_type)(first, second)


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in lanes.astype(_LANE_DTYPE)], pa.binary())


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    buffer = b"".join(fingerprints.fill_null(bytes(2 * LANES)).to_pylist())
    return np.frombuffer(buffer, _LANE_DTYPE).reshape(len(fingerprints), LANES)
