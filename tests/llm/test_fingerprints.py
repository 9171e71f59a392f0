from __future__ import annotations

import hashlib
import math
import struct

import pytest
from pyspark.sql.functions import col, concat_ws

from chemledger.llm import fingerprints
from chemledger.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lanes = [0] * 256
    for paragraph in filter(None, (text or "").encode().split(b"\n")):
        digest = hashlib.shake_128(paragraph).digest(152)
        weight = round(math.sqrt(len(paragraph)))
        bits = "".join(f"{byte:08b}" for byte in digest[128:])
        signed_weights = (weight if bit == "1" else -weight for bit in bits)
        vector = [*struct.unpack("<64H", digest[:128]), *signed_weights]
        lanes = [(a + b) % 2**16 for a, b in zip(lanes, vector)]
    return struct.pack("<256H", *lanes)


def evaluate_on_pairs(spark, pairs, expression):
    df = create_df(spark, "a string, b string", pairs)
    return [row[0] for row in df.select(expression(col("a"), col("b"))).collect()]


def test_matches_reference_on_edge_cases_and_long_texts(spark):
    rows = [*EDGE_CASE_ROWS, (20, random_text(0, 100_000)), (21, "x" * 3_000_000)]
    result = fingerprint_documents(
        with_conflicting_columns(create_docs_df(spark, rows))
    )
    assert_rows_equal(
        result.select("doc_id", "fingerprint", "key"),
        [(i, reference_fingerprint(t), "my key") for i, t in rows],
    )


def test_ignores_paragraph_order_but_not_multiplicity(spark):
    pairs = [
        ("a\nb\nc", "c\n\na\nb\n"),
        ("a\na\nb", "a\nb"),
        ("a\na\nb", "b"),
        ("a b", "a\nb"),
    ]
    equal = evaluate_on_pairs(
        spark, pairs, lambda a, b: fingerprint(a) == fingerprint(b)
    )
    assert equal == [True, False, False, False]


def test_incremental_insert_and_delete_match_full_recompute(spark):
    def updates_match(a, b):
        combined = fingerprint(concat_ws("\n", b, a))
        insert_matches = fingerprints.insert_paragraphs(fingerprint(a), b) == combined
        return insert_matches & (
            fingerprints.delete_paragraphs(combined, b) == fingerprint(a)
        )

    assert all(
        evaluate_on_pairs(
            spark,
            [(random_text(1, 90), random_text(2, 30)), (None, "a"), ("a", "a")],
            updates_match,
        )
    )


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    base = random_text(1, 1200).split("\n")
    other = random_text(2, 1200).split("\n")
    pairs = [
        ("\n".join(base), "\n".join(base[:n] + other[n:])) for n in (0, 25, 75, 100)
    ]
    similarities = evaluate_on_pairs(
        spark,
        [*pairs, (None, ""), ("", "a")],
        lambda a, b: fingerprint_similarity(fingerprint(a), fingerprint(b)),
    )
    assert similarities[:3] == pytest.approx([0, 0.25, 0.75], abs=0.2)
    assert similarities[3:] == [1, 1, 0]


def test_handles_empty_table_and_does_not_shuffle(spark):
    assert fingerprint_documents(create_docs_df(spark, [])).count() == 0
    assert "Exchange" not in get_physical_plan(
        fingerprint_documents(create_df(spark, "text string", [("a",)]))
    )
