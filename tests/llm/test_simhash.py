from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from chemledger.llm import corpus, simhash
from chemledger.llm.queries import simhash_report
from chemledger.llm.simhash import (
    drop_simhash_duplicates,
    find_fingerprint_components,
    simhash_groups,
)
from chemledger.scaling import pairs
from tests.helpers import assert_rows_equal, data_dir, create_df
from tests.llm.corpora import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_ROWS,
    create_docs_df,
    id_order,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    normalized = (text or "").translate(
        ASCII_LOWERCASE_MAP | dict.fromkeys(range(9, 14), " ")
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(fingerprints, max_bits: int) -> dict[int, int]:
    """Map each unsigned fingerprint to the smallest member of its component, in signed order."""
    unvisited = np.array(sorted(set(fingerprints), key=signed), np.uint64)
    components = {}
    while len(unvisited):
        queue, unvisited = [unvisited[0]], unvisited[1:]
        for fp in queue:
            is_neighbor = np.bitwise_count(unvisited ^ fp) <= max_bits
            queue.extend(unvisited[is_neighbor])
            unvisited, components[int(fp)] = unvisited[~is_neighbor], int(queue[0])
    return components


def brute_force(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    ids_by_component = defaultdict(list)
    components = reference_components(fingerprints, 4)
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_component[components[fp]].append(doc_id)
    return [
        (i, fp, min(ids_by_component[components[fp]], key=id_order))
        for (i, _), fp in zip(rows, fingerprints)
    ]


def assert_links(spark, fingerprints: set[int], max_bits: int) -> None:
    input_df = create_df(spark, "value bigint", [(signed(fp),) for fp in fingerprints])
    expected = [
        (signed(a), signed(b))
        for a, b in reference_components(fingerprints, max_bits).items()
        if a != b
    ]
    assert 0 < len(expected) < len(fingerprints) - 1
    assert_rows_equal(find_fingerprint_components(input_df, max_bits), expected)


def test_report_matches_brute_force(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"))
    report_df = simhash_report(spark, data_dir("sf0.01"))
    assert_rows_equal(
        report_df, [(i, f"{fp:016x}", group_id) for i, fp, group_id in expected]
    )


def test_handles_edge_cases_tied_bit_counts_and_long_texts(spark):
    long_text = random_text(1, 70_000)
    rows = [
        *EDGE_CASE_ROWS,
        (21, long_text),
        (20, f"new start {long_text}"),
        (22, "a b c d e"),
    ]
    rows += [
        (23, "A  b\tc\nd E"),
        *((i, "a text that has lost its id") for i in range(100, 400)),
    ]
    expected = [(i, signed(fp), group_id) for i, fp, group_id in brute_force(rows)]
    assert [row[2] for row in expected[:3] + expected[13:17]] == [
        1,
        1,
        1,
        20,
        20,
        22,
        22,
    ]
    assert_rows_equal(
        simhash_groups(with_conflicting_columns(create_docs_df(spark, rows))), expected
    )


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    hashes_df = spark.range(1).select(
        simhash.simhash(lit(" É\tWord ")), xxhash64(lit("É word"))
    )
    assert len(set(hashes_df.first())) == 1


def test_links_hamming_distance_four_but_not_five_at_any_byte_positions(spark):
    rng, fingerprints = random.Random(0), set()
    for byte_positions in (*combinations(range(8), 4), *combinations(range(8), 5)):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(1 << 8 * position + rng.randrange(8) for position in byte_positions),
        }
    assert_links(spark, fingerprints, 4)


@pytest.mark.parametrize("max_bits, broadcast_bytes", [(4, 1 << 25), (7, 0)])
def test_bucket_splitting_and_tiling_preserve_components(
    spark, monkeypatch, max_bits, broadcast_bytes
):
    monkeypatch.setattr(simhash, "LIST_LIMIT", 3)
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 40)
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(max_bits)
    fingerprints = {rng.getrandbits(64) for _ in range(200)}
    for base in (0, 2**64 - 1, rng.getrandbits(64)):
        flippable_bits = rng.sample(range(64), 5 * max_bits + 2)
        for _ in range(300):
            fingerprints.add(
                base
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(12)))
            )
    assert_links(spark, fingerprints, max_bits)


def test_generates_few_candidate_pairs_per_fingerprint(spark):
    small_buckets_df, large_buckets_df = simhash._build_candidate_buckets(
        spark.range(40_000).select(xxhash64("id").alias("node")), 4
    )
    (n_pairs,) = (
        small_buckets_df.groupBy("list")
        .count()
        .selectExpr("sum(count * (count - 1) / 2)")
        .first()
    )
    assert large_buckets_df.isEmpty() and n_pairs < 10 * 40_000


def test_handles_empty_input_and_rejects_invalid_max_bits(spark):
    assert simhash_groups(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_fingerprint_components(spark.range(1), max_bits=8)


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, 0])
def test_dedup_keeps_one_row_per_group_and_preserves_schema(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 - i, f"{random_text(i % 3, 2000)} own{i}") for i in range(12)),
    ]
    components = reference_components([reference_simhash(text) for _, text in rows], 4)
    ids_by_component = defaultdict(list)
    for doc_id, text in rows:
        ids_by_component[components[reference_simhash(text)]].append(doc_id)
    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    deduped_df = drop_simhash_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and len(ids_by_component) < len(rows) - 9
    actual = [
        (components[reference_simhash(row.text)], row.doc_id)
        for row in deduped_df.collect()
    ]
    assert_rows_equal(
        actual,
        [
            (component, min(ids, key=id_order))
            for component, ids in ids_by_component.items()
        ],
    )
    assert drop_simhash_duplicates(create_docs_df(spark, [])).isEmpty()
