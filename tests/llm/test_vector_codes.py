from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from chemledger.llm import vector_codes
from chemledger.llm.queries import vector_code_report
from chemledger.llm.vector_codes import load_codebooks, train_codebooks
from tests.helpers import INF, NAN, assert_rows_equal, data_dir, create_df
from tests.llm.corpora import id_order, read_sample_rows, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def nearest(parts, codebook) -> list[tuple[int, int]]:
    centroids = np.array(codebook, np.int64)
    squared_distances = (
        np.square(centroids - subvector).sum(1).tolist() for subvector in parts
    )
    return [
        (min(distances), distances.index(min(distances)))
        for distances in squared_distances
    ]


def brute_force(rows, parts=4, size=256, rounds=4):
    """Return encoded rows, codebooks, and subvector reassignment counts per round after the first."""
    valid_rows = [row for row in rows if row[1] is not None and None not in row[1]]
    valid_rows = [row for row in valid_rows if all(map(math.isfinite, row[1]))]
    valid_rows.sort(key=lambda row: (id_order(row[0]), row[1]))
    subvector_dim = math.ceil(max(len(row[1]) for row in valid_rows) / parts)
    padded_vectors = [
        [math.floor(1024 * x) for x in row[1]] + [0] * parts * subvector_dim
        for row in valid_rows
    ]
    codebooks = []
    matches_by_subspace = []
    reassignment_counts = Counter()
    for subspace in range(parts):
        subvectors = [
            vector[subspace * subvector_dim : (subspace + 1) * subvector_dim]
            for vector in padded_vectors
        ]
        codebook, prev_assignments = subvectors[:size], None
        for iteration in range(rounds):
            assignments = [index for _, index in nearest(subvectors, codebook)]
            reassignment_counts[iteration] += sum(
                a != b for a, b in zip(assignments, prev_assignments or assignments)
            )
            for centroid_id in set(prev_assignments := assignments):
                members = [
                    subvector
                    for subvector, index in zip(subvectors, assignments)
                    if index == centroid_id
                ]
                codebook[centroid_id] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        matches_by_subspace.append(nearest(subvectors, codebook))
    encoded_rows = [
        (
            row[0],
            bytes(index for _, index in matches),
            sum(error for error, _ in matches),
            *row[2:],
        )
        for row, matches in zip(valid_rows, zip(*matches_by_subspace))
    ]
    return (
        encoded_rows,
        codebooks,
        [reassignment_counts[iteration] for iteration in range(1, rounds)],
    )


def random_vectors(n: int, dimension: int, spread: float = 0.3) -> list[tuple]:
    rng = random.Random(n)
    ids = rng.sample(range(-n, 5 * n), n)
    return [(i, [rng.gauss(0, spread) for _ in range(dimension)]) for i in ids]


def fit_and_encode(spark, rows, **train_kwargs):
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows).repartition(3)
    )
    codebooks = train_codebooks(vectors_df, **train_kwargs)
    return codebooks, codebooks.encode(vectors_df.withColumn("code", lit("mine")))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_report_matches_brute_force(spark, scale):
    rows = read_sample_rows("embeddings", "vec_id", "embedding", "label", scale=scale)
    encoded_rows, codebooks, _ = brute_force(rows)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for *_, error, label in encoded_rows:
        error_by_label[label] += error
    expected = [
        (i, code.hex(), error, error_by_label[label], digest)
        for i, code, error, label in encoded_rows
    ]
    assert_rows_equal(vector_code_report(spark, data_dir(scale)), expected)


def test_handles_edge_cases_ties_and_skew(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "OWNER_VECTORS", 50)
    rows = random_vectors(200, 7, spread=0.002) + [
        (i, [0.001] * 7) for i in range(2000, 2100)
    ]
    rows += [
        (1, None),
        (2, [0.0, None]),
        (3, [NAN]),
        (4, [INF, 0.0]),
        (5, [-INF]),
        (-900, []),
    ]
    rows += [
        (None, [-0.0001]),
        (-901, [0.5, 0.5]),
        (-901, [0.25]),
        (-901, [0.25]),
        (None, None),
    ]
    codebooks, result_df = fit_and_encode(spark, rows, size=16, rounds=3)
    encoded_rows, expected_centroids, _ = brute_force(rows, size=16, rounds=3)
    assert (
        codebooks.entries.tolist() == expected_centroids
        and len(encoded_rows) == len(rows) - 6
    )
    assert_rows_equal(
        result_df.select("vec_id", "code", "error", "key"),
        [(*r, "my key") for r in encoded_rows],
    )


def test_shuffles_only_reassigned_subvectors_and_recovers_from_cache_loss(
    spark, monkeypatch
):
    original_migration = vector_codes._after_migration
    shuffled_counts = []
    partition_counts = set()

    def record_and_migrate(assigned_rdd):
        shuffled_counts.append(
            sum(
                len(rows)
                for _, (is_reassigned, rows) in assigned_rdd.collect()
                if is_reassigned
            )
            // 10
        )
        assigned_rdd.unpersist(blocking=True)
        migrated_rdd = original_migration(assigned_rdd)
        partition_counts.update(
            {assigned_rdd.getNumPartitions(), migrated_rdd.getNumPartitions()}
        )
        return migrated_rdd

    monkeypatch.setattr(vector_codes, "_after_migration", record_and_migrate)
    monkeypatch.setattr(vector_codes, "_ROUNDS_PER_CHECKPOINT", 2)
    rows = random_vectors(600, 8)
    codebooks, _ = fit_and_encode(spark, rows, parts=2, size=8)
    _, expected_centroids, reassignment_counts = brute_force(rows, parts=2, size=8)
    assert codebooks.entries.tolist() == expected_centroids
    assert (
        shuffled_counts == reassignment_counts
        and 0 < max(reassignment_counts) < 300
        and len(partition_counts) == 1
    )


def test_large_components_stay_exact_and_overflow_encodes_as_null(spark):
    rows = [
        (i, [x + 200_000 for x in vector])
        for i, vector in random_vectors(60, 4, spread=0.004)
    ]
    _, result_df = fit_and_encode(
        spark, [*rows, (-999, [1e30] * 4)], parts=2, size=5, rounds=1
    )
    encoded_rows, *_ = brute_force(rows, parts=2, size=5, rounds=1)
    assert_rows_equal(
        result_df.select("vec_id", "code", "error"), [*encoded_rows, (-999, None, None)]
    )


def test_small_training_set_round_trips_exactly(spark):
    rows = [(1, [0.5, -0.25, 1.0, 0.0]), (2, [3 / 1024, 0.0, -2.0, 0.125])]
    codebooks, result_df = fit_and_encode(spark, rows, rounds=1)
    assert_rows_equal(result_df.select("vec_id", codebooks.decode(col("code"))), rows)
    oversized_df = codebooks.encode(create_df(spark, VECTORS_SCHEMA, [(3, [0.0] * 5)]))
    assert_rows_equal(
        oversized_df.select("error", codebooks.decode(col("code"))), [(None, None)]
    )


def test_groups_null_labels_together_and_handles_empty_input(spark, tmp_path):
    rows = [(*row, row[0] % 3 or None) for row in random_vectors(300, 4)]
    create_df(spark, f"{VECTORS_SCHEMA}, label int", rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    encoded_rows, *_ = brute_force(rows)
    expected = [
        (i, sum(row[2] for row in encoded_rows if row[3] == label))
        for i, _, _, label in encoded_rows
    ]
    assert_rows_equal(
        vector_code_report(spark, tmp_path).select("vec_id", "label_error"), expected
    )

    codebooks, result_df = fit_and_encode(spark, [])
    assert result_df.collect() == []
    assert_rows_equal(
        codebooks.encode(create_df(spark, VECTORS_SCHEMA, [(1, [])])).select("code"),
        [(None,)],
    )
    with pytest.raises(ValueError):
        fit_and_encode(spark, [], size=257)


def test_saved_codebooks_reproduce_codes_and_cannot_be_overwritten(spark, root):
    rows = random_vectors(50, 8)
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    train_codebooks(vectors_df, size=8).save(spark, f"{root}/books.json")
    empty_codebooks = train_codebooks(create_df(spark, VECTORS_SCHEMA, []))
    with pytest.raises(FileExistsError):
        empty_codebooks.save(spark, f"{root}/books.json")
    encoded_df = load_codebooks(spark, f"{root}/books.json").encode(vectors_df)
    assert_rows_equal(encoded_df.drop("embedding"), brute_force(rows, size=8)[0])
    empty_codebooks.save(spark, f"{root}/none.json")
    assert (
        load_codebooks(spark, f"{root}/none.json").entries.shape
        == empty_codebooks.entries.shape
    )
