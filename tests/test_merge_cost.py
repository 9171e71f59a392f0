"""The cost of a merge, append or lookup scales with the affected rows, not the size of the store.

Job ids are random strings, like those a service assigns, so they spread across all key ranges.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pytest

from chemledger.operators import merge
from chemledger.plans import collect, load
from chemledger.scaling import joins
from chemledger.schemas import (
    ANSWER_ARCHIVE,
    CALCULATIONS,
    PROPERTIES,
    RESPONSES,
    RESULT_FILES,
    with_text_ids,
)
from chemledger.session import setting
from chemledger.sources import key_ranges
from chemledger.sources.ledger import Ledger
from tests.helpers import (
    assert_rows_equal,
    at,
    make_result_json,
    create_df,
    count_scanned_rows,
    count_shuffled_rows,
    write_parquet,
    list_part_files,
)

STORE_TABLES = (CALCULATIONS, PROPERTIES)
JOB_ID_SQL = "concat('job-', md5(string(id)))"
N_STORED = 20_000


def make_job_id(number: int) -> str:
    return f"job-{hashlib.md5(str(number).encode()).hexdigest()}"


def create_result_files_df(spark, job_numbers):
    gap = {"gap": {"value": 7}}
    files = [
        (f"{n}.json", at(0), make_result_json(make_job_id(n), properties=gap))
        for n in job_numbers
    ]
    return create_df(spark, RESULT_FILES, files)


@pytest.fixture
def store(spark, root, monkeypatch) -> Ledger:
    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 4000)
    ledger = Ledger(spark, root)
    jobs_df = spark.range(N_STORED)
    ledger.id_type = "string"
    null_columns = (f"NULL AS {name}" for name in list(CALCULATIONS.types)[1:])
    properties_df = jobs_df.selectExpr(
        JOB_ID_SQL, "explode(array('gap', 'energy'))", "id", "'eV'"
    )
    with ledger.commit() as commit:
        commit.append(
            CALCULATIONS, jobs_df.selectExpr(f"{JOB_ID_SQL} AS id", *null_columns)
        )
        commit.append(PROPERTIES, properties_df.toDF(*PROPERTIES.types))
    return ledger


def count_removed_files(before: Ledger) -> list[int]:
    after = Ledger(before.spark, before.root)
    return [
        len(set(before.paths(table)) - set(after.paths(table)))
        for table in STORE_TABLES
    ]


def total_size_bytes(root: str) -> int:
    return sum(path.stat().st_size for path in list_part_files(root))


def test_inserts_rewrite_no_files_and_one_update_rewrites_one_per_table(
    spark, root, store
):
    assert [len(store.paths(table)) for table in STORE_TABLES] == [5, 10]
    load.load_result_files(spark, root, create_result_files_df(spark, range(-100, 0)))
    assert count_removed_files(store) == [0, 0]

    ledger = load.load_result_files(
        spark, root, create_result_files_df(spark, [77, *range(-200, -100)])
    )
    assert count_removed_files(store) == [1, 1]
    assert [ledger.read(t).count() for t in STORE_TABLES] == [
        N_STORED + 200,
        2 * N_STORED + 199,
    ]
    updated_df = ledger.read(PROPERTIES).filter(f"calculation_id = '{make_job_id(77)}'")
    assert_rows_equal(updated_df, [(make_job_id(77), "gap", 7.0, None)])


def test_insert_only_load_writes_only_accepted_rows(spark, root, store):
    bytes_before = total_size_bytes(root)
    added_df = load.append_new_results(
        spark, root, create_result_files_df(spark, range(-100, 400))
    )
    assert added_df.count() == 100 and count_removed_files(store) == [0, 0]
    assert (
        sum(total_size_bytes(f"{root}/{table.name}") for table in STORE_TABLES)
        < 1.02 * bytes_before
    )


@pytest.mark.parametrize("updated", [[], [77]])
def test_large_load_reads_existing_rows_only_from_updated_files(
    spark, store, monkeypatch, updated
):
    original_renew = merge.renew_calculations
    reads = []

    def renew_spy(known, incoming):
        reads.append((len(known.inputFiles()), known.count()))
        return original_renew(known, incoming)

    monkeypatch.setattr(merge, "renew_calculations", renew_spy)
    inserted = range(-2 * key_ranges.LOOKUP_KEYS, 0)
    ledger = load.load_result_files(
        spark, store.root, create_result_files_df(spark, [*inserted, *updated])
    )
    assert reads == [(len(updated), len(updated))] and count_removed_files(
        store
    ) == 2 * [len(updated)]
    completed_df = (
        ledger.read(CALCULATIONS).filter("status = 'COMPLETED'").select("id", "smiles")
    )
    assert_rows_equal(
        completed_df,
        [
            *((make_job_id(n), "CCO") for n in inserted),
            *((make_job_id(n), None) for n in updated),
        ],
    )


@pytest.mark.parametrize("broadcast_rows", [-1, 250_000])
def test_fetch_of_many_scattered_keys_reads_only_matching_files(
    spark, store, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    job_numbers = [5, 5, *range(-2 * key_ranges.LOOKUP_KEYS, 0)]
    keys_df = create_df(
        spark, "job_id string", [(None,), *((make_job_id(n),) for n in job_numbers)]
    )
    fetched_df = store.fetch(PROPERTIES, keys_df)
    assert [
        len(df.inputFiles())
        for df in (store.read(PROPERTIES, near=keys_df), fetched_df)
    ] == [10, 1]
    assert_rows_equal(
        fetched_df, [(make_job_id(5), name, 5.0, "eV") for name in ("energy", "gap")]
    )
    assert_rows_equal(store.fetch(PROPERTIES, keys_df.limit(0)), [])
    assert store.fetch(ANSWER_ARCHIVE, keys_df).dtypes[0] == ("job_id", "string")


def test_small_batch_avoids_history_shuffle_when_both_sides_are_estimated_large(
    spark, root, store
):
    job_numbers = range(-1500, 3)
    changes_df = create_df(
        spark, "id string", [(None,), *((make_job_id(n),) for n in job_numbers)]
    )
    history_df = store.read(CALCULATIONS)
    files_df = create_result_files_df(spark, job_numbers)
    threshold_key = "spark.sql.{}autoBroadcastJoinThreshold".format
    with setting(spark, threshold_key(""), -1), setting(
        spark, threshold_key("adaptive."), "200k"
    ):
        anti_join_df = changes_df.join(history_df, "id", "anti")
        unseen_df = joins.unseen(changes_df, history_df, "id")
        assert count_shuffled_rows(spark, anti_join_df.collect) > N_STORED
        assert count_shuffled_rows(spark, unseen_df.collect) < N_STORED / 2
        assert_rows_equal(unseen_df, anti_join_df)
        for loader in (load.append_new_results, load.load_result_files):
            assert (
                count_shuffled_rows(spark, partial(loader, spark, root, files_df))
                < N_STORED
            )


def test_broadcast_check_accounts_for_string_key_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    short_keys, long_keys = (
        [(None,), *[("C" * length,)] * 9] for length in (100, 1000)
    )
    broadcastable = [
        joins.is_broadcastable(create_df(spark, "`a.b` string", rows))
        for rows in (short_keys, long_keys, [])
    ]
    assert broadcastable == [True, False, True]


def test_fetch_includes_rows_from_adopted_files(spark, root, tmp_path):
    write_parquet(
        tmp_path / "old.parquet", PROPERTIES, [(1, "gap", 1.0), (2, "gap", 2.0)]
    )
    ledger = Ledger(spark, root)
    with ledger.commit() as commit:
        commit.adopt(PROPERTIES, str(tmp_path / "old.parquet"))
    assert_rows_equal(
        ledger.fetch(PROPERTIES, spark.range(2, 9)), [(2, "gap", 2.0, None)]
    )


def test_lookup_scan_size_stays_constant_as_archive_grows(spark, root):
    keys_df = create_df(spark, "job_id string", [(make_job_id(n),) for n in (5, 6, -1)])
    scan_counts = []
    for start in range(0, 12_000, 3000):
        failures_df = spark.range(start, start + 3000).selectExpr(
            "id AS seq",
            f"{JOB_ID_SQL} AS job_id",
            "string(NULL) AS body",
            "'timeout' AS fetch_error",
        )
        ledger = collect.archive_results(spark, root, failures_df)
        scan_counts.append(
            count_scanned_rows(ledger.read(ANSWER_ARCHIVE, near=keys_df))
        )
    assert len(set(scan_counts)) == 1 and 0 < scan_counts[0] <= 3000
    missing_key_df = keys_df.filter(f"job_id = '{make_job_id(-1)}'")
    assert count_scanned_rows(ledger.read(ANSWER_ARCHIVE, near=missing_key_df)) == 0

    repeated_df = create_df(
        spark,
        with_text_ids(RESPONSES),
        [(5, make_job_id(5), at(0)), (10**6, make_job_id(5), at(0))],
    )
    ledger = collect.archive_results(spark, root, repeated_df)
    archived_df = collect.read_archived_responses(
        ledger, make_job_id(5), make_job_id(6), "unknown"
    )
    assert_rows_equal(archived_df.select("seq", "n_versions"), [(10**6, 2), (6, 1)])
    assert ledger.read(ANSWER_ARCHIVE).count() == 12_001
