from __future__ import annotations

import random
import re
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from chemledger.schemas import Table
from chemledger.sources import key_ranges
from chemledger.sources.filesystem import FileSystem
from chemledger.sources.ledger import ConcurrentCommitError, Ledger
from chemledger.sources.tables import MissingStoreError, open_tables
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    write_parquet,
    read_json_output,
)

PAIRS = Table("pairs", "k bigint, v string", key=("k",))
NOTES = Table("notes: a/b*", "text string")


@pytest.mark.parametrize("as_text", [False, True])
def test_commit_sequence_matches_in_memory_reference(
    spark, root, tmp_path, tiny_key_ranges, as_text
):
    table = replace(PAIRS, schema="k string, v string") if as_text else PAIRS
    all_keys = [f"{'a😀é'[n % 3]}{n}" if as_text else (n - 40) << 56 for n in range(80)]
    rng = random.Random(3)
    ledger = Ledger(spark, root)
    hot_key = all_keys[40]
    expected = [(k, "base") for k in all_keys[5:75:2]] + [
        (hot_key, str(n)) for n in range(60)
    ]
    write_parquet(tmp_path / "base.parquet", table, expected)
    with ledger.commit() as commit:
        commit.adopt(table, str(tmp_path / "base.parquet"))

    for step, operation in enumerate(["upsert", "append", "clear"] * 4):
        rows = [(k, f"step {step}") for k in rng.choices(all_keys, k=3)]
        replaced_keys = {k for k, _ in rows} if operation != "append" else set()
        with ledger.commit() as commit:
            if operation == "clear":
                replaced_keys.add(hot_key if step == 8 else rng.choice(all_keys))
                keys_df = create_df(spark, table, [(k,) for k in replaced_keys]).select(
                    "k"
                )
                commit.upsert(table, create_df(spark, table, rows), keys_df)
            else:
                getattr(commit, operation)(table, create_df(spark, table, rows))
        expected = [row for row in expected if row[0] not in replaced_keys] + rows
        assert_rows_equal(Ledger(spark, root).read(table), expected)


def test_repeated_upserts_rewrite_only_updated_files_and_keep_reads_scan_only(
    spark, root, tiny_key_ranges, no_broadcasts
):
    ledger = Ledger(spark, root)
    expected = dict.fromkeys(range(0, 200, 2), "base")
    with ledger.commit() as commit:
        commit.append(PAIRS, create_df(spark, PAIRS, expected.items()))
    for k in random.Random(0).sample(range(-10, 210), 50):
        paths_before, is_update, expected[k] = (
            set(ledger.paths(PAIRS)),
            k in expected,
            "merged",
        )
        with ledger.commit() as commit:
            commit.upsert(PAIRS, create_df(spark, PAIRS, [(k, "merged")]))
        assert len(paths_before - set(ledger.paths(PAIRS))) == is_update
        ledger.join_small_files()
    assert 5 <= len(ledger.paths(PAIRS)) <= 14
    assert not re.search("Join|Exchange", get_physical_plan(ledger.read(PAIRS)))
    ledger.compact()
    assert_rows_equal(ledger.read(PAIRS), expected.items())
    pruned_df = ledger.read(PAIRS, near=spark.range(100, 101))
    assert len(pruned_df.inputFiles()) == pruned_df.filter("k = 100").count() == 1
    compacted_version = ledger.version
    ledger.compact()
    assert ledger.version == compacted_version


def test_multi_key_lookup_handles_overlapping_file_ranges(spark, root, monkeypatch):
    monkeypatch.setattr(key_ranges, "LOOKUP_KEYS", 2)
    ledger = Ledger(spark, root)
    for keys in ([0, 50, 90], [10, 20], [15, 40], [60, 70]):
        with ledger.commit() as commit:
            commit.append(PAIRS, create_df(spark, PAIRS, [(k, "v") for k in keys]))
    lookup_keys = create_df(spark, "k bigint", [(-5,), (40,), (50,), (99,), (None,)])
    pruned_df = ledger.read(PAIRS, near=lookup_keys)
    assert_rows_equal(pruned_df.select("k"), [(0,), (15,), (40,), (50,), (90,)])


@pytest.mark.parametrize(
    "layout, n_left", [([], 2), (["v"], 0)], ids=["flat", "by_column"]
)
def test_upsert_rewrites_adopted_files_only_when_required(
    spark, root, tmp_path, layout, n_left
):
    source_df = spark.range(0, 30, 1, 3).selectExpr(
        "id AS k", "concat('v', id % 2) AS v"
    )
    source_df.write.partitionBy(*layout).parquet(str(tmp_path / "given #1 100%"))
    ledger = Ledger(spark, root)
    with ledger.commit() as commit:
        commit.adopt(PAIRS, str(tmp_path / "given #1 100%"))
    with ledger.commit() as commit:
        commit.upsert(PAIRS, create_df(spark, PAIRS, [(12, "new"), (99, "new")]))
    assert sum("given #1" in path for path in ledger.paths(PAIRS)) == n_left
    expected = [*source_df.filter("k != 12").collect(), (12, "new"), (99, "new")]
    assert_rows_equal(Ledger(spark, root).read(PAIRS), expected)


def test_key_can_be_added_to_existing_table(spark, root):
    ledger = Ledger(spark, root)
    for k in (1, 2):
        with ledger.commit() as commit:
            commit.append(replace(PAIRS, key=()), create_df(spark, PAIRS, [(k, "old")]))
    with ledger.commit() as commit:
        commit.upsert(PAIRS, create_df(spark, PAIRS, [(2, "new")]))
    assert_rows_equal(ledger.read(PAIRS, near=spark.range(3)), [(1, "old"), (2, "new")])


def test_compaction_merges_appended_directories(spark, root):
    ledger = Ledger(spark, root)
    for text in "aab":
        with ledger.commit() as commit:
            commit.append(NOTES, create_df(spark, NOTES, [(text,)]))
    ledger.compact()
    assert len(ledger.paths(NOTES)) == 1
    assert_rows_equal(ledger.read(NOTES), [("a",), ("a",), ("b",)])


def test_outbox_exposes_only_committed_rows(spark, root, stop_at_commit, monkeypatch):
    outbox = Table("outbox", "text string", format="json", outbox=True)

    def append_expecting_crash(text: str) -> None:
        with pytest.raises(SimulatedCrash), Ledger(spark, root).commit() as commit:
            commit.append(outbox, create_df(spark, outbox, [(text,)]))
            assert_rows_equal(commit.written(outbox), [(text,)])

    stop_at_commit()
    append_expecting_crash("never published")
    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "move", Mock(side_effect=SimulatedCrash))
        append_expecting_crash("published")
    assert read_json_output(f"{root}/outbox") == []
    assert_rows_equal(Ledger(spark, root).read(outbox), [("published",)])
    assert read_json_output(f"{root}/outbox") == [{"text": "published"}]


def test_commit_is_atomic_for_readers(spark, root):
    ledger = Ledger(spark, root)
    with pytest.raises(PySparkException), ledger.commit() as commit:
        commit.append(PAIRS, create_df(spark, PAIRS, [(1, "a")]))
        assert_rows_equal(commit.written(PAIRS), [(1, "a")])
        assert not Ledger(spark, root).has(PAIRS)
        commit.append(
            NOTES, spark.range(1).selectExpr("string(raise_error('lost')) AS text")
        )
    assert Ledger(spark, root).tables == {}


def test_crash_before_publish_preserves_previous_state(spark, root, stop_at_commit):
    stop_at_commit()
    with pytest.raises(SimulatedCrash), Ledger(spark, root).commit() as commit:
        commit.append(PAIRS, create_df(spark, PAIRS, [(1, "a")]))
    with Ledger(spark, root).commit() as commit:
        commit.append(PAIRS, create_df(spark, PAIRS, [(1, "a")]))
    assert_rows_equal(Ledger(spark, root).read(PAIRS), [(1, "a")])


def test_replace_preserves_snapshot_of_open_reader(spark, root):
    with Ledger(spark, root).commit() as commit:
        commit.replace(NOTES, create_df(spark, NOTES, [("old",)]))
    reader = Ledger(spark, root)
    paths_before = set(Path(root).rglob("*"))
    with Ledger(spark, root).commit() as commit:
        commit.replace(NOTES, create_df(spark, NOTES, []))
    assert_rows_equal(Ledger(spark, root).read(NOTES), [])
    assert_rows_equal(reader.read(NOTES), [("old",)])
    assert paths_before < set(Path(root).rglob("*"))


def test_append_rejects_schema_mismatch(spark, root):
    with pytest.raises(ValueError), Ledger(spark, root).commit() as commit:
        commit.append(PAIRS, create_df(spark, "k bigint, value string", [(1, "a")]))


def test_concurrent_commit_fails_for_second_writer(spark, root):
    first_writer = Ledger(spark, root)
    second_writer = Ledger(spark, root)
    with first_writer.commit() as commit:
        commit.create(PAIRS)
    with pytest.raises(ConcurrentCommitError), second_writer.commit() as commit:
        commit.create(NOTES)
    assert list(Ledger(spark, root).tables) == ["pairs"]


def test_missing_store_raises_unless_create_is_enabled(spark, root):
    with pytest.raises(MissingStoreError):
        open_tables(Ledger(spark, root))
    open_tables(Ledger(spark, root), create=True)
    assert [table.count() for table in open_tables(Ledger(spark, root))] == [0, 0]
