"""Tests for multi-block queue parsing against Python's parser. All inputs are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from chemledger.operators.queue_files import QueueFiles
from chemledger.plans.folder_queues import read_pending
from chemledger.scaling import json_arrays
from chemledger.schemas import RESULT_FILES
from tests.helpers import assert_rows_equal, at, create_df

ENTRIES = ["7", 8, -9, 2.5, None, "", "a,b", '",[', "\\", '\\",', "é😀,"]
ENTRIES += [[1, [2, "],"]], {"a,": [1, 2]}]
EDGE_CASE_TEXTS = [
    "",
    "[",
    "[]",
    " [      ] ",
    "[1,]",
    "[,1]",
    "[1,,2]",
    "[1,2],[3]",
    "[1,2] [3,4]",
    "[1,2]]",
]
EDGE_CASE_TEXTS += [
    '{"a": 1, "b": 2}',
    '{"jobs": [1, 2, 3]}',
    '["1", "2"] x',
    '["1", "2',
    "[1, 2}",
    "1, 2, 3",
]


def generate_queue_texts() -> list[str]:
    rng = random.Random(0)
    valid_texts = [
        json.dumps(
            rng.choices(ENTRIES, k=n % 15), indent=n % 3 or None, ensure_ascii=n % 2
        )
        for n in range(60)
    ]
    offsets = [rng.randrange(len(text)) for text in valid_texts]
    corrupted_texts = [
        t[:i] + rng.choice('",[]') + t[i:]
        for t, i in zip(valid_texts, offsets)
        if "\\u" not in t
    ]
    return [*EDGE_CASE_TEXTS, *valid_texts, *corrupted_texts]


def reference_parse(text: str) -> list | None:
    try:
        entries = json.loads(text)
    except ValueError:
        return None
    if not isinstance(entries, list):
        return None
    return [str(entry) if type(entry) in (str, int) else None for entry in entries]


@pytest.mark.parametrize("block_bytes", [1, 3, 16])
def test_parsing_matches_reference_for_any_block_size(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(json_arrays, "BLOCK_BYTES", block_bytes)
    files = {
        f"{n}/pending_jobs.json": text for n, text in enumerate(generate_queue_texts())
    }
    queues = QueueFiles.among(
        create_df(spark, RESULT_FILES, [(p, at(0), t) for p, t in files.items()])
    )
    expected = [
        (path, *e)
        for path, text in files.items()
        for e in enumerate(reference_parse(text) or [])
    ]
    assert_rows_equal(queues.entries, expected)
    corrupt_paths = (
        queues.faults("string").filter("reason = 'corrupt_queue'").select("source")
    )
    assert_rows_equal(
        corrupt_paths,
        [(path,) for path, text in files.items() if reference_parse(text) is None],
    )


def test_large_queue_is_parsed_in_parallel_and_yields_no_rows_if_corrupt(
    spark, tmp_path
):
    path = tmp_path / "queue.json"
    text = json.dumps([f"job-{n}" for n in range(1_000_000)])
    path.write_text(text)
    entries = read_pending(spark, path).withColumn("task", spark_partition_id())
    position_match_expr = "count_if(job_id = concat('job-', pos))"
    summary = entries.selectExpr(
        "count(*)", position_match_expr, "count(DISTINCT task) > 2"
    )
    assert_rows_equal(summary, [(1_000_000, 1_000_000, True)])
    path.write_text(text.replace('"job-777777"', "job-777777"))
    assert read_pending(spark, path).isEmpty()
