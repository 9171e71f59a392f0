"""Tests for loading on-disk result folders. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from chemledger.functions.text import file_name
from chemledger.operators.merge import (
    check_integrity,
    merge_document_versions,
    upsert_calculations,
)
from chemledger.operators.results import parse_result_documents
from chemledger.plans import load
from chemledger.plans.analyze import analyze_store
from chemledger.schemas import CALCULATIONS, PROPERTIES, QUARANTINE, RESULT_FILES
from chemledger.session import materialize
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import read_tables
from tests.helpers import at, make_result_json, get_physical_plan, write_file


@pytest.fixture
def folder(tmp_path):
    properties = {
        "gap": {"value": 1.5, "units": "eV"},
        "steps": 3,
        "bad": {"value": [1]},
    }
    files = {
        "lab b/é+1/1.json": (
            10,
            make_result_json("1", "FAILED", "N", 2, properties={"old": {"value": 1}}),
        ),
        "lab a/x/1.json": (
            20,
            make_result_json(1, "COMPLETED", "O", 2, properties=properties),
        ),
        "lab a/x/2.json": (
            30,
            make_result_json(None, "RUNNING", "F", 2, properties=properties),
        ),
        "lab a/x/3.json": (30, '{\n  "job_id": "3",'),
        "lab a/x/4.json": (30, ""),
        "lab a/x/five.json": (30, make_result_json("five")),
        "lab a/x/1_submit.json": (1, make_result_json(1, "SUBMITTED")),
        "lab a/x/2_submit.json": (1, make_result_json(2, "SUBMITTED")),
        "lab a/x/6_submit.json": (1, make_result_json(6, "SUBMITTED")),
        "lab a/x/pending_jobs.json": (1, '["9", null, 6]'),
        "lab b/é+1/pending_jobs.json": (1, '["7", '),
        "lab b/é+1/7_submit.json": (1, make_result_json(7, "SUBMITTED")),
        "lab a/x/8.json.tmp": (1, make_result_json(8)),
    }
    for name, (mtime_seconds, content) in files.items():
        write_file(tmp_path / "results" / name, content, mtime_seconds)
    return tmp_path / "results"


def read_quarantine(spark, root):
    quarantine = Ledger(spark, root).read(QUARANTINE)
    return quarantine.select(file_name("source"), "property_name", "reason")


UNREADABLE_FILE_ROWS = [
    ("3.json", None, "corrupt"),
    ("4.json", None, "corrupt"),
    ("five.json", None, "bad_id"),
]


def test_upsert_calculations_does_not_shuffle_properties(spark, odd_dir):
    calculations, files = read_tables(spark, odd_dir, CALCULATIONS, RESULT_FILES)
    merged = upsert_calculations(
        calculations,
        merge_document_versions(materialize(parse_result_documents(files))),
    )
    plan_lines = [
        line for line in get_physical_plan(merged).splitlines() if "Scan" not in line
    ]
    assert any("max_by" in line for line in plan_lines)
    assert not any("properties" in line for line in plan_lines)
