from __future__ import annotations

import math
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from chemledger.operators.export import flatten_export, build_export_documents
from chemledger.plans import harmonize, publish
from chemledger.queries.reports import EXPORT_COMPLETED_SQL
from chemledger.schemas import CALCULATIONS, PROPERTIES
from chemledger.sources.filesystem import FileSystem
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import MissingStoreError, read_tables
from tests.helpers import (
    INF,
    NAN,
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    list_part_files,
    read_json_output,
)


def overwrite_store(spark, root, completed_ids, properties) -> None:
    jobs = [(job_id, None, None, None, None, "COMPLETED") for job_id in completed_ids]
    with Ledger(spark, root).commit() as commit:
        commit.replace(CALCULATIONS, create_df(spark, CALCULATIONS, jobs))
        commit.replace(PROPERTIES, create_df(spark, PROPERTIES, properties))


def test_json_export_preserves_nulls_empty_objects_and_non_finite_values(spark, root):
    calculations = [
        (job_id, 'a"\n{"value":"NaN"', None, None, None, "COMPLETED")
        for job_id in (1, 2)
    ]
    properties = [
        (1, "value", NAN, "NaN"),
        (1, "low", -INF, None),
        (1, "none", None, None),
    ]
    tables = create_df(spark, CALCULATIONS, calculations), create_df(
        spark, PROPERTIES, properties
    )
    publish.export_json(*tables, root)
    first, second = sorted(read_json_output(root), key=lambda doc: doc["id"])
    assert math.isnan(first["properties"]["value"].pop("value"))
    assert first["properties"] == {
        "low": {"value": -INF, "units": None},
        "none": {"value": None, "units": None},
        "value": {"units": "NaN"},
    }
    null_fields = dict.fromkeys(["inchi", "formula", "calculation_type"])
    assert second == {
        "id": 2,
        "smiles": calculations[1][1],
        **null_fields,
        "properties": {},
    }


def test_array_export_replaces_and_backs_up_previous_export(
    spark, root, odd_dir, empty_dir
):
    empty_tables, edge_case_tables = (
        read_tables(spark, d, CALCULATIONS, PROPERTIES) for d in (empty_dir, odd_dir)
    )
    assert publish.export_json(*empty_tables, root, array=True) is None
    backup_path = publish.export_json(*edge_case_tables, root, array=True, per_array=50)
    assert read_json_output(backup_path.removeprefix("file:")) == [[]]
    arrays = read_json_output(root)
    assert len(arrays) == len(list_part_files(root)) > 2
    assert all(0 < len(array) < 100 for array in arrays)
    flattened_df = flatten_export(publish.read_export(spark, root))
    assert_matches_sql(flattened_df, odd_dir, EXPORT_COMPLETED_SQL)


def test_building_export_documents_shuffles_each_table_once(
    spark, odd_dir, no_broadcasts
):
    documents_df = build_export_documents(
        *read_tables(spark, odd_dir, CALCULATIONS, PROPERTIES)
    )
    assert get_physical_plan(documents_df).count("Exchange") == 2


def test_refresh_reports_changes_and_recovers_from_crash(
    spark, root, tmp_path, monkeypatch
):
    path = tmp_path / "public"
    path.mkdir()
    overwrite_store(
        spark,
        root,
        [1, 2, 3],
        [(1, "a", NAN), (1, "b", 0.0), (1, "c"), (2, "a", 1.0, "eV")],
    )
    added = [(1, "added", None, 3), (2, "added", None, 1), (3, "added", None, 0)]
    assert_rows_equal(publish.refresh_export(spark, root, path), added)
    properties = [(1, "c"), (1, "b", -0.0), (1, "a", NAN), (2, "a", 1.0, "ev")]
    overwrite_store(spark, root, [1, 2, 4], properties)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "move", Mock(side_effect=SimulatedCrash))
        publish.refresh_export(spark, root, path)
    assert sorted(doc["id"] for doc in read_json_output(path)) == [1, 2, 3]
    assert_rows_equal(
        publish.refresh_export(spark, root, path),
        [(1, "unchanged", 3, 3), (2, "changed", 1, 1)]
        + [(3, "withdrawn", 0, None), (4, "added", None, 0)],
    )
    assert sorted(doc["id"] for doc in read_json_output(path)) == [1, 2, 4]


def test_screening_output_is_complete_sorted_and_never_overwrites_other_files(
    spark, root, tmp_path
):
    with pytest.raises(MissingStoreError):
        publish.write_screening_hits(spark, root, "gap", 2, tmp_path / "hits")
    overwrite_store(
        spark,
        root,
        range(300),
        [(job_id, "gap", float(job_id)) for job_id in range(301)],
    )
    publish.write_screening_hits(spark, root, "gap", 2, tmp_path / "hits")
    written = pq.read_table(sorted(list_part_files(tmp_path / "hits")))
    assert written["property_value"].to_pylist() == list(range(299, 2, -1))
    with pytest.raises(FileExistsError):
        publish.write_screening_hits(spark, root, "gap", 2, root)


def test_harmonize_converts_energy_units_and_quarantines_invalid_rows(spark, root):
    valid_rows = [
        (1, "e", 1.0, " HA\t"),
        (1, "e", 5.0, "ev"),
        (2, "e", 1e3, "kJ/mol"),
        (1, "d", 2, ""),
    ]
    invalid_rows = {
        (2, "e", 3.0, "J"): "other_unit",
        (2, "d", 3.0, "D"): "other_unit",
        (2, "d", 4.0, None): "other_unit",
        (2, "e", 1e308, "Ha"): "not_finite",
        (2, "d", None, "D"): "not_finite",
        (9, "d", 1.0, "D"): "not_completed",
    }
    overwrite_store(spark, root, [1, 2], [*valid_rows, *invalid_rows])
    ledger = harmonize.harmonize_properties(spark, root)
    assert_rows_equal(
        ledger.read(ledger.tables[harmonize.CLEAN_VALUES]),
        [
            (1, "e", 27.211386245988, "eV", 2, True),
            (2, "e", 10.364269656, "eV", 1, True),
            (1, "d", 2.0, "", 1, False),
        ],
    )
    quarantined_df = ledger.read(ledger.tables[harmonize.SET_ASIDE_VALUES])
    assert_rows_equal(
        quarantined_df, [(*row, reason) for row, reason in invalid_rows.items()]
    )
    assert_rows_equal(ledger.read(PROPERTIES), [*valid_rows, *invalid_rows])
