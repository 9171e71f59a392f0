"""Tests for campaigns with text job ids. Receipts and responses are synthetic."""

from __future__ import annotations

import inspect

import pytest

from chemledger.chemistry.elements import symbol_table
from chemledger.plans import campaign, collect, folder_queues, publish
from chemledger.plans.job_ids import migrate_to_text_ids
from chemledger.plans.submit import Structures
from chemledger.queries.catalog import all_queries
from chemledger.schemas import (
    ATOMS,
    CALCULATIONS,
    MOL_IDENTIFIERS,
    PROPERTIES,
    RECEIPTS,
    REFUSED_ATTEMPTS,
    RESPONSES,
    RUNS,
    SMILES_LINES,
    with_text_ids,
)
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import open_tables
from tests import odd_campaign
from tests.helpers import (
    INPUT_TABLES,
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_result_json,
    create_df,
    write_parquet,
    read_json_output,
)

STORE_QUERIES = """
    all_pair_correlations analyze_property analyze_store approx_distinct_molecules
    approx_property_quantiles calculation_type_counts chemical_system_summary clipped_property_stats
    cluster_property_profiles complete_cases correlate_properties correlation_matrix daily_backlog
    dft_md_comparison diverse_candidates export_completed export_json fit_element_energies
    frequent_molecules harmonize_properties highest_values isomer_energy_ranking
    latest_molecule_properties list_properties lowest_values molecule_identity_groups
    multi_property_screen nearest_property_neighbours pareto_candidates predict_job_failure
    predict_turnaround property_coverage property_extremes property_histograms property_matrix
    property_names property_outliers property_principal_components property_stats rank_correlations
    recent_completed repeat_agreement resubmission_list scatter_density screen_by_property
    status_report status_shares store_summary substructure_screen top_pair_points
    turnaround_percentiles unit_conflicts
""".split()


@pytest.fixture(scope="module")
def text_store(spark, tmp_path_factory) -> str:
    """Write the edge-case campaign as Parquet and a ledger with ids like ``007`` and ``job-1e``."""
    store_dir = tmp_path_factory.mktemp("text")
    ledger = Ledger(spark, store_dir)
    ledger.id_type = "string"
    with ledger.commit() as commit:
        for table in INPUT_TABLES:
            rows = odd_campaign.ROWS_BY_TABLE[table.name]
            if table in (CALCULATIONS, PROPERTIES):
                table = with_text_ids(table)
                rows = [
                    (f"00{job_id}" if job_id % 2 else f"job-{job_id:x}", *rest)
                    for job_id, *rest in rows
                ]
                commit.append(table, create_df(spark, table, rows))
            write_parquet(store_dir / f"{table.name}.parquet", table, rows)
    return str(store_dir)


@pytest.mark.parametrize("name", STORE_QUERIES)
def test_store_queries_support_text_ids(spark, text_store, name):
    query = all_queries()[name]
    result_df = query(
        spark, text_store, *([["CO"]] if name == "substructure_screen" else [])
    )
    if expected_sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
        assert_matches_sql(result_df, text_store, expected_sql)
    else:
        assert result_df.collect()


def submit_and_poll(spark, root, job_ids, responses) -> Ledger:
    """Submit water under each job id in order, then process the (job id, body) poll responses."""
    apply_id_type = (
        with_text_ids if isinstance(job_ids[0], str) else lambda table: table
    )
    atoms_df = create_df(spark, ATOMS, [(1, 0, 8, 0.0, 0.0, 0.0)])
    return campaign.track_jobs(
        spark,
        root,
        create_df(spark, SMILES_LINES, [(1, 1, " O")]),
        create_df(spark, RUNS, []),
        Structures(
            atoms_df, symbol_table(spark), create_df(spark, MOL_IDENTIFIERS, [])
        ),
        create_df(
            spark,
            apply_id_type(RECEIPTS),
            [(1, job_id, at(n)) for n, job_id in enumerate(job_ids)],
        ),
        create_df(
            spark,
            apply_id_type(RESPONSES),
            [(n, j, at(9), b) for n, (j, b) in enumerate(responses)],
        ),
    )


def get_job_statuses(ledger):
    columns = "id", "status", "n_properties", "queue_entries", "queue_place"
    return campaign.job_status_report(ledger).select(*columns)


def test_numerically_equal_text_ids_stay_distinct_after_restart(
    spark, root, stop_at_commit
):
    open_tables(Ledger(spark, root), create=True)
    job_ids = ["7", "JOB-7", "007", "", "job-7", "a/b é'", "JOB-7"]
    responses = [
        ("007", make_result_json(7, properties={"gap": 3})),
        ("job-7", None),
        ("07", make_result_json()),
    ]
    stop_at_commit(3)
    with pytest.raises(SimulatedCrash):
        submit_and_poll(spark, root, job_ids, responses)
    ledger = submit_and_poll(spark, root, job_ids, responses)
    pending = [("7", 0, 1, 1), ("JOB-7", 0, 2, 2), ("a/b é'", 0, 1, 3)]
    finished = [("007", "COMPLETED", 1, 0, None), ("job-7", "ERROR", 0, 0, None)]
    assert_rows_equal(
        get_job_statuses(ledger),
        finished + [(job_id, "SUBMITTED", *rest) for job_id, *rest in pending],
    )
    assert {
        record["job_id"] for record in read_json_output(f"{root}/submissions")
    } == set(job_ids) - {""}
    assert ledger.read(REFUSED_ATTEMPTS).count() == 1
    assert_rows_equal(
        collect.read_archived_responses(ledger, "007", "7").select("body"),
        [responses[0][1:]],
    )
    changes_df = publish.refresh_export(spark, root, f"{root}/public")
    assert_rows_equal(changes_df.select("id", "change"), [("007", "added")])


def test_integer_id_store_rejects_non_integer_ids_until_migrated(spark, root, tmp_path):
    submit_and_poll(spark, root, [7, 8], [(8, make_result_json(properties={"gap": 3}))])
    with pytest.raises(ValueError, match="job-7"):
        submit_and_poll(spark, root, ["job-7"], [])
    migrate_to_text_ids(Ledger(spark, root))
    ledger = submit_and_poll(spark, root, ["job-7"], [("7", None)])
    finished = [("7", "ERROR", 0, 0, None), ("8", "COMPLETED", 1, 0, None)]
    assert_rows_equal(
        get_job_statuses(ledger), [*finished, ("job-7", "SUBMITTED", 0, 1, 1)]
    )

    (tmp_path / "queue.json").write_text('["007", 7, ""]')
    imported_df = folder_queues.import_queue_file(spark, root, tmp_path / "queue.json")
    assert_rows_equal(imported_df, [(0, "007"), (1, "7")])
