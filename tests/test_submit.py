from __future__ import annotations

import pytest

from chemledger.chemistry.elements import symbol_table
from chemledger.operators.molecules import parse_molecule_lines
from chemledger.plans import campaign, lists, submit
from chemledger.queries import submission
from chemledger.queries.polling import ENQUEUE_JOBS_SQL
from chemledger.schemas import (
    ANSWER_ARCHIVE,
    ATOMS,
    CALCULATIONS,
    MOL_IDENTIFIERS,
    PENDING_JOBS,
    RECEIPTS,
    REFUSED_ATTEMPTS,
    REQUESTS,
    RESPONSES,
    RUNS,
    SKIPPED_LINES,
    SMILES_LINES,
    SUBMISSIONS,
)
from chemledger.session import setting
from chemledger.sources.files import LINES_PER_RUN, read_smiles
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import register_existing_tables, open_tables, read_tables
from tests import odd_campaign
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    list_part_files,
    read_json_output,
)


def test_read_smiles_preserves_line_order_across_file_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 3001)]
    (tmp_path / "a.txt").write_text("\r\n".join(lines[:1000]) + "\r\n")
    (tmp_path / "b.txt").write_text("\n".join(lines[1000:]))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1500):
        lines_df = read_smiles(spark, str(tmp_path), run_id=3)
    assert_rows_equal(
        lines_df, [(3 * LINES_PER_RUN + n, 3, line) for n, line in enumerate(lines, 1)]
    )


def test_submit_smiles_files_writes_requests_exactly_once(
    spark, root, tmp_path, stop_at_commit
):
    first_path = tmp_path / "boron set [1].txt"
    second_path = tmp_path / "b.txt"
    first_path.write_text("FB(F)F\n\nC(\n  O \nC1CC\n")
    second_path.write_text("O\n")
    known_lines_df = create_df(
        spark, SMILES_LINES, [(4, 0, "O"), (5, 0, "O "), (6, 0, "FB(F)F")]
    )
    atomic_numbers = {5: [8, 1, 1], 6: [9, 5, 9, 9]}
    atoms = [
        (m, i, z, float(i), 0.0, 0.0)
        for m in atomic_numbers
        for i, z in enumerate(atomic_numbers[m])
    ]
    identifiers_df = create_df(spark, MOL_IDENTIFIERS, [(5, "water")])
    structures = submit.Structures(
        create_df(spark, ATOMS, atoms), symbol_table(spark), identifiers_df
    )
    args = spark, root, [first_path, second_path], known_lines_df, structures, 2, "md"
    stop_at_commit(3)
    with pytest.raises(SimulatedCrash):
        lists.submit_smiles_files(*args)
    ledger = lists.submit_smiles_files(*args)

    requests_df = (
        ledger.read(REQUESTS)
        .select("run_id", "batch_no", "request.metadata.*")
        .drop("smiles")
    )
    assert_rows_equal(
        requests_df,
        [(1, 1, None, "BF3"), (1, 2, "water", "H2O"), (2, 1, "water", "H2O")],
    )
    partition_dirs = {path.parent.name for path in list_part_files(f"{root}/requests")}
    assert partition_dirs == {"run_id=1", "run_id=2"}
    invalid_df = ledger.read(lists.IMPOSSIBLE_MOLECULES).drop("mol_id")
    assert_rows_equal(
        invalid_df, [("C(", "unbalanced_parentheses"), ("C1CC", "unclosed_ring")]
    )
    assert [table.count() for table in open_tables(ledger)] == [0, 0]


def test_requests_match_documented_schema_and_survive_restart(
    spark, root, odd_dir, stop_at_commit
):
    structures = submit.Structures.read(spark, odd_dir)
    inputs = (*read_tables(spark, odd_dir, SMILES_LINES, RUNS), structures)
    stop_at_commit(2)
    with pytest.raises(SimulatedCrash):
        submit.submit_molecule_lists(spark, root, *inputs)
    submit.submit_molecule_lists(spark, root, *inputs)
    ledger = submit.submit_molecule_lists(spark, root, *inputs)

    request_records = read_json_output(f"{root}/requests")
    skipped_rows = ledger.read(SKIPPED_LINES).collect()
    processed_ids = [(record["mol_id"],) for record in request_records + skipped_rows]
    assert_rows_equal(parse_molecule_lines(inputs[0]).select("mol_id"), processed_ids)
    assert {"no_structure", "illegal_character"} < {row.reason for row in skipped_rows}

    params_by_type = {}
    for request in (record["request"] for record in request_records):
        assert list(request) == ["molecule", "calculation", "metadata"]
        assert list(request["metadata"]) == ["smiles", "inchi", "formula"]
        assert request["molecule"]["lattice"] is None
        params_by_type[request["calculation"]["type"]] = request["calculation"][
            "parameters"
        ]
    assert params_by_type == {
        "dft": {"functional": "PBE", "basis_set": "def2-SVP", "task": "single_point"},
        "md": {"ensemble": "NVT", "temperature": 300, "steps": 1000, "timestep": 1.0},
        "DFT": {},
    }
    assert isinstance(params_by_type["md"]["timestep"], float)


def test_receipts_are_recorded_and_enqueued_exactly_once(
    spark, root, odd_dir, stop_at_commit
):
    register_existing_tables(spark, root, odd_dir, PENDING_JOBS)
    receipts_df, lines_df = read_tables(spark, odd_dir, RECEIPTS, SMILES_LINES)
    structures = submit.Structures.read(spark, odd_dir)
    early_receipts_df = receipts_df.filter("second(submitted_at) < 4")
    submit.record_receipts(spark, root, early_receipts_df, lines_df, structures)
    stop_at_commit()
    with pytest.raises(SimulatedCrash):
        submit.record_receipts(spark, root, receipts_df, lines_df, structures)
    submit.record_receipts(spark, root, receipts_df, lines_df, structures)
    ledger = submit.record_receipts(spark, root, receipts_df, lines_df, structures)

    queue_sql = f"SELECT pos, job_id FROM ({ENQUEUE_JOBS_SQL})"
    assert_matches_sql(ledger.read(PENDING_JOBS), odd_dir, queue_sql)
    submissions_df = ledger.read(SUBMISSIONS).select("*", "metadata.*").drop("metadata")
    assert_matches_sql(submissions_df, odd_dir, submission.RECORD_SUBMISSIONS_SQL)
    expected_refused = [
        (row[0], *row[2:]) for row in odd_campaign.RECEIPTS if row[1] is None
    ]
    assert_rows_equal(ledger.read(REFUSED_ATTEMPTS), expected_refused)


def test_store_submissions_is_idempotent(spark, root, odd_dir):
    register_existing_tables(spark, root, odd_dir, CALCULATIONS)
    inputs = read_tables(spark, odd_dir, RECEIPTS, SMILES_LINES, RUNS)
    structures = submit.Structures.read(spark, odd_dir)
    assert not submit.store_submissions(spark, root, *inputs, structures).isEmpty()
    assert submit.store_submissions(spark, root, *inputs, structures).isEmpty()
    expected_sql = (
        f"SELECT * EXCLUDE (is_new) FROM ({submission.STORE_SUBMISSIONS_SQL})"
    )
    assert_matches_sql(Ledger(spark, root).read(CALCULATIONS), odd_dir, expected_sql)


def test_resubmission_lists_can_be_read_as_molecule_lists(spark, root, odd_dir):
    register_existing_tables(spark, root, odd_dir, CALCULATIONS)
    failed_df = submit.write_resubmission_lists(spark, root)
    (output_dir,) = Ledger(spark, root).paths(submit.RESUBMISSION_LISTS)
    lines_df = read_smiles(spark, f"{output_dir}/calculation_type=dft").select("line")
    assert_rows_equal(
        lines_df, failed_df.filter("calculation_type = 'dft'").select("smiles")
    )
    assert ("FF",) in lines_df.collect()


def test_campaign_recovers_from_crashes_between_stages(
    spark, root, odd_dir, stop_at_commit
):
    lines_df, runs_df, *service_dfs = read_tables(
        spark, odd_dir, SMILES_LINES, RUNS, RECEIPTS, RESPONSES
    )
    inputs = (lines_df, runs_df, submit.Structures.read(spark, odd_dir), *service_dfs)
    for commit_no in (3, 3):
        stop_at_commit(commit_no)
        with pytest.raises(SimulatedCrash):
            campaign.run_campaign(spark, root, *inputs)
    ledger = campaign.run_campaign(spark, root, *inputs)

    report_df = campaign.campaign_report(ledger)
    assert_matches_sql(report_df, odd_dir, submission.RUN_CAMPAIGN_SQL)
    requested_df = report_df.filter(
        "outcome NOT IN ('rejected', 'no_structure')"
    ).select("mol_id")
    assert_rows_equal(ledger.read(REQUESTS).select("mol_id"), requested_df.distinct())
    jobs_df = (
        report_df.filter("job_id IS NOT NULL").select("job_id", "outcome").distinct()
    )
    assert_rows_equal(
        ledger.read(SUBMISSIONS).select("job_id"), jobs_df.select("job_id")
    )
    pending_df = ledger.read(PENDING_JOBS).selectExpr("job_id", "'pending'").distinct()
    assert_rows_equal(
        pending_df.union(ledger.read(ANSWER_ARCHIVE).select("job_id", "status")),
        jobs_df,
    )
