"""End-to-end CLI tests for a small campaign, using synthetic structures, receipts and responses."""

from __future__ import annotations

from chemledger.cli import main
from chemledger.schemas import ATOMS, MOL_IDENTIFIERS, RECEIPTS, RESPONSES, SMILES_LINES
from tests.helpers import (
    at,
    data_dir,
    make_result_json,
    write_file,
    write_parquet,
    read_json_output,
)


def test_end_to_end_from_smiles_list_to_reports(spark, root, tmp_path, capsys):
    def run_cli(command: str, *options) -> str:
        assert main([command, "--root", root, *map(str, options)]) == 0
        return " ".join(capsys.readouterr().out.replace("|", " ").split())

    assert main(["analyze", "--root", root, "--status"]) == 1
    assert "No store" in capsys.readouterr().err

    (tmp_path / "list.txt").write_text("CCO\nN\nO\nC(\n")
    lines = [(mol_id, 0, smiles) for mol_id, smiles in enumerate(["CCO", "N", "O"])]
    atoms = [(mol_id, 0, 8, 0.0, 0.0, 0.0) for mol_id in range(3)]
    for table, rows in ((SMILES_LINES, lines), (ATOMS, atoms), (MOL_IDENTIFIERS, [])):
        write_parquet(tmp_path / f"{table.name}.parquet", table, rows)
    run_cli("submit", "--smiles", tmp_path / "list.txt", "--structures", tmp_path)
    submitted_ids = sorted(
        entry["mol_id"] for entry in read_json_output(f"{root}/requests")
    )
    receipts = tmp_path / "receipts.parquet"
    responses = tmp_path / "responses.parquet"
    write_parquet(
        receipts,
        RECEIPTS,
        [(mol_id, job_id, at(0)) for job_id, mol_id in enumerate(submitted_ids)],
    )
    assert run_cli("record", "--receipts", receipts) == "Queued: 3"

    bodies = [
        make_result_json(0, properties={"band_gap": 6.5}),
        make_result_json(1, "FAILED", "N"),
    ]
    write_parquet(
        responses, RESPONSES, [(i, i, at(9), body) for i, body in enumerate(bodies)]
    )
    summary = run_cli("check", "--responses", responses)
    assert "total 2 completed 1 failed 1" in summary and "still_queued 1" in summary
    assert "rejected 1" in run_cli("outcomes")
    assert "1 1 FAILED" in run_cli("answers", 1, "job-1")
    assert (
        run_cli("structures", "--responses", responses, "--path", tmp_path / "xyz")
        == "Frames: 1"
    )

    write_file(
        tmp_path / "lab" / "7.json",
        make_result_json(7, smiles="F", properties={"band_gap": 9}),
        0,
    )
    run_cli("load", "--folder", tmp_path / "lab")
    run_cli("compact")
    assert "7 C2H6O F 9.0 0 C2H6O CCO 6.5" in run_cli("screen", "--above", 2)
    reports = run_cli("analyze", "--status", "--export", "array")
    assert "status COMPLETED 2 66.7" in reports and "export_completed 2" in reports
    assert "resubmission_lists" in run_cli("resubmit")
    assert (
        run_cli("record", "--receipts", receipts, "--store")
        == "Queued: 1 Stored as submitted: 1"
    )

    assert "added 2" in run_cli("export", "--path", tmp_path / "public")
    assert "unchanged 2" in run_cli("export", "--path", tmp_path / "public", "--array")
    run_cli("harmonize")
    assert "7 band_gap 9.0" in run_cli("table", "clean_properties")
    write_file(tmp_path / "lab" / "8_submit.json", make_result_json(8, "SUBMITTED"), 0)
    assert "8 false" in run_cli("recover", "--folder", tmp_path / "lab")
    assert "queued: 1" in run_cli(
        "collect", "--responses", responses, "--folder", tmp_path / "lab"
    )
    run_cli("textids")
    summary = run_cli("check", "--responses", responses, "--folder", tmp_path / "lab")
    assert "n_finished 0 still_queued 1 total 4" in summary
    assert "2 O O dft SUBMITTED" in run_cli("jobs")
    assert (
        main(["rebuild", "--root", f"{root}/again", "--folder", str(tmp_path / "lab")])
        == 0
    )


def test_output_option_writes_all_rows_from_store(spark, root, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["adopt", "--root", root, "--tables", data_dir("sf0.001")]) == 0
    stored_count = spark.read.parquet(
        f"{data_dir('sf0.001')}/calculations.parquet"
    ).count()
    for command, expected_count in (
        (["screen"], 111),
        (["query", "screen_by_property"], 111),
        (["table", "calculations"], stored_count),
    ):
        assert main([*command, "--root", root, "--output", output_path]) == 0
        assert spark.read.parquet(output_path).count() == expected_count > 100


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["query", "recent_completed", "--tables", odd_dir, "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 5


def test_adopt_imports_existing_store_and_queue_only_once(
    spark, root, odd_dir, tmp_path, capsys
):
    queue_path = tmp_path / "pending_jobs.json"
    queue_path.write_text('["5", 6, "x", null]')
    command = ["adopt", "--root", root, "--tables", odd_dir, "--queue", str(queue_path)]
    assert main(command) == 0 and "Queued: 2" in capsys.readouterr().out
    assert main(command) == 1 and "has rows already" in capsys.readouterr().err


def test_runs_campaign_model_and_streaming_commands(
    spark, root, odd_dir, tmp_path, capsys
):
    (tmp_path / "later.txt").write_text("c1ccccc1\n")
    for command, expected_output in (
        (["run", "--tables", odd_dir], "not_submitted"),
        (["train"], "rms_error"),
        (["rank", "--smiles", str(tmp_path / "later.txt")], "c1ccccc1"),
        (["watch", "outages", "--tables", odd_dir], ""),
        (["table", "outages"], "2024-07-01"),
    ):
        assert main([*command, "--root", root]) == 0
        assert expected_output in capsys.readouterr().out
