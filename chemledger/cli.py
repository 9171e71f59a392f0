"""Runs the jobs of a campaign from the command line."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from chemledger.chemistry.elements import symbol_table
from chemledger.chemistry.similarity import find_most_similar_calculated
from chemledger.operators.molecules import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_CALC_TYPE,
    parse_molecule_lines,
)
from chemledger.operators.screening import screen_by_property
from chemledger.operators.summaries import recent_completed
from chemledger.plans import (
    analyze,
    campaign,
    collect,
    folder_queues,
    harmonize,
    job_ids,
    lists,
    load,
    predict,
    publish,
    submit,
)
from chemledger.queries.catalog import all_queries
from chemledger.schemas import (
    ATOMS,
    CALCULATIONS,
    MOL_IDENTIFIERS,
    PENDING_JOBS,
    PROPERTIES,
    RECEIPTS,
    REQUESTS,
    RESPONSES,
    RUNS,
    SMILES_LINES,
)
from chemledger.sources.files import read_smiles
from chemledger.sources.folders import read_results
from chemledger.sources.ledger import Ledger
from chemledger.sources.outputs import publish_folder
from chemledger.sources.tables import (
    register_existing_tables,
    open_tables,
    read_service_log,
    read_tables,
    table_path,
)
from chemledger.streaming.intake import stream_ingest_folder
from chemledger.streaming.tables import STREAMS, start_stream

_MAX_DISPLAY_ROWS = 100
_EVERY_HELP = (
    "keep running and look this often, such as '1 minute'; else catch up and stop"
)
_OUTPUT_HELP = (
    f"write all rows there as Parquet; else the first {_MAX_DISPLAY_ROWS} are shown"
)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        publish_folder(rows.sparkSession, args.output, rows.write.parquet)
    else:
        _show(rows)


def _submit(spark: SparkSession, args: Namespace) -> None:
    """Write calculation requests for lists of SMILES."""
    lines, atoms, names = read_tables(
        spark, args.structures, SMILES_LINES, ATOMS, MOL_IDENTIFIERS
    )
    known = submit.Structures(atoms, symbol_table(spark), names)
    ledger = lists.submit_smiles_files(
        spark, args.root, args.smiles, lines, known, args.batch_size, args.calc_type
    )
    print(f"Requests: {ledger.root}/{REQUESTS.name}")


def _record(spark: SparkSession, args: Namespace) -> None:
    """Record and queue the jobs that the service accepted."""
    ledger = Ledger(spark, args.root)
    receipts = read_service_log(spark, args.receipts, RECEIPTS)
    lines = ledger.read(SMILES_LINES)
    structures = lists.read_stored_structures(ledger)
    ledger = submit.record_receipts(spark, args.root, receipts, lines, structures)
    print("Queued:", ledger.read(PENDING_JOBS).count())
    if args.store:
        runs = ledger.read(RUNS)
        added = submit.store_submissions(
            spark, args.root, receipts, lines, runs, structures
        )
        print("Stored as submitted:", added.count())


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Move the finished jobs of the stored queue, or of folders' own queues, into the store."""
    responses = read_service_log(spark, args.responses, RESPONSES)
    if args.folder:
        entries = folder_queues.collect_folder_queues(
            spark, args.root, args.folder, responses
        )
        queued = entries.filter("outcome = 'pending'")
    else:
        queued = collect.collect_results(spark, args.root, responses).read(PENDING_JOBS)
    print("Still queued:", queued.count())


def _check(spark: SparkSession, args: Namespace) -> None:
    """Collect, then sum up the store."""
    responses = read_service_log(spark, args.responses, RESPONSES)
    if args.folder:
        summary = folder_queues.check_result_folders(
            spark, args.root, args.folder, responses
        )
    else:
        summary = collect.check_results(spark, args.root, responses)
    if summary is None:
        print(f"There is no store under {args.root} yet.")
        return
    summary.show(vertical=True, truncate=False)
    _show(recent_completed(Ledger(spark, args.root).read(CALCULATIONS)))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Submit, record and collect in one go, from a folder of campaign tables."""
    lines, runs = read_tables(spark, args.tables, SMILES_LINES, RUNS)
    logs = (
        read_service_log(spark, table_path(args.tables, t), t)
        for t in (RECEIPTS, RESPONSES)
    )
    structures = submit.Structures.read(spark, args.tables)
    campaign.run_campaign(spark, args.root, lines, runs, structures, *logs)
    _outcomes(spark, args)


def _outcomes(spark: SparkSession, args: Namespace) -> None:
    """Count what has become of the listed molecules."""
    _show(campaign.campaign_report(Ledger(spark, args.root)).groupBy("outcome").count())


def _jobs(spark: SparkSession, args: Namespace) -> None:
    """Tell where each stored job stands, and its place in the queue."""
    _write_or_show(campaign.job_status_report(Ledger(spark, args.root)), args)


def _answers(spark: SparkSession, args: Namespace) -> None:
    """Look up the latest raw answer of some jobs in the archive."""
    _write_or_show(
        collect.read_archived_responses(Ledger(spark, args.root), *args.ids), args
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of result files into the store."""
    job = load.append_new_results if args.insert_only else load.load_result_files
    job(spark, args.root, read_results(spark, args.folder))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Merge the result files that are new since the last start."""
    stream_ingest_folder(spark, args.folder, args.root, args.every).awaitTermination()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streams on a folder of campaign tables."""
    query = start_stream(
        spark, args.stream, args.tables, args.root, args.every, args.text_ids
    )
    query.awaitTermination()


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Queue again the recorded jobs of results folders that still lack a result."""
    _write_or_show(
        folder_queues.recover_folder_queues(spark, args.root, args.folder), args
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a lost store, with text ids, from results folders."""
    load.rebuild_store(spark, args.root, read_results(spark, args.folder))


def _resubmit(spark: SparkSession, args: Namespace) -> None:
    """Write new lists for the molecules whose calculations have all failed."""
    submit.write_resubmission_lists(spark, args.root)
    print("Lists:", *Ledger(spark, args.root).paths(submit.RESUBMISSION_LISTS))


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Write and show reports on the store, or export it."""
    output = args.output or f"{args.root}/reports"
    chosen = (
        args.list_properties,
        args.status,
        args.analyze,
        args.correlate,
        args.export,
    )
    before = Ledger(spark, output)
    headlines = analyze.analyze_store(
        spark, args.root, output, *chosen, args.export_path
    )
    after = Ledger(spark, output)
    for table in after.tables.values():
        if after.paths(table) != before.paths(table):
            print(f"{table.name}:", *after.paths(table))
            _show(after.read(table))
    _show(headlines)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Bring the export at a path up to date, and count what changed."""
    changes = publish.refresh_export(spark, args.root, args.path, args.array)
    _write_or_show(changes if args.output else changes.groupBy("change").count(), args)


def _structures(spark: SparkSession, args: Namespace) -> None:
    """Write the structures of the completed jobs, with their properties, as XYZ text."""
    receipts = Ledger(spark, args.root).read(RECEIPTS)
    responses = read_service_log(spark, args.responses, RESPONSES)
    responses = job_ids.cast_to_ledger_ids(Ledger(spark, args.root), responses)
    built = read_tables(spark, args.tables or args.root, SMILES_LINES, ATOMS)
    frames = publish.export_structures(
        receipts, responses, *built, symbol_table(spark), args.path
    )
    print("Frames:", frames.count())


def _closest(spark: SparkSession, args: Namespace) -> None:
    """Find the most similar calculated molecule, and its band gap, for each line of a list."""
    listed = parse_molecule_lines(read_smiles(spark, args.smiles))
    _write_or_show(
        find_most_similar_calculated(listed, *open_tables(Ledger(spark, args.root))),
        args,
    )


def _harmonize(spark: SparkSession, args: Namespace) -> None:
    """Write a clean table of values in one unit a property, and count the rows set aside."""
    ledger = harmonize.harmonize_properties(spark, args.root)
    _show(
        ledger.read(ledger.tables[harmonize.SET_ASIDE_VALUES]).groupBy("reason").count()
    )


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Find the molecules with a property above a threshold, highest first."""
    if args.output:
        publish.write_screening_hits(
            spark, args.root, args.property, args.above, args.output
        )
    else:
        _show(
            screen_by_property(
                *open_tables(Ledger(spark, args.root)), args.property, args.above
            )
        )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Learn band gaps from the store, save the model and show its errors."""
    lines = Ledger(spark, args.root).read(SMILES_LINES)
    predicted = predict.train_band_gap_model(spark, args.root, lines)
    error = expr("sqrt(avg(pow(predicted - band_gap, 2))) AS rms_error")
    _show(predicted.groupBy("role").agg(count("*").alias("molecules"), error))


def _rank(spark: SparkSession, args: Namespace) -> None:
    """Rank a list's molecules by predicted band gap, widest first."""
    _write_or_show(
        predict.rank_by_band_gap(spark, args.root, read_smiles(spark, args.smiles)),
        args,
    )


def _table(spark: SparkSession, args: Namespace) -> None:
    """Read one of the tables under the root, such as the quarantine."""
    ledger = Ledger(spark, args.root)
    if args.name not in ledger.tables:
        raise ValueError(
            f"The tables under {ledger.root} are: {', '.join(ledger.tables)}"
        )
    _write_or_show(ledger.read(ledger.tables[args.name]), args)


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a store from existing Parquet tables without copying them."""
    register_existing_tables(spark, args.root, args.tables, CALCULATIONS, PROPERTIES)
    if args.queue:
        print(
            "Queued:",
            folder_queues.import_queue_file(spark, args.root, args.queue).count(),
        )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Sort the tables anew, and join the many small files that merges and appends leave."""
    ledger = Ledger(spark, args.root)
    if args.small_files:
        ledger.join_small_files()
    else:
        ledger.compact()


def _textids(spark: SparkSession, args: Namespace) -> None:
    """Switch a campaign from integer job ids to text ids."""
    job_ids.migrate_to_text_ids(Ledger(spark, args.root))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of campaign tables or on a campaign's root."""
    _write_or_show(all_queries()[args.name](spark, args.tables), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chemledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, root: bool = True, output: bool = False) -> Callable:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if root:
            sub.add_argument(
                "--root", required=True, help="the campaign's results folder"
            )
        if output:
            sub.add_argument("--output", help=_OUTPUT_HELP)
        return sub.add_argument

    option = command(_submit)
    option(
        "--smiles", nargs="+", required=True, help="text files with one SMILES a line"
    )
    option(
        "--structures",
        required=True,
        help="holds smiles_lines, atoms and mol_identifiers",
    )
    option("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    option(
        "--calc-type", default=DEFAULT_CALC_TYPE, help="dft and md come with parameters"
    )
    option = command(_record)
    option("--receipts", required=True, help="the submitter's receipts, as Parquet")
    option(
        "--store",
        action="store_true",
        help="also enter the jobs in the store as submitted",
    )
    for run in (_check, _collect):
        option = command(run)
        option("--responses", required=True, help="the log of status polls, as Parquet")
        option(
            "--folder",
            help="poll from the pending_jobs.json files below this folder instead",
        )
    command(_run)("--tables", required=True)
    command(_outcomes)
    command(_jobs, output=True)
    command(_answers, output=True)("ids", nargs="+", metavar="JOB_ID")
    option = command(_load)
    option("--folder", required=True)
    option(
        "--insert-only", action="store_true", help="refuse jobs that are stored already"
    )
    option = command(_ingest)
    option("--folder", required=True)
    option("--every", help=_EVERY_HELP)
    option = command(_watch)
    option("stream", choices=STREAMS)
    option("--tables", required=True)
    option("--every", help=_EVERY_HELP)
    option(
        "--text-ids",
        action="store_true",
        help="expect text job ids in logs with no file yet",
    )
    command(_recover, output=True)("--folder", required=True)
    command(_rebuild)("--folder", required=True)
    command(_resubmit)
    option = command(_analyze)
    option("--list-properties", action="store_true")
    option("--status", action="store_true")
    option("--analyze", metavar="NAME")
    option("--correlate", metavar="NAME", nargs="+")
    option("--export", choices=["lines", "array"])
    option("--output", help="where the reports go; ROOT/reports by default")
    option("--export-path", help="where the export goes; OUTPUT/export by default")
    option = command(_export, output=True)
    option("--path", required=True, help="the folder in which readers find the export")
    option(
        "--array", action="store_true", help="write JSON arrays instead of JSON Lines"
    )
    option = command(_structures)
    option("--responses", required=True, help="the log of status polls, as Parquet")
    option("--path", required=True, help="the folder in which readers find the frames")
    option("--tables", help="holds smiles_lines and atoms, if the root does not")
    command(_closest, output=True)("--smiles", required=True, help="one SMILES a line")
    command(_harmonize)
    option = command(_screen, output=True)
    option("--property", default="band_gap")
    option("--above", type=float, default=2.0)
    command(_train)
    command(_rank, output=True)("--smiles", required=True, help="one SMILES a line")
    command(_table, output=True)("name")
    option = command(_adopt)
    option(
        "--tables",
        required=True,
        help="holds calculations and calc_properties as Parquet",
    )
    option("--queue", help="a pending_jobs.json to continue from")
    command(_compact)(
        "--small-files", action="store_true", help="leave all full files in place"
    )
    command(_textids)
    option = command(_query, root=False, output=True)
    option("name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s")
    option("--tables", "--root", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Runs one command and returns its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("chemledger").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("chemledger").config(
        "spark.ui.enabled", "false"
    )
    try:
        args.run(builder.getOrCreate(), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
