"""Operators for cleaning, validating and batching molecule lists and selecting what to submit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    row_number,
)

from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.functions.formulas import count_symbols
from chemledger.functions.smiles import heavy_atom_symbols, reject_reason
from chemledger.functions.status import is_completed, is_failure
from chemledger.functions.text import strip_whitespace
from chemledger.scaling.groups import repartition_if_small_scan
from chemledger.scaling.joins import join_groups
from chemledger.scaling.ranges import RANGE, RangePartitioner, with_row_numbers

DEFAULT_BATCH_SIZE = 10
DEFAULT_CALC_TYPE = "dft"


def parse_molecule_lines(lines: DataFrame) -> DataFrame:
    """Return (mol_id, run_id, smiles) for each non-blank line, keeping duplicates."""
    molecules = with_column_evaluated_once(
        lines, "smiles", strip_whitespace("line")
    ).filter("smiles != ''")
    return molecules.select("mol_id", "run_id", "smiles")


def screen_smiles(molecules: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null for plausible SMILES strings."""
    return molecules.withColumn("reject_reason", reject_reason())


def get_valid_molecules(lines: DataFrame) -> DataFrame:
    """Return the parsed molecules that pass SMILES screening."""
    return parse_molecule_lines(lines).filter(reject_reason().isNull())


def with_calc_type(molecules: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the run's ``calc_type``, using the default if it is null or the run is unknown."""
    joined = molecules.join(runs.select("run_id", "calc_type"), "run_id", "left")
    return joined.withColumn("calc_type", coalesce("calc_type", lit(DEFAULT_CALC_TYPE)))


def _with_batch_size(molecules: DataFrame, runs: DataFrame) -> DataFrame:
    batch_sizes = runs.filter("batch_size >= 1").select("run_id", "batch_size")
    joined = molecules.join(batch_sizes, "run_id", "left")
    return joined.withColumn(
        "batch_size", coalesce("batch_size", lit(DEFAULT_BATCH_SIZE))
    )


def assign_batches(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign 1-based positions and batch numbers to each run's molecules in line order.

    Batching happens before screening, so malformed lines get a position; blank lines do not.
    """
    numbered = with_row_numbers(
        parse_molecule_lines(lines), ["run_id"], ["mol_id"], "position", like=lines
    )
    return _with_batch_size(numbered, runs).selectExpr(
        "mol_id",
        "run_id",
        "smiles",
        "position",
        "(position - 1) div batch_size + 1 AS batch_no",
    )


def batch_progress(lines: DataFrame, runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each batch's size, accepted job count and running total of accepted jobs in its run."""
    job_counts = receipts.groupBy("mol_id").agg(count_distinct("job_id").alias("jobs"))
    molecules = (
        parse_molecule_lines(lines).join(job_counts, "mol_id", "left").fillna(0, "jobs")
    )

    partitioner = RangePartitioner(lines, ["run_id"], ["mol_id"])
    labelled = partitioner.label(molecules)
    range_totals = partitioner.summary(
        labelled, count("*").alias("n"), F.sum("jobs").alias("jobs")
    )
    molecules_with_offsets = partitioner.attach(
        labelled,
        range_totals,
        lines_before=F.sum("n").over(partitioner.earlier),
        jobs_before=F.sum("jobs").over(partitioner.earlier),
        run_lines=F.sum("n").over(Window.partitionBy("run_id")),
    ).fillna(0, ["lines_before", "jobs_before"])
    lines_in_range = count("*").over(Window.partitionBy("run_id", RANGE))
    running_totals = molecules_with_offsets.select(
        "run_id",
        "jobs",
        (row_number().over(partitioner.window) + col("lines_before")).alias("position"),
        (F.sum("jobs").over(partitioner.window) + col("jobs_before")).alias(
            "jobs_so_far"
        ),
        coalesce("run_lines", lines_in_range).alias("run_lines"),
    )
    return (
        _with_batch_size(running_totals, runs)
        .groupBy(
            "run_id",
            expr("(position - 1) div batch_size + 1").alias("batch_no"),
            expr("(run_lines - 1) div batch_size + 1").alias("n_batches"),
        )
        .agg(
            count("*").alias("n_molecules"),
            F.sum("jobs").alias("accepted"),
            F.max("jobs_so_far").alias("accepted_so_far"),
        )
    )


def _extract_heavy_atoms(molecules: DataFrame) -> DataFrame:
    symbols = heavy_atom_symbols().alias("symbols")
    return repartition_if_small_scan(molecules, "mol_id").select("mol_id", symbols)


def heavy_atom_compositions(molecules: DataFrame) -> DataFrame:
    """Return (mol_id, written): the heavy atom counts of each SMILES, in ``count_symbols`` format."""
    return _extract_heavy_atoms(molecules).select(
        "mol_id", count_symbols("symbols").alias("written")
    )


def element_counts(molecules: DataFrame) -> DataFrame:
    """Return (mol_id, symbol, n) for the heavy atoms of each SMILES, counted per input row."""
    return _extract_heavy_atoms(molecules).select(
        "mol_id", inline(count_symbols("symbols"))
    )


def skip_known_molecules(
    lines: DataFrame, runs: DataFrame, identifiers: DataFrame, calculations: DataFrame
) -> DataFrame:
    """Classify each valid line as ``known``, ``repeat`` or ``new``.

    A line is ``known`` if a completed calculation of the same type matches its SMILES or InChI,
    and otherwise a ``repeat`` if an earlier line requests the same SMILES and type.
    """
    requested = with_calc_type(get_valid_molecules(lines), runs)
    completed = calculations.filter(is_completed()).withColumnRenamed(
        "calculation_type", "calc_type"
    )
    by_smiles = (
        completed.select("smiles", "calc_type", "id")
        .unionByName(
            requested.select("smiles", "calc_type", "mol_id"), allowMissingColumns=True
        )
        .groupBy("smiles", "calc_type")
        .agg(F.min("id").alias("same_smiles"), F.min("mol_id").alias("first_listed"))
        .filter("first_listed IS NOT NULL")
    )
    by_inchi = (
        completed.filter("inchi != ''")
        .groupBy("inchi", "calc_type")
        .agg(F.min("id").alias("same_inchi"))
    )
    matched = requested.join(identifiers, "mol_id", "left")
    matched = join_groups(matched, by_smiles, ["smiles", "calc_type"])
    matched = join_groups(matched, by_inchi, ["inchi", "calc_type"], "left")
    return matched.selectExpr(
        "mol_id",
        "smiles",
        "calc_type",
        "least(same_smiles, same_inchi) AS known_id",
        "CASE WHEN coalesce(same_smiles, same_inchi) IS NOT NULL THEN 'known' "
        "WHEN first_listed < mol_id THEN 'repeat' ELSE 'new' END AS decision",
    )


def get_resubmission_candidates(calculations: DataFrame) -> DataFrame:
    """Return the (SMILES, calculation type) pairs for which every calculation has failed."""
    calc_type = coalesce("calculation_type", lit(DEFAULT_CALC_TYPE))
    return (
        calculations.filter("smiles != ''")
        .groupBy("smiles", calc_type.alias("calculation_type"))
        .agg(
            count("*").alias("n"),
            count_if(is_failure()).alias("n_failures"),
            F.max("id").alias("last_id"),
            F.max("completion_time").alias("last_failure"),
        )
        .filter("n_failures = n")
        .drop("n")
    )
