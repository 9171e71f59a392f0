"""Build calculation requests, and submission records for those the service accepted."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, parse_json, struct, when

from chemledger.functions.smiles import reject_reason
from chemledger.functions.status import SUBMITTED
from chemledger.functions.text import strip_whitespace
from chemledger.functions.times import format_timestamp
from chemledger.operators.molecules import with_calc_type
from chemledger.scaling.joins import splittable

# Request parameters by calculation type. Unlisted types have no parameters.
DEFAULT_PARAMETERS = {
    "dft": {"functional": "PBE", "basis_set": "def2-SVP", "task": "single_point"},
    "md": {"ensemble": "NVT", "temperature": 300, "steps": 1000, "timestep": 1.0},
}
NO_STRUCTURE = "no_structure"


def with_skip_reason(
    molecules: DataFrame, runs: DataFrame, atoms: DataFrame
) -> DataFrame:
    """Add ``calc_type``, ``n_atoms`` and ``skip_reason`` (null if a request can be built)."""
    atom_counts = atoms.groupBy("mol_id").agg(count("*").alias("n_atoms"))
    reason = coalesce(reject_reason(), when(col("n_atoms").isNull(), NO_STRUCTURE))
    enriched = with_calc_type(molecules, runs).join(atom_counts, "mol_id", "left")
    return enriched.withColumn("skip_reason", reason)


def _variant_literal(settings: dict) -> Column:
    """Build a variant literal. Floats use scientific notation so 1.0 is not serialized as 1."""
    members = (
        f"{json.dumps(name)}:{f'{value:.17e}' if isinstance(value, float) else json.dumps(value)}"
        for name, value in settings.items()
    )
    return parse_json(lit("{" + ",".join(members) + "}"))


def with_parameters(molecules: DataFrame) -> DataFrame:
    """Add ``parameters``, a JSON object containing only the settings for the ``calc_type``."""
    parameters = _variant_literal({})
    for calc_type, settings in DEFAULT_PARAMETERS.items():
        matches_type = col("calc_type") == calc_type
        parameters = when(matches_type, _variant_literal(settings)).otherwise(
            parameters
        )
    return molecules.withColumn("parameters", parameters)


def build_requests(molecules: DataFrame, structures: DataFrame) -> DataFrame:
    """Build the request body for each molecule with a structure, keeping its id, run and batch.

    The lattice is null because a molecule has no periodic cell.
    """
    return (
        with_parameters(
            molecules.select("mol_id", "run_id", "batch_no", "smiles", "calc_type")
        )
        .join(structures, "mol_id")
        .selectExpr(
            "mol_id",
            "batch_no",
            """struct(
                struct(symbols AS elements, positions, string(NULL) AS lattice) AS molecule,
                struct(calc_type AS type, parameters) AS calculation,
                struct(smiles, inchi, formula) AS metadata
            ) AS request""",
            "run_id",
        )
    )


def flatten_requests(requests: DataFrame) -> DataFrame:
    """Flatten stored requests to one column per field. Parameters that do not apply are null."""
    return requests.selectExpr(
        "mol_id",
        "run_id",
        "batch_no",
        "request.metadata.*",
        "request.molecule.elements",
        "request.molecule.positions",
        "request.calculation.type AS calc_type",
        "request.calculation.parameters.*",
    )


def get_accepted_jobs(
    receipts: DataFrame, lines: DataFrame, atoms: DataFrame
) -> DataFrame:
    """Return one row per job id from its latest receipt, considering only lines with atoms."""
    lines_with_atoms = lines.join(
        atoms.select("mol_id").distinct(), "mol_id", "left_semi"
    )
    return (
        receipts.filter("job_id IS NOT NULL")
        .join(splittable(lines_with_atoms, "mol_id"), "mol_id")
        .groupBy("job_id")
        .agg(F.max(struct("submitted_at", "mol_id", "run_id", "line")).alias("latest"))
        .select(
            "job_id",
            "latest.mol_id",
            "latest.run_id",
            lit(SUBMITTED).alias("status"),
            format_timestamp("latest.submitted_at").alias("submission_time"),
            strip_whitespace("latest.line").alias("smiles"),
        )
    )


def record_submissions(jobs: DataFrame, structures: DataFrame) -> DataFrame:
    """Build a submission record with molecule metadata for each job from ``get_accepted_jobs``."""
    return jobs.join(structures, "mol_id").selectExpr(
        "job_id",
        "mol_id",
        "status",
        "submission_time",
        "struct(smiles, inchi, formula, atomic_numbers, positions AS atomic_positions) AS metadata",
    )


def build_submitted_calculations(
    jobs: DataFrame, runs: DataFrame, formulas: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Convert the output of ``get_accepted_jobs`` to the calculations table schema."""
    return (
        with_calc_type(jobs, runs)
        .join(formulas, "mol_id")
        .join(identifiers, "mol_id", "left")
        .selectExpr(
            "job_id AS id",
            "smiles",
            "inchi",
            "formula",
            "calc_type AS calculation_type",
            "status",
            "CAST(submission_time AS timestamp_ntz) AS submission_time",
            "CAST(NULL AS timestamp_ntz) AS completion_time",
        )
    )
