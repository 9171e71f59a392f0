"""Submit jobs directly from SMILES text files, using structures from a chemistry toolkit."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from chemledger.chemistry.elements import symbol_table
from chemledger.chemistry.toolkit import with_graphs
from chemledger.operators.molecules import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_CALC_TYPE,
    assign_batches,
    parse_molecule_lines,
)
from chemledger.plans.submit import Structures, write_requests
from chemledger.scaling.joins import matching, splittable
from chemledger.schemas import ATOMS, MOL_IDENTIFIERS, RUNS, SMILES_LINES, Table
from chemledger.session import materialize, create_literal_df
from chemledger.sources.files import LINES_PER_RUN, read_smiles
from chemledger.sources.ledger import Commit, Ledger
from chemledger.sources.tables import open_tables

log = logging.getLogger(__name__)

LIST_CHECKSUMS = Table("list_checksums", "run_id bigint, checksum bigint")
IMPOSSIBLE_MOLECULES = Table(
    "impossible_molecules", "mol_id bigint, smiles string, reason string"
)


def submit_smiles_files(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    reference_lines: DataFrame,
    reference_structures: Structures,
    batch_size: int = DEFAULT_BATCH_SIZE,
    calc_type: str = DEFAULT_CALC_TYPE,
) -> Ledger:
    """Create a run for each text file, or folder of text files, and write its requests.

    Coordinates and identifiers come from the toolkit-generated ``reference_structures``, matched by
    SMILES through ``reference_lines``. Lines with no structure or an invalid molecule are rejected.

    Each run is one commit. Inputs already submitted with the same path, lines and settings are
    skipped, so repeating the call after an interruption processes only the remaining inputs.
    """
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1")
    ledger = Ledger(spark, root)
    open_tables(ledger, create=True)
    for path in map(str, paths):
        (run_id,) = ledger.read(RUNS).selectExpr("coalesce(max(run_id), 0) + 1").first()
        lines = read_smiles(spark, path, run_id)
        checksum = _checksum(lines, path, batch_size, calc_type)
        if checksum is None:
            log.info("%s is empty", path)
        elif ledger.read(LIST_CHECKSUMS).filter(col("checksum") == checksum).isEmpty():
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            run_df = create_literal_df(
                spark, [(run_id, path, batch_size, calc_type, now)], RUNS.schema
            )
            checksum_df = create_literal_df(
                spark, [(run_id, checksum)], LIST_CHECKSUMS.schema
            )
            with ledger.commit() as commit:
                commit.append(RUNS, run_df)
                commit.append(LIST_CHECKSUMS, checksum_df)
                commit.append(SMILES_LINES, lines)
                batched = assign_batches(lines, run_df).drop("position")
                structures = _write_structures(
                    commit, lines, reference_lines, reference_structures
                )
                write_requests(commit, batched, run_df, structures)
        else:
            log.info("%s has been submitted already", path)
    return ledger


def read_stored_structures(ledger: Ledger) -> Structures:
    """Read the structures that ``submit_smiles_files`` wrote to the ledger."""
    return Structures(
        ledger.read(ATOMS), symbol_table(ledger.spark), ledger.read(MOL_IDENTIFIERS)
    )


def _checksum(lines: DataFrame, *settings: str | int) -> int | None:
    line_no = col("mol_id") % LINES_PER_RUN
    return lines.agg(bit_xor(xxhash64(line_no, "line", *map(lit, settings)))).first()[0]


def _write_structures(
    commit: Commit,
    lines: DataFrame,
    reference_lines: DataFrame,
    reference_structures: Structures,
) -> Structures:
    """For each valid line, copy the structure of the first reference line with the same SMILES."""
    molecules = parse_molecule_lines(lines).select("mol_id", "smiles")
    validated = with_graphs(molecules).selectExpr(
        "mol_id", "smiles", "reject_reason AS reason"
    )
    commit.append(IMPOSSIBLE_MOLECULES, validated.filter("reason IS NOT NULL"))
    valid_molecules = molecules.join(
        commit.written(IMPOSSIBLE_MOLECULES), "mol_id", "left_anti"
    )
    reference_molecules = matching(
        parse_molecule_lines(reference_lines), reference_structures.atoms, "mol_id"
    )
    smiles_lookup = reference_molecules.groupBy("smiles").agg(
        F.min("mol_id").alias("model_id")
    )
    id_mapping = materialize(
        valid_molecules.join(splittable(smiles_lookup, "smiles"), "smiles").drop(
            "smiles"
        )
    )
    for table, df in (
        (ATOMS, reference_structures.atoms),
        (MOL_IDENTIFIERS, reference_structures.identifiers),
    ):
        reference_df = df.withColumnRenamed("mol_id", "model_id")
        commit.append(table, id_mapping.join(reference_df, "model_id").drop("model_id"))
    return Structures(
        commit.written(ATOMS),
        reference_structures.elements,
        commit.written(MOL_IDENTIFIERS),
    )
