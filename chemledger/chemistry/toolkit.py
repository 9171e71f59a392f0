"""Compute molecular structure data once per distinct SMILES in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from chemledger.chemistry.graphs import gather_molecules, parse_atoms
from chemledger.functions.smiles import reject_reason
from chemledger.functions.text import strip_whitespace
from chemledger.scaling import groups
from chemledger.scaling.joins import join_groups
from chemledger.session import materialize, get_shuffle_partitions


def for_each_smiles(
    rows: DataFrame, gather: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse each distinct ``smiles`` and aggregate its atoms into one row using ``gather``.

    Surrounding whitespace is ignored for parsing but preserved in the result. Merge hints prevent
    broadcast joins, since Spark would estimate the output size from the SMILES text alone. The
    parser repeatedly sorts about one row per character, so the partition count scales with the
    total text length to keep those sorts from spilling.
    """
    distinct_smiles = rows.select("smiles").distinct()
    smiles_with_ids = materialize(
        distinct_smiles.withColumn("mol_id", monotonically_increasing_id())
    )
    n_characters = smiles_with_ids.agg(F.sum(length("smiles"))).first()[0] or 0
    n_partitions = max(
        n_characters // groups.TASK_ROWS, get_shuffle_partitions(rows.sparkSession)
    )
    trimmed = smiles_with_ids.repartition(n_partitions, "mol_id").withColumn(
        "smiles", strip_whitespace("smiles")
    )
    aggregated = gather(parse_atoms(trimmed))
    return (
        smiles_with_ids.join(aggregated.hint("merge"), "mol_id")
        .drop("mol_id")
        .hint("merge")
    )


def with_graphs(rows: DataFrame) -> DataFrame:
    """Add ``formula``, ``atoms`` and ``bonds`` for each row's ``smiles``, or ``reject_reason``."""
    parsed = join_groups(
        rows, for_each_smiles(rows, gather_molecules), ["smiles"], "left"
    )
    fallback_reason = coalesce(reject_reason(), lit("syntax_error"))
    reason = coalesce("fault", when(col("formula").isNull(), fallback_reason))
    return parsed.select(
        *rows.columns,
        reason.alias("reject_reason"),
        "formula",
        expr("if(fault IS NULL, atoms, NULL) AS atoms"),
        expr("if(fault IS NULL, bonds, NULL) AS bonds"),
    )
