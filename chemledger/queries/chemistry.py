"""SMILES queries: parsing, substructure search, formula validation and similarity search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chemledger.chemistry import audits, similarity, substructures
from chemledger.chemistry.toolkit import with_graphs
from chemledger.operators.molecules import parse_molecule_lines
from chemledger.schemas import (
    CALCULATIONS,
    IMPORTED_CALCULATIONS,
    PROPERTIES,
    SMILES_LINES,
)
from chemledger.sources.tables import read_table, read_tables

# Aminodifluoroborane, nitrile, amide, carboxyl, diene, benzene, thiophene and naphthalene.
GROUPS = (
    "NB(F)F",
    "C#N",
    "C(=O)N",
    "C(=O)O",
    "C=CC=C",
    "c1ccccc1",
    "c1ccsc1",
    "c1ccc2ccccc2c1",
)


def parse_smiles_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's formula, atoms and bonds with explicit hydrogens, or its parse error."""
    lines = read_table(spark, data_dir, SMILES_LINES)
    return with_graphs(parse_molecule_lines(lines).select("mol_id", "smiles"))


def substructure_screen(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = GROUPS
) -> DataFrame:
    """Find the completed molecules matching each pattern, with match counts and band gaps."""
    tables = read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)
    return substructures.substructure_screen(*tables, patterns)


def formula_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between formula and SMILES in stored and imported calculations."""
    stored, imported = (
        read_table(spark, data_dir, table).select(
            lit(table.name), "id", "smiles", "formula"
        )
        for table in (CALCULATIONS, IMPORTED_CALCULATIONS)
    )
    calculations = stored.union(imported).toDF("source", "id", "smiles", "formula")
    return audits.find_formula_mismatches(calculations)


def closest_calculated_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar calculated molecule, and its band gap, for each input molecule."""
    lines, *tables = read_tables(
        spark, data_dir, SMILES_LINES, CALCULATIONS, PROPERTIES
    )
    return similarity.find_most_similar_calculated(parse_molecule_lines(lines), *tables)
