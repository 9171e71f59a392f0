"""Aggregate atom rows into one row per molecule: symbols, aligned arrays and formulas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, count, expr, struct

from chemledger.functions.formulas import format_formula, count_symbols

UNKNOWN_SYMBOL = "X"


def with_elements(atoms: DataFrame, elements: DataFrame, *columns: str) -> DataFrame:
    """Add columns from the small periodic table by broadcast join; null for unknown elements."""
    element_lookup = broadcast(elements.select("atomic_number", *columns))
    return atoms.join(element_lookup, "atomic_number", "left").select(
        *atoms.columns, *columns
    )


def with_symbols(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """Add each atom's ``symbol``, defaulting to X for an unknown atomic number."""
    return with_elements(atoms, elements, "symbol").fillna(UNKNOWN_SYMBOL, "symbol")


def assemble_geometry(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """Collect each molecule's symbols, atomic numbers and positions into arrays in atom order."""
    atom_expr = "struct(atom_idx, symbol, atomic_number, array(x, y, z) AS position)"
    return (
        with_symbols(atoms, elements)
        .groupBy("mol_id")
        .agg(expr(f"sort_array(collect_list({atom_expr})) AS atoms"))
        .selectExpr(
            "mol_id",
            "size(atoms) AS n_atoms",
            "atoms.symbol AS symbols",
            "atoms.atomic_number AS atomic_numbers",
            "atoms.position AS positions",
        )
    )


def molecular_formula(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """Compute each molecule's formula from the given atoms, without adding hydrogens or charges."""
    counts = (
        with_symbols(atoms, elements)
        .groupBy("mol_id", "symbol")
        .agg(count("*").alias("n"))
    )
    terms = collect_list(struct("symbol", "n"))
    return counts.groupBy("mol_id").agg(format_formula(terms).alias("formula"))


def describe_structures(
    atoms: DataFrame, elements: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Return each molecule's geometry, formula and InChI, as used in requests and records."""
    geometry = assemble_geometry(atoms, elements)
    with_formula = geometry.withColumn(
        "formula", format_formula(count_symbols("symbols"))
    )
    return with_formula.join(identifiers, "mol_id", "left")
